"""Daily job orchestration and backfills."""

from collections.abc import Sequence
from datetime import date, time

from snapledger.functions.times import scheduled_instant
from snapledger.plans.refresh import publish_run
from snapledger.plans.sync import sync_database
from snapledger.settings import DEFAULT_SETTINGS, Settings
from snapledger.sources.base import Source
from snapledger.sources.packed import DailyExports
from snapledger.storage.store import Store
from snapledger.storage.target import Target


def backfill(
    exports: DailyExports,
    store: Store,
    run_time: time,
    settings: Settings = DEFAULT_SETTINGS,
    days: Sequence[date] | None = None,
) -> None:
    """Sync each of ``days`` (default: all exported days) in order, as if run at ``run_time`` on that day."""
    days = exports.days if days is None else days
    for day, source in zip(days, exports.scanned(days), strict=True):
        sync_database(
            source,
            store,
            now=scheduled_instant(day, run_time, settings.time_zone),
            settings=settings,
        )


def daily_cycle(
    source: Source,
    store: Store,
    target: Target,
    day: date,
    run_time: time,
    settings: Settings = DEFAULT_SETTINGS,
) -> int | None:
    """Run the daily pipeline: sync, compact, and publish the latest run. Return its id, or ``None`` if there is none.

    The snapshots published to ``target`` are pinned, so consumers can read throughout.
    """
    now = scheduled_instant(day, run_time, settings.time_zone)
    sync_database(source, store, now=now, settings=settings)
    return publish_run(store, target, now=now) if store.run_ids() else None
