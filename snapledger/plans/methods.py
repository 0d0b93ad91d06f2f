"""Single entry point for schedulers, taking a method name, an integer parameter, a source and a destination."""

from dataclasses import replace
from datetime import datetime

from snapledger.errors import UnknownMethod
from snapledger.plans.compact import compact_store
from snapledger.plans.feeds import Feed
from snapledger.plans.refresh import publish_run
from snapledger.plans.sync import sync_database
from snapledger.settings import DEFAULT_SETTINGS, Settings
from snapledger.sources.base import Source
from snapledger.storage.call_log import Call
from snapledger.storage.store import Store
from snapledger.storage.target import Target

METHODS = ("SYNC", "REFRESH", "COMPACT")


def run_method(
    method: str,
    parameter: int,
    source: Source | Store | None,
    destination: Store,
    feed: Feed | None = None,
    now: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> int | None:
    """Run a method and log the call in ``destination``. Return the id of the run created or published, if any.

    ========= ============================ ==================== ===================================
    method    parameter                    source               destination
    ========= ============================ ==================== ===================================
    SYNC      tables to copy in parallel   the source database  the store
    REFRESH   run id, or 0, -1, ...        the store            the folder that consumers read
    COMPACT   runs to retain               not used             the store
    ========= ============================ ==================== ===================================

    Method names must match exactly. An unknown name logs a FAILURE without a BEGIN and raises ``UnknownMethod``.
    """
    match method:
        case "SYNC":
            return sync_database(
                source,
                destination,
                feed,
                now,
                replace(settings, parallelism=max(parameter, 1)),
            )
        case "REFRESH":
            return publish_run(
                source,
                Target(destination.spark, destination.root, destination.remove),
                parameter,
                now,
            )
        case "COMPACT":
            return compact_store(destination, parameter, now)
    error = UnknownMethod(f"no such method {method!r}; use one of {', '.join(METHODS)}")
    destination.calls.fail(Call(method, now), error, destination.log_position())
    raise error
