"""Continuous sync driven by a stream of catalog listings."""

from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.sql import aliased_exprs
from snapledger.functions.times import instant, scheduled_instant
from snapledger.plans.sync import sync_database
from snapledger.schemas import NAME_KEY
from snapledger.settings import DEFAULT_SETTINGS, Settings
from snapledger.sources.packed import DailyExports, PackedSource
from snapledger.storage.database import LISTING_SCHEMA, Database
from snapledger.storage.store import Store
from snapledger.storage.tables import KeyedTable
from snapledger.streaming.job import StreamJob


class ContinuousSync(StreamJob):
    """Syncs each incoming listing from that day's exported ``rows`` and maintains a table of current snapshots.

    Listings must arrive in date order. A micro-batch may contain several days or a partial day.

    Args:
        sync_time: The time of day that each daily listing represents.
    """

    def __init__(
        self,
        store: Store,
        root: str,
        rows: DataFrame,
        sync_time: time,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(store.spark, root, store.remove)
        self._store = store
        self._rows = rows
        self._at = sync_time
        self._settings = settings
        self._current = KeyedTable(
            self.spark,
            f"{root}/current",
            f"{LISTING_SCHEMA}, last_seen_on date",
            NAME_KEY,
            remove=self.remove,
        )

    def transform(self, listings_df: DataFrame) -> DataFrame:
        return listings_df

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._current.has_reached(batch_id):
            return
        exports = DailyExports(batch_df, self._rows)
        for day in exports.days:
            now = scheduled_instant(day, self._at, self._settings.time_zone)
            source = exports.on(day)
            # Skip objects that are already synced so that replaying a partly applied batch cannot restore stale data.
            synced_df = self._store.state().newest_manifest.filter(
                F.col("request_ts") >= instant(now)
            )
            pending_df = source.listing.join(synced_df, list(NAME_KEY), "left_anti")
            sync_database(
                PackedSource(pending_df, source.rows),
                self._store,
                now=now,
                settings=self._settings,
            )
        last_seen_df = batch_df.groupBy(*NAME_KEY).agg(
            *aliased_exprs(last_seen_on="max(seen_on)")
        )
        snapshots_df = self._store.database(self._store.state().newest_manifest).listing
        self._current.upsert(snapshots_df.join(last_seen_df, list(NAME_KEY)), batch_id)

    def result(self) -> DataFrame:
        return self._current.read()

    def database(self) -> Database:
        """Return the current snapshots as a ``Database``."""
        return Database(self.result(), self._store.root)
