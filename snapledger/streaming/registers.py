"""Streaming aggregations whose changed rows are upserted into a stored table.

No watermarks are used: late data is never dropped, and results do not depend on arrival order. Spark partially
aggregates each batch before the shuffle, so a hot key needs no more state than any other key.
"""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.sql import aliased_exprs, struct_sql
from snapledger.operators.content import OBJECT_DAY_WINDOW, OBJECT_DAY
from snapledger.operators.feeds import DELIVERY, Provider, get_latest_deliveries
from snapledger.operators.fingerprints import group_fingerprints
from snapledger.operators.history import summarize_snapshots
from snapledger.schemas import DATABASE_KEY, SNAPSHOT
from snapledger.storage.files import Remover
from snapledger.storage.tables import KeyedTable
from snapledger.streaming.job import StreamJob


class KeyedStreamJob(StreamJob):
    """A streaming job that upserts into a table with schema ``columns`` and unique key ``keys``."""

    output_mode = "update"
    columns: str
    keys: Sequence[str]
    deleted = "false"

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.root}/table",
            self.columns,
            self.keys,
            self.deleted,
            self.remove,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class LatestDeliveries(KeyedStreamJob):
    """Tracks the latest delivery for each view from a stream of notifications."""

    keys = (*DATABASE_KEY, "view_name")
    columns = """db_name string, view_name string, request_ts timestamp, notification_ts timestamp_ntz,
                 delivery_version bigint, resource_id string"""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        provider: Provider,
        remove: Remover | None = None,
    ):
        super().__init__(spark, root, remove)
        self._provider = provider

    def transform(self, notifications_df: DataFrame) -> DataFrame:
        return get_latest_deliveries(notifications_df, self._provider).drop(
            "ingestion_ts"
        )


class LiveSnapshots(KeyedStreamJob):
    """Tracks live snapshots from the object log. A DROP is final even if it arrives before its CREATE."""

    keys = SNAPSHOT
    deleted = "dropped"
    columns = """db_name string, table_schema string, table_name string, curr_schema_name string,
                 curr_table_version int, first_run_id bigint, last_run_id bigint, runs_listed bigint,
                 target_bytes bigint, dropped boolean"""

    def transform(self, log_df: DataFrame) -> DataFrame:
        return summarize_snapshots(log_df)

    def result(self) -> DataFrame:
        return super().result().drop("dropped")


class RollingFingerprints(KeyedStreamJob):
    """Computes each object's daily fingerprint from exported rows, and whether it ``changed`` since the previous day.

    The state is five running sums per object and day, so earlier rows are never re-read.
    """

    keys = OBJECT_DAY
    columns = "table_schema string, table_name string, seen_on date, row_count bigint, fingerprint bigint"

    def transform(self, df: DataFrame) -> DataFrame:
        return group_fingerprints(df, OBJECT_DAY)

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .selectExpr(
                "*",
                f"fingerprint IS DISTINCT FROM lag(fingerprint) {OBJECT_DAY_WINDOW} AS changed",
            )
        )


class DeliveryWindows(KeyedStreamJob):
    """Counts distinct messages, views and late messages per daily sync window from a stream of notifications.

    Args:
        sync_time: Start time of the daily sync, in the provider's time zone.
    """

    keys = (*DATABASE_KEY, "sync_ts")
    columns = "db_name string, sync_ts timestamp_ntz, message_count bigint, view_count bigint, late_count bigint"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sync_time: time,
        remove: Remover | None = None,
    ):
        super().__init__(spark, root, remove)
        self._offset = f"INTERVAL '{sync_time:%H:%M:%S}' HOUR TO SECOND"

    def transform(self, notifications_df: DataFrame) -> DataFrame:
        """Aggregate notifications by sync window.

        Streaming does not support distinct counts, so each row also emits a null-message row. Deduplication leaves
        one such row per view and window, which gives the view count.
        """
        next_sync = f"CAST(CAST(ingestion_ts - {self._offset} AS date) + 1 AS timestamp_ntz) + {self._offset}"
        return (
            notifications_df.filter(
                "view_name IS NOT NULL AND ingestion_ts IS NOT NULL"
            )
            .selectExpr(
                *DATABASE_KEY,
                "view_name",
                f"{next_sync} AS sync_ts",
                f"explode(array({struct_sql(DELIVERY)}, NULL)) AS message",
            )
            .dropDuplicates()
            .groupBy(*self.keys)
            .agg(
                *aliased_exprs(
                    message_count="count(message)",
                    view_count="count_if(message IS NULL)",
                    late_count="count_if(message.notification_ts >= sync_ts)",
                )
            )
        )
