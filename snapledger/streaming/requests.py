"""Streaming ingestion of change requests."""

from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snapledger.functions.sql import aliased_exprs
from snapledger.operators.feeds import IS_COMPLETE_REQUEST
from snapledger.operators.ordered import GroupedRows, RunningAggregate, apply_per_group
from snapledger.operators.skew import join_lookup, min_by_key
from snapledger.schemas import CHANGE_FEED_SCHEMA, DATABASE_KEY, NAME_KEY
from snapledger.storage.files import FileSystem, Remover
from snapledger.storage.tables import BatchTable
from snapledger.streaming.job import StreamJob

# RocksDB state store with changelog checkpointing, so each micro-batch persists only its state changes.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_REQUEST_KEY = [*DATABASE_KEY, "request_id"]
_POLL_KEY = [*DATABASE_KEY, "polled_ts"]
_INBOX_POLL_INTERVAL = "200 milliseconds"


class RequestIntake(StreamJob):
    """Ingests each request from a polled change feed exactly once, as input for the next sync.

    Incomplete rows are rejected. A row is dropped as late if its request time is more than ``lateness`` before the
    latest request in earlier polls of the same database. Spark's built-in watermark is global and only advances
    between batches. This watermark is tracked per database and per poll, so a busy database cannot make a quiet
    one's rows late and results do not depend on batch boundaries. Polls must arrive in order and not span batches.

    A late row must not mark its ID as seen, so the job runs two synchronized queries. The leader filters each batch
    and passes the first on-time row per ID to the follower, which deduplicates against its state store. Neither
    reads the output table, so the cost per batch does not grow with the job's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lateness: timedelta = timedelta(hours=1),
        remove: Remover | None = None,
    ):
        super().__init__(spark, root, remove)
        self._lateness = lateness // timedelta(microseconds=1)
        self._marks = BatchTable(
            spark, f"{root}/marks", "db_name string, newest timestamp"
        )
        self._inbox = FileSystem(spark, f"{root}/screened")
        self._landing = _RequestLandingJob(
            spark,
            f"{root}/landing",
            BatchTable(spark, f"{root}/requests", CHANGE_FEED_SCHEMA),
        )
        self._follower: StreamingQuery | None = None

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        self._inbox.make_folder(self._inbox.root)
        staged_requests = self.spark.readStream.schema(CHANGE_FEED_SCHEMA).parquet(
            self._inbox.root
        )
        self._follower = self._landing.start(
            staged_requests, every=_INBOX_POLL_INTERVAL
        )
        with ExitStack() as on_failure:
            on_failure.callback(self._follower.stop)
            leader = super().start(feed, every=every)
            on_failure.pop_all()
        return _LinkedQuery(leader, self._follower)

    def transform(self, feed: DataFrame) -> DataFrame:
        return feed.filter(IS_COMPLETE_REQUEST)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, committing watermarks last. Replay after an earlier failure adds no duplicates."""
        if not self._marks.has_reached(batch_id):
            previous_watermarks = self._marks.read(
                [last_batch] if (last_batch := self._marks.last()) else []
            )
            polls = batch_df.groupBy(*_POLL_KEY).agg(
                *aliased_exprs(newest="max(request_ts)")
            )
            polls = polls.unionByName(previous_watermarks, allowMissingColumns=True)
            _deduplicate_requests(self._timely(batch_df, polls)).write.parquet(
                self._inbox.root, "append"
            )
            self._marks.append(
                polls.groupBy(*DATABASE_KEY).agg(*aliased_exprs(newest="max(newest)")),
                batch_id,
            )
        # Block so the follower never combines two batches, which would make deduplication nondeterministic.
        self._follower.processAllAvailable()
        if not self._follower.isActive:
            raise RuntimeError(
                f"the query that lands the requests of {self.root} was stopped"
            )
        if self.remove is not None:
            for name in self._inbox.names(self._inbox.root):
                self.remove(f"{self._inbox.root}/{name}")
        self._marks.retire(self.remove, keep=2)

    def result(self) -> DataFrame:
        return self._landing.result().select(
            *_REQUEST_KEY, *NAME_KEY, "bytes", "request_ts", "polled_ts"
        )

    def _timely(self, batch_df: DataFrame, polls: DataFrame) -> DataFrame:
        """Drop late rows. The stored watermark has a null poll time, so it sorts before this batch's polls."""

        def compute_watermarks(groups: GroupedRows, df: DataFrame) -> DataFrame:
            return groups.before(
                df, ["polled_ts"], mark=RunningAggregate("max", "newest")
            )

        watermarks = apply_per_group(polls, DATABASE_KEY, compute_watermarks)
        is_on_time = f"mark IS NULL OR unix_micros(mark) - unix_micros(request_ts) <= {self._lateness}"
        return join_lookup(batch_df, watermarks, _POLL_KEY).filter(is_on_time)


class _RequestLandingJob(StreamJob):
    """Appends requests with unseen IDs to ``output_table``. IDs are retained indefinitely, so no watermark is set."""

    settings = ROCKSDB_STATE_CONF

    def __init__(self, spark: SparkSession, root: str, output_table: BatchTable):
        super().__init__(spark, root)
        self._landed = output_table

    def transform(self, requests: DataFrame) -> DataFrame:
        if self._landed.length() and not self._landed.files.exists(self.root):
            raise ValueError(
                f"{self._landed.root} holds requests, but the state with their ids is not in {self.root}"
            )
        return requests.dropDuplicates(_REQUEST_KEY)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._landed.has_reached(batch_id):
            # A replayed batch is not written again, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._landed.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._landed.read()


class _LinkedQuery(StreamingQuery):
    """A streaming query that stops its follower when it is stopped or found to have terminated."""

    def __init__(self, leader: StreamingQuery, follower: StreamingQuery):
        super().__init__(leader._jsq)
        self.follower = follower

    def awaitTermination(self, timeout: float | None = None) -> bool | None:
        try:
            return super().awaitTermination(timeout)
        finally:
            if not self.isActive:
                self.follower.stop()

    def stop(self) -> None:
        try:
            super().stop()
        finally:
            self.follower.stop()


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    flagged_requests = requests.selectExpr("*", "bytes IS NULL AS size_unknown")
    return min_by_key(
        flagged_requests,
        _REQUEST_KEY,
        ["polled_ts", "request_ts", *NAME_KEY, "size_unknown", "bytes"],
    ).drop("size_unknown")
