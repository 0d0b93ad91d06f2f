"""Base class for streaming jobs: query startup and a single root directory for checkpoints and output."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snapledger.session import is_local, temporarily
from snapledger.storage.files import Remover

_POLL_SECONDS = 0.05
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming query and the tables it maintains under ``root``.

    Instances are stateless. A new instance with the same root resumes from the checkpoint, and a batch replayed
    after a crash is applied exactly once.
    """

    output_mode = "append"
    # Spark configuration overrides that apply only to this job's query.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, root: str, remove: Remover | None = None):
        self.spark = spark
        self.root = root
        self.remove = remove

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input streams."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent for a given ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow`` if none is given."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/progress")
            .foreachBatch(self.absorb)
            .trigger(**trigger)
        )
        # A query copies the session configuration on start, so the original values can be restored immediately.
        with _START_LOCK, temporarily(
            self.spark, {**_get_state_partition_conf(self.spark), **self.settings}
        ):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams).awaitTermination()

    def step(self, *streams: DataFrame) -> None:
        """Process at most one micro-batch, then stop."""
        query = self.start(*streams, every="3650 days")
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                status = query.status
                if (
                    status["message"].startswith("Waiting")
                    and not status["isTriggerActive"]
                ):
                    break
        finally:
            query.stop()


def _get_state_partition_conf(spark: SparkSession) -> dict[str, str]:
    """Return an override capping shuffle partitions at the core count in local mode, or no override on a cluster.

    State store partitions are never coalesced, and each writes files in every micro-batch.
    """
    num_partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        spark.sparkContext.defaultParallelism,
    )
    return {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)} if is_local(spark) else {}
