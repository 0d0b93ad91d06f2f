"""Spark session setup, the shared checkpoint directory, and helpers for running jobs."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import batched
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PAGE_ROWS = 50_000
UNION_WIDTH = 32
SMALL_BYTES = 8 << 20

T = TypeVar("T")
R = TypeVar("R")


def create_local_session(
    cpus: int | str = "*", memory: str = "4g", options: dict[str, str] | None = None
) -> SparkSession:
    """Start a session sized for one machine. On a cluster, use the session that ``spark-submit`` provides."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A sync runs many short jobs; these settings reduce per-job planning and compilation overhead.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cpus}]").appName("snapledger")
    return builder.config(map=defaults | (options or {})).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides for plans that need them, without affecting other threads."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override the session's config in place within a ``with`` block, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="snapledger-")
    if (
        not active_dir
        or f"{urlparse(checkpoint_dir).path.rstrip('/')}/" not in f"{active_dir}/"
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def freeze(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, protecting it from input changes and executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def is_small(df: DataFrame) -> bool:
    """Return whether the optimizer estimates that ``df`` is small enough for one task. Does not run a job."""
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= SMALL_BYTES
    )


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few Python tuples, with exact size statistics for the optimizer."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema. Supports any column type."""
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def pages(df: DataFrame) -> Iterator[tuple[Row, ...]]:
    """Iterate over a DataFrame of names or locations on the driver, in pages of at most ``PAGE_ROWS`` rows.

    Spark needs paths to plan a scan or a write. Pagination bounds driver memory, plan size and broadcast size
    regardless of how many objects a database has.
    """
    return batched(df.toLocalIterator(), PAGE_ROWS)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, as a balanced tree to avoid reanalysing a growing plan."""
    first, *rest = dfs = list(dfs)
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:])) if rest else first


def union_in_stages(
    dfs: Iterable[DataFrame], max_inputs: int = UNION_WIDTH
) -> DataFrame | None:
    """Union any number of small DataFrames, checkpointing periodically so no plan exceeds ``max_inputs`` inputs."""
    pending: list[DataFrame] = []
    for df in dfs:
        if len(pending) == max_inputs:
            pending = [freeze(union_all(pending).hint("rebalance"))]
        pending.append(df)
    return union_all(pending) if pending else None


def union_group_results(
    spark: SparkSession, summarise: Callable[[T], DataFrame], groups: Sequence[T]
) -> DataFrame:
    """Union the small results of one or more groups. Multiple groups run concurrently as separate jobs."""
    if len(groups) == 1:
        return summarise(*groups)
    return union_in_stages(
        run_concurrently(spark, lambda group: freeze(summarise(group)), groups)
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T], max_workers: int = 8
) -> list[R]:
    """Submit one Spark job per item, ``max_workers`` at a time, so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
