"""Status and duration reports for *slots*, the units of work a call assigns to workers, based on worker logs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.sql import aliased_exprs
from snapledger.functions.times import elapsed_millis
from snapledger.operators.calls import LOG_ORDER, IS_LIFECYCLE_STATUS
from snapledger.operators.ordered import asof_join_forward
from snapledger.operators.skew import max_by_key, join_lookup
from snapledger.schemas import DATABASE_KEY, SLOT_KEY

# The worker timeout, and the latest timestamp at which a log row can still close a slot.
WORKER_TIMEOUT = timedelta(hours=3)
DEADLINE_EXPR = f"timestamp_micros(unix_micros(create_ts) + {WORKER_TIMEOUT // timedelta(microseconds=1)})"


def get_latest_status(slots: DataFrame, calls: DataFrame) -> DataFrame:
    """Each slot's latest logged status if that is later than the slot, else WAIT TO COMPLETE."""
    latest_df = max_by_key(
        calls.filter(IS_LIFECYCLE_STATUS), SLOT_KEY, LOG_ORDER, ["status", "session_id"]
    )
    return join_lookup(
        slots, latest_df.withColumnRenamed("create_ts", "logged_ts"), SLOT_KEY
    ).selectExpr(
        *SLOT_KEY,
        "create_ts",
        "if(logged_ts > create_ts, status, 'WAIT TO COMPLETE') AS status",
        "if(logged_ts > create_ts, session_id, 0) AS worker_session_id",
        "if(logged_ts > create_ts, logged_ts, NULL) AS status_ts",
    )


def with_slot_outcome(slots: DataFrame, terminal_events: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``closed_ts`` from each slot's next terminal event, or null if it is past the deadline."""
    return asof_join_forward(
        slots,
        terminal_events,
        SLOT_KEY,
        "create_ts",
        [*LOG_ORDER, "status"],
        strict=True,
    ).selectExpr(
        *slots.columns,
        f"if(match.create_ts <= {DEADLINE_EXPR}, match.status, NULL) AS outcome",
        f"if(match.create_ts <= {DEADLINE_EXPR}, match.create_ts, NULL) AS closed_ts",
    )


def compute_straggler_stats(slots: DataFrame, calls: DataFrame) -> DataFrame:
    """Compare each parallel call's slowest slot with the mean. A large gap means more workers will not help."""
    slowest_expr = (
        "max(struct(duration, ~partition_id AS lowest_first, partition_id, task_count))"
    )
    return (
        with_slot_outcome(slots, calls.filter("status = 'END'"))
        .withColumn("duration", elapsed_millis("create_ts", "closed_ts"))
        .groupBy(*DATABASE_KEY, "scheduler_session_id", "method", "create_ts")
        .agg(
            *aliased_exprs(
                slot_count="count(*)",
                finished_count="count(duration)",
                longest_ms="max(duration)",
                mean_ms="avg(duration)",
                slowest=f"{slowest_expr} FILTER (WHERE duration IS NOT NULL)",
            )
        )
        .withColumns(
            {
                "slowest_partition": F.col("slowest.partition_id"),
                "slowest_task_count": F.col("slowest.task_count"),
            }
        )
        .drop("slowest")
    )
