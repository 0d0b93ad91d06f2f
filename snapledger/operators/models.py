"""Lightweight statistical models fitted on the logs: copy cost, size growth and row count anomalies.

Spark aggregates the statistics for each model; only a few coefficients are solved for on the driver.
"""

from datetime import datetime
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.sql import aliased_exprs
from snapledger.functions.times import instant
from snapledger.operators.history import IS_CREATED
from snapledger.operators.ordered import GroupedRows, RunningAggregate, apply_per_group
from snapledger.operators.workers import with_slot_outcome
from snapledger.schemas import OBJECT
from snapledger.session import freeze

# Two predictors are treated as collinear if less than this fraction of one's variance is independent of the other.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_copy_cost(slots: DataFrame, calls: DataFrame) -> DataFrame:
    """Fit sync worker duration in seconds by least squares, as a base cost plus per-object and per-gigabyte costs.

    Returns a single row. The coefficients and ``rmse`` are null if the fit is underdetermined.
    """
    sync_slots = with_slot_outcome(
        slots.filter("method = 'WORKER_SYNC'"),
        calls.filter("method = 'WORKER_SYNC' AND status = 'END'"),
    )
    samples = freeze(
        sync_slots.filter("closed_ts IS NOT NULL").selectExpr(
            "(unix_micros(closed_ts) - unix_micros(create_ts)) / 1e6 AS seconds",
            "double(task_count) AS objects",
            "coalesce(task_bytes, 0) / 1e9 AS gigabytes",
        )
    )
    intercept, per_object, per_gigabyte = (
        F.lit(value).cast("double") for value in _fit_least_squares(samples)
    )
    residual = F.col("seconds") - (
        intercept + per_object * F.col("objects") + per_gigabyte * F.col("gigabytes")
    )
    return samples.agg(
        F.count("*").alias("sample_count"),
        intercept.alias("base_seconds"),
        per_object.alias("seconds_per_object"),
        per_gigabyte.alias("seconds_per_gb"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
    )


def forecast_growth(log: DataFrame, forecast_ts: datetime) -> DataFrame:
    """Linearly extrapolate each object's size to ``forecast_ts``, given at least three distinct commit times."""
    day_offset = (
        F.unix_micros("target_commit_ts") - F.unix_micros(instant(forecast_ts))
    ) / 86_400e6
    return (
        log.filter(
            f"{IS_CREATED} AND target_commit_ts IS NOT NULL AND target_bytes IS NOT NULL"
        )
        .withColumn("day", day_offset)
        .groupBy(*OBJECT)
        .agg(
            *aliased_exprs(
                point_count="count(*)",
                times="count(DISTINCT target_commit_ts)",
                bytes_per_day="if(min(target_bytes) = max(target_bytes), 0D, regr_slope(target_bytes, day))",
                mean_bytes="avg(target_bytes)",
                mean_day="avg(day)",
            )
        )
        .filter("times >= 3")
        .selectExpr(
            *OBJECT,
            "point_count",
            "bytes_per_day",
            "greatest(mean_bytes - bytes_per_day * mean_day, 0D) AS forecast_bytes",
        )
    )


def detect_row_count_anomalies(
    log: DataFrame,
    min_ratios: int = 5,
    mad_multiplier: float = 6,
    min_distance: float = 0.25,
) -> DataFrame:
    """Flag versions whose row count growth is an outlier for the object, such as truncated or duplicated loads.

    Growth is the row count ratio to the previous version. A version is flagged if its distance from the median
    ratio exceeds both ``mad_multiplier`` median absolute deviations (MAD) and ``min_distance``. Using medians
    keeps outliers from skewing the baseline.
    """
    order = ["curr_table_version", "run_id"]

    def compute_ratio_stats(groups: GroupedRows, df: DataFrame) -> DataFrame:
        ratios = (
            groups.before(
                df,
                order,
                previous=RunningAggregate(
                    "max", "struct(curr_table_version, run_id, target_row_count)"
                ),
            )
            .filter("previous IS NOT NULL")
            .selectExpr(
                *OBJECT,
                *order,
                "(target_row_count + 1D) / (previous.target_row_count + 1D) AS ratio",
            )
        )
        eligible = groups.with_size(ratios, "ratio_count").filter(
            f"ratio_count >= {min_ratios:d}"
        )
        baseline = groups.with_median(eligible, "ratio", "usual_ratio")
        return groups.with_median(
            baseline.selectExpr("*", "abs(ratio - usual_ratio) AS distance"),
            "distance",
            "spread",
        )

    copies = log.filter(f"{IS_CREATED} AND target_row_count >= 0").select(
        *OBJECT, *order, "target_row_count"
    )
    threshold = F.greatest(
        F.col("spread") * float(mad_multiplier), F.lit(float(min_distance))
    )
    return apply_per_group(copies, OBJECT, compute_ratio_stats).select(
        *OBJECT,
        "run_id",
        "curr_table_version",
        "ratio",
        "usual_ratio",
        threshold.alias("allowed_distance"),
        (F.col("distance") - threshold > 1e-9).alias("suspect"),
    )


def _fit_least_squares(samples: DataFrame) -> list[float | None]:
    """Regress ``seconds`` on ``objects`` and ``gigabytes`` using central moments; return the intercept and slopes."""
    columns = ("objects", "gigabytes", "seconds")
    count, *moments = samples.agg(
        F.count("*"),
        *map(F.avg, columns),
        *(F.covar_pop(a, b) for a, b in product(columns[:2], columns)),
    ).first()
    if count < 3:
        return [None] * 3
    means = np.array(moments[:3])
    covariances = np.reshape(moments[3:], (2, 3))
    predictor_cov = covariances[:, :2]
    if (
        np.linalg.det(predictor_cov)
        <= _COLLINEARITY_TOLERANCE * predictor_cov.diagonal().prod()
    ):
        return [None] * 3
    slopes = np.linalg.solve(predictor_cov, covariances[:, 2])
    return [float(means[2] - slopes @ means[:2]), *slopes.tolist()]
