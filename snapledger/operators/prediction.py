"""Predict how likely each object is to change in its database's next run.

An object's history is encoded as bitmasks, with one bit per run starting from the latest. Masks are combined
map-side, so only about one row per object is shuffled, and every feature is computed from bit counts.
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from snapledger.functions.sql import aliased_exprs
from snapledger.operators.history import IS_CREATED
from snapledger.operators.runs import get_manifest_rows, rank_runs
from snapledger.operators.skew import join_summary
from snapledger.schemas import DATABASE_KEY, NAME_KEY, OBJECT
from snapledger.session import freeze

RECENT_RUNS = 5
RUNS_PER_MASK = 60
RIDGE = 2.0

# Bitmasks selecting the runs each change rate is computed over. All include only runs before the target run.
_SCOPES = {
    "earlier": "earlier",
    "recent": "earlier & ~long_ago",
    "same_weekday": "earlier & weekdays[weekday]",
    "same_part_of_week": "earlier & if(weekday < 5, ~(weekdays[5] | weekdays[6]), weekdays[5] | weekdays[6])",
}
_FEATURES = [scope for scope in _SCOPES if scope != "earlier"]


def predict_changes(log: DataFrame) -> DataFrame:
    """Return the ``probability`` that each object is copied in its database's latest run, with the actual outcome.

    The baseline is the object's change rate: the fraction of its runs that recopied it. Ridge regression learns
    how far to adjust towards the rates for recent runs, the same weekday, and the same part of the week (workday
    or weekend). The model is trained on every run before the latest, each predicted from the runs preceding it.
    The only input taken from the latest run is its weekday.
    """
    examples = freeze(_build_training_examples(log))
    weights = _fit_ridge(examples.filter("age > 0"))
    prediction_sql = " + ".join(
        ["rate", *(f"{weight!r}D * {feature}" for feature, weight in weights.items())]
    )
    return examples.filter("age = 0").selectExpr(
        *OBJECT,
        "run_id",
        "earlier_runs",
        "changed",
        f"greatest(0D, least(1D, {prediction_sql})) AS probability",
    )


def _build_run_bitmasks(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Build listed, copied and recopied bitmasks per object and range of runs starting at ``first_age``."""
    weekday_masks = (f"bit_or(if(weekday = {day}, bit, 0))" for day in range(7))
    return (
        get_manifest_rows(log, runs)
        .selectExpr(
            "*",
            f"age - age % {RUNS_PER_MASK} AS first_age",
            f"shiftleft(1L, age % {RUNS_PER_MASK}) AS bit",
        )
        .groupBy(*OBJECT, "first_age")
        .agg(
            *aliased_exprs(
                listed="bit_or(bit)",
                copied=f"bit_or(if({IS_CREATED}, bit, 0))",
                recopied=f"bit_or(if({IS_CREATED} AND curr_table_version > 1, bit, 0))",
                weekdays=f"array({', '.join(weekday_masks)})",
            )
        )
    )


def _min_age_mask_sql(min_age: str) -> str:
    """Return SQL for a bitmask selecting the runs in a mask's range whose age is at least ``min_age``."""
    return f"shiftleft(-1L, least(greatest({min_age} - first_age, 0), {RUNS_PER_MASK}))"


def _build_training_examples(log: DataFrame) -> DataFrame:
    """Build one example per object and run, with the ``changed`` label, historical ``rate`` and features.

    Each feature is a scope's change rate minus the overall rate, smoothed with one pseudo-run at the overall rate.
    """
    runs = freeze(
        rank_runs(log).selectExpr(
            "*", "int(pmod(run_id div 86400000 + 3, 7)) AS weekday"
        )
    )
    targets = runs.groupBy(*DATABASE_KEY).agg(
        *aliased_exprs(targets="collect_list(struct(run_id, age, weekday))")
    )
    count_exprs = {
        f"{scope}_{name}": f"sum(bit_count({bits} & {mask}))"
        for scope, mask in _SCOPES.items()
        for name, bits in (("runs", "listed"), ("changes", "recopied"))
    }
    return (
        join_summary(
            _build_run_bitmasks(log, runs), targets, DATABASE_KEY, spread_by=NAME_KEY
        )
        .selectExpr("*", "inline(targets)")
        .selectExpr(
            "*",
            f"{_min_age_mask_sql('age')} & ~{_min_age_mask_sql('age + 1')} AS own",
            f"{_min_age_mask_sql('age + 1')} AS earlier",
            f"{_min_age_mask_sql(f'age + 1 + {RECENT_RUNS}')} AS long_ago",
        )
        .groupBy(*OBJECT, "run_id", "age")
        .agg(
            *aliased_exprs(
                present="bool_or(listed & own <> 0)",
                changed="bool_or(copied & own <> 0)",
                **count_exprs,
            )
        )
        .filter("present AND earlier_runs > 0")
        .selectExpr("*", "earlier_changes / earlier_runs AS rate")
        .selectExpr(
            *OBJECT,
            "run_id",
            "age",
            "earlier_runs",
            "changed",
            "rate",
            *(
                f"({scope}_changes + rate) / ({scope}_runs + 1) - rate AS {scope}"
                for scope in _FEATURES
            ),
        )
    )


def _fit_ridge(examples: DataFrame) -> dict[str, float]:
    """Fit ridge weights for ``changed - rate`` from Spark-aggregated sums; all are 0 if there are no examples.

    Weights are rounded to six decimals so that floating-point summation order does not affect the result.
    """
    sum_exprs = (
        f"coalesce(sum({a} * {b}), 0D)"
        for a, b in product(_FEATURES, [*_FEATURES, "(int(changed) - rate)"])
    )
    sums = np.reshape(examples.selectExpr(*sum_exprs).first(), (len(_FEATURES), -1))
    weights = np.linalg.solve(
        sums[:, :-1] + RIDGE * np.eye(len(_FEATURES)), sums[:, -1]
    )
    return dict(zip(_FEATURES, weights.round(6).tolist(), strict=True))
