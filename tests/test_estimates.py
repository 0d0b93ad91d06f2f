"""Test that sketches stay within their error bounds and models recover known patterns in synthetic data."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from random import Random

import pytest

from snapledger.functions.times import epoch_millis
from snapledger.operators import capacity, clusters, content, models, prediction
from snapledger.queries import insights
from snapledger.queries.content import approx_changed_share, approx_object_redundancy
from snapledger.queries.retention import approx_snapshot_size_percentiles
from snapledger.queries.terms_sql import (
    OBJECT_DAY_WINDOW,
    CONTENT_CTES,
    LOG_CTES,
    OBJECT_KEY,
)
from snapledger.schemas import OBJECT_LOG_SCHEMA, RUN_LOG_SCHEMA, WORKER_SLOTS_SCHEMA
from tests.builders import january_timestamp, create_dataframe
from tests.compare import rows, run_sql


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_expected_rows(sql: str, data_dir: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())


def test_size_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact_rows = query_expected_rows(
        """SELECT period, list(target_bytes ORDER BY target_bytes)
           FROM object_log, unnest([strftime(timezone('UTC', create_ts), '%Y-%m-%d'), 'all']) AS periods(period)
           WHERE action = 'CREATE' AND target_bytes IS NOT NULL GROUP BY 1""",
        data_dir,
    )
    for estimate, (period, sizes) in zip(
        rows(approx_snapshot_size_percentiles(spark, data_dir)), exact_rows, strict=True
    ):
        assert estimate[:3] == (period, len(sizes), sizes[-1])
        tolerance = 0.005 * len(sizes) + 1
        for size, quantile in zip(estimate[3:], (0.5, 0.9, 0.99), strict=True):
            assert size in sizes
            assert (
                bisect_left(sizes, size) + 1 - tolerance
                <= quantile * len(sizes)
                <= bisect_right(sizes, size) + tolerance
            )


def test_size_percentiles_are_empty_for_empty_log(spark):
    assert capacity.size_percentiles(
        create_dataframe(spark, OBJECT_LOG_SCHEMA, [])
    ).isEmpty()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = query_expected_rows(
        f"""WITH {CONTENT_CTES} SELECT table_schema, table_name, count(DISTINCT seen_on), count(*),
            count(DISTINCT payload_id), count(DISTINCT record_id) FROM numbered_rows GROUP BY ALL""",
        data_dir,
    )
    for estimate, expected in zip(
        rows(approx_object_redundancy(spark, data_dir)), exact_rows, strict=True
    ):
        assert estimate[:4] == expected[:4]
        assert estimate[4:] == pytest.approx(expected[4:], rel=0.05)


def test_changed_shares_are_within_absolute_tolerance(spark, data_dir):
    exact_rows = query_expected_rows(
        f"""WITH {CONTENT_CTES} SELECT table_schema, table_name, seen_on, lag(seen_on) OVER {OBJECT_DAY_WINDOW} AS previous_on,
            lag(content) OVER {OBJECT_DAY_WINDOW} AS previous, content FROM states QUALIFY previous_on IS NOT NULL""",
        data_dir,
    )
    for estimate, (*key, before, after) in zip(
        rows(approx_changed_share(spark, data_dir)), exact_rows, strict=True
    ):
        assert estimate[:6] == (*key, len(before), len(after))
        changed = set(before) ^ set(after)
        assert estimate[6] == (
            pytest.approx(len(changed) / len({*before, *after}), abs=0.1)
            if changed
            else 0
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    id_offsets = [0, 0, 25_000, 500_000]
    records_df = spark.range(100_000, numPartitions=7).selectExpr(
        "id", f"posexplode(array{tuple(id_offsets)}) AS (day, shift)"
    )
    records_df = records_df.repartition(5).selectExpr(
        "'S' AS table_schema",
        "'A' AS table_name",
        "DATE '2024-01-01' + day AS seen_on",
        "id + shift AS record_id",
    )
    shares_df = content.changed_share(
        records_df.drop("record_id").distinct(), records_df
    )
    assert rows(shares_df, "seen_on", "changed_share") == [
        (date(2024, 1, 2), 0),
        (date(2024, 1, 3), pytest.approx(0.4, abs=0.05)),
        (date(2024, 1, 4), 1),
    ]
    redundancy = content.object_redundancy(records_df, "record_id").first()
    assert (redundancy.distinct_rows, redundancy.distinct_records) == pytest.approx(
        (225_000, 225_000), rel=0.05
    )


def fit_cost_model(spark, work: list[tuple[int, int]]) -> tuple:
    defaults = {"db_name": "D", "scheduler_session_id": 1, "method": "WORKER_SYNC"}
    slots = [
        {"partition_id": i, "task_count": count, "task_bytes": size_gb * 10**9}
        for i, (count, size_gb) in enumerate(work)
    ]
    end_events = [
        {
            "partition_id": i,
            "log_id": i,
            "create_ts": january_timestamp(1)
            + timedelta(seconds=30 + 2 * count + 0.5 * size_gb),
        }
        for i, (count, size_gb) in enumerate(work)
    ]
    slots_df = create_dataframe(
        spark, WORKER_SLOTS_SCHEMA, slots, create_ts=january_timestamp(1), **defaults
    )
    return tuple(
        models.fit_copy_cost(
            slots_df,
            create_dataframe(
                spark, RUN_LOG_SCHEMA, end_events, status="END", **defaults
            ),
        ).first()
    )


def test_cost_model_recovers_known_coefficients(spark):
    assert fit_cost_model(spark, [(1, 5), (9, 0), (4, 70), (2, 2)]) == pytest.approx(
        (4, 30, 2, 0.5, 0), abs=1e-9
    )


@pytest.mark.parametrize(
    "work",
    [
        [],
        [(1, 5), (2, 9)],
        [(3, 1), (3, 2), (3, 7)],
        [(1, 3), (2, 6), (7, 21), (9, 27)],
    ],
)
def test_underdetermined_cost_model_returns_nulls(spark, work):
    assert fit_cost_model(spark, work) == (len(work), None, None, None, None)


def test_predictions_cover_latest_run_and_meet_baseline_accuracy(spark, medium_dir):
    baseline = query_expected_rows(
        f"""WITH {LOG_CTES}, aged AS (FROM listed JOIN runs USING (db_name, run_id))
            SELECT {OBJECT_KEY}, max(run_id), count(DISTINCT age) - 1 AS earlier, bool_or(age = 0 AND action = 'CREATE'),
                count(DISTINCT age) FILTER (age > 0 AND action = 'CREATE' AND curr_table_version > 1) / earlier
            FROM aged GROUP BY {OBJECT_KEY} HAVING min(age) = 0 AND earlier > 0""",
        medium_dir,
    )
    predictions = rows(insights.predict_object_changes(spark, medium_dir))
    assert [row[:-1] for row in predictions] == [row[:-1] for row in baseline]
    assert all(0 <= row[-1] <= 1 for row in predictions)
    model_mse, baseline_mse = (
        sum((row[-1] - row[-2]) ** 2 for row in results) / len(results)
        for results in (predictions, baseline)
    )
    assert model_mse <= baseline_mse + 0.01


def test_predictions_are_unchanged_when_history_spans_multiple_bitmasks(
    spark, awkward_dir, monkeypatch
):
    single_mask_predictions = rows(insights.predict_object_changes(spark, awkward_dir))
    monkeypatch.setattr(prediction, "RUNS_PER_MASK", 3)
    assert (
        rows(insights.predict_object_changes(spark, awkward_dir))
        == single_mask_predictions
        != []
    )


def test_predictions_learn_weekly_seasonality_without_label_leakage(spark):
    def predict(last_changed_group: int) -> list[tuple]:
        log_rows = [
            {
                "table_name": str(table_id),
                "run_id": epoch_millis(january_timestamp(day)),
                "action": (
                    "CREATE"
                    if table_id % 7 == (last_changed_group if day == 30 else day % 7)
                    else "REFERENCE"
                ),
            }
            for day in range(1, 31)
            for table_id in range(70)
        ]
        history_df = create_dataframe(
            spark,
            OBJECT_LOG_SCHEMA,
            log_rows,
            db_name="D",
            table_schema="S",
            curr_table_version=2,
        )
        return rows(
            prediction.predict_changes(history_df),
            "table_name",
            "probability",
            "changed",
        )

    seasonal_rows = predict(30 % 7)
    anomalous_rows = predict(5)
    assert (
        sum((probability - changed) ** 2 for _, probability, changed in seasonal_rows)
        / 70
        < 0.02
    )
    assert [row[1] for row in anomalous_rows] == pytest.approx(
        [row[1] for row in seasonal_rows]
    )


def test_failures_are_clustered_by_cause(spark):
    # These error messages are synthetic. The last cause appears only at the end of the log.
    causes = [
        "table {name} is no longer shared",
        "no right to read {name}",
        "statement ran out of time after {number} s",
        "unknown storage class {word} was asked for",
        "quota of {number} files exceeded in '{word} {word}'",
    ]
    rng, failures = Random(4), []
    for i, cause in enumerate(causes):
        for _ in range(10 * (i + 1)):
            name = rng.choice(["A.B", "crm.open_orders", "PRICE_2", "X.Y Z2"])
            message = cause.format(
                name=name,
                number=rng.randrange(999),
                word=rng.choice(["cold", "warm", "deep"]),
            )
            day = 30 if cause == causes[-1] else rng.randrange(1, 20)
            failures.append(
                {
                    "log_id": len(failures),
                    "create_ts": january_timestamp(day),
                    "message": f"\r09:00:00 err.message: {message}",
                }
            )
    failures.append({"log_id": -1, "create_ts": january_timestamp(1), "message": ""})
    clusters_df = clusters.failure_clusters(
        create_dataframe(spark, RUN_LOG_SCHEMA, failures, db_name="D", status="FAILURE")
    )
    assert rows(clusters_df, "failure_count", "left(cause, 12)", "is_new") == [
        (1, "<none>", False),
        (10, "table <name>", False),
        (20, "no right to ", False),
        (30, "statement ra", False),
        (40, "unknown stor", False),
        (50, "quota of <nu", True),
    ]
