"""Log analytics: clustering, trend forecasting, cost modeling and anomaly detection."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators import clusters, models, prediction
from snapledger.queries.terms_sql import OBJECT_KEY, SLOT_ENDS_CTE
from snapledger.sources.records import read_table

# Given symmetric edges ``links`` (a, b), label each linked node with the minimum node in its connected component.
_CONNECTED_COMPONENTS_CTES = """
    reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
    components AS (SELECT a AS node, min(b) AS least FROM reach GROUP BY a)
"""


def co_change_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group objects that change together and should therefore be copied and rolled back together."""
    return clusters.co_change_groups(read_table(spark, data_dir, "object_log"))


CO_CHANGE_GROUPS_SQL = f"""
WITH RECURSIVE objects AS (
    SELECT {OBJECT_KEY}, struct_pack({OBJECT_KEY}) AS node, list(DISTINCT run_id) AS changes
    FROM object_log WHERE action = 'CREATE' AND curr_table_version > 1 GROUP BY ALL HAVING len(changes) >= 3
),
links AS (
    SELECT x.node AS a, y.node AS b FROM objects x JOIN objects y USING (db_name, table_schema)
    WHERE x.table_name <> y.table_name
        AND 5 * len(list_intersect(x.changes, y.changes)) >= 4 * len(list_distinct(x.changes || y.changes))
),
{_CONNECTED_COMPONENTS_CTES}
SELECT {OBJECT_KEY}, len(changes) AS change_count, least.table_name AS group_name,
    count(*) OVER (PARTITION BY least) AS group_size
FROM objects JOIN components USING (node)
"""


def shared_content_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group objects that share content, directly or transitively, across names and databases."""
    return clusters.shared_content_groups(read_table(spark, data_dir, "object_log"))


SHARED_CONTENT_GROUPS_SQL = f"""
WITH RECURSIVE held AS (
    SELECT DISTINCT struct_pack({OBJECT_KEY}) AS node, target_fingerprint FROM object_log WHERE target_row_count > 0
),
links AS (SELECT x.node AS a, y.node AS b FROM held x JOIN held y USING (target_fingerprint) WHERE x.node <> y.node),
{_CONNECTED_COMPONENTS_CTES}
SELECT node.db_name, node.table_schema, node.table_name,
    least.db_name AS group_db, least.table_schema AS group_schema, least.table_name AS group_name,
    count(*) OVER members AS group_size, count(DISTINCT node.db_name) OVER members AS database_count
FROM components WINDOW members AS (PARTITION BY least)
"""


def cluster_failure_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster free-text error messages by recurring cause to surface new failure modes."""
    return clusters.failure_clusters(read_table(spark, data_dir, "run_log"))


def fit_copy_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-object and per-gigabyte copy costs from past syncs to validate the fixed load-balancing weights."""
    return models.fit_copy_cost(
        read_table(spark, data_dir, "worker_slots"),
        read_table(spark, data_dir, "run_log"),
    )


FIT_COPY_COST_MODEL_SQL = f"""
WITH {SLOT_ENDS_CTE},
samples AS (
    SELECT micros / 1e6 AS y, task_count::double AS n, coalesce(task_bytes, 0) / 1e9 AS g
    FROM slot_ends WHERE method = 'WORKER_SYNC' AND micros IS NOT NULL
),
fit AS (
    SELECT count(*) AS sample_count, var_pop(n) * var_pop(g) AS spread, spread - covar_pop(n, g) ** 2 AS free,
        if(free > 1e-12 * spread, free, NULL) AS det,
        (covar_pop(n, y) * var_pop(g) - covar_pop(g, y) * covar_pop(n, g)) / det AS per_object,
        (covar_pop(g, y) * var_pop(n) - covar_pop(n, y) * covar_pop(n, g)) / det AS per_gb,
        avg(y) - per_object * avg(n) - per_gb * avg(g) AS base
    FROM samples
)
SELECT sample_count, base AS base_seconds, per_object AS seconds_per_object, per_gb AS seconds_per_gb,
    (SELECT sqrt(avg((y - base - per_object * n - per_gb * g) ** 2)) FROM samples) AS rmse
FROM fit
"""


def predict_object_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each object's probability of changing in the latest run, using a model trained on earlier runs."""
    return prediction.predict_changes(read_table(spark, data_dir, "object_log"))


def forecast_object_growth(
    spark: SparkSession,
    data_dir: str,
    forecast_ts: datetime = datetime(2024, 12, 7, tzinfo=UTC),
) -> DataFrame:
    """Forecast each object's size at ``forecast_ts`` for storage and runtime planning."""
    return models.forecast_growth(
        read_table(spark, data_dir, "object_log"), forecast_ts
    )


FORECAST_OBJECT_GROWTH_SQL = f"""
SELECT {OBJECT_KEY}, count(*) AS point_count, regr_slope(target_bytes, days) AS bytes_per_day,
    greatest(regr_intercept(target_bytes, days), 0) AS forecast_bytes
FROM (SELECT *, (epoch_us(target_commit_ts) - epoch_us(TIMESTAMP '2024-12-07')) / 86400e6 AS days FROM object_log)
WHERE action = 'CREATE' AND days IS NOT NULL AND target_bytes IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT target_commit_ts) >= 3
"""


def detect_suspect_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rollback candidates: versions that look truncated or duplicated given the object's typical growth."""
    return models.detect_row_count_anomalies(read_table(spark, data_dir, "object_log"))


DETECT_SUSPECT_DELIVERIES_SQL = f"""
WITH ratios AS (
    SELECT {OBJECT_KEY}, run_id, curr_table_version, (target_row_count + 1)
        / (lag(target_row_count) OVER (PARTITION BY {OBJECT_KEY} ORDER BY curr_table_version, run_id) + 1) AS ratio
    FROM object_log WHERE action = 'CREATE' AND target_row_count >= 0 QUALIFY ratio IS NOT NULL
),
usual AS (
    SELECT *, median(ratio) OVER objects AS usual_ratio FROM ratios
    WINDOW objects AS (PARTITION BY {OBJECT_KEY}) QUALIFY count(*) OVER objects >= 5
)
SELECT *, greatest(6 * median(abs(ratio - usual_ratio)) OVER (PARTITION BY {OBJECT_KEY}), 0.25) AS allowed_distance,
    abs(ratio - usual_ratio) - allowed_distance > 1e-9 AS suspect
FROM usual
"""
