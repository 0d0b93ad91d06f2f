"""Day-over-day comparison of object content.

``listings`` has one row per object and day (``seen_on``), and ``rows`` holds each object's full content per day.
Windows are partitioned by object with one row per day, so partition size is bounded by the number of days.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.hashing import row_hash
from snapledger.functions.sql import aliased_exprs, quoted
from snapledger.operators.fingerprints import group_fingerprints, get_payload_schema
from snapledger.operators.skew import join_lookup
from snapledger.schemas import NAME_KEY
from snapledger.session import freeze

OBJECT_DAY = (*NAME_KEY, "seen_on")
OBJECT_DAY_WINDOW = "OVER (PARTITION BY table_schema, table_name ORDER BY seen_on)"

# Log2 of the sketch sizes. Standard errors: 0.8% for distinct counts, and at most 0.011 for the changed fraction.
_DISTINCT_SKETCH_BITS = 14
_OVERLAP_SKETCH_BITS = 11


def find_duplicate_content(listings: DataFrame, rows: DataFrame) -> DataFrame:
    """Fingerprint each listing, and add the number of listings with the same content and its first-seen date."""
    fingerprints = freeze(
        group_fingerprints(rows, OBJECT_DAY, listings.select(*OBJECT_DAY))
    )
    stats = fingerprints.groupBy("fingerprint").agg(
        *aliased_exprs(equal_count="count(*)", first_seen_on="min(seen_on)")
    )
    return join_lookup(fingerprints, stats, ["fingerprint"]).select(
        *fingerprints.columns, "equal_count", "first_seen_on"
    )


def evaluate_timestamp_feed(listings: DataFrame, rows: DataFrame) -> DataFrame:
    """Compare catalog timestamp changes with fingerprint changes between consecutive listings of each object.

    The verdict on a timestamp-based feed is ``caught`` (true positive), ``missed`` (false negative), ``wasted``
    (false positive) or ``quiet`` (true negative).
    """
    return (
        group_fingerprints(rows, OBJECT_DAY, listings)
        .selectExpr(
            *OBJECT_DAY,
            f"lag(seen_on) {OBJECT_DAY_WINDOW} AS previous_on",
            "table_type",
            f"last_altered IS DISTINCT FROM lag(last_altered) {OBJECT_DAY_WINDOW} AS time_changed",
            f"fingerprint <> lag(fingerprint) {OBJECT_DAY_WINDOW} AS content_changed",
        )
        .filter("previous_on IS NOT NULL")
        .selectExpr(
            "*",
            """CASE WHEN content_changed THEN if(time_changed, 'caught', 'missed')
                    ELSE if(time_changed, 'wasted', 'quiet') END AS verdict""",
        )
    )


def row_diff(
    listings: DataFrame,
    rows: DataFrame,
    before_date: date | None,
    after_date: date | None,
) -> DataFrame:
    """Return the distinct rows whose counts differ between two dates, for objects listed on both.

    No primary key is needed: rows are compared by value, so an update appears as one delete and one insert.
    """
    is_before_date, is_after_date = (
        F.col("seen_on") == F.lit(day) for day in (before_date, after_date)
    )
    counts = (
        F.count_if(is_before_date).alias("count_before"),
        F.count_if(is_after_date).alias("count_after"),
    )
    row_counts = (
        rows.filter(is_before_date | is_after_date)
        .groupBy(*map(quoted, rows.drop("seen_on").columns))
        .agg(*counts)
    )
    common_objects = (
        listings.groupBy(*NAME_KEY)
        .agg(*counts)
        .filter("count_before > 0 AND count_after > 0")
    )
    return join_lookup(
        row_counts.filter("count_before <> count_after"),
        common_objects.select(*NAME_KEY),
        NAME_KEY,
        "inner",
    )


def object_redundancy(rows: DataFrame, id_column: str) -> DataFrame:
    """Return each object's row count across all days, with approximate distinct counts of rows and ``id_column``."""

    def approx_distinct_sql(column: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({column}, {_DISTINCT_SKETCH_BITS}))"

    return (
        rows.select(
            *OBJECT_DAY,
            id_column,
            row_hash(get_payload_schema(rows, OBJECT_DAY)).alias("row_hash"),
        )
        .groupBy(*NAME_KEY)
        .agg(
            *aliased_exprs(
                day_count="bigint(size(collect_set(seen_on)))",
                row_count="count(*)",
                distinct_rows=approx_distinct_sql("row_hash"),
                distinct_records=approx_distinct_sql(id_column),
            )
        )
    )


def changed_share(listings: DataFrame, rows: DataFrame) -> DataFrame:
    """Estimate the Jaccard distance between the distinct rows of each object's consecutive listings.

    Each day is aggregated into a fixed-size theta sketch, so this needs a single scan and no row-level join.
    Identical sets give exactly 0.
    """
    sketches = (
        rows.select(
            *OBJECT_DAY,
            row_hash(get_payload_schema(rows, OBJECT_DAY)).alias("row_hash"),
        )
        .unionByName(listings.select(*OBJECT_DAY), allowMissingColumns=True)
        .groupBy(*OBJECT_DAY)
        .agg(
            *aliased_exprs(
                listed="bool_or(row_hash IS NULL)",
                rows_after="count(row_hash)",
                after=f"theta_sketch_agg(row_hash, {_OVERLAP_SKETCH_BITS})",
            )
        )
        .filter("listed")
    )
    return (
        sketches.selectExpr(
            "*",
            f"lag(seen_on) {OBJECT_DAY_WINDOW} AS previous_on",
            f"lag(rows_after) {OBJECT_DAY_WINDOW} AS rows_before",
            f"lag(after) {OBJECT_DAY_WINDOW} AS before",
        )
        .filter("previous_on IS NOT NULL")
        .selectExpr(
            "*",
            "theta_sketch_estimate(theta_difference(before, after)) AS lost",
            "theta_sketch_estimate(theta_difference(after, before)) AS gained",
            "theta_sketch_estimate(theta_intersection(before, after)) AS kept",
        )
        .selectExpr(
            *OBJECT_DAY,
            "previous_on",
            "rows_before",
            "rows_after",
            "coalesce(try_divide(lost + gained, lost + gained + kept), 0D) AS changed_share",
        )
    )
