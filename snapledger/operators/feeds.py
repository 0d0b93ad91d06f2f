"""Change feeds: lists of object copy requests that let a sync avoid a full scan of the source.

A feed has the columns ``db_name``, ``table_schema``, ``table_name``, ``bytes``, ``request_id`` and
``request_ts``.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.hashing import request_id
from snapledger.functions.sql import aliased_exprs
from snapledger.functions.times import (
    NO_HISTORY_TIMESTAMP,
    elapsed_seconds,
    local_to_instant,
    instant,
    wall_clock,
)
from snapledger.operators.history import IS_CREATED
from snapledger.operators.ordered import (
    GroupedRows,
    RunningAggregate,
    asof_join_forward,
    apply_per_group,
)
from snapledger.operators.skew import max_by_key, join_lookup, join_summary
from snapledger.schemas import DATABASE_KEY, NAME_KEY, OBJECT, SYSTEM_SCHEMA

# Predicate for feed rows with a non-null object key, request id and timestamp.
IS_COMPLETE_REQUEST = " AND ".join(
    f"{column} IS NOT NULL" for column in (*OBJECT, "request_id", "request_ts")
)

# Columns that identify a delivery, in the sort order used to pick the latest one.
DELIVERY = ("ingestion_ts", "notification_ts", "delivery_version", "resource_id")


@dataclass(frozen=True)
class Provider:
    """A data provider that sends delivery notifications: the schema it populates and its local time zone."""

    schema: str
    time_zone: str


def as_requests(objects: DataFrame, now: datetime) -> DataFrame:
    """Convert ``objects`` to requests at ``now``, with ids that change if and only if ``last_altered`` changes."""
    return objects.withColumns(
        {
            "request_id": request_id(*NAME_KEY, "last_altered"),
            "request_ts": instant(now),
        }
    )


def catalog_change_feed(inventory: DataFrame, now: datetime) -> DataFrame:
    """Build a feed from catalog timestamps. No data is read, so views whose base tables changed are missed."""
    return as_requests(inventory.filter(f"table_schema <> '{SYSTEM_SCHEMA}'"), now)


def dependency_feed(
    states: DataFrame, latest_records: DataFrame, now: datetime
) -> DataFrame:
    """Build a feed of objects whose ``input_state`` is null or has changed since the copy in ``latest_records``.

    The request id is derived from the state and the requested version. The log therefore needs no extra column,
    and an object that reverts to an earlier state is requested again.
    """
    last_copies = latest_records.selectExpr(
        *OBJECT, "request_id AS served", "curr_table_version AS version"
    )
    matches_last_copy = request_id(*NAME_KEY, "input_state", "version").eqNullSafe(
        F.col("served")
    )
    is_current = F.col("input_state").isNotNull() & matches_last_copy
    next_request_id = request_id(*NAME_KEY, "input_state", "coalesce(version + 1, 1)")
    stale_objects = states.join(last_copies, list(OBJECT), "left").filter(~is_current)
    return stale_objects.select(
        *OBJECT,
        "bytes",
        next_request_id.alias("request_id"),
        instant(now).alias("request_ts"),
    )


def mark_new_requests(catalog_feed: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``is_new``: true if the object was never logged with this ``last_altered`` (null-safe comparison)."""
    logged = log.selectExpr(
        *OBJECT, "struct(source_commit_ts AS at) AS altered", "true AS logged"
    ).distinct()
    return (
        catalog_feed.selectExpr("*", "struct(last_altered AS at) AS altered")
        .join(logged, [*OBJECT, "altered"], "left")
        .selectExpr(
            *OBJECT, "bytes", "request_id", "request_ts", "logged IS NULL AS is_new"
        )
    )


def get_latest_deliveries(notifications: DataFrame, provider: Provider) -> DataFrame:
    """Return the latest delivery per view, with its ingestion instant as ``request_ts``. Supports streaming input."""
    valid_notifications = notifications.filter(
        "view_name IS NOT NULL AND ingestion_ts IS NOT NULL"
    )
    latest_deliveries = max_by_key(
        valid_notifications, [*DATABASE_KEY, "view_name"], DELIVERY
    )
    return latest_deliveries.withColumn(
        "request_ts", local_to_instant("ingestion_ts", provider.time_zone)
    )


def latest_notifications(
    notifications: DataFrame, provider: Provider, since: datetime
) -> DataFrame:
    """Build the delta feed: each view's latest delivery ingested at or after ``since`` (provider local time)."""
    return _delivery_feed(
        notifications.filter(F.col("ingestion_ts") >= wall_clock(since)), provider
    )


def bootstrap_feed(
    notifications: DataFrame, inventory: DataFrame, provider: Provider, before: datetime
) -> DataFrame:
    """Build the initial-load feed: the latest delivery ingested ``before`` a cutoff for each view in the source."""
    feed = _delivery_feed(
        notifications.filter(F.col("ingestion_ts") < wall_clock(before)), provider
    )
    return feed.join(inventory, list(OBJECT), "left_semi").select(*feed.columns)


def classify_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Add the database's ``high_water_mark`` and a ``status``: invalid, logged, behind_mark or pending.

    The watermark is the latest source commit time in the log. It is shared by all objects in a database, so a
    late-arriving request can fall behind it without ever being served.
    """
    watermarks = log.groupBy(*DATABASE_KEY).agg(
        *aliased_exprs(high_water_mark="max(source_commit_ts)")
    )
    served_ids = log.selectExpr(
        *DATABASE_KEY, "request_id", "true AS served"
    ).distinct()
    status = f"""CASE WHEN NOT ({IS_COMPLETE_REQUEST}) THEN 'invalid'
                      WHEN served THEN 'logged'
                      WHEN request_ts <= high_water_mark THEN 'behind_mark'
                      ELSE 'pending' END"""
    with_watermark = join_summary(
        requests,
        watermarks,
        DATABASE_KEY,
        spread_by=[*NAME_KEY, "request_id", "request_ts"],
    )
    return (
        join_lookup(with_watermark, served_ids, [*DATABASE_KEY, "request_id"])
        .withColumn(
            "high_water_mark",
            F.coalesce("high_water_mark", instant(NO_HISTORY_TIMESTAMP)),
        )
        .selectExpr(*requests.columns, "high_water_mark", f"{status} AS status")
    )


def pending_requests(
    feed: DataFrame, log: DataFrame, use_watermark: bool = True
) -> DataFrame:
    """Return the requests that a delta sync must serve, at most one per object.

    The feed is deduplicated to the latest request per object *before* served requests are removed. Otherwise,
    the next sync would pick up a superseded request.
    """
    status_filter = "status = 'pending'" if use_watermark else "status <> 'logged'"
    return (
        classify_requests(_get_latest_requests(feed), log)
        .filter(status_filter)
        .selectExpr(
            *OBJECT, "false AS check_fingerprint", "bytes", "request_id", "request_ts"
        )
    )


def unserved_requests(
    feed: DataFrame, log: DataFrame, use_watermark: bool = True
) -> DataFrame:
    """Like :func:`pending_requests`, for the feed and log of a single database, where the watermark is a scalar."""
    served_ids = log.selectExpr("request_id AS served")
    requests = _get_latest_requests(feed).join(
        served_ids, F.expr("request_id = served"), "left_anti"
    )
    if not use_watermark:
        return requests
    watermark = F.coalesce(
        log.agg(F.max("source_commit_ts")).scalar(), instant(NO_HISTORY_TIMESTAMP)
    )
    return requests.filter(F.col("request_ts") > watermark)


def uncopied_deliveries(feed: DataFrame, log: DataFrame) -> DataFrame:
    """Like :func:`pending_requests`, for a log whose request ids were generated externally and cannot be matched.

    ``feed`` has one request per object. A request counts as served if a copy was requested at or after its time.
    """
    watermarks = log.groupBy(*DATABASE_KEY).agg(
        *aliased_exprs(mark="max(source_commit_ts)")
    )
    last_served = (
        log.filter(IS_CREATED)
        .groupBy(*OBJECT)
        .agg(*aliased_exprs(served_until="max(request_ts)"))
    )
    return (
        join_summary(
            feed.join(last_served, list(OBJECT), "left"),
            watermarks,
            DATABASE_KEY,
            spread_by=NAME_KEY,
        )
        .filter(
            F.col("request_ts")
            > F.greatest(
                F.coalesce("mark", instant(NO_HISTORY_TIMESTAMP)), "served_until"
            )
        )
        .selectExpr(
            *OBJECT, "false AS check_fingerprint", "bytes", "request_id", "request_ts"
        )
    )


def fulfilment_lag(feed: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the lag between each request and the next copy of its object.

    The ``outcome`` is served if that copy has the request's id, covered if it was made for another reason,
    and open if there is no such copy yet.
    """
    requests = (
        feed.filter(IS_COMPLETE_REQUEST)
        .groupBy(*OBJECT, "request_id")
        .agg(*aliased_exprs(request_ts="min(request_ts)"))
    )
    copies = log.filter(f"{IS_CREATED} AND target_commit_ts IS NOT NULL")
    match_columns = ["target_commit_ts", "curr_table_version", "run_id", "request_id"]
    return asof_join_forward(
        requests, copies, OBJECT, "request_ts", match_columns, strict=False
    ).select(
        *OBJECT,
        "request_id",
        "request_ts",
        *aliased_exprs(
            copied_version="match.curr_table_version",
            copied_ts="match.target_commit_ts",
        ),
        elapsed_seconds("request_ts", "match.target_commit_ts").alias("lag_seconds"),
        *aliased_exprs(outcome="""CASE WHEN match IS NULL THEN 'open'
                            WHEN match.request_id = request_id THEN 'served'
                            ELSE 'covered' END"""),
    )


def delivery_gaps(notifications: DataFrame) -> DataFrame:
    """Return ranges of missing delivery versions, with the time of the notification that revealed each gap."""
    view_keys = [*DATABASE_KEY, "view_name"]
    versioned = notifications.filter(
        "view_name IS NOT NULL AND delivery_version IS NOT NULL"
    )
    versions = versioned.groupBy(*view_keys, "delivery_version").agg(
        *aliased_exprs(noticed_ts="min(notification_ts)")
    )

    def add_previous_version(view_groups: GroupedRows, df: DataFrame) -> DataFrame:
        return view_groups.before(
            df,
            ["delivery_version"],
            previous=RunningAggregate("max", "delivery_version"),
        )

    return (
        apply_per_group(versions, view_keys, add_previous_version, sized_by=versioned)
        .filter("previous + 1 < delivery_version")
        .selectExpr(
            *view_keys,
            "previous + 1 AS first_missing",
            "delivery_version - 1 AS last_missing",
            "noticed_ts",
        )
    )


def _get_latest_requests(feed: DataFrame) -> DataFrame:
    return max_by_key(
        feed.filter(IS_COMPLETE_REQUEST), OBJECT, ["request_ts", "request_id", "bytes"]
    )


def _delivery_feed(notifications: DataFrame, provider: Provider) -> DataFrame:
    return get_latest_deliveries(notifications, provider).select(
        *DATABASE_KEY,
        *aliased_exprs(table_name="view_name"),
        F.lit(provider.schema).alias("table_schema"),
        *aliased_exprs(bytes="CAST(NULL AS bigint)"),
        request_id(*DELIVERY).alias("request_id"),
        "request_ts",
        "notification_ts",
        "delivery_version",
        "resource_id",
    )
