"""Read a set of snapshots as a database, using the objects' original names."""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.errors import ObjectNotFound
from snapledger.functions.sql import aliased_exprs, quoted
from snapledger.schemas import NAME_KEY
from snapledger.session import pages, create_small_df, union_in_stages
from snapledger.storage.snapshots import (
    LOCATION_LEVELS_SCHEMA,
    LOCATION_LEVELS,
    STORAGE_COLUMNS,
    STORAGE_SCHEMA,
    Snapshot,
    SnapshotFolder,
    parse_location,
    aggregate_by_location,
)

LISTING_SCHEMA = f"""
    db_name string, table_schema string, table_name string, run_id bigint, namespace string,
    snapshot_name string, bytes bigint, version int, store_root string, {STORAGE_SCHEMA}
"""

_NAME_LOOKUP_SCHEMA = (
    f"{LOCATION_LEVELS_SCHEMA}, table_schema string, table_name string, version int"
)
_PROFILE_SCHEMA = """
    location string,
    columns array<struct<column_position int, column_name string, data_type string, filled_count bigint>>
"""


class Database:
    """A consistent, read-only set of tables: one run of a store, or the tables published by a target.

    Attributes:
        listing: One row per name, mapping it to its snapshot; see ``LISTING_SCHEMA``. A null ``store_root``
            defaults to ``root``, so a folder containing both the snapshots and the listing is relocatable.
        entries: The listing columns needed to read each snapshot, with ``store_root`` resolved.
    """

    def __init__(self, listing: DataFrame, root: str):
        self.listing = listing
        self._spark = listing.sparkSession
        self.entries = listing.select(
            *NAME_KEY,
            "version",
            F.coalesce("store_root", F.lit(root)).alias("store_root"),
            *STORAGE_COLUMNS,
        )

    def table(self, table_schema: str, table_name: str) -> DataFrame:
        """Read one object as a DataFrame. Names must match exactly."""
        entry = self.entries.filter(
            (F.col("table_schema") == table_schema)
            & (F.col("table_name") == table_name)
        ).first()
        if entry is None:
            raise ObjectNotFound(f"no object {table_schema}.{table_name}")
        return SnapshotFolder(self._spark, entry.store_root).read(Snapshot.of(entry))

    def scans(self) -> Iterator[DataFrame]:
        """Yield all rows, one DataFrame per schema group: ``table_schema``, ``table_name``, ``version``, ``row``."""
        for names_df, df in self._scans():
            yield df.join(F.broadcast(names_df), list(LOCATION_LEVELS)).select(
                *NAME_KEY, "version", "row"
            )

    def summary(self, **metrics: tuple[str, str]) -> DataFrame:
        """Return the listing with each object's ``row_count`` and any extra ``metrics``, computed from the snapshots.

        Each metric pairs a SQL aggregate over the fields of ``row`` with its type: ``total=("sum(row.price)", "double")``.
        """
        metrics = {"row_count": ("count(*)", "bigint"), **metrics}
        aggregates = aliased_exprs(
            **{
                name: f"CAST({sql} AS {data_type})"
                for name, (sql, data_type) in metrics.items()
            }
        )
        schema = ", ".join(
            [
                "location string",
                *(f"{name} {data_type}" for name, (_, data_type) in metrics.items()),
            ]
        )
        metrics_df = union_in_stages(
            aggregate_by_location(df, *aggregates) for _, df in self._scans()
        )
        metrics_df = (
            create_small_df(self._spark, [], schema)
            if metrics_df is None
            else metrics_df
        )
        return self.listing.join(metrics_df, "location", "left").fillna(
            {"row_count": 0}
        )

    def columns(self) -> DataFrame:
        """Return one row per object and column, with its 1-based position, name, data type and non-null count."""

        def profile_columns(df: DataFrame) -> DataFrame:
            column_stats = (
                F.struct(
                    F.lit(position).alias("column_position"),
                    F.lit(field.name).alias("column_name"),
                    F.lit(field.dataType.simpleString()).alias("data_type"),
                    *aliased_exprs(filled_count=f"count(row.{quoted(field.name)})"),
                )
                for position, field in enumerate(df.schema["row"].dataType, 1)
            )
            return aggregate_by_location(df, F.array(*column_stats).alias("columns"))

        # Add an all-null row per snapshot so empty snapshots appear in the result. It does not affect the counts.
        profiles_df = union_in_stages(
            profile_columns(
                df.unionByName(
                    names_df.select(*LOCATION_LEVELS), allowMissingColumns=True
                )
            )
            for names_df, df in self._scans()
        )
        profiles_df = (
            create_small_df(self._spark, [], _PROFILE_SCHEMA)
            if profiles_df is None
            else profiles_df
        )
        return self.entries.join(profiles_df, "location").selectExpr(
            *NAME_KEY, "version", "inline(columns)"
        )

    def _scans(self) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield a name lookup and the data for each scan. Each lookup comes from one page, bounding its broadcast size."""
        for page in pages(self.entries):
            lookups_by_store = defaultdict(dict)
            for entry in page:
                lookup_row = (
                    *parse_location(entry.location),
                    entry.table_schema,
                    entry.table_name,
                    entry.version,
                )
                lookups_by_store[entry.store_root][Snapshot.of(entry)] = lookup_row
            for store_root, lookup in lookups_by_store.items():
                for snapshots, df in SnapshotFolder(self._spark, store_root).scans(
                    lookup
                ):
                    yield create_small_df(
                        self._spark,
                        [lookup[snapshot] for snapshot in snapshots],
                        _NAME_LOOKUP_SCHEMA,
                    ), df
