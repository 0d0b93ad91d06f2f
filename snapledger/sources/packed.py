"""Source databases whose objects share one row schema and are packed into a single table."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.functions.hashing import row_schema
from snapledger.functions.sql import aliased_exprs, in_list_sql, struct_sql
from snapledger.operators.fingerprints import group_fingerprints, get_payload_schema
from snapledger.schemas import NAME_KEY
from snapledger.session import freeze, is_small, create_small_df
from snapledger.sources.base import ObjectName, Source
from snapledger.sources.records import read_table
from snapledger.storage.snapshots import (
    LOCATION_LEVELS_SCHEMA,
    LOCATION_LEVELS,
    SnapshotFolder,
    parse_location,
    get_safe_partition_columns,
)


class PackedSource(Source):
    """A source whose objects are all scanned in one pass and copied in one write.

    Args:
        listing_df: One row per object: ``table_schema``, ``table_name``, ``table_type`` and ``last_altered``.
        rows: ``table_schema``, ``table_name`` and the payload columns. A listed object without rows is empty, and
            rows of unlisted objects are ignored.
        checked: SQL predicate on schema and table name that selects the objects to fingerprint.
        clustered: Whether the files behind ``rows`` are already clustered by object, so copying needs no shuffle.
        partition_by: The partition columns for every snapshot.
    """

    def __init__(
        self,
        listing_df: DataFrame,
        rows: DataFrame,
        checked: str = "true",
        clustered: bool = False,
        partition_by: Sequence[str] = (),
    ):
        self.listing = listing_df
        self.rows = rows
        self._checked = checked
        self._clustered = clustered
        self._payload = get_payload_schema(rows, NAME_KEY)
        self._row_schema = row_schema(self._payload)
        self._layout = get_safe_partition_columns(self._payload, partition_by)

    def inventory(self) -> DataFrame:
        return self.listing.selectExpr(
            *NAME_KEY, "table_type", "CAST(NULL AS bigint) AS bytes", "last_altered"
        )

    def fingerprints(self, names: Sequence[ObjectName] | None = None) -> DataFrame:
        if names is None:
            return group_fingerprints(
                self.rows, NAME_KEY, self.inventory(), self._checked
            )
        requested_df = self.inventory().join(
            self._frame_of(names), list(NAME_KEY), "left_semi"
        )
        return group_fingerprints(
            self._rows_near(names), NAME_KEY, requested_df, self._checked
        )

    def row_counts(self, names: Sequence[ObjectName]) -> DataFrame:
        counts_df = (
            self._rows_near(names)
            .groupBy(*NAME_KEY)
            .agg(*aliased_exprs(row_count="count(*)"))
        )
        return (
            self._frame_of(names)
            .join(counts_df, list(NAME_KEY), "left")
            .fillna({"row_count": 0})
        )

    def row_schema(self, name: ObjectName) -> str:
        return self._row_schema

    def partition_columns(self, name: ObjectName) -> tuple[str, ...]:
        return self._layout

    def packed(self, names: Collection[ObjectName] | None = None) -> DataFrame:
        """Return each row's ``table_schema`` and ``table_name``, with its payload in a ``row`` struct."""
        df = self.rows if names is None else self._rows_near(names)
        return df.selectExpr(*NAME_KEY, f"{struct_sql(self._payload.names)} AS row")

    def copy(
        self,
        locations: Mapping[ObjectName, str],
        snapshots: SnapshotFolder,
        parallelism: int,
    ) -> None:
        """Write the objects' snapshots. ``locations`` is one page of the work list, which bounds the broadcast size."""
        locations_df = create_small_df(
            self.rows.sparkSession,
            [
                (*name, *parse_location(location))
                for name, location in locations.items()
            ],
            f"table_schema string, table_name string, {LOCATION_LEVELS_SCHEMA}",
        )
        output_df = (
            self.packed(locations)
            .join(F.broadcast(locations_df), list(NAME_KEY))
            .drop(*NAME_KEY)
        )
        snapshots.write_many(
            output_df if self._clustered else self._regrouped(output_df),
            locations.values(),
            self._layout,
        )

    def _frame_of(self, names: Sequence[ObjectName]) -> DataFrame:
        return create_small_df(
            self.rows.sparkSession, names, "table_schema string, table_name string"
        )

    def _regrouped(self, df: DataFrame) -> DataFrame:
        """Repartition so that each small object is written to one file and large objects are split across tasks.

        A source that fits in one task needs no splitting. Its cost is dominated by file creation, which
        rebalancing would leave to a single task.
        """
        if is_small(self.rows):
            return df.repartition(
                self.rows.sparkSession.sparkContext.defaultParallelism, *LOCATION_LEVELS
            )
        return df.hint("rebalance", *LOCATION_LEVELS)

    def _rows_near(self, names: Collection[ObjectName]) -> DataFrame:
        """Return a superset of the rows for ``names``, using a pushdown filter that can skip other objects' files."""
        schemas = {schema for schema, _ in names}
        tables = {table for _, table in names}
        return self.rows.filter(
            f"{in_list_sql('table_schema', schemas)} AND {in_list_sql('table_name', tables)}"
        )


class _BatchScannedSource(PackedSource):
    """A packed source that shares one fingerprint scan with other sources. The scan runs on first use."""

    def __init__(
        self, listing_df: DataFrame, rows: DataFrame, scan_fn: Callable[[], DataFrame]
    ):
        super().__init__(listing_df, rows)
        self._scan = scan_fn

    def fingerprints(self, names: Sequence[ObjectName] | None = None) -> DataFrame:
        if names is not None:
            return super().fingerprints(names)
        return self._scan().selectExpr("*", "CAST(NULL AS bigint) AS bytes")


@dataclass
class DailyExports:
    """Daily exports of a packed source. Both tables store the export date in ``seen_on``."""

    listings: DataFrame
    rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "DailyExports":
        return cls(
            read_table(spark, data_dir, "source_objects"),
            read_table(spark, data_dir, "source_rows"),
        )

    @cached_property
    def days(self) -> list[date]:
        """The days that have a listing, in ascending order."""
        return sorted(
            row.seen_on for row in self.listings.select("seen_on").distinct().collect()
        )

    @property
    def first_day(self) -> date | None:
        return min(self.days, default=None)

    @property
    def last_day(self) -> date | None:
        return max(self.days, default=None)

    def on(self, day: date | None, checked: str = "true") -> PackedSource:
        """Return the source as exported on ``day``. It is empty if there is no export for that day."""
        return PackedSource(
            _filter_by_day(self.listings, day), _filter_by_day(self.rows, day), checked
        )

    def scanned(self, days: Sequence[date]) -> list[PackedSource]:
        """Return one source per day. Past exports are immutable, so they are all fingerprinted in a single pass."""
        day_filter = F.col("seen_on").isin(list(days))

        @cache
        def compute_fingerprints() -> DataFrame:
            return freeze(
                group_fingerprints(
                    self.rows.filter(day_filter),
                    [*NAME_KEY, "seen_on"],
                    self.listings.filter(day_filter),
                )
            )

        def build_source(day: date) -> PackedSource:
            return _BatchScannedSource(
                _filter_by_day(self.listings, day),
                _filter_by_day(self.rows, day),
                lambda: _filter_by_day(compute_fingerprints(), day),
            )

        return [build_source(day) for day in days]


def _filter_by_day(rows: DataFrame, day: date | None) -> DataFrame:
    return rows.filter(F.col("seen_on") == F.lit(day)).drop("seen_on")
