"""Batched reads of Parquet tables, grouped by footer schema with one scan per group.

For a small table, planning a scan costs more than running it. Small tables that share a schema are therefore combined
into a packed source, where each row's file path identifies its table.
"""

import hashlib
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapledger.functions.sql import aliased_exprs, unique_column_name
from snapledger.schemas import BASE_TABLE, NAME_KEY
from snapledger.session import (
    PAGE_ROWS,
    UNION_WIDTH,
    run_concurrently,
    create_small_df,
    union_all,
    clone_session,
)
from snapledger.sources.base import ObjectName
from snapledger.sources.formats import StoredTable
from snapledger.sources.listing import path_depth, list_files
from snapledger.sources.packed import PackedSource
from snapledger.storage.files import escape_glob
from snapledger.storage.snapshots import LOCATION_LEVELS

# Spark has to read a whole file to fetch its footer. Above this size, scanning the table separately is cheaper.
SMALL_TABLE_BYTES = 64 << 20

_SPARK_SCHEMA_METADATA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True, eq=False)
class SchemaGroup:
    """Up to ``PAGE_ROWS`` Parquet tables with the same ``columns``, with partition columns last."""

    tables: Mapping[ObjectName, StoredTable]
    columns: StructType

    def packed(
        self, spark: SparkSession, names: list[ObjectName], checked: bool = True
    ) -> PackedSource:
        """Combine the named tables into one packed source, without listing the other tables' files."""
        tables = [self.tables[name] for name in names]
        first_table = tables[0]
        df = first_table.scan(spark, [table.path for table in tables], self.columns)
        uri_col = unique_column_name(df, "uri")
        listing_df = create_small_df(
            spark,
            [(*name, BASE_TABLE, None, self.tables[name].uri) for name in names],
            f"table_schema string, table_name string, table_type string, last_altered timestamp, {uri_col} string",
        )
        table_uri = F.substring_index(
            df.metadataColumn("_metadata")["file_path"],
            "/",
            path_depth(first_table.uri),
        )
        packed_df = (
            df.withColumn(uri_col, table_uri)
            .join(F.broadcast(listing_df.select(uri_col, *NAME_KEY)), uri_col)
            .drop(uri_col)
        )
        return PackedSource(
            listing_df,
            packed_df,
            str(checked),
            clustered=True,
            partition_by=first_table.partitions.names,
        )


def is_plain_parquet(table: StoredTable) -> bool:
    """Return whether the table's schema and row count can be determined from its Parquet footers alone."""
    has_overrides = table.declared.columns or table.declared.options
    return table.format == "parquet" and not has_overrides and table.state.bytes > 0


def group_tables_by_schema(
    spark: SparkSession, tables: Mapping[ObjectName, StoredTable]
) -> list[SchemaGroup]:
    """Group small Parquet tables that share a schema. Return no groups if they already fit in a single job."""
    small_table_names = {
        table.uri: name
        for name, table in tables.items()
        if is_plain_parquet(table) and table.state.bytes <= SMALL_TABLE_BYTES
    }
    if len(small_table_names) <= UNION_WIDTH:
        return []
    names_by_schema = defaultdict(list)
    for uri, schema_hash in _compute_schema_hashes(
        spark, [tables[name] for name in small_table_names.values()]
    ).collect():
        names_by_schema[
            schema_hash,
            tables[small_table_names[uri]].partitions.json(),
            path_depth(uri),
        ].append(small_table_names[uri])

    def build_group(names: tuple[ObjectName, ...]) -> SchemaGroup | None:
        first_table = tables[names[0]]
        file_schema = spark.read.parquet(
            escape_glob(first_table.path), recursiveFileLookup=True
        ).schema
        schema = StructType([*file_schema, *first_table.partitions])
        unreserved_names = {name.lower() for name in schema.names} - {
            *NAME_KEY,
            *LOCATION_LEVELS,
        }
        return (
            SchemaGroup({name: tables[name] for name in names}, schema)
            if len(unreserved_names) == len(schema)
            else None
        )

    pages = [
        page
        for names in names_by_schema.values()
        if len(names) > 1
        for page in batched(sorted(names), PAGE_ROWS)
    ]
    return list(filter(None, run_concurrently(spark, build_group, pages)))


def read_footer_row_counts(spark: SparkSession, tables: list[StoredTable]) -> DataFrame:
    """Return each Parquet table's ``row_count``, keyed by its list index as ``number``. Tasks read only the footers."""
    reader = (
        clone_session(spark, _AGGREGATE_PUSHDOWN_CONF)
        .read.schema("unread int")
        .option("recursiveFileLookup", True)
    )
    return union_all(
        reader.parquet(escape_glob(table.path)).selectExpr(
            f"{index} AS number", "count(*) AS row_count"
        )
        for index, table in enumerate(tables)
    )


def _compute_schema_hashes(spark: SparkSession, tables: list[StoredTable]) -> DataFrame:
    """Return the ``uri`` and schema hash of each table whose files all have the same schema."""

    def hash_footer_schemas(footers: pa.Array) -> pa.Array:
        digests = []
        for footer in footers.to_pylist():
            try:
                metadata = pq.read_metadata(pa.BufferReader(footer))
            except (OSError, pa.ArrowException):
                # Fall back to a separate scan of this table, and let Spark's reader decide whether it is readable.
                digests.append("")
                continue
            schema_bytes = str(metadata.schema).partition("\n")[2].encode()
            digests.append(
                hashlib.sha256(
                    schema_bytes
                    + (metadata.metadata or {}).get(_SPARK_SCHEMA_METADATA_KEY, b"")
                ).hexdigest()
            )
        return pa.array(digests, pa.string())

    # A Parquet file ends with the footer, a 4-byte little-endian footer length, and 4 magic bytes.
    footer_length_hex = " || ".join(
        f"hex(substring(content, {offset}, 1))" for offset in (-5, -6, -7, -8)
    )
    footer = F.expr(
        f"substring(content, -int(least(length, 8 + try_cast(conv({footer_length_hex}, 16, 10) AS bigint))))"
    )
    uri_prefixes_sql = ", ".join(
        f"substring_index(uri, '/', {depth})"
        for depth in {path_depth(table.uri) for table in tables}
    )
    return (
        list_files(spark, [table.path for table in tables])
        .select(
            "uri", F.arrow_udf(hash_footer_schemas, "string")(footer).alias("signature")
        )
        .selectExpr(f"explode(array({uri_prefixes_sql})) AS uri", "signature")
        .join(
            create_small_df(spark, [(table.uri,) for table in tables], "uri string"),
            "uri",
            "left_semi",
        )
        .groupBy("uri")
        .agg(*aliased_exprs(signature="min(signature)", other="max(signature)"))
        .filter("signature = other AND signature <> ''")
        .drop("other")
    )
