"""Table fingerprinting. Rows are hashed map-side, so only partial sums are shuffled."""

from collections.abc import Container, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapledger.functions.hashing import (
    fingerprint,
    hash_sums,
    placeholder_hash,
    row_hash,
    row_schema,
)
from snapledger.functions.sql import aliased_exprs
from snapledger.schemas import NAME_KEY
from snapledger.session import create_small_df, union_all


def get_payload_schema(df: DataFrame, keys: Sequence[str]) -> StructType:
    """Return the schema of ``df`` without the ``keys`` columns."""
    return StructType([field for field in df.schema if field.name not in keys])


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Return a single row with the table's ``row_count`` and its ``fingerprint``, which is never null."""
    sums = df.select(row_hash(df.schema).alias("row_hash")).agg(*hash_sums())
    return sums.select(
        "row_count", fingerprint(F.lit(row_schema(df.schema))).alias("fingerprint")
    )


def fingerprint_tables(
    tables: Mapping[tuple[str, str], DataFrame],
    tables_to_hash: Container[tuple[str, str]],
) -> DataFrame:
    """Compute ``row_count`` and ``fingerprint`` for one or more tables, keyed by schema and name.

    Tables not in ``tables_to_hash`` are only counted. Hashing the rows gives all tables the same schema, so they
    can be unioned and scanned in a single stage.
    """
    hashed_dfs = [
        df.select(
            *aliased_exprs(number=str(index), present="true"),
            (
                row_hash(df.schema) if name in tables_to_hash else placeholder_hash()
            ).alias("row_hash"),
        )
        for index, (name, df) in enumerate(tables.items())
    ]
    spark = hashed_dfs[0].sparkSession
    placeholders = [(index, False, None) for index in range(len(tables))]
    hashed_dfs.append(
        create_small_df(
            spark, placeholders, "number int, present boolean, row_hash bigint"
        )
    )
    metadata = [
        (index, *name, row_schema(tables[name].schema), name in tables_to_hash)
        for index, name in enumerate(tables)
    ]
    metadata_schema = "number int, table_schema string, table_name string, row_schema string, checked boolean"
    return (
        union_all(hashed_dfs)
        .groupBy("number")
        .agg(*hash_sums(counted="present"))
        .join(create_small_df(spark, metadata, metadata_schema), "number")
        .select(
            *NAME_KEY,
            "row_count",
            F.when(F.col("checked"), fingerprint(F.col("row_schema"))).alias(
                "fingerprint"
            ),
        )
    )


def group_fingerprints(
    df: DataFrame,
    keys: Sequence[str],
    listing: DataFrame | None = None,
    hash_condition: str = "true",
) -> DataFrame:
    """Compute ``row_count`` and ``fingerprint`` for each group in ``df``, treating it as a separate table.

    Args:
        df: Rows from multiple tables with the same schema. May be streaming if ``listing`` is omitted.
        keys: The columns that identify which table a row belongs to.
        listing: The tables to report, with any extra columns. Tables with no rows in ``df`` are treated as empty.
        hash_condition: SQL predicate on the keys. Non-matching tables are only counted and get a null fingerprint.
    """
    payload_schema = get_payload_schema(df, keys)
    should_hash = F.expr(hash_condition)
    hashed_df = df.select(
        *keys, F.when(should_hash, row_hash(payload_schema)).alias("row_hash")
    )
    sums = hashed_df.groupBy(*keys).agg(*hash_sums())
    if listing is not None:
        sums = listing.join(sums, list(keys), "left")
    return sums.select(
        *(keys if listing is None else listing.columns),
        F.expr("coalesce(row_count, 0) AS row_count"),
        F.when(should_hash, fingerprint(F.lit(row_schema(payload_schema)))).alias(
            "fingerprint"
        ),
    )
