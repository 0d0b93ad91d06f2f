"""Readers for a data folder that contains one ``<name>.parquet`` per table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.schemas import RECORD_TABLE_SCHEMAS, SYSTEM_SCHEMA


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table. Record tables use a fixed schema, which also avoids a schema inference job."""
    reader = (
        spark.read.schema(RECORD_TABLE_SCHEMAS[table_name])
        if table_name in RECORD_TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batches: int
) -> DataFrame | None:
    """Stream a table in place in roughly ``batches`` micro-batches, or return ``None`` if it has too few files."""
    df = read_table(spark, data_dir, table_name)
    num_files = len(df.inputFiles())
    if num_files < batches:
        return None
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", math.ceil(num_files / batches)
    )
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def read_layer(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    """Read one catalog layer (source, store or published), excluding the system schema."""
    catalog_df = read_table(spark, data_dir, "catalog_tables")
    return catalog_df.filter(
        (F.col("layer") == layer) & (F.col("table_schema") != SYSTEM_SCHEMA)
    ).drop("layer")
