"""Lossless inference of partition columns from ``key=value`` folder names.

Spark's partition type inference would read both ``zip=007`` and ``zip=7`` as 7. Here a type is inferred only if
every value of the key round-trips through it unchanged. All other keys are strings.
"""

from urllib.parse import unquote

from pyspark.sql import Column, Row
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from snapledger.errors import UnreadableSource
from snapledger.functions.names import NULL_PARTITION
from snapledger.functions.sql import aliased_exprs

_PARTITION_TYPES = (IntegerType(), LongType(), DateType())


def partition_aggregates(folders_sql: str) -> list[Column]:
    """Return the aggregates over a table's files that :func:`partition_columns` needs.

    ``folders_sql`` is a SQL expression for the array of folder names between the table root and each file.
    """
    keys_sql = f"transform({folders_sql}, folder -> regexp_extract(folder, '(?s)^([^=]+)=.', 1))"
    values_sql = f"transform({folders_sql}, folder -> nullif(substr(folder, instr(folder, '=') + 1), '{NULL_PARTITION}'))"

    def build_level_bitmask(condition: str) -> str:
        bits_sql = f"transform({values_sql}, (value, level) -> if({condition}, shiftleft(1L, level), 0L))"
        return f"bit_or(aggregate({bits_sql}, 0L, (mask, bit) -> mask | bit))"

    lossy_cast_masks = {
        f"not_{data_type.typeName()}": build_level_bitmask(
            f"string(try_cast(value AS {data_type.typeName()})) IS DISTINCT FROM value"
        )
        for data_type in _PARTITION_TYPES
    }
    return aliased_exprs(
        keys=f"min({keys_sql})",
        last_keys=f"max({keys_sql})",
        filled=build_level_bitmask("value IS NOT NULL"),
        **lossy_cast_masks,
    )


def partition_columns(path: str, file_stats: Row) -> StructType:
    """Infer the partition columns of the table at ``path``, outermost first."""
    # Spark's readers would silently skip non-partition subfolders and files alongside partition folders.
    if file_stats.keys != file_stats.last_keys or "" in file_stats.keys:
        raise UnreadableSource(
            f"{path} has subfolders, but something in it is not a partition like the others"
        )

    def infer_field(level: int, key: str) -> StructField:
        lossless_types = (
            data_type
            for data_type in _PARTITION_TYPES
            if (file_stats.filled & ~file_stats[f"not_{data_type.typeName()}"]) >> level
            & 1
        )
        return StructField(unquote(key, "latin-1"), next(lossless_types, StringType()))

    return StructType(
        [infer_field(level, key) for level, key in enumerate(file_stats.keys)]
    )
