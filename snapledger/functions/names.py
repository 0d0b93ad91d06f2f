"""Snapshot naming convention: ``<schema>_<YYYY_MM_DD>.<name>_<version of six or more digits>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapledger.functions.times import local_date

# Suffixes appended to a schema to form a namespace, and to an object name to form a snapshot name.
NAMESPACE_SUFFIX_PATTERN = r"_[0-9]{4}_[0-9]{2}_[0-9]{2}\z"
VERSION_SUFFIX_PATTERN = r"_[0-9]{6,}\z"

MAX_FOLDER_NAME_LENGTH = 200

# The value Hive and Spark use for null in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def namespace(time_zone: str = "UTC") -> Column:
    """Build the date-suffixed schema name for a request's snapshot from ``table_schema`` and ``request_ts``."""
    date_suffix = F.translate(
        local_date("request_ts", time_zone).cast("string"), "-", "_"
    )
    return F.concat("table_schema", F.lit("_"), date_suffix)


def snapshot_name(version_col: str = "curr_table_version") -> Column:
    """Append the zero-padded version to ``table_name``. Versions longer than six digits are not truncated."""
    digits = f"CAST({version_col} AS string)"
    return F.expr(
        f"concat(table_name, '_', lpad({digits}, greatest(6, length({digits})), '0'))"
    )


def encode_folder_name(column: str) -> Column:
    """Encode a name as a unique path segment that is valid on any file system.

    Bytes other than ASCII letters, digits and ``_.-`` are escaped as ``~XX``. If the result is too long, its middle
    is replaced with a digest of the full name.
    """
    escaped = f"replace(replace(replace(url_encode({column}), '+', '%20'), '*', '%2A'), '%', '~')"
    shortened = (
        f"concat(left({escaped}, 100), '~~', sha2({column}, 256), right({escaped}, 12))"
    )
    return F.expr(
        f"if(length({escaped}) <= {MAX_FOLDER_NAME_LENGTH}, {escaped}, {shortened})"
    )
