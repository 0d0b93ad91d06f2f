"""Row hashes, content fingerprints and request ids.

A fingerprint identifies a table's schema and its multiset of rows. Row hashes are *summed*, so the result is
independent of row order and file layout but sensitive to duplicates, and partial aggregates can be merged. It
detects accidental changes and is not cryptographically secure.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from snapledger.functions.sql import aliased_exprs, quoted

# Row hashes are summed in four 16-bit chunks, which cannot overflow a bigint below 2^47 rows.
_HASH_CHUNK_EXPRS = {
    f"hash_sum_{shift}": f"shiftright(row_hash, {shift}) & 65535"
    for shift in (0, 16, 32, 48)
}

# An arbitrary 64-bit sentinel hashed after every array element, so that null elements affect the hash.
_ELEMENT_END_MARKER = "-6917529027641081857L"


def row_schema(schema: StructType) -> str:
    """Serialize column names and types as JSON, omitting nullability and comments, which storage does not preserve."""
    return _normalize_type(schema).json()


def row_hash(schema: StructType, struct_col: str | None = None) -> Column:
    """Return a 64-bit hash of the columns in ``schema``, or of the matching fields of ``struct_col``.

    Null equals only null at any depth, NaN equals NaN, and -0.0 equals 0.0. Array order affects the hash, but
    map entry order does not.
    """
    return F.expr(
        _hash(
            _field_hash_args(f"{quoted(struct_col)}." if struct_col else "", schema, 0)
        )
    )


def placeholder_hash() -> Column:
    """Return a null placeholder for :func:`row_hash`, so that count-only scans do not read any columns."""
    return F.expr("CAST(NULL AS bigint)")


def hash_sums(counted: str = "true") -> list[Column]:
    """Build the aggregates that :func:`fingerprint` needs: ``row_count`` and the chunk sums of ``row_hash``.

    Args:
        counted: SQL predicate that selects data rows and excludes placeholder rows, whose hash is null.
    """
    return aliased_exprs(
        row_count=f"count_if({counted})",
        **{name: f"sum({chunk})" for name, chunk in _HASH_CHUNK_EXPRS.items()},
    )


def fingerprint(schema_json: Column) -> Column:
    """Combine :func:`row_schema` and :func:`hash_sums` into one hash. Null sums indicate an empty table."""
    content_hash = _hash(
        [f"coalesce({name}, 0L)" for name in ("row_count", *_HASH_CHUNK_EXPRS)]
    )
    return F.xxhash64(schema_json, F.expr(content_hash))


def request_id(*columns: str) -> Column:
    """Return a deterministic 64-bit id from primitive ``columns``, treating null as a distinct value."""
    return F.expr(
        _hash([arg for column in columns for arg in (f"{column} IS NULL", column)])
    )


def _normalize_type(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(field.name, _normalize_type(field.dataType))
                    for field in data_type
                ]
            )
        case ArrayType():
            return ArrayType(_normalize_type(data_type.elementType))
        case MapType():
            return MapType(
                _normalize_type(data_type.keyType), _normalize_type(data_type.valueType)
            )
    return data_type


def _hash(args: list[str]) -> str:
    return f"xxhash64({', '.join(args)})"


def _is_directly_hashable(data_type: DataType) -> bool:
    """Return whether ``xxhash64`` is sensitive to every difference between non-null values of this type."""
    if isinstance(data_type, StringType):
        return data_type.isUTF8BinaryCollation()
    return not isinstance(data_type, StructType | ArrayType | MapType | VariantType)


def _field_hash_args(prefix: str, schema: StructType, depth: int) -> list[str]:
    return [
        arg
        for field in schema
        for arg in _value_hash_args(prefix + quoted(field.name), field.dataType, depth)
    ]


def _value_hash_args(value: str, data_type: DataType, depth: int) -> list[str]:
    """Return the hash arguments for ``value``. The null flag is needed because ``xxhash64`` skips nulls."""
    return [f"{value} IS NULL", *_content_hash_args(value, data_type, depth)]


def _content_hash_args(value: str, data_type: DataType, depth: int) -> list[str]:
    """Return the hash arguments for the contents of ``value``.

    Arrays and maps of directly hashable types avoid lambdas, which would disable whole-stage codegen for the scan.
    """
    lambda_var = f"item{depth}"
    size = f"size({value})"
    end_markers = f"array_repeat({_ELEMENT_END_MARKER}, {size})"
    match data_type:
        case StructType():
            return _field_hash_args(f"{value}.", data_type, depth)
        case ArrayType() if _is_directly_hashable(data_type.elementType):
            elements = f"arrays_zip({value}, {end_markers})"
        case ArrayType():
            elements = f"transform({value}, {lambda_var} -> {_hash(_value_hash_args(lambda_var, data_type.elementType, depth + 1))})"
        case MapType() if _is_directly_hashable(
            data_type.keyType
        ) and _is_directly_hashable(data_type.valueType):
            elements = f"arrays_zip(sort_array(map_entries({value})), {end_markers})"
        case MapType():
            entry_schema = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            entry_hash = _hash(
                _field_hash_args(f"{lambda_var}.", entry_schema, depth + 1)
            )
            elements = f"sort_array(transform(map_entries({value}), {lambda_var} -> {entry_hash}))"
        case VariantType():
            return [
                f"schema_of_variant({value})",
                f"to_json({value}, map('timeZone', 'UTC'))",
            ]
        case _:
            return [
                (
                    value
                    if _is_directly_hashable(data_type)
                    else f"CAST({value} AS binary)"
                )
            ]
    return [f"coalesce({size}, -1)", elements]
