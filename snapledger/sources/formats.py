"""Lossless file readers that fail rather than drop or alter data."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from snapledger.errors import UnreadableSource
from snapledger.functions.sql import quoted
from snapledger.session import create_empty_df, clone_session
from snapledger.sources.listing import FileState
from snapledger.storage.files import escape_glob

# Per-format options that make the reader fail rather than drop or alter a value.
FORMAT_READ_OPTIONS = {
    "parquet": {"mergeSchema": "true"},
    "orc": {"mergeSchema": "true"},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "unescapedQuoteHandling": "RAISE_ERROR",
        # Preserve quoted empty strings; unquoted empty fields are still read as null.
        "nullValue": "\0",
    },
}

# Token replacements that convert a variant schema string to a DDL column type.
_COLUMN_TYPE_MAP = {"OBJECT<>": "VARIANT", "OBJECT<": "STRUCT<", "VOID": "STRING"}
_SCHEMA_TOKEN_PATTERN = re.compile(
    r"`(?:[^`]|``)*`|\w+: |OBJECT<>?|VOID|DOUBLE|VARIANT"
)
# Matches a number in compact JSON that exceeds double precision.
_LONG_NUMBER_PATTERN = r"[:,\[]-?([0-9]{16}|(0\.0*)?[1-9][0-9.]{18})"
# Matches a number that even a variant cannot represent exactly: over 38 digits, scientific notation that exceeds double
# precision, or an exponent outside the range of a double. String literals must be stripped from the JSON first.
_OVERSIZED_NUMBER_PATTERN = (
    r"[1-9](\.?[0-9]){38}|\.[0-9]{39}|[1-9](\.?[0-9]){17,37}[eE]"
    r"|[0-9][eE](\+?0*(309|3[12][0-9])|[+-]?0*(32[5-9]|3[3-9][0-9]|[4-9][0-9]{2}|[1-9][0-9]{3}))"
)
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Maximum number of files in a CSV table that may use the minority line ending, since each is listed by path.
MOST_ODD_FILES = 10_000


@dataclass(frozen=True)
class Declaration:
    """User-supplied metadata that the files do not provide. A declared folder is always treated as a single table.

    Attributes:
        format: A key of ``FORMAT_READ_OPTIONS``, for when the format cannot be inferred from the file names.
        columns: DDL for some or all columns, including partition columns, such as ``"id bigint, day date"``. Undeclared
            CSV columns are strings; undeclared JSON fields get the type that fits all their values, or else variant.
        options: Reader options, such as ``{"sep": ";"}``.
    """

    format: str | None = None
    columns: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.format not in (None, *FORMAT_READ_OPTIONS):
            raise ValueError(
                f"the format must be one of {', '.join(FORMAT_READ_OPTIONS)}"
            )


@dataclass(frozen=True)
class StoredTable:
    """A file or a folder of files in one format. ``uri`` is the prefix of its ``_metadata.file_path`` values."""

    path: str
    format: str
    declared: Declaration
    uri: str | None = None
    partitions: StructType = field(default_factory=StructType)
    state: FileState = FileState(bytes=0)

    def load(self, spark: SparkSession) -> DataFrame:
        """Read the table using the merged schema of all its files, with partition columns last."""
        declared = (
            StructType.fromDDL(self.declared.columns)
            if self.declared.columns
            else StructType()
        )
        if not self.state.bytes:
            if not declared:
                raise UnreadableSource(
                    f"{self.path} is empty and so has no columns; declare them, or ignore it"
                )
            return create_empty_df(spark, declared)
        if self.format == "csv":
            return self._load_csv(spark, declared)
        if self.format == "json":
            file_schema = _merge_data_types(
                _drop_fields(declared, self.partitions.names), self._json_columns(spark)
            )
            return self._typed(spark, file_schema, declared)
        unpartitioned_df = self._reader(spark, recursiveFileLookup=True).load(
            escape_glob(self.path)
        )
        return (
            self._typed(spark, unpartitioned_df.schema, declared)
            if declared or self.partitions
            else unpartitioned_df
        )

    def scan(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read several tables with this table's format, schema and partitioning in a single scan."""
        reader = self._reader(
            spark,
            ignoreInvalidPartitionPaths=True,
            recursiveFileLookup=not self.partitions,
        )
        return reader.schema(schema).load([escape_glob(path) for path in paths])

    def _typed(
        self,
        spark: SparkSession,
        file_schema: StructType,
        declared: StructType,
        **options: str,
    ) -> DataFrame:
        """Read with the declared types. Partition values stored in the files take precedence over folder names."""
        partition_schema = _drop_fields(self.partitions, file_schema.names)
        if partition_schema and partition_schema != self.partitions:
            raise UnreadableSource(
                f"the files of {self.path} repeat some of its partition columns, but not all"
            )
        schema = StructType([*file_schema, *partition_schema])
        if unknown_columns := [
            name for name in declared.names if name not in schema.names
        ]:
            raise UnreadableSource(f"{self.path} has no column {unknown_columns[0]}")
        merged_schema = _merge_data_types(declared, schema)
        reader = self._reader(
            spark, recursiveFileLookup=not partition_schema, **options
        )
        return reader.schema(
            StructType([merged_schema[name] for name in schema.names])
        ).load(escape_glob(self.path))

    def _reader(self, spark: SparkSession, **options: object) -> DataFrameReader:
        return spark.read.format(self.format).options(
            **(FORMAT_READ_OPTIONS[self.format] | options | dict(self.declared.options))
        )

    def _load_csv(self, spark: SparkSession, declared: StructType) -> DataFrame:
        if str(self.declared.options.get("header", True)).lower() == "true":
            file_schema = (
                self._reader(spark, recursiveFileLookup=True)
                .load(escape_glob(self.path))
                .schema
            )
        else:
            file_schema = _drop_fields(declared, self.partitions.names)
        if not file_schema:
            raise UnreadableSource(
                f"{self.path} has no header and so no columns; declare them"
            )

        def read_csv(is_crlf: bool) -> DataFrame:
            # Set CRLF explicitly: with auto-detection, Spark would also normalize it inside quoted values.
            return self._typed(
                spark, file_schema, declared, **({"lineSep": "\r\n"} if is_crlf else {})
            )

        majority_is_crlf, minority_files = self._line_endings(spark)
        df = read_csv(majority_is_crlf)
        if minority_files:
            majority_df = df
            minority_df = read_csv(not majority_is_crlf)
            is_minority = [
                scan_df.metadataColumn("_metadata")["file_path"].isin(minority_files)
                for scan_df in (majority_df, minority_df)
            ]
            df = majority_df.filter(~is_minority[0]).union(
                minority_df.filter(is_minority[1])
            )
        return self._with_blank_lines(df) if len(file_schema) == 1 else df

    def _line_endings(self, spark: SparkSession) -> tuple[bool, list[str]]:
        """Return whether most files end their first line with CRLF, and the files that differ from the majority."""
        lines_df = spark.read.text(
            escape_glob(self.path), lineSep="\n", recursiveFileLookup=True
        )
        first_block_df = lines_df.filter("_metadata.file_block_start = 0").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("value").endswith("\r").alias("with_return"),
            F.monotonically_increasing_id().alias("line"),
        )
        files_df = first_block_df.groupBy("file").agg(
            F.min_by("with_return", "line").alias("with_return")
        )
        crlf_count, lf_count = files_df.selectExpr(
            "count_if(with_return)", "count_if(NOT with_return)"
        ).first()
        majority_is_crlf = crlf_count > lf_count
        minority_count = min(crlf_count, lf_count)
        if minority_count > MOST_ODD_FILES:
            raise UnreadableSource(
                f"{minority_count} files of {self.path} end their lines unlike the rest; split the table"
            )
        minority_files = (
            files_df.filter(F.col("with_return") != majority_is_crlf).collect()
            if minority_count
            else []
        )
        return majority_is_crlf, [row.file for row in minority_files]

    def _json_columns(self, spark: SparkSession) -> StructType:
        """Infer the JSON schema by reading the records as variants.

        Spark's built-in inference coerces mixed types to string, and loses empty objects and field names that differ
        only in case.
        """
        case_sensitive_spark = clone_session(spark, {"spark.sql.caseSensitive": "true"})
        records_df = self._reader(
            case_sensitive_spark, recursiveFileLookup=True, singleVariantColumn="record"
        ).load(escape_glob(self.path))
        variant_schema, type_map = (
            records_df.agg(F.schema_of_variant_agg("record")).first()[0],
            _COLUMN_TYPE_MAP,
        )
        tokens = set(_SCHEMA_TOKEN_PATTERN.findall(variant_schema))
        if tokens & {"DOUBLE", "VARIANT"} and self._has_overlong_number(spark):
            if "VARIANT" in tokens and not self.declared.columns:
                raise UnreadableSource(
                    f"{self.path} has a number too long for a variant; declare its field a string"
                )
            type_map = type_map | {"DOUBLE": "STRING"}
        elif (
            "DOUBLE" in tokens
            and not records_df.filter(
                F.to_json("record").rlike(_LONG_NUMBER_PATTERN)
            ).isEmpty()
        ):
            type_map = type_map | {"DOUBLE": "VARIANT"}
        data_type = DataType.fromDDL(
            _SCHEMA_TOKEN_PATTERN.sub(
                lambda token: type_map.get(token[0], token[0]), variant_schema
            )
        )
        data_type = (
            data_type.elementType if isinstance(data_type, ArrayType) else data_type
        )
        if isinstance(data_type, StructType):
            return data_type
        if not self.declared.columns:
            raise UnreadableSource(
                f"the records of {self.path} have no fields; declare its columns"
            )
        return StructType()

    def _has_overlong_number(self, spark: SparkSession) -> bool:
        lines_df = spark.read.text(escape_glob(self.path), recursiveFileLookup=True)
        return not lines_df.filter(
            F.regexp_replace("value", _JSON_STRING_PATTERN, "").rlike(
                _OVERSIZED_NUMBER_PATTERN
            )
        ).isEmpty()

    def _with_blank_lines(self, df: DataFrame) -> DataFrame:
        """Restore the null rows of a single-column CSV. They are stored as blank lines, which Spark's reader skips."""
        spark, (value_col, *partition_cols) = df.sparkSession, map(quoted, df.columns)
        text_schema = StructType(
            [StructField(df.columns[0], StringType()), *df.schema[1:]]
        )
        options = {
            "lineSep": self.declared.options.get("lineSep"),
            "recursiveFileLookup": not partition_cols,
        }
        lines_df = spark.read.schema(text_schema).text(
            escape_glob(self.path), **options
        )
        embedded_blank_count = F.regexp_count(
            F.col(value_col).cast("string"), F.lit(r"(?>\r\n|\r|\n)(?=[\r\n])")
        )
        null_row = F.struct(
            F.lit(None).cast(df.schema[0].dataType).alias(df.columns[0]),
            *partition_cols,
        ).alias("blank")
        skipped_counts_df = (
            lines_df.select(
                null_row, (F.col(value_col) == "").cast("int").alias("lines")
            )
            .union(df.select(null_row, -embedded_blank_count))
            .groupBy("blank")
            .agg(F.sum("lines").alias("lines"))
            .filter("lines > 0")
        )
        # Generate the rows in chunks to keep the array size bounded.
        chunks_df = skipped_counts_df.selectExpr(
            "*", "explode(sequence(0, lines - 1, 65536)) AS start"
        )
        return df.union(
            chunks_df.selectExpr(
                "inline(array_repeat(blank, int(least(lines - start, 65536))))"
            )
        )


def _drop_fields(schema: StructType, names: Sequence[str]) -> StructType:
    excluded_names = {name.lower() for name in names}
    return StructType(
        [column for column in schema if column.name.lower() not in excluded_names]
    )


def _merge_data_types(declared: DataType, inferred: DataType | None) -> DataType:
    """Recursively merge two types, keeping declared fields first and appending those that were only inferred."""
    match declared, inferred:
        case StructType(), StructType():
            inferred_types = {column.name: column.dataType for column in inferred}
            declared_fields = [
                StructField(
                    column.name,
                    _merge_data_types(column.dataType, inferred_types.get(column.name)),
                )
                for column in declared
            ]
            return StructType(
                [
                    *declared_fields,
                    *(
                        column
                        for column in inferred
                        if column.name not in declared.names
                    ),
                ]
            )
        case ArrayType(), ArrayType():
            return ArrayType(
                _merge_data_types(declared.elementType, inferred.elementType)
            )
    return declared
