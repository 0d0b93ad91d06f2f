"""Helpers for building Spark SQL expressions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword: ``aliased_exprs(total="sum(bytes)")``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def quoted(name: str) -> str:
    """Quote a column, field or view name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def in_list_sql(column: str, values: Iterable[str]) -> str:
    """Build ``column IN (values)``. Hex literals allow passing any number of arbitrary strings to Spark in one call."""
    literals = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS string)" for value in sorted(values)
    )
    return f"{column} IN ({literals})" if literals else "false"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def struct_sql(columns: Iterable[str]) -> str:
    """Build the SQL for a struct of ``columns``. Structs compare field by field, with nulls first."""
    return f"struct({', '.join(map(quoted, columns))})"


def partition_by(keys: Sequence[str]) -> str:
    """Return a window's PARTITION BY clause, or an empty string if there are no keys."""
    return f"PARTITION BY {', '.join(keys)}" if keys else ""
