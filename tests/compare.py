"""Test helpers for comparing results, validating them against DuckDB and inspecting query plans."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``sql``, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def rows(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect the given SQL expressions (all columns by default) as sorted tuples, nulls first."""
    selected_df = df.selectExpr(*exprs) if exprs else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def sum_scan_metric(df: DataFrame, metric: str) -> int:
    """Execute ``df`` and sum a metric such as ``numFiles`` or ``numOutputRows`` across all its file scans."""
    (fresh_df := df.select("*")).collect()
    total = 0
    stack = [fresh_df._jdf.queryExecution().executedPlan()]
    while stack:
        node_type = (node := stack.pop()).getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            total += node.metrics().apply(metric).value()
        elif node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def get_sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0:.6g}" for value in row if isinstance(value, float)
        ]

    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=get_sort_key
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-6) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
