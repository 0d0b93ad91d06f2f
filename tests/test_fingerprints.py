"""Test that fingerprints ignore row order and physical layout but detect data and schema changes."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapledger.operators.fingerprints import group_fingerprints, table_fingerprint
from snapledger.queries import content, feeds, planning
from snapledger.session import create_small_df
from tests.compare import rows


def compute_fingerprint(spark, select_clause: str) -> int:
    return table_fingerprint(spark.sql(f"SELECT {select_clause}")).first().fingerprint


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("explode(array(1, 2, 2)) AS a", "explode(array(2, 1, 2)) AS a"),
        ("map('a', 1, 'b', 2) AS m", "map('b', 2, 'a', 1) AS m"),
        (
            "array(map('a', array(1), 'b', NULL)) AS m",
            "array(map('b', NULL, 'a', array(1))) AS m",
        ),
        ("0D AS x, array(0F) AS y", "-0D AS x, array(-0F) AS y"),
        ("double('NaN') AS x", "sqrt(-1) AS x"),
        ("1 AS a", "nullif(1, 2) AS a"),
        ("1 AS a WHERE false", "2 AS a WHERE false"),
        (
            """parse_json('{"a": 1, "b": 2}') AS v""",
            """parse_json('{"b": 2, "a": 1}') AS v""",
        ),
    ],
)
def test_equal_content_has_same_fingerprint(spark, left, right):
    assert (
        compute_fingerprint(spark, left)
        == compute_fingerprint(spark, right)
        is not None
    )


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ("int(NULL) AS a WHERE false", "int(NULL) AS a"),
        ("string(NULL) AS a, 'x' AS b", "'x' AS a, string(NULL) AS b"),
        ("'ab' AS a, 'c' AS b", "'a' AS a, 'bc' AS b"),
        ("'' AS a", "string(NULL) AS a"),
        ("array(NULL, 1) AS a", "array(1, NULL) AS a"),
        ("array(1) AS a, array(2, 3) AS b", "array(1, 2) AS a, array(3) AS b"),
        ("array(array(1), array(2, 3)) AS a", "array(array(1, 2), array(3)) AS a"),
        ("map('a', NULL, 'b', 'c') AS m", "map('a', 'b', 'c', NULL) AS m"),
        ("named_struct('x', int(NULL)) AS s", "CAST(NULL AS struct<x: int>) AS s"),
        (
            "array(named_struct('x', 1, 'y', int(NULL))) AS a",
            "array(named_struct('x', int(NULL), 'y', 1)) AS a",
        ),
        ("explode(array('x', 'x')) AS a", "explode(array('y', 'y')) AS a"),
        ("explode(array(1, 1, 2)) AS a", "explode(array(1, 2, 2)) AS a"),
        ("timestamp_micros(1) AS t", "timestamp_micros(2) AS t"),
        ("'a' COLLATE UTF8_LCASE AS a", "'A' COLLATE UTF8_LCASE AS a"),
        ("parse_json('1') AS v", """parse_json('"1"') AS v"""),
        ("1 AS `a.b`", "1 AS `a``b`"),
        ("1 AS a", "1L AS a"),
    ],
)
def test_data_or_schema_difference_changes_fingerprint(spark, left, right):
    assert compute_fingerprint(spark, left) != compute_fingerprint(spark, right)


def test_fingerprints_are_backward_compatible(spark):
    select_clause = "1 AS id, array('x', NULL) AS tags, map('k', 0.5D) AS attrs"
    assert compute_fingerprint(spark, select_clause) == -4905399128338315991


def test_parquet_round_trip_preserves_fingerprint(spark, workspace):
    df = spark.range(1000).selectExpr(
        "id", "map(id % 3, array(id, NULL)) AS nested", "timestamp_micros(id) AS at"
    )
    df.repartition(5).write.parquet(workspace.path("copy"))
    assert rows(table_fingerprint(spark.read.parquet(workspace.path("copy")))) == rows(
        table_fingerprint(df)
    )


def test_group_fingerprint_matches_table_fingerprint(spark):
    fingerprints_df = group_fingerprints(
        spark.range(10).selectExpr("0L AS owner", "id"),
        ["owner"],
        spark.range(2).withColumnRenamed("id", "owner"),
    )
    assert rows(fingerprints_df) == [
        (0, *table_fingerprint(spark.range(10)).first()),
        (1, *table_fingerprint(spark.range(0)).first()),
    ]


TEXT_STRATEGY = st.sampled_from([None, "", "a"])
ROW_STRATEGY = st.tuples(
    TEXT_STRATEGY,
    st.none() | st.lists(TEXT_STRATEGY, max_size=2),
    st.none() | st.dictionaries(st.sampled_from("ab"), TEXT_STRATEGY),
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(ROW_STRATEGY, min_size=1, max_size=2), min_size=30, max_size=40)
)
def test_fingerprints_match_iff_row_multisets_match(spark, tables):
    tables += [table[::-1] for table in tables]
    input_rows = [
        (table_id, *row) for table_id, table in enumerate(tables) for row in table
    ]
    df = create_small_df(
        spark,
        input_rows,
        "number int, text string, list array<string>, map map<string, string>",
    )
    fingerprints = dict(
        rows(group_fingerprints(df, ["number"]), "number", "fingerprint")
    )
    multisets = [
        frozenset(
            Counter(
                repr((text, items, entries and sorted(entries.items())))
                for text, items, entries in table
            ).items()
        )
        for table in tables
    ]
    pairs = {
        (fingerprints[table_id], multiset)
        for table_id, multiset in enumerate(multisets)
    }
    assert len(pairs) == len(set(multisets)) == len(set(fingerprints.values()))


def test_tables_with_different_schemas_have_distinct_fingerprints(spark, sample_dir):
    fingerprints = dict(
        rows(
            content.fingerprint_tables(spark, sample_dir).filter("checked"),
            "table_name",
            "fingerprint",
        )
    )
    assert len(set(fingerprints.values())) == 12
    assert (
        fingerprints["embeddings"]
        == table_fingerprint(
            spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        ).first()[1]
    )


@pytest.mark.parametrize(
    ("query", "identity"),
    [
        (planning.plan_full_sync, ["table_schema", "table_name", "last_altered"]),
        (
            feeds.latest_notifications,
            ["request_ts", "notification_ts", "delivery_version", "resource_id"],
        ),
        (
            feeds.bootstrap_feed,
            ["request_ts", "notification_ts", "delivery_version", "resource_id"],
        ),
    ],
)
def test_request_ids_match_iff_requests_match(spark, awkward_dir, query, identity):
    requests = set(rows(query(spark, awkward_dir), "request_id", *identity))
    request_ids = {request[0] for request in requests}
    assert None not in request_ids
    assert (
        len(requests) == len(request_ids) == len({request[1:] for request in requests})
    )
