"""Test that folder sources are either copied in full or rejected. The malformed files are synthetic."""

import csv
import gzip
import io
from datetime import date
from decimal import Decimal
from random import Random

import pytest

from snapledger import Declaration, Store, TableSource, sync_database
from snapledger.cli import main
from snapledger.errors import UnreadableSource
from snapledger.operators.calls import search_run_log
from snapledger.sources import folders
from tests.builders import write_files, get_call_statuses
from tests.compare import rows


def load_tables(spark, folder: str, **declarations: Declaration) -> dict:
    source = TableSource.from_folder(
        spark,
        folder,
        declared={
            ("MAIN", name): declaration for name, declaration in declarations.items()
        },
    )
    return {
        ".".join(name).removeprefix("MAIN."): table.rows
        for name, table in source.tables.items()
    }


def copies(store: Store) -> dict[str, list[tuple]]:
    database = store.as_of()
    names = rows(database.listing, "table_schema", "table_name")
    return {".".join(name): rows(database.table(*name)) for name in names}


def test_sync_merges_file_schemas_and_detects_changes_in_added_columns(
    spark, store, tmp_path
):
    for extra in ("old", "new"):
        folder = write_files(
            tmp_path,
            {
                "t/part-0.parquet": {"id": [1]},
                "t/part-1.parquet": {"id": [2], "extra": [extra]},
            },
        )
        assert sync_database(TableSource.from_folder(spark, folder), store)
        assert copies(store) == {"MAIN.t": [(1, None), (2, extra)]}


def test_text_formats_preserve_values(spark, store, tmp_path):
    files = {
        "quoted.csv": 'id,note\r\n1,"line one\nline two"\r\n2,"say ""hi"""\r\n3,""\r\n4,\r\n5, back\\slash \r\n',
        "zipped.csv.gz": gzip.compress(b"id\n007\n"),
        "semicolons.csv": "a;b\n1,5;2\n",
        "long.json": '{"n": 0.12345678901234567890123}\n',
    }
    declarations = {("MAIN", "semicolons"): Declaration(options={"sep": ";"})}
    sync_database(
        TableSource.from_folder(
            spark, write_files(tmp_path, files), declared=declarations
        ),
        store,
    )
    assert copies(store) == {
        "MAIN.quoted": [
            ("1", "line one\nline two"),
            ("2", 'say "hi"'),
            ("3", ""),
            ("4", None),
            ("5", " back\\slash "),
        ],
        "MAIN.zipped": [("007",)],
        "MAIN.semicolons": [("1,5", "2")],
        "MAIN.long": [(Decimal("0.12345678901234567890123"),)],
    }


def test_unpartitioned_and_partitioned_folders_each_load_as_one_table(
    spark, store, tmp_path
):
    spark.range(2, numPartitions=2).write.parquet(str(tmp_path / "plain"))
    spark.range(2).selectExpr("id", "id AS d", "7 AS e").write.partitionBy(
        "d", "e"
    ).orc(str(tmp_path / "parted"))
    spark.range(1).write.json(str(tmp_path / "CRM/people"), compression="gzip")
    (tmp_path / "EMPTY").mkdir()
    sync_database(
        TableSource.from_folder(
            spark, write_files(tmp_path, {"CRM/README.md": ""}), ignore=["*.md"]
        ),
        store,
    )
    assert copies(store) == {
        "MAIN.plain": [(0,), (1,)],
        "MAIN.parted": [(0, 0, 7), (1, 1, 7)],
        "CRM.people": [(0,)],
    }


@pytest.mark.parametrize(
    "files",
    [
        {"t.json": '{"id": 1}\n{"id": \n'},
        {"t.csv": "a,b\n1,2,3\n"},
        {"t.csv/one.csv": "a,b\n1,2\n", "t.csv/two.csv": "b,a\n3,4\n"},
        {
            "t.parquet/one.parquet": {"id": [1]},
            "t.parquet/more/two.parquet": {"id": [2]},
        },
        {"t/part-0.parquet": {"id": [1]}, "t/d=1/part-0.parquet": {"id": [2]}},
    ],
    ids=[
        "malformed json",
        "ragged csv",
        "differing headers",
        "nested folder",
        "file beside partitions",
    ],
)
def test_sync_fails_when_table_cannot_be_fully_read(spark, store, tmp_path, files):
    source = TableSource.from_folder(spark, write_files(tmp_path, files))
    with pytest.raises(
        Exception, match="(?i)malformed|FAILED_READ_FILE|not a partition"
    ):
        sync_database(source, store)
    assert (store.run_ids(), get_call_statuses(store.calls.read())) == (
        [],
        ["SYNC BEGIN", "SYNC FAILURE"],
    )


@pytest.mark.parametrize(
    "names",
    [
        ["t.xlsx"],
        ["t.csv", "t.json"],
        ["t/part-0.avro"],
        ["A/B/C/t.csv"],
        ["t/part-0.csv", "t/part-1.json"],
        ["t/a=1/part-0.csv", "t/b=1/part-0.csv"],
        ["day=1/part-0.csv"],
    ],
)
def test_unsupported_formats_and_layouts_raise_unless_excluded(spark, tmp_path, names):
    folder = write_files(tmp_path, dict.fromkeys([*names, "fine.csv"], "id\n"))
    with pytest.raises(UnreadableSource):
        list(TableSource.from_folder(spark, folder).tables)
    assert list(TableSource.from_folder(spark, folder, only=["fine"]).tables) == [
        ("MAIN", "fine")
    ]


def test_partition_types_are_inferred_only_when_lossless(spark, tmp_path):
    partition_values = {
        "zip": ["01234", "1234"],
        "ver": ["1.10", "1.1"],
        "plus": ["+1", "1"],
        "short": ["2024-1-2", "2024-01-02"],
        "odd%3Aname": ["a%2Fb", "x y"],
        "void": ["__HIVE_DEFAULT_PARTITION__"] * 2,
        "small": ["-7", "__HIVE_DEFAULT_PARTITION__"],
        "large": ["3000000000", "1"],
        "_day": ["2024-01-02", "2024-12-31"],
    }
    paths = [
        "/".join(f"{key}={values[i]}" for key, values in partition_values.items())
        for i in (0, 1)
    ]
    df = load_tables(
        spark,
        write_files(
            tmp_path,
            {f"t/{path}/x.parquet": {"id": [i]} for i, path in enumerate(paths)},
        ),
    )["t"]
    assert rows(df) == [
        (
            0,
            "01234",
            "1.10",
            "+1",
            "2024-1-2",
            "a/b",
            None,
            -7,
            3000000000,
            date(2024, 1, 2),
        ),
        (1, "1234", "1.1", "1", "2024-01-02", "x y", None, None, 1, date(2024, 12, 31)),
    ]
    assert df.dtypes[5:9] == [
        ("odd:name", "string"),
        ("void", "string"),
        ("small", "int"),
        ("large", "bigint"),
    ]


def test_file_column_takes_precedence_over_partition_column(spark, tmp_path):
    assert rows(
        load_tables(
            spark, write_files(tmp_path, {"t/k=7/x.parquet": {"k": ["007"], "id": [1]}})
        )["t"]
    ) == [("007", 1)]


def test_blank_lines_in_single_column_csv_are_null_rows(spark, tmp_path):
    files = {
        "plain.csv": 'n\n1\n\n2\n"a\n\nb"\n""\n',
        "parted/k=01/x.csv": "n\r\n\r\n\r\n3\r\n",
        "wide.csv": "a,b\n\n1,2\n",
    }
    tables = load_tables(
        spark, write_files(tmp_path, files), parted=Declaration(columns="n int")
    )
    assert rows(tables["plain"]) == [(None,), ("",), ("1",), ("2",), ("a\n\nb",)]
    assert rows(tables["parted"]) == [(None, "01"), (None, "01"), (3, "01")]
    assert rows(tables["wide"]) == [("1", "2")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CR LF"])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, line_end):
    rng, alphabet, buffer = (
        Random(1),
        ["a", " ", '"', ",", "\r\n", "\n", "\r", "ü", "\\", "#"],
        io.StringIO(),
    )
    input_rows = [
        tuple("".join(rng.choices(alphabet, k=rng.randint(1, 9))) for _ in "ab")
        for _ in range(2000)
    ]
    csv.writer(buffer, lineterminator=line_end).writerows(["ab", *input_rows])
    assert rows(
        load_tables(spark, write_files(tmp_path, {"t.csv": buffer.getvalue()}))["t"]
    ) == sorted(input_rows)


@pytest.mark.parametrize(
    "endings",
    [("\n", "\r\n", "\n"), ("\r\n", "\r\n", "\n")],
    ids=["mostly LF", "mostly CR LF"],
)
def test_csv_table_supports_mixed_line_endings_across_files(
    spark, store, tmp_path, monkeypatch, endings
):
    files = {
        f"t/k={k}/a b%.csv": f'a,b{eol}"x\r\ny","\r"{eol}"\n",z{eol}'
        for k, eol in enumerate(endings)
    }
    files |= {
        f"one.csv/{k}.csv": f"n{eol}{eol}{k}{eol}" for k, eol in enumerate(endings)
    }
    sync_database(TableSource.from_folder(spark, write_files(tmp_path, files)), store)
    assert copies(store) == {
        "MAIN.t": [
            (*values, k) for values in (("\n", "z"), ("x\r\ny", "\r")) for k in range(3)
        ],
        "MAIN.one": [*[(None,)] * 3, ("0",), ("1",), ("2",)],
    }
    monkeypatch.setattr("snapledger.sources.formats.MOST_ODD_FILES", 0)
    with pytest.raises(UnreadableSource, match="unlike the rest"):
        load_tables(spark, str(tmp_path))


def test_unrepresentable_json_numbers_are_read_as_strings_or_rejected(spark, tmp_path):
    oversized_numbers = {
        "whole": "9" * 39,
        "tiny": "0." + "0" * 38 + "1",
        "huge": "1e400",
        "fine": "1.234567890123456789e5",
    }
    files = {
        f"{name}.json": f'{{"n": {number}}}\n{{"n": 2.50}}'
        for name, number in oversized_numbers.items()
    }
    files["quoted.json"] = f'{{"n": 1.7976931348623157E308, "s": "\\"{"9" * 50}"}}'
    assert {
        name: rows(df)
        for name, df in load_tables(
            spark, write_files(tmp_path / "kept", files)
        ).items()
    } == {
        **{
            name: sorted([(number,), ("2.50",)])
            for name, number in oversized_numbers.items()
        },
        "quoted": [(1.7976931348623157e308, '"' + "9" * 50)],
    }
    mixed_types_dir = write_files(
        tmp_path / "mixed", {"t.json": '{"n": true}\n{"n": 1e400}'}
    )
    with pytest.raises(UnreadableSource, match="too long"):
        load_tables(spark, mixed_types_dir)
    assert rows(
        load_tables(spark, mixed_types_dir, t=Declaration(columns="n string"))["t"]
    ) == [("1e400",), ("true",)]


def test_json_preserves_numeric_precision_and_rejects_keys_differing_only_by_case(
    spark, tmp_path
):
    files = {
        "long.json": '{"n": 9007199254740993}\n{"n": 1e3}',
        "short.json": '{"n": 0.5}\n{"n": 1e3}',
    }
    tables = load_tables(spark, write_files(tmp_path / "numbers", files))
    assert rows(tables["long"], "bigint(n)") == [(1000,), (9007199254740993,)]
    assert rows(tables["short"]) == [(0.5,), (1000.0,)]
    with pytest.raises(Exception, match="COLUMN_ALREADY_EXISTS"):
        load_tables(
            spark, write_files(tmp_path / "twins", {"t.json": '{"a": 1}\n{"A": 2}'})
        )


def test_json_preserves_mixed_types_and_empty_objects(spark, store, tmp_path):
    source = TableSource.from_folder(spark, str(tmp_path))
    for first, second in (("1", '"1"'), ('"1"', "1")):
        lines = [
            '{"OBJECT<":"x","VOID":1,"empty":{},"mixed":' + first + "}",
            '{"VOID":2,"deep":[{"e":{}}],"mixed":' + second + "}",
        ]
        write_files(tmp_path, {"t.json": "\n".join(lines)})
        assert sync_database(source, store)
        assert rows(store.as_of().table("MAIN", "t"), "to_json(struct(*))") == [
            (line,) for line in lines
        ]
    assert sync_database(source, store) is None


def test_declared_types_apply_and_undeclared_columns_are_kept(spark, tmp_path):
    files = {
        "typed.csv": "note,id\n007,007\n",
        "headless.csv": "1,x\n",
        "nested/k=07/x.json": '{"more": 1, "box": {"day": "2024-01-02", "also": true}}\n',
        "nothing/part-00000.json": "",
    }
    tables = load_tables(
        spark,
        write_files(tmp_path, files),
        typed=Declaration(columns="id int"),
        headless=Declaration(
            columns="id int, note string", options={"header": "false"}
        ),
        nested=Declaration(columns="box struct<day date>, absent int, k int"),
        nothing=Declaration(columns="id int"),
    )
    assert {name: rows(df) for name, df in tables.items()} == {
        "typed": [("007", 7)],
        "headless": [(1, "x")],
        "nested": [((date(2024, 1, 2), True), None, 1, 7)],
        "nothing": [],
    }


@pytest.mark.parametrize(
    ("files", "columns"),
    [
        ({"t.csv": "id\nx\n"}, "id int"),
        ({"t.csv": "id\n1\n"}, "other int"),
        ({"t.json": '{"id": "1"}'}, "id int"),
        ({"t.json": ""}, None),
    ],
    ids=["text for a number", "unknown column", "quoted number", "no columns"],
)
def test_mismatched_or_missing_schema_is_rejected(spark, tmp_path, files, columns):
    with pytest.raises(Exception, match="(?i)malformed|FAILED_READ_FILE|no column"):
        rows(
            load_tables(
                spark, write_files(tmp_path, files), t=Declaration(columns=columns)
            )["t"]
        )


def test_discovery_distinguishes_non_spark_table_folders_from_schema_folders(
    spark, tmp_path
):
    paths = [
        "duck/data_0.parquet",
        "duck/data_1.parquet",
        "hive/000000_0",
        "mine/a.parquet",
        "mine/b.parquet",
    ]
    paths += [
        "YEARS/data_2023.parquet",
        "YEARS/data_2024.parquet",
        "YEARS/ev/_day=1/x.parquet",
    ]
    folder = write_files(tmp_path, dict.fromkeys(paths, {"id": [1]}))
    tables = load_tables(spark, folder, hive=Declaration("parquet"), mine=Declaration())
    assert {name: df.count() for name, df in tables.items()} == {
        "duck": 2,
        "hive": 1,
        "mine": 2,
        "YEARS.data_2023": 1,
        "YEARS.data_2024": 1,
        "YEARS.ev": 1,
    }


def test_sync_rediscovers_tables_and_logs_skipped_paths(spark, store, tmp_path):
    folder = write_files(
        tmp_path,
        {"a.parquet": {"id": [1]}, "_old.parquet": {"id": [0]}, "notes.md": "hello"},
    )
    source = TableSource.from_folder(spark, folder, ignore=["*.md"]).unchecked(
        ("MAIN", "b")
    )
    (tmp_path / "vacant").mkdir()
    assert list(source.tables) == [("MAIN", "a")]
    write_files(tmp_path, {"b.parquet": {"id": [2]}})
    sync_database(source, store)
    assert rows(store.log.read(), "table_name", "fingerprint_check") == [
        ("a", True),
        ("b", False),
    ]
    assert rows(
        search_run_log(store.calls.read(), "passed over"), "matching_lines"
    ) == [(3,)]


def test_file_listing_is_limited_to_selected_tables(spark, tmp_path, monkeypatch):
    folder = write_files(
        tmp_path,
        dict.fromkeys(
            ["a.csv", "b.xlsx", "S/c/part-0.csv", "S/d.xlsx", "T/e.csv"], "id\n"
        ),
    )
    listed_paths = []
    original_list_files = folders.list_files
    monkeypatch.setattr(
        folders,
        "list_files",
        lambda spark, paths: listed_paths.extend(paths)
        or original_list_files(spark, paths),
    )
    source = TableSource.from_folder(spark, folder).limited_to(
        {("MAIN", "a"), ("S", "c"), ("S", "gone")}
    )
    assert list(source.tables) == [("MAIN", "a"), ("S", "c")]
    assert listed_paths == [f"file:{folder}/a.csv", f"file:{folder}/S/c"]


def test_cli_reads_declarations_from_file(spark, store, tmp_path):
    declarations_json = '{"MAIN": {"t": {"format": "csv", "columns": "a int", "options": {"sep": ";"}}}}'
    write_files(
        tmp_path, {"source/t": "a;b\n1;2\n", "declared.json": declarations_json}
    )
    assert (
        main(
            [
                "sync",
                str(tmp_path / "source"),
                store.root,
                "--declared",
                str(tmp_path / "declared.json"),
            ]
        )
        == 0
    )
    assert copies(store) == {"MAIN.t": [(1, "2")]}
