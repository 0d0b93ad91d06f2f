"""Test the naming, timestamp and log message helpers."""

from datetime import UTC, date, datetime, time

import pytest
from pyspark.sql import functions as F

from snapledger.functions.messages import error_template
from snapledger.functions.names import encode_folder_name, namespace, snapshot_name
from snapledger.functions.times import (
    epoch_millis,
    local_to_instant,
    resolve_utc_time,
    scheduled_instant,
)
from snapledger.session import create_small_df


def values(spark, ddl: str, input_rows: list[tuple], column) -> list:
    return [
        row[0]
        for row in create_small_df(spark, input_rows, ddl).select(column).collect()
    ]


def test_snapshot_name_zero_pads_version_without_truncating(spark):
    versions = [("A", 7), ("A_000001", 1_234_567)]
    assert values(
        spark, "table_name string, curr_table_version int", versions, snapshot_name()
    ) == [
        "A_000007",
        "A_000001_1234567",
    ]


@pytest.mark.parametrize(
    ("zone", "expected"), [("UTC", "S_2025_01_01"), ("US/Eastern", "S_2024_12_31")]
)
def test_namespace_uses_date_in_given_timezone(spark, zone, expected):
    request_rows = [("S", datetime(2025, 1, 1, 2, tzinfo=UTC))]
    assert values(
        spark,
        "table_schema string, request_ts timestamp",
        request_rows,
        namespace(zone),
    ) == [expected]


def test_encoded_folder_names_are_path_safe_short_and_unique(spark):
    names = [
        "A",
        "a",
        "a b",
        "a+b",
        "a~20b",
        "a%20b",
        "../x",
        "a*",
        "k=v",
        "Zähler",
        "é" * 300,
        "é" * 150 + "x" + "é" * 150,
    ]
    folders = values(
        spark, "name string", [(name,) for name in names], encode_folder_name("name")
    )
    assert folders[:3] == ["A", "a", "a~20b"]
    assert len(set(folders)) == len(names)
    assert all(
        folder.isascii() and len(folder) <= 200 and not set(folder) & set("/%*=+ ")
        for folder in folders
    )


@pytest.mark.parametrize(
    ("wall_clock", "utc"),
    [
        (
            datetime(2024, 7, 1, 12, 0, 0, 250_000),
            datetime(2024, 7, 1, 16, 0, 0, 250_000),
        ),
        (datetime(2024, 11, 3, 1, 30), datetime(2024, 11, 3, 5, 30)),
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 7, 30)),
    ],
    ids=["summer", "repeated hour", "skipped hour"],
)
def test_local_timestamps_convert_to_utc(spark, wall_clock, utc):
    millis_col = F.unix_millis(local_to_instant("shown", "US/Eastern"))
    assert values(spark, "shown timestamp_ntz", [(wall_clock,)], millis_col) == [
        epoch_millis(utc.replace(tzinfo=UTC))
    ]


def test_schedule_follows_daylight_saving_time():
    assert [
        scheduled_instant(date(2024, 11, day), time(4), "US/Eastern").hour
        for day in (2, 3)
    ] == [8, 9]


def test_naive_datetime_is_rejected():
    with pytest.raises(ValueError, match="no time zone"):
        resolve_utc_time(datetime(2024, 1, 1))


def test_error_template_replaces_names_and_numbers_with_placeholders(spark):
    # These error messages are synthetic.
    expected_templates = {
        "object SALES.OPEN ORDERS is no longer shared": "object <name> is no longer shared",
        "no right to read crm.Zähler_2.v2": "no right to read <name>",
        "ran out of time after 25.5 s": "ran out of time after <number> s",
        "can't open 'a b' at /data/x.parquet\n  near 7": "can't open <name> at <name> near <number>",
        "query 01b2-c3d4 on PRICE_DAILY failed.": "query <name> on <name> failed.",
        "x" * 100_000: "x" * 100_000,
    }
    input_rows = [(message,) for message in expected_templates]
    assert values(
        spark, "text string", input_rows, error_template(F.col("text"))
    ) == list(expected_templates.values())
