"""Generators for small record tables with as many edge cases as their key constraints allow.

All names, messages and values are synthetic. Values are sampled from short lists, so that ties, duplicates,
nulls and exact boundary values for every cutoff are common.
"""

from datetime import UTC, date, datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapledger.functions.times import epoch_millis
from snapledger.schemas import NAME_KEY, OBJECT, RECORD_TABLE_SCHEMAS, SLOT_KEY

SOURCE_ROWS_SCHEMA = """
    table_schema string, table_name string, seen_on date, record_id bigint, entity_code string, note string,
    event_ts timestamp, amount decimal(18, 4), reading double, is_active boolean, tags array<string>,
    attrs map<string, string>, origin struct<site: string, grade: int>
"""

DATABASES = ["INBOUND", "Inbound", "B", "ü"]
SCHEMAS = ["DELIVERY", "CORE", "Field Notes"]
TABLE_NAMES = [
    "PRICE_DAILY",
    "price_daily",
    "PRICE-DAILY",
    "P/L v1.2",
    "Zähler",
    "X_000001",
    "X",
    "A TO B",
]
OBJECTS = list(product(DATABASES, SCHEMAS, TABLE_NAMES))
SIZES = [None, 0, 1, 512, 10**9, 3 * 10**10, -5]
DAYS = [date(2024, 11, day) for day in (2, 3, 4, 5)]
ONE_MICROSECOND = timedelta(microseconds=1)

# In the provider's local time: the cutoffs, the DST overlap and gap, and the start of the nightly sync.
LOCAL_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 9, 29, 2, 30),
    datetime(2024, 10, 2),
    datetime(2024, 11, 2) - ONE_MICROSECOND,
    datetime(2024, 11, 2),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 11, 4, 4) - ONE_MICROSECOND,
    datetime(2024, 11, 4, 4),
]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write all record tables and the daily exports to ``output_dir``. Requires an active Spark session."""
    rng = Random(seed)
    log = _generate_object_log(rng)
    listings, source_rows = _generate_exports(rng)
    tables = {
        "object_log": log,
        "catalog_tables": _generate_catalog(rng, log),
        "store_schemas": _generate_store_schemas(rng, log),
        "share_grants": _generate_grants(rng),
        "scan_results": _scans(rng),
        "change_feed": _generate_feed(rng),
        "notifications": _generate_notifications(rng),
        "run_log": _generate_run_log(rng, log),
        "worker_slots": _generate_slots(rng),
        "source_objects": listings,
        "source_rows": source_rows,
    }
    for name, records in tables.items():
        rng.shuffle(records)
        write_table(output_dir, name, records)


def write_table(output_dir: Path, name: str, records: list[dict]) -> None:
    """Write one table as Parquet, filling missing columns with nulls."""
    schema = to_arrow_schema(
        StructType.fromDDL(RECORD_TABLE_SCHEMAS.get(name, SOURCE_ROWS_SCHEMA))
    )
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
    )


def _random_timestamp(rng: Random) -> datetime:
    day = datetime(2024, 10, 1, tzinfo=UTC) + timedelta(
        days=rng.choice([1, 10, 20, 30, 33, 36])
    )
    return (
        day
        + timedelta(hours=rng.choice([0, 0, 1, 3, 6]))
        + rng.choice([0, 0, -1, 1]) * ONE_MICROSECOND
    )


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.12 else value


def _random_object_key(rng: Random) -> dict:
    return dict(zip(OBJECT, rng.choice(OBJECTS), strict=True))


def _deduplicate(records: list[dict], keys: tuple[str, ...]) -> list[dict]:
    return list(
        {tuple(record[key] for key in keys): record for record in records}.values()
    )


def _make_copy_record(
    rng: Random, key: tuple, previous: dict, run_ts: datetime
) -> dict:
    commit_ts = _maybe_null(rng, run_ts.replace(day=1, hour=0, microsecond=0))
    return dict(
        zip(OBJECT, key, strict=True),
        request_id=_maybe_null(rng, rng.randrange(400)),
        request_ts=run_ts,
        prev_schema_name=_maybe_null(rng, previous.get("curr_schema_name")),
        prev_table_version=rng.choice(
            [previous.get("curr_table_version")] * 8 + [1, 99]
        ),
        curr_schema_name=f"{key[1]}_{run_ts:%Y_%m}_{rng.choice([1, run_ts.day]):02}",
        curr_table_version=max(
            1,
            previous.get("curr_table_version", 0)
            + rng.choice([1] * 30 + [0, 0, 2, 10**6]),
        ),
        source_fingerprint=_maybe_null(rng, rng.randrange(3)),
        source_commit_ts=commit_ts,
        source_bytes=rng.choice(SIZES),
        source_row_count=rng.choice([None, 0, 7]),
        target_fingerprint=_maybe_null(
            rng, rng.randrange(rng.choice([3, 3000, 3000, 3000]))
        ),
        target_commit_ts=_maybe_null(rng, run_ts),
        target_bytes=rng.choice(SIZES),
        target_row_count=rng.choice([None, -1, 0, 7, 7, 7, 8, 100]),
        fingerprint_check=rng.choice([True, False]),
    )


def _generate_object_log(rng: Random) -> list[dict]:
    """Histories with lost rows, snapshots created twice or listed after their deletion, and an unknown action."""
    log = []
    for db_name, max_runs, drop_probability in zip(
        DATABASES, (30, 12, 2), (0.3, 0.8, 0), strict=False
    ):
        keys = [key for key in OBJECTS if key[0] == db_name]
        histories = {key: [] for key in keys}
        for run_ts in sorted({_random_timestamp(rng) for _ in range(max_runs)}):
            run_fields = {"run_id": epoch_millis(run_ts), "create_ts": run_ts}
            is_high_churn = rng.random() < 0.5
            for key, history in histories.items():
                if rng.random() < (0.92 if is_high_churn else 0.04):
                    history.append(
                        _make_copy_record(
                            rng, key, history[-1] if history else {}, run_ts
                        )
                    )
                    log.append(history[-1] | run_fields | {"action": "CREATE"})
                elif history:
                    log.append(history[-1] | run_fields | {"action": "REFERENCE"})
                if history and rng.random() < 0.03:
                    log.append(
                        rng.choice(history)
                        | run_fields
                        | {"action": rng.choice(["REFERENCE", "NOTE"])}
                    )
            superseded = [
                snapshot for history in histories.values() for snapshot in history[:-1]
            ]
            if superseded and rng.random() < drop_probability:
                namespace = rng.choice(superseded)["curr_schema_name"]
                drop_fields = {
                    "run_id": run_fields["run_id"] + 5,
                    "create_ts": run_ts + 5000 * ONE_MICROSECOND,
                    "action": "DROP",
                }
                log += [
                    snapshot | drop_fields
                    for snapshot in superseded
                    if snapshot["curr_schema_name"] == namespace
                ]
    sampled_rows = [row for row in log if rng.random() < 0.97]
    orphan_drop = sampled_rows[0] | {"db_name": "GONE", "action": "DROP"}
    return _deduplicate(
        [*sampled_rows, orphan_drop], (*OBJECT, "run_id", "curr_table_version")
    )


def _generate_catalog(rng: Random, log: list[dict]) -> list[dict]:
    entries = [
        _random_object_key(rng)
        | {"layer": rng.choice(["source", "source", "published", "store"])}
        for _ in range(300)
    ]
    entries += [
        entry | {"table_schema": rng.choice(["INFORMATION_SCHEMA", "NEW"])}
        for entry in entries[:20]
    ]
    for row in rng.sample(log, len(log) // 3):
        snapshot_name = (
            f"{row['table_name']}_{row['curr_table_version']:06}"
            + rng.choice([""] * 12 + ["_OLD", "\n"])
        )
        entries.append(
            dict(
                db_name=row["db_name"],
                layer="store",
                table_schema=row["curr_schema_name"],
                table_name=snapshot_name,
            )
        )
    return [
        dict(
            entry,
            table_type=rng.choice(["BASE TABLE", "BASE TABLE", "VIEW"]),
            bytes=rng.choice(SIZES),
            row_count=rng.choice([None, 0, 7]),
            last_altered=rng.choice(
                [None, datetime(2024, 11, 1, tzinfo=UTC), _random_timestamp(rng)]
            ),
        )
        for entry in _deduplicate(entries, (*OBJECT, "layer"))
    ]


def _generate_store_schemas(rng: Random, log: list[dict]) -> list[dict]:
    namespaces = sorted(
        {(row["db_name"], row["curr_schema_name"]) for row in log} | {("B", "SCRATCH")}
    )
    existing = (namespace for namespace in namespaces if rng.random() < 0.85)
    return [
        dict(db_name=db_name, schema_name=name, create_ts=_random_timestamp(rng))
        for db_name, name in existing
    ]


def _generate_grants(rng: Random) -> list[dict]:
    grants = [
        dict(
            _random_object_key(rng),
            privilege="SELECT",
            granted_ts=_random_timestamp(rng),
        )
        for _ in range(90)
    ]
    grants += [
        grant | {"privilege": rng.choice(["USAGE", "SELECT"]), "table_name": None}
        for grant in grants[:12]
    ]
    return _deduplicate(grants, (*OBJECT, "privilege", "granted_ts"))


def _scans(rng: Random) -> list[dict]:
    scans = [
        dict(
            _random_object_key(rng),
            side=rng.choice(["source", "target"]),
            fingerprint=_maybe_null(rng, rng.randrange(3)),
            row_count=rng.choice([None, 0, 7]),
            last_commit_ts=_maybe_null(rng, _random_timestamp(rng)),
            bytes=rng.choice(SIZES),
        )
        for _ in range(220)
    ]
    scans = [
        scan
        for scan in _deduplicate(scans, (*OBJECT, "side"))
        if (scan["db_name"], scan["side"]) != ("B", "target")
    ]
    return scans + scans[:20]


def _generate_feed(rng: Random) -> list[dict]:
    feed = []
    for _ in range(400):
        db_name, table_schema, table_name = rng.choice(OBJECTS)
        polled_ts = _random_timestamp(rng)
        feed.append(
            dict(
                db_name=db_name,
                table_schema=_maybe_null(rng, table_schema),
                table_name=_maybe_null(rng, table_name + rng.choice([""] * 9 + [" "])),
                bytes=rng.choice(SIZES),
                request_id=_maybe_null(rng, rng.randrange(150)),
                request_ts=_maybe_null(
                    rng, polled_ts - timedelta(hours=rng.choice([0, 0, 1, 2, 4, 72]))
                ),
                polled_ts=polled_ts,
            )
        )
    resized = [request | {"bytes": rng.choice(SIZES)} for request in feed[:80]]
    replayed = [
        request
        | {"polled_ts": _random_timestamp(rng), "request_ts": _random_timestamp(rng)}
        for request in feed[:3]
    ]
    return feed + resized + replayed


def _generate_notifications(rng: Random) -> list[dict]:
    messages = [
        dict(
            db_name=rng.choice(["INBOUND", *DATABASES]),
            view_name=_maybe_null(rng, rng.choice(TABLE_NAMES)),
            resource_id=_maybe_null(rng, rng.choice(["", "a", "B"])),
            delivery_version=_maybe_null(rng, rng.randrange(-1, 9)),
            ingestion_ts=_maybe_null(rng, rng.choice(LOCAL_TIMESTAMPS)),
            notification_ts=_maybe_null(rng, rng.choice(LOCAL_TIMESTAMPS)),
        )
        for _ in range(150)
    ]
    return (
        messages
        + messages[:20]
        + [
            message | {"view_name": rng.choice(TABLE_NAMES)}
            for message in messages[:30]
        ]
    )


def _generate_slot(rng: Random) -> dict:
    return dict(
        db_name=rng.choice(DATABASES[:2]),
        scheduler_session_id=rng.randrange(2),
        partition_id=rng.randrange(3),
        method=rng.choice(["WORKER_SYNC", "WORKER_SYNC", "WORKER_REFRESH"]),
        create_ts=_random_timestamp(rng),
    )


def _generate_slots(rng: Random) -> list[dict]:
    slots = [
        dict(
            _generate_slot(rng),
            task_count=rng.randrange(9),
            task_bytes=rng.choice(SIZES),
        )
        for _ in range(250)
    ]
    return _deduplicate([*slots, slots[0] | {"db_name": "B"}], (*SLOT_KEY, "create_ts"))


def _generate_run_log(rng: Random, log: list[dict]) -> list[dict]:
    def generate_log_line() -> str:
        row = rng.choice(log)
        snapshot_name = f"{row['curr_schema_name']}.{row['table_name']}_{row['curr_table_version']:06}"
        texts = [
            f"COPY {row['table_schema']}.{row['table_name']} TO {snapshot_name}",
            f"USING RUN_ID: {row['run_id']}",
            "USING RUN_ID: " + "1" * 19,
            rng.choice(
                [
                    "COPY  TO ",
                    "COPY a\nb TO c \n",
                    "copy a TO b",
                    "COPY a",
                    "COPY TO b",
                    "PRICEXDAILY",
                ]
            ),
            "err.code: " + rng.choice(["", "7", "7 ", "x\ny"]),
            "err.message: " + rng.choice(["", "worker 3 failed", "no view\n near 7"]),
        ]
        return (
            "\r"
            + rng.choice(["08:00:01 ", "08:00:01   ", "8:00:01 ", "\r08:00:01 "])
            + rng.choice(texts)
        )

    calls = []
    for log_id in rng.sample(range(10_000), 900):
        call = _generate_slot(rng)
        if rng.random() < 0.4:
            call |= {
                "db_name": rng.choice(DATABASES),
                "method": rng.choice(["SYNC", "SYNC", "REFRESH", "sync"]),
            }
        status = rng.choice(
            ["BEGIN", "BEGIN", "END", "END", "FAILURE", "FAILURE", "WARNING"]
        )
        message = "".join(generate_log_line() for _ in range(rng.randrange(5)))
        calls.append(
            dict(
                call,
                log_id=log_id,
                session_id=rng.randrange(1, 4),
                status=status,
                message=message,
            )
        )
    return calls


def _generate_exports(rng: Random) -> tuple[list[dict], list[dict]]:
    """Generate daily exports where objects appear, disappear, change one value, gain a duplicate row or stay the same."""
    choices = {
        "record_id": [None, 1, 2],
        "entity_code": [None, "", "a", "a "],
        "note": [None, "a", "港 🚢"],
        "event_ts": [
            None,
            datetime(2024, 1, 1, tzinfo=UTC),
            datetime(2024, 1, 1, tzinfo=UTC) + ONE_MICROSECOND,
        ],
        "amount": [None, 1, 99_999_999_999_999],
        "reading": [None, 0.0, -0.0, float("nan")],
        "is_active": [None, True, False],
        "tags": [None, [], [None], ["x", None], [None, "x"], ["", "x"]],
        "attrs": [
            None,
            [],
            [("a", None), ("b", "c")],
            [("b", "c"), ("a", None)],
            [("a", "b"), ("c", None)],
        ],
        "origin": [None, {"site": None, "grade": None}, {"site": "s", "grade": None}],
    }
    listings, source_rows = [], []
    for name in rng.sample(list(product(SCHEMAS, TABLE_NAMES)), 18) + [
        ("LAUNCH", "TRIAL")
    ]:
        payload = [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(rng.randrange(4))
        ]
        last_altered = None
        for day in DAYS[-1:] if name[0] == "LAUNCH" else DAYS:
            if payload and rng.random() < 0.6:
                column = rng.choice(list(choices))
                updated_row = payload[0] | {column: rng.choice(choices[column])}
                payload = rng.choice(
                    [[updated_row, *payload[1:]]] * 6 + [[*payload, payload[0]], []]
                )
            if rng.random() < 0.4:
                last_altered = _maybe_null(
                    rng, datetime(2024, 11, rng.randrange(1, day.day), tzinfo=UTC)
                )
            key = dict(zip(NAME_KEY, name, strict=True), seen_on=day)
            source_rows += [key | row for row in payload]
            if rng.random() < 0.88:
                listings.append(
                    dict(
                        key,
                        table_type=rng.choice(["BASE TABLE", "VIEW"]),
                        last_altered=last_altered,
                    )
                )
    return listings, source_rows
