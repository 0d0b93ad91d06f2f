"""The call log, which records a BEGIN row followed by an END or FAILURE row for every call.

Calls that process many objects also write PROGRESS rows, which bounds row size without dropping any log lines.
Rows are small JSON files written without a Spark job, so failures are recorded even when the executors
themselves have failed.
"""

import json
import secrets
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapledger.functions.messages import (
    ERROR_CODE_MARKER,
    ERROR_TEXT_MARKER,
    LINE_BREAK,
)
from snapledger.functions.sql import quoted
from snapledger.functions.times import resolve_utc_time
from snapledger.schemas import RUN_LOG_SCHEMA
from snapledger.session import create_small_df
from snapledger.storage.files import FileSystem

# ``log_position`` is the latest run id in the object log at the time the row was written.
CALL_LOG_SCHEMA = f"{RUN_LOG_SCHEMA}, log_position bigint"

DETAILS_PER_ROW = 1000


class Call:
    """Tracks the start time, session id and buffered log lines of a call in progress.

    Args:
        log_progress: Callback that logs buffered detail lines before the call ends. None if the call is not logged.
    """

    def __init__(
        self,
        method: str,
        now: datetime | None,
        log_progress: Callable[["Call", str], None] | None = None,
    ):
        self.method = method
        self.now = resolve_utc_time(now)
        self.session_id = secrets.randbits(62)
        self._log_progress = log_progress
        self._started = time.monotonic()
        self._lines: list[tuple[str, bool]] = []
        self._details = 0

    def clock(self) -> datetime:
        """Return the call's logical start time plus the elapsed time."""
        return self.now + timedelta(seconds=time.monotonic() - self._started)

    def note(self, text: str) -> None:
        """Append a line to the call's final log row."""
        self._lines.append((self._line(text), False))

    def detail(self, text: str) -> None:
        """Buffer a per-object detail line, flushing to a PROGRESS row every ``DETAILS_PER_ROW`` lines."""
        if self._log_progress is None:
            return
        self._lines.append((self._line(text), True))
        self._details += 1
        if self._details % DETAILS_PER_ROW == 0:
            self._log_progress(
                self, "".join(line for line, is_detail in self._lines if is_detail)
            )
            self._lines = [
                (line, is_detail) for line, is_detail in self._lines if not is_detail
            ]

    @property
    def message(self) -> str:
        return "".join(line for line, _ in self._lines)

    def _line(self, text: str) -> str:
        return f"{LINE_BREAK}{self.clock():%H:%M:%S} {text.replace(LINE_BREAK, ' ')}"


class CallLog:
    """The call log for database ``db_name``, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, db_name: str):
        self._spark = spark
        self._files = FileSystem(spark, f"{root}/call_log")
        self._db_name = db_name

    def read(self) -> DataFrame:
        if not self._files.exists(self._files.root):
            return create_small_df(self._spark, [], CALL_LOG_SCHEMA)
        return self._spark.read.schema(CALL_LOG_SCHEMA).json(self._files.root)

    def as_sql(self) -> str:
        """Return a SQL query over the log files that picks up new rows as they are written."""
        columns = (
            f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
            for c in StructType.fromDDL(CALL_LOG_SCHEMA)
        )
        return f"SELECT {', '.join(columns)} FROM json.{quoted(self._files.root)}"

    @contextmanager
    def record(
        self,
        method: str,
        now: datetime | None,
        get_log_position: Callable[[], int | None],
    ) -> Iterator[Call]:
        """Log the start and end of a ``with`` block as a call. Exceptions are logged and re-raised."""
        call = Call(
            method,
            now,
            lambda call, details: self._write(
                call, "PROGRESS", get_log_position(), details
            ),
        )
        call.note(f"{method} BEGIN")
        self._write(call, "BEGIN", get_log_position())
        try:
            yield call
        except BaseException as error:
            self.fail(call, error, get_log_position())
            raise
        call.note(f"{method} END")
        self._write(call, "END", get_log_position())

    def fail(self, call: Call, error: BaseException, log_position: int | None) -> None:
        call.note(ERROR_CODE_MARKER + type(error).__name__)
        call.note(ERROR_TEXT_MARKER + str(error))
        self._write(call, "FAILURE", log_position)

    def copy_to(self, target: "CallLog") -> None:
        """Copy any rows that are missing from ``target``."""
        existing_names = set(target._files.names(target._files.root))
        for name in self._files.names(self._files.root):
            if name not in existing_names and not name.startswith("_"):
                target._add(name, self._files.read_text(f"{self._files.root}/{name}"))

    def _write(
        self,
        call: Call,
        status: str,
        log_position: int | None,
        message: str | None = None,
    ) -> None:
        row = {
            "log_id": time.time_ns(),
            "db_name": self._db_name,
            "create_ts": call.clock().isoformat(),
            "scheduler_session_id": 0,
            "session_id": call.session_id,
            "partition_id": 0,
            "method": call.method,
            "status": status,
            "message": message or call.message,
            "log_position": log_position,
        }
        self._add(f"{row['log_id']}-{call.session_id}.json", json.dumps(row))

    def _add(self, name: str, text: str) -> None:
        """Write a temp file and rename it. Spark ignores the ``_``-prefixed file, so readers never see a partial row."""
        temp_path = f"{self._files.root}/_{secrets.token_hex(8)}"
        self._files.write_text(temp_path, text)
        self._files.rename(temp_path, f"{self._files.root}/{name}")
