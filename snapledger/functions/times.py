"""Date and time expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROS_PER_DAY = 86_400_000_000

# Sentinel used as the latest commit time of a log with no commits.
NO_HISTORY_TIMESTAMP = datetime(2000, 1, 1, tzinfo=UTC)


def resolve_utc_time(now: datetime | None) -> datetime:
    """Return ``now`` in UTC, or the current time if it is ``None``. Naive datetimes are rejected as ambiguous."""
    if now is None:
        return datetime.now(UTC)
    if now.tzinfo is None:
        raise ValueError(f"{now} has no time zone")
    return now.astimezone(UTC)


def epoch_millis(timestamp: datetime) -> int:
    """Return whole milliseconds since the Unix epoch, the format used for run ids."""
    return (resolve_utc_time(timestamp) - EPOCH) // timedelta(milliseconds=1)


def scheduled_instant(day: date, local_time: time, time_zone: str = "UTC") -> datetime:
    """Return the UTC datetime for ``local_time`` on ``day`` in ``time_zone``."""
    return resolve_utc_time(datetime.combine(day, local_time, ZoneInfo(time_zone)))


def instant(timestamp: datetime) -> Column:
    """Return a ``timestamp`` literal."""
    return F.expr(f"TIMESTAMP_LTZ '{resolve_utc_time(timestamp).isoformat()}'")


def wall_clock(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal of the wall-clock time, discarding any time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat()}'")


def local_date(column: str, time_zone: str = "UTC") -> Column:
    """Convert a ``timestamp`` column to its calendar date in ``time_zone``."""
    if time_zone == "UTC":
        micros = f"unix_micros({column})"
        return F.expr(
            f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}))"
        )
    utc_ntz = f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return F.expr(
        f"CAST(convert_timezone('UTC', '{ZoneInfo(time_zone).key}', {utc_ntz}) AS date)"
    )


def local_to_instant(column: str, time_zone: str) -> Column:
    """Convert a ``timestamp_ntz`` column to ``timestamp``, interpreting it as local time in ``time_zone``.

    Times in a DST overlap resolve to the earlier instant, and times in a DST gap are interpreted as standard time.
    """
    parts = (
        f"extract({part} FROM {column})"
        for part in ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")
    )
    return F.expr(
        f"make_timestamp_ltz({', '.join(parts)}, '{ZoneInfo(time_zone).key}')"
    )


def elapsed_millis(start_col: str, end_col: str) -> Column:
    """Return the whole milliseconds elapsed between two ``timestamp`` columns."""
    return F.expr(f"(unix_micros({end_col}) - unix_micros({start_col})) div 1000")


def elapsed_seconds(start_col: str, end_col: str) -> Column:
    """Return the whole seconds elapsed between two ``timestamp`` columns."""
    return F.expr(f"(unix_micros({end_col}) - unix_micros({start_col})) div 1000000")
