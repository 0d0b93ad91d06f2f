"""Per-database sync configuration."""

from dataclasses import dataclass
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class Settings:
    """Settings that control how a database is synced.

    Attributes:
        keep_runs: Number of runs whose snapshots are retained by post-sync compaction; ``None`` disables compaction.
        time_zone: Time zone for the daily schedule and the dates in namespace names.
        parallelism: Number of tables copied concurrently. Each copy is itself distributed across the cluster.
        high_water_mark: Ignore feed requests at or before the latest source commit in the log.
            Disable for feeds with late-arriving requests; deduplication then relies on request ids alone.
    """

    keep_runs: int | None = 14
    time_zone: str = "UTC"
    parallelism: int = 8
    high_water_mark: bool = True

    def __post_init__(self) -> None:
        if self.keep_runs is not None and self.keep_runs < 1:
            raise ValueError("keep_runs must be at least 1")
        if self.parallelism < 1:
            raise ValueError("parallelism must be at least 1")
        ZoneInfo(self.time_zone)


DEFAULT_SETTINGS = Settings()
