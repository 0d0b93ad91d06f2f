"""Default timestamps, provider and schedule for the built-in queries."""

from datetime import UTC, datetime, time

from snapledger.operators.feeds import Provider

SYNC_START_TS = datetime(2024, 11, 7, 9, tzinfo=UTC)
LOG_WRITE_TS = datetime(2024, 11, 7, 12, tzinfo=UTC)
FIRST_LOAD_TS = datetime(2024, 1, 1, 9, tzinfo=UTC)

# Exports run at 09:00 UTC. The nightly schedule and the delta feed cutover use the provider's time zone.
EXPORT_TIME = time(9)
NIGHTLY_TIME = time(4)
DELTA_FEED_START = datetime(2024, 11, 2)
PROVIDER = Provider(schema="DELIVERY", time_zone="US/Eastern")
