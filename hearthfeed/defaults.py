"""Default parameter values for the predefined queries."""

from datetime import UTC, datetime

# Jobs take `now` as an argument instead of reading the wall clock, so reruns are deterministic.
AS_OF = datetime(2024, 6, 10, tzinfo=UTC)
CYCLE_END = datetime(2024, 6, 13, tzinfo=UTC)

SENDER_NETWORK = "10.0.0.0/8"
PROVIDER = "feed"
