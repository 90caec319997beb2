"""Injectable clocks. Jobs take a clock argument so that runs are reproducible."""

from collections.abc import Callable
from datetime import UTC, datetime

Clock = Callable[[], datetime]

# Default reference time for the built-in queries.
REFRESH_TIME = datetime(2026, 4, 1)


def utc_now() -> datetime:
    """Return the current time in the warehouse format: naive UTC, truncated to seconds."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def fixed_clock(timestamp: datetime) -> Clock:
    """Create a clock that always returns `timestamp`."""
    return lambda: timestamp
