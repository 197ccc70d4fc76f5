"""Date and time expressions. All use UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, timedelta

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# The wire format of event times: yyyy-MM-dd HH:mm:ss with an optional fraction of up to six digits.
EVENT_TIME_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_event_time(text: str) -> str:
    """Parse ``text`` as a UTC timestamp. Return null if it is not a valid timestamp in the wire format."""
    return f"IF({text} RLIKE r'{EVENT_TIME_PATTERN}', try_cast(concat({text}, 'Z') AS timestamp), NULL)"


def floor_time(timestamp: str, seconds: int) -> str:
    """Round ``timestamp`` down to a multiple of ``seconds`` since the Unix epoch."""
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {seconds * MICROS_PER_SECOND}L))"


def add_seconds(timestamp: str, seconds: int | str) -> str:
    """Add an integer number of seconds to ``timestamp``."""
    return f"timestamp_micros(unix_micros({timestamp}) + ({seconds}) * {MICROS_PER_SECOND}L)"


def micros_between(start: str, end: str) -> str:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def utc_date(timestamp: str) -> str:
    """Return the UTC calendar date of ``timestamp``."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def to_micros(timestamp: datetime) -> int:
    """Convert a datetime to epoch microseconds, like ``unix_micros``. Naive datetimes are local time, as in Spark."""
    return (timestamp.astimezone(UTC) - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(
        microseconds=1
    )


def to_days(day: date) -> int:
    """Convert a date to days since the Unix epoch, like ``unix_date``."""
    return day.toordinal() - date(1970, 1, 1).toordinal()
