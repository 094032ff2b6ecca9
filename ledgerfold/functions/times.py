"""UTC calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_micros(timestamp: str, unit: int) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {unit}))"


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return expr(
        f"date_from_unix_date(int({_floor_micros(timestamp, MICROS_PER_DAY)} div {MICROS_PER_DAY}))"
    )


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp column to the start of its UTC hour."""
    return expr(f"timestamp_micros({_floor_micros(timestamp, MICROS_PER_HOUR)})")
