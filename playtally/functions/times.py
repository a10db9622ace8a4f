"""Date and timestamp arithmetic in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_millis,
    timestamp_seconds,
    trunc,
    unix_millis,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def cut_to_millis(instant: Column | str) -> Column:
    """Truncate a timestamp to millisecond precision."""
    return timestamp_millis(unix_millis(instant))


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round an integer towards negative infinity to a multiple of ``step``."""
    return number - pmod(number, lit(step))


def period_start(instant: Column | str, period_seconds: int) -> Column:
    """Return the start of the epoch-aligned period of ``period_seconds`` that contains a timestamp."""
    return timestamp_seconds(floor_to_multiple(unix_seconds(instant), period_seconds))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / DAY).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return trunc(utc_date(instant), "week")


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp in UTC with exactly three fractional digits, such as ``2025-03-28 07:05:09.120``."""
    # Avoid date_format: it uses the session time zone, which may have a daylight saving gap.
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    whole_seconds = timestamp_add("SECOND", unix_seconds(instant), epoch)
    millis = pmod(unix_millis(instant), lit(1000))
    return concat(
        whole_seconds.cast("string"), lit("."), lpad(millis.cast("string"), 3, "0")
    )


def utc_iso_text(instant: Column | str) -> Column:
    """Format a timestamp as an ISO-8601 string, such as ``2025-03-28T07:05:09.120Z``."""
    return concat(replace(utc_text(instant), lit(" "), lit("T")), lit("Z"))
