"""UTC date and time expressions for epoch-millisecond timestamps.

Conversions use integer arithmetic, so results do not depend on the session time zone. Client
timestamps can be any 64-bit value: those outside the years 1 to 9999 convert to null instead of
raising an overflow error.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    floor,
    greatest,
    least,
    lit,
    month,
    next_day,
    pmod,
    timestamp_seconds,
    trunc,
    try_subtract,
    when,
    year,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
DAY_SECONDS = DAY_MS // SECOND_MS

_MIN_LONG = -(2**63)
_MAX_LONG = 2**63 - 1


def midnight_ms(day: date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def date_range_to_ms(start_date: date, end_date: date) -> tuple[int, int]:
    """Return epoch-millisecond bounds covering an inclusive date range.

    The lower bound is padded by one second because truncation toward zero makes dates before
    1970 start up to a second early.
    """
    return midnight_ms(start_date) - SECOND_MS, midnight_ms(end_date) + DAY_MS


MIN_TIMESTAMP_MS = midnight_ms(date.min)
MAX_TIMESTAMP_MS = midnight_ms(date.max) + DAY_MS - 1
INVALID_TIMESTAMP_RANGES = (
    (_MIN_LONG, MIN_TIMESTAMP_MS - 1),
    (MAX_TIMESTAMP_MS + 1, _MAX_LONG),
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _truncating_div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide `value` by `divisor`. The result is exact over the full 64-bit range."""
    value = _to_column(value)
    return _truncating_div(value, divisor) - (value % divisor < 0).cast("long")


def saturating_add(ms: Column | str, delta: int) -> Column:
    """Return `ms + delta`, clamped to the 64-bit range to avoid overflow."""
    ms = _to_column(ms)
    if delta >= 0:
        return when(ms > _MAX_LONG - delta, _MAX_LONG).otherwise(ms + delta)
    return when(ms < _MIN_LONG - delta, _MIN_LONG).otherwise(ms + delta)


def elapsed_ms(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` as a double, even if the difference would overflow a long."""
    start, end = _to_column(start), _to_column(end)
    return coalesce(try_subtract(end, start).cast("double"), end.cast("double") - start)


def intervals_between(
    start: Column | str, end: Column | str, interval_ms: int
) -> Column:
    """Return `floor((end - start) / interval_ms)`, avoiding overflow in `end - start`."""
    last_is_partial = pmod(end, lit(interval_ms)) < pmod(start, lit(interval_ms))
    return (
        floor_div(end, interval_ms)
        - floor_div(start, interval_ms)
        - last_is_partial.cast("long")
    )


def is_valid_timestamp(ms: Column | str = "ts") -> Column:
    """Check whether the timestamp is in the years 1 to 9999. Supports predicate pushdown."""
    return _to_column(ms).between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS)


def epoch_second(ms: Column | str = "ts") -> Column:
    """Convert epoch milliseconds to seconds, truncating toward zero (-1 ms becomes 0)."""
    return when(is_valid_timestamp(ms), _truncating_div(_to_column(ms), SECOND_MS))


def event_time(ms: Column | str = "ts") -> Column:
    """Convert epoch milliseconds to a timestamp with second precision."""
    return timestamp_seconds(epoch_second(ms))


def epoch_second_to_date(seconds: Column | str) -> Column:
    """Convert whole epoch seconds to a UTC date."""
    return date_from_unix_date(floor(_to_column(seconds) / DAY_SECONDS).cast("int"))


def event_date(ms: Column | str = "ts") -> Column:
    """Return the UTC date of the timestamp after truncating it to seconds."""
    return epoch_second_to_date(epoch_second(ms))


def event_hour(ms: Column | str = "ts") -> Column:
    """Return the UTC hour of the day (0 to 23)."""
    return _truncating_div(pmod(epoch_second(ms), lit(DAY_SECONDS)), 3_600).cast("int")


def event_minute(ms: Column | str = "ts") -> Column:
    """Return the minute of the hour (0 to 59)."""
    return _truncating_div(pmod(epoch_second(ms), lit(3_600)), 60).cast("int")


def date_parts(day: Column | str) -> list[Column]:
    """Extract the `year`, `month` and `day` columns from a date."""
    return [
        year(day).alias("year"),
        month(day).alias("month"),
        dayofmonth(day).alias("day"),
    ]


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return next_day(date_sub(day, 7), "Monday")


def month_start(day: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(day, "month")


def storage_date(ms: Column | str = "ts") -> Column:
    """Return the partition date for a timestamp.

    Out-of-range timestamps are clamped to the minimum or maximum date, and null maps to the
    minimum, so the result is never null and never decreases as the timestamp increases.
    """
    clamped_ms = least(
        greatest(_to_column(ms), lit(MIN_TIMESTAMP_MS)), lit(MAX_TIMESTAMP_MS)
    )
    return epoch_second_to_date(_truncating_div(clamped_ms, SECOND_MS))


def partition_week(ms: Column | str = "ts") -> Column:
    """Return the Monday that starts the timestamp's weekly partition."""
    return week_start(storage_date(ms))
