"""Arithmetic on `timestamp_ntz` values that is independent of the session time zone.

`timestampdiff`, `date_trunc` and `date_format` first convert to the session time zone, which shifts timestamps
that fall in a daylight-saving gap. Subtraction and casting to a date do not, so only those are used.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a naive datetime to a `timestamp_ntz` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since 1970-01-01 00:00, without time zone conversion."""
    return micros_between(F.expr(_EPOCH), timestamp)


def time_bucket(timestamp: Column, width_micros: int) -> Column:
    """Return the index of the fixed-width bucket containing `timestamp`, counted from the epoch."""
    return _floor_divide(epoch_micros(timestamp), width_micros)


def hour_start(hour_bucket: Column) -> Column:
    """Return the start timestamp of an hourly `time_bucket`."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 HOUR") * hour_bucket


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month, which is a cheaper grouping key than the formatted month."""
    return F.trunc(timestamp.cast("date"), "month")


def period_label(timestamp: Column, pattern: str = "yyyy-MM") -> Column:
    """Format a timestamp or date as a calendar period label that sorts chronologically."""
    return F.date_format(timestamp.cast("date"), pattern)


def format_duration(micros: Column) -> Column:
    """Format a duration like `1 days 06:00:00`, adding six decimals only if it has fractional seconds."""
    formatted = F.format_string(
        "%d days %02d:%02d:%02d",
        _floor_divide(micros, MICROS_PER_DAY),
        _floor_divide(micros, MICROS_PER_HOUR) % 24,
        _floor_divide(micros, MICROS_PER_MINUTE) % 60,
        _floor_divide(micros, MICROS_PER_SECOND) % 60,
    )
    fraction = micros % MICROS_PER_SECOND
    return F.when(fraction == 0, formatted).when(
        fraction > 0, F.concat(formatted, F.format_string(".%06d", fraction))
    )


def _floor_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
