"""Strict parsers for the string fields of a CSV export."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as a missing reading.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Spark's casts are more lenient than these patterns: they also accept "Infinity", "1d" or a bare year.
_DECIMAL = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"

ISO_SECONDS = "yyyy-MM-dd HH:mm:ss"

# Fixed-width datetime pattern -> (validation regex, replacement that puts its groups in ISO order).
_FIXED_TIMES = {
    ISO_SECONDS: (r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", None),
    "MM/dd/yyyy HH:mm": (r"(\d\d)/(\d\d)/(?!0000)(\d{4}) (\d\d:\d\d)", "$3-$1-$2 $4"),
    "yyyy/MM/dd HH:mm:ss": (
        r"(?!0000)(\d{4})/(\d\d)/(\d\d) (\d\d:\d\d:\d\d)",
        "$1-$2-$3 $4",
    ),
    "dd/MM/yyyy HH:mm": (r"(\d\d)/(\d\d)/(?!0000)(\d{4}) (\d\d:\d\d)", "$3-$2-$1 $4"),
}
FIXED_TIME_PATTERNS = tuple(_FIXED_TIMES)


def is_missing(field: Column) -> Column:
    """Return whether a trimmed field is null or one of `MISSING_TOKENS`."""
    return field.isNull() | field.isin(*MISSING_TOKENS)


def is_number(field: Column) -> Column:
    """Return whether a trimmed field is a decimal number, with optional sign and exponent."""
    return F.coalesce(field.rlike(_DECIMAL), F.lit(False))


def to_number(field: Column) -> Column:
    """Parse a trimmed field as a double, returning null if it is not a decimal number."""
    return F.when(field.rlike(_DECIMAL), field.cast("double"))


def to_timestamp_ntz(field: Column, pattern: str | None = ISO_SECONDS) -> Column:
    """Parse a trimmed field as `timestamp_ntz` using a Spark datetime pattern.

    Returns null if the field does not match or is not a valid timestamp. If `pattern` is None, any ISO-like
    timestamp is accepted.
    """
    if pattern is None:
        return field.try_cast("timestamp_ntz")
    if pattern not in _FIXED_TIMES:
        return F.from_csv(
            field, "time timestamp_ntz", {"timestampNTZFormat": pattern, "sep": "\t"}
        )["time"]
    regex, iso_replacement = _FIXED_TIMES[pattern]
    iso_string = (
        F.regexp_replace(field, regex, iso_replacement) if iso_replacement else field
    )
    return F.when(field.rlike(rf"^{regex}\z"), iso_string.try_cast("timestamp_ntz"))
