"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.cleaning import WHITESPACE_PATTERN, ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Spark's casts accept year 0000 and abbreviated forms, so validate the format first.
_ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_RAW_DATE_PATTERN = "(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})"


def parse_raw_date(text: ColumnOrName) -> Column:
    """Parse a `yyyyMMdd` date, ignoring surrounding whitespace. Invalid dates become null."""
    # Malformed input matches the second alternative and becomes '--', so a single regex pass is enough.
    pattern = (
        rf"(?s)\A(?:{WHITESPACE_PATTERN}{_RAW_DATE_PATTERN}{WHITESPACE_PATTERN}\z|.*)"
    )
    return F.regexp_replace(text, pattern, "$1-$2-$3").try_cast("date")


def format_event_date(date: Column) -> Column:
    """Format a date as `yyyy-MM-dd 00:00:00`, the format used in events."""
    return F.concat(date.cast("string"), F.lit(" 00:00:00"))


def parse_event_date(text: ColumnOrName) -> Column:
    """Parse the leading `yyyy-MM-dd` date, returning null if it is missing or invalid."""
    return F.regexp_extract(text, rf"\A{_ISO_DATE_PATTERN}", 0).try_cast("date")


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse `yyyy-MM-ddTHH:mm:ss` as a UTC timestamp, returning null if invalid."""
    matched = F.regexp_extract(
        text, rf"\A{_ISO_DATE_PATTERN}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z", 0
    )
    return F.concat(matched, F.lit("Z")).try_cast("timestamp")


def floor_div(dividend: ColumnOrName, divisor: int | Column) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    dividend = as_column(dividend)
    divisor_col = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor_col), divisor_col)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_seconds(timestamp), SECONDS_PER_DAY).cast("int")
    )


def period_start(timestamp: ColumnOrName, seconds: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned tumbling window of the given length."""
    return F.timestamp_seconds(floor_div(F.unix_seconds(timestamp), seconds) * seconds)


def month_index(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return as_column(year) * 12 + as_column(month)


def write_timestamp(now: datetime | None) -> Column:
    """Return `now` as a literal, defaulting to the query's current timestamp.

    In a streaming query the default is the micro-batch timestamp, which is stable across retries.
    """
    return F.current_timestamp() if now is None else F.lit(now)
