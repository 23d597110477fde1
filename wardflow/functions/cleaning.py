"""Lenient parsing of dirty strings and numbers. Invalid values fall back to a default instead of raising."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# All Unicode whitespace characters (the highest is U+3000). Spark's `trim` only removes ASCII spaces.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# Regex matching zero or more of the same characters.
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]*"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def stripped(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace. Blank strings become empty."""
    return F.btrim(text, F.lit(WHITESPACE))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace. Blank strings become null."""
    return F.nullif(stripped(text), F.lit(""))


def trim_if_matches(text: ColumnOrName, pattern: str) -> Column:
    """Return the trimmed string if it fully matches the regex, otherwise null."""
    trimmed = stripped(text)
    return F.when(trimmed.rlike(rf"\A(?:{pattern})\z"), trimmed)


def as_int(column: ColumnOrName) -> Column:
    """Cast to int, returning null on failure. Numeric values are truncated, but the string '1.5' becomes null."""
    return as_column(column).try_cast("int")


def as_amount(column: ColumnOrName) -> Column:
    """Cast an amount to double, defaulting to 0 if it is null or unparseable."""
    return F.coalesce(as_column(column).try_cast("double"), F.lit(0.0))


def map_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a string in a small static mapping, returning null if it is not found."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(dict(mapping))), "map<string,string>"), text
    )
