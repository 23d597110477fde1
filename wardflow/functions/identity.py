"""Content hashes for raw admissions, which have no natural key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.schemas import INT, MONEY, RAW_ADMISSION_SCHEMA, STRING

# SQL templates that serialize column `{0}` as a JSON value, preserving nulls.
_INTEGER_TEMPLATE = "string({0})"
_AMOUNT_TEMPLATE = (
    "if(endswith(string({0}), '0'), string(cast({0} AS DECIMAL(11, 1))), string({0}))"
)
_PLAIN_TEXT_TEMPLATE = """concat('"', {0}, '"')"""
_ESCAPED_TEXT_TEMPLATE = "btrim(to_json(array({0})), '[]')"


def record_id() -> Column:
    """Return a deterministic ID for a raw row, stable across loads.

    The ID is the SHA-1 of the uncleaned row as canonical JSON: sorted keys, a space after each comma
    and colon, explicit nulls, amounts like 100.0 or 12.34, and lowercase hex escapes. The IDs of
    archived events depend on this exact serialization, so it must not change.

    Rows rarely need JSON escaping, so those that don't take a fast path using plain concatenation.
    """
    string_columns = (
        field.name for field in RAW_ADMISSION_SCHEMA if field.dataType == STRING
    )
    needs_escapes = F.concat_ws("", *string_columns).rlike(r'["\\\x00-\x1f]')
    escaped = _lowercase_hex_escapes(_build_json_object(_ESCAPED_TEXT_TEMPLATE))
    return F.sha1(
        F.when(needs_escapes, escaped).otherwise(
            _build_json_object(_PLAIN_TEXT_TEMPLATE)
        )
    )


def row_fingerprint() -> Column:
    """Return a 20-byte hash of a raw row, so rows can be compared without shuffling every column."""
    return F.unhex(F.sha1(F.to_json(F.struct(*RAW_ADMISSION_SCHEMA.names))))


def _build_json_object(string_template: str) -> Column:
    templates = {
        INT: _INTEGER_TEMPLATE,
        MONEY: _AMOUNT_TEMPLATE,
        STRING: string_template,
    }
    parts = []
    for name in sorted(RAW_ADMISSION_SCHEMA.names):
        separator = ", " if parts else "{"
        value = templates[RAW_ADMISSION_SCHEMA[name].dataType].format(name)
        parts += [f"""'{separator}"{name}": '""", f"coalesce({value}, 'null')"]
    return F.expr(f"concat({', '.join(parts)}, '}}')")


def _lowercase_hex_escapes(json_text: Column) -> Column:
    # Match escaped backslashes separately so literal text that resembles a hex escape is left unchanged.
    parts = F.regexp_extract_all(json_text, F.lit(r"\\u....|\\.|[^\\]+"), 0)
    lowercased = F.transform(
        parts,
        lambda part: F.when(part.startswith("\\u"), F.lower(part)).otherwise(part),
    )
    return F.array_join(lowercased, "")
