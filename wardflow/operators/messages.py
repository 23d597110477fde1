"""Serialization and deserialization of events as JSON messages."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.functions.events import rejection_reason
from wardflow.operators.projection import select_once
from wardflow.schemas import (
    EVENT_SCHEMA,
    JSON_FIELD_NAMES,
    PARTITION_OFFSET_COLUMNS,
    BASE_EVENT_SCHEMA,
    STRING,
    build_schema,
    project_schema,
)

ENVELOPE_COLUMNS = (*PARTITION_OFFSET_COLUMNS, "kafka_timestamp")

_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_faulty",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
}


def encode_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize events as UTF-8 JSON with explicit nulls, keyed by state, retaining `replay_sequence` and `keep` columns."""
    payload = F.struct(
        *(
            F.col(name).alias(JSON_FIELD_NAMES.get(name, name))
            for name in EVENT_SCHEMA.names
        )
    )
    return events.select(
        message_key(F.col("uf")).alias("msg_key"),
        F.to_json(payload, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
        "replay_sequence",
        *keep,
    )


def message_key(state: Column) -> Column:
    """Return the binary message key for a state, or null if the state is empty."""
    return F.nullif(state, F.lit("")).cast("binary")


def decode_json(
    df: DataFrame, json_text: Column, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each row's JSON, returning the `keep` columns, the `schema` fields and a `malformed` flag.

    Anything other than one complete JSON object is malformed and yields all-null fields. Within an
    object, unknown fields are ignored, and a missing or mistyped field is null without affecting the others.
    """
    json_names = {name: JSON_FIELD_NAMES.get(name, name) for name in schema.names}
    wire_schema = build_schema(
        **{json_names[field.name]: field.dataType for field in schema}, _faulty=STRING
    )
    parsed_df = df.select(
        *keep,
        json_text.alias("_text"),
        F.from_json(json_text, wire_schema, _JSON_OPTIONS).alias("_parsed"),
    )
    # Spark flags both type mismatches and syntax errors as corrupt records. To distinguish them,
    # reparse the few flagged rows with a schema that accepts any object.
    lenient_parse = F.from_json(
        "_text", build_schema(id=STRING, _faulty=STRING), _JSON_OPTIONS
    )
    is_malformed = (
        F.col("_parsed._faulty").isNotNull() & lenient_parse["_faulty"].isNotNull()
    )
    decoded_df = select_once(
        parsed_df, *keep, _event=F.when(~is_malformed, F.col("_parsed"))
    )
    field_exprs = (
        f"_event.{json_name} AS {name}" for name, json_name in json_names.items()
    )
    return decoded_df.selectExpr(*keep, *field_exprs, "_event IS NULL AS malformed")


def decode_events(
    messages: DataFrame,
    fields: Iterable[str] = tuple(BASE_EVENT_SCHEMA.names),
    keep: Sequence[str] = ENVELOPE_COLUMNS,
) -> DataFrame:
    """Deserialize messages into flat, unvalidated events with their Kafka partition, offset and timestamp.

    Request only the `fields` you need, since the parser skips all others.
    """
    return decode_json(
        messages, payload_text(), project_schema(EVENT_SCHEMA, fields), keep
    ).drop("malformed")


def payload_text() -> Column:
    """Return the message value as a string."""
    return F.col("msg_value").cast("string")


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events that have a state, a principal diagnosis and a non-negative amount."""
    return events.filter(rejection_reason().isNull())
