"""Topic audits: partition skew, message ordering, schema drift and archive completeness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.cleaning import map_values
from wardflow.functions.dates import MICROS_PER_SECOND
from wardflow.operators.blocked_windows import with_preceding_max
from wardflow.operators.deduplicate import exclude_existing_keys
from wardflow.operators.lineage import checkpointed
from wardflow.operators.lookup import Lookup
from wardflow.operators.messages import ENVELOPE_COLUMNS, decode_events, payload_text
from wardflow.schemas import EVENT_SCHEMA, JSON_FIELD_NAMES

_OFFSETS_PER_BLOCK = 2**14


def partition_health(
    messages: DataFrame, lateness_limit_seconds: int = 120
) -> DataFrame:
    """Report size, offset gaps and out-of-order arrivals per topic partition.

    Lateness is how far a message's timestamp lags the maximum timestamp at earlier offsets in its partition.
    """
    message_sizes = messages.select(
        *ENVELOPE_COLUMNS, F.octet_length("msg_value").alias("bytes")
    )
    timestamp_micros = F.unix_micros("kafka_timestamp")
    with_max_timestamp = with_preceding_max(
        message_sizes,
        "newest",
        timestamp_micros,
        keys=["kafka_partition"],
        position=F.col("kafka_offset"),
        block_size=_OFFSETS_PER_BLOCK,
    )
    lateness = F.greatest(F.col("newest") - timestamp_micros, F.lit(0))
    count = F.count("*")
    first_offset = F.min("kafka_offset")
    last_offset = F.max("kafka_offset")
    return with_max_timestamp.groupBy("kafka_partition").agg(
        count.alias("messages"),
        (count / messages.agg(F.count("*")).scalar()).alias("message_share"),
        F.zeroifnull(F.sum("bytes")).alias("payload_bytes"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - count).alias("missing_offsets"),
        F.count_if(lateness > 0).alias("out_of_order"),
        F.count_if(lateness > lateness_limit_seconds * MICROS_PER_SECOND).alias(
            "too_late"
        ),
        (F.max(lateness) / MICROS_PER_SECOND).alias("max_late_seconds"),
    )


def field_drift(messages: DataFrame) -> DataFrame:
    """Report the top-level payload fields and JSON types that producers send, and when each was seen.

    This surfaces unknown and mistyped fields, which decoding drops silently.
    """
    parsed = messages.select(
        "kafka_timestamp", F.try_parse_json(payload_text()).alias("payload")
    )
    fields = parsed.lateralJoin(
        messages.sparkSession.tvf.variant_explode(F.col("payload").outer())
    )
    is_declared = F.col("key").isin(
        [JSON_FIELD_NAMES.get(name, name) for name in EVENT_SCHEMA.names]
    )
    return (
        fields.filter(F.col("key").isNotNull())
        .groupBy(
            F.col("key").alias("field_name"), _json_type("value").alias("json_type")
        )
        .agg(
            is_declared.alias("declared"),
            F.count("*").alias("messages"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
    )


def unarchived_messages(messages: DataFrame, archived: DataFrame) -> DataFrame:
    """Return messages that match no archived event on id and emission time.

    A message is 'lost' if its Kafka timestamp is at or before the archive's high-water mark, otherwise 'pending'.
    """
    emission_key = F.unhex(F.sha1(F.to_json(F.struct("id", "emitido_em")))).alias(
        "sending"
    )
    events_with_id = decode_events(messages, ["id", "emitido_em"]).dropna(subset="id")
    published = checkpointed(
        events_with_id.select(*ENVELOPE_COLUMNS, "id", emission_key)
    )
    unarchived_keys = exclude_existing_keys(
        published.select("sending").distinct(), archived.select(emission_key), "sending"
    )
    missing = Lookup(unarchived_keys, "sending").join(published)
    is_lost = (
        F.col("kafka_timestamp") <= archived.agg(F.max("ingestao_timestamp")).scalar()
    )
    return missing.select(
        *ENVELOPE_COLUMNS,
        "id",
        F.when(is_lost, "lost").otherwise("pending").alias("finding")
    )


def _json_type(variant_col: str) -> Column:
    # Check for objects first, because schema_of_variant would infer the schema of every nested field.
    is_object = F.try_variant_get(variant_col, "$", "struct<>").isNotNull()
    type_by_prefix = {
        "STRI": "string",
        "ARRA": "array",
        "VOID": "null",
        "BOOL": "boolean",
    }
    scalar_or_array = map_values(
        F.substring(F.schema_of_variant(variant_col), 1, 4), type_by_prefix
    )
    return F.when(is_object, "object").otherwise(
        F.coalesce(scalar_or_array, F.lit("number"))
    )
