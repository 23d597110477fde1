"""Event delivery to downstream consumers: pass-through, dead-letter routing and deduplication."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.admissions import STATE_BY_PREFIX, States
from wardflow.functions.events import rejection_reason
from wardflow.operators.lineage import checkpointed
from wardflow.operators.messages import (
    ENVELOPE_COLUMNS,
    decode_events,
    decode_json,
    payload_text,
    filter_valid_events,
)
from wardflow.operators.normalize import renormalize
from wardflow.operators.numbering import SortKey, number_rows
from wardflow.operators.projection import share_via_exchange_reuse
from wardflow.schemas import (
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    PARTITION_OFFSET_COLUMNS,
    BASE_EVENT_SCHEMA,
    STRING,
    merge_schemas,
    extend_schema,
    project_schema,
)
from wardflow.sources.topic import Topic
from wardflow.streaming.runtime import (
    ROCKSDB_STATE_STORE_SETTINGS,
    BatchSink,
    StreamConfig,
)

FLAT_EVENT_SCHEMA = merge_schemas(
    project_schema(MESSAGE_SCHEMA, ENVELOPE_COLUMNS), BASE_EVENT_SCHEMA
)
DEAD_LETTER_SCHEMA = extend_schema(MESSAGE_SCHEMA, reason=STRING)

# Every batch adds permanent files, so use the archiver's trigger interval instead of triggering every second.
DELIVERY_TRIGGER_INTERVAL = "30 seconds"


def start_flat_events(
    messages: DataFrame, path: str, config: StreamConfig
) -> StreamingQuery:
    """Append every message to a Parquet directory as a flat, unvalidated event."""
    writer = decode_events(messages).writeStream.format("parquet").option("path", path)
    return config.start(messages.sparkSession, writer)


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add the decoded event fields and a `reason` column with the first validation failure, or null if valid."""
    decoded = decode_json(
        messages, payload_text(), BASE_EVENT_SCHEMA, keep=MESSAGE_SCHEMA.names
    )
    reason = F.when(F.col("malformed"), "malformed_json").otherwise(rejection_reason())
    return decoded.withColumn("reason", reason).drop("malformed")


def start_dead_letter_router(
    messages: DataFrame,
    valid_path: str,
    dead_letter_sink: str | Topic,
    config: StreamConfig,
) -> StreamingQuery:
    """Route valid events to a directory, and rejects with their original bytes and reason to a directory or topic."""
    valid_sink = BatchSink(valid_path, FLAT_EVENT_SCHEMA)
    if isinstance(dead_letter_sink, str):
        write_dead_letters = BatchSink(dead_letter_sink, DEAD_LETTER_SCHEMA).append
    else:
        write_dead_letters = partial(_publish_dead_letters, dead_letter_sink)
    is_rejected = F.col("reason").isNotNull()

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            valid_sink.append(batch_df.filter(~is_rejected), batch_id)
            write_dead_letters(batch_df.filter(is_rejected), batch_id)
        finally:
            batch_df.unpersist()

    # Keep the payload only for dead letters, so the batch is cheap to cache for the second write.
    validated = with_rejection_reason(messages).withColumn(
        "msg_value", F.when(is_rejected, F.col("msg_value"))
    )
    return config.start(
        messages.sparkSession,
        validated.writeStream.foreachBatch(route_batch),
        DELIVERY_TRIGGER_INTERVAL,
    )


def start_dead_letter_publisher(
    messages: DataFrame, dead_letter_topic: Topic, config: StreamConfig
) -> StreamingQuery:
    """Publish invalid messages to a dead-letter topic, in offset order within each source partition.

    Key and value bytes are preserved. The headers contain `reason`, `source_partition`, `source_offset` and
    the record timestamp as `source_micros`.
    """
    rejected = (
        with_rejection_reason(messages)
        .dropna(subset="reason")
        .select(*DEAD_LETTER_SCHEMA.names)
    )
    writer = rejected.writeStream.foreachBatch(
        partial(_publish_dead_letters, dead_letter_topic)
    )
    return config.start(messages.sparkSession, writer, DELIVERY_TRIGGER_INTERVAL)


def recover_dead_letters(
    dead_letters: DataFrame, states: States = STATE_BY_PREFIX
) -> DataFrame:
    """Rebuild dead letters from their raw rows and return the valid ones as flat events with the original `reason`.

    This recovers from producer errors without requiring the producer to resend.
    """
    events = decode_events(
        dead_letters, EVENT_SCHEMA.names, keep=[*ENVELOPE_COLUMNS, "reason"]
    )
    return filter_valid_events(renormalize(events, states)).select(
        *FLAT_EVENT_SCHEMA.names, "reason"
    )


def start_deduplicator(
    messages: DataFrame, path: str, config: StreamConfig
) -> StreamingQuery:
    """Deduplicate by id with no time limit, appending the first event for each. Events with a null id are dropped.

    `dropDuplicates` would keep an arbitrary duplicate within a batch and shuffle all of them to one task. Instead,
    the state holds only a running count per id, which is unioned with the batch: an id is new if its batch count
    equals its running count. A `min` aggregate then selects the earliest event by record timestamp, partition and
    offset. Messages are decoded once, and duplicates are partially aggregated before each shuffle by id.
    """
    sink = BatchSink(path, FLAT_EVENT_SCHEMA)
    event = F.struct(
        "kafka_timestamp", *PARTITION_OFFSET_COLUMNS, *BASE_EVENT_SCHEMA.names
    ).alias("event")

    def write_new_events(batch_df: DataFrame, batch_id: int) -> None:
        is_new = F.count("event") == F.max("count")
        earliest_events = batch_df.groupBy("id").agg(
            F.min("event").alias("event"), is_new.alias("is_new")
        )
        sink.append(earliest_events.filter("is_new").select("event.*"), batch_id)

    events = share_via_exchange_reuse(
        decode_events(messages).dropna(subset="id")
    ).select("id", event)
    events_and_counts = events.unionByName(
        events.groupBy("id").count(), allowMissingColumns=True
    )
    writer = events_and_counts.writeStream.outputMode("update").foreachBatch(
        write_new_events
    )
    return config.start(
        messages.sparkSession,
        writer,
        DELIVERY_TRIGGER_INTERVAL,
        ROCKSDB_STATE_STORE_SETTINGS,
    )


def _publish_dead_letters(topic: Topic, rejected: DataFrame, batch_id: int) -> None:
    """Publish a batch of dead letters, named by query id and batch id so the topic can detect retries."""
    header_columns = {
        "reason": F.col("reason"),
        "source_partition": F.col("kafka_partition"),
        "source_offset": F.col("kafka_offset"),
        "source_micros": F.unix_micros("kafka_timestamp"),
    }
    headers = F.map_from_arrays(
        F.lit(list(header_columns)),
        F.array(*(value.cast("string") for value in header_columns.values())),
    )
    dead_letters = checkpointed(rejected.select(*DEAD_LETTER_SCHEMA.names))
    numbered = number_rows(
        dead_letters,
        [SortKey(name) for name in PARTITION_OFFSET_COLUMNS],
        pin=checkpointed,
    )
    messages = numbered.select(
        "msg_key",
        "msg_value",
        headers.alias("headers"),
        F.col("row_no").alias("replay_sequence"),
    )
    query_id = rejected.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    topic.publish(messages, datetime.now(UTC), name=f"{query_id}-{batch_id}")
