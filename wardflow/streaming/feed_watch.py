"""Streaming jobs that monitor the feed: offset progress, activity gaps, replays and cardinality."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.dates import MICROS_PER_SECOND, SECONDS_PER_HOUR, period_start
from wardflow.functions.events import VALIDATED_FIELDS, money_sum
from wardflow.functions.sketches import distinct_sketch
from wardflow.operators.lineage import checkpointed
from wardflow.operators.lookup import Lookup
from wardflow.operators.messages import decode_events, filter_valid_events
from wardflow.operators.projection import share_via_exchange_reuse
from wardflow.plans.ledger import record_stream_offsets
from wardflow.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from wardflow.sources.archive import Archive
from wardflow.sources.keyed_table import KeyedTable, TableLayout
from wardflow.streaming.runtime import (
    ROCKSDB_STATE_STORE_SETTINGS,
    BatchSink,
    StreamConfig,
    upsert_stream,
)

# The aggregation state is small enough to keep windows open for the topic's full retention period.
FEED_WATERMARK_DELAY = "7 days"
SESSION_GAP_SECONDS = 300
REPLAY_TRIGGER_INTERVAL = "5 minutes"

FEED_ACTIVITY = TableLayout(
    "feed_activity",
    build_schema(
        uf=STRING,
        slot_start=TIMESTAMP,
        first_ts=TIMESTAMP,
        last_ts=TIMESTAMP,
        messages=LONG,
        total_obitos=LONG,
    ),
    key_order="uf,-slot_start",
)

FEED_CARDINALITY = TableLayout(
    "feed_variety",
    build_schema(
        hour_start=TIMESTAMP, event_count=LONG, facilities=LONG, distinct_ids=LONG
    ),
    key_order="-hour_start",
)

REPLAY_COUNTS_SCHEMA = build_schema(
    hour_start=TIMESTAMP, uf=STRING, messages=LONG, replayed=LONG, fresh_valor=DOUBLE
)


def start_progress_recorder(
    messages: DataFrame,
    ledger: KeyedTable,
    config: StreamConfig,
    now: datetime | None = None,
) -> StreamingQuery:
    """Record each partition's latest consumed offset after every non-empty batch."""
    timestamped = messages.withColumn("batch_time", F.current_timestamp())
    offsets = timestamped.groupBy("kafka_partition").agg(
        F.max("kafka_offset").alias("kafka_offset"),
        (F.max("batch_time") == F.current_timestamp()).alias("advanced"),
    )
    writer = offsets.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: record_stream_offsets(ledger, batch_df, now)
    )
    return config.start(messages.sparkSession, writer)


def start_feed_activity(
    messages: DataFrame,
    table: KeyedTable,
    config: StreamConfig,
    watermark_delay: str = FEED_WATERMARK_DELAY,
) -> StreamingQuery:
    """Upsert per-state message counts into a `FEED_ACTIVITY` table, in tumbling windows as long as the session gap.

    Spark's session windows would send all of a state's messages through one task and would not emit open sessions.
    Tumbling windows are partially aggregated before the shuffle, and none can span two sessions. A window accepts
    messages until event time is `watermark_delay` past its end.
    """
    events = decode_events(messages, ["uf", "obito"], keep=["kafka_timestamp"]).filter(
        F.col("uf").isNotNull()
    )
    windowed = (
        events.withWatermark("kafka_timestamp", watermark_delay)
        .groupBy("uf", F.window("kafka_timestamp", f"{SESSION_GAP_SECONDS} seconds"))
        .agg(
            F.min("kafka_timestamp").alias("first_ts"),
            F.max("kafka_timestamp").alias("last_ts"),
            F.count("*").alias("messages"),
            F.count_if("obito").alias("total_obitos"),
        )
    )
    return upsert_stream(
        windowed.withColumn("slot_start", F.col("window.start")).drop("window"),
        table,
        config,
    )


def sessionize_feed_activity(activity: DataFrame) -> DataFrame:
    """Group each state's activity into sessions split by gaps of over five minutes, including open sessions.

    The input has at most 288 rows per state per day, regardless of message volume.
    """
    window_spec = Window.partitionBy("uf").orderBy("slot_start")
    gap_micros = F.unix_micros("first_ts") - F.unix_micros(
        F.lag("last_ts").over(window_spec)
    )
    return (
        activity.withColumn(
            "resumes", gap_micros > SESSION_GAP_SECONDS * MICROS_PER_SECOND
        )
        .withColumn("session", F.count_if("resumes").over(window_spec))
        .groupBy("uf", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("messages").alias("messages"),
            F.sum("total_obitos").alias("total_obitos"),
        )
        .drop("session")
    )


def start_feed_cardinality(
    messages: DataFrame,
    table: KeyedTable,
    config: StreamConfig,
    watermark_delay: str = FEED_WATERMARK_DELAY,
) -> StreamingQuery:
    """Upsert hourly counts of valid events and their distinct facilities and ids into a `FEED_CARDINALITY` table.

    Distinct counts are estimated with HyperLogLog sketches, so each window's state has a fixed size. A window
    accepts messages until event time is `watermark_delay` past its end.
    """
    events = filter_valid_events(
        decode_events(
            messages, [*VALIDATED_FIELDS, "cnes", "id"], keep=["kafka_timestamp"]
        )
    )
    hourly_counts = (
        events.withWatermark("kafka_timestamp", watermark_delay)
        .groupBy(F.window("kafka_timestamp", "1 hour"))
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_estimate(distinct_sketch("cnes")).alias("facilities"),
            F.hll_sketch_estimate(distinct_sketch("id")).alias("distinct_ids"),
        )
    )
    return upsert_stream(
        hourly_counts.withColumn("hour_start", F.col("window.start")).drop("window"),
        table,
        config,
    )


def start_replay_counter(
    messages: DataFrame, archive: Archive, path: str, config: StreamConfig
) -> StreamingQuery:
    """Append per-batch counts of replays: messages sent after their admission was already archived.

    The archive is also read as a stream, and the state store holds each id's first ingestion time. Each archive
    file is therefore read once, including files added later, and a batch looks up only its own ids.
    """
    sink = BatchSink(path, REPLAY_COUNTS_SCHEMA)
    is_replay = (F.col("first_ingested") < F.col("kafka_timestamp")).eqNullSafe(True)

    def count_replays(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpointed(batch_df)
        is_message = F.col("first_ingested").isNull()
        counts = (
            Lookup(batch_df.filter(~is_message).select("id", "first_ingested"), "id")
            .join(batch_df.filter(is_message).drop("first_ingested"), "left")
            .groupBy(
                period_start("kafka_timestamp", SECONDS_PER_HOUR).alias("hour_start"),
                "uf",
            )
            .agg(
                F.count("*").alias("messages"),
                F.count_if(is_replay).alias("replayed"),
                money_sum(F.when(~is_replay, F.col("valor_aih"))).alias("fresh_valor"),
            )
        )
        sink.append(counts, batch_id)

    spark = messages.sparkSession
    events = share_via_exchange_reuse(
        decode_events(messages, ["id", "uf", "valor_aih"]).dropna(subset="id")
    )
    # In update mode, the aggregate emits a row for each id in the batch, so adding message ids acts as a state lookup.
    first_ingested = (
        archive.stream(spark, ["id", "ingestao_timestamp"])
        .unionByName(
            events.select("id", F.lit(True).alias("asked")), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(
            F.when(F.bool_or("asked"), F.min("ingestao_timestamp")).alias(
                "first_ingested"
            )
        )
        .dropna()
    )
    writer = events.unionByName(
        first_ingested, allowMissingColumns=True
    ).writeStream.outputMode("update")
    return config.start(
        spark,
        writer.foreachBatch(count_replays),
        REPLAY_TRIGGER_INTERVAL,
        ROCKSDB_STATE_STORE_SETTINGS,
    )


def aggregate_replay_counts(counts: DataFrame) -> DataFrame:
    """Sum the per-batch output of `start_replay_counter` by hour and state."""
    return counts.groupBy("hour_start", "uf").agg(
        F.sum("messages").alias("messages"),
        F.sum("replayed").alias("replayed"),
        money_sum("fresh_valor").alias("fresh_valor"),
    )
