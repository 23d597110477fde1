"""Predefined streaming queries. Each processes the available messages in a warehouse's topic and returns the output."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.dates import floor_div
from wardflow.functions.events import money_sum
from wardflow.operators.lineage import stored
from wardflow.operators.lookup import Lookup
from wardflow.operators.messages import ENVELOPE_COLUMNS
from wardflow.operators.monthly import map_to_counts
from wardflow.plans.layers import LambdaPipeline
from wardflow.plans.reading import SPEED_ROW_TTL, expire_speed_rows
from wardflow.schemas import (
    INT,
    PARTITION_OFFSET_COLUMNS,
    EVENT_WITH_OFFSET_SCHEMA,
    extend_schema,
)
from wardflow.sources.archive import DATE_PARTITION_COLUMNS, Archive
from wardflow.sources.serving import MERGED_VIEW, RUN_LEDGER, SPEED_VIEW
from wardflow.sources.topic import ParquetTopic
from wardflow.sources.warehouse import Warehouse
from wardflow.streaming import delivery, feed_watch, rebilling, speed_layer
from wardflow.streaming.archiver import start_archiver
from wardflow.streaming.runtime import BatchSink
from wardflow.workspace import BATCH_CUTOFF, RUN_TIME, Workspace

_SEPTEMBER_START = datetime(2025, 9, 1, tzinfo=UTC)


def archive_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every topic message to a JSON archive and return the archived events."""
    workspace = Workspace(spark, data_dir)
    messages, config = workspace.topic_stream()
    archive = Archive(workspace.path("archive"))
    start_archiver(messages, archive, config).awaitTermination()
    fields = [
        "id",
        "emitido_em",
        "uf",
        "cnes",
        "cid_principal",
        "cid_descricao",
        "idade",
        "data_internacao",
        "dias_permanencia",
        "valor_aih",
        "obito",
        "source_table",
        "replay_sequence",
        "replay_cycle",
    ]
    nested_aliases = {
        f"raw_aih.{name}": f"raw_{name}" for name in ("n_aih", "cbor", "val_tot")
    }
    archived = archive.read(spark, [*fields, *nested_aliases])
    return archived.select(
        *fields, *(F.col(path).alias(name) for path, name in nested_aliases.items())
    )


def archive_partitioned_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily control totals for an archive partitioned by record date."""
    workspace = Workspace(spark, data_dir)
    messages, config = workspace.topic_stream()
    archive = Archive(workspace.path("archive"), "parquet", by_day=True)
    start_archiver(
        messages, archive, config, ingested_at=F.col("kafka_timestamp")
    ).awaitTermination()
    return (
        archive.read(spark)
        .groupBy(*DATE_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("id").isNull()).alias("without_id"),
            F.count("raw_aih.n_aih").alias("with_raw"),
            money_sum("valor_aih").alias("total_valor"),
        )
    )


def archive_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive after three archiver runs: one on each half of the topic and one with no new messages."""
    workspace = Workspace(spark, data_dir)
    topic = ParquetTopic(workspace.path("topic"))
    config = workspace.catch_up()
    archive = Archive(
        workspace.path("archive"),
        schema=extend_schema(EVENT_WITH_OFFSET_SCHEMA, run_no=INT),
    )

    def run_archiver(run_no: int) -> None:
        messages = topic.stream(spark, config.checkpoint).withColumn(
            "run_no", F.lit(run_no)
        )
        start_archiver(messages, archive, config).awaitTermination()

    for run_no, split in enumerate(
        _split_by_offset_range(workspace.inputs.messages(), 2), start=1
    ):
        topic.append(split)
        run_archiver(run_no)
    run_archiver(3)
    return archive.read(
        spark, [*PARTITION_OFFSET_COLUMNS, "run_no", "id", "uf", "valor_aih"]
    )


def speed_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speed layer on all available messages and return the stored speed view."""
    workspace = Workspace(spark, data_dir)
    messages, config = workspace.topic_stream(stateful=True)
    view = workspace.store(SPEED_VIEW).speed_view
    speed_layer.start_speed_layer(
        messages, view, config, now=RUN_TIME
    ).awaitTermination()
    diagnosis_count = F.array_size(F.map_keys("internacoes_por_cid")).alias(
        "cid_entries"
    )
    return view.read().select(
        *speed_layer.CLOSED_WINDOW_SCHEMA.names, diagnosis_count, "processado_em"
    )


def speed_layer_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new speed view in two runs, one per half of the topic. The second run cannot reopen closed windows."""
    workspace = Workspace(spark, data_dir)
    topic = ParquetTopic(workspace.path("topic"))
    config = workspace.catch_up(stateful=True)
    view = workspace.table(SPEED_VIEW)
    for split in _split_by_offset_range(workspace.inputs.messages(), 2):
        topic.append(split)
        speed_layer.start_speed_layer(
            topic.stream(spark, config.checkpoint), view, config
        ).awaitTermination()
    return view.read().select(*speed_layer.CLOSED_WINDOW_SCHEMA.names)


def speed_layer_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speed layer on each quarter of the topic and return its audit log of read, rejected and late counts."""
    workspace = Workspace(spark, data_dir)
    topic = ParquetTopic(workspace.path("topic"))
    config = workspace.catch_up(stateful=True)
    store = workspace.store(RUN_LEDGER)
    for split in _split_by_offset_range(workspace.inputs.messages(), 4):
        topic.append(split)
        messages = config.messages(spark, topic)
        speed_layer.start_speed_layer(
            messages, store.speed_view, config, report_to=store
        ).awaitTermination()
    return store.speed_log.read().drop("newest_micros", "processado_em")


def live_speed_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots of the speed view's diagnosis counts mid-stream and a week later, after TTL expiry."""
    workspace = Workspace(spark, data_dir)
    topic = ParquetTopic(workspace.path("topic"))
    config = workspace.catch_up(stateful=True)
    view = workspace.store(SPEED_VIEW).speed_view

    def process_and_snapshot(
        condition: Column, written_at: datetime, read_at: datetime
    ) -> DataFrame:
        topic.append(workspace.inputs.messages().filter(condition))
        messages = config.messages(spark, topic)
        speed_layer.start_speed_layer(
            messages, view, config, now=written_at, diagnoses=True
        ).awaitTermination()
        expire_speed_rows(view, read_at)
        entries = F.explode_outer("internacoes_por_cid").alias(
            "cid_principal", "internacoes"
        )
        columns = (
            F.lit(read_at).alias("read_at"),
            *SPEED_VIEW.keys,
            entries,
            "total_internacoes",
            "processado_em",
        )
        return stored(view.read().select(*columns))

    before_september = F.col("kafka_timestamp") < F.lit(_SEPTEMBER_START)
    first_snapshot = process_and_snapshot(
        before_september, _SEPTEMBER_START, _SEPTEMBER_START
    )
    return first_snapshot.union(
        process_and_snapshot(
            ~before_september, RUN_TIME, _SEPTEMBER_START + SPEED_ROW_TTL
        )
    )


def scheduled_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged view and its cutoff after streaming each half of the topic and after each batch run."""
    workspace = Workspace(spark, data_dir)
    topic = ParquetTopic(workspace.path("topic"))
    store = workspace.store()
    archive = Archive(
        workspace.path("archive"), "parquet", schema=EVENT_WITH_OFFSET_SCHEMA
    )
    pipeline = LambdaPipeline(
        spark, topic, archive, store, workspace.path("checkpoints")
    )
    snapshots = []
    for split in _split_by_offset_range(workspace.inputs.messages(), 2):
        topic.append(split)
        for stage in (pipeline.catch_up, pipeline.run_batch):
            stage(RUN_TIME)
            cutoff = F.timestamp_seconds(
                F.lit(store.merged_view.cutoff()).cast("long")
            ).alias("cutoff")
            view = store.merged_view.read().drop("atualizado_em")
            snapshots.append(
                view.select(F.lit(len(snapshots) + 1).alias("stage"), "*", cutoff)
            )
    return reduce(DataFrame.union, snapshots)


def closed_tumbling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final per-state totals for each closed one-minute tumbling window."""
    workspace = Workspace(spark, data_dir)
    messages, config = workspace.topic_stream(stateful=True)
    speed_layer.start_closed_windows(
        messages, workspace.path("minutes"), config
    ).awaitTermination()
    return workspace.read("minutes", speed_layer.CLOSED_WINDOW_SCHEMA)


def window_diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admission counts by state, sliding window and diagnosis."""
    workspace = Workspace(spark, data_dir)
    messages, config = workspace.topic_stream(stateful=True)
    view = workspace.table(SPEED_VIEW)
    speed_layer.start_speed_layer(
        messages, view, config, now=RUN_TIME, diagnoses=True
    ).awaitTermination()
    return map_to_counts(view.read(), SPEED_VIEW.keys, "cid_principal")


def stream_speed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored merged view's speed rows from messages past the cutoff and return the view."""
    workspace = Workspace(spark, data_dir)
    messages, config = workspace.topic_stream(stateful=True)
    view = workspace.store(MERGED_VIEW).merged_view
    speed_layer.start_speed_months(
        messages, view, config, BATCH_CUTOFF, RUN_TIME
    ).awaitTermination()
    return view.read()


def consume_from_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the start of 1 September 2025 and return the flat events."""
    workspace = Workspace(spark, data_dir)
    config = workspace.catch_up()
    messages = config.messages(
        spark, workspace.inputs.topic, _SEPTEMBER_START, max_per_batch=2000
    )
    delivery.start_flat_events(
        messages, workspace.path("events"), config
    ).awaitTermination()
    return workspace.read("events", delivery.FLAT_EVENT_SCHEMA).select(
        *ENVELOPE_COLUMNS,
        "id",
        "uf",
        "cnes",
        "cid_principal",
        "idade",
        "dias_permanencia",
        "valor_aih",
        "obito",
    )


def route_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sink each message was routed to, with the rejection reason and payload size for dead letters."""
    workspace = Workspace(spark, data_dir)
    messages, config = workspace.topic_stream()
    valid_sink = BatchSink(workspace.path("good"), delivery.FLAT_EVENT_SCHEMA)
    dead_letter_sink = BatchSink(workspace.path("dead"), delivery.DEAD_LETTER_SCHEMA)
    delivery.start_dead_letter_router(
        messages, valid_sink.path, dead_letter_sink.path, config
    ).awaitTermination()
    rejected = dead_letter_sink.read(spark).select(
        *PARTITION_OFFSET_COLUMNS,
        F.lit("dead").alias("sink"),
        "reason",
        F.octet_length("msg_value").alias("payload_bytes"),
    )
    accepted = valid_sink.read(spark).select(
        *PARTITION_OFFSET_COLUMNS, F.lit("good").alias("sink")
    )
    return rejected.unionByName(accepted, allowMissingColumns=True)


def dead_letter_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to a single-partition dead-letter topic and return each message's source, reason, key and value hash."""
    workspace = Workspace(spark, data_dir)
    dead_letter_topic, (messages, config) = (
        ParquetTopic(workspace.path("dead_letters"), partitions=1),
        workspace.topic_stream(),
    )
    delivery.start_dead_letter_publisher(
        messages, dead_letter_topic, config
    ).awaitTermination()
    headers = F.col("headers")
    return dead_letter_topic.read(spark, headers=True).select(
        *(
            headers[name].cast("long").alias(name)
            for name in ("source_partition", "source_offset")
        ),
        F.timestamp_micros(headers["source_micros"].cast("long")).alias(
            "source_timestamp"
        ),
        headers["reason"].alias("reason"),
        F.lower(F.hex("msg_key")).alias("key_hex"),
        F.sha1("msg_value").alias("value_sha1"),
        F.col("kafka_offset").alias("dead_offset"),
    )


def repair_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected messages that pass validation once rebuilt from their embedded raw row."""
    warehouse = Warehouse(spark, data_dir)
    dead_letters = delivery.with_rejection_reason(warehouse.messages()).dropna(
        subset="reason"
    )
    repaired = delivery.recover_dead_letters(dead_letters, warehouse.states())
    return repaired.select(
        *PARTITION_OFFSET_COLUMNS, "reason", "id", "uf", "cid_principal", "valor_aih"
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic and return the first message for each admission."""
    workspace = Workspace(spark, data_dir)
    messages, config = workspace.topic_stream(stateful=True)
    sink = BatchSink(workspace.path("passed"), delivery.FLAT_EVENT_SCHEMA)
    delivery.start_deduplicator(messages, sink.path, config).awaitTermination()
    return sink.read(spark).select("id", *ENVELOPE_COLUMNS, "uf", "valor_aih")


def rebilling_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital stay's bill versions and validity intervals, loaded from the archive and then the topic."""
    workspace = Workspace(spark, data_dir)
    history, (messages, config) = (
        workspace.table(rebilling.BILL_HISTORY),
        workspace.topic_stream(),
    )
    rebilling.upsert_bill_history(history, workspace.inputs.events())
    rebilling.start_bill_history(messages, history, config).awaitTermination()
    return history.read().drop("stay")


def record_stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic, record the offsets and return the ledger."""
    workspace = Workspace(spark, data_dir)
    messages, config = workspace.topic_stream(stateful=True)
    ledger = workspace.store(RUN_LEDGER).ledger
    feed_watch.start_progress_recorder(
        messages, ledger, config, RUN_TIME
    ).awaitTermination()
    return ledger.read()


def stream_replay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total messages and replays of already archived admissions by hour and state."""
    workspace = Workspace(spark, data_dir)
    messages, config = workspace.topic_stream(stateful=True)
    sink = BatchSink(workspace.path("replays"), feed_watch.REPLAY_COUNTS_SCHEMA)
    feed_watch.start_replay_counter(
        messages, workspace.inputs.archive, sink.path, config
    ).awaitTermination()
    return feed_watch.aggregate_replay_counts(sink.read(spark))


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed activity sessions for each state."""
    workspace = Workspace(spark, data_dir)
    messages, config = workspace.topic_stream(stateful=True)
    activity_table = workspace.table(feed_watch.FEED_ACTIVITY)
    feed_watch.start_feed_activity(messages, activity_table, config).awaitTermination()
    return feed_watch.sessionize_feed_activity(activity_table.read())


def stream_distinct_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly valid event counts with approximate distinct counts of facilities and admissions."""
    workspace = Workspace(spark, data_dir)
    messages, config = workspace.topic_stream(stateful=True)
    cardinality_table = workspace.table(feed_watch.FEED_CARDINALITY)
    feed_watch.start_feed_cardinality(
        messages, cardinality_table, config
    ).awaitTermination()
    return cardinality_table.read()


def _split_by_offset_range(messages: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split messages into `num_splits` DataFrames by dividing each partition's offset range evenly."""
    offset_ranges = messages.groupBy("kafka_partition").agg(
        F.min("kafka_offset"), F.max("kafka_offset")
    )
    joined = Lookup(
        offset_ranges.toDF("kafka_partition", "first", "last"), "kafka_partition"
    ).join(messages)
    split_index = floor_div(
        num_splits * (F.col("kafka_offset") - F.col("first")),
        F.col("last") - F.col("first") + 1,
    )
    return [joined.filter(split_index == i) for i in range(num_splits)]
