"""The speed layer: streaming aggregations over live events that the next batch run has yet to process."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.dates import write_timestamp
from wardflow.functions.events import VALIDATED_FIELDS, additive_aggregates, money_sum
from wardflow.operators.messages import decode_events, filter_valid_events
from wardflow.operators.monthly import (
    MONTHLY_FIELDS,
    counts_map,
    monthly_totals,
    is_after_cutoff,
)
from wardflow.operators.projection import share_via_exchange_reuse
from wardflow.schemas import LONG, STRING, extend_schema, build_schema
from wardflow.sources.keyed_table import FolderTable, KeyedTable, TableLayout
from wardflow.sources.serving import ADDITIVE_COLUMNS, WINDOW_COLUMNS, ServingStore
from wardflow.streaming.accounting import AuditedBatchWriter, union_audit_rows
from wardflow.streaming.runtime import StreamConfig, upsert_stream
from wardflow.streaming.windows import (
    TUMBLING_MINUTE_WINDOWS,
    SLIDING_WINDOWS,
    TimeWindowConfig,
)

KAFKA_MAX_OFFSETS_PER_TRIGGER = 1000

CLOSED_WINDOW_SCHEMA = build_schema(**WINDOW_COLUMNS, **ADDITIVE_COLUMNS)

_OPEN_WINDOW_DIAGNOSES = TableLayout(
    "open_diagnoses",
    extend_schema(CLOSED_WINDOW_SCHEMA, cid_principal=STRING, batch_id=LONG),
    key_order="uf,-janela_inicio,-janela_fim,cid_principal",
)
_BATCHES_PER_TIDYING = 30

_EAGER_WINDOW_CLOSE_SETTINGS = {
    # Otherwise Spark filters late events by the previous batch's watermark, so a restart would change the totals.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    # Closing a window emits nothing in update mode, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def aggregate_window_totals(
    messages: DataFrame, windows: TimeWindowConfig = SLIDING_WINDOWS
) -> DataFrame:
    """Aggregate admissions, deaths and cost from valid events by state (UF) and time window."""
    totals = windows.aggregate(
        filter_valid_events(_decode_window_events(messages, windows)),
        ["uf"],
        additive_aggregates(),
    )
    return totals.select(*CLOSED_WINDOW_SCHEMA.names)


def start_speed_layer(
    messages: DataFrame,
    speed_view: KeyedTable,
    config: StreamConfig,
    windows: TimeWindowConfig = SLIDING_WINDOWS,
    now: datetime | None = None,
    diagnoses: bool = False,
    report_to: ServingStore | None = None,
) -> StreamingQuery:
    """Start a query that upserts the full totals of each micro-batch's updated windows into the speed view.

    With `diagnoses`, the same upsert includes each window's complete map of admission counts by diagnosis.
    This option can't change after a checkpoint's first run. If `report_to` is set, each micro-batch is
    audited in that store's speed log and ledger.
    """
    spark = messages.sparkSession
    events = (
        share_via_exchange_reuse(_decode_window_events(messages, windows))
        if report_to
        else _decode_window_events(messages, windows)
    )
    group_keys = ["uf", "cid_principal"] if diagnoses else ["uf"]
    stream = windows.aggregate(
        filter_valid_events(events), group_keys, additive_aggregates()
    )
    diagnosis_table = FolderTable(
        spark,
        f"{config.checkpoint}/{_OPEN_WINDOW_DIAGNOSES.name}",
        _OPEN_WINDOW_DIAGNOSES,
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        speed_view.upsert(
            _build_complete_window_rows(
                diagnosis_table, updates, batch_id, windows, now
            )
            if diagnoses
            else updates
        )

    stream = stream.withColumn("processado_em", write_timestamp(now))
    batch_writer = upsert_batch
    if report_to:
        stream = union_audit_rows(stream, events, windows)
        batch_writer = AuditedBatchWriter(upsert_batch, report_to, windows, now)
    stream_writer = stream.writeStream.outputMode("update").foreachBatch(batch_writer)
    return config.start(spark, stream_writer, settings=_EAGER_WINDOW_CLOSE_SETTINGS)


def start_closed_windows(
    messages: DataFrame,
    path: str,
    config: StreamConfig,
    windows: TimeWindowConfig = TUMBLING_MINUTE_WINDOWS,
) -> StreamingQuery:
    """Append finalized per-minute totals to Parquet. Unlike sliding window totals, these can be summed."""
    writer = (
        aggregate_window_totals(messages, windows)
        .writeStream.outputMode("append")
        .format("parquet")
    )
    return config.start(messages.sparkSession, writer.option("path", path))


def start_speed_months(
    messages: DataFrame,
    merged_view: KeyedTable,
    config: StreamConfig,
    cutoff: datetime,
    now: datetime | None = None,
) -> StreamingQuery:
    """Start a query that upserts the merged view's 'speed' rows from events emitted after a fixed cutoff.

    As in the batch layer, events aren't validated. Streaming state is one row per UF and month, so late events
    never need to be dropped. Alongside recurring batch runs, use `handover.start_speed_side` instead.
    """
    events = decode_events(messages, [*MONTHLY_FIELDS, "emitido_em"], keep=[]).filter(
        is_after_cutoff(cutoff)
    )
    totals = monthly_totals(events).withColumns(
        {"fonte": F.lit("speed"), "atualizado_em": write_timestamp(now)}
    )
    return upsert_stream(totals, merged_view, config)


def _decode_window_events(messages: DataFrame, windows: TimeWindowConfig) -> DataFrame:
    return decode_events(
        messages,
        [*VALIDATED_FIELDS, "obito"],
        keep=[windows.time_column, "kafka_offset"],
    )


def _build_complete_window_rows(
    table: FolderTable,
    updates: DataFrame,
    batch_id: int,
    windows: TimeWindowConfig,
    now: datetime | None,
) -> DataFrame:
    """Build complete speed view rows for windows with at least one updated diagnosis total.

    Spark emits only the updated diagnoses, so they are upserted into `table`, which holds the rest for open windows.
    """
    if batch_id and batch_id % _BATCHES_PER_TIDYING == 0:
        previous_batches = table.read().filter(F.col("batch_id") < batch_id)
        (max_start_micros,) = previous_batches.agg(
            F.unix_micros(F.max("janela_inicio"))
        ).first()
        table.retain(
            (F.unix_micros("janela_fim") > windows.closed_until(max_start_micros))
            | F.lit(max_start_micros is None)
        )
    table.upsert(updates.drop("processado_em").withColumn("batch_id", F.lit(batch_id)))
    window_totals = (
        table.read()
        .groupBy(*WINDOW_COLUMNS)
        .agg(
            F.sum("total_internacoes").alias("total_internacoes"),
            F.sum("total_obitos").alias("total_obitos"),
            money_sum("total_valor").alias("total_valor"),
            counts_map(F.col("cid_principal"), F.col("total_internacoes")).alias(
                "internacoes_por_cid"
            ),
            F.bool_or(F.col("batch_id") == batch_id).alias("changed"),
        )
    )
    return (
        window_totals.filter("changed")
        .drop("changed")
        .withColumn("processado_em", write_timestamp(now))
    )
