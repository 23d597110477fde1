"""Run ledger with one row per layer, recording the time, status and details of its latest run."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.dates import write_timestamp
from wardflow.sources.keyed_table import KeyedTable

# Status values expected by ledger consumers.
WAITING = "aguardando"
RUNNING = "em_andamento"
SUCCEEDED = "sucesso"
FAILED = "erro"


@dataclass(frozen=True)
class RunCounts:
    """Input and output counts of a batch run. Groups with a null state or month can't be stored by key."""

    records: int = 0
    groups: int = 0
    groups_set_aside: int = 0

    @property
    def details(self) -> str:
        """The counts in the message format expected by ledger consumers."""
        return f"Processados {self.records} registros, {self.groups} agregações geradas"


def create_ledger(
    spark: SparkSession, ledger: KeyedTable, now: datetime | None = None
) -> None:
    """Insert a `WAITING` row for each layer missing from the ledger."""
    initial_rows = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(["batch", "speed"])).alias("tipo_processamento"),
        write_timestamp(now).alias("ultima_execucao"),
        F.lit(0).alias("offset_kafka"),
        F.lit(WAITING).alias("status"),
    )
    ledger.upsert(initial_rows.join(ledger.read(), "tipo_processamento", "left_anti"))


def record_batch_run(
    spark: SparkSession,
    ledger: KeyedTable,
    counts: RunCounts,
    now: datetime | None = None,
) -> None:
    """Mark the batch layer as successful, unless it read no records."""
    if counts.records:
        record_status(spark, ledger, "batch", SUCCEEDED, counts.details, now)


def record_status(
    spark: SparkSession,
    ledger: KeyedTable,
    layer: str,
    status: str,
    details: str | None,
    now: datetime | None = None,
    offset: int | None = None,
) -> None:
    """Upsert a layer's status row, preserving the stored offset unless `offset` is given."""
    row = spark.range(1, numPartitions=1).select(
        F.lit(layer).alias("tipo_processamento"),
        write_timestamp(now).alias("ultima_execucao"),
        F.lit(status).alias("status"),
        F.lit(details).alias("detalhes"),
    )
    ledger.upsert(
        row if offset is None else row.withColumn("offset_kafka", F.lit(offset))
    )


def record_stream_offsets(
    ledger: KeyedTable, offsets_df: DataFrame, now: datetime | None = None
) -> None:
    """Upsert the speed layer's row from `offsets_df` (one row per topic partition) if any has `advanced` set."""
    partition_offsets = F.sort_array(
        F.collect_list(F.array("kafka_partition", "kafka_offset"))
    )
    formatted_offsets = F.transform(
        partition_offsets, lambda pair: F.concat_ws(":", pair[0], pair[1])
    )
    progress = offsets_df.agg(
        F.lit("speed").alias("tipo_processamento"),
        write_timestamp(now).alias("ultima_execucao"),
        F.max("kafka_offset").alias("offset_kafka"),
        F.lit(SUCCEEDED).alias("status"),
        F.array_join(formatted_offsets, ",").alias("detalhes"),
        F.bool_or("advanced").alias("advanced"),
    )
    ledger.upsert(progress.filter("advanced").drop("advanced"))
