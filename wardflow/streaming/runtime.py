"""Configuration, startup and sinks for streaming queries."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wardflow.session import settings_applied
from wardflow.sources.files import StagingDirectory, Folder, read_table
from wardflow.sources.keyed_table import KeyedTable
from wardflow.sources.topic import StartPosition, Topic

LIVE_TRIGGER_INTERVAL = "1 second"

# Use RocksDB for state that grows with every admission, to keep it on disk rather than on the heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint, trigger and state partitioning settings for a streaming query.

    A query restarted from the same `checkpoint` resumes without data loss or duplicates. With `catch_up`
    it processes the available data and stops; otherwise it triggers every `interval`, or at the job's default
    interval. `state_partitions` overrides the session's shuffle partitions and can't change after the first run.
    """

    checkpoint: str
    interval: str | None = None
    catch_up: bool = False
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        if not self.checkpoint:
            raise ValueError("A stream needs a checkpoint location")

    def messages(
        self,
        spark: SparkSession,
        topic: Topic,
        start_position: StartPosition = "earliest",
        max_per_batch: int | None = None,
    ) -> DataFrame:
        """Read a topic as a streaming DataFrame using this configuration."""
        return topic.stream(
            spark, self.checkpoint, start_position, max_per_batch, self.catch_up
        )

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        default_interval: str = LIVE_TRIGGER_INTERVAL,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start the streaming query. `settings` apply to this query only; the session config is left unchanged."""
        settings = dict(settings or {})
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        trigger = (
            {"availableNow": True}
            if self.catch_up
            else {"processingTime": self.interval or default_interval}
        )
        with settings_applied(spark, settings):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )


def upsert_stream(
    totals: DataFrame, table: KeyedTable, config: StreamConfig
) -> StreamingQuery:
    """Upsert the updated groups of a streaming aggregation after each micro-batch.

    Each row holds its group's full totals and overwrites the stored row, so retries are idempotent.
    """
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda updates, _: table.upsert(updates)
    )
    return config.start(totals.sparkSession, writer)


@dataclass(frozen=True)
class BatchSink:
    """An append-only Parquet sink for `foreachBatch` that commits each micro-batch atomically and exactly once."""

    path: str
    schema: StructType

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch unless it is empty or already committed, and return its stored rows.

        The DataFrame is always evaluated, because streaming state only advances when the batch is consumed.
        """
        output_dir = Folder(batch_df.sparkSession, self.path)
        partition_name = f"batch={batch_id}"
        with StagingDirectory(output_dir) as staging_dir:
            if staging_dir.write(batch_df.select(*self.schema.names)):
                staging_dir.publish_as(partition_name)
        return self._read_if_present(output_dir / partition_name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed micro-batches."""
        return self._read_if_present(Folder(spark, self.path))

    def _read_if_present(self, folder: Folder) -> DataFrame:
        paths = [folder.path] if folder.exists() else []
        return read_table(folder.spark, self.schema, *paths)
