"""Shared setup for the built-in queries: fixed timestamps and an isolated output directory per query."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardflow.session import estimate_shuffle_partitions, new_scratch_path
from wardflow.sources.files import read_table
from wardflow.sources.keyed_table import FolderTable, TableLayout
from wardflow.sources.serving import ServingStore
from wardflow.sources.warehouse import Warehouse
from wardflow.streaming.runtime import StreamConfig

# The built-in queries use this as the current time, so their results are reproducible.
RUN_TIME = datetime(2025, 9, 4, tzinfo=UTC)
# Events emitted up to this cutoff belong to the batch layer, later ones to the speed layer.
BATCH_CUTOFF = datetime(2025, 8, 29, tzinfo=UTC)
# Events archived before this time are the historical data used to initialize views and models.
HISTORY_END = datetime(2025, 8, 28, tzinfo=UTC)

_BYTES_PER_STATE_PARTITION = 1024**2


class Workspace:
    """A scratch directory for one query's topics, tables and checkpoints, under the session's shared directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.inputs = Warehouse(spark, data_dir)
        self._root = new_scratch_path(spark, "workspace")

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a Parquet directory that a job has written to this workspace."""
        return read_table(self.spark, schema, self.path(name))

    def table(self, layout: TableLayout) -> FolderTable:
        return FolderTable(self.spark, self.path(layout.name), layout)

    def store(self, *seed_layouts: TableLayout) -> ServingStore:
        """Create a serving store, seeding the tables in `seed_layouts` from the warehouse."""
        store = ServingStore(self.table)
        for layout in seed_layouts:
            store.tables[layout.name].upsert(self.inputs.stored(layout))
        return store

    def catch_up(self, stateful: bool = False) -> StreamConfig:
        """Return the config for a stream that processes all available input and then stops.

        Stateful streams can't adjust their partition count adaptively, so it is estimated from the topic size.
        """
        num_partitions = None
        if stateful:
            num_partitions = estimate_shuffle_partitions(
                self.spark,
                self.inputs.size("topic_messages"),
                _BYTES_PER_STATE_PARTITION,
            )
        return StreamConfig(
            self.path("checkpoint"), catch_up=True, state_partitions=num_partitions
        )

    def topic_stream(self, stateful: bool = False) -> tuple[DataFrame, StreamConfig]:
        """Return a stream of the warehouse topic from its earliest offset, and the config to run it with."""
        config = self.catch_up(stateful)
        return config.messages(self.spark, self.inputs.topic), config
