"""Scraped metric names and their dashboard severity thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metric names as the exporters publish them.
MESSAGES_IN = "kafka_server_broker_topic_metrics_messagesinpersec"
BYTES_IN = "kafka_server_broker_topic_metrics_bytesinpersec"
BYTES_OUT = "kafka_server_broker_topic_metrics_bytesoutpersec"
GC_COLLECTIONS = "kafka_jvm_gc_collectioncount"
CONSUMER_LAG = "kafka_server_consumer_lag"
UNDER_REPLICATED = "kafka_server_replica_manager_underreplicatedpartitions"
PARTITION_COUNT = "kafka_server_replica_manager_partitioncount"
HEAP_USED = "kafka_jvm_heap_memory_used_bytes"
HEAP_MAX = "kafka_jvm_heap_memory_max_bytes"
HEAP_COMMITTED = "kafka_jvm_heap_memory_committed_bytes"
LIVE_WORKERS = "metrics_master_aliveWorkers_Value"
APPLICATIONS = "metrics_master_apps_Number"
MEMORY_USED = "metrics_master_usedMem_Value"
MEMORY_TOTAL = "metrics_master_totalMem_Value"
UP = "up"

HEAP = (HEAP_USED, HEAP_MAX, HEAP_COMMITTED)
MEBIBYTE_METRICS = (MEMORY_USED, MEMORY_TOTAL)

# Lookback window, in seconds, for each counter's rate.
RATE_LOOKBACKS = {MESSAGES_IN: 60, BYTES_IN: 60, BYTES_OUT: 60, GC_COLLECTIONS: 300}

# A gauge value older than this is considered stale.
STALE_AFTER_SECONDS = 300


@dataclass(frozen=True)
class SeverityThresholds:
    """Maps a value to a color by ascending `steps` (green below the first) and to a status text by inclusive ranges."""

    steps: Sequence[tuple[float, str]]
    texts: Sequence[tuple[float, float, str]] = ()

    BASE_COLOR = "green"

    def color(self, value: Column) -> Column:
        color = F.lit(self.BASE_COLOR)
        for threshold, name in self.steps:
            color = F.when(value >= threshold, name).otherwise(color)
        return color

    def text(self, value: Column) -> Column:
        matches = (
            F.when(value.between(low, high), text) for low, high, text in self.texts
        )
        return F.coalesce(*matches, F.lit(None).cast("string"))


SEVERITY_THRESHOLDS = {
    CONSUMER_LAG: SeverityThresholds(steps=[(100, "yellow"), (1000, "red")]),
    UNDER_REPLICATED: SeverityThresholds(
        steps=[(1, "red")], texts=[(0, 0, "OK"), (1, 999, "ALERTA")]
    ),
}
