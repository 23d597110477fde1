"""Alerts from the stream of metric samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.monitoring.metrics import (
    CONSUMER_LAG,
    SEVERITY_THRESHOLDS,
    SeverityThresholds,
)
from wardflow.monitoring.series import (
    SERIES_KEY,
    select_points,
    with_preceding_series_max,
)
from wardflow.schemas import DOUBLE, STRING, TIMESTAMP, build_schema, project_schema
from wardflow.sources.keyed_table import FolderTable, TableLayout
from wardflow.streaming.runtime import BatchSink, StreamConfig

ALERT_SCHEMA = build_schema(
    metric=STRING,
    label_text=STRING,
    ts=TIMESTAMP,
    previous_color=STRING,
    color=STRING,
    sample_value=DOUBLE,
)

_LAST_ALERTS_LAYOUT = TableLayout(
    "last_alerts",
    project_schema(ALERT_SCHEMA, [*SERIES_KEY, "ts", "sample_value"]),
    key_order=",".join(SERIES_KEY),
)
_SCRAPE_INTERVAL = "10 seconds"


def detect_severity_changes(
    gauge_df: DataFrame, thresholds: SeverityThresholds
) -> DataFrame:
    """Return the points whose severity color differs from the previous point's. Every series starts green."""
    with_previous_df = with_preceding_series_max(
        gauge_df, "previous", F.struct("ts", "sample_value")
    )
    colors = {
        "previous_color": thresholds.color(F.col("previous.sample_value")),
        "color": thresholds.color(F.col("sample_value")),
    }
    return (
        with_previous_df.withColumns(colors)
        .filter(F.col("color") != F.col("previous_color"))
        .drop("previous")
    )


def start_severity_alerts(
    samples_df: DataFrame,
    output_path: str,
    stream_config: StreamConfig,
    metric: str = CONSUMER_LAG,
) -> StreamingQuery:
    """Append an `ALERT_SCHEMA` row whenever a series of the metric changes severity. Samples must arrive in time order.

    State is a table in the checkpoint directory holding the point of each series' last alert. It is
    upserted from the persisted alerts, so batch retries are idempotent. Unlike per-key stateful
    operators, this parallelizes even a single series across tasks.
    """
    alert_sink = BatchSink(output_path, ALERT_SCHEMA)
    state_table = FolderTable(
        samples_df.sparkSession,
        f"{stream_config.checkpoint}/{_LAST_ALERTS_LAYOUT.name}",
        _LAST_ALERTS_LAYOUT,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_points_df = select_points(batch_df).withColumn("is_new", F.lit(True))
        changes_df = detect_severity_changes(
            new_points_df.unionByName(state_table.read(), allowMissingColumns=True),
            SEVERITY_THRESHOLDS[metric],
        )
        alerts_df = alert_sink.append(changes_df.filter("is_new"), batch_id)
        latest_df = alerts_df.groupBy(*SERIES_KEY).agg(
            F.max(F.struct("ts", "sample_value")).alias("point")
        )
        state_table.upsert(latest_df.select(*SERIES_KEY, "point.*"))

    writer = samples_df.filter(F.col("metric") == metric).writeStream.foreachBatch(
        process_batch
    )
    return stream_config.start(samples_df.sparkSession, writer, _SCRAPE_INTERVAL)
