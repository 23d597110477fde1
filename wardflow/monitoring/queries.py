"""Monitoring query entry points over a warehouse directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.dates import SECONDS_PER_HOUR
from wardflow.monitoring import alerts, dashboard, health, metrics, series
from wardflow.schemas import METRIC_SAMPLE_SCHEMA
from wardflow.sources.files import stream_files
from wardflow.sources.warehouse import Warehouse
from wardflow.streaming.runtime import BatchSink
from wardflow.workspace import RUN_TIME, Workspace


def dashboard_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard panels as of the latest sample."""
    samples_df = Warehouse(spark, data_dir).samples()
    return dashboard.panel_values(samples_df, series.get_latest_timestamp(samples_df))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messages, bytes and garbage collections per second, accounting for counter resets."""
    return dashboard.rate_history(Warehouse(spark, data_dir).samples())


def gauge_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last hour of the lag, worker, application and heap gauges."""
    samples_df = Warehouse(spark, data_dir).samples()
    gauges = [
        metrics.CONSUMER_LAG,
        metrics.LIVE_WORKERS,
        metrics.APPLICATIONS,
        *metrics.HEAP,
    ]
    end = series.get_latest_timestamp(samples_df)
    return series.select_points(
        samples_df, gauges, start=series.seconds_before(end, SECONDS_PER_HOUR), end=end
    )


def latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of every series as of one minute before the run, with a staleness flag."""
    return series.get_latest_values(
        Warehouse(spark, data_dir).samples(), F.lit(RUN_TIME - timedelta(minutes=1))
    )


def threshold_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every consumer lag and under-replication point with its severity color and status text."""
    samples_df = Warehouse(spark, data_dir).samples()
    return series.with_severity(
        series.select_points(samples_df, metrics.SEVERITY_THRESHOLDS),
        metrics.SEVERITY_THRESHOLDS,
    )


def target_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the availability and outages of every monitored service."""
    return health.availability(Warehouse(spark, data_dir).samples())


def heap_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report broker heap usage as a fraction of its maximum, in five-minute buckets."""
    return health.heap_pressure(Warehouse(spark, data_dir).samples())


def stream_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metric samples and return an alert for every change in consumer lag severity."""
    workspace = Workspace(spark, data_dir)
    samples_df = stream_files(
        spark, workspace.inputs.path("metric_samples"), METRIC_SAMPLE_SCHEMA
    )
    alert_sink = BatchSink(workspace.path("alerts"), alerts.ALERT_SCHEMA)
    alerts.start_severity_alerts(
        samples_df, alert_sink.path, workspace.catch_up()
    ).awaitTermination()
    return alert_sink.read(spark).drop("metric")
