import math

from pyspark.sql import functions as F

from tests.builders import FileStreamSource, at, make_df
from tests.compare import assert_rows_equal
from wardflow.monitoring import alerts, dashboard, health, metrics, series
from wardflow.schemas import METRIC_SAMPLE_SCHEMA
from wardflow.streaming.runtime import BatchSink


def make_metric_samples(metric, values, **labels):
    """Build the samples for one time series from a mapping of seconds to values."""
    return [
        {
            "metric": metric,
            "labels": labels,
            "ts": at(seconds),
            "sample_value": float(value),
        }
        for seconds, value in values.items()
    ]


def samples(spark, *all_series):
    return make_df(
        spark,
        METRIC_SAMPLE_SCHEMA,
        (sample for series_samples in all_series for sample in series_samples),
    )


def test_points_keep_max_finite_sample_regardless_of_label_order(spark):
    samples_df = samples(
        spark,
        make_metric_samples("up", {0: 1, 1: math.nan}, a0="2", a="1"),
        make_metric_samples(
            "up", {0: 3, 1: math.inf}, a="1", empty="", missing=None, a0="2"
        ),
    )
    assert_rows_equal(
        series.select_points(samples_df), [("up", "a=1,a0=2", at(0), 3.0)]
    )
    assert_rows_equal(
        series.get_latest_values(samples_df, F.lit(at(300))),
        [("up", "a=1,a0=2", at(0), 3.0, False)],
    )


def test_select_points_filters_by_metric_label_and_time(spark):
    values = {0: 0, 1: 1, 2: 2, 3: 3}
    samples_df = samples(
        spark,
        make_metric_samples("up", values, job="a"),
        make_metric_samples("up", values, job="b"),
        make_metric_samples("UP", values, job="a"),
    )
    points_df = series.select_points(
        samples_df, ["up"], {"job": "a"}, F.lit(at(1)), F.lit(at(2))
    )
    assert_rows_equal(
        points_df, [("up", "job=a", at(1), 1.0), ("up", "job=a", at(2), 2.0)]
    )


def test_rates_handle_counter_resets_and_require_two_points(spark):
    samples_df = samples(
        spark,
        make_metric_samples(
            metrics.BYTES_IN, {-30: 100, 0: 160, 30: 30, 60: 60, 121: 70}
        ),
    )
    assert_rows_equal(
        dashboard.rate_history(samples_df).select("ts", "rate"),
        [(at(0), 2.0), (at(30), 1.5), (at(60), 1.0)],
    )


def test_dashboard_excludes_unrelated_and_stale_series(spark):
    samples_df = samples(
        spark,
        make_metric_samples(
            metrics.MESSAGES_IN, {239: 0, 240: 10, 300: 70, 301: 999}, topic="ours"
        ),
        make_metric_samples(metrics.MESSAGES_IN, {240: 0, 300: 1}, topic="theirs"),
        make_metric_samples(metrics.BYTES_OUT, {300: 5}),
        make_metric_samples(metrics.MEMORY_USED, {0: 2}),
        make_metric_samples(metrics.LIVE_WORKERS, {-1: 2}),
        make_metric_samples(metrics.UP, {300: 1}, job="kafka"),
    )
    panels_df = dashboard.panel_values(samples_df, F.lit(at(300)), topic="ours")
    assert_rows_equal(
        panels_df,
        [
            (metrics.MESSAGES_IN, "topic=ours", "rate", 1.0),
            (metrics.MEMORY_USED, "", "gauge", 2.0**21),
        ],
    )


def test_value_at_threshold_gets_higher_severity(spark):
    lag_samples = make_metric_samples(
        metrics.CONSUMER_LAG, dict(enumerate([99.9, 100, 1000]))
    )
    replica_samples = make_metric_samples(
        metrics.UNDER_REPLICATED, dict(enumerate([0, 0.5, 1, 999.5]))
    )
    severity_df = series.with_severity(
        series.select_points(samples(spark, lag_samples, replica_samples)),
        metrics.SEVERITY_THRESHOLDS,
    )
    expected_lag_rows = [
        (99.9, "green", None),
        (100, "yellow", None),
        (1000, "red", None),
    ]
    expected_replica_rows = [
        (0, "green", "OK"),
        (0.5, "green", None),
        (1, "red", "ALERTA"),
        (999.5, "red", None),
    ]
    assert_rows_equal(
        severity_df.select("sample_value", "color", "status_text"),
        expected_lag_rows + expected_replica_rows,
    )


def test_outage_ends_at_next_up_point_or_last_down_point(spark):
    samples_df = samples(
        spark,
        make_metric_samples(
            metrics.UP, {0: 0, 90_000: 0, 90_001.5: 1, 90_002: 0, 90_007: 0}
        ),
    )
    assert_rows_equal(health.availability(samples_df), [("", 5, 0.2, 2, 90_001.5)])


def test_heap_pressure_requires_recent_positive_heap_max(spark):
    heap_max_samples = make_metric_samples(metrics.HEAP_MAX, {-10: 100, 600: -1})
    heap_used_samples = make_metric_samples(
        metrics.HEAP_USED, {-11: 1, 0: 25, 290: 75, 291: 1, 600: 1}
    )
    assert_rows_equal(
        health.heap_pressure(samples(spark, heap_max_samples, heap_used_samples)),
        [("", at(0), 2, 0.5, 0.75)],
    )


def test_alerts_preserve_severity_state_across_restarts_and_crashes(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, METRIC_SAMPLE_SCHEMA)
    alert_sink = BatchSink(str(tmp_path / "alerts"), alerts.ALERT_SCHEMA)

    def start_alerts(stream, run):
        return alerts.start_severity_alerts(stream, alert_sink.path, run)

    source.consume(
        start_alerts,
        *make_metric_samples(metrics.CONSUMER_LAG, {0: 5, 10: 500}, partition="0"),
    )
    source.lose_last_commit()
    source.consume(
        start_alerts, *make_metric_samples(metrics.CONSUMER_LAG, {20: 5}, partition="1")
    )
    source.consume(
        start_alerts,
        *make_metric_samples(
            metrics.CONSUMER_LAG, {9e6: 600, 9e6 + 1: 1000}, partition="0"
        ),
    )
    transitions_df = alert_sink.read(spark).select("ts", "previous_color", "color")
    assert_rows_equal(
        transitions_df, [(at(10), "green", "yellow"), (at(9e6 + 1), "yellow", "red")]
    )
