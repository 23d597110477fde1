"""Time series operators over metric samples.

A series is keyed by metric and `label_text`. It has one point per timestamp: the largest finite sample.
No operator sorts a whole series in one task; series are partitioned into 30-minute blocks.
"""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wardflow.functions.dates import MICROS_PER_SECOND
from wardflow.monitoring.metrics import (
    MEBIBYTE_METRICS,
    STALE_AFTER_SECONDS,
    SeverityThresholds,
)
from wardflow.operators.blocked_windows import with_preceding_max, with_lookback

SERIES_KEY = ("metric", "label_text")
BLOCK_MICROS = 1800 * MICROS_PER_SECOND


def seconds_before(timestamp: Column, seconds: Column | int) -> Column:
    """Subtract `seconds` from a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) - seconds * MICROS_PER_SECOND)


def get_latest_timestamp(samples_df: DataFrame) -> Column:
    """Return the maximum `ts` as a literal, so range filters can be pushed down to skip old files."""
    return F.timestamp_micros(
        F.lit(samples_df.agg(F.unix_micros(F.max("ts"))).first()[0]).cast("long")
    )


def select_points(
    samples_df: DataFrame,
    metrics: Collection[str] | None = None,
    labels: Mapping[str, str] | None = None,
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Deduplicate finite samples to one point per series and timestamp. All filters are optional and inclusive."""
    conditions = [_is_finite()]
    if metrics is not None:
        conditions.append(F.col("metric").isin(list(metrics)))
    if start is not None:
        conditions.append(F.col("ts") >= start)
    if end is not None:
        conditions.append(F.col("ts") <= end)
    conditions += [
        F.try_element_at("labels", F.lit(name)) == value
        for name, value in (labels or {}).items()
    ]
    return (
        samples_df.filter(reduce(and_, conditions))
        .groupBy("metric", _label_text(F.map_entries("labels")), "ts")
        .agg(F.max("sample_value").alias("sample_value"))
    )


def get_latest_values(samples_df: DataFrame, as_of: Column) -> DataFrame:
    """Return each series' latest point up to `as_of`, with memory in bytes and a staleness flag.

    Samples are pre-aggregated by their raw labels, so only a few rows per series are shuffled.
    """
    return (
        samples_df.filter(_is_finite() & (F.col("ts") <= as_of))
        .groupBy("metric", F.map_entries("labels").alias("entries"))
        .agg(F.max(F.struct("ts", "sample_value")).alias("point"))
        .groupBy("metric", _label_text(F.col("entries")))
        .agg(F.max("point").alias("point"))
        .select(
            *SERIES_KEY,
            "point.ts",
            to_base_unit(F.col("point.sample_value")).alias("latest_value")
        )
        .withColumn("stale", F.col("ts") < seconds_before(as_of, STALE_AFTER_SECONDS))
    )


def to_base_unit(value: Column) -> Column:
    """Convert the value to bytes if the row's metric reports mebibytes; otherwise leave it unchanged."""
    return value * F.when(F.col("metric").isin(*MEBIBYTE_METRICS), 2**20).otherwise(1)


def next_increase(window: WindowSpec) -> Column:
    """Return a counter's increase up to its next point. A decrease is treated as a reset to zero."""
    value = F.col("sample_value")
    next_value = F.lead(value).over(window)
    return F.when(next_value < value, next_value).otherwise(next_value - value)


def counter_rate(counter_df: DataFrame, lookback_seconds: int) -> DataFrame:
    """Compute the per-second rate at each point over its lookback window, which needs at least two points.

    The rate is not extrapolated to the window boundaries.
    """
    lookback_micros = lookback_seconds * MICROS_PER_SECOND
    ts_micros = F.col("micros")

    def add_rate(df: DataFrame, window: WindowSpec) -> DataFrame:
        lookback_window = window.rangeBetween(-lookback_micros, -1)
        elapsed_seconds = (
            ts_micros - F.min(ts_micros).over(lookback_window)
        ) / MICROS_PER_SECOND
        increases_df = df.withColumn("increase", next_increase(window))
        return increases_df.withColumn(
            "rate", F.sum("increase").over(lookback_window) / elapsed_seconds
        )

    points_df = counter_df.withColumn("micros", F.unix_micros("ts"))
    rates_df = with_lookback(
        points_df,
        add_rate,
        keys=SERIES_KEY,
        position=ts_micros,
        reach=lookback_micros,
        block_size=BLOCK_MICROS,
    )
    return rates_df.filter(F.col("rate").isNotNull()).select(*SERIES_KEY, "ts", "rate")


def with_severity(
    gauges_df: DataFrame, thresholds_by_metric: Mapping[str, SeverityThresholds]
) -> DataFrame:
    """Add `color` and `status_text` using the severity thresholds of each point's metric."""
    metric = F.col("metric")
    value = F.col("sample_value")
    colors = (
        F.when(metric == name, thresholds.color(value))
        for name, thresholds in thresholds_by_metric.items()
    )
    texts = (
        F.when(metric == name, thresholds.text(value))
        for name, thresholds in thresholds_by_metric.items()
    )
    return gauges_df.withColumns(
        {"color": F.coalesce(*colors), "status_text": F.coalesce(*texts)}
    )


def with_preceding_series_max(
    series_df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add the maximum `value` over all preceding points of the series, with unbounded lookback."""
    return with_preceding_max(
        series_df,
        output_col,
        value,
        keys=SERIES_KEY,
        position=F.unix_micros("ts"),
        block_size=BLOCK_MICROS,
    )


def _is_finite() -> Column:
    return F.abs("sample_value") < float("inf")


def _label_text(entries: Column) -> Column:
    """Format the non-empty labels as comma-separated name=value pairs, sorted by name."""
    non_empty_labels = F.sort_array(
        F.filter(entries, lambda label: label["value"] != "")
    )
    pairs = F.transform(
        non_empty_labels, lambda label: F.concat_ws("=", label["key"], label["value"])
    )
    return F.array_join(pairs, ",").alias("label_text")
