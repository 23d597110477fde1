"""Panel queries for the monitoring dashboard."""

from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.dates import MICROS_PER_SECOND
from wardflow.monitoring import metrics
from wardflow.monitoring.metrics import RATE_LOOKBACKS, STALE_AFTER_SECONDS
from wardflow.monitoring.series import (
    SERIES_KEY,
    counter_rate,
    to_base_unit,
    next_increase,
    select_points,
    seconds_before,
)

GAUGES = (
    metrics.CONSUMER_LAG,
    metrics.UNDER_REPLICATED,
    metrics.PARTITION_COUNT,
    *metrics.HEAP,
    metrics.LIVE_WORKERS,
    metrics.APPLICATIONS,
    *metrics.MEBIBYTE_METRICS,
    metrics.UP,
)

DEFAULT_TOPIC = "internacoes"
STORAGE_JOBS = ("hdfs-namenode", "hdfs-datanode")


def rate_history(samples_df: DataFrame) -> DataFrame:
    """Compute the per-second rate of every counter at each of its points."""
    counters_by_lookback = groupby(
        sorted(RATE_LOOKBACKS, key=RATE_LOOKBACKS.get), RATE_LOOKBACKS.get
    )
    rate_dfs = [
        counter_rate(select_points(samples_df, list(counters)), lookback)
        for lookback, counters in counters_by_lookback
    ]
    return reduce(lambda acc, df: acc.union(df), rate_dfs)


def panel_values(
    samples_df: DataFrame, as_of: Column, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Return each dashboard series' value at `as_of`: the rate for a counter or the latest value for a gauge.

    Only the last few minutes are read, in a single scan. The message counter is filtered to `topic`,
    and `up` to the storage jobs.
    """
    metric = F.col("metric")
    ts_micros = F.unix_micros("ts")
    for name, label, allowed_values in (
        (metrics.MESSAGES_IN, "topic", [topic]),
        (metrics.UP, "job", STORAGE_JOBS),
    ):
        samples_df = samples_df.filter(
            (metric != name)
            | F.try_element_at("labels", F.lit(label)).isin(*allowed_values)
        )

    counter_lookbacks = (
        F.when(metric == name, seconds) for name, seconds in RATE_LOOKBACKS.items()
    )
    lookback = F.coalesce(*counter_lookbacks, F.lit(STALE_AFTER_SECONDS)).cast("long")
    scan_start = seconds_before(
        as_of, max(STALE_AFTER_SECONDS, *RATE_LOOKBACKS.values())
    )
    recent_df = select_points(
        samples_df, [*GAUGES, *RATE_LOOKBACKS], start=scan_start, end=as_of
    )

    is_counter = metric.isin(*RATE_LOOKBACKS)
    rate = F.try_divide(
        F.sum("increase"), (F.max(ts_micros) - F.min(ts_micros)) / MICROS_PER_SECOND
    )
    return (
        recent_df.filter(F.col("ts") >= seconds_before(as_of, lookback))
        .withColumn(
            "increase", next_increase(Window.partitionBy(*SERIES_KEY).orderBy("ts"))
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.when(is_counter, "rate").otherwise("gauge").alias("kind"),
            F.when(is_counter, rate)
            .otherwise(to_base_unit(F.max_by("sample_value", "ts")))
            .alias("panel_value"),
        )
        .filter(F.col("panel_value").isNotNull())
    )
