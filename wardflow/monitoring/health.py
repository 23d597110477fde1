"""Health reports for the services the pipeline depends on."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardflow.functions.dates import MICROS_PER_SECOND, period_start
from wardflow.monitoring.metrics import HEAP_MAX, HEAP_USED, STALE_AFTER_SECONDS, UP
from wardflow.monitoring.series import (
    BLOCK_MICROS,
    select_points,
    with_preceding_series_max,
)
from wardflow.operators.blocked_windows import with_lookback


def availability(samples_df: DataFrame) -> DataFrame:
    """Compute each scrape target's availability (share of up points), outage count and longest outage.

    An outage lasts until the next up point or, if there is none, until its own last point. Grouping
    by the preceding up point (gaps and islands) puts each outage together with its recovery point.
    """
    is_down = F.col("sample_value") == 0
    ts_micros = F.unix_micros("ts")
    intervals_df = (
        with_preceding_series_max(
            select_points(samples_df, [UP]), "last_up", F.when(~is_down, ts_micros)
        )
        .groupBy("label_text", "last_up")
        .agg(
            F.count("*").alias("points"),
            F.count_if(~is_down).alias("up_points"),
            (F.max(ts_micros) - F.min(F.when(is_down, ts_micros))).alias(
                "outage_micros"
            ),
        )
    )
    return intervals_df.groupBy("label_text").agg(
        F.sum("points").alias("points"),
        (F.sum("up_points") / F.sum("points")).alias("availability"),
        F.count("outage_micros").alias("outages"),
        (F.zeroifnull(F.max("outage_micros")) / MICROS_PER_SECOND).alias(
            "longest_outage_seconds"
        ),
    )


def heap_pressure(samples_df: DataFrame, bucket_seconds: int = 300) -> DataFrame:
    """Aggregate heap utilization (used / last reported maximum) per broker and time bucket.

    Points without a recent, positive maximum are excluded; the JVM reports -1 when it is undefined.
    """
    lookback_micros = STALE_AFTER_SECONDS * MICROS_PER_SECOND
    ts_micros = F.col("micros")
    value = F.col("sample_value")
    metric = F.col("metric")

    def forward_fill_heap_max(df: DataFrame, window: WindowSpec) -> DataFrame:
        heap_max_point = F.when(metric == HEAP_MAX, F.struct(ts_micros, value))
        cumulative_window = window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(
            "maximum", F.last(heap_max_point, ignorenulls=True).over(cumulative_window)
        )

    heap_df = select_points(samples_df, [HEAP_USED, HEAP_MAX]).withColumn(
        "micros", F.unix_micros("ts")
    )
    filled_df = with_lookback(
        heap_df,
        forward_fill_heap_max,
        keys=["label_text"],
        position=ts_micros,
        reach=lookback_micros,
        block_size=BLOCK_MICROS,
    )
    utilization = value / F.col("maximum.sample_value")
    return (
        filled_df.filter(metric == HEAP_USED)
        .filter(
            (ts_micros - F.col("maximum.micros") <= lookback_micros)
            & (F.col("maximum.sample_value") > 0)
        )
        .groupBy("label_text", period_start("ts", bucket_seconds).alias("bucket_start"))
        .agg(
            F.count("*").alias("points"),
            F.avg(utilization).alias("mean_ratio"),
            F.max(utilization).alias("peak_ratio"),
        )
    )
