"""Exact order statistics per group, without sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.dates import floor_div


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's `count` and, for each percentile p, the value at rank ceil(p * count / 100).

    `histogram` is `df.groupBy(*keys, value_col).count()` over non-null integers. Values are bucketed
    by their square root, which keeps both the number of buckets and the values per bucket near the
    square root of the value range. Bucket counts locate each rank, and only those buckets are sorted.
    """
    bucket = F.floor(F.signum(value_col) * F.sqrt(F.abs(value_col)))
    bucketed_df = histogram.select(
        F.struct(*keys, bucket.alias("band")).alias("cell"), value_col, "count"
    )
    group_window = Window.partitionBy(*(f"cell.{key}" for key in keys))
    ranks = {
        name: floor_div(F.col("size") * percentile + 99, 100)
        for name, percentile in percentiles.items()
    }
    contains_target_rank = F.exists(
        F.array(*ranks.values()),
        lambda rank: (rank - F.col("below")).between(1, F.col("in_band")),
    )
    target_buckets = (
        bucketed_df.groupBy("cell")
        .agg(F.sum("count").alias("in_band"))
        .withColumns(
            {
                "size": F.sum("in_band").over(group_window),
                "below": F.sum("in_band").over(group_window.orderBy("cell.band"))
                - F.col("in_band"),
            }
        )
        .filter(contains_target_rank)
    )
    cumulative_count = F.col("below") + F.sum("count").over(
        Window.partitionBy("cell").orderBy(value_col)
    )
    return (
        bucketed_df.join(target_buckets.hint("merge"), "cell")
        .select("cell.*", value_col, "size", cumulative_count.alias("reached"))
        .groupBy(*keys)
        .agg(
            F.max("size").alias("count"),
            *(
                F.min(F.when(F.col("reached") >= rank, F.col(value_col))).alias(name)
                for name, rank in ranks.items()
            ),
        )
    )
