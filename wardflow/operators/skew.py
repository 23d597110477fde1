"""Detection of hot keys that have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.wardflow.hotKeyRows"

# Any key beyond this limit accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000

_DEFAULT_HOT_KEY_ROWS = 20_000
_SAMPLED_ROWS_PER_SHARE = 20


def estimate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hottest keys with `shares`, the number of splits of `spark.wardflow.hotKeyRows` rows each needs.

    The estimate comes from a sample and affects only how work is partitioned, never the results.
    """
    rows_per_split = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_SHARE / rows_per_split)
    num_splits = F.ceil(F.count("*") / (fraction * rows_per_split)).alias("shares")
    splits_per_key = (
        df.select(*keys).sample(fraction, seed=0).groupBy(*keys).agg(num_splits)
    )
    return (
        splits_per_key.filter(F.col("shares") > 1)
        .orderBy(F.desc("shares"))
        .limit(MAX_HOT_KEYS)
    )
