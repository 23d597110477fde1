"""Window functions for keys too large for a single task. Each key is split into ordered blocks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardflow.functions.dates import floor_div


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    position: Column,
    block_size: int,
) -> DataFrame:
    """Add the maximum `value` over the preceding rows of each key, or null for the key's first row.

    `position` must be an integer that is unique within a key. Each block of `block_size` positions is
    a separate window partition, seeded with an extra row holding the maximum of all preceding blocks.
    """
    blocked_df = df.withColumns(
        {
            "_block": floor_div(position, block_size),
            "_position": position,
            "_value": value,
        }
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        blocked_df.groupBy(*keys, "_block")
        .agg(F.max("_value").alias("_value"))
        .withColumn("_value", F.max("_value").over(preceding_blocks))
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.asc_nulls_first("_position"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocked_df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(output_col, F.max("_value").over(preceding_rows))
        .filter(F.col("_position").isNotNull())
        .select(*df.columns, output_col)
    )


def with_lookback(
    df: DataFrame,
    apply_window: Callable[[DataFrame, WindowSpec], DataFrame],
    *,
    keys: Sequence[str],
    position: Column,
    reach: int,
    block_size: int,
) -> DataFrame:
    """Evaluate window functions that look back at most `reach` positions, in blocks of bounded size.

    `apply_window` receives the DataFrame and a window ordered by position. Each row is replicated to
    the later blocks within `reach`, so the result matches that of a window over the entire key.
    """
    source_block = floor_div(position, block_size)
    target_blocks = F.sequence(source_block, floor_div(position + reach, block_size))
    window = Window.partitionBy(*keys, "_block").orderBy(position)
    windowed_df = apply_window(
        df.withColumn("_block", F.explode(target_blocks)), window
    )
    return windowed_df.filter(F.col("_block") == source_block).drop("_block")
