"""Global row numbering in sort order, without moving all rows to a single partition."""

import json
import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardflow.operators.lineage import stored
from wardflow.operators.skew import estimate_hot_keys

# The top-N boundary is estimated by sampling about this many of the first N rows, with this safety margin.
_BOUNDARY_SAMPLE_SIZE = 1000
_BOUNDARY_MARGIN = 1.25


@dataclass(frozen=True)
class SortKey:
    """A sort column and its direction. Nulls always sort last."""

    name: str
    descending: bool = False

    def column(self) -> Column:
        return (
            F.desc_nulls_last(self.name)
            if self.descending
            else F.asc_nulls_last(self.name)
        )


@dataclass(frozen=True)
class RowBuckets:
    """An assignment of rows to a small number of buckets. `of_row` is the bucket index, in [0, `count`)."""

    of_row: Column
    count: int


def sort_keys(order: str, known_cols: Collection[str]) -> list[SortKey]:
    """Parse a sort specification such as 'cnes,-val_tot', where a leading minus means descending."""
    items = filter(None, map(str.strip, order.split(",")))
    keys = [
        SortKey(item.removeprefix("-").strip(), item.startswith("-")) for item in items
    ]
    if unknown_cols := [key.name for key in keys if key.name not in known_cols]:
        raise ValueError(f"Cannot sort by unknown columns: {unknown_cols}")
    return keys


def number_rows(
    rows: DataFrame,
    order: Sequence[SortKey],
    pin: Callable[[DataFrame], DataFrame] = stored,
    lanes: RowBuckets | None = None,
    **tie_breakers: Column,
) -> DataFrame:
    """Add a consecutive, 1-based `row_no` following `order`, or the input order if `order` is empty.

    `tie_breakers` are added as columns and resolve ties in `order`. If `lanes` is given, `lane_no`
    numbers the rows within each bucket in the same way, with no additional shuffle or sort.

    Rows are range partitioned, and each partition is offset by the row count of the preceding partitions.
    Materializing to Parquet fixes the sampled ranges, so task retries can't change the numbering, and counting
    reads only two columns. Streaming jobs `pin` with a checkpoint instead, which Spark cleans up after the batch.
    """
    rows = (
        _sort_with_skew_handling(rows, order, tie_breakers)
        if order
        else rows.withColumns(tie_breakers)
    )
    position_cols = {
        "_part": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed_df = pin(
        (_with_bucket_positions(rows, lanes) if lanes else rows).withColumns(
            position_cols
        )
    )
    row_number_cols = [
        _bucket_row_number(indexed_df, "_place", RowBuckets(F.lit(0), 1)).alias(
            "row_no"
        )
    ]
    if lanes:
        row_number_cols.append(
            _bucket_row_number(
                indexed_df, "_lane_place", RowBuckets(F.col("_lane"), lanes.count)
            ).alias("lane_no")
        )
    return indexed_df.select(*row_number_cols, *rows.columns)


def take_first_rows(
    rows: DataFrame,
    order: Sequence[SortKey],
    limit: int,
    lanes: RowBuckets | None = None,
    **tie_breakers: Column,
) -> DataFrame:
    """Return the first `limit` rows of `number_rows`. Apart from the table scan, cost is proportional to `limit`.

    A boundary is estimated from the sort columns alone, and only the rows up to it are sorted and numbered.
    """
    if not order:
        return number_rows(rows.limit(limit), order, lanes=lanes, **tie_breakers)
    boundary = _estimate_boundary(rows, order, limit)
    candidates = rows.filter(_is_within_boundary(order, boundary)) if boundary else rows
    numbered_df = number_rows(candidates, order, lanes=lanes, **tie_breakers)
    if boundary and numbered_df.count() < limit:
        numbered_df = number_rows(rows, order, lanes=lanes, **tie_breakers)
    return numbered_df.filter(F.col("row_no") <= limit)


def _estimate_boundary(
    rows: DataFrame, order: Sequence[SortKey], limit: int
) -> Row | None:
    """Return sort key values very likely to fall just past the first `limit` rows, or None if there are too few rows."""
    fraction = min(1.0, _BOUNDARY_SAMPLE_SIZE / limit)
    rank = math.ceil(limit * fraction * _BOUNDARY_MARGIN)
    sample = rows.select(*{key.name for key in order}).sample(fraction, seed=0)
    top_rows = sample.orderBy(*(key.column() for key in order)).take(rank)
    return top_rows[-1] if len(top_rows) == rank else None


def _is_within_boundary(order: Sequence[SortKey], boundary: Row) -> Column:
    """Return whether a row sorts at or before the boundary, using simple comparisons to allow predicate pushdown."""
    predicate = F.lit(True)
    for key in reversed(order):
        column = F.col(key.name)
        value = boundary[key.name]
        if value is None:
            predicate = column.isNotNull() | predicate
        else:
            predicate = (column > value if key.descending else column < value) | (
                (column == value) & predicate
            )
    return predicate


def _with_bucket_positions(rows: DataFrame, lanes: RowBuckets) -> DataFrame:
    # Each CASE branch has its own counter, which increments only for rows matching that branch.
    branches = " ".join(
        f"WHEN {bucket} THEN monotonically_increasing_id()"
        for bucket in range(lanes.count)
    )
    return rows.withColumn("_lane", lanes.of_row).withColumn(
        "_lane_place", F.expr(f"CASE _lane {branches} END")
    )


def _bucket_row_number(
    indexed_df: DataFrame, position_col: str, lanes: RowBuckets
) -> Column:
    """Return the row number within each bucket: `position_col` plus an offset per Spark partition and bucket."""
    slot_expr = F.col("_part") * lanes.count + lanes.of_row
    running_counts, offsets = [0] * lanes.count, {}
    for slot, row_count, max_position in sorted(
        indexed_df.groupBy(slot_expr).agg(F.count("*"), F.max(position_col)).collect()
    ):
        running_counts[slot % lanes.count] += row_count
        offsets[slot] = running_counts[slot % lanes.count] - max_position
    offset_array = [offsets.get(slot) for slot in range(max(offsets, default=0) + 1)]
    return (
        F.col(position_col)
        + F.from_json(F.lit(json.dumps(offset_array)), "array<long>")[slot_expr]
    )


def _sort_with_skew_handling(
    rows: DataFrame, order: Sequence[SortKey], tie_breakers: dict[str, Column]
) -> DataFrame:
    """Sort globally, spreading hot sort keys across multiple partitions.

    Hot keys are split by the tie-breakers and, for exact duplicates, by input partition. All other
    rows get their tie-breakers only after the shuffle, because Spark evaluates everything upstream of
    it twice: once to sample the range bounds and once to partition the rows.
    """
    sort_cols = [key.column() for key in order]
    split_key = F.struct(*tie_breakers.values(), F.spark_partition_id())
    if tie_breakers:
        split_key = F.when(_is_hot_sort_key(rows, order), split_key)
    partitioned_df = (
        rows.withColumn("_cut", split_key)
        .repartitionByRange(*sort_cols, "_cut")
        .drop("_cut")
    )
    return partitioned_df.withColumns(tie_breakers).sortWithinPartitions(
        *sort_cols, *tie_breakers
    )


def _is_hot_sort_key(rows: DataFrame, order: Sequence[SortKey]) -> Column:
    key_hash = F.xxhash64(*(key.name for key in order))
    hot_hashes = [
        row.tie
        for row in estimate_hot_keys(
            rows.select(key_hash.alias("tie")), ["tie"]
        ).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else F.lit(False)
