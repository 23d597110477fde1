"""Deduplication of admission events repeated by retries and later loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.lineage import stored
from wardflow.operators.lookup import Lookup
from wardflow.operators.monthly import monthly_totals

# Keep the most recently archived record. The remaining columns are deterministic tie-breakers.
DEDUP_PRECEDENCE = (
    "ingestao_timestamp",
    "replay_sequence",
    "uf",
    "data_internacao",
    "valor_aih",
    "dias_permanencia",
    "obito",
)


def deduplicate_latest(
    events: DataFrame, precedence: Sequence[str] = DEDUP_PRECEDENCE
) -> DataFrame:
    """Keep the row with the greatest `precedence` values per `id`, adding `copies` and `first_ingested`.

    Uses an aggregate instead of a ranking window, so duplicates are combined map-side even for heavily
    skewed ids. Rows with a null id are all kept and bypass the shuffle.
    """
    has_id = F.col("id").isNotNull()
    return _with_default_dedup_metadata(events.filter(~has_id)).unionByName(
        _get_max_row_per_id(events.filter(has_id), precedence)
    )


def deduplicate_latest_wide(
    events: DataFrame, precedence: Sequence[str] = DEDUP_PRECEDENCE
) -> DataFrame:
    """Deduplicate wide rows that are expensive to sort, counting ids first so that only duplicates are sorted.

    If the duplicate ids are too many to broadcast, separating the rows would shuffle all of them twice.
    In that case, fall back to `deduplicate_latest`, which gives the same result in a single shuffle.
    """
    id_counts = events.select("id").dropna().groupBy("id").count()
    duplicate_ids = Lookup(id_counts.filter(F.col("count") > 1).drop("count"), "id")
    if not duplicate_ids.is_broadcast:
        return deduplicate_latest(events, precedence)
    unique_df = duplicate_ids.join(events, "left_anti")
    duplicates_df = duplicate_ids.join(events, "left_semi")
    return _with_default_dedup_metadata(unique_df).unionByName(
        _get_max_row_per_id(duplicates_df, precedence)
    )


def exclude_existing_keys(
    aggregated_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Drop keys found in `existing_df` from a DataFrame aggregated by `key`, reusing the aggregate's shuffle.

    Avoids an anti join, which Spark would push below the aggregate, sending all duplicates of a key to one task.
    """
    existing_keys = (
        existing_df.select(key).distinct().withColumn("_present", F.lit(True))
    )
    return (
        aggregated_df.join(existing_keys.hint("merge"), key, "left")
        .filter("_present IS NULL")
        .drop("_present")
    )


def deduplicate_new_rows(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the first row per `key` not in `existing_df`, for rows that are expensive to compute and shuffle.

    Rows are materialized as Parquet, and only their keys and row ids are compared. The selected row ids are
    joined back as bitmaps, which at one bit per row can be broadcast for hundreds of millions of rows.
    """
    indexed_df = stored(df.withColumn("_place", F.monotonically_increasing_id()))
    first_row_ids = exclude_existing_keys(
        indexed_df.groupBy(key).agg(F.min("_place").alias("_place")), existing_df, key
    )
    bucket = F.bitmap_bucket_number("_place").alias("_block")
    bit_position = F.bitmap_bit_position("_place")
    bitmaps = Lookup(
        first_row_ids.groupBy(bucket).agg(
            F.bitmap_construct_agg(bit_position).alias("_chosen")
        ),
        "_block",
    )
    return (
        bitmaps.join(indexed_df.select("*", bucket))
        .filter(_is_bit_set(F.col("_chosen"), bit_position))
        .select(*df.columns)
    )


def deduplicated_monthly_totals(events: DataFrame) -> DataFrame:
    """Compute monthly totals over deduplicated admissions, including the number of duplicates dropped."""
    deduplicated_df = deduplicate_latest(events.select("id", *DEDUP_PRECEDENCE))
    return monthly_totals(
        deduplicated_df, F.sum(F.col("copies") - 1).alias("dropped_copies")
    )


def _get_max_row_per_id(events: DataFrame, precedence: Sequence[str]) -> DataFrame:
    other_cols = [name for name in events.columns if name not in ("id", *precedence)]
    aggregated_df = events.groupBy("id").agg(
        F.max(F.struct(*precedence, *other_cols)).alias("kept"),
        F.min("ingestao_timestamp").alias("first_ingested"),
        F.count("*").alias("copies"),
    )
    return aggregated_df.select("id", "kept.*", "first_ingested", "copies")


def _is_bit_set(bitmap: Column, bit_position: Column) -> Column:
    byte = F.conv(
        F.hex(F.substring(bitmap, F.shiftright(bit_position, 3) + 1, 1)), 16, 10
    ).cast("int")
    return F.getbit(byte, bit_position % 8) == 1


def _with_default_dedup_metadata(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {"first_ingested": F.col("ingestao_timestamp"), "copies": F.lit(1).cast("long")}
    )
