"""Exact deduplication of documents, after collapsing each run of whitespace to a single space.

The first pass builds a Bloom filter of the hashes that occur at least twice. In the second pass, only rows
that match the filter are shuffled and compared by SHA-256; all others are unique and skip the
shuffle. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.bloom import BloomFilter
from wardflow.llm.corpus import select_doc_text, with_row_struct
from wardflow.operators.lineage import store_with_metric
from wardflow.operators.lookup import Lookup


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `keep_id` (smallest id with the same text), `group_size`, `kept` and `text_sha256`.

    Texts are read once. Large groups are partially aggregated before the shuffle and split across tasks for the join.

    Null text is treated as empty, and long text is hashed in full. Duplicate rows are each counted, and
    all rows with the smallest id are marked as kept. Null ids sort last. Other columns
    are ignored, and empty input returns no rows.
    """
    candidates, unique = _split_duplicate_candidates(docs)
    groups = candidates.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")}
    )
    return singletons.unionByName(Lookup(groups, "digest").join(candidates)).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the row with the smallest `doc_id` for each distinct text, with all columns unchanged.

    The second pass identifies candidates by id, so only their texts are rehashed. Partial aggregation reduces
    any number of duplicates before the shuffle. Edge cases are handled as in `exact_duplicate_groups`, except
    that only one row is kept when several share the smallest id.
    """
    candidate_ids, id_count = store_with_metric(
        _split_duplicate_candidates(docs)[0].select("doc_id"), F.count("*")
    )
    candidates, unique = BloomFilter(candidate_ids, "doc_id", id_count).split(
        with_row_struct(docs)
    )
    min_id_row = F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id")).alias(
        "row"
    )
    return (
        unique.select("row")
        .union(candidates.groupBy(_text_digest()).agg(min_id_row).select("row"))
        .select("row.*")
    )


def _split_duplicate_candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into possible duplicates and definitely unique rows, both with `doc_id` and `digest`."""
    hashes, row_count = store_with_metric(
        select_doc_text(docs).select("doc_id", _text_digest().alias("digest")),
        F.count("*"),
    )
    return BloomFilter(hashes, "digest", row_count, at_least=2).split(hashes)


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.regexp_replace("text", r"\s+", " "), 256))
