"""Rule out links without pairwise comparison, using upper bounds on shingle overlap between groups.

Thousands of forms or boilerplate-heavy pages can share a MinHash bucket without being near duplicates. However,
a document's overlap with another group is limited to its shingles that also occur outside its own group, and
a single aggregation counts these. Prefix filtering relies on the same bounds (Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", 2008).
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.minhash.similarity import SimilarityConfig
from wardflow.llm.minhash.sketches import SHINGLE_SET_SCHEMA, list_shingles
from wardflow.llm.tasks import map_batches
from wardflow.operators.lookup import Lookup


def overlap_bounds(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Flag which cross-group links are impossible for each `doc_id`, given rows with `group` and `text`.

    An `isolated` document cannot link to any other group in `docs`. A `distinctive` one cannot link to a distinctive
    document in another group. If an id has several texts, a flag must hold for all. Texts without words produce no row.

    Shingles are partially aggregated before the shuffle, so one that occurs in every document causes no skew.
    """
    shingle_sets = map_batches(
        docs.withColumn("version", F.xxhash64("text")),
        partial(list_shingles, similarity),
        SHINGLE_SET_SCHEMA,
    )
    shingles = shingle_sets.select(
        "doc_id", "group", "version", F.explode("shingles").alias("shingle")
    )
    shared_flags = shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("is_shared")
    )
    flagged = Lookup(shared_flags.filter("is_shared"), "shingle").join(shingles, "left")

    # The best possible match contains only the shared shingles. A distinctive match also adds its own to the union.
    shared_count = F.count("is_shared")
    shingle_count = F.count("*")
    is_isolated = ~similarity.reached(shared_count, shingle_count)
    is_distinctive = ~similarity.reached(shared_count, 2 * shingle_count - shared_count)
    per_text = flagged.groupBy("doc_id", "version").agg(
        is_isolated.alias("isolated"), is_distinctive.alias("distinctive")
    )
    return per_text.groupBy("doc_id").agg(
        *(F.every(name).alias(name) for name in ("isolated", "distinctive"))
    )
