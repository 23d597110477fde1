"""Near-duplicate detection: group documents connected by links of high Jaccard similarity.

1. Compute a MinHash signature for each text. Documents with identical shingle sets share one representative.
2. Bucket the signatures by LSH band. Documents in the same bucket are candidates.
3. Compare candidate signatures batch by batch, pruning a pair once the posterior probability of a link is negligible.
4. Fetch texts for the remaining candidates only, and verify links against the full shingle sets.
5. Merge linked documents into groups using connected components.

Steps 2 to 5 run twice. The first pass uses a few bands, splits large buckets into blocks and compares only within
each block. This connects nearly all of even a very large group in linear time. The second pass uses all bands and
skips only pairs that are already connected and, in hot buckets, pairs with too many unshared shingles
to be linked. No task sees more than two blocks of a bucket.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.bloom import BloomFilter
from wardflow.llm.corpus import select_doc_text, with_row_struct
from wardflow.llm.minhash.similarity import SimilarityConfig
from wardflow.llm.minhash.sketches import MINHASH_DTYPE, SKETCH_SCHEMA, sketch
from wardflow.llm.minhash.tiles import LINK_SCHEMA, TILE_ROW_SCHEMA, confirm, screen
from wardflow.llm.overlap_bounds import overlap_bounds
from wardflow.llm.tasks import Batches, map_batches
from wardflow.operators.graphs import connected_components, relabel_nodes
from wardflow.operators.lineage import stored, store_with_metric
from wardflow.operators.lookup import Lookup

BLOCK_ROWS = 128

_FIRST_PASS_BANDS = 3
# If more blocks than this need pairwise comparison, counting a bucket's shingles is cheaper than tiling it.
_HOT_BUCKET_BLOCKS = 4


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (smallest id in its group) and `kept` flag.

    `block_rows` limits the work per task and does not affect the result.

    Text that is null or has no words is never linked, and long text is compared in full. Rows with a null id
    are never linked and are always kept. Rows sharing an id each produce an output row but count as one
    document; if their texts differ, links are verified against the lexicographically greatest. Other columns
    are ignored, and empty input returns no rows.
    """
    texts = select_doc_text(docs)
    sketches = stored(map_batches(texts, partial(sketch, similarity), SKETCH_SCHEMA))
    members = _group_identical_shingle_sets(sketches)
    build_all_tiles = partial(_build_candidate_tiles, texts, similarity)
    for num_bands, build_tiles in (
        (_FIRST_PASS_BANDS, _build_single_block_tiles),
        (similarity.bands, build_all_tiles),
    ):
        buckets, row_count = _find_multi_group_buckets(
            members, similarity, min(num_bands, similarity.bands)
        )
        signatures = BloomFilter(buckets, "doc_id", row_count).candidates(
            sketches.drop("fingerprint")
        )
        tiles = build_tiles(
            _with_bucket_sizes(buckets, party=F.col("group")), block_rows
        )
        if (
            links := _confirmed_links(tiles, signatures.distinct(), texts, similarity)
        ) is not None:
            members = relabel_nodes(members, _label_components(links), "group")
    is_kept = F.col("doc_id").eqNullSafe(F.col("group"))
    return members.select(
        "doc_id",
        "n_shingles",
        F.col("group").alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as kept, with all columns unchanged.

    Rows sharing an id are kept or dropped together. Very few rows other than the dropped ones are shuffled.
    """
    groups = near_duplicate_groups(docs, similarity)
    duplicate_ids, id_count = store_with_metric(
        groups.filter("NOT kept").select("doc_id"), F.count("*")
    )
    candidates, non_duplicates = BloomFilter(duplicate_ids, "doc_id", id_count).split(
        with_row_struct(docs)
    )
    return (
        non_duplicates.select("row")
        .union(candidates.join(duplicate_ids, "doc_id", "left_anti").select("row"))
        .select("row.*")
    )


def _group_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Add `group` (smallest id with the same shingle set) and `stands_for` (whether the row represents that group)."""
    min_id = F.min("doc_id").alias("first")
    max_id = F.max("doc_id").alias("last")
    duplicates = (
        sketches.dropna()
        .groupBy("fingerprint")
        .agg(min_id, max_id)
        .filter("first < last")
        .drop("last")
    )
    group = F.when(F.col("doc_id") > F.col("first"), F.col("first")).otherwise(
        F.col("doc_id")
    )
    is_representative = (group == F.col("doc_id")) & (F.col("n_shingles") > 0)
    return (
        Lookup(duplicates, "fingerprint")
        .join(sketches, "left")
        .select(
            "doc_id",
            "n_shingles",
            "signature",
            group.alias("group"),
            is_representative.alias("stands_for"),
        )
    )


def _find_multi_group_buckets(
    members: DataFrame, similarity: SimilarityConfig, num_bands: int
) -> tuple[DataFrame, int]:
    """Return the distinct members of buckets that contain more than one group, and their row count."""
    band_bytes = similarity.band_hashes * MINHASH_DTYPE.itemsize
    bucket_keys = (
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(num_bands)
    )
    bucketed = members.filter("stands_for").select(
        "doc_id", "group", F.posexplode(F.array(*bucket_keys)).alias("band", "bucket")
    )
    multi_group = (
        bucketed.groupBy("bucket")
        .agg((F.min("group") < F.max("group")).alias("mixed"))
        .filter("mixed")
    )
    return store_with_metric(
        Lookup(multi_group.drop("mixed"), "bucket").join(bucketed).distinct(),
        F.count("*"),
    )


def _with_bucket_sizes(buckets: DataFrame, party: Column) -> DataFrame:
    """Add the bucket's `size`, largest `party` (`main`) and `main_size`. Rows sharing a `party` need not be compared."""
    buckets = buckets.select("bucket", "band", "doc_id", "group", party.alias("party"))
    party_counts = buckets.groupBy("bucket", "party").count()
    sizes = party_counts.groupBy("bucket").agg(
        F.sum("count"), F.max_by("party", "count"), F.max("count")
    )
    return Lookup(sizes.toDF("bucket", "size", "main", "main_size"), "bucket").join(
        buckets
    )


def _build_single_block_tiles(buckets: DataFrame, block_rows: int) -> DataFrame:
    """Build one tile per block. Each band splits a large group differently, which connects its blocks.

    For this to work, pairs in a multi-block bucket must be compared even if they collide in an earlier band.
    """
    block = _assign_block(F.ceil(F.col("size") / block_rows))
    band = F.when(F.col("size") > block_rows, 0).otherwise(F.col("band"))
    return buckets.withColumns({"block": block, "other": block, "band": band})


def _build_candidate_tiles(
    texts: DataFrame, similarity: SimilarityConfig, buckets: DataFrame, block_rows: int
) -> DataFrame:
    """Tile all buckets. In hot buckets, first drop `isolated` rows and assign `distinctive` rows to one `party`."""
    is_hot = F.col("size") - F.col("main_size") > _HOT_BUCKET_BLOCKS * block_rows
    hot_docs, hot_count = store_with_metric(
        buckets.filter(is_hot).select("doc_id", "group").distinct(), F.count("*")
    )
    if hot_count:
        hot_texts = Lookup(hot_docs, "doc_id").join(
            BloomFilter(hot_docs, "doc_id", hot_count).candidates(texts)
        )
        with_bounds = Lookup(overlap_bounds(hot_texts, similarity), "doc_id").join(
            buckets.filter(is_hot)
        )
        party = F.when(~F.col("distinctive"), F.col("group"))
        pruned = _with_bucket_sizes(stored(with_bounds.filter("NOT isolated")), party)
        buckets = buckets.filter(~is_hot).unionByName(pruned)
    return _build_block_pair_tiles(buckets, block_rows)


def _build_block_pair_tiles(buckets: DataFrame, block_rows: int) -> DataFrame:
    """Build one tile per block pair. A large bucket's `main` party gets its own blocks, never paired with each other."""
    main_size = F.when(F.col("size") > block_rows, F.col("main_size")).otherwise(0)
    non_main_blocks = F.ceil((F.col("size") - main_size) / block_rows)
    main_blocks = F.ceil(main_size / block_rows)
    in_main = (main_size > 0) & F.col("party").eqNullSafe(F.col("main"))
    block = F.when(in_main, non_main_blocks + _assign_block(main_blocks)).otherwise(
        _assign_block(non_main_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0), non_main_blocks + F.when(in_main, 0).otherwise(main_blocks) - 1
    )
    return buckets.withColumn("block", block).withColumn(
        "other", F.explode(paired_blocks)
    )


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), num_blocks)


def _confirmed_links(
    tiles: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame | None:
    """Return the verified links between the groups in the tiles, or None if there are none."""
    tile = F.xxhash64(
        "bucket", F.least("block", "other"), F.greatest("block", "other")
    ).alias("tile")
    side = F.sign(F.col("block") - F.col("other")).cast("int").alias("side")
    rows = tiles.join(signatures, "doc_id").select(
        tile, side, "band", "doc_id", "group", "n_shingles", "signature"
    )
    candidates, row_count = store_with_metric(
        _map_tiles(rows, partial(screen, similarity), TILE_ROW_SCHEMA), F.count("*")
    )
    if not row_count:
        return None
    candidate_texts = (
        BloomFilter(candidates, "doc_id", row_count)
        .candidates(texts)
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    verified = _map_tiles(
        candidates.join(candidate_texts, "doc_id"),
        partial(confirm, similarity),
        LINK_SCHEMA,
    )
    links, row_count = store_with_metric(verified, F.count("*"))
    return links if row_count else None


def _map_tiles(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    return map_batches(
        rows.repartition("tile").sortWithinPartitions("tile", "side"), func, schema
    )


def _label_components(links: DataFrame) -> Lookup:
    """Map each linked `node` to a `label`, the smallest node in its connected component."""
    components = connected_components(links)
    label_lookup = Lookup(
        components.groupBy("component").agg(F.min("node").alias("label")), "component"
    )
    return Lookup(label_lookup.join(components).drop("component"), "node")
