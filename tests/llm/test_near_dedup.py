from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    LARGE_SCALE_CONF,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    collect_doc_ids,
    generate_text,
    with_conflicting_columns,
)
from wardflow.llm import near_dedup
from wardflow.llm.minhash.similarity import SimilarityConfig
from wardflow.llm.minhash.sketches import sketch
from wardflow.llm.minhash.tiles import confirm, find_candidate_pairs
from wardflow.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from wardflow.llm.overlap_bounds import overlap_bounds
from wardflow.session import settings_applied

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)
UNIGRAM_SIMILARITY = SimilarityConfig(shingle_words=1, percent=85)
# Each text adds just enough unique words to a shared template to keep every pair below the similarity threshold.
TEMPLATED_TEXTS = [
    f"{generate_text(3, 100)} {generate_text(seed, 11 + seed % 14)}"
    for seed in range(100, 700)
]


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_groups(texts, similarity):
    shingle_sets, groups = [
        shingles(text, similarity.shingle_words) for text in texts
    ], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= similarity.percent * len(shingle_sets[a] | shingle_sets[b]):
            target_group, source_group = sorted([groups[a], groups[b]])
            groups = [
                target_group if group == source_group else group for group in groups
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


def make_tile_batch(texts, tile_ids):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    sketches = pa.concat_batches(list(sketch(UNIGRAM_SIMILARITY, [batch])))
    zeros = [0] * len(texts)
    tile_columns = {
        "tile": tile_ids,
        "side": zeros,
        "band": zeros,
        "group": batch["doc_id"],
        "text": texts,
    }
    return pa.record_batch(sketches.to_pydict() | tile_columns)


def make_overlapping_texts(seed, num_shared):
    """Build two texts that share `num_shared` of their 100 distinct words."""
    words = [f"w{seed}x{n}" for n in range(100)]
    num_unique = (100 - num_shared) // 2
    return [
        " ".join(words[: num_shared + num_unique]),
        " ".join(words[:num_shared] + words[num_shared + num_unique :]),
    ]


@pytest.mark.parametrize(
    ("shared", "least", "most"), [(85, 2000, 2000), (60, 0, 10), (20, 0, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, least, most
):
    batch = make_tile_batch(
        [text for seed in range(2000) for text in make_overlapping_texts(seed, shared)],
        np.arange(4000) // 2,
    )
    assert (
        least
        <= sum(
            pairs.shape[1] for pairs in find_candidate_pairs(UNIGRAM_SIMILARITY, batch)
        )
        <= most
    )


def test_lower_miss_probability_prunes_less_and_uses_more_bands():
    high_recall = SimilarityConfig(miss_probability=1e-8)
    low_recall = SimilarityConfig(miss_probability=1e-2)
    assert high_recall.bands > low_recall.bands
    assert all(
        a < b for a, b in zip(high_recall.least_matches, low_recall.least_matches)
    )


def test_tile_of_near_duplicates_yields_spanning_tree_instead_of_all_pairs():
    (edges,) = confirm(
        UNIGRAM_SIMILARITY,
        [
            make_tile_batch(
                [replace_words(generate_text(1, 200), 1, seed) for seed in range(50)],
                [0] * 50,
            )
        ],
    )
    assert len(edges) == 49


@pytest.mark.parametrize(
    ("settings", "block_rows"),
    [({}, 128), (LARGE_SCALE_CONF, 4)],
    ids=["small", "huge"],
)
def test_duplicate_groups_match_brute_force(spark, settings, block_rows):
    words = generate_text(2, 400).split()
    texts = [
        *(
            replace_words(generate_text(1, 150), 1 + seed % 6, seed)
            for seed in range(90)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 120, 6)),
        *(
            f"{generate_text(3, 100)} {generate_text(seed, 5 + seed % 20)}"
            for seed in range(100, 160)
        ),
        *(" ".join(words[200:end]) for end in (302, 287)),
        *(" ".join(words[300:end]) for end in (400, 385)),
        *["One two", "one\tTWO ", "one", "one two three", "É b c", "é b c", "", " "],
    ]
    with settings_applied(spark, settings):
        groups_df = near_duplicate_groups(
            make_documents(spark, enumerate(texts)), TRIGRAM_SIMILARITY, block_rows
        )
        assert_rows_equal(groups_df, brute_force_groups(texts, TRIGRAM_SIMILARITY))


def test_overlap_bounds_do_not_prune_matches_at_threshold(spark):
    def make_templated_row(doc_id, num_unique, group=None):
        group = group or doc_id
        return (
            doc_id,
            group,
            " ".join(
                [*map(str, range(170)), *(f"own{group}x{n}" for n in range(num_unique))]
            ),
        )

    # Sharing 170 of 200 words exactly meets the threshold. Documents 5 and 6 share a group, and id 7 has two texts.
    rows = [
        make_templated_row(1, 15),
        make_templated_row(2, 16),
        make_templated_row(3, 30),
        make_templated_row(4, 31),
        make_templated_row(4, 31),
        make_templated_row(5, 40),
        make_templated_row(6, 40, group=5),
    ]
    docs = spark.createDataFrame(
        [*rows, make_templated_row(7, 40), make_templated_row(7, 0), (8, 8, "")],
        "doc_id long, group long, text string",
    )
    expected = [
        (doc_id, doc_id in (4, 5, 6), doc_id not in (1, 7)) for doc_id in range(1, 8)
    ]
    assert_rows_equal(overlap_bounds(docs, UNIGRAM_SIMILARITY), expected)


def test_avoids_pairwise_comparison_of_templated_texts_and_duplicate_rows(
    spark, monkeypatch
):
    tile_rows_per_pass = []
    original_confirmed_links = near_dedup._confirmed_links

    def record_tile_row_count(tiles_df, *args):
        tile_rows_per_pass.append(tiles_df.count())
        return original_confirmed_links(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed_links", record_tile_row_count)
    texts = [*TEMPLATED_TEXTS, replace_words(TEMPLATED_TEXTS[11], 1, seed=1)]
    groups_df = near_duplicate_groups(
        make_documents(spark, [*enumerate(texts), *[(11, texts[11])] * 3000]),
        TRIGRAM_SIMILARITY,
        8,
    )
    expected = brute_force_groups(texts, TRIGRAM_SIMILARITY)
    assert_rows_equal(groups_df, [*expected, *[expected[11]] * 3000])
    assert sum(tile_rows_per_pass) < len(texts) * TRIGRAM_SIMILARITY.bands


def test_matches_base_template_among_templated_texts(spark):
    texts = [*TEMPLATED_TEXTS, generate_text(3, 100)]
    groups_df = near_duplicate_groups(
        make_documents(spark, enumerate(texts)), TRIGRAM_SIMILARITY, block_rows=8
    )
    assert_rows_equal(groups_df, brute_force_groups(texts, TRIGRAM_SIMILARITY))


def test_handles_edge_case_rows(spark):
    extra_rows = [
        (8, replace_words(LONG_TEXT, 100, seed=1)),
        (None, generate_text(5)),
        (6, generate_text(5)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_ROWS, *extra_rows])
    )
    deduped_df = drop_near_duplicates(docs)
    assert (
        collect_doc_ids(deduped_df) == [1, 2, 3, 4, 5, 5, None, None]
        and deduped_df.columns == docs.columns
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "wrong", [{"percent": 0}, {"shingle_words": 0}, {"miss_probability": 0}]
)
def test_rejects_invalid_similarity_config(wrong):
    with pytest.raises(ValueError):
        SimilarityConfig(**wrong)
