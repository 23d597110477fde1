from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, physical_plan, to_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.test_bpe import REFERENCE_ENCODERS, LISTED, numbers
from wardflow.llm.packing import (
    FirstFitPacker,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)

ROWS = [(n, generate_text(n, 1 + n * 7 % 60)) for n in range(400)]
SMALL_PACKING_CONFIG = PackingConfig(capacity=100, documents_per_group=100)


def assert_packed(chunks, rows, capacity):
    """Assert that each token is packed exactly once, without gaps or overflow. Return the chunks by sequence id."""
    encoded = [
        (doc_id, [*REFERENCE_ENCODERS[LISTED](text), 0]) for doc_id, text in rows
    ]
    expected = Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    actual = (
        (c.doc_id, c.doc_tokens, *indexed_token)
        for c in chunks
        for indexed_token in enumerate(numbers(c.ids), c.start)
    )
    assert Counter(actual) == expected
    chunks_by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.length == len(numbers(chunk.ids))
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    for sequence_chunks in chunks_by_sequence.values():
        *offsets, end = accumulate((c.length for c in sequence_chunks), initial=0)
        assert [c.offset for c in sequence_chunks] == offsets and end <= capacity
    return chunks_by_sequence


@given(st.lists(st.integers(1, 20), max_size=200))
def test_first_fit_packer_matches_linear_scan(sizes):
    packer = FirstFitPacker(20)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(
            index for index, load in enumerate(bin_loads) if load + size <= 20
        )
        assert packer.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size


def test_packs_densely_with_one_shuffle_regardless_of_input_partitioning(spark):
    packed_df = pack_documents(
        make_documents(spark, ROWS), LISTED, SMALL_PACKING_CONFIG
    )
    assert physical_plan(packed_df).count("Exchange") == 1
    chunks = packed_df.collect()
    assert sum(chunk.length for chunk in chunks) > 0.97 * 100 * len(
        assert_packed(chunks, ROWS, 100)
    )
    assert_rows_equal(
        pack_documents(
            make_documents(spark, ROWS).repartition(5), LISTED, SMALL_PACKING_CONFIG
        ),
        to_tuples(packed_df),
    )


@pytest.mark.parametrize("key", [7, None])
def test_hot_key_is_distributed_across_groups(spark, key):
    rows = [*ROWS[8:], *[(key, "again")] * 400]
    chunks = pack_documents(
        make_documents(spark, rows).repartition(8), LISTED, SMALL_PACKING_CONFIG
    ).collect()
    assert_packed(chunks, rows, 100)
    assert (
        max(
            Counter(
                chunk.sequence_id >> 32 for chunk in chunks if chunk.doc_id == key
            ).values()
        )
        < 300
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_packed(
        pack_documents(make_edge_case_documents(spark), LISTED).collect(),
        EDGE_CASE_ROWS,
        1024,
    )
    assert pack_documents(make_documents(spark, []), LISTED).count() == 0


def test_assemble_sequences_concatenates_chunks_and_pads(spark):
    packed_df = pack_documents(
        make_documents(spark, ROWS[:40]), LISTED, SMALL_PACKING_CONFIG
    )
    chunks_by_sequence = assert_packed(packed_df.collect(), ROWS[:40], 100)
    for sequence in assemble_sequences(packed_df, SMALL_PACKING_CONFIG).collect():
        ids = [
            token_id
            for chunk in chunks_by_sequence[sequence.sequence_id]
            for token_id in numbers(chunk.ids)
        ]
        assert numbers(sequence.ids) == ids + [0] * (
            0 if len(ids).bit_count() == 1 else 100 - len(ids)
        )
    assert numbers(
        assemble_sequences(pack_documents(make_documents(spark, [(1, "a")]), LISTED))
        .first()
        .ids
    ) == [64, 0]


def test_rejects_zero_capacity():
    with pytest.raises(ValueError):
        PackingConfig(capacity=0)
