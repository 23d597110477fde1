"""Compute the size, fingerprint and MinHash signature of each text's shingle set."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardflow.llm.minhash.similarity import SimilarityConfig
from wardflow.llm.tasks import (
    Batches,
    from_flat_buffers,
    sizes_to_offsets,
    slice_by_size,
    expand_ranges,
    rebatch_by_text_bytes,
)
from wardflow.llm.words import split_words

SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, signature binary"
SHINGLE_SET_SCHEMA = "doc_id long, group long, version long, shingles array<long>"

# Each MinHash value is reduced to 16 bits, so two unrelated values collide with probability 1/65,536.
MINHASH_DTYPE = np.dtype("<u2")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Small enough for the shingles to stay in the CPU cache while all hash functions are applied.
_SHINGLE_BATCH_SIZE = 100_000


def sketch(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Yield `SKETCH_SCHEMA` rows. Equal sets share a fingerprint; empty sets get a null one and an empty signature."""
    for batch in rebatch_by_text_bytes(batches):
        shingle_sets = _hash_shingles(batch["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        signatures = _compute_signatures(
            np.concatenate(shingle_sets), sizes[sizes > 0], similarity.hashes
        )
        fingerprints = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "signature": from_flat_buffers(
                    signatures.ravel(),
                    sizes_to_offsets((sizes > 0) * similarity.hashes),
                ),
            }
        )


def list_shingles(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Yield `SHINGLE_SET_SCHEMA` rows, replacing each `text` with the hashes of its distinct shingles."""
    for batch in rebatch_by_text_bytes(batches):
        shingle_sets = _hash_shingles(batch["text"], similarity.shingle_words)
        offsets = sizes_to_offsets([len(shingles) for shingles in shingle_sets]).astype(
            np.int32
        )
        shingle_lists = pa.ListArray.from_arrays(
            offsets, np.concatenate(shingle_sets).view(np.int64)
        )
        yield batch.select(["doc_id", "group", "version"]).append_column(
            "shingles", shingle_lists
        )


def generate_hash_multipliers(count: int) -> np.ndarray:
    """Return pseudorandom odd numbers, identical on every machine. Multiplying by one permutes 32-bit values."""
    return np.array(
        [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(count)], np.uint32
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text. Short texts are padded to one shingle."""
    words = split_words(pc.ascii_lower(texts))
    distinct_words = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    offsets = sizes_to_offsets(
        np.where(
            words.per_text > 0,
            np.maximum(words.per_text, shingle_words),
            shingle_words - 1,
        )
    )
    padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded[expand_ranges(offsets[:-1], words.per_text)] = word_hashes[words.numbers]

    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_words):
        shingles += padded[shift : shift + len(shingles)]
        shingles *= _HASH_MULTIPLIER
    return [
        _sorted_unique(shingles[start : stop - shingle_words + 1])
        for start, stop in pairwise(offsets.tolist())
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Like `numpy.unique`, but much faster for short arrays."""
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one row per shingle set, holding its minimum under each permutation."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    offsets = sizes_to_offsets(sizes)
    minima = np.empty((num_hashes, len(sizes)), np.uint32)
    multipliers = generate_hash_multipliers(num_hashes)
    for set_slice in slice_by_size(sizes, _SHINGLE_BATCH_SIZE):
        chunk = values[offsets[set_slice.start] : offsets[set_slice.stop]]
        starts = offsets[set_slice] - offsets[set_slice.start]
        permuted = np.empty_like(chunk)
        for row, multiplier in zip(minima, multipliers):
            np.minimum.reduceat(
                np.multiply(chunk, multiplier, out=permuted), starts, out=row[set_slice]
            )
    return (
        minima.T * _HASH_MULTIPLIER >> np.uint64(64 - 8 * MINHASH_DTYPE.itemsize)
    ).astype(MINHASH_DTYPE)
