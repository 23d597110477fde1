"""Compare documents within tiles. A tile is one size-bounded block of an LSH bucket, or a pair of such blocks.

Pairs exist only as indexes inside a task. Tasks emit only the rows whose texts are needed and, later,
just enough links to connect the near duplicates.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa

from wardflow.llm.minhash.similarity import HASHES_PER_BATCH, SimilarityConfig
from wardflow.llm.minhash.sketches import MINHASH_DTYPE, generate_hash_multipliers
from wardflow.llm.tasks import (
    Batches,
    to_flat_buffers,
    sizes_to_offsets,
    slice_by_size,
    expand_ranges,
    rebatch_by_key,
)

# Rows are sorted by `tile` and `side`. Side -1 is compared with side 1, and side 0 with itself. Rows with the same
# `group` are already connected. Pairs that collide in a band before `band` are handled by that band's tiles.
TILE_ROW_SCHEMA = "tile long, side int, band int, doc_id long, group long, n_shingles long, signature binary"
LINK_SCHEMA = "source long, target long"

_PAIR_BATCH_SIZE = 100_000


def screen(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Yield the tile rows that belong to at least one candidate pair after signature pruning."""
    for batch in rebatch_by_key(batches, "tile"):
        is_candidate = np.zeros(len(batch), bool)
        for pairs in find_candidate_pairs(similarity, batch):
            is_candidate[pairs] = True
        yield batch.filter(is_candidate)


def confirm(similarity: SimilarityConfig, batches: Batches) -> Batches:
    """Verify candidate pairs against their `text` and yield links between groups, skipping already connected pairs."""
    for batch in rebatch_by_key(batches, "tile"):
        tiles, groups = batch["tile"].to_pylist(), batch["group"].to_pylist()
        union_find, links = _UnionFind(), []
        pairs = (
            pair
            for pair_batch in find_candidate_pairs(similarity, batch)
            for pair in pair_batch.T.tolist()
        )
        for _, tile_pairs in groupby(pairs, key=lambda pair: tiles[pair[0]]):
            shingle_sets = _ExactShingleSets(similarity, batch["text"])
            for left, right in tile_pairs:
                roots = union_find.root(groups[left]), union_find.root(groups[right])
                if roots[0] != roots[1] and shingle_sets.are_similar(left, right):
                    union_find.join(*roots)
                    links.append(roots)
        yield pa.record_batch(
            list(np.array(links, np.int64).reshape(-1, 2).T), names=["source", "target"]
        )


def find_candidate_pairs(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield the pairs that pass every round of signature pruning, as (2, n) index arrays in tile order."""
    groups, bands, sizes = (
        batch[name].to_numpy() for name in ("group", "band", "n_shingles")
    )
    signatures = (
        to_flat_buffers(batch["signature"])[0]
        .view(MINHASH_DTYPE)
        .reshape(len(batch), similarity.hashes)
    )
    banded = signatures[:, : similarity.bands * similarity.band_hashes].reshape(
        len(batch), similarity.bands, -1
    )
    band_keys = banded @ generate_hash_multipliers(similarity.band_hashes)
    # Compare the last hashes first, because they were not used to select the candidate pairs.
    hash_batches = signatures.reshape(len(batch), -1, HASHES_PER_BATCH).swapaxes(0, 1)[
        ::-1
    ]

    for pairs in _pairs(batch["tile"].to_numpy(), batch["side"].to_numpy()):
        left, right = pairs
        passes_size_filter = similarity.reached(
            sizes[pairs].min(axis=0), sizes[pairs].max(axis=0)
        )
        left, right = pairs = pairs[
            :, passes_size_filter & (groups[left] != groups[right])
        ]
        pairs = pairs[
            :, (band_keys[left] == band_keys[right]).argmax(axis=1) >= bands[left]
        ]

        matches = np.zeros(pairs.shape[1], np.int64)
        for hashes, min_matches in zip(hash_batches, similarity.least_matches):
            matches += np.count_nonzero(hashes[pairs[0]] == hashes[pairs[1]], axis=1)
            pairs = pairs[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
        yield pairs


def _pairs(tiles: np.ndarray, sides: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the row index pairs to compare within each tile, in batches of bounded size."""
    rows = np.arange(len(tiles))
    starts = np.searchsorted(tiles, tiles)
    ends = np.searchsorted(tiles, tiles, "right")
    left_side_offsets = sizes_to_offsets(sides < 0)
    right_starts = np.maximum(
        rows + 1, starts + left_side_offsets[ends] - left_side_offsets[starts]
    )
    pair_counts = np.where(sides > 0, 0, ends - right_starts)
    for chunk in slice_by_size(pair_counts, _PAIR_BATCH_SIZE):
        yield np.stack(
            [
                np.repeat(rows[chunk], pair_counts[chunk]),
                expand_ranges(right_starts[chunk], pair_counts[chunk]),
            ]
        )


class _ExactShingleSets:
    """Shingle sets for a tile's texts. Shingles are dictionary-encoded, so hash collisions cannot create a link."""

    def __init__(self, similarity: SimilarityConfig, texts: pa.Array):
        self._similarity, self._texts = similarity, texts
        self._numbers: dict[tuple[bytes, ...], int] = defaultdict(count().__next__)
        self._sets: dict[int, np.ndarray] = {}

    def are_similar(self, left: int, right: int) -> bool:
        left_set = self._set_of(left)
        right_set = self._set_of(right)
        intersection_size = len(np.intersect1d(left_set, right_set, assume_unique=True))
        return self._similarity.reached(
            intersection_size, len(left_set) + len(right_set) - intersection_size
        )

    def _set_of(self, row: int) -> np.ndarray:
        if row not in self._sets:
            words = self._texts[row].as_buffer().to_pybytes().lower().split()
            shingles = zip(
                *(
                    words[shift:]
                    for shift in range(min(self._similarity.shingle_words, len(words)))
                )
            )
            self._sets[row] = np.fromiter(
                set(map(self._numbers.__getitem__, shingles)), np.int32
            )
        return self._sets[row]


class _UnionFind:
    """Disjoint sets of the groups in one batch."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        while node in self._parents:
            parent = self._parents[node]
            self._parents[node] = self._parents.get(parent, parent)
            node = parent
        return node

    def join(self, left_root: int, right_root: int) -> None:
        self._parents[max(left_root, right_root)] = min(left_root, right_root)
