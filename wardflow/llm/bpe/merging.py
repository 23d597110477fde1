"""BPE merging of piece bytes into tokens. The lowest-ranked pair merges first, with ties going to the leftmost."""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from wardflow.llm.bpe.vocabulary import MergeRules
from wardflow.llm.tasks import (
    from_flat_buffers,
    to_flat_buffers,
    sizes_to_offsets,
    expand_ranges,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Vectorized merging is quadratic in piece length, so longer pieces use a heap instead.
_MAX_MATRIX_WIDTH = 96
_NO_TOKEN = -1


class PairMerger:
    """Applies BPE merge rules to convert pieces into token IDs."""

    def __init__(self, rules: MergeRules):
        byte_to_id = {
            token[0]: token_id
            for token_id, token in enumerate(rules.tokens)
            if len(token) == 1
        }
        self._byte_ids = np.array([byte_to_id[value] for value in range(256)], np.int32)
        self._rules = rules
        self._results = np.array(rules.results, np.int32)
        self._no_merge = len(rules.results)
        self._pairs = pd.Index(
            _pair_keys(*np.array(list(rules.ranks), np.int32).reshape(-1, 2).T)
        )
        # `get_indexer` returns -1 for unknown pairs, which selects the trailing no-merge sentinel.
        self._pair_ranks = np.array([*rules.ranks.values(), self._no_merge], np.int32)

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token IDs as a binary value of packed `TOKEN_ID_DTYPE` integers."""
        data, offsets = to_flat_buffers(pieces)
        ids = self._byte_ids.take(data)
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        long_pieces = np.flatnonzero(sizes > _MAX_MATRIX_WIDTH)
        self._merge_side_by_side(ids, starts, sizes)
        for piece in long_pieces:
            merged = self._merge_by_heap(
                ids[offsets[piece] : offsets[piece + 1]].tolist()
            )
            ids[starts[piece] : starts[piece] + len(merged)], sizes[piece] = (
                merged,
                len(merged),
            )
        return from_flat_buffers(
            ids[expand_ranges(starts, sizes)].astype(TOKEN_ID_DTYPE),
            sizes_to_offsets(sizes),
        )

    def _merge_side_by_side(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge all short pieces in place, vectorized as the rows of a matrix padded on both sides.

        Each iteration merges one pair per row; pieces that are one token shorter are then added to the matrix.
        """
        max_width = min(sizes.max(initial=0), _MAX_MATRIX_WIDTH)
        pieces = np.empty(0, np.int64)
        matrix = np.empty((0, max_width + 2), np.int32)
        ranks = np.empty((0, max_width + 1), np.int32)
        for width in range(max_width, 0, -1):
            new_pieces = np.flatnonzero(sizes == width)
            new_rows = np.full((len(new_pieces), width + 2), _NO_TOKEN, np.int32)
            new_rows[:, 1:-1] = ids.take(starts[new_pieces, None] + np.arange(width))
            pieces = np.concatenate([pieces, new_pieces])
            matrix = np.concatenate([matrix, new_rows])
            ranks = np.concatenate(
                [ranks, self._ranks(new_rows[:, :-1], new_rows[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = np.flatnonzero(min_ranks == self._no_merge)
            active = np.flatnonzero(min_ranks != self._no_merge)
            ids[starts[pieces[done], None] + np.arange(width)], sizes[pieces[done]] = (
                matrix[done, 1:-1],
                width,
            )

            pieces = pieces[active]
            merge_pos = merge_pos[active]
            rows = np.arange(len(active))
            matrix = _drop_cell_per_row(matrix.take(active, axis=0), merge_pos)
            ranks = _drop_cell_per_row(ranks.take(active, axis=0), merge_pos)
            matrix[rows, merge_pos] = merged = self._results[min_ranks[active]]
            ranks[rows, merge_pos - 1] = self._ranks(
                matrix[rows, merge_pos - 1], merged
            )
            ranks[rows, merge_pos] = self._ranks(merged, matrix[rows, merge_pos + 1])

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """Merge one piece using a doubly linked list and a min-heap, skipping stale heap entries."""
        ids = [_NO_TOKEN, *ids, _NO_TOKEN]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(left: int) -> int:
            return self._rules.ranks.get(
                (ids[left], ids[next_pos[left]]), self._no_merge
            )

        heap = sorted((get_rank(left), left) for left in range(len(ids) - 1))
        while heap[0][0] != self._no_merge:
            rank, left = heapq.heappop(heap)
            if rank == get_rank(left):
                right = next_pos[left]
                ids[left], ids[right] = self._rules.results[rank], _NO_TOKEN
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                heapq.heappush(heap, (get_rank(prev_pos[left]), prev_pos[left]))
                heapq.heappush(heap, (get_rank(left), left))
        return [token for token in ids if token != _NO_TOKEN]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.get_indexer(_pair_keys(left, right).ravel())
        ].reshape(left.shape)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # The multiplier exceeds any token ID, so keys are unique, and it spreads them across hash buckets.
    return left * np.int64(0x9E3779B1) + right


def _drop_cell_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the matrix with the cell at `columns[i]` removed from each row i."""
    num_rows, width = matrix.shape
    return np.delete(matrix.ravel(), np.arange(num_rows) * width + columns).reshape(
        num_rows, width - 1
    )
