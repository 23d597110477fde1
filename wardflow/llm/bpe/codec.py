"""BPE encoding and decoding for Arrow batches of text."""

from functools import lru_cache

import numpy as np
import pyarrow as pa

from wardflow.llm.bpe.merging import TOKEN_ID_DTYPE, PairMerger
from wardflow.llm.bpe.pretokenize import windowed_piece_offsets
from wardflow.llm.bpe.vocabulary import Vocabulary
from wardflow.llm.tasks import (
    SLICE_BYTES,
    from_flat_buffers,
    to_flat_buffers,
    sizes_to_offsets,
)

_CACHED_PIECES = 60_000


class Codec:
    """Converts between text and token IDs, packed into binary values as little-endian 32-bit integers.

    Pieces are deduplicated within a batch before merging, and the most frequent ones are cached
    across batches. Special tokens in the input are encoded as ordinary text.
    """

    def __init__(self, vocabulary: Vocabulary):
        rules = vocabulary.rules()
        self.size = len(rules.tokens)
        self._merger = PairMerger(rules)
        self._tokens = pa.array(rules.tokens, pa.binary())
        self._token_bytes = np.diff(to_flat_buffers(self._tokens)[1])
        # Pieces that map directly to a token are pinned at the front of the cache and never evicted.
        pinned_ids = np.flatnonzero(self._token_bytes * rules.whole_pieces)
        self._fixed = len(pinned_ids)
        self._cached_pieces = self._tokens.take(pinned_ids)
        self._cached_ids = from_flat_buffers(
            pinned_ids.astype(TOKEN_ID_DTYPE), np.arange(len(pinned_ids) + 1)
        )
        self._uses = np.zeros(len(pinned_ids))

    def encode(self, texts: pa.Array, window_bytes: int = 2 * SLICE_BYTES) -> pa.Array:
        """Encode each text as token IDs. `window_bytes` bounds working memory without affecting the result."""
        data, text_offsets = to_flat_buffers(texts)
        chunks = [np.empty(0, np.uint8)]
        output_offsets = np.zeros_like(text_offsets)
        for offsets in windowed_piece_offsets(data, text_offsets, window_bytes):
            id_bytes, id_offsets = to_flat_buffers(
                self._ids_of(from_flat_buffers(data, offsets))
            )
            chunks.append(id_bytes)
            output_offsets += id_offsets[np.searchsorted(offsets[:-1], text_offsets)]
        return from_flat_buffers(np.concatenate(chunks), output_offsets)

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode token IDs to bytes. The result is valid UTF-8 unless the sequence ends mid-character."""
        ids, text_offsets = unpack_token_ids(encoded)
        data, token_offsets = to_flat_buffers(self._tokens.take(ids))
        return from_flat_buffers(data, token_offsets[text_offsets])

    def offsets(self, encoded: pa.Array) -> pa.Array:
        """Return each token's starting byte offset within its text, packed in the same format as the IDs."""
        ids, text_offsets = unpack_token_ids(encoded)
        starts = sizes_to_offsets(self._token_bytes.take(ids))
        return from_flat_buffers(
            (
                starts[:-1]
                - np.repeat(starts[text_offsets[:-1]], np.diff(text_offsets))
            ).astype(TOKEN_ID_DTYPE),
            text_offsets,
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's IDs. Dictionary-encoding the cache and input together finds hits, misses and duplicates."""
        num_cached = len(self._cached_pieces)
        dict_encoded = pa.concat_arrays(
            [self._cached_pieces, pieces]
        ).dictionary_encode()
        unique_pieces = dict_encoded.dictionary
        indices = dict_encoded.indices[num_cached:]
        ids = pa.concat_arrays(
            [self._cached_ids, self._merger.merge(unique_pieces[num_cached:])]
        )

        usage_counts = np.bincount(indices, minlength=len(unique_pieces)).astype(float)
        # Decay earlier counts so the cache adapts when the input language changes.
        usage_counts[:num_cached] += 0.9 * self._uses
        keep_mask = np.ones(len(unique_pieces), bool)
        if (num_to_evict := len(unique_pieces) - self._fixed - _CACHED_PIECES) > 0:
            keep_mask[
                self._fixed
                + np.argpartition(usage_counts[self._fixed :], num_to_evict)[
                    :num_to_evict
                ]
            ] = False
        self._cached_pieces, self._cached_ids, self._uses = (
            unique_pieces.filter(keep_mask),
            ids.filter(keep_mask),
            usage_counts[keep_mask],
        )
        return ids.take(indices)


@lru_cache(maxsize=2)
def codec_for(vocabulary: Vocabulary) -> Codec:
    """Return this Python worker's codec, reusing its lookup tables and cache across tasks."""
    return Codec(vocabulary)


def unpack_token_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token IDs and the n + 1 offsets that delimit the n texts."""
    data, offsets = to_flat_buffers(encoded)
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
