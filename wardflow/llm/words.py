"""Tokenize and dictionary-encode a batch of texts, so each distinct word is processed once per batch."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Tokens in input order. `numbers` holds each token's index in `distinct`, and `owners` the index of its text."""

    distinct: pa.Array
    numbers: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> Words:
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_word]
    word_ids = encoded.indices.to_numpy()[is_word].astype(np.intp)
    return Words(
        encoded.dictionary,
        word_ids,
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )
