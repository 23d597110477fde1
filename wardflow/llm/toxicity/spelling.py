"""Spelling normalization for lexicon lookups."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.tasks import from_flat_buffers, to_flat_buffers, sizes_to_offsets

# Words are also indexed by their prefixes of these lengths, to match inflected and compound forms.
_STEM_LENGTHS = (4, 6)

_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
# Leetspeak substitutions and filler characters inserted between letters, both used to evade word filters.
_LOOKALIKES = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_IS_FILLER = np.isin(np.arange(256), list(b".*_"))


class NormalizedWords(NamedTuple):
    """The normalized spelling, surrounding punctuation count and obfuscation flag of each word."""

    plain: pa.Array
    punctuation: np.ndarray
    obfuscated: np.ndarray


def normalize_words(words: pa.Array) -> NormalizedWords:
    """Lowercase words, strip punctuation and fillers, and undo leetspeak and elongation: '1.D.1.O.T!!' -> 'idiot'."""
    lowered = pc.utf8_lower(words)
    trimmed = pc.utf8_ltrim(
        pc.utf8_rtrim(lowered, _PUNCTUATION),
        _PUNCTUATION.replace("$", "").replace("@", ""),
    )
    data, offsets = to_flat_buffers(trimmed)
    letters = _LOOKALIKES.take(data)
    is_repeat = np.append(letters == np.roll(letters, 1), False)
    is_repeat[offsets] = False
    is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    keep_mask = ~(is_elongated[:-1] | _IS_FILLER.take(data))

    def count_per_word(mask: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(mask)[offsets])

    plain = from_flat_buffers(
        letters[keep_mask], sizes_to_offsets(count_per_word(keep_mask))
    ).view(pa.string())
    has_letter = count_per_word((data >= ord("a")) & (data <= ord("z"))) > 0
    obfuscated = has_letter & (count_per_word(~keep_mask | (letters != data)) > 0)
    return NormalizedWords(
        plain,
        pc.subtract(pc.utf8_length(lowered), pc.utf8_length(trimmed)).to_numpy(),
        obfuscated,
    )


def extract_terms(normalized_words: pa.Array) -> list[pa.Array]:
    """Return the normalized words, followed by their stems of each length suffixed with '*'."""
    stems = (
        pc.utf8_slice_codeunits(normalized_words, 0, length) for length in _STEM_LENGTHS
    )
    return [
        normalized_words,
        *(pc.binary_join_element_wise(stem, "*", "") for stem in stems),
    ]
