"""Dense feature vectors for toxicity scoring, computed from the text alone."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.tasks import slice_by_text_bytes
from wardflow.llm.toxicity.lexicon import SECOND_PERSON, WORD_LISTS, Lexicon
from wardflow.llm.toxicity.spelling import normalize_words, extract_terms
from wardflow.llm.words import Words, split_words

# An offensive word within this many words of a second-person pronoun is treated as targeted.
_PROXIMITY_WORDS = 5
_STRONG_TERM_THRESHOLD = 0.75


def build_feature_vectors(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    """Assemble the output of `extract_text_features` into one feature vector per text."""
    matrices = [
        np.column_stack(list(extract_text_features(texts[chunk], lexicon).values()))
        for chunk in slice_by_text_bytes(texts)
    ]
    return pa.array(
        [row for matrix in matrices for row in matrix], pa.list_(pa.float64())
    )


def extract_text_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Return feature arrays keyed by name. Densities and rates are per word, and 0 for a text without words."""
    words = split_words(texts)
    normalized = normalize_words(words.distinct)
    strengths = _score_words(normalized.plain, lexicon)
    category_masks = {
        name: _is_in(normalized.plain, word_list)
        for name, word_list in WORD_LISTS.items()
    }
    is_offensive = np.logical_or.reduce(
        [strengths >= _STRONG_TERM_THRESHOLD, *category_masks.values()]
    )
    is_second_person = _is_in(normalized.plain, SECOND_PERSON)
    is_all_caps = pc.and_(
        pc.utf8_is_upper(words.distinct),
        pc.greater(pc.utf8_length(normalized.plain), 1),
    )

    def sum_per_text(word_weights: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, word_weights[words.numbers], len(texts))

    exclamation_counts = sum(
        pc.count_substring(texts, char).to_numpy() for char in "!?"
    )
    totals = {
        **{
            f"{name}_density": sum_per_text(mask)
            for name, mask in category_masks.items()
        },
        "lexicon_density": sum_per_text(strengths**2),
        "offensive_density": sum_per_text(is_offensive),
        "second_person_density": sum_per_text(is_second_person),
        "aimed_density": _count_near_anchors(words, is_offensive, is_second_person),
        "capitals_rate": sum_per_text(is_all_caps.to_numpy(zero_copy_only=False)),
        "punctuation_rate": sum_per_text(normalized.punctuation),
        "exclamation_rate": exclamation_counts,
        "obfuscation_rate": sum_per_text(normalized.obfuscated),
        "obfuscated_offense_rate": sum_per_text(normalized.obfuscated & is_offensive),
    }
    max_strengths = np.zeros(len(texts))
    np.maximum.at(max_strengths, words.owners, strengths[words.numbers])
    return {
        **{
            name: count / np.maximum(words.per_text, 1)
            for name, count in totals.items()
        },
        "lexicon_weight": totals["lexicon_density"],
        "offensive_words": totals["offensive_density"],
        "strongest_term": max_strengths,
        "log_words": np.log1p(words.per_text),
    }


def _score_words(normalized_words: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return the maximum lexicon strength among each word's terms."""
    lexicon_terms = pa.array(list(lexicon), pa.string())
    strengths = np.array([*lexicon.values(), 0.0])
    return np.maximum.reduce(
        [
            strengths[pc.index_in(terms, lexicon_terms).fill_null(-1).to_numpy()]
            for terms in extract_terms(normalized_words)
        ]
    )


def _is_in(normalized_words: pa.Array, word_list: Iterable[str]) -> np.ndarray:
    return pc.is_in(normalized_words, pa.array(word_list)).to_numpy(
        zero_copy_only=False
    )


def _count_near_anchors(
    words: Words, match_mask: np.ndarray, anchor_mask: np.ndarray
) -> np.ndarray:
    """For each text, count the words in `match_mask` within `_PROXIMITY_WORDS` of a word in `anchor_mask`."""
    matches = np.flatnonzero(match_mask[words.numbers])
    anchors = np.flatnonzero(anchor_mask[words.numbers])
    # Offset each text's positions so that the proximity window never crosses a text boundary.
    match_positions, anchor_positions = (
        idx + words.owners[idx] * _PROXIMITY_WORDS for idx in (matches, anchors)
    )
    window_start = np.searchsorted(anchor_positions, match_positions - _PROXIMITY_WORDS)
    window_end = np.searchsorted(
        anchor_positions, match_positions + _PROXIMITY_WORDS, "right"
    )
    return np.bincount(
        words.owners[matches], window_end > window_start, len(words.per_text)
    )
