r"""Vectorized pre-tokenization that finds the piece boundaries in a batch of texts.

The pieces are equivalent to successive matches of this regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A lookup table maps each code point to a character class, and each class defines a transition function of a
small finite-state machine. Function composition is associative, so a prefix scan computes the state at every
position without a sequential pass over the text (Hillis and Steele, "Data parallel algorithms", 1986).
"""

import sys
from collections.abc import Iterator
from enum import IntEnum
from functools import cache

import numpy as np
import tiktoken

# LAST_BLANK (U+0020) and LAST_SPACE (other whitespace) are followed by a non-whitespace character.
# APOSTROPHE_1 and APOSTROPHE_2 precede an English contraction suffix of one or two letters.
Symbol = IntEnum(
    "Symbol",
    "LETTER NUMBER OTHER SPACE LAST_BLANK LAST_SPACE APOSTROPHE_1 APOSTROPHE_2",
    start=0,
)
State = IntEnum(
    "State",
    "LETTERS NUMBERS OTHERS SPACES AFTER_BLANK BETWEEN ENDING_1 ENDING_2",
    start=0,
)

_CONTRACTION_SUFFIXES = {
    Symbol.APOSTROPHE_1: ("s", "t", "m", "d"),
    Symbol.APOSTROPHE_2: ("re", "ve", "ll"),
}


def _transition(state: State, symbol: Symbol) -> tuple[State, bool]:
    """Return the next state and whether the symbol starts a piece. Starting a piece with symbol n enters state n."""
    if symbol == Symbol.LETTER and state in (State.ENDING_1, State.ENDING_2):
        return State.BETWEEN if state == State.ENDING_1 else State.ENDING_1, False
    if symbol in _CONTRACTION_SUFFIXES and state in (State.OTHERS, State.AFTER_BLANK):
        return State.OTHERS, False
    continues_piece = state == State.AFTER_BLANK or (
        state == State(symbol) and symbol <= Symbol.SPACE
    )
    return State(symbol), not continues_piece


def _build_scan_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's transition function ID and a composition table, where [f, g] applies f and then g.

    The constant function that maps every state to state n has ID n.
    """
    function_ids = {(state,) * len(State): int(state) for state in State}

    def get_or_assign_id(function: tuple[State, ...]) -> int:
        return function_ids.setdefault(function, len(function_ids))

    symbol_function_ids = [
        get_or_assign_id(tuple(_transition(state, symbol)[0] for state in State))
        for symbol in Symbol
    ]
    composed: list[list[int]] = []
    while len(composed) < len(function_ids):
        functions = list(function_ids)
        composed = [
            [
                get_or_assign_id(tuple(second[state] for state in first))
                for second in functions
            ]
            for first in functions
        ]
    index_type = np.min_scalar_type(len(function_ids) ** 2 - 1)
    return np.array(symbol_function_ids, index_type), np.array(composed, index_type)


_FUNCTIONS, _COMPOSED = _build_scan_tables()
_STARTS_PIECE = np.array(
    [[_transition(state, symbol)[1] for symbol in Symbol] for state in State]
)


def piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each piece in the concatenated UTF-8 texts, followed by `len(data)`."""
    if not len(data):
        return np.zeros(1, np.int64)
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    text_bounds = np.unique(np.searchsorted(char_offsets, text_offsets))
    symbols = _classify_code_points(code_points, text_bounds)
    states = _scan_states(symbols, text_bounds[:-1])
    is_piece_start = _STARTS_PIECE.take(np.roll(states, 1) * len(Symbol) + symbols)
    is_piece_start[text_bounds[:-1]] = True
    return np.append(char_offsets.take(np.flatnonzero(is_piece_start)), len(data))


def windowed_piece_offsets(
    data: np.ndarray, text_offsets: np.ndarray, window_bytes: int
) -> Iterator[np.ndarray]:
    """Yield `piece_offsets` in contiguous chunks to bound memory usage on long texts.

    Truncating a text can only affect its last two pieces, e.g. "'re" becomes "'" and "r", so the next window
    reprocesses them. If a window contains no other pieces, its size is doubled.
    """
    start, width = 0, window_bytes
    while start < len(data):
        stop = min(start + width, len(data))
        while stop < len(data) and data[stop] & 0xC0 == 0x80:
            stop += 1
        offsets = start + piece_offsets(
            data[start:stop], text_offsets.clip(start, stop) - start
        )
        stable_offsets = offsets if stop == len(data) else offsets[:-2]
        if len(stable_offsets) > 1:
            yield stable_offsets
            start = int(stable_offsets[-1])
            width = window_bytes
        else:
            width *= 2


def _classify_code_points(
    code_points: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Map each code point to a `Symbol`, using lookahead within the same text."""
    symbols = _build_char_class_table().take(code_points)
    is_space = symbols == Symbol.SPACE.value
    is_last_space = is_space & ~np.roll(is_space, -1)
    is_last_space[text_bounds[1:] - 1] = False
    last_spaces = np.flatnonzero(is_last_space)
    symbols[last_spaces] = np.where(
        code_points[last_spaces] == ord(" "),
        Symbol.LAST_BLANK.value,
        Symbol.LAST_SPACE.value,
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    text_ends = text_bounds[np.searchsorted(text_bounds, apostrophes, "right")]
    for symbol, suffixes in _CONTRACTION_SUFFIXES.items():
        for suffix in suffixes:
            matches = apostrophes[apostrophes + len(suffix) < text_ends]
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            symbols[matches] = symbol
    return symbols


def _scan_states(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Compute the state after each symbol with a prefix scan, stopping once every composed function is constant."""
    function_ids = _FUNCTIONS.take(symbols)
    function_ids[text_starts] = _COMPOSED[State.BETWEEN, function_ids[text_starts]]
    stride = 1
    while function_ids.max() >= len(State):
        function_ids[stride:] = _COMPOSED.take(
            function_ids[:-stride] * len(_COMPOSED) + function_ids[stride:]
        )
        stride *= 2
    return function_ids


@cache
def _build_char_class_table() -> np.ndarray:
    """Build the lookup table from code point to character class.

    Python and the tokenizer libraries use different Unicode versions and would split a few thousand rare
    letters differently. To stay consistent, the table is built once from tiktoken's character classes.
    """
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_characters = str(
        code_points[(code_points < 0xD800) | (code_points > 0xDFFF)], "utf-32-le"
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    classes = np.full(len(code_points), Symbol.OTHER, np.uint8)
    for symbol, pattern in {
        Symbol.LETTER: r"\p{L}",
        Symbol.NUMBER: r"\p{N}",
        Symbol.SPACE: r"\s",
    }.items():
        encoding = tiktoken.Encoding(
            symbol.name, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(encoding.encode_ordinary(all_characters)).decode()
        classes[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = symbol
    return classes
