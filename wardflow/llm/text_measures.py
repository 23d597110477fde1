"""Document-level text metrics, as column expressions that run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.llm.corpus import let

_WINDOW_WORDS = 3


def build_text_metrics(text: Column) -> dict[str, Column]:
    """Return metric expressions keyed by name. They are independent, so a query computes only those it uses."""
    metrics = {
        "n_words": F.regexp_count(text, F.lit(r"\S+")),
        "word_chars": F.length(F.regexp_replace(text, r"\s+", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_lines": F.size(_non_blank_lines(text)),
        "n_dup_lines": let(
            _non_blank_lines(text),
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": let(
            F.regexp_extract_all(text, F.lit(r"\S+"), 0),
            _count_words_in_repeated_ngrams,
        ),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text.

    Sorting makes equal n-grams adjacent. Integers sort much faster than strings, so n-grams are first sorted
    by hash, with their position packed into the low bits. Only those with equal hashes are re-sorted by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            F.get(words, start + offset if offset else start)
            for offset in range(_WINDOW_WORDS)
        ]

    def encode_sort_key(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def decode_sort_key(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    candidates = _keep_duplicates_by_key(
        F.transform(starts, encode_sort_key), lambda key: F.shiftright(key, 32)
    )
    repeated = _keep_duplicates_by_key(
        F.transform(candidates, decode_sort_key), lambda ngram: ngram["words"]
    )
    spans = F.transform(
        repeated,
        lambda ngram: F.sequence(ngram["start"], ngram["start"] + (_WINDOW_WORDS - 1)),
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, F.size(F.array_distinct(F.flatten(spans)))
    ).otherwise(0)


def _keep_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be a prefix of the items' sort order."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: (key(item) == key(F.get(ordered, i - 1)))
            | (key(item) == key(F.get(ordered, i + 1))),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)
