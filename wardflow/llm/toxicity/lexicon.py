"""Static word lists and language-agnostic lexicon learning from labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.tasks import Batches, map_batches, rebatch_by_text_bytes
from wardflow.llm.toxicity.spelling import normalize_words, extract_terms
from wardflow.llm.words import split_words
from wardflow.operators.lookup import Lookup

# Common English insults, profanity and violent words. The model learns each list's importance from the labels.
WORD_LISTS = {
    "insult": """clown creep cretin disgusting dumb fool freak idiot idiotic idiots imbecile jerk loser losers moron
        morons pathetic scum scumbag stupid trash ugly useless vermin worthless""".split(),
    "profanity": "asshole bastard bitch bullshit crap damn dick fuck fucked fucker fucking piss prick shit".split(),
    "threat": "choke destroy hang hate hurt kill murder punch shoot stab strangle".split(),
}

# Second-person pronouns in English, German, French, Spanish and Portuguese.
SECOND_PERSON = """you your yours yourself you're u ur du dich dir dein deine tu toi ton vous votre tú usted
    ustedes você vocês""".split()

# Maps each term to its strength: 0 if it is equally common in non-toxic and toxic documents, near 1 if it
# is frequent and occurs only in toxic ones.
Lexicon = dict[str, float]

# Term counts are smoothed with a pseudocount at the base toxicity rate, and term frequency is capped per document,
# so neither sampling noise nor a single long text can inflate a term's strength.
_PRIOR_PSEUDOCOUNT = 6
_MAX_TERM_FREQUENCY = 4
_MIN_TERM_STRENGTH = 0.3
_TERMS_PER_DOCUMENT = 4


def learn_lexicons(
    examples: DataFrame, num_folds: int, toxic_rate: float
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon learned from all examples.

    `examples` must have `doc_id`, `text`, `toxic` and `fold`. Each toxic example contributes only its top terms by
    strength. This excludes words that merely co-occur with toxic ones and bounds lexicon size by the example count.
    """

    def compute_strength(holdout_fold: int) -> Column:
        term_freq = F.when(F.col("fold") != holdout_fold, F.col("uses")).otherwise(0)
        excess_toxic_count = F.sum(term_freq * F.col("toxic")) - toxic_rate * F.sum(
            term_freq
        )
        return excess_toxic_count / (
            (1 - toxic_rate) * (F.sum(term_freq) + _PRIOR_PSEUDOCOUNT)
        )

    scored_terms = (
        _build_postings(examples)
        .groupBy("term")
        .agg(F.array(*map(compute_strength, range(num_folds + 1))).alias("strengths"))
    )
    candidates = Lookup(
        scored_terms.filter(F.array_max("strengths") >= _MIN_TERM_STRENGTH), "term"
    )
    rank_window = Window.partitionBy("doc_id", "left_out").orderBy(
        F.desc("strength"), "term"
    )
    top_terms = (
        candidates.join(_build_postings(examples.filter("toxic = 1")))
        .select(
            "doc_id",
            "fold",
            "term",
            F.posexplode("strengths").alias("left_out", "strength"),
        )
        .filter(
            (F.col("fold") != F.col("left_out"))
            & (F.col("strength") >= _MIN_TERM_STRENGTH)
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= _TERMS_PER_DOCUMENT)
    )
    lexicons: list[Lexicon] = [{} for _ in range(num_folds + 1)]
    for row in top_terms.select("left_out", "term", "strength").distinct().collect():
        lexicons[row.left_out][row.term] = row.strength
    return lexicons


def _build_postings(examples: DataFrame) -> DataFrame:
    """Return one row per example and distinct `term`, with the capped term frequency in `uses`."""
    return map_batches(
        examples,
        _extract_distinct_terms,
        "doc_id long, toxic int, fold int, term string, uses long",
    )


def _extract_distinct_terms(batches: Batches) -> Batches:
    for batch in rebatch_by_text_bytes(batches):
        words = split_words(batch["text"])
        metadata = batch.select(["doc_id", "toxic", "fold"])
        for terms in extract_terms(normalize_words(words.distinct).plain):
            encoded_terms = terms.dictionary_encode()
            term_doc_keys = (
                encoded_terms.indices.to_numpy()[words.numbers] * np.int64(len(batch))
                + words.owners
            )
            term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
            term_ids, doc_indices = np.divmod(term_doc_keys, len(batch))
            postings = metadata.take(doc_indices).append_column(
                "term", encoded_terms.dictionary.take(term_ids)
            )
            yield postings.append_column(
                "uses", pa.array(np.minimum(term_freqs, _MAX_TERM_FREQUENCY))
            )
