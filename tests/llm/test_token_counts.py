import math

from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.llm.test_bpe import REFERENCE_ENCODERS, LISTED
from wardflow.llm.token_counts import (
    context_profile,
    length_histogram,
    length_quantiles,
    truncated_totals,
)

LENGTHS = [0, 3, 3, 3, 10, 1023, 1024, 1025, 2048, 5000]


def build_context_profile(spark, lengths):
    return context_profile(
        spark.createDataFrame(
            [(n, 1) for n in lengths], "n_tokens long, documents long"
        )
    )


def test_histogram_counts_all_edge_case_rows(spark):
    lengths = [len(REFERENCE_ENCODERS[LISTED](text)) for _, text in EDGE_CASE_ROWS]
    assert_rows_equal(
        length_histogram(make_edge_case_documents(spark), LISTED),
        {(n, lengths.count(n)) for n in lengths},
    )


def test_context_profile_matches_brute_force_truncation_at_every_limit(spark):
    def build_expected_row(limit):
        num_over_limit = sum(n > limit for n in LENGTHS)
        truncated_total = sum(min(n, limit) for n in LENGTHS)
        return (
            limit,
            LENGTHS.count(limit),
            num_over_limit,
            (10 - num_over_limit) / 10,
            truncated_total,
            10,
            sum(LENGTHS),
        )

    assert_rows_equal(
        build_context_profile(spark, LENGTHS), map(build_expected_row, range(5001))
    )


def test_truncated_totals_and_length_quantiles(spark):
    profile_df = build_context_profile(spark, LENGTHS)
    limits = [0, 4, 1024, 100_000]
    quantiles = [0, 0.1, 0.3, 0.41, 0.5, 0.99, 1]
    assert_rows_equal(
        truncated_totals(profile_df, limits),
        ((limit, sum(min(n, limit) for n in LENGTHS)) for limit in limits),
    )
    ranks = (max(math.ceil(round(10 * quantile, 9)), 1) for quantile in quantiles)
    assert_rows_equal(
        length_quantiles(profile_df, quantiles),
        zip(quantiles, (LENGTHS[rank - 1] for rank in ranks)),
    )


def test_empty_corpus_produces_empty_profile(spark):
    assert (
        context_profile(length_histogram(make_documents(spark, []), LISTED)).count()
        == 0
    )
