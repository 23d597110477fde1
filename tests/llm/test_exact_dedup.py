import hashlib
import re

import pytest

from tests.compare import assert_rows_equal, physical_plan
from tests.llm.corpora import (
    LARGE_SCALE_CONF,
    make_documents,
    collect_doc_ids,
    make_edge_case_documents,
    generate_text,
)
from wardflow.llm.bloom import BloomFilter
from wardflow.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from wardflow.session import settings_applied

WHITESPACE_VARIANTS = [
    "a b",
    "a \t\r\n\x0b\x0cb",
    " a b",
    "a b ",
    "A b",
    "a\xa0b",
    "\na  b",
]
ROWS = list(
    enumerate(
        [
            *WHITESPACE_VARIANTS,
            *(generate_text(n if n % 3 else 0, 5) for n in range(600)),
        ]
    )
)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(50_000).union(spark.range(100))
    candidates_df, unique_df = BloomFilter(keys_df, "id", 50_100, at_least=2).split(
        keys_df
    )
    assert candidates_df.filter("id < 100").count() == 200
    assert 50_100 - unique_df.count() == candidates_df.count() < 700
    assert "Exchange hashpartitioning" not in physical_plan(unique_df)


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["small", "huge"])
def test_duplicate_groups_match_brute_force_on_skewed_data(spark, settings):
    texts = [re.sub("[ \t-\r]+", " ", text) for _, text in ROWS]
    expected = [
        (
            doc_id,
            texts.index(text),
            texts.count(text),
            doc_id == texts.index(text),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in enumerate(texts)
    ]
    with settings_applied(spark, settings):
        assert_rows_equal(exact_duplicate_groups(make_documents(spark, ROWS)), expected)
        assert_rows_equal(
            drop_exact_duplicates(make_documents(spark, ROWS)),
            (ROWS[row[0]] for row in expected if row[3]),
        )


def test_saturated_bloom_filter_does_not_drop_unique_rows(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "string(id % 59000) AS text")
    with settings_applied(spark, LARGE_SCALE_CONF):
        assert collect_doc_ids(drop_exact_duplicates(docs)) == list(range(59_000))


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert_rows_equal(
        exact_duplicate_groups(docs).drop("text_sha256"),
        [
            (1, 1, 2, True),
            (2, 1, 2, False),
            (3, 3, 1, True),
            (4, 4, 1, True),
            (5, 5, 3, True),
            (5, 5, 3, True),
            (6, 5, 3, False),
            (None, None, 1, True),
        ],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert "Python" not in physical_plan(deduped_df)
    assert (
        collect_doc_ids(deduped_df) == [1, 3, 4, 5, None]
        and deduped_df.columns == docs.columns
    )
    assert collect_doc_ids(
        drop_exact_duplicates(make_documents(spark, [(None, "a"), (9, "a")]))
    ) == [9]


def test_handles_empty_input(spark):
    assert exact_duplicate_groups(make_documents(spark, [])).count() == 0
    assert drop_exact_duplicates(make_documents(spark, [])).count() == 0
