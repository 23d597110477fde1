"""Validate the built-in queries on the sample corpus against SQL, reference tokenizers and held-out labels."""

import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, assert_tables_equal, run_sql, to_tuples
from tests.llm.test_bpe import REFERENCE_ENCODERS, LISTED, RANKED
from wardflow.definitions import sql_definition
from wardflow.llm import queries
from wardflow.llm.html_extraction import extract_main_text


@pytest.fixture
def table(medium_warehouse):
    return lambda name, *columns: to_tuples(
        pq.read_table(f"{medium_warehouse}/{name}.parquet", columns=list(columns))
    )


def token_ids_to_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.warc_round_trip,
    ],
)
def test_query_matches_sql_definition(spark, medium_warehouse, query):
    assert_tables_equal(
        query(spark, medium_warehouse).toArrow(),
        run_sql(sql_definition(query), medium_warehouse),
    )


def test_main_text_matches_article_element(spark, medium_warehouse, table):
    def extract_article_text(page):
        return " ".join(
            html.unescape(
                re.sub("<.*?>", " ", re.search("(?s)<article>(.*)</article>", page)[1])
            ).split()
        )

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in table("pages", "page_id", "html")
    ]
    assert_rows_equal(
        queries.main_text(spark, medium_warehouse).select("page_id", "text"), expected
    )

    div_only_html = F.regexp_replace(
        "html", "<(/?)(?:article|div|footer|nav)[^>]*>", "<$1div>"
    )
    div_only_df = queries.read_corpus_table(
        spark, medium_warehouse, "pages"
    ).withColumn("html", div_only_html)
    assert_rows_equal(
        extract_main_text(div_only_df).select("page_id", "text"), expected
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_labels(
    spark, large_warehouse
):
    scores = queries.toxicity_scores(spark, large_warehouse).collect()
    labels = dict(
        to_tuples(
            pq.read_table(
                f"{large_warehouse}/labels.parquet", columns=["doc_id", "toxic"]
            )
        )
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    eval_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([predicted for toxic, predicted in eval_pairs if toxic]) >= 0.9
    assert np.mean([predicted for toxic, predicted in eval_pairs if not toxic]) <= 0.01


def test_token_digests_match_tiktoken(spark, medium_warehouse, table):
    def build_expected_row(doc_id, text):
        ids = REFERENCE_ENCODERS[RANKED](text)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(token_ids_to_bytes(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    documents = table("documents", "doc_id", "text")
    assert_rows_equal(
        queries.token_round_trip(spark, medium_warehouse),
        (build_expected_row(*row) for row in documents),
    )


def test_packed_pieces_and_token_counts_match_tokenizers(
    spark, medium_warehouse, table
):
    ids_by_doc = {
        doc_id: [*REFERENCE_ENCODERS[LISTED](text), 0]
        for doc_id, text in table("documents", "doc_id", "text")
    }
    pieces = queries.packed_pieces(spark, medium_warehouse).collect()
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert all(
        p.ids_crc32
        == zlib.crc32(
            token_ids_to_bytes(ids_by_doc[p.doc_id][p.start : p.start + p.length])
        )
        for p in pieces
    )
    assert (
        total_tokens
        == sum(piece.length for piece in pieces)
        > 0.99 * 1024 * len({piece.sequence_id for piece in pieces})
    )
    assert queries.token_counts(
        spark, medium_warehouse
    ).first().total_tokens == total_tokens - len(ids_by_doc)


def test_conversations_without_quotes_preserve_turn_order(
    spark, medium_warehouse, table
):
    threads = (
        queries.chat_threads(spark, medium_warehouse)
        .orderBy("conv_id", "part")
        .collect()
    )
    actual = [
        (row.conv_id, message.turn, message.role, message.content)
        for row in threads
        for message in row.messages
    ]
    assert actual == sorted(table("conversations", "conv_id", "turn", "role", "text"))
