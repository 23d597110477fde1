import base64
import tracemalloc
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from wardflow.llm.bpe.codec import Codec, codec_for
from wardflow.llm.bpe.pretokenize import piece_offsets
from wardflow.llm.bpe.vocabulary import Vocabulary
from wardflow.llm.encoding import decode_documents, encode_documents
from wardflow.llm.queries import MULTILINGUAL_VOCABULARY, TRAINING_VOCABULARY
from wardflow.llm.tasks import to_flat_buffers

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

RANKED = Vocabulary.load(MULTILINGUAL_VOCABULARY)
LISTED = Vocabulary.load(TRAINING_VOCABULARY)

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ve",
    "ll",
    "l",
    "d",
    "S",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "1",
    "é",
    "!",
    "漢",
    "😀",
    "a" * 60,
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=20,
)
arbitrary_texts = st.lists(st.text(max_size=40), min_size=1, max_size=20)


def make_reference_encoder(vocabulary):
    if vocabulary.name.endswith(".json"):
        tokenizer = Tokenizer.from_str(vocabulary.content.decode())
        tokenizer.encode_special_tokens = True
        return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


REFERENCE_ENCODERS = {
    vocabulary: make_reference_encoder(vocabulary) for vocabulary in (RANKED, LISTED)
}


def numbers(value):
    return np.frombuffer(value, "<u4").tolist()


def assert_matches_reference_encoders(texts):
    for vocabulary, reference_encoder in REFERENCE_ENCODERS.items():
        encoded = codec_for(vocabulary).encode(pa.array(texts))
        assert list(map(numbers, encoded.to_pylist())) == list(
            map(reference_encoder, texts)
        )
        assert codec_for(vocabulary).decode(encoded).to_pylist() == [
            text.encode() for text in texts
        ]


@settings(deadline=None, max_examples=300)
@given(edge_case_texts)
def test_pretokenizer_matches_reference_regex(texts):
    data, text_offsets = to_flat_buffers(pa.array(texts))
    pretokens = [
        bytes(data[start:stop]).decode()
        for start, stop in pairwise(piece_offsets(data, text_offsets))
    ]
    assert pretokens == [
        pretoken
        for text in texts
        for pretoken in regex.findall(PRETOKENIZE_PATTERN, text)
    ]


@settings(deadline=None)
@given(edge_case_texts | arbitrary_texts)
def test_token_ids_match_reference_encoders(texts):
    assert_matches_reference_encoders(texts)


@settings(deadline=None, max_examples=150)
@given(edge_case_texts, st.integers(1, 12))
def test_encoding_is_independent_of_window_size(texts, window_bytes):
    encoded = codec_for(LISTED).encode(pa.array(texts[:4]), window_bytes)
    assert list(map(numbers, encoded.to_pylist())) == list(
        map(REFERENCE_ENCODERS[LISTED], texts[:4])
    )


def test_large_text_peak_memory_is_under_twice_output_size():
    codec = codec_for(RANKED)
    text = generate_text(1, 5000) * 300
    texts = pa.array([text])
    codec.encode(pa.array(["fills the tables"]))
    tracemalloc.start()
    encoded = codec.encode(texts, window_bytes=100_000)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        numbers(encoded[0].as_py()) == REFERENCE_ENCODERS[RANKED](text)
        and peak_bytes < 2 * encoded.nbytes
    )


def test_encodes_long_pretokens_special_tokens_and_recent_unicode_letters():
    assert_matches_reference_encoders(
        [
            "ab" * 9000,
            " " * 5000 + "x",
            "=" * 97,
            "a<|endoftext|>b",
            "aᲉb \U00013460's\x00",
        ]
    )


def test_cache_overflow_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr("wardflow.llm.bpe.codec._CACHED_PIECES", 10)
    codec = Codec(RANKED)
    for text in (generate_text(1), generate_text(2), generate_text(1)):
        assert numbers(codec.encode(pa.array([text]))[0].as_py()) == REFERENCE_ENCODERS[
            RANKED
        ](text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json").rules()


def test_edge_case_rows_round_trip_without_shuffle(spark):
    encoded_df = encode_documents(
        make_edge_case_documents(spark), RANKED, round_trip=True
    )
    assert_rows_equal(
        encoded_df.select("doc_id", "n_tokens"),
        (
            (doc_id, len(REFERENCE_ENCODERS[RANKED](text)))
            for doc_id, text in EDGE_CASE_ROWS
        ),
    )
    for decoded_df in (
        encoded_df.select("doc_id", "decoded"),
        decode_documents(encoded_df, RANKED),
    ):
        assert_rows_equal(
            decoded_df,
            ((doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS),
        )
    assert "Exchange" not in physical_plan(encoded_df)


def test_offsets_are_token_start_byte_positions(spark):
    tokens = RANKED.rules().tokens
    for row in encode_documents(
        make_documents(spark, [(1, "Grüße, 世界!"), (2, generate_text(2))]).coalesce(1),
        RANKED,
    ).collect():
        assert numbers(row.offsets) == [
            0,
            *accumulate(len(tokens[token_id]) for token_id in numbers(row.ids)[:-1]),
        ]


def test_handles_empty_input_and_null_token_ids(spark):
    assert encode_documents(make_documents(spark, []), RANKED).count() == 0
    assert_rows_equal(
        decode_documents(
            spark.createDataFrame([(1, None)], "doc_id long, ids binary"), RANKED
        ),
        [(1, b"")],
    )
