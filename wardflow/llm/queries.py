"""Prebuilt queries that run the operators on a directory with `documents`, `labels`, `pages` and `conversations`."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import quality, warc
from wardflow.llm.bpe.vocabulary import Vocabulary
from wardflow.llm.encoding import encode_documents
from wardflow.llm.exact_dedup import exact_duplicate_groups
from wardflow.llm.html_extraction import extract_main_text
from wardflow.llm.minhash.similarity import SimilarityConfig
from wardflow.llm.near_dedup import near_duplicate_groups
from wardflow.llm.packing import pack_documents
from wardflow.llm.reply_threads import apply_chat_template, build_reply_threads
from wardflow.llm.token_counts import context_profile, length_histogram
from wardflow.llm.toxicity.model import THRESHOLD, ToxicityModel, train_toxicity
from wardflow.session import new_scratch_path

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_VOCABULARY = "byte_bpe_50k.json"


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scores = train_corpus_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load(MULTILINGUAL_VOCABULARY)
    return encode_documents(docs, vocabulary, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails a base rule, and whether it passes all quality rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    metrics = {
        name: F.col(name)
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    }
    evaluated = quality.evaluate_quality(
        docs, quality.plan_cascade(docs), report=list(metrics)
    )
    base_failed = F.greatest(
        *(rule.rejects(metrics) for rule in quality.BASE_RULES)
    ).alias("base_failed")
    return evaluated.select(
        "doc_id", *metrics, base_failed, F.col("rejected_by").isNull().alias("kept")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each context limit, count the documents that fit and the tokens that remain after truncation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return context_profile(length_histogram(docs, Vocabulary.load(TRAINING_VOCABULARY)))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the location of each document piece."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        Vocabulary.load(TRAINING_VOCABULARY),
    )
    return with_checksum(pieces).drop("ids")


def chat_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build reply threads with quotes removed, both as message arrays and as chat-formatted text."""
    threads = build_reply_threads(read_corpus_table(spark, data_dir, "conversations"))
    return threads.withColumn("text", apply_chat_template(F.col("messages")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text, ignoring whitespace differences."""
    return exact_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first in its connected component, linking at 85% three-word shingle similarity."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, percent=85),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, storing duplicate payloads as revisit records, and read the records back."""
    archive_dir = new_scratch_path(spark, "warc")
    warc.write_archives(
        warc.build_page_chunks(
            read_corpus_table(spark, data_dir, "pages"), datetime.now(UTC)
        ),
        archive_dir,
    )
    return warc.build_record_index(warc.read_archives(spark, archive_dir)).select(
        F.col("headers")[warc.PAGE_ID_HEADER].cast("long").alias("page_id"),
        "payload_bytes",
        F.col("payload_sha256").alias("payload_digest"),
        F.col("headers")["WARC-Type"].alias("record_type"),
        F.col("original_headers")[warc.PAGE_ID_HEADER].cast("long").alias("refers_to"),
        "intact",
    )


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in `data_dir`, holding out 25% for evaluation."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids so that a data loader can verify them."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
