"""Corpus pipeline that filters, deduplicates, tokenizes and packs raw documents into training sequences.

Each stage takes the SparkSession, the output of the previous stage, and the directory of the input tables.
Filter stages preserve all input columns, regardless of their names and values. No stage truncates long texts,
and every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm.bpe.vocabulary import Vocabulary
from wardflow.llm.exact_dedup import drop_exact_duplicates
from wardflow.llm.near_dedup import drop_near_duplicates
from wardflow.llm.packing import pack_documents
from wardflow.llm.quality import drop_low_quality, plan_cascade
from wardflow.llm.queries import (
    TRAINING_VOCABULARY,
    read_corpus_table,
    train_corpus_toxicity_model,
    with_checksum,
)
from wardflow.operators.lineage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or not prose.

    Null and empty texts are dropped. Rows are evaluated independently, including duplicates and rows with a null id.
    """
    return drop_low_quality(docs, plan_cascade(docs))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`.

    Null text is treated as empty. Rows are scored independently, including duplicates and rows with a null id.
    If no document is labelled toxic, all rows are kept.
    """
    return train_corpus_toxicity_model(spark, sf_dir).drop_toxic(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id.

    Null text is treated as empty, and null ids sort last. Only one copy of identical rows is kept.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Group near-duplicates at 80% Jaccard similarity of five-word shingles and keep each group's smallest id.

    Rows with null or empty text or a null id never match and are kept. Rows sharing an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return one row per document chunk, with its token ids.

    Null or empty text yields only the end-of-text token. Every row is packed, including duplicates and rows with
    a null id. Chunks of equal length are placed in id order, and extra columns are ignored.
    """
    return with_checksum(pack_documents(docs, Vocabulary.load(TRAINING_VOCABULARY)))


STAGES = [
    ("quality_rules", quality_rules),
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each stage's output as Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
