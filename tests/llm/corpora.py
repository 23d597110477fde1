"""Synthetic documents for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.bloom import MAX_BYTES_SETTING
from wardflow.operators.lookup import BROADCAST_LIMIT_SETTING
from wardflow.operators.skew import HOT_KEY_ROWS_SETTING

# Force small test tables through the code paths used for large ones.
LARGE_SCALE_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    HOT_KEY_ROWS_SETTING: "20",
    MAX_BYTES_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row digest group n_words score features probability kept ids host message level _page a.b".split()

_SYLLABLES = "ka lo mi ner sto van ri the qua bel do fen gu has ji".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS),
        F.lit(None).cast("string").alias("lang"),
    )


LONG_TEXT = generate_text(99, 120_000)

# Null, empty and blank texts, a very long text, a duplicate row, the same text under another id, and a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (6, generate_text(5)),
    (None, generate_text(7)),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


def collect_doc_ids(docs: DataFrame) -> list[int | None]:
    return [
        row.doc_id
        for row in docs.select("doc_id").orderBy(F.asc_nulls_last("doc_id")).collect()
    ]
