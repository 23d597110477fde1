"""Count the tokens in a corpus and the tokens retained at each context length.

All results are exact and derived from a histogram of encoded lengths. Document counts are pre-aggregated by
length before the shuffle, so the work after encoding does not grow with corpus size.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.dates import floor_div
from wardflow.llm.bpe.vocabulary import Vocabulary
from wardflow.llm.encoding import encoded_lengths
from wardflow.operators.lineage import store_with_metric

_LIMITS_PER_BLOCK = 1024


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count `documents` for each distinct `n_tokens`.

    Every row is counted, including duplicates and rows without an id. Null or empty text has length 0, and
    long text is not truncated. Extra columns are ignored, and empty input returns no rows.
    """
    return (
        encoded_lengths(docs, vocabulary)
        .groupBy("n_tokens")
        .agg(F.count("*").alias("documents"))
    )


def context_profile(histogram: DataFrame) -> DataFrame:
    """Return one row per `context_limit` from 0 to the maximum document length, or no rows for an empty corpus.

    `documents` counts documents of exactly that length, `longer_documents` counts those that exceed it, and
    `quantile` is the fraction that fit. `truncated_tokens` is the number of tokens left after truncating to the
    limit. `total_documents` and `total_tokens` are constant across rows. Unioned histograms are summed.
    """
    tokens = F.col("n_tokens") * F.col("documents")
    histogram, totals = store_with_metric(
        histogram, F.array(F.sum("documents"), F.sum(tokens), F.max("n_tokens") + 1)
    )
    total_documents, total_tokens, num_limits = (total or 0 for total in totals)
    empty_bins = histogram.sparkSession.range(num_limits).selectExpr(
        "id AS n_tokens", "0 AS documents"
    )
    dense_histogram = (
        histogram.unionByName(empty_bins)
        .groupBy("n_tokens")
        .agg(F.sum("documents").alias("documents"))
    )
    dropped_tokens = F.col("longer_tokens") - F.col("n_tokens") * F.col(
        "longer_documents"
    )
    return _with_suffix_sums(
        dense_histogram.withColumn("tokens", tokens), "documents", "tokens"
    ).select(
        F.col("n_tokens").alias("context_limit"),
        "documents",
        "longer_documents",
        F.try_divide(
            total_documents - F.col("longer_documents"), F.lit(total_documents)
        ).alias("quantile"),
        (total_tokens - dropped_tokens).alias("truncated_tokens"),
        F.lit(total_documents).cast("long").alias("total_documents"),
        F.lit(total_tokens).cast("long").alias("total_tokens"),
    )


def truncated_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `truncated_tokens` for the given context limits, which may exceed the maximum document length."""
    exploded = profile.select(
        F.explode(F.lit(list(limits))).alias("asked"),
        "context_limit",
        "truncated_tokens",
    )
    totals = (
        exploded.filter("context_limit <= asked")
        .groupBy("asked")
        .agg(F.max("truncated_tokens"))
    )
    return totals.toDF("context_limit", "truncated_tokens")


def length_quantiles(profile: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """For each `quantile`, return the smallest observed `n_tokens` that covers at least that fraction of documents."""
    cumulative = F.col("total_documents") - F.col("longer_documents")
    total = F.col("total_documents")
    exact_quantiles = (Fraction(str(quantile)) for quantile in quantiles)
    quantile_cols = (
        F.when(cumulative * q.denominator >= total * q.numerator, float(q))
        for q in exact_quantiles
    )
    df = profile.filter("documents > 0").select(
        F.explode(F.array(*quantile_cols)).alias("quantile"), "context_limit"
    )
    return df.dropna().groupBy("quantile").agg(F.min("context_limit").alias("n_tokens"))


def _with_suffix_sums(df: DataFrame, *cols: str) -> DataFrame:
    """Add `longer_<col>`, the sum over all greater lengths: the in-block suffix sum plus the totals of later blocks."""
    blocked = df.withColumn("block", floor_div("n_tokens", _LIMITS_PER_BLOCK))
    block_window = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_window = (
        Window.partitionBy("block")
        .orderBy(F.desc("n_tokens"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_totals = blocked.groupBy("block").agg(
        *(F.sum(col).alias(col) for col in cols)
    )
    offsets = block_totals.select(
        "block",
        *(F.sum(col).over(block_window).alias(f"carried_{col}") for col in cols),
    )
    suffix_sums = {
        f"longer_{col}": F.zeroifnull(F.sum(col).over(row_window))
        + F.zeroifnull(f"carried_{col}")
        for col in cols
    }
    return blocked.join(offsets, "block").withColumns(suffix_sums)
