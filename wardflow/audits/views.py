"""Reconciliation of the views against each other and against the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.events import money_sum, rejection_reason
from wardflow.operators.monthly import (
    MONTH_KEY,
    monthly_totals,
    with_admission_month,
    drop_null_month_keys,
)


def layer_disagreement(events: DataFrame) -> DataFrame:
    """Per state and month, count events that the batch layer includes but the speed layer rejects, by reason."""
    reason = F.col("reason")
    is_rejected = reason.isNotNull()
    reasons = ("missing_state", "missing_diagnosis", "invalid_amount")
    return (
        with_admission_month(events)
        .withColumn("reason", rejection_reason())
        .groupBy(*MONTH_KEY)
        .agg(
            F.count("*").alias("batch_internacoes"),
            F.count_if(~is_rejected).alias("speed_internacoes"),
            *(F.count_if(reason == name).alias(name) for name in reasons),
            F.count_if(is_rejected & F.col("obito")).alias("obitos_gap"),
            F.zeroifnull(money_sum(F.when(is_rejected, F.col("valor_aih")))).alias(
                "valor_gap"
            ),
        )
    )


def view_drift(events: DataFrame, batch_view: DataFrame) -> DataFrame:
    """Classify each key in the stored view or the archive as 'same', 'outdated', 'missing' or 'orphan'."""

    def select_counts(view: DataFrame, side: str) -> DataFrame:
        return view.select(
            *MONTH_KEY,
            F.col("total_internacoes").alias(f"{side}_internacoes"),
            F.col("total_obitos").alias(f"{side}_obitos"),
            F.lit(True).alias(side),
        )

    counts_match = (F.col("stored_internacoes") == F.col("fresh_internacoes")) & (
        F.col("stored_obitos") == F.col("fresh_obitos")
    )
    finding = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("fresh").isNull(), "orphan")
        .when(counts_match, "same")
        .otherwise("outdated")
    )
    recomputed = select_counts(drop_null_month_keys(monthly_totals(events)), "fresh")
    return (
        select_counts(batch_view, "stored")
        .join(recomputed, list(MONTH_KEY), "full")
        .select(
            *MONTH_KEY,
            finding.alias("finding"),
            *(
                "stored_internacoes",
                "fresh_internacoes",
                "stored_obitos",
                "fresh_obitos",
            ),
        )
    )
