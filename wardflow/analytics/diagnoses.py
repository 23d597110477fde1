"""Diagnosis rankings, weekly surge detection and co-occurrence analysis.

Window functions run over counts pre-aggregated by code or week, so partition sizes depend on the
number of codes and weeks rather than the number of admissions.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.admissions import (
    SECONDARY_DIAGNOSIS_COLUMNS,
    STATE_BY_PREFIX,
    States,
    diagnosis_codes,
    diagnosis_group,
    resolve_state,
)
from wardflow.functions.cleaning import trim_to_null
from wardflow.functions.dates import parse_raw_date
from wardflow.functions.events import additive_aggregates
from wardflow.operators.lineage import checkpointed
from wardflow.operators.lookup import Lookup
from wardflow.operators.monthly import with_admission_month
from wardflow.operators.projection import select_once


def top_diagnoses(events: DataFrame, places: int = 10) -> DataFrame:
    """Return the top `places` primary diagnoses per state and year, with their share of its admissions."""
    group_keys = ["uf", "ano", "cid_principal"]
    counts = (
        with_admission_month(events)
        .groupBy(*group_keys)
        .agg(*additive_aggregates())
        .dropna(subset=group_keys)
    )
    state_year_window = Window.partitionBy("uf", "ano")
    admissions = F.col("total_internacoes")
    return counts.select(
        "uf",
        "ano",
        F.row_number()
        .over(state_year_window.orderBy(admissions.desc(), "cid_principal"))
        .alias("place"),
        "cid_principal",
        admissions,
        "total_obitos",
        "total_valor",
        (admissions / F.sum(admissions).over(state_year_window)).alias(
            "admission_share"
        ),
    ).filter(F.col("place") <= places)


def weekly_surges(
    raw: DataFrame,
    states: States = STATE_BY_PREFIX,
    lookback_weeks: int = 8,
    factor: int = 3,
    min_admissions: int = 5,
) -> DataFrame:
    """Compare weekly admissions per state and diagnosis group with a rolling baseline.

    The baseline is the mean of the previous `lookback_weeks` calendar weeks. A week is flagged as a
    surge when its admission count is at least `min_admissions` and exceeds `factor` times the baseline.
    """
    admission_date = parse_raw_date("dt_inter")
    week_start = F.date_sub(admission_date, F.weekday(admission_date))
    keyed = select_once(
        raw,
        uf=resolve_state(states),
        cid_group=diagnosis_group(),
        week_start=week_start,
    ).dropna()
    counts = keyed.groupBy(*keyed.columns).agg(F.count("*").alias("admissions"))
    window = (
        Window.partitionBy("uf", "cid_group")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    admissions = F.col("admissions")
    lookback_total = F.zeroifnull(F.sum("admissions").over(window))
    is_surge = (admissions >= min_admissions) & (
        admissions * lookback_weeks > lookback_total * factor
    )
    return counts.withColumns(
        {"baseline": lookback_total / lookback_weeks, "surge": is_surge}
    )


def comorbidity_pairs(raw: DataFrame, min_admissions: int = 3) -> DataFrame:
    """Return co-occurring primary and secondary diagnosis pairs with their confidence and lift."""
    primary_code = F.col("cid_principal")
    secondary_codes = F.array_remove(
        diagnosis_codes(*SECONDARY_DIAGNOSIS_COLUMNS), primary_code
    )
    # Append a null secondary code to each row so the same aggregation also yields totals per primary code.
    counts = checkpointed(
        select_once(
            raw, *SECONDARY_DIAGNOSIS_COLUMNS, cid_principal=trim_to_null("diag_princ")
        )
        .filter(primary_code.isNotNull())
        .select(
            primary_code,
            F.explode(
                F.array_append(secondary_codes, F.lit(None).cast("string"))
            ).alias("cid_secundario"),
        )
        .groupBy("cid_principal", "cid_secundario")
        .agg(F.count("*").alias("admissions"))
    )
    admission_count = F.sum(
        F.when(F.col("cid_secundario").isNull(), F.col("admissions"))
    )
    confidence = F.col("admissions") / admission_count.over(
        Window.partitionBy(primary_code)
    )
    prevalence = (
        F.sum("admissions").over(Window.partitionBy("cid_secundario"))
        / counts.agg(admission_count).scalar()
    )
    return (
        counts.withColumn("confidence", confidence)
        .dropna(subset="cid_secundario")
        .withColumn("lift", F.col("confidence") / prevalence)
        .filter(F.col("admissions") >= min_admissions)
    )


def frequent_itemsets(
    raw: DataFrame, support_divisor: int = 1000, min_admissions: int = 3
) -> DataFrame:
    """Return all frequent itemsets of two or more diagnoses.

    An itemset is frequent if it occurs in at least `min_admissions` rows and its support is at least
    `1 / support_divisor`.

    Itemsets are extended one code at a time in sorted order, each tracking its remaining candidate codes.
    At each level, identical candidates are aggregated and infrequent itemsets are pruned.
    """
    total_rows = raw.count()
    min_support_count = max(min_admissions, math.ceil(total_rows / support_divisor))
    codes = F.sort_array(diagnosis_codes("diag_princ", *SECONDARY_DIAGNOSIS_COLUMNS))
    empty_itemsets = select_once(
        raw, members=F.array().cast("array<string>"), rest=codes, rows=F.lit(1)
    )
    prefixes = _extend_itemsets(empty_itemsets.filter(F.size("rest") > 1))
    all_frequent = None
    while True:
        candidates = checkpointed(
            _extend_itemsets(prefixes)
            .groupBy("members", "rest")
            .agg(F.sum("rows").alias("rows"))
        )
        support_counts = candidates.groupBy("members").agg(
            F.sum("rows").alias("admissions")
        )
        frequent_lookup = Lookup(
            support_counts.filter(F.col("admissions") >= min_support_count), "members"
        )
        all_frequent = (
            frequent_lookup.rows
            if all_frequent is None
            else all_frequent.union(frequent_lookup.rows)
        )
        if frequent_lookup.is_empty:
            break
        prefixes = frequent_lookup.join(candidates, "left_semi")
    return all_frequent.select(
        F.array_join("members", ",").alias("codes"),
        F.size("members").alias("set_size"),
        "admissions",
        (F.col("admissions") / total_rows).alias("support"),
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one code, producing a row per remaining candidate code.

    The fan-out is bounded because an admission has at most eleven codes.
    """
    return itemsets.select("*", F.posexplode("rest").alias("index", "code")).select(
        F.array_append("members", F.col("code")).alias("members"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        "rows",
    )
