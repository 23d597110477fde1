"""Validation rules and aggregates for admission events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.cleaning import ColumnOrName, as_column
from wardflow.functions.dates import parse_utc_timestamp

VALIDATED_FIELDS = ("uf", "cid_principal", "valor_aih")

_LARGEST_EXACT_AMOUNT = 1e13


def rejection_reason() -> Column:
    """Return the first validation rule an event fails, or null. Empty strings and zero amounts are valid."""
    return (
        F.when(F.col("uf").isNull(), "missing_state")
        .when(F.col("cid_principal").isNull(), "missing_diagnosis")
        .when(F.col("valor_aih").isNull() | (F.col("valor_aih") < 0), "invalid_amount")
    )


def emission_time() -> Column:
    """Return the emission timestamp reported by the producer."""
    return parse_utc_timestamp("emitido_em")


def money_sum(amount: ColumnOrName) -> Column:
    """Sum monetary amounts independently of row order, using doubles for speed.

    Whole cents are summed exactly. Any remainder is summed separately so it is not lost
    to rounding. Nulls are ignored, and the result is null if there are no non-null values.
    """
    amount = as_column(amount).cast("double")
    cents = F.when(
        F.abs(amount) < _LARGEST_EXACT_AMOUNT, F.rint(amount * 100)
    ).otherwise(0.0)
    return F.sum(cents) / 100 + F.sum(amount - cents / 100)


def additive_aggregates() -> list[Column]:
    """Return aggregates for admissions, deaths and cost. Null outcomes are not counted as deaths."""
    return [
        F.count("*").alias("total_internacoes"),
        F.count_if("obito").alias("total_obitos"),
        money_sum("valor_aih").alias("total_valor"),
    ]


def view_aggregates() -> list[Column]:
    """Return the monthly view aggregates: admissions, deaths, cost and average length of stay."""
    return [
        *additive_aggregates(),
        F.avg("dias_permanencia").alias("tempo_medio_permanencia"),
    ]


def partial_aggregates() -> list[Column]:
    """Return `view_aggregates` in mergeable form, with the average split into sum `stay_days` and count `stays`."""
    stay_col = "dias_permanencia"
    return [
        *additive_aggregates(),
        F.sum(stay_col).alias("stay_days"),
        F.count(stay_col).alias("stays"),
    ]


def merge_partial_aggregates() -> list[Column]:
    """Sum the output of `partial_aggregates`, preserving the column names."""
    counters = ("total_internacoes", "total_obitos", "stay_days", "stays")
    return [
        money_sum("total_valor").alias("total_valor"),
        *(F.sum(name).alias(name) for name in counters),
    ]
