"""Billing delay and nowcasting. Billing lags admission by months, so recent months are undercounted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.admissions import STATE_BY_PREFIX, States, resolve_state
from wardflow.functions.dates import month_index, parse_raw_date
from wardflow.operators.lineage import checkpointed
from wardflow.operators.projection import select_once


def billing_delay(raw_df: DataFrame) -> DataFrame:
    """Return the admission count and cumulative share billed per admission month and delay in months."""
    month_window = Window.partitionBy("ano", "mes")
    cumulative = F.sum("admissions").over(month_window.orderBy("delay_months"))
    return _count_by_delay(raw_df).withColumn(
        "cumulative_share", cumulative / F.sum("admissions").over(month_window)
    )


def nowcast(
    raw_df: DataFrame,
    year: int,
    month: int,
    settled_after: int = 12,
    states: States = STATE_BY_PREFIX,
) -> DataFrame:
    """Estimate final admission counts per state for recent months, as of the given billing month.

    The estimate is `reported` divided by `completeness`, the share billed at the same age for settled
    months across all states. `eventual` includes later bills, so it can be used to backtest the
    estimate once they arrive. Bills delayed by more than `settled_after` months are excluded.
    """
    age_months = month_index(F.lit(year), F.lit(month)) - month_index("ano", "mes")
    delay = F.col("delay_months")
    admissions = F.col("admissions")

    def sum_billed_within(months: Column | int) -> Column:
        return F.sum(F.when(delay <= months, admissions).otherwise(0))

    counts_df = checkpointed(
        _count_by_delay(raw_df, uf=resolve_state(states)).filter(
            delay.between(0, settled_after)
        )
    )
    cumulative_shares = (
        sum_billed_within(months) / F.sum(admissions) for months in range(settled_after)
    )
    completeness_by_age = (
        counts_df.filter(age_months >= settled_after)
        .agg(F.array(*cumulative_shares))
        .scalar()
    )
    recent_df = (
        counts_df.filter(age_months.between(0, settled_after - 1))
        .groupBy("uf", "ano", "mes")
        .agg(
            sum_billed_within(age_months).alias("reported"),
            F.sum(admissions).alias("eventual"),
        )
        .withColumn("completeness", F.get(completeness_by_age, age_months))
    )
    estimated = F.try_divide("reported", "completeness").alias("estimated")
    return recent_df.select(
        "uf", "ano", "mes", "reported", "completeness", estimated, "eventual"
    )


def _count_by_delay(raw_df: DataFrame, **extra_keys: Column) -> DataFrame:
    """Count admissions by admission month, billing delay and `extra_keys`, dropping rows with null keys."""
    valid_df = raw_df.filter(
        F.col("ano_cmpt").between(1, 9999) & F.col("mes_cmpt").between(1, 12)
    )
    # Pre-aggregate on the raw date strings so dates are parsed once per group instead of once per row.
    raw_counts_df = (
        valid_df.withColumns(extra_keys)
        .groupBy(*extra_keys, "ano_cmpt", "mes_cmpt", "dt_inter")
        .count()
    )
    admission_date = parse_raw_date("dt_inter")
    delay = month_index("ano_cmpt", "mes_cmpt") - month_index("ano", "mes")
    return (
        select_once(
            raw_counts_df, "*", ano=F.year(admission_date), mes=F.month(admission_date)
        )
        .dropna(subset=[*extra_keys, "ano"])
        .groupBy(*extra_keys, "ano", "mes", delay.alias("delay_months"))
        .agg(F.sum("count").alias("admissions"))
    )
