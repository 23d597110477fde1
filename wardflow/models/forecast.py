"""Forecast one year of monthly admissions per state from previous years."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardflow.functions.admissions import STATE_BY_PREFIX, States, resolve_state
from wardflow.functions.cleaning import ColumnOrName
from wardflow.functions.dates import parse_raw_date
from wardflow.operators.projection import select_once

# Weight of each year relative to the following year.
_YEARLY_DECAY = 0.6
# Annual admission count at which a state's own pattern and the national pattern have equal weight.
_HALF_CREDIBILITY_COUNT = 10_000
# A count is an outlier if it differs from its month's median by over this fraction plus this many standard deviations.
_USUAL_DRIFT, _USUAL_DEVIATIONS = 0.5, 4


def forecast_year(
    raw: DataFrame, year: int, training_years: int = 4, states: States = STATE_BY_PREFIX
) -> DataFrame:
    """Return twelve monthly forecasts per state for `year`, alongside the `actual` and `last_year` counts.

    A forecast is the latest annual total times the median year-over-year growth factor and the month's
    seasonal share. Counts for small states are mostly noise, so each state's forecast is blended with
    its share of the national forecast using credibility weighting. Only the initial aggregation scans
    the admissions; later steps operate on twelve rows per state.
    """
    year_cols = [f"in_{past_year}" for past_year in range(year - training_years, year)]
    counts = _monthly_counts(raw, range(year - training_years, year + 1), states)
    by_state = Window.partitionBy("uf")
    by_month = Window.partitionBy("mes")
    nationwide = Window.partitionBy()
    unadjusted_cols = {
        "last_year": F.col(year_cols[-1]),
        "known": F.sum(sum(map(F.col, year_cols))).over(by_state) > 0,
    }
    history = _replace_outliers(
        counts.withColumns(unadjusted_cols).filter("known"), year_cols
    )

    def project_total(window: WindowSpec) -> Column:
        totals = [F.sum(name).over(window) for name in year_cols]
        growth = _median(
            F.try_divide(current, previous)
            for previous, current in zip(totals, totals[1:])
        )
        return totals[-1] * F.coalesce(growth, F.lit(1.0))

    weighted = sum(
        F.col(name) * _YEARLY_DECAY**age for age, name in enumerate(reversed(year_cols))
    )
    state_total = F.sum(weighted).over(by_state)
    country_total = F.sum(weighted).over(nationwide)
    state_forecast = project_total(by_state) * F.try_divide(weighted, state_total)
    pooled = project_total(nationwide) * F.try_divide(
        F.sum(weighted).over(by_month) * state_total, country_total**2
    )
    volume = F.sum(year_cols[-1]).over(by_state)
    credibility = volume / (volume + _HALF_CREDIBILITY_COUNT)
    return history.select(
        "uf",
        F.lit(year).alias("ano"),
        "mes",
        F.col(f"in_{year}").alias("actual"),
        "last_year",
        F.zeroifnull(credibility * state_forecast + (1 - credibility) * pooled).alias(
            "forecast"
        ),
    )


def _monthly_counts(raw: DataFrame, years: range, states: States) -> DataFrame:
    """Count admissions by state and month, with one column per year. Missing months are filled with 0."""
    admitted_on = parse_raw_date("dt_inter")
    parsed = select_once(
        raw,
        uf=resolve_state(states),
        year=F.year(admitted_on),
        month=F.month(admitted_on),
    ).dropna()
    calendar = (
        parsed.groupBy(*parsed.columns)
        .count()
        .withColumn("mes", F.explode(F.sequence(F.lit(1), F.lit(12))))
    )
    month_count = F.when(F.col("month") == F.col("mes"), F.col("count"))
    return calendar.groupBy("uf", "mes").agg(
        *(
            F.zeroifnull(F.sum(F.when(F.col("year") == year, month_count))).alias(
                f"in_{year}"
            )
            for year in years
        )
    )


def _replace_outliers(counts: DataFrame, year_cols: Sequence[str]) -> DataFrame:
    """Replace outlier counts, such as those from an epidemic or a bad load, with that month's median across years."""
    median = F.col("usual")
    tolerance = _USUAL_DRIFT * median + _USUAL_DEVIATIONS * F.sqrt(median + 1)
    cleaned = {
        name: F.when(F.abs(F.col(name) - median) > tolerance, median).otherwise(
            F.col(name)
        )
        for name in year_cols
    }
    return counts.withColumn("usual", _median(year_cols)).withColumns(cleaned)


def _median(values: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise median, ignoring nulls."""
    non_null = F.sort_array(F.array_compact(F.array(*values).cast("array<double>")))
    lower, upper = (
        F.get(non_null, F.floor((F.size(non_null) - offset) / 2).cast("int"))
        for offset in (1, 0)
    )
    return (lower + upper) / 2
