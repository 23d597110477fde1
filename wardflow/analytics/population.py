"""Admissions by area, time, age and sex. Window functions run on monthly aggregates, never on individual rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.admissions import STATE_BY_PREFIX, States
from wardflow.functions.cleaning import map_values
from wardflow.functions.dates import month_index, parse_raw_date
from wardflow.functions.events import (
    partial_aggregates,
    merge_partial_aggregates,
    view_aggregates,
)
from wardflow.functions.sketches import distinct_sketch
from wardflow.operators.monthly import (
    MONTH_KEY,
    TOTALS,
    monthly_totals,
    with_admission_month,
    drop_null_month_keys,
)
from wardflow.operators.normalize import event_rules


def regional_rollup(events: DataFrame, regions: Mapping[str, str]) -> DataFrame:
    """Roll up the view metrics by state, region and country, per year and across all years (null `ano`).

    Events are pre-aggregated by state and year, so only those few rows are exploded into the six grouping sets.
    """
    yearly = (
        with_admission_month(events)
        .groupBy("uf", "ano")
        .agg(*partial_aggregates())
        .withColumn("regiao", map_values(F.col("uf"), regions))
        .dropna(subset=["regiao", "ano"])
    )
    areas = F.create_map(
        F.lit("state"), "uf", F.lit("region"), "regiao", F.lit("country"), F.lit("BR")
    )
    return (
        yearly.select("*", F.explode(areas).alias("area_level", "area"))
        .withColumn("ano", F.explode(F.array("ano", F.lit(None))))
        .groupBy("area_level", "area", "ano")
        .agg(*merge_partial_aggregates())
        .withColumn("tempo_medio_permanencia", F.try_divide("stay_days", "stays"))
        .select("area_level", "area", "ano", *TOTALS)
    )


def monthly_trends(events: DataFrame) -> DataFrame:
    """Compare each state's monthly admissions with earlier calendar months. Months without events count as 0."""
    month_window = Window.partitionBy("uf").orderBy(month_index("ano", "mes"))
    count = F.col("total_internacoes")

    def sum_admissions(start_offset: int, end_offset: int) -> Column:
        return F.zeroifnull(
            F.sum(count).over(month_window.rangeBetween(start_offset, end_offset))
        )

    return (
        drop_null_month_keys(monthly_totals(events))
        .select(
            *MONTH_KEY,
            count,
            sum_admissions(-1, -1).alias("previous_month"),
            sum_admissions(-12, -12).alias("previous_year"),
            sum_admissions(-11, 0).alias("trailing_year"),
        )
        .withColumn(
            "yearly_growth",
            F.try_divide(count - F.col("previous_year"), "previous_year"),
        )
    )


def age_sex_profile(raw: DataFrame, states: States = STATE_BY_PREFIX) -> DataFrame:
    """Aggregate the view metrics and ICU admissions by state, admission year, age band and sex."""
    fields = (rule.alias(name) for name, rule in event_rules(states).items())
    events = raw.select(F.year(parse_raw_date("dt_inter")).alias("ano"), *fields)
    return events.groupBy("uf", "ano", "faixa_etaria", "sexo").agg(
        *view_aggregates(), F.count_if("uti").alias("total_uti")
    )


def id_sketches(events: DataFrame) -> DataFrame:
    """Count events with a non-null id and build a mergeable HLL sketch of the ids, per state and month."""
    events_with_id = with_admission_month(events.dropna(subset="id"))
    return drop_null_month_keys(
        events_with_id.groupBy(*MONTH_KEY).agg(
            F.count("*").alias("records"), distinct_sketch("id").alias("ids")
        )
    )


def distinct_admissions(sketches: DataFrame) -> DataFrame:
    """Estimate distinct admissions per state and year, per state and overall, using only `id_sketches` output."""
    return sketches.rollup("uf", "ano").agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("distinct_ids"),
    )
