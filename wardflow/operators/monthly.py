"""Event aggregations by state and admission month."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.dates import parse_event_date
from wardflow.functions.events import emission_time, view_aggregates
from wardflow.operators.projection import select_once

MONTH_KEY = ("uf", "ano", "mes")
MONTHLY_FIELDS = ("uf", "data_internacao", "obito", "valor_aih", "dias_permanencia")
TOTALS = ("total_internacoes", "total_obitos", "total_valor", "tempo_medio_permanencia")

# Maps each event field to the view's map column that holds its value counts.
BREAKDOWNS = {
    "faixa_etaria": "internacoes_por_faixa_etaria",
    "cid_principal": "internacoes_por_cid",
}


def with_admission_month(events: DataFrame) -> DataFrame:
    """Derive `ano` and `mes` from the admission date, which is often months before the billing period."""
    admission_date = parse_event_date("data_internacao")
    return select_once(
        events.drop("ano", "mes"),
        "*",
        ano=F.year(admission_date),
        mes=F.month(admission_date),
    )


def monthly_totals(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate admissions, deaths, cost, mean length of stay and any `extra_aggs` by state and admission month.

    Duplicate and invalid events are included, and a null state or month forms its own group.
    """
    return (
        with_admission_month(events)
        .groupBy(*MONTH_KEY)
        .agg(*view_aggregates(), *extra_aggs)
    )


def drop_null_month_keys(view: DataFrame) -> DataFrame:
    """Drop rows with a null state, year or month."""
    return view.dropna(subset=list(MONTH_KEY))


def monthly_breakdowns(events: DataFrame, *fields: str) -> DataFrame:
    """Build a map of value to admission count for each field, by state and month, in a single scan."""
    unpivoted_df = with_admission_month(events).select(
        *MONTH_KEY, F.posexplode(F.array(*fields)).alias("field", "value")
    )
    map_aggs = (
        counts_map(
            F.when(F.col("field") == index, F.col("value")), F.col("count")
        ).alias(BREAKDOWNS[field])
        for index, field in enumerate(fields)
    )
    return (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy(*MONTH_KEY)
        .agg(*map_aggs)
    )


def counts_map(value: Column, count: Column) -> Column:
    """Return an aggregate expression that collects value counts into a map, skipping null values.

    The counts are pre-aggregated, so the map grows with the number of distinct codes rather than events.
    """
    return F.map_from_entries(
        F.sort_array(F.collect_list(F.when(value.isNotNull(), F.struct(value, count))))
    )


def map_to_counts(view: DataFrame, keys: Sequence[str], field: str) -> DataFrame:
    """Explode a breakdown map into one row per entry. An empty map yields a null value with a count of 0."""
    entries = view.select(
        *keys, F.explode_outer(BREAKDOWNS[field]).alias(field, "internacoes")
    )
    return entries.fillna(0, ["internacoes"])


def is_after_cutoff(cutoff: datetime) -> Column:
    """Return whether an event belongs to the speed layer. Events with no emission time belong to the batch layer."""
    return (emission_time() > F.lit(cutoff)).eqNullSafe(True)


def union_layers(
    archived_events: DataFrame, live_events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Union archived events up to the cutoff with live events after it, recording the layer in `fonte`.

    The cutoff applies to the emission time, the only timestamp shared by both copies of an event, so an
    event that is both archived and still on the topic is counted once.
    """
    batch_df = archived_events.filter(~is_after_cutoff(cutoff)).select(
        *MONTHLY_FIELDS, F.lit("batch").alias("fonte")
    )
    speed_df = live_events.filter(is_after_cutoff(cutoff)).select(
        *MONTHLY_FIELDS, F.lit("speed").alias("fonte")
    )
    return batch_df.unionByName(speed_df)


def totals_by_layer(layered_events: DataFrame) -> DataFrame:
    """Aggregate the output of `union_layers` into one row per state, month and layer."""
    return drop_null_month_keys(
        with_admission_month(layered_events)
        .groupBy(*MONTH_KEY, "fonte")
        .agg(*view_aggregates())
    )


def totals_across_layers(layered_events: DataFrame) -> DataFrame:
    """Aggregate both layers by state and month. Length of stay is averaged over events, not over per-layer means."""
    speed_count = F.count_if(F.col("fonte") == "speed").alias("speed_internacoes")
    return drop_null_month_keys(monthly_totals(layered_events, speed_count))
