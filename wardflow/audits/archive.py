"""Archive audits: sequence gaps, ingestion latency, normalization drift and samples for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.admissions import STATE_BY_PREFIX, States
from wardflow.functions.dates import MICROS_PER_SECOND, floor_div, to_utc_date
from wardflow.functions.events import emission_time
from wardflow.operators.blocked_windows import with_preceding_max
from wardflow.operators.normalize import event_rules
from wardflow.operators.projection import select_once
from wardflow.operators.quantiles import exact_percentiles

_SEQUENCE_BLOCK_SIZE = 2**14
# Ids are hexadecimal hashes, so a three-character prefix splits a facility evenly into 4096 buckets.
_ID_PREFIX_LENGTH = 3


def sequence_gaps(events: DataFrame) -> DataFrame:
    """Return the sequence number ranges missing from the archive, between 1 and each producer's maximum."""
    seq_num = F.col("replay_sequence")
    observed = (
        events.filter(F.col("source_table").isNotNull() & (seq_num >= 1))
        .select("source_table", seq_num)
        .distinct()
    )
    with_previous = with_preceding_max(
        observed,
        "previous",
        seq_num,
        keys=["source_table"],
        position=seq_num,
        block_size=_SEQUENCE_BLOCK_SIZE,
    )
    expected = F.zeroifnull("previous") + 1
    return with_previous.filter(seq_num > expected).select(
        "source_table",
        expected.alias("first_missing"),
        (seq_num - 1).alias("last_missing"),
        (seq_num - expected).alias("missing_count"),
    )


def ingestion_latency(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of emission-to-archive latency per ingestion day."""
    latency = F.unix_micros("ingestao_timestamp") - F.unix_micros(emission_time())
    latencies = select_once(
        events, ingestion_day=to_utc_date("ingestao_timestamp"), micros=latency
    ).dropna()
    histogram = latencies.groupBy("ingestion_day", "micros").count()
    percentiles = {
        "p50_seconds": 50,
        "p95_seconds": 95,
        "p99_seconds": 99,
        "max_seconds": 100,
    }
    negative_counts = histogram.groupBy("ingestion_day").agg(
        F.sum(F.when(F.col("micros") < 0, F.col("count")).otherwise(0)).alias(
            "negative_count"
        )
    )
    return (
        exact_percentiles(histogram, ["ingestion_day"], "micros", percentiles)
        .join(negative_counts, "ingestion_day")
        .select(
            "ingestion_day",
            F.col("count").alias("event_count"),
            "negative_count",
            *((F.col(name) / MICROS_PER_SECOND).alias(name) for name in percentiles),
        )
    )


def renormalization_changes(
    events: DataFrame, states: States = STATE_BY_PREFIX
) -> DataFrame:
    """Count events that would change if the current rules were reapplied to their raw row, per producer and field.

    `repairable` counts events whose stored value is null but whose recomputed value is not.
    """
    rules = event_rules(states)
    comparison = (
        events.filter(F.col("raw_aih").isNotNull())
        .select("source_table", F.struct(*rules).alias("stored"), "raw_aih.*")
        .select(
            "source_table",
            "stored",
            *(rule.alias(name) for name, rule in rules.items()),
        )
    )
    field_stats = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("checked"),
            F.count_if(~F.col(f"stored.{name}").eqNullSafe(F.col(name))).alias(
                "differing"
            ),
            F.count_if(
                F.col(f"stored.{name}").isNull() & F.col(name).isNotNull()
            ).alias("repairable"),
        )
        for name in rules
    )
    producer_stats = comparison.groupBy("source_table").agg(
        F.array(*field_stats).alias("findings")
    )
    return producer_stats.select("source_table", F.inline("findings"))


def facility_sample(
    events: DataFrame, sample_one_in: int = 50, min_samples: int = 3
) -> DataFrame:
    """Return a deterministic sample of admissions stratified by facility, with weights that sum to the population.

    Ids are content hashes, so the smallest ones form an unbiased sample. Counts per id prefix identify
    the buckets that the sample needs; only those are sorted, each in its own window partition.
    """
    facility_id_pairs = events.select("cnes", "id").dropna().distinct()
    admissions = facility_id_pairs.withColumn(
        "prefix", F.substring("id", 1, _ID_PREFIX_LENGTH)
    )
    facility_window = Window.partitionBy("cnes")
    population = F.col("population")
    sample_size = F.least(
        F.greatest(
            floor_div(population + sample_one_in - 1, sample_one_in), F.lit(min_samples)
        ),
        population,
    )
    sampled_buckets = (
        admissions.groupBy("cnes", "prefix")
        .count()
        .withColumns(
            {
                "population": F.sum("count").over(facility_window),
                "before": F.sum("count").over(facility_window.orderBy("prefix"))
                - F.col("count"),
            }
        )
        .filter(F.col("before") < sample_size)
    )
    rank = F.col("before") + F.row_number().over(
        Window.partitionBy("cnes", "prefix").orderBy("id")
    )
    return (
        admissions.join(sampled_buckets.hint("merge"), ["cnes", "prefix"])
        .select(
            "cnes",
            "id",
            rank.alias("draw_no"),
            population,
            (population / sample_size).alias("weight"),
        )
        .filter(F.col("draw_no") <= sample_size)
    )
