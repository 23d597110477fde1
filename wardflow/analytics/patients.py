"""Patient-level analytics: readmissions, overlapping stays and care episodes.

The source has no patient ID, so birth date, sex and postal code form a composite key. A shared address
can create a hot key, so stays are never self-joined. Instead, they are aggregated per patient and day,
and the results are joined back to each stay.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.admissions import authorization, died, postal_code, sex
from wardflow.functions.cleaning import trim_to_null
from wardflow.functions.dates import parse_raw_date
from wardflow.operators.graphs import connected_components
from wardflow.operators.lineage import checkpointed
from wardflow.operators.lookup import Lookup
from wardflow.operators.projection import select_once

PATIENT_KEY = ("birth_date", "sexo", "cep")
STAY_KEY = (*PATIENT_KEY, "cnes", "admitted", "discharged")


def select_valid_patient_rows(raw_df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select the patient key, stay dates and `extra_cols`, dropping rows with nulls or discharge before admission."""
    parsed_df = select_once(
        raw_df,
        birth_date=parse_raw_date("nasc"),
        sexo=sex(),
        cep=postal_code(),
        admitted=parse_raw_date("dt_inter"),
        discharged=parse_raw_date("dt_saida"),
        **extra_cols,
    )
    return parsed_df.dropna().filter(F.col("admitted") <= F.col("discharged"))


def readmissions(raw_df: DataFrame, min_days: int = 2, max_days: int = 30) -> DataFrame:
    """Compute live discharges, readmissions and the readmission rate per facility and year.

    A readmission is a new stay at any facility `min_days` to `max_days` after discharge. Stays that
    start sooner are treated as transfers. Stays billed multiple times are deduplicated.
    """
    valid_df = select_valid_patient_rows(
        raw_df, cnes=trim_to_null("cnes"), fatal=died()
    )
    stays_df = checkpointed(
        valid_df.groupBy(*STAY_KEY).agg(F.bool_or("fatal").alias("fatal"))
    )
    endpoints = F.stack(
        F.lit(2), "admitted", F.lit(True), "discharged", F.lit(False)
    ).alias("day", "starts")
    daily_df = (
        stays_df.select(*PATIENT_KEY, endpoints)
        .groupBy(*PATIENT_KEY, "day")
        .agg(F.bool_or("starts").alias("starts"))
    )
    window = (
        Window.partitionBy(*PATIENT_KEY)
        .orderBy(F.unix_date("day"))
        .rangeBetween(min_days, max_days)
    )
    flags_df = daily_df.select(
        *PATIENT_KEY,
        F.col("day").alias("discharged"),
        F.bool_or("starts").over(window).alias("returns"),
    )
    return (
        Lookup(flags_df.filter("returns"), *PATIENT_KEY, "discharged")
        .join(stays_df.filter(~F.col("fatal")), "left")
        .groupBy("cnes", F.year("discharged").alias("ano"))
        .agg(F.count("*").alias("discharges"), F.count("returns").alias("readmitted"))
        .withColumn("readmission_rate", F.col("readmitted") / F.col("discharges"))
    )


def overlapping_stays(raw_df: DataFrame) -> DataFrame:
    """Return stays that overlap the same patient's stays at other facilities, with the overlap count.

    Overlaps are rare, so a cheap pre-filter first narrows the input to candidate patients.
    """
    valid_df = checkpointed(
        select_valid_patient_rows(raw_df, cnes=trim_to_null("cnes"))
    )
    candidate_lookup = Lookup(_find_patients_with_overlaps(valid_df), *PATIENT_KEY)
    return _count_overlaps(
        checkpointed(candidate_lookup.join(valid_df, "left_semi").distinct())
    )


def transfer_links(raw_df: DataFrame) -> DataFrame:
    """Build edges between the authorizations of a patient admitted 0 or 1 days after a discharge.

    Each discharge is connected to all of the patient's admissions on the same or next day. Linking each
    authorization to the group's smallest gives the same connected components with a linear number of edges.
    """
    is_arrival = F.lit(True)
    events = F.stack(
        F.lit(3),
        "discharged",
        ~is_arrival,
        "admitted",
        is_arrival,
        F.date_sub("admitted", 1),
        is_arrival,
    )
    valid_df = checkpointed(select_valid_patient_rows(raw_df, source=authorization()))
    events_df = valid_df.select(*PATIENT_KEY, "source", events.alias("day", "arrives"))
    transfers_df = (
        events_df.groupBy(*PATIENT_KEY, "day")
        .agg(
            F.min("source").alias("target"),
            (
                (F.min("arrives") < F.max("arrives"))
                & (F.min("source") < F.max("source"))
            ).alias("links"),
        )
        .filter("links")
    )
    return (
        Lookup(transfers_df, *PATIENT_KEY, "day")
        .join(events_df)
        .select("source", "target")
    )


def care_episodes(raw_df: DataFrame) -> DataFrame:
    """Assign each authorization to a care episode.

    An episode is a connected component of the transfer graph, identified by its smallest authorization number.
    """
    nodes_df = connected_components(transfer_links(raw_df)).withColumnRenamed(
        "node", "n_aih"
    )
    episodes_df = nodes_df.groupBy("component").agg(
        F.min("n_aih").alias("episode_id"), F.count("*").alias("episode_size")
    )
    linked_df = Lookup(episodes_df, "component").join(nodes_df)
    authorizations_df = select_once(raw_df, n_aih=authorization()).dropna().distinct()
    return authorizations_df.join(linked_df.hint("merge"), "n_aih", "left").select(
        "n_aih",
        F.coalesce("episode_id", "n_aih").alias("episode_id"),
        F.coalesce("episode_size", F.lit(1)).alias("episode_size"),
    )


def _find_patients_with_overlaps(stays_df: DataFrame) -> DataFrame:
    """Return patients with multiple admissions on one day or an admission before an earlier stay ended."""
    prior_window = (
        Window.partitionBy(*PATIENT_KEY)
        .orderBy("admitted")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        stays_df.groupBy(*PATIENT_KEY, "admitted")
        .agg(F.count("*").alias("arrivals"), F.max("discharged").alias("discharged"))
        .withColumn("occupied_until", F.max("discharged").over(prior_window))
        .filter("arrivals > 1 OR occupied_until > admitted")
        .select(*PATIENT_KEY)
        .distinct()
    )


def _count_overlaps(stays_df: DataFrame) -> DataFrame:
    """Count each stay's cross-facility overlaps with a sweep line, keeping stays that have at least one.

    A stay's overlap count is the number of stays that start before it ends, minus those that end before
    it starts. This is computed per patient and per patient and facility; the difference is `conflicts`.
    """
    # Within a day, order discharges, then same-day stays, then admissions, so adjacent stays do not overlap.
    same_day = (F.col("admitted") == F.col("discharged")).cast("int")
    start = 3 * F.unix_date("admitted") + 2 - same_day
    end = 3 * F.unix_date("discharged") + same_day
    endpoints = F.stack(F.lit(2), start, F.lit(True), end, F.lit(False)).alias(
        "moment", "starts"
    )
    events_df = stays_df.select(*STAY_KEY, endpoints).withColumn(
        "scope", F.explode(F.array(F.lit(""), "cnes"))
    )

    partition_keys = [*PATIENT_KEY, "scope"]
    is_start = F.col("starts")
    prior_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("moment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_counts_df = (
        events_df.groupBy(*partition_keys, "moment")
        .agg(
            F.count_if(is_start).alias("started"), F.count_if(~is_start).alias("ended")
        )
        .withColumns(
            {name: F.sum(name).over(prior_window) for name in ("started", "ended")}
        )
        .dropna(subset="started")
    )
    signed_count = F.when(is_start, -F.col("ended")).otherwise(F.col("started"))
    return (
        Lookup(running_counts_df, *partition_keys, "moment")
        .join(events_df)
        .groupBy(*STAY_KEY)
        .agg(
            F.sum(
                F.when(F.col("scope") == "", signed_count).otherwise(-signed_count)
            ).alias("conflicts")
        )
        .filter(F.col("conflicts") > 0)
    )
