"""Facility volume, outcome and occupancy metrics.

Admissions are aggregated before applying window functions to limit skew, so a high-volume facility's
partition is bounded by its distinct codes and days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.admissions import (
    age_band,
    age_years,
    diagnosis_group,
    died,
    sex,
    stay_days,
)
from wardflow.functions.cleaning import as_amount, trim_to_null
from wardflow.functions.dates import parse_raw_date
from wardflow.functions.events import money_sum
from wardflow.operators.projection import select_once


def scorecard(raw_df: DataFrame) -> DataFrame:
    """Summarize admissions per facility and billing year.

    Includes volume, outcomes, exact median length of stay, municipalities served and the top diagnosis.
    """
    admissions_df = select_once(
        raw_df,
        "ano_cmpt",
        cnes=trim_to_null("cnes"),
        stay=stay_days(),
        municipality=trim_to_null("munic_res"),
        diagnosis=trim_to_null("diag_princ"),
        deaths=died(),
        infections=F.col("infehosp") == 1,
        procedure_changes=trim_to_null("proc_solic") != trim_to_null("proc_rea"),
        amount=as_amount("val_tot"),
    ).dropna(subset="cnes")
    admissions_df = admissions_df.withColumn(
        "stay", F.when(F.col("stay") >= 0, F.col("stay"))
    )

    # Grouping sets build three histograms in one scan. The length-of-stay histogram also provides the totals.
    keys = ["cnes", "ano_cmpt"]
    dimensions = ["stay", "municipality", "diagnosis"]
    flags = ["deaths", "infections", "procedure_changes"]
    is_grouped_by_stay = F.grouping("stay") == 0
    histograms_df = admissions_df.groupingSets(
        [[*keys, dim] for dim in dimensions], *keys, *dimensions
    ).agg(
        F.count("*").alias("rows"),
        F.when(is_grouped_by_stay, F.count("*")).alias("admissions"),
        *(F.when(is_grouped_by_stay, F.count_if(flag)).alias(flag) for flag in flags),
        F.when(is_grouped_by_stay, money_sum("amount")).alias("amount"),
    )

    facility_year_window = Window.partitionBy(*keys)
    stay = F.col("stay")
    stay_count = F.sum(F.when(stay.isNotNull(), F.col("rows")))
    median_offset = 2 * stay_count.over(
        facility_year_window.orderBy(stay)
    ) - stay_count.over(facility_year_window)
    lower_median = F.min(F.when(F.col("past_half") >= 0, stay))
    upper_median = F.min(F.when(F.col("past_half") > 0, stay))
    most_frequent = F.min(
        F.when(F.col("diagnosis").isNotNull(), F.struct(-F.col("rows"), "diagnosis"))
    )
    return (
        histograms_df.withColumn("past_half", median_offset)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("admissions", *flags)),
            money_sum("amount").alias("total_valor"),
            ((lower_median + upper_median) / 2).alias("median_stay"),
            F.count("municipality").alias("municipalities"),
            most_frequent["diagnosis"].alias("top_diagnosis"),
        )
    )


def standardized_mortality(raw_df: DataFrame) -> DataFrame:
    """Compute each facility's observed-to-expected mortality ratio using overall rates by diagnosis, age and sex."""
    stratum = F.struct(diagnosis_group(), age_band(age_years()), sex())
    stratum_counts_df = (
        select_once(raw_df, cnes=trim_to_null("cnes"), stratum=stratum, died=died())
        .dropna(subset="cnes")
        .groupBy("cnes", "stratum")
        .agg(F.count("*").alias("admissions"), F.count_if("died").alias("deaths"))
    )
    stratum_window = Window.partitionBy("stratum")
    mortality_rate = F.sum("deaths").over(stratum_window) / F.sum("admissions").over(
        stratum_window
    )
    return (
        stratum_counts_df.withColumn(
            "expected_deaths", F.col("admissions") * mortality_rate
        )
        .groupBy("cnes")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("admissions", "deaths", "expected_deaths")
            )
        )
        .withColumn("mortality_ratio", F.try_divide("deaths", "expected_deaths"))
    )


def bed_census(raw_df: DataFrame, max_stay_days: int = 365) -> DataFrame:
    """Count occupied beds and new admissions per facility and night.

    Stays longer than `max_stay_days` are dropped as date errors. Each stay contributes +1 on admission
    and -1 on discharge. A running sum of these deltas gives occupancy without exploding each stay into nights.
    """
    df = select_once(
        raw_df,
        cnes=trim_to_null("cnes"),
        n_aih=trim_to_null("n_aih"),
        admitted=parse_raw_date("dt_inter"),
        left=parse_raw_date("dt_saida"),
    )
    stays_df = df.filter(
        F.col("cnes").isNotNull()
        & F.datediff("left", "admitted").between(1, max_stay_days)
    ).distinct()
    deltas_df = (
        stays_df.select(
            "cnes",
            F.stack(F.lit(2), "admitted", F.lit(1), "left", F.lit(-1)).alias(
                "day", "step"
            ),
        )
        .groupBy("cnes", "day")
        .agg(
            F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("arrivals")
        )
    )
    window = Window.partitionBy("cnes").orderBy("day")
    census_df = deltas_df.withColumns(
        {
            "occupied_beds": F.sum("net").over(window),
            "until": F.lead("day").over(window),
        }
    )
    nightly_df = census_df.filter(F.col("occupied_beds") > 0).withColumn(
        "night", F.explode(F.sequence(F.unix_date("day"), F.unix_date("until") - 1))
    )
    night = F.date_from_unix_date("night")
    arrivals = F.when(night == F.col("day"), F.col("arrivals")).otherwise(0)
    return nightly_df.select(
        "cnes", night.alias("night"), "occupied_beds", arrivals.alias("new_arrivals")
    )
