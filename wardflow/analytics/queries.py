"""Predefined analytics queries over a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.analytics import (
    billing,
    costs,
    diagnoses,
    facilities,
    flows,
    patients,
    population,
    regions,
)
from wardflow.sources.files import write_table
from wardflow.sources.warehouse import Warehouse
from wardflow.workspace import Workspace


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the view metrics by state, region and country, per year and overall."""
    inputs = Warehouse(spark, data_dir)
    return population.regional_rollup(inputs.events(), inputs.regions())


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's monthly admissions with prior-month, prior-year and trailing 12-month counts."""
    return population.monthly_trends(Warehouse(spark, data_dir).events())


def age_sex_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate admissions, deaths, cost, length of stay and ICU use by state, year, age band and sex."""
    inputs = Warehouse(spark, data_dir)
    return population.age_sex_profile(inputs.admissions(), inputs.states())


def billing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag in months from admission to billing, which indicates how complete recent months are."""
    return billing.billing_delay(Warehouse(spark, data_dir).admissions())


def billing_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final admission counts per state and month of 2024 from bills through December 2024."""
    inputs = Warehouse(spark, data_dir)
    return billing.nowcast(inputs.admissions(), 2024, 12, states=inputs.states())


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct admissions at three rollup levels from stored monthly sketches."""
    workspace = Workspace(spark, data_dir)
    sketches = write_table(
        population.id_sketches(workspace.inputs.events()), workspace.path("sketches")
    )
    return population.distinct_admissions(sketches)


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten causes of admission per state and year, with deaths and cost."""
    return diagnoses.top_diagnoses(Warehouse(spark, data_dir).events())


def weekly_surge_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly admissions per state and diagnosis group, flagging surges above the recent baseline."""
    inputs = Warehouse(spark, data_dir)
    return diagnoses.weekly_surges(inputs.admissions(), inputs.states())


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring primary and secondary diagnoses with their lift."""
    return diagnoses.comorbidity_pairs(Warehouse(spark, data_dir).admissions())


def frequent_diagnosis_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all diagnosis itemsets with a support of at least 0.1% of admissions."""
    return diagnoses.frequent_itemsets(Warehouse(spark, data_dir).admissions())


def facility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, outcomes, length of stay, catchment and main activity per facility and billing year."""
    return facilities.scorecard(Warehouse(spark, data_dir).admissions())


def standardized_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's observed deaths with those expected from its case mix."""
    return facilities.standardized_mortality(Warehouse(spark, data_dir).admissions())


def daily_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occupied beds per facility and night."""
    return facilities.bed_census(Warehouse(spark, data_dir).admissions())


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of admission cost per state and billing year."""
    inputs = Warehouse(spark, data_dir)
    return costs.cost_quantiles(inputs.admissions(), inputs.states())


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find admissions that are high-cost outliers for their procedure."""
    return costs.cost_outliers(Warehouse(spark, data_dir).admissions())


def readmissions_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day readmission rate per facility and year."""
    return patients.readmissions(Warehouse(spark, data_dir).admissions())


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays that overlap a stay billed for the same patient by another facility."""
    return patients.overlapping_stays(Warehouse(spark, data_dir).admissions())


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group authorizations linked by transfers into episodes of care."""
    return patients.care_episodes(Warehouse(spark, data_dir).admissions())


def patient_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate patient flows from municipality of residence to municipality of treatment."""
    inputs = Warehouse(spark, data_dir)
    return flows.patient_flows(inputs.admissions(), inputs.states())


def referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities as care hubs by patient inflow, both direct and through other hubs."""
    return flows.referral_rank(patient_flows(spark, data_dir))


def catchment_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each municipality to its root hub by following dominant patient flows."""
    return flows.catchment_hierarchy(patient_flows(spark, data_dir))


def care_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities into self-contained care regions by patient flow density."""
    return regions.care_regions(patient_flows(spark, data_dir))
