"""Clustering of facilities by diagnosis mix, for peer comparison."""

from string import ascii_uppercase

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.cleaning import stripped, trim_to_null
from wardflow.operators.lineage import checkpoint_with_metric
from wardflow.operators.projection import select_once


def build_diagnosis_profiles(raw_df: DataFrame, min_admissions: int = 20) -> DataFrame:
    """Return the share of each ICD letter (A to Z) for facilities with at least `min_admissions` coded admissions."""
    letter = F.upper(F.regexp_extract(stripped("diag_princ"), r"\A[A-Za-z]", 0))
    counts_df = (
        select_once(raw_df, cnes=trim_to_null("cnes"), letter=letter)
        .groupBy("cnes", "letter")
        .count()
    )
    counts_by_letter = F.map_from_entries(F.collect_list(F.struct("letter", "count")))
    facilities_df = (
        counts_df.filter(F.col("cnes").isNotNull() & (F.col("letter") != ""))
        .groupBy("cnes")
        .agg(F.sum("count").alias("admissions"), counts_by_letter.alias("by_letter"))
        .filter(F.col("admissions") >= min_admissions)
    )
    profile = F.transform(
        F.lit(list(ascii_uppercase)),
        lambda key: F.zeroifnull(F.try_element_at("by_letter", key))
        / F.col("admissions"),
    )
    return facilities_df.select("cnes", "admissions", profile.alias("profile"))


def assign_peer_groups(
    profiles_df: DataFrame, num_clusters: int = 6, num_runs: int = 3
) -> DataFrame:
    """Add each facility's `peer_group` using k-means, with all facilities weighted equally.

    K-means can converge to a poor local optimum, so the lowest-cost model out of `num_runs` seeds is used.
    """
    features_df, facility_count = checkpoint_with_metric(
        profiles_df.withColumn("features", array_to_vector("profile")), F.count("*")
    )
    if not facility_count:
        return profiles_df.withColumn("peer_group", F.lit(0))
    # The block solver fails if there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=num_clusters, maxIter=50, predictionCol="peer_group", solver="row"
    )
    models = (k_means.setSeed(seed).fit(features_df) for seed in range(num_runs))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def summarize_peer_groups(clustered_df: DataFrame) -> DataFrame:
    """Return the facility count and mean profile of each peer group, with one column per ICD letter."""
    means = (
        F.avg(F.col("profile")[index]).alias(letter)
        for index, letter in enumerate(ascii_uppercase)
    )
    return clustered_df.groupBy("peer_group").agg(
        F.count("*").alias("facilities"), *means
    )
