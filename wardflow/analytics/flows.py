"""Patient flows between municipalities and care hub detection.

Admissions are first aggregated into origin-destination flows. Municipality codes have six digits, which
bounds the number of flows per municipality regardless of its admission volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.admissions import STATE_BY_PREFIX, States, known_municipality
from wardflow.functions.cleaning import as_amount
from wardflow.functions.events import money_sum
from wardflow.operators.graphs import find_roots
from wardflow.operators.lineage import checkpointed
from wardflow.operators.page_rank import page_rank
from wardflow.operators.projection import select_once


def patient_flows(raw_df: DataFrame, states: States = STATE_BY_PREFIX) -> DataFrame:
    """Aggregate admissions and cost by known municipality of residence and of treatment, including local flows."""
    keys = ["munic_res", "munic_mov"]
    # Pre-aggregate on the raw codes so only distinct pairs need cleaning.
    pairs_df = raw_df.groupBy(*keys).agg(
        F.count("*").alias("rows"), money_sum(as_amount("val_tot")).alias("amount")
    )
    flows_df = (
        select_once(
            pairs_df,
            "rows",
            "amount",
            **{key: known_municipality(key, states) for key in keys}
        )
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("admissions"), money_sum("amount").alias("total_valor")
        )
    )
    return flows_df.withColumns(
        {
            "origin_share": F.col("admissions")
            / F.sum("admissions").over(Window.partitionBy("munic_res")),
            "crosses_state": F.substring("munic_res", 1, 2)
            != F.substring("munic_mov", 1, 2),
        }
    )


def referral_rank(flows_df: DataFrame) -> DataFrame:
    """Score municipalities as care hubs by running PageRank on the flow graph, excluding self-loops."""
    edges_df = checkpointed(flows_to_edges(flows_df).filter("source != target"))
    inflow_df = edges_df.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("inflow")
    )
    ranked_df = page_rank(edges_df).join(inflow_df, "node", "left")
    return ranked_df.select(
        F.col("node").alias("municipio"),
        "score",
        F.zeroifnull("inflow").alias("inflow"),
    )


def catchment_hierarchy(flows_df: DataFrame, share_denominator: int = 5) -> DataFrame:
    """Return each municipality's parent and root hub in the catchment hierarchy.

    The parent is the top external destination for a municipality's residents. It must receive at least
    1 / `share_denominator` of their admissions and treat more patients overall, which also prevents cycles.
    """
    edges_df = checkpointed(flows_to_edges(flows_df))
    outflow_sort_key = F.when(
        F.col("source") != F.col("target"),
        F.struct(-F.col("weight"), "target", "weight"),
    )
    candidates_df = (
        edges_df.groupBy(F.col("source").alias("node"))
        .agg(F.sum("weight").alias("residents"), F.min(outflow_sort_key).alias("top"))
        .filter(F.col("top.weight") * share_denominator >= F.col("residents"))
        .select("node", F.col("top.target").alias("candidate"))
    )
    endpoints_df = edges_df.select(
        F.stack(F.lit(2), "target", "weight", "source", F.lit(0).cast("long")).alias(
            "node", "weight"
        )
    )
    treated_df = endpoints_df.groupBy("node").agg(F.sum("weight").alias("treated"))
    parent = F.when(F.col("treated_there") > F.col("treated"), F.col("candidate"))
    forest_df = (
        treated_df.join(candidates_df, "node", "left")
        .join(treated_df.toDF("candidate", "treated_there"), "candidate", "left")
        .select("node", "treated", parent.alias("parent"))
    )
    return find_roots(forest_df).withColumnsRenamed(
        {"node": "municipio", "root": "hub"}
    )


def flows_to_edges(flows_df: DataFrame) -> DataFrame:
    """Convert patient flows to a weighted edge list."""
    return flows_df.select("munic_res", "munic_mov", "admissions").toDF(
        "source", "target", "weight"
    )
