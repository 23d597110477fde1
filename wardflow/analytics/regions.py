"""Care regions: groups of municipalities that treat most of their own residents.

They are built like labour market areas (Coombes, Green and Openshaw, "An efficient algorithm to
generate official statistical reporting areas", 1986). Every municipality starts as a region. In each
iteration, regions below the self-containment threshold merge into the neighbour with the highest flow density.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.analytics.flows import flows_to_edges
from wardflow.operators.graphs import EDGE_ENDPOINTS, relabel_nodes
from wardflow.operators.lineage import checkpointed, stored
from wardflow.operators.lookup import Lookup


def care_regions(flows: DataFrame, min_self_containment: float = 0.75) -> DataFrame:
    """Assign each municipality to a region that treats at least `min_self_containment` of its residents' admissions.

    A region is labelled with the municipality that the others were merged into. Its actual
    self-containment is null if it has no resident admissions.
    """
    edges = stored(flows_to_edges(flows))
    members = _compute_region_totals(edges).selectExpr(
        "node AS municipio", "node AS region", "residents AS resident_admissions"
    )
    while not (
        merges := Lookup(_select_region_merges(edges, min_self_containment), "node")
    ).is_empty:
        members = stored(relabel_nodes(members, merges, "region"))
        edges = stored(
            relabel_nodes(edges, merges, *EDGE_ENDPOINTS)
            .groupBy(*EDGE_ENDPOINTS)
            .agg(F.sum("weight").alias("weight"))
        )

    sizes = members.groupBy("region").agg(F.count("*").alias("region_municipalities"))
    containment = _compute_region_totals(edges).selectExpr(
        "node AS region", "try_divide(inside, residents) AS self_containment"
    )
    return members.join(sizes.join(containment, "region"), "region").select(
        "municipio",
        "region",
        "resident_admissions",
        "region_municipalities",
        "self_containment",
    )


def _compute_region_totals(edges: DataFrame) -> DataFrame:
    """Sum each region's admissions by residence (`residents`), place of treatment (`treated`) and both (`inside`)."""
    is_source = F.col("node") == F.col("source")
    is_target = F.col("node") == F.col("target")
    conditions = {
        "residents": is_source,
        "treated": is_target,
        "inside": is_source & is_target,
    }
    endpoints = edges.withColumn(
        "node", F.explode(F.array_distinct(F.array("source", "target")))
    )
    return endpoints.groupBy("node").agg(
        *(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )


def _select_region_merges(edges: DataFrame, min_self_containment: float) -> DataFrame:
    """Return this iteration's merges of `node` into `label`. No region is both a merge source and a target."""
    is_dependent = F.col("inside") < F.col("residents") * min_self_containment
    # Structs compare field by field, so putting `treated` first orders regions by admissions treated.
    regions = _compute_region_totals(edges).select(
        "node",
        F.struct("treated", "node", "residents", is_dependent.alias("dependent")),
    )
    density = F.col("weight") ** 2 / F.col("home.residents") / F.col("away.treated")
    merge_candidates = (
        edges.filter("source != target")
        .join(regions.toDF("source", "home"), "source")
        .join(regions.toDF("target", "away"), "target")
        .select(
            F.stack(F.lit(2), "home", "away", "away", "home").alias("own", "other"),
            density.alias("density"),
        )
        .filter("own.dependent")
        .groupBy("own", "other")
        .agg(F.sum("density").alias("density"))
        .groupBy("own")
        .agg(F.max(F.struct("density", "other"))["other"].alias("other"))
    )
    # If two regions select each other, only the smaller one merges into the larger.
    merges = checkpointed(
        merge_candidates.groupBy(F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.min("own")["node"].alias("node"), F.max("other")["node"].alias("label"))
        .select("node", "label")
    )
    return merges.join(
        merges.select(F.col("node").alias("label")), "label", "left_anti"
    )
