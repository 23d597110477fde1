"""Graph algorithms implemented as joins and aggregates over an edge table with `source` and `target` columns.

Each iteration is materialized in the shared directory, and a node's neighbours are never collected in one place.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.lineage import IterationTable
from wardflow.operators.lookup import Lookup

EDGE_ENDPOINTS = ("source", "target")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a checkpointed mapping of `node` to `component` for every node with an edge to another node.

    Each iteration relabels a node with the lowest-hashing id among itself and its neighbours, then contracts
    nodes that share a label. The graph shrinks geometrically, so even a long chain needs only about
    log n iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    table = IterationTable()
    label_mappings: list[Lookup] = []
    while True:
        undirected_edges = edges.select(
            F.least(*EDGE_ENDPOINTS), F.greatest(*EDGE_ENDPOINTS)
        ).toDF(*EDGE_ENDPOINTS)
        edges, edge_count = table.replace(
            undirected_edges.filter("source != target").distinct(), F.count("*")
        )
        if label_mappings and not edge_count:
            return _compose_label_mappings(label_mappings)
        hashed_endpoints = (
            F.struct(
                F.xxhash64(endpoint, F.lit(len(label_mappings))).alias("draw"),
                F.col(endpoint).alias("name"),
            )
            for endpoint in EDGE_ENDPOINTS
        )
        candidate_labels = edges.select(
            F.explode(F.array(*EDGE_ENDPOINTS)).alias("node"),
            F.least(*hashed_endpoints).alias("lowest"),
        )
        label_mappings.append(
            Lookup(
                candidate_labels.groupBy("node").agg(
                    F.min("lowest")["name"].alias("label")
                ),
                "node",
            )
        )
        edges = relabel_nodes(edges, label_mappings[-1], *EDGE_ENDPOINTS)


def find_roots(forest: DataFrame) -> DataFrame:
    """Follow `parent` links from each `node` and add its `root` and the distance in `hops`.

    Roots have a null parent and there must be no cycles. Pointer jumping doubles the distance covered per iteration.
    """
    has_parent = F.col("parent").isNotNull()
    first_hop = {
        "root": F.coalesce("parent", "node"),
        "hops": has_parent.cast("int"),
        "open": has_parent,
    }
    table = IterationTable()
    paths = forest.withColumns(first_hop)
    while True:
        paths, unresolved_count = table.replace(paths, F.count_if("open"))
        if not unresolved_count:
            return paths.select(*forest.columns, "root", "hops")
        ancestor_lookup = Lookup(
            paths.selectExpr("node AS root", "root AS next", "hops AS further", "open"),
            "root",
        )
        joined_df = ancestor_lookup.join(paths.drop("open"))
        paths = joined_df.selectExpr(
            *forest.columns, "next AS root", "hops + further AS hops", "open"
        )


def relabel_nodes(df: DataFrame, labels: Lookup, *columns: str) -> DataFrame:
    """Replace each node id in `columns` with its `label`. Nodes without a label keep their id."""
    for name in columns:
        labelled_df = labels.join(df.withColumnRenamed(name, "node"), "left")
        df = labelled_df.withColumn(name, F.coalesce("label", "node")).drop(
            "node", "label"
        )
    return df


def _compose_label_mappings(label_mappings: Sequence[Lookup]) -> DataFrame:
    """Compose the label mappings of all iterations, from the last (smallest) back to the first."""
    labels = label_mappings[-1]
    for mapping in reversed(label_mappings[:-1]):
        labels = Lookup(
            relabel_nodes(mapping.rows.toDF("member", "final"), labels, "final").toDF(
                "node", "label"
            ),
            "node",
        )
    return labels.rows.toDF("node", "component")
