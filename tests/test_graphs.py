import random
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest

from tests.builders import admissions, make_df
from tests.compare import assert_rows_equal, run_sql, to_tuples
from wardflow.analytics import flows, queries
from wardflow.analytics.regions import care_regions
from wardflow.definitions import with_ctes
from wardflow.operators.graphs import connected_components, find_roots
from wardflow.operators.page_rank import page_rank


def group_nodes_by_label(labels_df):
    nodes_by_label = defaultdict(set)
    for node, label in to_tuples(labels_df):
        nodes_by_label[label].add(node)
    return {frozenset(group) for group in nodes_by_label.values()}


def reference_page_rank(edges):
    """Compute expected PageRank scores by solving the linear system with dense matrices."""
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(nodes)
    adjacency = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        adjacency[node_index[target], node_index[source]] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * adjacency / adjacency.sum(axis=0),
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return pytest.approx(dict(zip(nodes, scores)), rel=1e-8)


def test_connected_components_handles_long_chain_star_and_duplicate_edges(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(leaf, 1000) for leaf in range(1001, 1300)]
    edges_df = make_df(
        spark,
        "source int, target int",
        [*chain, *star, (-1, -2), (-2, -1), (-1, -2), (-9, -9)],
    )
    expected = {
        frozenset(range(201)),
        frozenset(range(1000, 1300)),
        frozenset({-1, -2}),
    }
    assert group_nodes_by_label(connected_components(edges_df)) == expected


def test_query_planning_scales_to_many_iterations(spark):
    chain_df = spark.range(50_000).selectExpr("id AS source", "id + 1 AS target")
    assert_rows_equal(
        connected_components(chain_df).groupBy("component").count().select("count"),
        [(50_001,)],
    )


def test_find_roots_has_no_depth_limit(spark):
    forest_df = make_df(
        spark,
        "node int, parent int",
        [(0, None), (99, None), *((n, n - 1) for n in range(1, 41))],
    )
    expected = [(99, 99, 0), *((node, 0, node) for node in range(41))]
    assert_rows_equal(find_roots(forest_df).select("node", "root", "hops"), expected)


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param([(0, 1, 1)], id="dead end"),
        pytest.param(
            [(0, 1, 5), (1, 0, 1), (2, 0, 1), (3, 4, 2), (3, 0, 1)], id="closed pair"
        ),
        pytest.param(
            [*((n, (n + 1) % 15, 1) for n in range(15)), (99, 0, 1)], id="long cycle"
        ),
    ],
)
def test_page_rank_converges_to_fixed_point(spark, edges):
    scores_df = page_rank(make_df(spark, "source int, target int, weight long", edges))
    assert dict(to_tuples(scores_df)) == reference_page_rank(edges)


def test_referral_rank_matches_reference_on_sample_data(spark, small_warehouse):
    statement = "SELECT munic_res, munic_mov, admissions FROM known_flows WHERE munic_res <> munic_mov"
    edges = to_tuples(run_sql(with_ctes(statement), small_warehouse))
    ranked_rows = to_tuples(queries.referral_rank(spark, small_warehouse))
    assert {node: score for node, score, _ in ranked_rows} == reference_page_rank(edges)
    assert all(
        inflow == sum(weight for _, target, weight in edges if target == node)
        for node, _, inflow in ranked_rows
    )


def test_care_regions_recover_synthetic_communities(spark):
    rng = random.Random(5)
    communities = [
        [f"{state}000{municipality}" for municipality in range(5)]
        for state in (35, 33, 31)
    ]
    internal_flows = [
        pair
        for region in communities
        for pair in permutations(region, 2)
        for _ in range(4)
    ]
    cross_region_flows = [
        (rng.choice(origin), rng.choice(destination))
        for origin, destination in permutations(communities, 2)
    ]
    edge_cases = [
        ("530010", "530010"),
        ("990000", "350000"),
        (None, "350000"),
        ("35", " "),
    ]
    raw_df = admissions(
        spark,
        (
            {"munic_res": origin, "munic_mov": destination}
            for origin, destination in [
                *internal_flows,
                *cross_region_flows,
                *edge_cases,
            ]
        ),
    )

    regions_df = care_regions(flows.patient_flows(raw_df))
    assert group_nodes_by_label(regions_df.select("municipio", "region")) == {
        *map(frozenset, communities),
        frozenset({"530010"}),
    }
    assert_rows_equal(
        regions_df.select("region_municipalities", "self_containment"),
        [*[(5, 80 / 82)] * 15, (1, 1.0)],
    )


def test_care_regions_meet_self_containment_threshold_on_sample_data(
    spark, medium_warehouse
):
    region_lookup = dict(
        to_tuples(
            queries.care_regions(spark, medium_warehouse).select("municipio", "region")
        )
    )
    resident_admissions = Counter()
    internal_admissions = Counter()
    for origin, destination, count, _ in to_tuples(
        run_sql(with_ctes("SELECT * FROM known_flows"), medium_warehouse)
    ):
        resident_admissions[region_lookup[origin]] += count
        internal_admissions[region_lookup[origin]] += count * (
            region_lookup[origin] == region_lookup[destination]
        )
    assert all(
        internal_admissions[region] >= 0.75 * count
        for region, count in resident_admissions.items()
    )
    assert len(resident_admissions) > len(
        {municipality[:2] for municipality in region_lookup}
    )


def test_connected_components_retains_only_final_checkpoint(spark):
    def list_checkpoints():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/pass-*"))

    existing_checkpoints = list_checkpoints()
    assert (
        connected_components(
            spark.range(20).selectExpr("id AS source", "id + 1 AS target")
        ).count()
        == 21
    )
    assert len(list_checkpoints() - existing_checkpoints) == 1
