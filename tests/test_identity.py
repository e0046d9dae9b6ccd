"""Tests for connected components and the identity resolution built on them."""

import random

import pytest

from tarnflow.operators.components import connected_components
from tarnflow.operators.identity import cluster_identities, build_identity_edges
from tests.support import to_multiset, create_df

EDGE_SCHEMA = "node bigint, neighbour bigint"
CUSTOMER_SCHEMA = "id bigint, name string, age int, city string"


def brute_force_components(edges):
    components = {}
    for src, dst in edges:
        if src != dst:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("edges_per_group", [100, 10_000])
def test_components_match_brute_force_on_chain_star_and_random_graphs(
    spark, edges_per_group
):
    rng = random.Random(0)
    chain = [(node, node + 1) for node in range(1000)]
    star = [(2**63 - 1, leaf) for leaf in range(2000, 2500)]
    random_edges = [
        (-rng.randrange(1, 600), -rng.randrange(1, 600)) for _ in range(400)
    ]
    edges = chain + star + random_edges + chain[:5] + [(5000, 5000)]
    components = connected_components(
        create_df(spark, EDGE_SCHEMA, edges), edges_per_group
    )
    assert to_multiset(components) == to_multiset(brute_force_components(edges))


@pytest.mark.parametrize("edges", [[], [(1, 1)]])
def test_empty_or_self_loop_only_graph_has_no_components(spark, edges):
    assert connected_components(create_df(spark, EDGE_SCHEMA, edges)).collect() == []


def test_ids_match_transitively_but_not_on_missing_attributes(spark):
    matched_rows = [
        (5, " ÉMILE", 30, "A"),
        (3, "émile ", 30, "A"),
        (3, "Émile", 31, "B"),
        (9, "Émile", 31, "B"),
    ]
    unmatched_rows = [(1, "Émile", 30, "a"), (None, "Émile", 30, "A")]
    for i, attributes in enumerate([(" ", 1, "A"), ("Al", None, "A"), ("Al", 1, "")]):
        unmatched_rows += [(10 + i, *attributes), (20 + i, *attributes)]
    singletons = [(row[0], row[0], 1) for row in unmatched_rows if row[0]]
    clusters = cluster_identities(
        create_df(spark, CUSTOMER_SCHEMA, matched_rows * 2 + unmatched_rows)
    )
    assert to_multiset(clusters) == to_multiset(
        [(3, 3, 3), (5, 3, 3), (9, 3, 3), *singletons]
    )


def test_skewed_match_key_produces_no_more_edges_than_rows(spark):
    customers = create_df(
        spark, CUSTOMER_SCHEMA, [(i, "N/A", 0, "A") for i in range(5000)]
    )
    assert build_identity_edges(customers).count() <= 5000
    assert to_multiset(
        cluster_identities(customers).drop("id").distinct()
    ) == to_multiset([(0, 5000)])
