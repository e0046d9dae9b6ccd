"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration hash-partitions the edges into groups of bounded size and computes each group's
components in memory. Every node then merges into its leader: the node with the smallest hash that
it is connected to in any group. On average this removes at least a constant fraction of the nodes,
regardless of topology, so even a long path takes logarithmically many iterations and the total work
is linear. A fully contracted component has no edges left and adds no further cost.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    ifnull,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from tarnflow.operators.joins import join_lookup, null_safe_join
from tarnflow.session import add_package_to_worker_path
from tarnflow.storage.scratch import Materialized, materialize, working_folder

_EDGE_COLUMNS = ("node", "neighbour")


def connected_components(edges: DataFrame, edges_per_group: int = 500_000) -> DataFrame:
    """Return each `node` with its `component` (the minimum node id) and that component's `size`.

    `edges` has the integer columns `node` and `neighbour`. Edge direction and duplicates are
    ignored. Nodes with only self-loops are excluded.
    """
    add_package_to_worker_path(edges.sparkSession)
    with working_folder(edges.sparkSession, "components") as scratch_dir:
        remaining_edges = materialize(_normalize_edges(edges), scratch_dir)
        leader_mappings = []
        while (
            num_groups := math.ceil(remaining_edges.row_count / edges_per_group)
        ) > 1:
            leaders = materialize(
                _assign_leaders(remaining_edges.rows, num_groups, len(leader_mappings)),
                scratch_dir,
            )
            leader_mappings.append(leaders.rows)
            remaining_edges = materialize(
                _contract_edges(remaining_edges.rows, leaders), scratch_dir
            )
        # An iteration with a single group contracts all remaining edges.
        leader_mappings.append(
            _assign_leaders(remaining_edges.rows, 1, len(leader_mappings))
        )
        members = materialize(
            _resolve_final_leaders(
                [mapping.drop("degree") for mapping in leader_mappings]
            )
        ).rows
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return null_safe_join(members, components, ["leader"]).drop("leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        greatest(*_EDGE_COLUMNS).cast("long"),
        least(*_EDGE_COLUMNS).cast("long"),
    )
    return (
        edges.filter(col("node") != col("neighbour"))
        .select(*endpoints)
        .toDF(*_EDGE_COLUMNS)
        .distinct()
    )


def _assign_leaders(edges: DataFrame, num_groups: int, iteration: int) -> DataFrame:
    """Return each node's `degree` and the `leader` it merges into in this iteration."""
    ranks = {f"{name}_rank": xxhash64(lit(iteration), name) for name in _EDGE_COLUMNS}
    return (
        edges.withColumns(
            {"group": pmod(xxhash64(*_EDGE_COLUMNS), lit(num_groups)), **ranks}
        )
        .groupBy("group")
        .applyInArrow(
            _assign_leaders_in_group, "node long, degree long, leader long, rank long"
        )
        .groupBy("node")
        .agg(min_by("leader", "rank").alias("leader"), F.sum("degree").alias("degree"))
    )


def _assign_leaders_in_group(edges: pa.Table) -> pa.Table:
    """Find each node's minimum-hash leader using vectorized union-find with path compression."""
    ranks, first_indices, endpoints, degrees = np.unique_all(
        [edges[f"{name}_rank"].to_numpy() for name in _EDGE_COLUMNS]
    )
    nodes = np.concatenate([edges[name].to_numpy() for name in _EDGE_COLUMNS])[
        first_indices
    ]
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table(
        {
            "node": nodes,
            "degree": degrees,
            "leader": nodes[parent],
            "rank": ranks[parent],
        }
    )


def _contract_edges(edges: DataFrame, leaders: Materialized) -> DataFrame:
    for _ in _EDGE_COLUMNS:
        # Replace one endpoint with its leader, then swap them so the next pass handles the other.
        joined = join_lookup(edges, leaders, ["node"], "inner", rows_per_key="degree")
        edges = joined.select("neighbour", "leader").toDF(*_EDGE_COLUMNS)
    return _normalize_edges(edges)


def _resolve_final_leaders(leader_mappings: list[DataFrame]) -> DataFrame:
    """Compose the leader mappings of all iterations, from the last (smallest) back to the first."""
    resolved = leader_mappings[-1]
    for mapping in reversed(leader_mappings[:-1]):
        final_leaders = resolved.toDF("leader", "last_leader")
        resolved = null_safe_join(mapping, final_leaders, ["leader"], "left").select(
            "node", ifnull("last_leader", "leader").alias("leader")
        )
    return resolved
