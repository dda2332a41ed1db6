"""Connected components of a graph of any size and diameter."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    min_by,
    xxhash64,
)

from funnelworks.operators.joins import HOT_KEYS
from funnelworks.sources.folders import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` linked to another by edges (`a`, `b`) with its `component`, identified by a member node.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). In each iteration, every node merges into the node with the smallest hash among itself and its
    neighbors. This shrinks both chains and stars by a constant factor, so it takes O(log n) iterations,
    each cheaper than the last. Iteration stops when no edges remain. Node ids are 64-bit integers.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        leaders = materialise(_choose_leaders(edges, seed=len(mappings)))
        mappings.append(leaders.selectExpr("node", "leader AS component"))
        edges = _normalize_edges(_contract_edges(edges, leaders))
    if not mappings:
        return edges.toDF("node", "component")
    return materialise(reduce(_propagate_components, reversed(mappings)))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialise(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    # The first iteration ranks by node id, which immediately collapses any star centered on its smallest node.
    rank = xxhash64("candidate", lit(seed)) if seed else col("candidate")
    return (
        edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, candidate)")
        .groupBy("node")
        .agg(
            min_by("candidate", rank).alias("leader"), count("*").alias("n_candidates")
        )
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader. High-degree nodes use a broadcast of at most `HOT_KEYS` integer pairs."""
    hubs = broadcast(
        leaders.orderBy(desc("n_candidates"), "node")
        .limit(HOT_KEYS)
        .select("node", "leader")
    )
    for endpoint in "ab":
        edges = (
            edges.join(hubs.toDF(endpoint, "hub_leader"), endpoint, "left")
            # Hub edges are already resolved, so give them hashed keys to avoid skew in the second join.
            .withColumn(
                "node", expr(f"if(hub_leader IS NULL, {endpoint}, xxhash64(a, b))")
            )
            .join(leaders, "node", "left")
            .selectExpr(
                *edges.columns, f"coalesce(hub_leader, leader) AS {endpoint}_leader"
            )
        )
    return edges.selectExpr("a_leader AS a", "b_leader AS b")


def _propagate_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Propagate component labels from later iterations back to the nodes of an earlier one."""
    joined = earlier.join(later.toDF("component", "final"), "component", "left")
    return joined.selectExpr("node", "coalesce(final, component) AS component")
