"""PageRank over weighted edges."""

from pyspark.sql import DataFrame

from swapshelf.operators.frames import aggregate, look_up
from swapshelf.sources.scratch import (
    leaves_only_its_result,
    materialize,
    materialize_with_metric,
)

EDGES_PER_LANE = 50_000


@leaves_only_its_result
def pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_lane: int = EDGES_PER_LANE,
) -> DataFrame:
    """Map edges (`source`, `target`) to `node`, its `rank` and its in-degree as `incoming`.

    Parallel edges each count. Dangling nodes distribute their rank evenly across all nodes.
    The edges are partitioned once and cached, so each iteration shuffles only ranks. Nodes with a
    high out-degree are salted by `lane` to reduce skew, and their rank is replicated to each salt.
    """
    weighted_edges = materialize(
        aggregate(edges, ["source", "target"], weight="count(*)")
    )
    endpoints = weighted_edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, out, inc)"
    )
    nodes, node_count = materialize_with_metric(
        aggregate(
            endpoints,
            ["node"],
            outgoing="sum(out)",
            incoming="sum(inc)",
            lanes=f"count_if(out > 0) DIV {edges_per_lane} + 1",
        )
    )
    if node_count == 0:
        return nodes.selectExpr("node", "0D AS rank", "incoming")

    transitions = (
        weighted_edges.withColumnRenamed("source", "node")
        .transform(look_up, nodes, "node")
        .transform(
            look_up,
            nodes.selectExpr("node AS target", "lanes AS target_lanes"),
            "target",
        )
        .selectExpr(
            "node",
            "pmod(xxhash64(target), lanes) AS lane",
            "target",
            "target_lanes",
            f"{damping}D * weight / outgoing AS share",
        )
        .repartition("node", "lane")
        .sortWithinPartitions("node", "lane")
        .persist()
    )

    # A node's rank is the sum of its incoming contributions plus a uniform `base_rank`.
    # Ranks sum to 1, so the base rank comes from the rank mass not propagated along edges.
    incoming_ranks = nodes.selectExpr("node", "lanes", "0D AS received").limit(0)
    base_rank = 1 / node_count
    try:
        for _ in range(iterations):
            salted_ranks = incoming_ranks.selectExpr(
                "*", "explode(sequence(0, lanes - 1)) AS lane"
            )
            contributions = transitions.join(
                salted_ranks, ["node", "lane"], "left"
            ).selectExpr(
                "target AS node",
                "target_lanes AS lanes",
                f"share * (coalesce(received, 0) + {base_rank!r}D) AS flow",
            )
            incoming_ranks, propagated_mass = materialize_with_metric(
                aggregate(contributions, ["node", "lanes"], received="sum(flow)"),
                "sum(received)",
            )
            base_rank = (1 - propagated_mass) / node_count
    finally:
        transitions.unpersist()
    ranked = nodes.join(incoming_ranks, "node", "left")
    return ranked.selectExpr(
        "node", f"coalesce(received, 0) + {base_rank!r}D AS rank", "incoming"
    )
