"""Copy handover chains, connected components of members and donor PageRank."""

from pyspark.sql import DataFrame

from swapshelf.ledger.statements import get_movements
from swapshelf.operators.chains import chain_starts
from swapshelf.operators.components import connected_components
from swapshelf.operators.frames import aggregate, look_up
from swapshelf.operators.pagerank import pagerank
from swapshelf.operators.running import RunningAggregate, with_running_aggregates
from swapshelf.sources.scratch import materialize, materialize_with_metric


def trace_journeys(copies: DataFrame) -> DataFrame:
    """Assign each copy to a chain, linking copies when a member takes a title and then gives it."""
    taken_at = "IF(updated_at >= registred_at, updated_at, NULL) AS updated_at"
    cleaned = copies.selectExpr("* EXCEPT (updated_at)", taken_at)
    events = get_movements(cleaned).dropna()
    # Filter early: a handover needs both a take and a give, which few member-title pairs have.
    keys = ["user_id", "id_books"]
    event_counts = aggregate(
        events, keys, events="count(*)", takings="count_if(kind = 'take')"
    )
    events, max_group_size = materialize_with_metric(
        look_up(events, event_counts.where("takings BETWEEN 1 AND events - 1"), keys),
        "max(events)",
    )
    order_cols = ["moved_at", "kind", "id_copy"]
    previous_event = RunningAggregate("max", f"({', '.join(order_cols)})", before=True)
    handovers = (
        with_running_aggregates(
            events, keys, order_cols, max_group_size, before=previous_event
        )
        .where("kind = 'give' AND before.kind = 'take'")
        .selectExpr("id_copy AS id", "before.id_copy AS previous")
    )

    descendants = chain_starts(handovers)
    chain_lengths = aggregate(descendants, ["start"], legs="count(*) + 1")
    chain_nodes = look_up(descendants, chain_lengths, "start").unionByName(
        chain_lengths.selectExpr("start", "start AS id", "0L AS steps", "legs")
    )
    return copies.join(chain_nodes, "id", "left").selectExpr(
        "id",
        "coalesce(start, id) AS first_copy",
        "coalesce(steps, 0) + 1 AS leg",
        "coalesce(legs, 1) AS legs",
    )


def find_member_components(copies: DataFrame) -> DataFrame:
    """Find connected components, linking members who have each taken a copy from the other."""
    transfers = copies.where("received_from <> received_by").selectExpr(
        "least(received_from, received_by) AS a",
        "greatest(received_from, received_by) AS b",
        "received_from < received_by AS upwards",
    )
    pairs = aggregate(
        transfers, ["a", "b"], mutual="bool_or(upwards) AND bool_or(NOT upwards)"
    )
    mutual_edges = materialize(pairs.where("mutual").drop("mutual"))
    endpoints = mutual_edges.selectExpr("explode(array(a, b)) AS node")
    return (
        aggregate(endpoints, ["node"], partners="count(*)")
        .join(connected_components(mutual_edges), "node")
        .toDF("user_id", "partners", "circle_id", "circle_size")
    )


def influence(
    copies: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank, treating each taken copy as an edge from its recipient to its donor."""
    transfers = copies.where("received_from <> received_by")
    edges = transfers.selectExpr("received_by AS source", "received_from AS target")
    return pagerank(edges, iterations, damping).toDF(
        "user_id", "influence", "copies_supplied"
    )
