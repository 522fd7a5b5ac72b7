"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and the iteration count scales with the logarithm of a component's size rather than with its
diameter. Before each iteration, tasks also contract the edges locally in blocks, like a combiner.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from swapshelf.operators.frames import aggregate, look_up
from swapshelf.operators.tasks import portable
from swapshelf.sources.scratch import (
    leaves_only_its_result,
    materialize,
    materialize_with_metric,
)

# Number of edges a task contracts at a time, which bounds its memory usage.
LINKS_PER_BLOCK = 1_000_000


@leaves_only_its_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Map edges (`a`, `b`) to `node`, its `component` (minimum node id) and the component `size`.

    Nodes with no edge to another node are omitted.
    """
    stars = component_stars(edges)
    sizes = aggregate(stars, ["parent"], size="count(*) + 1")
    leaves = look_up(stars, sizes, "parent").selectExpr(
        "node", "parent AS component", "size"
    )
    return leaves.unionByName(
        sizes.selectExpr("parent AS node", "parent AS component", "size")
    )


def component_stars(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node in its component, as `parent`. Roots are omitted."""
    parent_edges = edges.where("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    parent_edges = _contract(parent_edges)
    while not _is_star_forest(parent_edges):
        parent_edges = _contract(_small_star(_large_star(parent_edges)))
    return parent_edges


def with_component(rows: DataFrame, node_expr: str, stars: DataFrame) -> DataFrame:
    """Add the `component` of `node_expr`. A node missing from `stars` is its own component."""
    joined = look_up(
        rows.selectExpr("*", f"{node_expr} AS node"), stars, "node", "left"
    )
    return joined.selectExpr(*rows.columns, "coalesce(parent, node) AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum neighbour."""
    min_parents = aggregate(edges, ["node"], lowest="min(parent)").withColumnRenamed(
        "node", "parent"
    )
    joined = look_up(edges, min_parents, "parent", "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    min_parents = aggregate(edges, ["node"], lowest="min(parent)")
    joined = look_up(edges, min_parents, "node")
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_leaf)"
    )
    node_stats = aggregate(
        endpoints, ["node"], links="count(*)", is_leaf="bool_or(is_leaf)"
    )
    return node_stats.where("is_leaf AND links > 1").isEmpty()


def _contract(edges: DataFrame) -> DataFrame:
    """Contract edges per block, coalescing small partitions because larger blocks contract more."""
    materialized, edge_count = materialize_with_metric(edges)
    blocks = materialized.coalesce(edge_count // LINKS_PER_BLOCK + 1)
    return materialize(
        blocks.mapInArrow(_contract_blocks, "node bigint, parent bigint")
    )


def _contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        block, edge_count = [first_batch], len(first_batch)
        while edge_count < LINKS_PER_BLOCK and (batch := next(batches, None)):
            block.append(batch)
            edge_count += len(batch)
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(block).columns
        )
        yield pa.record_batch(
            list(spanning_stars(*endpoints)), names=["node", "parent"]
        )


@portable
def spanning_stars(
    one_end: np.ndarray, other_end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to at most one per node, pointing to the minimum node in its component."""
    nodes, endpoints = np.unique([one_end, other_end], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[root] != nodes
    return nodes[is_leaf], nodes[root][is_leaf]
