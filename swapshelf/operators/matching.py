"""Greedy first-come, first-served matching. Each request needs one unit from each of two quotas."""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from swapshelf.operators.components import component_stars, with_component
from swapshelf.operators.frames import aggregate, look_up, union_all
from swapshelf.operators.running import RunningAggregate, with_running_aggregates
from swapshelf.operators.tasks import map_rows, portable
from swapshelf.sources.scratch import (
    leaves_only_its_result,
    materialize,
    materialize_with_metric,
)

# Maximum number of requests per connected component that a task processes in one iteration.
BLOCK_ROWS = 500_000

_COLUMNS = ["a", "b", "turn", "quota_a", "quota_b"]


@leaves_only_its_result
def grant_in_order(requests: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return the (`a`, `b`) pairs granted by processing requests in order of their unique `turn`.

    Each request includes `quota_a` and `quota_b`, the total capacity of its `a` and its `b`.

    A request is guaranteed to be granted if, on both sides, fewer pending requests precede it than
    the quota allows. Each iteration grants those first and drops requests whose quota is then
    exhausted. The remaining requests form independent connected components, and the earliest
    `block_rows` requests of each are processed, with components running in parallel.
    """
    pending, pending_count = materialize_with_metric(_filter_positive_quota(requests))
    granted = [pending.select("a", "b").limit(0)]
    while pending_count:
        marked = _mark_certain(pending)
        granted.append(marked.where("certain").select("a", "b"))
        pending, pending_count = _remaining_requests(
            marked.where("NOT certain"), granted[-1]
        )
        if pending_count:
            queued = _queue_by_component(pending)
            granted.append(_match_blocks(queued.where(f"place <= {block_rows}")))
            deferred = queued.where(f"place > {block_rows}")
            pending, pending_count = _remaining_requests(deferred, granted[-1])
    return union_all(granted)


def _filter_positive_quota(requests: DataFrame) -> DataFrame:
    return requests.where("quota_a > 0 AND quota_b > 0").select(_COLUMNS)


def _mark_certain(requests: DataFrame) -> DataFrame:
    marked = requests.selectExpr("*", "true AS certain")
    for side in "ab":
        ranked = with_running_aggregates(
            marked, [side], ["turn"], place=RunningAggregate("sum", "1")
        )
        marked = materialize(
            ranked.selectExpr(
                *_COLUMNS, f"certain AND place <= quota_{side} AS certain"
            )
        )
    return marked


def _remaining_requests(
    pending: DataFrame, granted: DataFrame
) -> tuple[DataFrame, int]:
    for side in "ab":
        quota_usage = aggregate(granted, [side], **{f"used_{side}": "count(*)"})
        pending = look_up(pending, quota_usage, side, "left")
    remaining_quotas = (
        f"quota_{side} - coalesce(used_{side}, 0) AS quota_{side}" for side in "ab"
    )
    return materialize_with_metric(
        _filter_positive_quota(pending.selectExpr("a", "b", "turn", *remaining_quotas))
    )


def _queue_by_component(requests: DataFrame) -> DataFrame:
    """Rank requests by `turn` within each connected component.

    A hash collision only merges two components, which does not affect the result.
    """
    stars = component_stars(
        requests.selectExpr("xxhash64(0, a) AS a", "xxhash64(1, b) AS b")
    )
    labelled = materialize(with_component(requests, "xxhash64(0, a)", stars))
    return materialize(
        with_running_aggregates(
            labelled, ["component"], ["turn"], place=RunningAggregate("sum", "1")
        )
    )


def _match_blocks(queued: DataFrame) -> DataFrame:
    sorted_requests = queued.repartition("component").sortWithinPartitions(
        "component", "place"
    )
    projected = sorted_requests.select("component", "a", "b", "quota_a", "quota_b")
    return materialize(map_rows(projected, _match_greedily, "a bigint, b bigint"))


@portable
def _match_greedily(requests: Iterator[tuple]) -> Iterator[tuple]:
    for _, block in groupby(requests, itemgetter(0)):
        used_a, used_b = Counter(), Counter()
        for _, a, b, quota_a, quota_b in block:
            if used_a[a] < quota_a and used_b[b] < quota_b:
                used_a[a] += 1
                used_b[b] += 1
                yield a, b
