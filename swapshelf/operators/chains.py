"""Root finding for linked lists by pointer doubling."""

from pyspark.sql import DataFrame

from swapshelf.operators.frames import union_all
from swapshelf.sources.scratch import leaves_only_its_result, materialize_with_metric


@leaves_only_its_result
def chain_starts(links: DataFrame) -> DataFrame:
    """Resolve links (`id`, `previous`) to `id`, its root (`start`) and distance to it (`steps`).

    Each id must have at most one link, and the links must be acyclic. Each iteration doubles the
    distance covered, so a chain of a million rows takes 20 iterations.
    """
    pending, pending_count = materialize_with_metric(
        links.selectExpr("id", "previous AS start", "1L AS steps", "false AS arrived")
    )
    resolved = []
    while pending_count:
        pointers = union_all([pending, *resolved]).toDF(
            "start", "further", "more", "is_last"
        )
        updated = pending.join(pointers, "start", "left").selectExpr(
            "id",
            "coalesce(further, start) AS start",
            "steps + coalesce(more, 0) AS steps",
            "coalesce(is_last, true) AS arrived",
        )
        updated, pending_count = materialize_with_metric(
            updated, "count_if(NOT arrived)"
        )
        resolved.append(updated.where("arrived"))
        pending = updated.where("NOT arrived")
    return union_all(resolved or [pending]).drop("arrived")
