"""An exact Jaccard self-join of sets that are stored as rows.

Uses the prefix, length and position filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008): with items ordered rarest first, similar sets must share a prefix item.
Frequent items sort last and so generate no candidates. Sets are never collected into a single row.
"""

from fractions import Fraction

from pyspark.sql import DataFrame

from swapshelf.operators.frames import aggregate, look_up, get_shuffle_partitions
from swapshelf.operators.running import RunningAggregate, with_running_aggregates
from swapshelf.sources.scratch import materialize, materialize_with_metric

SETS_PER_SALT = 1_000


def similar_sets(
    entries: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find set pairs with Jaccard similarity >= `threshold` in distinct (`owner`, `item`) rows.

    Returns `owner_a` < `owner_b`, the number of `shared` items and the `similarity`.
    """
    set_sizes = aggregate(entries, ["owner"], size="count(*)").where(
        f"size >= {min_size}"
    )
    sized_entries = look_up(entries, set_sizes, "owner")
    # An item that occurs in only one set cannot overlap, so it only contributes to the set's size.
    shared_items = aggregate(sized_entries, ["item"], owners="count(*)").where(
        "owners > 1"
    )
    shared_entries, max_set_size = materialize_with_metric(
        look_up(sized_entries, shared_items, "item"), "max(size)"
    )
    ranked = materialize(
        with_running_aggregates(
            shared_entries,
            ["owner"],
            ["-owners", "item"],
            max_set_size,
            left=RunningAggregate("sum", "1"),
        )
    )

    overlaps = (
        _candidate_pairs(ranked, threshold)
        .join(shared_entries.selectExpr("owner AS small", "item"), "small")
        .join(
            shared_entries.selectExpr("owner AS large", "item"),
            ["large", "item"],
            "semi",
        )
    )
    return (
        aggregate(overlaps, ["small", "large", "sizes"], shared="count(*)")
        .where(_meets_threshold_sql("shared", "sizes", threshold))
        .selectExpr(
            "least(small, large) AS owner_a",
            "greatest(small, large) AS owner_b",
            "shared",
            "shared / (sizes - shared) AS similarity",
        )
    )


def _meets_threshold_sql(overlap: str, size_sum: str, threshold: Fraction) -> str:
    """Build a SQL predicate for Jaccard similarity >= `threshold`, using integer arithmetic."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return f"{overlap} * {numerator + denominator} >= ({size_sum}) * {numerator}"


def _candidate_pairs(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the set pairs that share a prefix item and pass the position filter."""
    num_salts_sql = f"ceil(owners / {SETS_PER_SALT})"
    smaller = ranked.where(
        _meets_threshold_sql("left", "2 * size", threshold)
    ).selectExpr(
        "item",
        f"explode(sequence(0, {num_salts_sql} - 1)) AS salt",
        "owner AS small",
        "size AS small_size",
        "left AS small_left",
    )
    in_prefix = f"left * {threshold.denominator} >= size * {threshold.numerator}"
    larger = ranked.where(in_prefix).selectExpr(
        "item",
        f"pmod(xxhash64(owner), {num_salts_sql}) AS salt",
        "owner AS large",
        "size",
        "left",
    )
    return (
        larger.repartition(get_shuffle_partitions(ranked), "item", "salt")
        .join(smaller, ["item", "salt"])
        .where("small_size < size OR (small_size = size AND small < large)")
        .where(
            _meets_threshold_sql(
                "least(left, small_left)", "size + small_size", threshold
            )
        )
        .selectExpr("small", "large", "size + small_size AS sizes")
        .distinct()
    )
