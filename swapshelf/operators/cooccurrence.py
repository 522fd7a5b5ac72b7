"""Exact co-occurrence counts of item pairs across baskets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from swapshelf.operators.frames import (
    aggregate,
    look_up,
    mark_matches,
    get_shuffle_partitions,
    top_per_group,
)
from swapshelf.sources.scratch import materialize

LARGE_BASKET_THRESHOLD = 32
TILE_SIZE = 256


def frequent_pairs(
    entries: DataFrame,
    min_support: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find item pairs in at least `min_support` baskets, given distinct (`basket`, `item`) rows.

    Returns `item_a` < `item_b`, their co-occurrence count as `together`, and each item's basket
    count as `baskets_a` and `baskets_b`.

    Generating every pair in a large basket is quadratic, and few of them are frequent. Instead,
    infrequent items are pruned first, and each item is deferred in up to `min_support` - 1 of its
    largest baskets. A frequent pair is still generated from its smallest shared basket, and its
    count is then completed by lookups in the deferred baskets.
    """
    frequent_items = aggregate(entries, ["item"], baskets="count(*)").where(
        f"baskets >= {min_support}"
    )
    frequent_entries = look_up(entries, frequent_items, "item")
    frequent_entries = materialize(
        look_up(
            frequent_entries,
            aggregate(frequent_entries, ["basket"], size="count(*)"),
            "basket",
        )
    )

    large_basket_entries = frequent_entries.where(f"size > {large_basket_threshold}")
    deferred = top_per_group(
        large_basket_entries, ["item"], [desc("size"), "basket"], min_support - 1
    )
    pairs = _generate_tiled_pairs(
        frequent_entries.join(deferred, ["basket", "item"], "anti")
    )
    partial_counts = aggregate(pairs, ["item_a", "item_b"], met="count(*)")

    deferred_baskets = aggregate(deferred, ["item"], held="collect_list(basket)")
    item_stats = (
        frequent_entries.select("item", "baskets")
        .distinct()
        .join(deferred_baskets, "item", "left")
    )
    max_missed_sql = (
        "IF(held_a IS NULL OR held_b IS NULL, 0, least(size(held_a), size(held_b)))"
    )
    pair_columns = ["item_a", "item_b", "baskets_a", "baskets_b"]
    candidates = (
        look_up(
            partial_counts, item_stats.toDF("item_a", "baskets_a", "held_a"), "item_a"
        )
        .transform(look_up, item_stats.toDF("item_b", "baskets_b", "held_b"), "item_b")
        .where(f"met + {max_missed_sql} >= {min_support}")
        .selectExpr(
            *pair_columns, "met", "explode_outer(array_union(held_a, held_b)) AS basket"
        )
    )
    for side in "ab":
        basket_items = large_basket_entries.selectExpr("basket", f"item AS item_{side}")
        candidates = mark_matches(candidates, basket_items, f"holds_{side}")
    pair_counts = aggregate(
        candidates, pair_columns, together="max(met) + count_if(holds_a AND holds_b)"
    )
    return pair_counts.where(f"together >= {min_support}")


def _generate_tiled_pairs(entries: DataFrame) -> DataFrame:
    """Generate each basket's item pairs, using square tiles to distribute the work across tasks."""
    num_blocks_sql = f"ceil(size / {TILE_SIZE})"
    replicated = entries.selectExpr(
        "basket",
        "item",
        f"pmod(xxhash64(item), {num_blocks_sql}) AS own",
        f"explode(sequence(0, {num_blocks_sql} - 1)) AS other",
    ).selectExpr("*", "least(own, other) AS low", "greatest(own, other) AS high")
    tile_key = ["basket", "low", "high"]
    # Tiles have small inputs but large outputs, so their partitions must not be coalesced.
    tiles = aggregate(
        replicated.repartition(get_shuffle_partitions(entries), *tile_key),
        tile_key,
        down="collect_list(IF(own = low, item, NULL))",
        across="collect_list(IF(own = high, item, NULL))",
    )
    return (
        tiles.selectExpr("low = high AS diagonal", "across", "explode(down) AS one")
        .selectExpr("diagonal", "one", "explode(across) AS other")
        .where("NOT diagonal OR one < other")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
    )
