"""Wishlist analytics: copy allocation, co-occurrence and similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame

from swapshelf.ledger.balances import compute_member_accounts, shelf_counts
from swapshelf.operators.cooccurrence import frequent_pairs
from swapshelf.operators.frames import aggregate, look_up, mark_matches
from swapshelf.operators.matching import grant_in_order
from swapshelf.operators.set_similarity import similar_sets
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.scratch import materialize


def allocate_copies(db: Exchange) -> DataFrame:
    """Allocate available copies to the oldest affordable wishes; return each wish's `outcome`."""
    stock = shelf_counts(db.ledger).selectExpr("id_books", "free_copies AS quota_a")
    budgets = compute_member_accounts(db).selectExpr(
        "id_users", "balance - reserved AS quota_b"
    )
    requests = materialize(
        db.wishes("wish_count", "created_at")
        .where("wish_count > 0")
        .transform(look_up, stock, "id_books", "left")
        .transform(look_up, budgets, "id_users", "left")
        .selectExpr(
            "id_books AS a",
            "id_users AS b",
            "(created_at IS NULL AS undated, created_at, id_users, id_books) AS turn",
            "coalesce(quota_a, 0) AS quota_a",
            "coalesce(quota_b, 0) AS quota_b",
        )
    )
    flagged_requests = mark_matches(requests, grant_in_order(requests), "granted")
    grants_per_title = aggregate(
        flagged_requests.where("granted"),
        ["a"],
        grants="count(*)",
        last_grant="max(turn)",
    )
    return look_up(flagged_requests, grants_per_title, "a", "left").selectExpr(
        "b AS id_users",
        "a AS id_books",
        """CASE WHEN granted THEN 'granted'
            WHEN quota_a = 0 OR (grants = quota_a AND last_grant < turn) THEN 'no_copy'
            ELSE 'no_points' END AS outcome""",
    )


def find_wishlist_cooccurrences(db: Exchange, min_members: int = 3) -> DataFrame:
    """Find title pairs on at least `min_members` wishlists, with their confidence and lift."""
    wishlist_count = (
        db["users_wishlists"].selectExpr("count(DISTINCT id_users)").scalar()
    )
    pairs = frequent_pairs(db.wishes().toDF("basket", "item"), min_members)
    return pairs.withColumn("all_lists", wishlist_count).selectExpr(
        "item_a AS id_a",
        "item_b AS id_b",
        "together AS members",
        "together / baskets_a AS confidence",
        "double(together) * all_lists / (double(baskets_a) * baskets_b) AS lift",
    )


def find_similar_wishlists(
    db: Exchange, threshold: Fraction = Fraction(3, 5), min_titles: int = 5
) -> DataFrame:
    """Find all member pairs whose wishlists have a Jaccard similarity of at least `threshold`."""
    pairs = similar_sets(db.wishes().toDF("owner", "item"), threshold, min_titles)
    return pairs.toDF("user_a", "user_b", "shared_titles", "similarity")
