"""Title recommendations based on category affinity and recent popularity.

A `shelf` is a candidate pool: one per category, plus a global one with all titles. A title's
`share` of a shelf reflects its recency-weighted popularity, and a member's affinity (`liking`) for
a shelf reflects their interactions with it. A title's score is the maximum product of the two
across its shelves.

Within a shelf, a member's best recommendations are therefore its top-ranked unseen titles. Scanning
each shelf only to that depth yields the exact top k without scoring every member-title pair.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from swapshelf.functions.dates import recency_weight, stamp
from swapshelf.operators.frames import aggregate, look_up, top_per_group, union_all
from swapshelf.operators.running import RunningAggregate, with_running_aggregates
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.scratch import materialize

HALF_LIFE_DAYS = 180
# Every member's affinity for the global shelf, as an equivalent number of interactions.
GLOBAL_PRIOR_WEIGHT = 2

_ALL_TITLES = -1
_PAGE_SIZE = 1_024


def first_interactions(db: Exchange) -> DataFrame:
    """Return when each existing member first wished for, voted on or took each existing title."""
    interactions = union_all(
        df.toDF("id_users", "id_books", "met_at")
        for df in (
            db["users_wishlists"].select("id_users", "id_books", "created_at"),
            db["books_rating"].select("id_users", "id_books", "created_at"),
            db.history.select("received_by", "id_books", "updated_at"),
        )
    )
    return (
        aggregate(interactions.dropna(), ["id_users", "id_books"], met_at="min(met_at)")
        .transform(look_up, db.ids("users"), "id_users")
        .transform(look_up, db.ids("books"), "id_books")
    )


def recommend(db: Exchange, cutoff: datetime, top_k: int) -> DataFrame:
    """Return the `top_k` unseen titles for each member with an interaction before `cutoff`."""
    interactions = materialize(
        first_interactions(db).where(col("met_at") < stamp(cutoff))
    )
    shelf_scores = materialize(_score_titles_by_shelf(db, interactions, cutoff))
    ranked = with_running_aggregates(
        shelf_scores,
        ["shelf"],
        ["-appeal", "id_books"],
        depth=RunningAggregate("sum", "1"),
    )
    ranked = look_up(
        ranked, aggregate(shelf_scores, ["shelf"], total="sum(appeal)"), "shelf"
    )
    title_shares = materialize(
        ranked.selectExpr("shelf", "depth", "id_books", "appeal / (total + 1) AS share")
    )

    candidates = (
        _candidate_depths(
            look_up(interactions, shelf_scores, "id_books"), title_shares, top_k
        )
        .join(title_shares, ["shelf", "depth"])
        .where("liking * share >= score_to_beat")
    )
    scored = aggregate(
        candidates, ["id_users", "id_books"], score="max(liking * share)"
    )
    unseen = scored.join(interactions, ["id_users", "id_books"], "anti")
    top_titles = top_per_group(unseen, ["id_users"], [desc("score"), "id_books"], top_k)
    return top_titles.select("id_users", "place", "id_books", "score")


def _score_titles_by_shelf(
    db: Exchange, interactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each title's membership weight (`part`) and popularity (`appeal`) per shelf."""
    links = (
        db["books_links"]
        .where("id_categories >= 0")
        .select("id_books", "id_categories")
    )
    links = links.distinct()
    link_weights = links.join(
        aggregate(links, ["id_books"], part="1 / count(*)"), "id_books"
    )
    memberships = union_all(
        [
            link_weights.join(db.ids("books"), "id_books").withColumnRenamed(
                "id_categories", "shelf"
            ),
            db.ids("books").selectExpr(
                "id_books", f"{_ALL_TITLES}L AS shelf", "1D AS part"
            ),
        ]
    )
    weighted = interactions.withColumn(
        "weight", recency_weight("met_at", as_of, HALF_LIFE_DAYS)
    )
    popularity = aggregate(weighted, ["id_books"], popularity="sum(weight)")
    return memberships.join(popularity, "id_books", "left").selectExpr(
        "shelf",
        "id_books",
        "part",
        "round(part * coalesce(popularity, 0), 6) AS appeal",
    )


def _candidate_depths(
    interactions: DataFrame, title_shares: DataFrame, top_k: int
) -> DataFrame:
    """Generate candidate ranks per member and shelf, in pages to bound the row size.

    A shelf with enough titles can supply a member's entire top k, so its score at the maximum
    depth (`reach`) is a lower bound (`score_to_beat`) for candidates from all their shelves.
    """
    affinities = aggregate(
        interactions,
        ["id_users", "shelf"],
        liking=f"IF(shelf = {_ALL_TITLES}, {GLOBAL_PRIOR_WEIGHT}, sum(part))",
        reach=f"count(*) + {top_k}",
    )
    shares_by_depth = title_shares.selectExpr("shelf", "depth AS reach", "share")
    threshold = (
        "max(liking * coalesce(share, 0)) OVER (PARTITION BY id_users) AS score_to_beat"
    )
    depths = f"explode(sequence(page, least(page + {_PAGE_SIZE - 1}, reach))) AS depth"
    return (
        affinities.join(shares_by_depth, ["shelf", "reach"], "left")
        .selectExpr("*", threshold)
        .selectExpr("*", f"explode(sequence(1, reach, {_PAGE_SIZE})) AS page")
        .selectExpr("id_users", "shelf", "liking", "score_to_beat", depths)
    )
