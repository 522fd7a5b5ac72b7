"""The standard reports. Facts are pre-aggregated per title before any join that could fan out."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from swapshelf.catalog.ratings import author_ratings, title_ratings
from swapshelf.catalog.views import build_author_lists, get_author_names
from swapshelf.functions.dates import age_in_years
from swapshelf.functions.text import collation_key, person_name
from swapshelf.operators.frames import aggregate, look_up
from swapshelf.sources.exchange import Exchange


def _sum_by_publisher_name(db: Exchange, amounts: DataFrame) -> DataFrame:
    """Sum `amount` by publisher name, ignoring case and accents."""
    publishers = db.declared("publishers").withColumnRenamed("id", "id_publishers")
    return aggregate(
        publishers.join(amounts, "id_publishers", "left"),
        [collation_key("name_publisher").alias("name_key")],
        name_publisher="min(name_publisher)",
        total_books="coalesce(sum(amount), 0)",
    ).drop("name_key")


def titles_per_publisher(db: Exchange) -> DataFrame:
    """Count titles per publisher name, ordered by count descending."""
    title_counts = aggregate(db.books, ["id_publishers"], amount="count(*)")
    return _sum_by_publisher_name(db, title_counts).orderBy(
        desc("total_books"), "name_publisher"
    )


def stock_per_publisher(db: Exchange) -> DataFrame:
    """Count all copies ever donated per publisher name, with a grand total (null name) first."""
    copies = aggregate(db.history, [expr("id_books AS id")], copies="count(*)")
    amounts = aggregate(
        db.books.join(copies, "id"), ["id_publishers"], amount="sum(copies)"
    )
    return (
        _sum_by_publisher_name(db, amounts)
        .rollup("name_publisher")
        .agg(expr("sum(total_books) AS total_books"))
        .orderBy(collation_key("name_publisher"))
    )


def members_without_wishes(db: Exchange) -> DataFrame:
    """Return members with no wishlist entries, ordered by last name."""
    wishlist_user_ids = db["users_wishlists"].selectExpr("id_users AS id").distinct()
    return (
        db.users.join(wishlist_user_ids, "id", "anti")
        .orderBy(collation_key("last_name"), "id")
        .select(person_name().alias("user_name"), expr("id AS user_id"))
    )


def empty_categories(db: Exchange) -> DataFrame:
    """Return categories that are not referenced by any link."""
    linked_ids = db["books_links"].selectExpr("id_categories AS id").distinct()
    return (
        db.declared("categories")
        .join(linked_ids, "id", "anti")
        .select("name_category", "id")
    )


def duplicate_titles(db: Exchange) -> DataFrame:
    """Return titles with duplicate names (ignoring case and accents), along with their authors."""
    titles = db.books.select(
        "id", "name_book", collation_key("name_book").alias("name_key")
    )
    duplicate_names = aggregate(titles, ["name_key"], titles="count(*)").where(
        "titles > 1"
    )
    return (
        look_up(titles, duplicate_names, "name_key", "semi")
        .join(
            build_author_lists(db, merge_namesakes=True).toDF("id", "authors"),
            "id",
            "left",
        )
        .orderBy("name_key", "id")
        .select("id", "name_book", "authors")
    )


def _top_categories(
    db: Exchange, title_totals: DataFrame, total_col: str, limit: int
) -> DataFrame:
    """Return the top categories by the sum of their titles' `amount`, breaking ties by lower id."""
    linked = title_totals.join(db.links("id_categories"), "id_books")
    totals = aggregate(
        linked, [expr("id_categories AS id")], **{total_col: "sum(amount)"}
    )
    return (
        db.declared("categories")
        .join(totals, "id")
        .orderBy(desc(total_col), "id")
        .limit(limit)
    )


def top_wished_categories(db: Exchange, limit: int = 3) -> DataFrame:
    """Return the top categories by wishlisted copies. Titles count in full in every linked one."""
    demand = aggregate(db.wishes("wish_count"), ["id_books"], amount="sum(wish_count)")
    return _top_categories(
        db, demand.join(db.ids("books"), "id_books", "semi"), "total", limit
    )


def most_commented_categories(db: Exchange, limit: int = 1) -> DataFrame:
    """Return the top categories by number of comments on their titles."""
    comment_counts = aggregate(db.comments, ["id_books"], amount="count(*)")
    return _top_categories(db, comment_counts, "total_comments", limit)


def young_reader_demand(
    db: Exchange, clock: datetime, age_limit: int = 40, threshold: int = 1
) -> DataFrame:
    """Return titles with more than `threshold` copies wishlisted by members under `age_limit`."""
    young_members = db.users.where(age_in_years("date_of_birth", clock) < age_limit)
    young_members = young_members.selectExpr("id AS id_users")
    wishes = look_up(db.wishes("wish_count"), young_members, "id_users", "semi")
    return (
        aggregate(wishes, ["id_books"], total="sum(wish_count)")
        .where(f"total > {threshold}")
        .join(db.books.selectExpr("id AS id_books", "name_book"), "id_books")
        .join(build_author_lists(db), "id_books", "left")
        .selectExpr("id_books AS id", "name_book", "author", "total")
        .orderBy(desc("total"), "id")
    )


def top_rated_authors(db: Exchange, limit: int = 1, scale: str = "legacy") -> DataFrame:
    """Return the top authors by mean title rating, on the 'legacy' or 'corrected' scale."""
    return (
        author_ratings(db.links("id_authors"), title_ratings(db.votes("rating")), scale)
        .join(get_author_names(db), "id_authors")
        .selectExpr("id_authors AS author_id", "name AS author_name", "total_rating")
        .orderBy(desc("total_rating"), "author_id")
        .limit(limit)
    )
