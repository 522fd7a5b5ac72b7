"""Join and lookup queries across tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swapshelf.catalog.views import (
    MEMBERS_VIEW,
    WISHLISTS_VIEW,
    get_author_names,
    register_views,
)
from swapshelf.functions.text import collation_key, person_name
from swapshelf.ledger.balances import shelf_counts, compute_title_stock
from swapshelf.operators.frames import aggregate, look_up
from swapshelf.schema import DEFAULT_CLOCK
from swapshelf.sources.dataset import open_exchange


def titles_with_publisher(spark: SparkSession, source: str) -> DataFrame:
    """List the titles that have a known publisher, with the publisher's name."""
    db = open_exchange(spark, source)
    publishers = db.declared("publishers").withColumnRenamed("id", "id_publishers")
    return db.books.join(publishers, "id_publishers").select(
        "id", "name_book", "name_publisher"
    )


def wishes_per_language(spark: SparkSession, source: str) -> DataFrame:
    """Count wishlist entries per language; a multilingual title counts in each of its languages."""
    db = open_exchange(spark, source)
    wish_counts = aggregate(db.wishes(), ["id_books"], wishes="count(*)")
    with_language = wish_counts.join(
        db.links("id_languages").toDF("id_books", "id"), "id_books"
    )
    return db.declared("languages").join(
        aggregate(with_language, ["id"], wishes="sum(wishes)"), "id"
    )


def titles_per_author(spark: SparkSession, source: str) -> DataFrame:
    """Count titles per author, including authors with no titles."""
    db = open_exchange(spark, source)
    counts = aggregate(db.links("id_authors"), ["id_authors"], titles="count(*)")
    return get_author_names(db).join(counts, "id_authors", "left").fillna(0, "titles")


def stock_per_language(spark: SparkSession, source: str) -> DataFrame:
    """Count copies on hand per language, including languages with no stock."""
    db = open_exchange(spark, source)
    stock = (
        shelf_counts(db.ledger)
        .join(db.links("id_languages").toDF("id_books", "id"), "id_books")
        .transform(aggregate, ["id"], on_hand="sum(on_hand)")
    )
    languages = stock.join(db.declared("languages"), "id", "right")
    return languages.selectExpr(
        "id", "name_language", "coalesce(on_hand, 0) AS on_hand"
    )


def titles_never_donated(spark: SparkSession, source: str) -> DataFrame:
    """List the titles for which no copy has ever been donated."""
    db = open_exchange(spark, source)
    donated_ids = db.history.selectExpr("id_books AS id").distinct()
    return db.books.join(donated_ids, "id", "anti").select("id", "name_book")


def members_sharing_an_address(spark: SparkSession, source: str) -> DataFrame:
    """List members with duplicate email addresses, ignoring case and accents."""
    users = open_exchange(spark, source).users.withColumn(
        "address", collation_key("e_mail")
    )
    duplicate_emails = aggregate(users, ["address"], members="count(*)").where(
        "members > 1"
    )
    return look_up(users, duplicate_emails, "address", "semi").select("id", "e_mail")


def donors(spark: SparkSession, source: str) -> DataFrame:
    """List the members who have donated at least one copy."""
    db = open_exchange(spark, source)
    donor_ids = db.history.selectExpr("received_from AS id").distinct()
    return db.users.join(donor_ids, "id", "semi").select(
        "id", person_name().alias("user_name")
    )


def discussion_per_title(spark: SparkSession, source: str) -> DataFrame:
    """Return each title's comment count (0 if none) and latest comment timestamp (null if none)."""
    db = open_exchange(spark, source)
    title_comments = db.comments.where(col("id_books") == col("title_id").outer())
    summary = title_comments.selectExpr(
        "struct(count(*) comments, max(created_at) last_comment_at)"
    )
    titles = db.ids("books", "title_id").withColumn("summary", summary.scalar())
    return titles.selectExpr("title_id", "inline(array(summary))")


def turnover_of_wished_titles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the fraction of copies issued for each wishlisted title that was ever in stock."""
    db = open_exchange(spark, source)
    demand = aggregate(db.wishes(), ["id_books"], wishers="count(*)")
    supply = compute_title_stock(db.history).selectExpr(
        "id_books", "copies", "issued / copies AS turnover"
    )
    return demand.join(supply, "id_books")


def spare_copies(spark: SparkSession, source: str) -> DataFrame:
    """Count surplus copies per in-stock title after allowing one copy per wishlist entry."""
    db = open_exchange(spark, source)
    demand = aggregate(db.wishes(), ["id_books"], wishers="count(*)")
    surplus_expr = "greatest(on_hand - coalesce(wishers, 0), 0) AS spare"
    stock = shelf_counts(db.ledger).join(demand, "id_books", "left")
    return stock.selectExpr("id_books", "on_hand", surplus_expr)


def titles_with_an_opinion(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct (member, title) pairs that have a vote or a comment."""
    db = open_exchange(spark, source)
    key_columns = ["id_users", "id_books"]
    return (
        db["books_rating"]
        .select(key_columns)
        .union(db.comments.select(key_columns).dropna())
        .distinct()
    )


def members_short_of_points(
    spark: SparkSession, source: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Register the views and list members whose wishlist total exceeds their cached point balance."""
    register_views(open_exchange(spark, source), clock)
    return spark.sql(f"""SELECT user_id, books_count, total_books
            FROM {MEMBERS_VIEW} JOIN {WISHLISTS_VIEW} USING (user_id)
            WHERE total_books > books_count""")
