"""Aggregate queries: counts, sums, means and lists per member, title and author."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, desc, expr

from swapshelf.functions.dates import age_in_years
from swapshelf.functions.ratings import corrected_score, rounded_mean
from swapshelf.functions.text import collation_key, person_name, concat_sorted_distinct
from swapshelf.operators.frames import aggregate, look_up
from swapshelf.schema import DEFAULT_CLOCK
from swapshelf.sources.dataset import open_exchange
from swapshelf.sources.exchange import Exchange


def donations_per_donor(spark: SparkSession, source: str) -> DataFrame:
    """Count total, catalogued and issued copies per donor. A null donor is anonymous."""
    return aggregate(
        open_exchange(spark, source).history,
        ["received_from"],
        copies="count(*)",
        catalogued="count(id_books)",
        taken="count(received_by)",
    )


def top_donors(spark: SparkSession, source: str, count: int = 20) -> DataFrame:
    """List the members who donated the most copies, breaking ties by lowest id."""
    known_donors = donations_per_donor(spark, source).where("received_from IS NOT NULL")
    top_ranked = known_donors.orderBy(desc("copies"), "received_from").limit(count)
    return top_ranked.select("received_from", "copies")


def copies_wanted_per_member(spark: SparkSession, source: str) -> DataFrame:
    """Sum the requested copies on each member's wishlist; null if every `wish_count` is null."""
    wishes = open_exchange(spark, source).wishes("wish_count")
    return aggregate(wishes, ["id_users"], wanted="sum(wish_count)")


def copies_per_wish(spark: SparkSession, source: str) -> DataFrame:
    """Compute each title's mean requested copies per wishlist entry, to two decimal places."""
    wishes = open_exchange(spark, source).wishes("wish_count")
    mean_hundredths = rounded_mean(expr("wish_count * 100L"))
    return wishes.groupBy("id_books").agg(
        (mean_hundredths / 100).alias("copies_per_wish")
    )


def voter_generosity(spark: SparkSession, source: str) -> DataFrame:
    """Compute each voter's mean corrected score, ignoring votes without a valid rating label."""
    votes = open_exchange(spark, source).votes("rating")
    return votes.groupBy("id_users").agg(avg(corrected_score()).alias("mean_score"))


def _get_linked_names(db: Exchange, table: str) -> DataFrame:
    """Return `id_books` with the id and name of each linked category or language."""
    join_key = f"id_{table}"
    return look_up(
        db.links(join_key),
        db.declared(table).withColumnRenamed("id", join_key),
        join_key,
    )


def languages_per_title(spark: SparkSession, source: str) -> DataFrame:
    """List the languages of each title, excluding titles with none."""
    title_languages = _get_linked_names(open_exchange(spark, source), "languages")
    languages = concat_sorted_distinct("name_language", per="id_languages")
    return title_languages.groupBy("id_books").agg(languages.alias("languages"))


def publishers_per_author(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct publisher names for each author."""
    db = open_exchange(spark, source)
    titles = db.books.selectExpr("id AS id_books", "id_publishers AS id")
    author_titles = look_up(db.links("id_authors"), titles, "id_books")
    author_publishers = author_titles.join(db.declared("publishers"), "id")
    publishers = concat_sorted_distinct("name_publisher", per="name_publisher")
    return author_publishers.groupBy("id_authors").agg(publishers.alias("publishers"))


def author_ranges(spark: SparkSession, source: str) -> DataFrame:
    """List each author's categories, with the languages of the author's titles in each category."""
    db = open_exchange(spark, source)
    author_categories = (
        db.links("id_authors")
        .transform(look_up, _get_linked_names(db, "categories"), "id_books")
        .transform(look_up, _get_linked_names(db, "languages"), "id_books")
        .groupBy("id_authors", "id_categories", "name_category")
        .agg(
            concat_sorted_distinct("name_language", per="id_languages").alias(
                "languages"
            )
        )
    )
    item = expr("concat(name_category, ' (', languages, ')')")
    category_list = concat_sorted_distinct(item, per="id_categories", separator="; ")
    return author_categories.groupBy("id_authors").agg(category_list.alias("shelves"))


def titles_per_year(spark: SparkSession, source: str) -> DataFrame:
    """Count titles per publication year, with a grand total."""
    year_rollup = open_exchange(spark, source).books.rollup("publish_year")
    return year_rollup.agg(
        expr("grouping(publish_year) = 1 AS is_total"), expr("count(*) AS titles")
    )


def coauthored_titles(spark: SparkSession, source: str) -> DataFrame:
    """List the titles that are linked to more than one author."""
    links = open_exchange(spark, source).links("id_authors")
    return aggregate(links, ["id_books"], authors="count(*)").where("authors > 1")


def commenters(spark: SparkSession, source: str) -> DataFrame:
    """Return the name, email and comment count of each member who has commented."""
    db = open_exchange(spark, source)
    counts = aggregate(
        db.comments.selectExpr("id_users AS id"), ["id"], comments="count(*)"
    )
    users_with_counts = db.users.join(counts, "id")
    return users_with_counts.select(
        "id", person_name().alias("user_name"), "e_mail", "comments"
    )


def family_names(spark: SparkSession, source: str) -> DataFrame:
    """Count members per last name, ignoring case and accents.

    Each group is labelled with the spelling that sorts first.
    """
    users = open_exchange(spark, source).users.where("last_name IS NOT NULL")
    key = collation_key("last_name").alias("name_key")
    return aggregate(users, [key], last_name="min(last_name)", members="count(*)").drop(
        "name_key"
    )


def members_per_age(
    spark: SparkSession, source: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Count members by age in completed years; the age is null if the birth date is unknown."""
    age = age_in_years("date_of_birth", clock).alias("age")
    return aggregate(open_exchange(spark, source).users, [age], members="count(*)")
