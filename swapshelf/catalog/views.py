"""Public-facing views: member profiles, title cards, wishlists and comment sheets."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from swapshelf.functions.dates import age_in_years
from swapshelf.functions.text import (
    MALE_CODES,
    collation_key,
    person_name,
    concat_sorted_distinct,
)
from swapshelf.operators.frames import look_up, union_all
from swapshelf.sources.exchange import Exchange

# View names exposed to SQL users.
MEMBERS_VIEW = "vw_users_information"
TITLES_VIEW = "vw_books_information"
WISHLISTS_VIEW = "vw_wishlists_information"

# Display labels: "male", "female", and the two comment sheet header prefixes.
MALE = "мужской"
FEMALE = "женский"
MEMBER_CAPTION = "Пользователь: "
ID_CAPTION = "ID: "


def build_member_profiles(db: Exchange, clock: datetime) -> DataFrame:
    """Build member profiles without password hashes. Gender is female unless coded as male."""
    return db.users.select(
        expr("id AS user_id"),
        person_name().alias("user_name"),
        when(col("male").isin(*MALE_CODES), MALE).otherwise(FEMALE).alias("gender"),
        "date_of_birth",
        age_in_years("date_of_birth", clock).alias("age"),
        "e_mail",
        "books_count",
    ).orderBy("user_id")


def get_author_names(db: Exchange) -> DataFrame:
    """Return `id_authors` and `name` for each author."""
    return db.authors.select(expr("id AS id_authors"), person_name().alias("name"))


def build_author_lists(db: Exchange, merge_namesakes: bool = False) -> DataFrame:
    """Build the `author` list per `id_books` for titles linked to an existing author."""
    title_authors = look_up(db["books_links"], get_author_names(db), "id_authors")
    author_list = concat_sorted_distinct(
        "name", per="name" if merge_namesakes else "id_authors"
    )
    return title_authors.groupBy("id_books").agg(author_list.alias("author"))


def _aggregate_lists_and_sort(
    owners: DataFrame,
    entries: DataFrame,
    sort_keys: Sequence[str],
    **aggregations: Column,
) -> DataFrame:
    """Return `owners` sorted by `sort_keys`, with aggregates over the `entries` matching those keys.

    Both inputs are range-partitioned together, so their text is shuffled only once for the
    aggregation, join and sort. The aggregations must ignore nulls.
    """
    detail_columns = [name for name in owners.columns if name not in sort_keys]
    agg_exprs = (column.alias(name) for name, column in aggregations.items())
    return (
        union_all(
            [
                owners.select(*sort_keys, struct(*detail_columns).alias("_owner")),
                entries,
            ]
        )
        .repartitionByRange(*sort_keys)
        .groupBy(*sort_keys)
        .agg(collect_list("_owner").alias("_owners"), *agg_exprs)
        .select(*sort_keys, inline("_owners"), *aggregations)
        .orderBy(*sort_keys)
    )


def build_title_cards(db: Exchange) -> DataFrame:
    """Return each title with its publisher and its lists of categories, authors and languages.

    The three link types are unioned rather than joined, which avoids join fan-out and lets a
    single aggregation build all the lists.
    """
    name_lookups = {
        "category": db.declared("categories").toDF("id_categories", "name"),
        "author": get_author_names(db),
        "language": db.declared("languages").toDF("id_languages", "name"),
    }
    entries = union_all(
        db["books_links"]
        .join(lookup, lookup.columns[0])
        .selectExpr(
            "id_books AS id", f"{lookup.columns[0]} AS linked", f"name AS {link_type}"
        )
        for link_type, lookup in name_lookups.items()
    ).where("id IS NOT NULL")
    aggregations = {
        link_type: concat_sorted_distinct(link_type, "linked")
        for link_type in name_lookups
    }
    publishers = db.declared("publishers").selectExpr(
        "id AS id_publishers", "name_publisher"
    )
    detail_columns = [
        "id",
        "name_book",
        "isbn",
        "anotation",
        "publish_year",
        "name_publisher",
    ]
    titles = db.books.join(publishers, "id_publishers", "left").select(
        *detail_columns, "book_count"
    )
    cards = _aggregate_lists_and_sort(titles, entries, ["id"], **aggregations)
    return cards.select(*detail_columns, *name_lookups, "book_count")


def build_newest_title_cards(db: Exchange, count: int) -> DataFrame:
    """Build cards for the `count` titles with the highest ids, filtering before aggregation."""
    newest_titles = db.books.orderBy(desc("id")).limit(count)
    links = db["books_links"].join(
        newest_titles.selectExpr("id AS id_books"), "id_books", "semi"
    )
    return build_title_cards(
        db.with_tables(books=newest_titles, books_links=links)
    ).orderBy(desc("id"))


def build_wishlist_texts(db: Exchange) -> DataFrame:
    """Concatenate each member's wishlist into a single string, excluding titles with no author."""
    titles = db.books.selectExpr("id AS id_books", "name_book").join(
        build_author_lists(db), "id_books"
    )
    item = expr("concat(name_book, ' (', author, '): ', wish_count)")
    sort_keys = ["name_key", "user_id"]
    members = db.users.select(
        collation_key("last_name").alias("name_key"),
        expr("id AS user_id"),
        person_name().alias("user_name"),
    )
    entries = (
        db["users_wishlists"]
        .selectExpr("id_users AS user_id", "id_books", "wish_count")
        .repartition("user_id")
        .distinct()
        .join(members.select(sort_keys).repartition("user_id").distinct(), "user_id")
        .transform(look_up, titles, "id_books")
    )
    aggregations = {
        "books_information": concat_sorted_distinct(
            item, per="id_books", separator=",\n"
        ),
        "total_books": F.sum("wish_count"),
    }
    wishlists = _aggregate_lists_and_sort(members, entries, sort_keys, **aggregations)
    return wishlists.select("user_name", "user_id", *aggregations)


def build_comment_sheets(db: Exchange, member: int | None = None) -> DataFrame:
    """Return a header row and the deduplicated comments for each member, or only for `member`.

    An unknown member produces no rows.
    """
    users, comments = db.users, db.comments
    if member is not None:
        users = users.where(users["id"] == member)
        comments = comments.where(comments["id_users"] == member)
        title_ids = comments.select("id_books").distinct()
        db = db.with_tables(
            books_links=db["books_links"].join(title_ids, "id_books", "semi")
        )
    headers = users.select(
        expr("id AS user_id"),
        concat(lit(MEMBER_CAPTION), person_name()).alias("comments"),
        expr(f"concat('{ID_CAPTION}', id) AS book"),
        expr("0 AS section"),
    )
    comment_rows = (
        look_up(comments, users.selectExpr("id AS id_users"), "id_users", "semi")
        .transform(
            look_up, db.books.selectExpr("id AS id_books", "name_book"), "id_books"
        )
        .transform(look_up, build_author_lists(db), "id_books", "left")
        .selectExpr(
            "id_users AS user_id",
            "user_comment AS comments",
            "name_book AS book",
            "author AS book_author",
            "1 AS section",
        )
    )
    return (
        union_all([headers, comment_rows])
        .groupBy("user_id", "comments", "book", "book_author")
        .agg(expr("min(section) AS section"))
        .orderBy("user_id", "section", "book", "comments")
        .drop("section")
    )


def register_views(db: Exchange, clock: datetime) -> None:
    """Create or replace the member, title and wishlist temp views in the current session."""
    build_member_profiles(db, clock).createOrReplaceTempView(MEMBERS_VIEW)
    build_title_cards(db).createOrReplaceTempView(TITLES_VIEW)
    build_wishlist_texts(db).createOrReplaceTempView(WISHLISTS_VIEW)
