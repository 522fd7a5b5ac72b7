"""Detect duplicate titles in the catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, trim, when

from swapshelf.functions.isbn import to_isbn13, normalize_isbn, isbn_status
from swapshelf.functions.text import collation_key
from swapshelf.operators.components import connected_components
from swapshelf.operators.edit_distance import find_similar_texts
from swapshelf.operators.frames import aggregate, look_up, get_shuffle_partitions
from swapshelf.schema import UNTITLED
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.scratch import materialize


def audit_isbns(db: Exchange) -> DataFrame:
    """Return each title's ISBN `status` and, if valid, its `isbn13` and how many `titles` share it."""
    audited = (
        db.books.select("id", normalize_isbn("isbn").alias("bare"))
        .withColumn("status", isbn_status("bare"))
        .withColumn("isbn13", when(expr("status = 'valid'"), to_isbn13("bare")))
    )
    isbn_counts = aggregate(audited, ["isbn13"], titles="count(*)")
    return look_up(audited, isbn_counts, "isbn13", "left").select(
        "id", "status", "isbn13", "titles"
    )


def _get_title_names_by_author(db: Exchange) -> DataFrame:
    links = db.links("id_authors").withColumnRenamed("id_books", "id")
    return (
        db.books.where("name_book IS NOT NULL")
        .select("id", "name_book")
        .join(links, "id")
    )


def find_misspelled_pairs(db: Exchange) -> DataFrame:
    """Find same-author title pairs whose names have a case-insensitive edit distance of 1 or 2.

    Spellings are deduplicated first, so each is compared once even if several titles share it.
    """
    titles = materialize(
        _get_title_names_by_author(db).selectExpr(
            "id_authors AS scope", "lower(name_book) AS text", "id"
        )
    )
    spellings = (
        titles.drop("id")
        .repartition(get_shuffle_partitions(titles), "scope", "text")
        .distinct()
    )
    return (
        find_similar_texts(spellings)
        .join(titles.toDF("scope", "text_a", "one"), ["scope", "text_a"])
        .join(titles.toDF("scope", "text_b", "other"), ["scope", "text_b"])
        .selectExpr(
            "least(one, other) AS id_a", "greatest(one, other) AS id_b", "distance"
        )
        .distinct()
    )


def cluster_duplicate_titles(db: Exchange) -> DataFrame:
    """Cluster titles into connected components, matching on ISBN or on author and name."""
    by_isbn = db.books.select("id", normalize_isbn("isbn").alias("isbn"))
    by_name = (
        _get_title_names_by_author(db)
        .select("id", "id_authors", collation_key(trim("name_book")).alias("name"))
        .where(col("name") != collation_key(lit(UNTITLED)))
    )
    edges = _build_edges_to_min_id(by_isbn, ["isbn"]).unionByName(
        _build_edges_to_min_id(by_name, ["id_authors", "name"])
    )
    clusters = connected_components(edges).withColumnRenamed("node", "id")
    return db.books.join(clusters, "id", "left").selectExpr(
        "id",
        "coalesce(component, id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def _build_edges_to_min_id(titles: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build one edge from each title with a duplicate key to the minimum id for that key."""
    duplicate_keys = aggregate(titles, key, lowest="min(id)", titles="count(*)").where(
        "titles > 1"
    )
    return look_up(titles, duplicate_keys, list(key)).selectExpr(
        "id AS a", "lowest AS b"
    )
