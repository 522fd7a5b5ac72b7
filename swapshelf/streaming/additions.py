"""Streaming ingestion of new titles into the catalog."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swapshelf.catalog.additions import write_additions
from swapshelf.operators.frames import aggregate
from swapshelf.schema import DEFAULT_CLOCK, FEEDS
from swapshelf.sources.dataset import Dataset
from swapshelf.streaming.runner import CATCH_UP, Feed, Pace


def stream_add_books(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = CATCH_UP,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Insert requested titles with author, category and language links; return all added titles."""
    feed = Feed(spark, source, "catalog_requests", target, pace)
    requests = feed.rows.where("op = 'add_book'").dropDuplicates(["request_id"])
    db = feed.run("additions", requests, partial(_add_batch, clock=clock))
    ddl = f"{FEEDS['catalog_requests']}, book_id bigint"
    link_columns = ("id_authors", "id_categories", "id_languages")
    additions = db.get("addition_outcomes", ddl).selectExpr(
        "book_id AS id_books",
        "request_id",
        f"struct({', '.join(link_columns)}) AS asked",
    )
    # Existing links may reference a book id before it is assigned, so return only requested links.
    links = aggregate(
        db["books_links"].join(additions, "id_books"),
        ["id_books"],
        **{
            name: f"min({name}) FILTER (WHERE {name} = asked.{name})"
            for name in link_columns
        },
    )
    added_books = additions.join(
        db.books.withColumnRenamed("id", "id_books"), "id_books"
    )
    return added_books.join(links, "id_books", "left").selectExpr(
        "id_books AS book_id",
        "request_id",
        "name_book",
        "publish_year",
        "id_publishers",
        *link_columns,
    )


def _add_batch(dataset: Dataset, calls: DataFrame, clock: datetime) -> None:
    """Apply one micro-batch of `add_book` requests.

    Reads only the buckets for the batch's authors and request ids. The last id is already known.
    """
    dataset.claim("stream_add_books", "add_book requests")
    dataset.bucket("authors", "id")
    dataset.bucket_applied("catalog_requests")
    write_additions(dataset, dataset.take("catalog_requests", calls), clock)
