"""Add titles atomically, each with one author, category and language link."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from swapshelf import schema
from swapshelf.functions.dates import stamp
from swapshelf.functions.rules import outside_domain
from swapshelf.operators.frames import mark_matches
from swapshelf.operators.running import with_new_ids
from swapshelf.sources.dataset import Dataset
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.scratch import materialize, materialize_with_metric

_BOOK_DETAIL_COLUMNS = ("name_book", "isbn", "anotation", "publish_year")
_PARENT_TABLES = ("publishers", "categories", "authors", "languages")


def validate_additions(db: Exchange, requests: DataFrame) -> DataFrame:
    """Validate deduplicated requests, assigning each a rejection `reason` or a new `book_id`.

    If several checks fail, the first of 'category', 'language', 'author' and 'title' is reported.
    Rejected requests do not consume an id.
    """
    checked = requests.select(
        "request_id",
        *_BOOK_DETAIL_COLUMNS,
        *(f"id_{parent}" for parent in _PARENT_TABLES),
    )
    columns = checked.columns
    db = db.with_tables(
        authors=db.pruned("authors", requests.selectExpr("id_authors AS id"))
    )
    for parent in _PARENT_TABLES:
        checked = mark_matches(checked, db.ids(parent), f"in_{parent}")

    fields = [
        field for field in schema.BOOKS.fields if field.name in _BOOK_DETAIL_COLUMNS
    ]
    title_violations = [
        *(f"{field.name} IS NULL" for field in fields if field.required),
        *map(outside_domain, fields),
        "(id_publishers IS NOT NULL AND NOT in_publishers)",
    ]
    reason = f"""CASE
        WHEN NOT in_categories THEN 'category'
        WHEN NOT in_languages THEN 'language'
        WHEN NOT in_authors THEN 'author'
        WHEN {" OR ".join(title_violations)} THEN 'title'
    END AS reason"""
    validated = materialize(checked.selectExpr(*columns, reason))
    return with_new_ids(
        validated,
        "request_id",
        db.highest_id("books"),
        where="reason IS NULL",
        name="book_id",
    )


def build_addition_rows(validated: DataFrame, clock: datetime) -> dict[str, DataFrame]:
    """Build the rows to append to `books` and the three link tables for accepted requests."""
    accepted = validated.where("reason IS NULL")
    now = stamp(clock)
    titles = accepted.withColumns(
        {
            "id": col("book_id"),
            "book_count": lit(0),
            "created_at": now,
            "updated_at": now,
        }
    )
    links = {
        table.name: accepted.selectExpr("book_id AS id_books", table.key[1])
        for table in schema.LINK_TABLES
    }
    return {"books": titles.select(schema.BOOKS.columns), **links}


def write_additions(dataset: Dataset, requests: DataFrame, clock: datetime) -> None:
    """Validate deduplicated requests, append accepted rows, and log outcomes and rejections."""
    validated, added_count = materialize_with_metric(
        validate_additions(dataset.tables, requests), "count(book_id)"
    )
    rejected = validated.where("reason IS NOT NULL").drop("book_id")
    dataset.write(
        append=build_addition_rows(validated, clock) if added_count else {},
        log={
            "addition_outcomes": validated.drop("isbn", "anotation"),
            "refused_additions": rejected,
        },
    )
