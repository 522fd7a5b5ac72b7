"""Single-table queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from swapshelf.functions.dates import stamp
from swapshelf.functions.ratings import corrected_score, legacy_score
from swapshelf.functions.text import person_name
from swapshelf.schema import DEFAULT_CLOCK, LEDGER, UNTITLED
from swapshelf.sources.dataset import open_exchange


def read_table(spark: SparkSession, source: str, table: str = LEDGER.name) -> DataFrame:
    """Read one of the fourteen tables declared in the schema."""
    return open_exchange(spark, source).declared(table)


def shelf_labels(spark: SparkSession, source: str) -> DataFrame:
    """Build a label for each title, with a null shelf mark for desk staff to fill in."""
    return open_exchange(spark, source).books.selectExpr(
        "id AS title_id",
        "name_book AS title",
        "nullif(publish_year, 0) AS published",
        "CAST(NULL AS string) AS shelf_mark",
    )


def citations(spark: SparkSession, source: str) -> DataFrame:
    """Format each title's name, year and ISBN as a citation; null if any of them is missing."""
    citation = (
        "concat(name_book, ' (', nullif(publish_year, 0), '), ISBN ', nullif(isbn, ''))"
    )
    return open_exchange(spark, source).books.selectExpr(
        "id", f"{citation} AS citation"
    )


def recent_titles_running_low(
    spark: SparkSession, source: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """List named titles published in the last ten years with a cached `book_count` below two."""
    is_recent = f"publish_year > {clock.year - 10} AND publish_year <= {clock.year}"
    return (
        open_exchange(spark, source)
        .books.where(f"{is_recent} AND book_count < 2 AND name_book <> '{UNTITLED}'")
        .select("id", "name_book", "publish_year", "book_count")
    )


def copies_awaiting_pickup(spark: SparkSession, source: str) -> DataFrame:
    """List the reserved copies that are still on hand."""
    ledger = open_exchange(spark, source).ledger
    awaiting_pickup = ledger.where("reserved_by IS NOT NULL AND received_by IS NULL")
    return awaiting_pickup.select("id", "id_books", "reserved_by")


def open_reservations(spark: SparkSession, source: str) -> DataFrame:
    """List reservations still charged to a member, even if the copy was issued to someone else."""
    is_open = "reserved_by IS NOT NULL AND (received_by IS NULL OR received_by <> reserved_by)"
    copies = open_exchange(spark, source).history
    return copies.where(is_open).select("id", "reserved_by", "received_by")


def days_on_shelf(
    spark: SparkSession, source: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Compute the number of full days each on-hand copy has been in stock as of `clock`."""
    return (
        open_exchange(spark, source)
        .ledger.where("received_by IS NULL")
        .withColumn("counted_at", stamp(clock))
        .selectExpr(
            "id",
            "counted_at",
            "(counted_at - registred_at) DIV INTERVAL '1' DAY AS days",
        )
    )


def favourable_votes(spark: SparkSession, source: str) -> DataFrame:
    """List the votes with a 'Good' or 'Perfect' rating."""
    return (
        open_exchange(spark, source)
        .votes("rating")
        .where("rating IN ('Good', 'Perfect')")
    )


def scored_votes(spark: SparkSession, source: str) -> DataFrame:
    """Return each vote's score on the legacy and corrected scales."""
    scores = {"legacy_score": legacy_score(), "corrected_score": corrected_score()}
    return open_exchange(spark, source).votes("rating").withColumns(scores)


def newest_members_first(spark: SparkSession, source: str) -> DataFrame:
    """List all members by registration time, newest first."""
    users = open_exchange(spark, source).users.orderBy(desc("registred_at"), "id")
    return users.select("id", person_name().alias("user_name"))
