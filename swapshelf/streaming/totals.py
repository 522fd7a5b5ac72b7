"""Streaming aggregations backed by Spark's state store. Only changed rows are upserted."""

from pyspark.sql import DataFrame, SparkSession

from swapshelf.catalog.ratings import title_ratings
from swapshelf.functions.dates import truncate_to_hour
from swapshelf.ledger.totals import build_change_entries, build_copy_entries
from swapshelf.operators.frames import aggregate, look_up
from swapshelf.schema import LEDGER
from swapshelf.sources.dataset import Dataset, to_ddl
from swapshelf.sources.scratch import materialize
from swapshelf.streaming.runner import CATCH_UP, Feed, Pace

# Change feed of ledger rows, as published by `dataset_diff`. Inserts have no `old` row, and deletes
# have no `new` row.
LEDGER_CHANGES_TABLE = f"{LEDGER.name}_changes"
_CHANGES_SCHEMA = f"old struct<{LEDGER.ddl}>, new struct<{LEDGER.ddl}>"

_CREDITS_SCHEMA = "id_books bigint, author_id bigint, rated_titles bigint, votes bigint, hundredths bigint"
_SUM_COLUMNS = ("rated_titles", "votes", "hundredths")
_AUTHOR_RATINGS_SCHEMA = "author_id bigint, rated_titles bigint, votes bigint, hundredths bigint, total_rating double"


def _run_upsert_stream(
    feed: Feed, table: str, totals: DataFrame, key: list[str]
) -> DataFrame:
    def upsert_batch(dataset: Dataset, batch_df: DataFrame) -> None:
        dataset.bucket(table, *key, ddl=to_ddl(totals))
        dataset.upsert(table, batch_df, key)

    return feed.run(table, totals, upsert_batch, "update").get(table, to_ddl(totals))


def stream_counters(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain member points and copies on hand per title in `live_counters` as ledger rows arrive.

    An ingested row may later be updated or deleted. Deliver each such change exactly once to the
    source's `books_on_stock_changes`, with its `old` and `new` row. The old row is retracted, and
    arrival order does not matter. The state holds the raw balance and only the output is floored
    at 0, so negative balances carry over.
    """
    feed = Feed(spark, source, LEDGER.name, target, pace)
    entries = build_copy_entries(feed.rows).union(
        build_change_entries(feed.follow(LEDGER_CHANGES_TABLE, _CHANGES_SCHEMA))
    )
    deltas = entries.where("account <> 'reserved'").selectExpr(
        "IF(account = 'points', 'user', 'book') AS entity", "id", "delta"
    )
    counters = aggregate(deltas, ["entity", "id"], counter="greatest(sum(delta), 0)")
    return _run_upsert_stream(feed, "live_counters", counters, ["entity", "id"])


def stream_hourly_requests(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Maintain desk request counts per hour and operation in `hourly_requests`.

    Structured Streaming does not support distinct counts, so each request is exploded into its seq,
    statement id and member id, which are deduplicated and then counted. There is no watermark,
    because a request must update its hour no matter how late it arrives.
    """
    feed = Feed(spark, source, "stock_requests", target, pace)
    distinct_ids = (
        feed.rows.withColumn("hour_start", truncate_to_hour("requested_at"))
        .selectExpr(
            "hour_start",
            "op",
            "posexplode(array(seq, statement_id, id_users)) (part, id)",
        )
        .where("id IS NOT NULL")
        .dropDuplicates()
    )
    hourly_counts = aggregate(
        distinct_ids,
        ["hour_start", "op"],
        requests="count_if(part = 0)",
        statements="count_if(part = 1)",
        members="count_if(part = 2)",
    )
    return _run_upsert_stream(
        feed, "hourly_requests", hourly_counts, ["hour_start", "op"]
    )


def stream_author_ratings(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Incrementally update `title_ratings` and `author_ratings` as votes arrive."""
    feed = Feed(spark, source, "books_rating", target, pace)
    ratings = title_ratings(feed.rows.dropDuplicates(["id_users", "id_books"]))
    db = feed.run("author_ratings", ratings, _update_author_ratings, "update")
    return (
        db.get("author_ratings", _AUTHOR_RATINGS_SCHEMA)
        .where("rated_titles > 0")
        .drop("hundredths")
    )


def _update_author_ratings(dataset: Dataset, changed_titles: DataFrame) -> None:
    """Retract each changed title's previous credits to its authors and credit its current rating.

    This avoids reading an author's other titles. Changes to author links take effect on the
    title's next vote.
    """
    dataset.bucket("books_links", "id_books")
    dataset.bucket("authors", "id")
    dataset.bucket("title_ratings", "id_books", ddl=to_ddl(changed_titles))
    dataset.bucket("rating_credits", "id_books", ddl=_CREDITS_SCHEMA)
    dataset.bucket("author_ratings", "author_id", ddl=_AUTHOR_RATINGS_SCHEMA)
    db = dataset.tables
    book_ids = changed_titles.select("id_books")

    links = (
        db.rows_for("books_links", book_ids)
        .selectExpr("id_books", "id_authors AS id")
        .dropna()
    )
    links = materialize(links.distinct())
    links = look_up(links, db.pruned("authors", links), "id", "semi")
    # Left join so a title without authors still has a row to overwrite its previous credits.
    credits = materialize(
        changed_titles.join(links, "id_books", "left").selectExpr(
            "id_books",
            "id AS author_id",
            "1L AS rated_titles",
            "votes",
            "legacy AS hundredths",
        )
    )
    retractions = db.rows_for("rating_credits", book_ids).selectExpr(
        "id_books", "author_id", *(f"-{name} AS {name}" for name in _SUM_COLUMNS)
    )
    deltas = materialize(
        _sum_by_author(credits.union(retractions).where("author_id IS NOT NULL"))
    )
    existing_totals = db.rows_for("author_ratings", deltas.select("author_id")).select(
        deltas.columns
    )
    rating_sql = "rint(try_divide(hundredths, rated_titles)) / 100 AS total_rating"
    ratings = _sum_by_author(deltas.union(existing_totals)).selectExpr("*", rating_sql)
    title_upserts = {"title_ratings": changed_titles, "rating_credits": credits}
    dataset.write(upsert={**title_upserts, "author_ratings": ratings})


def _sum_by_author(credits: DataFrame) -> DataFrame:
    return aggregate(
        credits, ["author_id"], **{name: f"sum({name})" for name in _SUM_COLUMNS}
    )
