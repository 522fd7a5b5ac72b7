"""Streaming alerts for members when a title on their wishlist is donated."""

from pyspark.sql import DataFrame, SparkSession

from swapshelf.functions.dates import descending_time_sql
from swapshelf.operators.frames import max_group_size, union_all
from swapshelf.operators.running import RunningAggregate, with_running_aggregates
from swapshelf.sources.dataset import Dataset
from swapshelf.sources.scratch import materialize
from swapshelf.streaming.runner import CATCH_UP, Feed, Pace

_ALERTS_SCHEMA = (
    "id_users bigint, id_books bigint, seq bigint, requested_at timestamp_ntz"
)


def stream_wish_alerts(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append one row to `wish_alerts` per wish when the first matching donation arrives."""
    feed = Feed(spark, source, "stock_requests", target, pace)
    donations = feed.rows.where("op = 'donate' AND id_books IS NOT NULL")
    db = feed.run("wish_alerts", donations, _emit_alerts)
    return db.get("wish_alerts", _ALERTS_SCHEMA)


def _emit_alerts(dataset: Dataset, donations: DataFrame) -> None:
    """Append new alerts, reading only the wishlist and alert buckets for the donated titles."""
    dataset.bucket("users_wishlists", "id_books")
    dataset.bucket("wish_alerts", "id_books", ddl=_ALERTS_SCHEMA)
    db = dataset.tables
    book_ids = donations.select("id_books")
    wish_key = ["id_users", "id_books"]
    wishes = db.rows_for("users_wishlists", book_ids).where("wish_count > 0")
    existing_alerts = db.rows_for("wish_alerts", book_ids)
    pending = (
        wishes.select(*wish_key, "created_at")
        .distinct()
        .join(existing_alerts, wish_key, "anti")
    )
    dataset.append("wish_alerts", first_donations(pending, donations.distinct()))


def first_donations(wishes: DataFrame, donations: DataFrame) -> DataFrame:
    """Match each wish to the lowest-seq donation at or after it, excluding the member's own.

    Popular titles have many wishes and many donations, so running aggregates replace a
    many-to-many join. Each title's events are scanned newest first. A wish takes the lowest-seq
    donation so far or, if that is the member's own, the lowest from any other donor. This runner-up
    is the running minimum of the donations outranked by one from a different donor.
    """
    donation_events = donations.selectExpr(
        "id_books",
        "requested_at AS at",
        "(seq, requested_at, id_users AS donor) AS offer",
    )
    wish_events = wishes.selectExpr("id_books", "created_at AS at", "id_users")
    events = materialize(union_all([donation_events, wish_events]))
    order_by = ["at IS NULL", descending_time_sql("at"), "id_users", "offer.seq"]
    max_group_rows = max_group_size(events, ["id_books"])

    with_best = with_running_aggregates(
        events,
        ["id_books"],
        order_by,
        max_group_rows,
        best=RunningAggregate("min", "offer", True),
    )
    donors_differ = (
        "offer IS NOT NULL AND best IS NOT NULL AND NOT offer.donor <=> best.donor"
    )
    runner_up_agg = RunningAggregate(
        "min", f"IF({donors_differ}, greatest(offer, best), NULL)"
    )
    return (
        with_running_aggregates(
            materialize(with_best),
            ["id_books"],
            order_by,
            max_group_rows,
            runner_up=runner_up_agg,
        )
        .selectExpr(
            "id_users",
            "id_books",
            "IF(best.donor = id_users, runner_up, best) AS found",
        )
        .where("id_users IS NOT NULL AND found IS NOT NULL")
        .select("id_users", "id_books", "found.seq", "found.requested_at")
    )
