"""Catalogue job entry points. Each reads the export or dataset in the `source` directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from swapshelf.catalog import duplicates, merging, views
from swapshelf.catalog.additions import write_additions
from swapshelf.catalog.ratings import title_ratings
from swapshelf.ledger.balances import shelf_counts
from swapshelf.operators.running import RunningAggregate, with_running_aggregates
from swapshelf.schema import DEFAULT_CLOCK
from swapshelf.sources.dataset import Dataset, open_exchange
from swapshelf.sources.scratch import materialize
from swapshelf.sources.text_files import export_text


def _register_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)


def view_users(
    spark: SparkSession, source: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return all public member profiles and register them as a temp view."""
    profiles = views.build_member_profiles(open_exchange(spark, source), clock)
    return _register_temp_view(profiles, views.MEMBERS_VIEW)


def view_books(spark: SparkSession, source: str) -> DataFrame:
    """Return the catalogue cards for all titles and register them as a temp view."""
    return _register_temp_view(
        views.build_title_cards(open_exchange(spark, source)), views.TITLES_VIEW
    )


def view_wishlists(spark: SparkSession, source: str) -> DataFrame:
    """Return each member's wishlist as a single string and register the result as a temp view."""
    return _register_temp_view(
        views.build_wishlist_texts(open_exchange(spark, source)), views.WISHLISTS_VIEW
    )


def user_comments(
    spark: SparkSession, source: str, member: int | None = None
) -> DataFrame:
    """Return the comment sheets for all members, or for the given member."""
    return views.build_comment_sheets(open_exchange(spark, source), member)


def book_rating(spark: SparkSession, source: str) -> DataFrame:
    """Compute each title's rating on the legacy and corrected scales."""
    db = open_exchange(spark, source)
    rated = db.ids("books").join(title_ratings(db.votes("rating")), "id_books", "left")
    return rated.selectExpr(
        "id_books AS id",
        "coalesce(votes, 0) AS votes",
        "legacy / 100 AS rating",
        "corrected / 100 AS rating_corrected",
    )


def apply_additions(dataset: Dataset, clock: datetime) -> DataFrame:
    """Idempotently add the delivery's new titles and links, and return the request outcomes."""
    if dataset.claim_requests("add_books", "catalog_requests", "add_book"):
        with dataset.transaction() as db:
            write_additions(dataset, db.requests("catalog_requests", "add_book"), clock)
    return dataset.logged("addition_outcomes")


def add_books(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Add the requested titles and links, and return each request's new id or rejection reason."""
    outcomes = apply_additions(Dataset(spark, source, target), clock)
    return outcomes.selectExpr(
        "request_id", "reason IS NULL AS ok", "book_id", "reason"
    )


def newest_titles_after_add(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    count: int = 20,
) -> DataFrame:
    """Add the requested titles, refresh the catalogue view, and return the newest title cards."""
    dataset = Dataset(spark, source, target)
    apply_additions(dataset, clock)
    db = dataset.tables
    views.build_title_cards(db).createOrReplaceTempView(views.TITLES_VIEW)
    return views.build_newest_title_cards(db, count).drop("book_count")


def isbn_audit(spark: SparkSession, source: str) -> DataFrame:
    """Validate every ISBN, and count the titles that share each valid one."""
    return duplicates.audit_isbns(open_exchange(spark, source))


def misspelt_title_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of titles by the same author whose names differ only by a typo."""
    return duplicates.find_misspelled_pairs(open_exchange(spark, source))


def duplicate_title_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster catalogue entries that refer to the same work."""
    return duplicates.cluster_duplicate_titles(open_exchange(spark, source))


def merge_duplicate_titles(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Merge duplicate titles and return summary metrics for each remaining title.

    Copies, wishes, votes, comments, links and photos are reassigned to the lowest id in each
    cluster. Removed records are logged in `merged_titles`, `displaced_wishes` and `displaced_votes`.
    The merge runs once per delivery. Apply the delivery's requests first, because removed ids no
    longer resolve after the merge.
    """
    dataset = Dataset(spark, source, target)
    if dataset.claim("merge_duplicate_titles", "duplicate titles"):
        with dataset.transaction() as db:
            duplicate_clusters = duplicates.cluster_duplicate_titles(db).where(
                "cluster_size > 1"
            )
            id_mapping = materialize(
                duplicate_clusters.selectExpr(
                    "id AS id_books", "cluster_id AS survivor_id"
                )
            )
            merging.write_merge(dataset, id_mapping, clock)
    return merging.summarize_merged_titles(
        dataset.tables, dataset.logged(merging.MERGED_TITLES)
    )


def catalog_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export a numbered, alphabetical list of in-stock titles as CSV and JSON Lines."""
    db = open_exchange(spark, source)
    dataset = Dataset(spark, source, target)
    detail_columns = ["name_book", "isbn", "anotation", "publish_year", "on_hand"]
    with dataset.transaction():
        stock = shelf_counts(db.ledger).withColumnRenamed("id_books", "id")
        titles = materialize(db.books.join(stock, "id").select("id", *detail_columns))
        sort_keys = ["name_book IS NULL", "lower(name_book)", "id"]
        numbered = materialize(
            with_running_aggregates(
                titles, [], sort_keys, line_no=RunningAggregate("sum", "1")
            )
        )
        listing = numbered.select("id", "line_no", *detail_columns).orderBy("line_no")
        return export_text(dataset, "catalog", listing)
