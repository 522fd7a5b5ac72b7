"""Publish the three views and nine reports as one consistent set of output directories."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from swapshelf.catalog import views
from swapshelf.operators.frames import table_sizes
from swapshelf.reports import standard
from swapshelf.schema import DEFAULT_CLOCK
from swapshelf.sources.dataset import Dataset, open_exchange
from swapshelf.sources.exchange import Exchange


def standard_outputs(db: Exchange, clock: datetime) -> dict[str, DataFrame]:
    """Register the views over `db`, and return the views and reports keyed by directory name."""
    views.register_views(db, clock)
    return {
        "view_users": db.spark.table(views.MEMBERS_VIEW),
        "view_books": db.spark.table(views.TITLES_VIEW),
        "view_wishlists": db.spark.table(views.WISHLISTS_VIEW),
        "report_titles_per_publisher": standard.titles_per_publisher(db),
        "report_stock_per_publisher": standard.stock_per_publisher(db),
        "report_users_without_wishes": standard.members_without_wishes(db),
        "report_empty_categories": standard.empty_categories(db),
        "report_duplicate_titles": standard.duplicate_titles(db),
        "report_top_wished_categories": standard.top_wished_categories(db),
        "report_young_reader_demand": standard.young_reader_demand(db, clock),
        "report_most_commented_category": standard.most_commented_categories(db),
        "report_top_rated_author": standard.top_rated_authors(db),
    }


def publish_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Write each view and report to its own directory under `target`, and return the row counts.

    The previous outputs are replaced only after all twelve have been written.
    """
    outputs = standard_outputs(open_exchange(spark, source), clock)
    dataset = Dataset(spark, source, target)
    with dataset.transaction():
        dataset.write(replace=outputs)
    published = dataset.tables
    return table_sizes({name: published[name] for name in outputs}, "output_name")
