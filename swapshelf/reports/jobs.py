"""Entry points for the reports. Each reads the export or dataset in the `source` directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from swapshelf.reports import standard
from swapshelf.schema import DEFAULT_CLOCK
from swapshelf.sources.dataset import open_exchange


def report_titles_per_publisher(spark: SparkSession, source: str) -> DataFrame:
    """Count catalog titles per publisher name."""
    return standard.titles_per_publisher(open_exchange(spark, source))


def report_stock_per_publisher(spark: SparkSession, source: str) -> DataFrame:
    """Count the ledger's copies per publisher name, with a grand total."""
    return standard.stock_per_publisher(open_exchange(spark, source))


def report_users_without_wishes(spark: SparkSession, source: str) -> DataFrame:
    """List the members whose wishlist is empty."""
    return standard.members_without_wishes(open_exchange(spark, source))


def report_empty_categories(spark: SparkSession, source: str) -> DataFrame:
    """List the categories that have no titles."""
    return standard.empty_categories(open_exchange(spark, source))


def report_duplicate_titles(spark: SparkSession, source: str) -> DataFrame:
    """List the titles with duplicate names."""
    return standard.duplicate_titles(open_exchange(spark, source))


def report_top_wished_categories(
    spark: SparkSession, source: str, count: int = 3
) -> DataFrame:
    """Return the top `count` categories by number of wishlisted copies."""
    return standard.top_wished_categories(open_exchange(spark, source), count)


def report_young_reader_demand(
    spark: SparkSession, source: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """List the titles with more than one copy wishlisted by members under 40."""
    return standard.young_reader_demand(open_exchange(spark, source), clock)


def report_most_commented_category(
    spark: SparkSession, source: str, count: int = 1
) -> DataFrame:
    """Return the top `count` categories by number of comments."""
    return standard.most_commented_categories(open_exchange(spark, source), count)


def report_top_rated_author(
    spark: SparkSession, source: str, count: int = 1, scale: str = "legacy"
) -> DataFrame:
    """Return the top `count` authors by mean title rating."""
    return standard.top_rated_authors(open_exchange(spark, source), count, scale)
