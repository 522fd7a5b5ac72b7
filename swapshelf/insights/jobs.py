"""Entry points for exact analyses. Each reads the export or dataset in the `source` directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from swapshelf.insights import members, shelves, wishes
from swapshelf.schema import DEFAULT_CLOCK
from swapshelf.sources.dataset import open_exchange


def member_overview(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each member's points, reservation allowance, fulfillable wishes and activity."""
    return members.build_member_overview(open_exchange(spark, source))


def member_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute member retention for each monthly sign-up cohort."""
    return members.compute_cohort_retention(open_exchange(spark, source))


def demand_by_reader_group(
    spark: SparkSession, source: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Aggregate wishes by category, gender and age group."""
    return members.compute_demand_by_group(open_exchange(spark, source), clock)


def title_shortage(spark: SparkSession, source: str) -> DataFrame:
    """List titles that need donations because demand exceeds the available copies."""
    return shelves.find_shortages(open_exchange(spark, source))


def monthly_stock_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly stock levels for each category."""
    return shelves.compute_monthly_stock(open_exchange(spark, source))


def top_titles_per_category(
    spark: SparkSession, source: str, count: int = 10
) -> DataFrame:
    """List the top-rated titles in stock for each category."""
    return shelves.get_top_rated_in_stock(open_exchange(spark, source), count)


def wish_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Allocate available copies to wishes, oldest first, limited by each member's points."""
    return wishes.allocate_copies(open_exchange(spark, source))


def titles_wished_together(
    spark: SparkSession, source: str, min_members: int = 3
) -> DataFrame:
    """Find pairs of titles that co-occur on wishlists, for use in recommendations."""
    return wishes.find_wishlist_cooccurrences(open_exchange(spark, source), min_members)


def approx_similar_wishlists(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of members with similar wishlists. The search has no false negatives."""
    return wishes.find_similar_wishlists(open_exchange(spark, source))
