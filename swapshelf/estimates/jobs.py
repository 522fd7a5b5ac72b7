"""Estimation job entry points. Each reads the export or dataset in the `source` directory."""

from pyspark.sql import DataFrame, SparkSession

from swapshelf.estimates import sketches
from swapshelf.sources.dataset import open_exchange


def approx_active_takers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct recipients per category, by month and overall."""
    return sketches.estimate_active_takers(open_exchange(spark, source))


def approx_category_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate reader overlap for each pair of categories, to guide shelf placement."""
    return sketches.estimate_category_overlap(open_exchange(spark, source))


def approx_shelf_time_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate per-category quantiles of the time copies spend in stock before being issued."""
    return sketches.estimate_shelf_time_quantiles(open_exchange(spark, source))


def approx_heavy_hitters(spark: SparkSession, source: str) -> DataFrame:
    """Find the titles, donors and recipients that appear in at least 1 in 1,000 ledger rows."""
    return sketches.find_heavy_hitters(open_exchange(spark, source).history)
