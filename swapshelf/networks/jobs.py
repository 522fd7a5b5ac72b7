"""Entry points for graph analyses. Each reads the export or dataset in the `source` directory."""

from pyspark.sql import DataFrame, SparkSession

from swapshelf.networks import graphs
from swapshelf.sources.dataset import open_exchange


def copy_journeys(spark: SparkSession, source: str) -> DataFrame:
    """Trace chains of copies passed from member to member through the exchange."""
    return graphs.trace_journeys(open_exchange(spark, source).history)


def exchange_circles(spark: SparkSession, source: str) -> DataFrame:
    """Find connected components of members who swap copies with each other."""
    return graphs.find_member_components(open_exchange(spark, source).history)


def donor_influence(spark: SparkSession, source: str) -> DataFrame:
    """Score the direct and indirect influence of each member's donations using PageRank."""
    return graphs.influence(open_exchange(spark, source).history)
