"""Entry points for the models. Each reads the export or dataset in the `source` directory.

Models train only on data before their cutoff, so later rows form a holdout set.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from swapshelf.models import text
from swapshelf.models.forecast import forecast_issues
from swapshelf.models.recommendations import recommend
from swapshelf.models.segments import segment_members
from swapshelf.models.topics import compute_topic_mixtures
from swapshelf.models.uptake import predict_uptake
from swapshelf.models.votes import predict_later_votes
from swapshelf.sources.dataset import open_exchange

LAST_QUARTER = datetime(2020, 10, 1)
LAST_YEAR = datetime(2020, 1, 1)
LAST_FOUR_WEEKS = datetime(2020, 12, 4)
AUTUMN_START = datetime(2020, 9, 1)
AUTUMN_END = datetime(2020, 12, 1)


def recommend_titles(
    spark: SparkSession,
    source: str,
    learn_before: datetime = LAST_QUARTER,
    count: int = 10,
) -> DataFrame:
    """Recommend unseen titles to each member based on their wishes, votes and copies taken."""
    return recommend(open_exchange(spark, source), learn_before, count)


def predict_votes(
    spark: SparkSession, source: str, learn_before: datetime = LAST_QUARTER
) -> DataFrame:
    """Predict the latest votes from the earlier ones."""
    return predict_later_votes(open_exchange(spark, source), learn_before)


def suggest_categories(
    spark: SparkSession, source: str, learn_before: datetime = LAST_YEAR
) -> DataFrame:
    """Suggest a category for new and uncategorised titles from their blurb alone."""
    return text.predict_categories_from_blurbs(
        open_exchange(spark, source), learn_before
    )


def comment_sentiment(
    spark: SparkSession, source: str, learn_before: datetime = LAST_QUARTER
) -> DataFrame:
    """Predict the sentiment of the latest comments, including those whose author did not vote."""
    return text.predict_comment_sentiment(open_exchange(spark, source), learn_before)


def comment_topics(spark: SparkSession, source: str, topics: int = 10) -> DataFrame:
    """Fit a topic model to the comments and return each title's topic mixture."""
    return compute_topic_mixtures(open_exchange(spark, source), topics)


def predict_copy_uptake(
    spark: SparkSession,
    source: str,
    start: datetime = AUTUMN_START,
    end: datetime = AUTUMN_END,
) -> DataFrame:
    """Predict which copies registered during a period will be taken within 30 days."""
    return predict_uptake(open_exchange(spark, source), start, end)


def forecast_category_issues(
    spark: SparkSession, source: str, start: datetime = LAST_FOUR_WEEKS, days: int = 28
) -> DataFrame:
    """Forecast each category's daily issues and include the actuals for comparison."""
    return forecast_issues(open_exchange(spark, source), start, days)


def member_segments(spark: SparkSession, source: str, segments: int = 6) -> DataFrame:
    """Cluster members by their counts of copies given and taken, wishes, votes and comments."""
    return segment_members(open_exchange(spark, source), segments)
