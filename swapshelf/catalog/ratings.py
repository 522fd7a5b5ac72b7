"""Mean title and author ratings, represented as integer hundredths until output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from swapshelf.functions.ratings import corrected_score, legacy_score, rounded_mean
from swapshelf.operators.frames import look_up


def title_ratings(votes: DataFrame) -> DataFrame:
    """Aggregate deduplicated votes by `id_books` into a `votes` count and mean ratings.

    The `legacy` and `corrected` ratings are in hundredths. Supports batch and streaming DataFrames.
    """
    return votes.groupBy("id_books").agg(
        expr("count(*) AS votes"),
        rounded_mean(legacy_score() * 100).alias("legacy"),
        rounded_mean(corrected_score() * 100).alias("corrected"),
    )


def author_ratings(
    author_links: DataFrame, ratings: DataFrame, scale: str = "legacy"
) -> DataFrame:
    """Compute `rated_titles`, total `votes` and `total_rating` per `id_authors`.

    The rating is the unweighted mean of the already rounded title ratings, so every rated title
    counts equally regardless of its vote count. It is null if the author has no rated titles.
    """
    return (
        look_up(author_links, ratings, "id_books", "left")
        .groupBy("id_authors")
        .agg(
            count(scale).alias("rated_titles"),
            expr("sum(votes) AS votes"),
            (rounded_mean(scale) / 100).alias("total_rating"),
        )
    )
