"""Expressions for converting vote labels to scores and mean ratings."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, expr, rint

from swapshelf.schema import VOTE_LABELS

# Legacy scale used for the exchange's displayed ratings. It spells the lowest label 'Awful',
# but votes store 'Awfull', so those votes get the fallback, which is the highest score.
LEGACY_SCORES = {"Awful": 0, "Bad": 1, "Normal": 2, "Good": 3}
LEGACY_FALLBACK = 4

SCORES = {label: score for score, label in enumerate(VOTE_LABELS)}


def score_sql(scores: dict[str, int], fallback: int | str) -> str:
    cases = " ".join(f"WHEN '{label}' THEN {score}" for label, score in scores.items())
    return f"CASE rating {cases} ELSE {fallback} END"


def legacy_score() -> Column:
    """Map `rating` to its legacy score, using the fallback for null or unknown labels."""
    return expr(score_sql(LEGACY_SCORES, LEGACY_FALLBACK))


def corrected_score() -> Column:
    """Map `rating` to a score from 0 to 4, or null if it is not one of the five labels."""
    return expr(score_sql(SCORES, "NULL"))


def rounded_mean(integer_col: Column | str) -> Column:
    """Compute the mean, rounded to the nearest integer with half-even rounding.

    Ratings are averaged in hundredths so that ties (x.5) are exact in floating point.
    """
    return rint(avg(integer_col)).cast("bigint")
