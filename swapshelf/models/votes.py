"""Vote prediction as the global mean plus a title bias and a voter bias.

The biases are fitted by ridge regression using alternating least squares (Koren, "Factor in the
Neighbors", 2010). Each step is one aggregation, and unseen members and titles have zero bias.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from swapshelf.functions.dates import stamp
from swapshelf.functions.ratings import SCORES, corrected_score
from swapshelf.operators.frames import aggregate, look_up
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.scratch import materialize, materialize_with_metric

# Regularisation strength, equivalent to adding this many votes with zero residual.
SHRINKAGE = 3
NUM_ITERATIONS = 2


def predict_later_votes(db: Exchange, cutoff: datetime) -> DataFrame:
    """Return the `actual` and `predicted` score of each vote created at or after `cutoff`."""
    votes = db.votes("created_at", "rating").withColumn("actual", corrected_score())
    votes = votes.where("actual IS NOT NULL")
    before_cutoff = col("created_at") < stamp(cutoff)
    training, mean = materialize_with_metric(
        votes.where(before_cutoff).select("id_users", "id_books", "actual"),
        f"coalesce(avg(actual), {SCORES['Normal']})",
    )
    training = training.selectExpr("*", f"actual - {mean!r}D AS surprise")

    voter_biases = training.selectExpr("id_users", "0D AS bias").limit(0)
    for _ in range(NUM_ITERATIONS):
        title_biases = _fit_biases(training, "id_books", voter_biases)
        voter_biases = _fit_biases(training, "id_users", title_biases)

    prediction = f"{mean!r}D + coalesce(title_bias, 0) + coalesce(voter_bias, 0)"
    clipped = f"least(greatest({prediction}, 0), {max(SCORES.values())})"
    return (
        votes.where(~before_cutoff)
        .transform(
            look_up, title_biases.toDF("id_books", "title_bias"), "id_books", "left"
        )
        .transform(
            look_up, voter_biases.toDF("id_users", "voter_bias"), "id_users", "left"
        )
        .selectExpr("id_users", "id_books", "actual", f"{clipped} AS predicted")
    )


def _fit_biases(
    training: DataFrame, key_col: str, fixed_biases: DataFrame
) -> DataFrame:
    """Fit a regularised bias per `key_col` value, holding `fixed_biases` constant."""
    joined = look_up(training, fixed_biases, fixed_biases.columns[0], "left")
    bias = f"sum(surprise - coalesce(bias, 0)) / (count(*) + {SHRINKAGE})"
    return materialize(aggregate(joined, [key_col], bias=bias))
