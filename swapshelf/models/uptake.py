"""Prediction of whether a copy will be taken soon, based on earlier copies of its title.

Rates are smoothed hierarchically: a title with few copies is shrunk towards the rate of its
categories, and a sparse category towards the global rate. Copies are weighted by recency.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from swapshelf.functions.dates import recency_weight, stamp
from swapshelf.operators.frames import aggregate, look_up
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.scratch import materialize_with_metric

HORIZON_DAYS = 30
HALF_LIFE_DAYS = 365
# Prior strengths: the weight of the parent level's rate, as a pseudo-count of copies.
TITLE_PRIOR = 2
CATEGORY_PRIOR = 20


def predict_uptake(db: Exchange, start: datetime, end: datetime) -> DataFrame:
    """Return the outcome and predicted `probability` of copies registered in [`start`, `end`).

    Training uses only copies whose 30-day outcome window closed before `start`.
    """
    within_horizon = f"updated_at <= registred_at + INTERVAL '{HORIZON_DAYS}' DAY"
    copies = db.history.selectExpr(
        "*", f"(received_by IS NOT NULL AND {within_horizon}) IS TRUE AS taken"
    )
    registered_at = col("registred_at")
    training = copies.where(
        registered_at < stamp(start - timedelta(days=HORIZON_DAYS + 1))
    )
    title_stats, global_rate = materialize_with_metric(
        aggregate(
            training.withColumn(
                "weight", recency_weight("registred_at", start, HALF_LIFE_DAYS)
            ),
            ["id_books"],
            hits="sum(IF(taken, weight, 0))",
            trials="sum(weight)",
        ),
        "coalesce((sum(hits) + 1) / (sum(trials) + 2), 0.5D)",
    )

    links = db.links("id_categories")
    category_rates = aggregate(
        links.join(title_stats, "id_books"),
        ["id_categories"],
        rate=_smoothed_rate_sql(
            "sum(hits)", "sum(trials)", f"{global_rate!r}D", CATEGORY_PRIOR
        ),
    )
    priors = aggregate(
        look_up(links, category_rates, "id_categories"), ["id_books"], prior="avg(rate)"
    )
    probability = _smoothed_rate_sql(
        "hits", "trials", f"coalesce(prior, {global_rate!r}D)", TITLE_PRIOR
    )
    return (
        copies.where((registered_at >= stamp(start)) & (registered_at < stamp(end)))
        .transform(look_up, title_stats, "id_books", "left")
        .transform(look_up, priors, "id_books", "left")
        .selectExpr("id", "taken AS taken_in_30_days", f"{probability} AS probability")
    )


def _smoothed_rate_sql(hits: str, trials: str, prior: str, strength: int) -> str:
    return f"(coalesce({hits}, 0) + {strength} * {prior}) / (coalesce({trials}, 0) + {strength})"
