"""Top-down forecasting of daily issues per category.

A single category is too noisy for estimating weekly seasonality or the current level. Both are
estimated across all issues, and the total forecast is allocated by category share. The full history
is used, with exponentially decaying weights.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from swapshelf.estimates.sketches import get_issues_by_category
from swapshelf.functions.dates import stamp
from swapshelf.operators.frames import aggregate
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.scratch import materialize


class HalfLives(NamedTuple):
    """Half-lives in weeks for the level (`pace`), category `share` and seasonality (`rhythm`)."""

    pace: float = 1.5
    share: float = 3.0
    rhythm: float = 13.0


def forecast_issues(
    db: Exchange, start: date, days: int, half_lives: HalfLives = HalfLives()
) -> DataFrame:
    """Return daily `forecast` and `actual` issues per category for `days` days from `start`."""
    start = date(start.year, start.month, start.day)
    issues = (
        get_issues_by_category(db)
        .where(col("updated_at") < stamp(start + timedelta(days)))
        .selectExpr(
            "id_categories",
            f"datediff(CAST(updated_at AS date), DATE '{start}') AS day",
        )
    )
    daily_counts = materialize(aggregate(issues, issues.columns, actual="count(*)"))
    # Weights decay by whole weeks to avoid weekday bias, and sum to 1 over all weeks.
    age_weeks = expr("(-1 - day) DIV 7")
    decays = {name: 0.5 ** (1 / weeks) for name, weeks in half_lives._asdict().items()}
    history = daily_counts.where("day < 0").withColumns(
        {
            name: col("actual") * (1 - decay) * decay**age_weeks
            for name, decay in decays.items()
        }
    )

    def sum_component(name: str) -> Column:
        return history.select(F.sum(name)).scalar()

    weekday = expr("pmod(day, 7) AS weekday")
    seasonality = aggregate(history, [weekday], on_weekday="sum(rhythm)")
    shares = aggregate(history, ["id_categories"], in_category="sum(share)")
    forecast = (
        sum_component("pace")
        * try_divide("on_weekday", sum_component("rhythm"))
        * try_divide("in_category", sum_component("share"))
    )
    return (
        db.ids("categories")
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS day")
        .select("*", weekday)
        .join(daily_counts, issues.columns, "left")
        .join(seasonality, "weekday", "left")
        .join(shares, "id_categories", "left")
        .withColumns(
            {"issue_date": expr(f"date_add(DATE '{start}', day)"), "forecast": forecast}
        )
        .select("id_categories", "issue_date", "actual", "forecast")
        .fillna(0)
    )
