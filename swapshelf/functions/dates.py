"""Date and time expressions that are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when


def stamp(value: date) -> Column:
    """Convert a date or datetime to a TIMESTAMP_NTZ literal, treating a date as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S}'")


def resolve_updated_at(has_changed: Column, clock: datetime) -> Column:
    """Return `clock` for changed rows and the existing `updated_at` otherwise."""
    return when(has_changed, stamp(clock)).otherwise(col("updated_at"))


def age_in_years(birth_date_col: str, clock: date) -> Column:
    """Return the age in whole years as of `clock`; negative for dates a year or more after it."""
    birth_ymd = f"year({birth_date_col}) * 10000 + month({birth_date_col}) * 100 + day({birth_date_col})"
    return expr(f"CAST(({clock:%Y%m%d} - ({birth_ymd})) DIV 10000 AS int)")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return expr(f"trunc(CAST({timestamp_col} AS date), 'month')")


def truncate_to_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which uses the session time zone."""
    midnight = f"CAST(CAST({timestamp_col} AS date) AS timestamp_ntz)"
    return expr(f"{midnight} + make_dt_interval(0, hour({timestamp_col}))")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of whole seconds from `start_col` to `end_col`."""
    return expr(f"({end_col} - {start_col}) DIV INTERVAL '1' SECOND")


def descending_time_sql(timestamp_col: str) -> str:
    """Build a SQL sort key that puts the latest timestamp first when sorted ascending."""
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' - {timestamp_col}"


def recency_weight(timestamp_col: str, as_of_date: date, half_life_days: int) -> Column:
    """Return an exponential decay weight: 1 on `as_of_date`, halved per `half_life_days` of age."""
    age_days = f"datediff(DATE '{as_of_date:%Y-%m-%d}', CAST({timestamp_col} AS date))"
    return expr(f"pow(0.5, {age_days} / {half_life_days})")
