"""Member analytics: accounts, activity, retention and demand."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from swapshelf.functions.dates import age_in_years, truncate_to_month, stamp
from swapshelf.functions.text import FEMALE_CODES, MALE_CODES
from swapshelf.ledger.balances import compute_member_accounts, shelf_counts
from swapshelf.ledger.statements import get_movements
from swapshelf.operators.frames import aggregate, look_up, mark_matches
from swapshelf.sources.exchange import Exchange


def summarize_member_activity(db: Exchange, wish_counts: DataFrame) -> DataFrame:
    """Join each member's account, vote and comment counts and `wish_counts`; nulls become 0."""
    activity = db.ids("users")
    for counts in (
        compute_member_accounts(db),
        wish_counts,
        aggregate(db.votes(), ["id_users"], votes="count(*)"),
        aggregate(db.comments, ["id_users"], comments="count(*)"),
    ):
        activity = activity.join(counts, "id_users", "left")
    return activity.fillna(0).withColumnRenamed("id_users", "user_id")


def build_member_overview(db: Exchange) -> DataFrame:
    """Summarize each member's points, reservations, wishes and activity for the front desk."""
    available_titles = (
        shelf_counts(db.ledger).where("free_copies > 0").select("id_books")
    )
    wishes = mark_matches(
        db.wishes("wish_count").where("wish_count > 0"), available_titles, "available"
    )
    counts = aggregate(
        wishes, ["id_users"], wishes="count(*)", available="count_if(available)"
    )
    return summarize_member_activity(db, counts).selectExpr(
        "user_id",
        "points",
        "reserved AS open_reservations",
        "greatest(points - reserved, 0) AS can_reserve",
        "wishes",
        "available AS wishes_available",
        "votes",
        "comments",
    )


def compute_cohort_retention(db: Exchange) -> DataFrame:
    """Compute the share of each monthly cohort donating or taking a copy per month since sign-up."""
    cohorts = db.users.where("registred_at IS NOT NULL").select(
        expr("id AS user_id"), truncate_to_month("registred_at").alias("cohort_month")
    )
    monthly_activity = (
        get_movements(db.history)
        .select("user_id", truncate_to_month("moved_at").alias("month"))
        .distinct()
        .join(cohorts, "user_id")
        .where("month >= cohort_month")
        .selectExpr(
            "cohort_month", "int(months_between(month, cohort_month)) AS months_since"
        )
    )
    return (
        aggregate(monthly_activity, monthly_activity.columns, active_members="count(*)")
        .join(
            aggregate(cohorts, ["cohort_month"], cohort_size="count(*)"), "cohort_month"
        )
        .selectExpr("*", "active_members / cohort_size AS retention")
    )


def compute_demand_by_group(db: Exchange, clock: datetime) -> DataFrame:
    """Aggregate wishes by category, gender and age group, with subtotals labeled 'all'.

    Each member has exactly one gender and age group, so distinct reader counts are additive.
    """
    gender_code = col("male")
    age = age_in_years("date_of_birth", clock)
    has_valid_birth_date = col("date_of_birth") <= stamp(clock)
    demographics = db.users.select(
        expr("id AS id_users"),
        when(gender_code.isin(*MALE_CODES), "male")
        .when(gender_code.isin(*FEMALE_CODES), "female")
        .otherwise("unknown")
        .alias("gender"),
        when(~has_valid_birth_date.eqNullSafe(True), "unknown")
        .when(age < 18, "under_18")
        .when(age < 40, "18_39")
        .when(age < 60, "40_59")
        .otherwise("60_up")
        .alias("age_group"),
    )
    wishes = db.wishes("wish_count").where("wish_count > 0")
    wishes = look_up(wishes, db.title_categories(), "id_books")
    readers = aggregate(wishes, ["id_categories", "id_users"], wished="sum(wish_count)")
    group_cols = ["id_categories", "gender", "age_group"]
    return (
        aggregate(
            readers.join(demographics, "id_users"),
            group_cols,
            readers="count(*)",
            wished="sum(wished)",
        )
        .cube(*group_cols)
        .agg(expr("sum(readers) AS readers"), expr("sum(wished) AS wished"))
        .where("id_categories IS NOT NULL")
        .fillna("all")
    )
