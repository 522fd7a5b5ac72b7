"""Archive old issued copies. Their totals are carried forward, so account balances do not change."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from swapshelf.functions.dates import stamp
from swapshelf.ledger.balances import compute_contributions, sum_contributions
from swapshelf.operators.frames import aggregate, union_all
from swapshelf.schema import CARRIED_BALANCES
from swapshelf.sources.exchange import Exchange


def split_ledger(
    ledger: DataFrame, issued_before: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into the copies to archive and the copies to retain."""
    should_archive = isnotnull("received_by") & (
        col("updated_at") < stamp(issued_before)
    )
    return ledger.where(should_archive), ledger.where(~should_archive.eqNullSafe(True))


def repartition_by_issue_month(copies: DataFrame) -> DataFrame:
    """Add `issue_month` and rebalance on it, so each month is written as a few evenly sized files."""
    month_expr = "left(string(CAST(updated_at AS date)), 7) AS issue_month"
    return copies.selectExpr("*", month_expr).hint("rebalance", "issue_month")


def compute_carried_balances(
    db: Exchange, added: DataFrame, removed: DataFrame | None = None
) -> DataFrame:
    """Return the carried balances updated for copies `added` to and `removed` from the archive."""
    contributions = compute_contributions(added).unionByName(db[CARRIED_BALANCES])
    if removed is not None:
        contributions = contributions.unionByName(
            compute_contributions(removed, sign=-1)
        )
    return sum_contributions(contributions).where("given + taken + reserved > 0")


def build_balance_sheet(db: Exchange) -> DataFrame:
    """Break down each account's balance between the archive and the live ledger."""
    carried = db[CARRIED_BALANCES].selectExpr(
        "id_users", "given - taken AS carried", "reserved"
    )
    live = compute_contributions(db.ledger).selectExpr(
        "id_users", "given - taken AS live"
    )
    return aggregate(
        union_all([carried, live]),
        [expr("id_users AS user_id")],
        carried_balance="coalesce(sum(carried), 0)",
        live_balance="coalesce(sum(live), 0)",
        carried_reserved="coalesce(sum(reserved), 0)",
    ).selectExpr("*", "greatest(carried_balance + live_balance, 0) AS points")
