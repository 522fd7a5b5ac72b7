"""Member account statements: every copy donated or received, with the running balance."""

from pyspark.sql import DataFrame

from swapshelf.operators.frames import aggregate
from swapshelf.operators.running import RunningAggregate, with_running_aggregates


def get_movements(copies: DataFrame) -> DataFrame:
    """Unpivot each copy into a donor 'give' row and a recipient 'take' row, dropping null users."""
    return copies.selectExpr(
        "id AS id_copy",
        "id_books",
        """stack(2, 'give', received_from, registred_at, 'take', received_by, updated_at)
            AS (kind, user_id, moved_at)""",
    ).where("user_id IS NOT NULL")


def compute_balance_history(copies: DataFrame) -> DataFrame:
    """Number each member's movements by time ('give' first on ties) and add the running balance."""
    return with_running_aggregates(
        get_movements(copies).drop("id_books"),
        ["user_id"],
        ["moved_at", "kind = 'take'", "id_copy"],
        entry_no=RunningAggregate("sum", "1"),
        balance=RunningAggregate("sum", "IF(kind = 'give', 1, -1)"),
    ).selectExpr("*", "greatest(balance, 0) AS points")


def overdrafts(copies: DataFrame) -> DataFrame:
    """Summarize overdrafts for each member who received a copy without enough points."""
    is_overdraft = "kind = 'take' AND balance < 0"
    return aggregate(
        compute_balance_history(copies),
        ["user_id"],
        overdrafts=f"count_if({is_overdraft})",
        first_copy=f"min_by(id_copy, entry_no) FILTER (WHERE {is_overdraft})",
        first_at=f"min_by(moved_at, entry_no) FILTER (WHERE {is_overdraft})",
        lowest_balance="min(balance)",
        final_balance="max_by(balance, entry_no)",
    ).where("overdrafts > 0")
