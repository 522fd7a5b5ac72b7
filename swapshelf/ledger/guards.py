"""Evaluate credit guards in bulk, checking each statement independently against the stored ledger.

* *reserve*: a new reserver needs more points than open reservations.
* *receive*: the copy's resulting recipient needs a point, even if the recipient is unchanged.

Each row of a statement sees the effects of the preceding rows, and any failure rolls back the
statement. A row can therefore assume that all earlier rows passed, so the row-by-row check reduces
to running sums. Only the first failure is meaningful.
"""

from pyspark.sql import DataFrame

from swapshelf.ledger.changes import UPDATED_COLUMNS
from swapshelf.ledger.totals import get_member_balances
from swapshelf.operators.frames import aggregate, max_group_size, look_up
from swapshelf.operators.running import RunningAggregate, with_running_aggregates
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.scratch import materialize

# Listed in evaluation order.
GUARDS = ("reserve", "receive")


def find_first_failures(db: Exchange, updates: DataFrame) -> DataFrame:
    """Find the first guard failure in each statement, ordered by `id_copy` and `seq`.

    `updates` must be materialized and joined to their stored copies. Returns each `statement_id`
    with `outcome` (the failed guard or 'ok'), `failed_seq` and `failed_user`.
    """
    max_statement_rows = max_group_size(updates, ["statement_id"])
    effects = materialize(
        _compute_member_effects(_compute_row_changes(updates, max_statement_rows))
    )
    running_totals = with_running_aggregates(
        effects,
        ["statement_id", "id_users"],
        ["id_copy", "seq"],
        max_statement_rows,
        gained=RunningAggregate("sum", "balance_change", before=True),
        opened=RunningAggregate("sum", "reserved_change", before=True),
    )
    points_expr = "greatest(coalesce(balance, 0) + gained, 0)"
    failure_conditions = {
        "reserve": f"starts_reserving AND {points_expr} <= coalesce(reserved, 0) + opened",
        "receive": f"is_taker AND {points_expr} = 0",
    }
    when_clauses = " ".join(
        f"WHEN {failure_conditions[guard]} THEN (id_copy, seq, {rank}, '{guard}' AS guard, id_users)"
        for rank, guard in enumerate(GUARDS)
    )
    accounts = get_member_balances(db, effects.select("id_users"))
    joined = look_up(running_totals, accounts, "id_users", "left")
    first_failure_expr = (
        f"min(CASE {when_clauses} END) FILTER (WHERE id_users IS NOT NULL)"
    )
    return aggregate(joined, ["statement_id"], first=first_failure_expr).selectExpr(
        "statement_id",
        "coalesce(first.guard, 'ok') AS outcome",
        "first.seq AS failed_seq",
        "first.id_users AS failed_user",
    )


def _compute_row_changes(updates: DataFrame, max_statement_rows: int) -> DataFrame:
    """Return each row's old and new reserver and recipient.

    A statement may update the same copy more than once.
    """
    previous_writes = {
        f"last_{operation}": RunningAggregate(
            "max", f"IF(op = '{operation}', (seq, id_users), NULL)", True
        )
        for operation in UPDATED_COLUMNS
    }
    select_exprs = []
    for operation, column in UPDATED_COLUMNS.items():
        last_write = f"last_{operation}"
        select_exprs.append(
            f"IF({last_write} IS NULL, {column}, {last_write}.id_users) AS old_{column}"
        )
        select_exprs.append(
            f"IF(op = '{operation}', id_users, old_{column}) AS new_{column}"
        )
    rows = with_running_aggregates(
        updates,
        ["statement_id", "id_copy"],
        ["seq"],
        max_statement_rows,
        **previous_writes,
    )
    return rows.selectExpr("statement_id", "id_copy", "seq", *select_exprs)


def _compute_member_effects(changes: DataFrame) -> DataFrame:
    """Explode each change into account deltas and guard flags for every member involved.

    A change that involves no member produces one row with a null `id_users`.
    """
    member_array = (
        "array(old_reserved_by, old_received_by, new_reserved_by, new_received_by)"
    )
    was_open, is_open = (
        f"int({prefix}_reserved_by <=> id_users AND NOT {prefix}_received_by <=> id_users)"
        for prefix in ("old", "new")
    )
    explode_expr = (
        f"explode_outer(array_except({member_array}, array(NULL))) AS id_users"
    )
    return changes.selectExpr("*", explode_expr).selectExpr(
        "statement_id",
        "id_users",
        "id_copy",
        "seq",
        "new_received_by <=> id_users AS is_taker",
        "new_reserved_by <=> id_users AND NOT old_reserved_by <=> id_users AS starts_reserving",
        "int(old_received_by <=> id_users) - int(is_taker) AS balance_change",
        f"{is_open} - {was_open} AS reserved_change",
    )
