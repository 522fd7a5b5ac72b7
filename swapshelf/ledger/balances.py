"""Compute points, reservations and stock from the ledger rather than from cached counters."""

from pyspark.sql import DataFrame

from swapshelf.operators.frames import aggregate
from swapshelf.schema import CARRIED_BALANCES
from swapshelf.sources.exchange import Exchange

_TALLY_COLUMNS = ("given", "taken", "reserved", "taken_by_others")


def compute_contributions(copies: DataFrame, sign: int = 1) -> DataFrame:
    """Return each copy's contribution to its donor, recipient and reserver totals, times `sign`.

    A reservation stays open until the reserver receives the copy, even if it was issued to someone
    else.
    """
    return copies.selectExpr(f"""inline(array(
            (received_from, {sign}L, 0L, 0L, 0L),
            (received_by AS received_from, 0L, {sign}L, 0L, 0L),
            (nullif(reserved_by, received_by) AS received_from, 0L, 0L, {sign}L,
             IF(received_by IS NULL, 0L, {sign}L))
        )) AS (id_users, {", ".join(_TALLY_COLUMNS)})""").where("id_users IS NOT NULL")


def sum_contributions(contributions: DataFrame) -> DataFrame:
    """Sum contributions, or previously aggregated totals, per `id_users`."""
    return aggregate(
        contributions, ["id_users"], **{name: f"sum({name})" for name in _TALLY_COLUMNS}
    )


def compute_member_accounts(db: Exchange) -> DataFrame:
    """Return totals, `balance` and `points` per member id in the ledger, including archived copies.

    Points are the balance floored at zero. The floor does not clear a negative balance, which
    donations must repay first.
    """
    contributions = compute_contributions(db.ledger)
    if CARRIED_BALANCES in db:
        contributions = contributions.unionByName(db[CARRIED_BALANCES])
    totals = sum_contributions(contributions)
    return totals.selectExpr(
        "*", "given - taken AS balance", "greatest(balance, 0) AS points"
    )


def compute_title_stock(copies: DataFrame) -> DataFrame:
    """Count total, issued and on-hand copies per `id_books`, splitting on-hand by reservation."""
    return aggregate(
        copies,
        ["id_books"],
        copies="count(*)",
        issued="count(received_by)",
        on_hand="count_if(received_by IS NULL)",
        free_copies="count_if(received_by IS NULL AND reserved_by IS NULL)",
        reserved_copies="count_if(received_by IS NULL AND reserved_by IS NOT NULL)",
    )


def shelf_counts(ledger: DataFrame) -> DataFrame:
    """Return stock counts for titles with a copy on hand. The scan filters out issued copies."""
    return compute_title_stock(ledger.where("received_by IS NULL")).drop(
        "copies", "issued"
    )


def fill_missing_totals(ids: DataFrame, totals: DataFrame, *columns: str) -> DataFrame:
    """Left join `ids` to `totals` and return `id` and `columns`, filling nulls with zero."""
    (join_key,) = ids.columns
    fill_exprs = (f"coalesce({column}, 0) AS {column}" for column in columns)
    return ids.join(totals, join_key, "left").selectExpr(
        f"{join_key} AS id", *fill_exprs
    )
