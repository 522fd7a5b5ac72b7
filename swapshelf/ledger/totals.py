"""Raw ledger totals, stored once and then maintained incrementally with signed deltas.

There are three accounts. A member has 'points' (copies donated minus copies received) and
'reserved' (copies reserved but not received). A title has 'on_hand'. Totals are never clamped to
zero, so negative balances are preserved.

Updating a copy reverses the entries of its old row and posts those of its new row. Sums are
order-independent, so any set of changes yields exactly the same totals as a full recomputation.
Any code that writes to the ledger or its archive must therefore also call `post_changes`.
"""

from pyspark.sql import DataFrame

from swapshelf.ledger.balances import compute_member_accounts
from swapshelf.operators.frames import aggregate, only_for, union_all
from swapshelf.schema import CARRIED_BALANCES
from swapshelf.sources.dataset import Dataset
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.scratch import materialize_with_metric

TOTALS = "ledger_totals"
TOTALS_DDL = "account string, id bigint, total bigint"
ACCOUNT_KEY = ["account", "id"]


def build_copy_entries(copies: DataFrame, sign: int = 1) -> DataFrame:
    """Build (`account`, `id`, `delta`) entries for ledger rows. A `sign` of -1 reverses them."""
    return _entries(copies, {"": sign})


def build_change_entries(changes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build entries for changes from an `old` to a `new` row, either of which may be null.

    Supports batch and streaming DataFrames. `passthrough_cols` are included in the output.
    """
    return _entries(changes, {"old.": -1, "new.": 1}, *passthrough_cols)


def net(entries: DataFrame, *keys: str) -> DataFrame:
    """Sum entries per account and `keys`, dropping groups that net to zero."""
    return aggregate(entries, [*keys, *ACCOUNT_KEY], delta="sum(delta)").where(
        "delta <> 0"
    )


def recompute_totals(db: Exchange, *pending: DataFrame) -> DataFrame:
    """Compute every nonzero `total` from the ledger, carried balances and `pending` entries."""
    carried = db[CARRIED_BALANCES].selectExpr(
        "stack(2, 'points', id_users, given - taken, 'reserved', id_users, reserved)"
        " AS (account, id, delta)"
    )
    entries = union_all([build_copy_entries(db.ledger), carried, *pending])
    return net(entries).withColumnRenamed("delta", "total")


def open_totals(dataset: Dataset, name: str = TOTALS) -> None:
    """Initialize the bucketed totals table from the current ledger if it does not exist."""
    is_new = name not in dataset.tables
    dataset.bucket(name, "id", ddl=TOTALS_DDL)
    if is_new:
        dataset.replace(name, recompute_totals(dataset.tables))


def post_changes(
    dataset: Dataset, added: DataFrame, removed: DataFrame | None = None
) -> None:
    """Apply added and removed ledger rows to the stored totals, if the totals table exists.

    An update removes the old row and adds the new one. Only changed accounts' buckets are read.
    """
    db = dataset.tables
    if TOTALS not in db:
        return
    deltas, num_changed = materialize_with_metric(
        net(_build_delta_entries(added, removed))
    )
    if num_changed:
        current = deltas.join(db.pruned(TOTALS, deltas), ACCOUNT_KEY, "left")
        totals = current.selectExpr(*ACCOUNT_KEY, "coalesce(total, 0) + delta AS total")
        dataset.upsert(TOTALS, totals, ACCOUNT_KEY)


def keep_totals(
    dataset: Dataset,
    before: Exchange,
    added: DataFrame,
    removed: DataFrame | None = None,
) -> None:
    """Update totals like `post_changes`, initializing them from the `before` snapshot if missing.

    Neither path reads the updated ledger, so the ledger can be written concurrently.
    """
    dataset.bucket(TOTALS, "id", ddl=TOTALS_DDL)
    if TOTALS in before:
        post_changes(dataset, added, removed)
    else:
        dataset.replace(
            TOTALS, recompute_totals(before, _build_delta_entries(added, removed))
        )


def read_stored_totals(db: Exchange, account: str, ids: DataFrame) -> DataFrame:
    """Read one account's `id` and `total` for the single-column `ids`. A missing row means zero."""
    return (
        db.rows_for(TOTALS, ids.toDF("id"))
        .where(f"account = '{account}'")
        .drop("account")
    )


def get_member_balances(db: Exchange, members: DataFrame) -> DataFrame:
    """Return the raw `balance` and `reserved` count per `id_users` for the given members.

    Reads the stored totals, falling back to a ledger scan if the totals table does not exist.
    """
    if TOTALS not in db:
        accounts = compute_member_accounts(db).select("id_users", "balance", "reserved")
        return only_for(accounts, members.toDF("id_users"))
    return aggregate(
        db.rows_for(TOTALS, members.toDF("id")).withColumnRenamed("id", "id_users"),
        ["id_users"],
        balance="sum(IF(account = 'points', total, 0))",
        reserved="sum(IF(account = 'reserved', total, 0))",
    )


def _build_delta_entries(added: DataFrame, removed: DataFrame | None) -> DataFrame:
    entries = build_copy_entries(added)
    return (
        entries if removed is None else entries.union(build_copy_entries(removed, -1))
    )


def _entries(df: DataFrame, signs: dict[str, int], *passthrough_cols: str) -> DataFrame:
    """Unpivot copies into entries. `signs` maps each row version's column prefix to its sign."""
    values = ", ".join(
        f"""'points', {prefix}received_from, {sign}L,
            'points', {prefix}received_by, {-sign}L,
            'reserved', nullif({prefix}reserved_by, {prefix}received_by), {sign}L,
            'on_hand', {prefix}id_books, IF({prefix}received_by IS NULL, {sign}L, 0L)"""
        for prefix, sign in signs.items()
    )
    entries = df.selectExpr(
        *passthrough_cols, f"stack({4 * len(signs)}, {values}) AS (account, id, delta)"
    )
    return entries.where("id IS NOT NULL")
