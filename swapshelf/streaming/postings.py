"""Streaming job that posts each committed ledger change to the affected accounts only.

The stream maintains its own state tables, initialized from the stored ledger: the holders of each
copy and the total of each account. A micro-batch converts its requests to old/new row changes, and
those to signed entries. It reads only the buckets of the affected copies and accounts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swapshelf.ledger.changes import UPDATED_COLUMNS
from swapshelf.ledger.totals import ACCOUNT_KEY, build_change_entries, net, open_totals
from swapshelf.operators.frames import aggregate, max_group_size, look_up
from swapshelf.operators.running import RunningAggregate, with_running_aggregates
from swapshelf.sources.dataset import Dataset, to_ddl, run_concurrently
from swapshelf.sources.scratch import materialize
from swapshelf.streaming.runner import CATCH_UP, Feed, Pace

POSTINGS_TABLE = "ledger_postings"
POSTED_TOTALS_TABLE = "posted_totals"

_COPIES_TABLE = "posted_copies"
_POSTINGS_SCHEMA = (
    "seq bigint, account string, id bigint, delta bigint, total bigint, counter bigint"
)


def stream_ledger_postings(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append each request's effect on points, reservations and stock to `ledger_postings`.

    Requests are treated as committed and change the ledger as in `stream_ledger_upsert`, so a
    recipient who is overwritten is refunded their point. Each posting has a non-zero `delta`, the
    resulting raw `total`, and a `counter`, which is the total floored at 0. `posted_totals` holds
    each account's latest total.

    An out-of-order request is posted on arrival, unless one with a higher `seq` has already set the
    same holder column of the same copy. Final totals are therefore independent of arrival order.
    """
    feed = Feed(spark, source, "stock_requests", target, pace)
    is_known_op = feed.rows["op"].isin("donate", *UPDATED_COLUMNS)
    requests = feed.rows.where(is_known_op).select(
        "seq", "op", "id_copy", "id_books", "id_users"
    )
    return feed.run(POSTINGS_TABLE, requests.dropDuplicates(["seq"]), _post_batch).get(
        POSTINGS_TABLE, _POSTINGS_SCHEMA
    )


def _post_batch(dataset: Dataset, requests: DataFrame) -> None:
    init_tasks = [
        partial(_init_copy_state, dataset),
        partial(open_totals, dataset, POSTED_TOTALS_TABLE),
    ]
    run_concurrently(dataset.spark, init_tasks)
    db = dataset.tables

    updates = requests.where("op <> 'donate'").drop("id_books")
    changes = materialize(_row_changes(updates, db.pruned(_COPIES_TABLE, updates)))
    donations = requests.where("op = 'donate'").selectExpr(
        "seq",
        f"{_ledger_row_sql()} AS old",
        f"{_ledger_row_sql(id_books='id_books', received_from='id_users')} AS new",
    )
    entries = build_change_entries(
        donations.union(changes.select(donations.columns)), "seq"
    )
    entries = materialize(net(entries, "seq"))
    postings = materialize(
        _with_running_totals(entries, db.pruned(POSTED_TOTALS_TABLE, entries))
    )

    totals = aggregate(postings, ACCOUNT_KEY, total="max_by(total, seq)")
    write_tasks = [
        partial(dataset.append, POSTINGS_TABLE, postings),
        partial(dataset.upsert, POSTED_TOTALS_TABLE, totals, ACCOUNT_KEY),
        partial(dataset.upsert, _COPIES_TABLE, _latest_holders(changes), ["id_copy"]),
    ]
    run_concurrently(dataset.spark, write_tasks)


def _init_copy_state(dataset: Dataset) -> None:
    """Initialize per-copy state if missing: title, holders and the `seq` that last set each holder."""
    null_seq_exprs = (
        f"bigint(NULL) AS {operation}_seq" for operation in UPDATED_COLUMNS
    )
    db = dataset.tables
    copies = db.ledger.selectExpr(
        "id AS id_copy", "id_books", *UPDATED_COLUMNS.values(), *null_seq_exprs
    )
    dataset.bucket(_COPIES_TABLE, "id_copy", ddl=to_ddl(copies))
    if _COPIES_TABLE not in db:
        dataset.replace(_COPIES_TABLE, copies)


def _ledger_row_sql(**values: str) -> str:
    """Build a SQL struct of the ledger columns that affect accounts. Omitted values are null."""
    columns = ("id_books", "received_from", *UPDATED_COLUMNS.values())
    fields = (f"bigint({values.get(column, 'NULL')}) AS {column}" for column in columns)
    return f"struct({', '.join(fields)})"


def _row_changes(updates: DataFrame, copies: DataFrame) -> DataFrame:
    """Drop stale updates and add `old` and `new` rows, applying each copy's updates in `seq` order."""
    is_stale = "seq < IF(op = 'reserve', reserve_seq, issue_seq)"
    valid_updates = materialize(
        look_up(updates, copies, "id_copy").where(f"({is_stale}) IS NOT TRUE")
    )
    prior_update_aggs = {}
    old_exprs = {}
    new_exprs = {}
    for operation, column in UPDATED_COLUMNS.items():
        prior_column = f"last_{operation}"
        prior_update_aggs[prior_column] = RunningAggregate(
            "max", f"IF(op = '{operation}', (seq, id_users), NULL)", True
        )
        old_exprs[column] = (
            f"IF({prior_column} IS NULL, {column}, {prior_column}.id_users)"
        )
        new_exprs[column] = f"IF(op = '{operation}', id_users, {old_exprs[column]})"
    max_group_rows = max_group_size(valid_updates, ["id_copy"])
    return with_running_aggregates(
        valid_updates, ["id_copy"], ["seq"], max_group_rows, **prior_update_aggs
    ).selectExpr(
        *valid_updates.columns,
        f"{_ledger_row_sql(id_books='id_books', **old_exprs)} AS old",
        f"{_ledger_row_sql(id_books='id_books', **new_exprs)} AS new",
    )


def _with_running_totals(entries: DataFrame, opening_totals: DataFrame) -> DataFrame:
    max_group_rows = max_group_size(entries, ACCOUNT_KEY)
    running_deltas = with_running_aggregates(
        entries,
        ACCOUNT_KEY,
        ["seq"],
        max_group_rows,
        moved=RunningAggregate("sum", "delta"),
    )
    joined = look_up(
        running_deltas,
        opening_totals.withColumnRenamed("total", "opening"),
        ACCOUNT_KEY,
        "left",
    )
    total_sql = "coalesce(opening, 0) + moved AS total"
    return joined.selectExpr(
        "seq", *ACCOUNT_KEY, "delta", total_sql, "greatest(total, 0) AS counter"
    )


def _latest_holders(changes: DataFrame) -> DataFrame:
    holder_exprs = {
        column: f"max_by(new.{column}, seq)" for column in UPDATED_COLUMNS.values()
    }
    seq_exprs = {
        f"{op}_seq": f"max(IF(op = '{op}', seq, {op}_seq))" for op in UPDATED_COLUMNS
    }
    return aggregate(changes, ["id_copy", "id_books"], **holder_exprs, **seq_exprs)
