"""Entry points for the ledger jobs.

Each job reads the export or dataset in the `source` directory. Jobs that modify tables publish them
to the `target` dataset directory.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from swapshelf.functions.dates import stamp
from swapshelf.ledger import archive, posting, statements
from swapshelf.ledger.balances import (
    fill_missing_totals,
    compute_member_accounts,
    compute_title_stock,
)
from swapshelf.ledger.changes import (
    UPDATED_COLUMNS,
    apply_copy_updates,
    with_stored_copy,
)
from swapshelf.ledger.counters import (
    COUNT_CHANGED_SQL,
    COPIES_ON_HAND,
    POINTS,
    CachedCounter,
    find_drifted_counters,
)
from swapshelf.ledger.guards import find_first_failures
from swapshelf.ledger.sql_api import register_functions
from swapshelf.ledger.totals import TOTALS
from swapshelf.operators.frames import look_up, mark_matches
from swapshelf.schema import ARCHIVE, CARRIED_BALANCES, DEFAULT_CLOCK, LEDGER
from swapshelf.sources.dataset import Dataset, open_exchange, run_concurrently
from swapshelf.sources.scratch import materialize

ARCHIVE_CUTOFF = datetime(2020, 1, 1)


def user_points(spark: SparkSession, source: str) -> DataFrame:
    """Count the copies each member donated and received, and compute their points."""
    db = open_exchange(spark, source)
    return fill_missing_totals(
        db.ids("users"), compute_member_accounts(db), "given", "taken", "points"
    )


def user_reserved(spark: SparkSession, source: str) -> DataFrame:
    """Count each member's open reservations, and how many of those were issued to someone else."""
    db = open_exchange(spark, source)
    return fill_missing_totals(
        db.ids("users"), compute_member_accounts(db), "reserved", "taken_by_others"
    )


def book_on_hand(spark: SparkSession, source: str) -> DataFrame:
    """Count the donated, issued and on-hand copies of each title."""
    db = open_exchange(spark, source)
    return fill_missing_totals(
        db.ids("books"), compute_title_stock(db.history), "copies", "issued", "on_hand"
    )


def sql_functions(spark: SparkSession, source: str) -> DataFrame:
    """Register the SQL functions, and enrich each desk request with their results."""
    db = open_exchange(spark, source)
    register_functions(db)
    requests = db["stock_requests"].select("seq", "id_users", "id_books")
    members = spark.sql(
        """SELECT id_users,
                  f_user_points_calculate(id_users) AS points,
                  f_user_reserved_count(id_users) AS reserved
           FROM (SELECT DISTINCT id_users FROM {requests})""",
        requests=requests,
    )
    titles = spark.sql(
        """SELECT id_books,
                  f_book_count_calculate(id_books) AS on_hand,
                  f_book_rating(id_books) AS rating
           FROM (SELECT DISTINCT id_books FROM {requests})""",
        requests=requests,
    )
    return (
        look_up(requests.distinct(), members, "id_users", "left")
        .transform(look_up, titles, "id_books", "left")
        .select("seq", "points", "reserved", "on_hand", "rating")
        .fillna(0, ["points", "reserved", "on_hand"])
    )


def counter_drift_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the cached counters that do not match the ledger."""
    return find_drifted_counters(open_exchange(spark, source))


def member_balance_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each member's balance history."""
    return statements.compute_balance_history(open_exchange(spark, source).history)


def overdraft_audit(spark: SparkSession, source: str) -> DataFrame:
    """List the members who were issued a copy while they had no points."""
    return statements.overdrafts(open_exchange(spark, source).history)


def _refresh(
    dataset: Dataset, counter: CachedCounter, clock: datetime, ids: DataFrame | None
) -> DataFrame:
    changes_table = f"last_{counter.entity}_refresh"
    with dataset.transaction() as db:
        dataset.replace(
            changes_table, counter.refreshed(db, clock, ids).where(COUNT_CHANGED_SQL)
        )
        changes = dataset.tables[changes_table]
        counter.store(dataset, changes)
    flagged = mark_matches(
        dataset.tables[counter.table], changes.select("id"), "changed"
    )
    return flagged.select("id", counter.column, "changed", "updated_at")


def refresh_book_counts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Recompute and store the number of copies on hand for all titles, or for those in `ids`."""
    return _refresh(Dataset(spark, source, target), COPIES_ON_HAND, clock, ids)


def refresh_user_points(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Recompute and store the points of all members, or of those in `ids`."""
    return _refresh(Dataset(spark, source, target), POINTS, clock, ids)


def _backfill(
    dataset: Dataset, counter: CachedCounter, clock: datetime | None
) -> DataFrame:
    with dataset.transaction() as db:
        counter.store(
            dataset, materialize(counter.backfilled(db, clock).where(COUNT_CHANGED_SQL))
        )
    return dataset.tables[counter.table].select("id", counter.column, "updated_at")


def backfill_book_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """After a bulk load, set each title's counter to its total copies, preserving `updated_at`."""
    return _backfill(Dataset(spark, source, target), COPIES_ON_HAND, clock=None)


def backfill_user_points(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """After a bulk load, set each donor's counter to the number of copies they donated."""
    return _backfill(Dataset(spark, source, target), POINTS, clock)


def stock_donate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Insert donated copies atomically per statement, and return the outcomes with the new ids."""
    dataset = Dataset(spark, source, target)
    posting.post_donations(dataset, clock)
    return (
        dataset.logged("donation_outcomes")
        .selectExpr("seq", "ok", "id", "id_books", "id_users AS received_from")
        .withColumn("registred_at", when(col("ok"), stamp(clock)))
    )


def after_stock_insert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Insert donated copies, and return the recounts for their titles and donors."""
    dataset = Dataset(spark, source, target)
    posting.post_donations(dataset, clock)
    return dataset.logged("donation_recounts")


def stock_reserve(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Reserve all the copies a member requested, or none if they have insufficient points."""
    dataset = Dataset(spark, source, target)
    posting.post_claims(dataset, "reserve", clock)
    outcomes = dataset.logged("reserve_outcomes")
    return outcomes.select("id", "id_users", "outcome", "reserved_by", "updated_at")


def stock_issue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Issue all the copies a member requested, or none if they have insufficient points."""
    dataset = Dataset(spark, source, target)
    posting.post_claims(dataset, "issue", clock)
    outcomes = dataset.logged("issue_outcomes")
    return outcomes.select("id", "id_users", "outcome", "received_by", "updated_at")


def after_stock_update(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Apply reservations and issues without guards, and return the title and recipient recounts."""
    dataset = Dataset(spark, source, target)
    posting.post_committed_updates(dataset, clock)
    return dataset.logged("update_recounts")


def account_totals(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Post donations and approved updates, and return the stored raw totals that are nonzero.

    Unlike the cached counters, these totals reflect every change and preserve negative balances.
    """
    dataset = Dataset(spark, source, target)
    posting.post_donations(dataset, clock)
    posting.post_committed_updates(dataset, clock)
    return dataset.tables[TOTALS].where("total <> 0")


def preview_updates(
    spark: SparkSession, source: str, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Preview the copies after the pending updates. Only changed rows get a new `updated_at`."""
    db = open_exchange(spark, source)
    return apply_copy_updates(with_stored_copy(db, db["stock_requests"]), clock)


def guard_statements(spark: SparkSession, source: str) -> DataFrame:
    """Check each pending update statement against both guards, and report its first failing row."""
    db = open_exchange(spark, source)
    updates = with_stored_copy(db, db.requests("stock_requests", *UPDATED_COLUMNS))
    required_columns = [
        "statement_id",
        "seq",
        "op",
        "id_copy",
        "id_users",
        *UPDATED_COLUMNS.values(),
    ]
    return find_first_failures(db, materialize(updates.select(required_columns)))


def guard_reserve(spark: SparkSession, source: str) -> DataFrame:
    """List the pending statements whose reservations would exceed a member's points."""
    return guard_statements(spark, source).where("outcome = 'reserve'").drop("outcome")


def guard_receive(spark: SparkSession, source: str) -> DataFrame:
    """List the pending statements in which a copy's resulting recipient has no points."""
    return guard_statements(spark, source).where("outcome = 'receive'").drop("outcome")


def ledger_replay(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Replay the full desk log in order, with guards and rollbacks, and return statement outcomes."""
    dataset = Dataset(spark, source, target)
    posting.post_statements(dataset, clock)
    return dataset.logged("statement_outcomes")


def ledger_archive(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    issued_before: datetime = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Archive copies issued before the cutoff in monthly partitions, and return the balance sheet."""
    dataset = Dataset(spark, source, target)
    with dataset.transaction() as db:
        to_archive, retained = archive.split_ledger(db.ledger, issued_before)
        writes = [
            partial(
                dataset.append,
                ARCHIVE.name,
                archive.repartition_by_issue_month(to_archive),
                "issue_month",
            ),
            partial(dataset.replace, LEDGER.name, retained),
            partial(
                dataset.replace,
                CARRIED_BALANCES,
                archive.compute_carried_balances(db, to_archive),
            ),
        ]
        run_concurrently(spark, writes)
    return archive.build_balance_sheet(dataset.tables)
