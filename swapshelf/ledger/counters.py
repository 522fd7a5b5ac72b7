"""Cached counters on titles and members, and their reconciliation with the ledger."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from swapshelf.functions.dates import resolve_updated_at
from swapshelf.ledger.balances import compute_member_accounts, shelf_counts
from swapshelf.ledger.totals import read_stored_totals
from swapshelf.operators.frames import aggregate, only_for, union_all
from swapshelf.sources.dataset import Dataset, run_concurrently
from swapshelf.sources.exchange import Exchange

COUNT_CHANGED_SQL = "NOT old_count <=> new_count"


@dataclass(frozen=True)
class CachedCounter:
    """A `column` of `table` that caches an `account` total.

    `credited_by` is the ledger column that identifies the row credited with a copy. The methods
    produce or consume *recounts*: rows of `entity`, `id`, `old_count`, `new_count` and the
    `updated_at` for the new count.
    """

    entity: str
    table: str
    column: str
    account: str
    credited_by: str
    true_counts: Callable[[Exchange], DataFrame]

    def refreshed(
        self, db: Exchange, clock: datetime | None, ids: DataFrame | None = None
    ) -> DataFrame:
        """Recompute the counter from the ledger for all rows, or for the single-column `ids`."""
        rows = db[self.table]
        counts = self.true_counts(db).toDF("id", "new_count")
        if ids is not None:
            rows = only_for(rows, ids.toDF("id"))
            counts = only_for(counts, ids.toDF("id"))
        joined = rows.join(counts, "id", "left")
        return self._recounts(joined.fillna(0, "new_count"), clock)

    def posted(self, db: Exchange, clock: datetime, ids: DataFrame) -> DataFrame:
        """Return the same recounts as `refreshed`, using the stored totals instead of the ledger."""
        totals = read_stored_totals(db, self.account, ids)
        joined = db.rows_for(self.table, ids.toDF("id")).join(totals, "id", "left")
        return self._recounts(
            joined.selectExpr("*", "greatest(total, 0) AS new_count"), clock
        )

    def backfilled(self, db: Exchange, clock: datetime | None) -> DataFrame:
        """Count all copies ever donated, as after a bulk load. Rows with no copies are omitted."""
        counts = aggregate(
            db.history, [col(self.credited_by).alias("id")], new_count="count(*)"
        )
        return self._recounts(db[self.table].join(counts, "id"), clock)

    def store(self, dataset: Dataset, recounts: DataFrame) -> None:
        """Update the table with this entity's changed counts from the materialized `recounts`."""
        changes = recounts.where(f"entity = '{self.entity}' AND {COUNT_CHANGED_SQL}")
        updates = changes.selectExpr("id", f"new_count AS {self.column}", "updated_at")
        dataset.amend(self.table, updates)

    def _recounts(self, df: DataFrame, clock: datetime | None) -> DataFrame:
        """Select the recount columns. If `clock` is None, `updated_at` is left unchanged."""
        recounts = df.selectExpr(
            f"'{self.entity}' AS entity",
            "id",
            f"bigint({self.column}) AS old_count",
            "new_count",
            "updated_at",
        )
        if clock is None:
            return recounts
        return recounts.withColumn(
            "updated_at", resolve_updated_at(expr(COUNT_CHANGED_SQL), clock)
        )


COPIES_ON_HAND = CachedCounter(
    entity="book",
    table="books",
    column="book_count",
    account="on_hand",
    credited_by="id_books",
    true_counts=lambda db: shelf_counts(db.ledger).select("id_books", "on_hand"),
)
POINTS = CachedCounter(
    entity="user",
    table="users",
    column="books_count",
    account="points",
    credited_by="received_from",
    true_counts=lambda db: compute_member_accounts(db).select("id_users", "points"),
)
COUNTERS = (COPIES_ON_HAND, POINTS)


def write_recounts(dataset: Dataset, recounts: DataFrame) -> None:
    """Write the materialized `recounts` of both counters to their tables concurrently."""
    run_concurrently(
        dataset.spark,
        [partial(counter.store, dataset, recounts) for counter in COUNTERS],
    )


def find_drifted_counters(db: Exchange) -> DataFrame:
    """Return the cached counters that are null or differ from the ledger."""
    recounts = union_all(counter.refreshed(db, clock=None) for counter in COUNTERS)
    return recounts.where(COUNT_CHANGED_SQL).selectExpr(
        "entity",
        "id",
        "old_count AS cached",
        "new_count AS actual",
        "cached - actual AS drift",
    )
