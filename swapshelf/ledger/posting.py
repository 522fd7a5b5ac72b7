"""Apply a batch of stock requests to a dataset.

Each function commits the ledger, its totals, the cached counters, the outcomes and the rejected
requests in one transaction, and is a no-op if the dataset has already processed those requests.
Only a dataset's first change aggregates the full ledger. Later changes update the stored totals
incrementally.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from swapshelf.functions.dates import stamp
from swapshelf.ledger.changes import (
    UPDATED_COLUMNS,
    build_donated_copies,
    get_earliest_claims,
    resolve_claims,
    get_stored_copies,
    apply_copy_updates,
    validate_donations,
    with_stored_copy,
)
from swapshelf.ledger.counters import COPIES_ON_HAND, POINTS, CachedCounter
from swapshelf.ledger.guards import find_first_failures
from swapshelf.ledger.replay import ROW_ORDER, replay_requests
from swapshelf.ledger.totals import keep_totals
from swapshelf.operators.frames import look_up
from swapshelf.operators.running import with_new_ids
from swapshelf.schema import LEDGER
from swapshelf.sources.dataset import Dataset, run_concurrently
from swapshelf.sources.scratch import materialize, materialize_with_metric


def _claim_stock_requests(dataset: Dataset, job: str, *operations: str) -> bool:
    return dataset.claim_requests(job, "stock_requests", *operations)


def _post_to_ledger(
    dataset: Dataset,
    write_ledger: Callable[[], None],
    update_totals: Callable[[], None],
    affected_ids: DataFrame,
    clock: datetime,
    log: str,
) -> None:
    """Update the totals and refresh the cached counters concurrently with the ledger write.

    `affected_ids` has a title id column followed by a member id column. The counters for those ids
    are refreshed and recorded in `log`.
    """

    def refresh_counter(counter: CachedCounter, column: str) -> None:
        recounts = counter.posted(dataset.tables, clock, affected_ids.select(column))
        counter.store(dataset, dataset.log(log, recounts))

    def update_accounts() -> None:
        update_totals()
        pairs = zip((COPIES_ON_HAND, POINTS), affected_ids.columns, strict=True)
        run_concurrently(
            dataset.spark, [partial(refresh_counter, *pair) for pair in pairs]
        )

    run_concurrently(dataset.spark, [write_ledger, update_accounts])


def post_donations(dataset: Dataset, clock: datetime) -> None:
    """Append donations and credit the donors. Logs `donation_outcomes` and `donation_recounts`."""
    if not _claim_stock_requests(dataset, "post_donations", "donate"):
        return
    with dataset.transaction() as db:
        donations = db.requests("stock_requests", "donate")
        validated = dataset.log("donation_outcomes", validate_donations(db, donations))
        copies = build_donated_copies(validated.where("ok"), stamp(clock))
        rejects = validated.where("NOT ok").selectExpr(
            *donations.columns, "'reference' AS reason"
        )
        logs = {"rejected_donations": rejects}
        write_ledger = partial(dataset.write, append={LEDGER.name: copies}, log=logs)
        update_totals = partial(keep_totals, dataset, db, added=copies)
        affected_ids = copies.select("id_books", "received_from")
        _post_to_ledger(
            dataset,
            write_ledger,
            update_totals,
            affected_ids,
            clock,
            "donation_recounts",
        )


def post_claims(dataset: Dataset, operation: str, clock: datetime) -> None:
    """Validate and atomically apply each member's reservations or issues. Logs `<op>_outcomes`."""
    if not _claim_stock_requests(dataset, "post_claims", operation):
        return
    with dataset.transaction() as db:
        claims = materialize(with_stored_copy(db, get_earliest_claims(db, operation)))
        validated = look_up(claims, find_first_failures(db, claims), "statement_id")
        outcomes = dataset.log(
            f"{operation}_outcomes", resolve_claims(validated, operation, clock)
        )

        copies = outcomes.where("outcome = 'ok'").select(LEDGER.columns)
        rejects = outcomes.where("outcome <> 'ok'").selectExpr(
            "seq", "op", "id AS id_copy", "id_users", "outcome AS reason"
        )
        logs = {"rejected_claims": rejects}
        write_ledger = partial(dataset.write, update={LEDGER.name: copies}, log=logs)
        replaced = get_stored_copies(claims).join(copies, "id", "semi")
        update_totals = partial(
            keep_totals, dataset, db, added=copies, removed=replaced
        )
        affected_ids = copies.select("id_books", "received_by")
        _post_to_ledger(
            dataset,
            write_ledger,
            update_totals,
            affected_ids,
            clock,
            f"{operation}_recounts",
        )


def post_committed_updates(dataset: Dataset, clock: datetime) -> None:
    """Apply reservations and issues that were approved upstream. Logs `update_recounts`."""
    if not _claim_stock_requests(dataset, "post_committed_updates", *UPDATED_COLUMNS):
        return
    with dataset.transaction() as db:
        updates = materialize(with_stored_copy(db, db["stock_requests"]))
        copies = materialize(apply_copy_updates(updates, clock))
        write_ledger = partial(dataset.upsert, LEDGER.name, copies, LEDGER.key)
        update_totals = partial(
            keep_totals, dataset, db, copies, removed=get_stored_copies(updates)
        )
        affected_ids = copies.select("id_books", "received_by")
        _post_to_ledger(
            dataset, write_ledger, update_totals, affected_ids, clock, "update_recounts"
        )


def post_statements(
    dataset: Dataset, clock: datetime, requests: DataFrame | None = None
) -> None:
    """Replay the batch's request log, or `requests` if given. Logs `statement_outcomes`."""
    if not _claim_stock_requests(
        dataset, "post_statements", "donate", *UPDATED_COLUMNS
    ):
        return
    with dataset.transaction() as db:
        request_log = db.requests("stock_requests") if requests is None else requests
        outcomes, accepted = replay_requests(db, request_log)
        sort_key = f"({', '.join(ROW_ORDER)})"
        outcomes = dataset.log("statement_outcomes", outcomes)
        accepted = materialize(accepted.drop("statement_id"))
        donations = accepted.where("op = 'donate'")
        updates = accepted.where("op <> 'donate'")
        # The dataset caches the last id, so appending the copies does not look it up again.
        numbered = with_new_ids(donations, sort_key, lit(dataset.last_id(LEDGER.name)))
        new_copies, num_donated = materialize_with_metric(
            build_donated_copies(numbered, stamp(clock))
        )
        copies = materialize(apply_copy_updates(updates, clock, sort_key))
        logs = {"rejected_statements": outcomes.where("outcome <> 'ok'")}

        def write_ledger() -> None:
            dataset.write(update={LEDGER.name: copies}, log=logs)
            if num_donated:
                dataset.append(LEDGER.name, new_copies)

        added = new_copies.union(copies)
        removed = get_stored_copies(updates)
        update_totals = partial(keep_totals, dataset, db, added, removed)
        # A reservation affects the current holder. Later recipients have their own issue rows.
        member_expr = "IF(op = 'reserve', received_by, id_users) AS member"
        affected_ids = accepted.selectExpr("id_books", member_expr)
        _post_to_ledger(
            dataset,
            write_ledger,
            update_totals,
            affected_ids,
            clock,
            "statement_recounts",
        )
