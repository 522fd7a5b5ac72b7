"""Streaming admission control: accept or reject desk requests against live balances.

Balances and claims are stored in dataset tables rather than in one state store entry per member,
so a member may hold any number of copies and state never expires. All of these tables are bucketed,
and a micro-batch reads only the buckets for the accounts, copies and claims it references.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swapshelf.ledger.accounts import admit_requests
from swapshelf.ledger.timelines import SEGMENT_ROWS, Timelines
from swapshelf.ledger.totals import open_totals, get_member_balances
from swapshelf.operators.frames import aggregate, look_up, upsert_rows
from swapshelf.schema import LEDGER
from swapshelf.sources.dataset import Dataset, run_concurrently
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.scratch import materialize
from swapshelf.streaming.runner import CATCH_UP, Feed, Pace

_DECISION_FIELDS = "seq bigint, op string, id_copy bigint, decision string, balance bigint, reserved bigint"
_DECISIONS_SCHEMA = f"member bigint, {_DECISION_FIELDS}"
_CLAIM_KEY = ["member", "id_copy"]
_CLAIMS_SCHEMA = "member bigint, id_copy bigint, reserved_at bigint, issued_at bigint"
_ACCOUNTS_SCHEMA = "id bigint, balance bigint, reserved bigint"


def stream_admission(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = CATCH_UP
) -> DataFrame:
    """Append a decision for each request to `admission_decisions`.

    A request for a copy held by another member would also change that member's account. It is
    marked 'deferred' and written to `deferred_requests` for the batch guards to process.
    """
    feed = Feed(spark, source, "stock_requests", target, pace)
    requests = feed.rows.where(
        "id_users IS NOT NULL AND op IN ('donate', 'reserve', 'issue')"
    )
    db = feed.run("admission", requests.dropDuplicates(["seq"]), _record_decisions)
    return db.get("admission_decisions", _DECISIONS_SCHEMA).selectExpr(
        "seq",
        "member AS id_users",
        "decision",
        "balance",
        "reserved AS open_reservations",
    )


def _record_decisions(dataset: Dataset, requests: DataFrame) -> None:
    init_tasks = [
        partial(dataset.bucket, LEDGER.name, "id"),
        partial(open_totals, dataset),
    ]
    run_concurrently(dataset.spark, init_tasks)
    dataset.bucket("admitted_claims", *_CLAIM_KEY, ddl=_CLAIMS_SCHEMA)
    dataset.bucket("live_accounts", "id", ddl=_ACCOUNTS_SCHEMA)

    decisions = decide_requests(dataset.tables, requests)
    accounts = aggregate(
        decisions,
        ["member"],
        balance="max_by(balance, seq)",
        reserved="max_by(reserved, seq)",
    )
    deferred = requests.join(decisions.where("decision = 'deferred'"), "seq", "semi")
    dataset.write(
        append={
            "admission_decisions": decisions,
            "admitted_claims": _extract_claims(decisions),
            "deferred_requests": deferred,
        },
        update={"live_accounts": accounts.withColumnRenamed("member", "id")},
    )


def decide_requests(
    db: Exchange, requests: DataFrame, stretch_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Decide deduplicated requests in `seq` order per member, starting from the state in `db`."""
    claim_keys = requests.where("op <> 'donate'").selectExpr(
        "id_users AS member", "id_copy"
    )
    copies = db.rows_for(LEDGER.name, claim_keys.selectExpr("id_copy AS id"))
    on_hand = copies.where("received_by IS NULL").selectExpr(
        "id AS id_copy", "reserved_by"
    )
    events = look_up(
        requests, on_hand.selectExpr("*", "true AS on_hand"), "id_copy", "left"
    ).selectExpr(
        "id_users AS member",
        "seq",
        "op",
        "id_copy",
        """CASE WHEN reserved_by = id_users THEN 'held'
            WHEN on_hand AND reserved_by IS NULL THEN 'free' ELSE 'gone' END AS status""",
    )
    if "admitted_claims" in db:
        existing_claims = _merge_claims(db.rows_for("admitted_claims", claim_keys))
        events = _apply_claims(events, existing_claims, lower_seq_only=False)

    member_ids = requests.selectExpr("id_users AS id")
    accounts = get_member_balances(db, member_ids).withColumnRenamed("id_users", "id")
    if "live_accounts" in db:
        accounts = upsert_rows(
            accounts, db.rows_for("live_accounts", member_ids), ["id"]
        )
    accounts = accounts.withColumnRenamed("id", "member")
    return _Admission(materialize(events), accounts, stretch_rows).settle()


class _Admission(Timelines):
    rules = staticmethod(admit_requests)
    result_ddl = _DECISION_FIELDS
    order = ("seq",)

    def __init__(self, requests: DataFrame, accounts: DataFrame, stretch_rows: int):
        super().__init__(
            requests.selectExpr("member", "seq AS position"), accounts, stretch_rows
        )
        self._requests = requests

    def events(
        self, assumed_decisions: DataFrame | None, members: DataFrame | None
    ) -> DataFrame:
        """Return the requests, updating statuses so each segment sees earlier segments' claims."""
        if assumed_decisions is None:
            return self._requests
        return _apply_claims(
            self._requests, _extract_claims(assumed_decisions), lower_seq_only=True
        )


def _extract_claims(decisions: DataFrame) -> DataFrame:
    """Return the `seq` of the first accepted reservation and issue per member and copy."""
    accepted = decisions.where("decision = 'accepted' AND op <> 'donate'")
    seq_exprs = (
        "IF(op = 'reserve', seq, NULL) reserved_at",
        "IF(op = 'issue', seq, NULL) issued_at",
    )
    return _merge_claims(accepted.selectExpr(*_CLAIM_KEY, *seq_exprs))


def _merge_claims(claims: DataFrame) -> DataFrame:
    return aggregate(
        claims, _CLAIM_KEY, reserved_at="min(reserved_at)", issued_at="min(issued_at)"
    )


def _apply_claims(
    events: DataFrame, claims: DataFrame, lower_seq_only: bool
) -> DataFrame:
    """Update each event's `status` from the member's own accepted claims on the same copy.

    Claims from earlier micro-batches apply regardless of `seq`, so a late request cannot undo them.
    """
    seq_predicate = "< seq" if lower_seq_only else "IS NOT NULL"
    status_sql = f"""CASE WHEN issued_at {seq_predicate} THEN 'gone'
        WHEN reserved_at {seq_predicate} THEN 'held' ELSE status END AS status"""
    joined = look_up(events, claims, _CLAIM_KEY, "left")
    return joined.selectExpr("member", "seq", "op", "id_copy", status_sql)
