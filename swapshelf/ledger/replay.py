"""Distributed replay of the request log, equivalent to running its statements sequentially.

A statement's outcome depends on the accounts of the members it involves, which in turn depend on
the outcomes of earlier statements. The log is partitioned into independent conflict groups (see
`knots`), each replayed in order by one task. A group that is too large for a task is solved by
fixed-point iteration instead. Most dependencies stay within one member, so each iteration has two
steps:

1. Per copy, find who holds the copy before each row, assuming the previous iteration's outcomes.
   Route the row to the requesting member and to the holders it replaces or depends on.
2. Per member, apply the guards in order and roll back the statements that fail.

The earliest incorrect statement in one iteration is correct in the next, so the iterations converge
to the sequential result. Their number depends on the longest chain of *different* members whose
outcomes invalidate each other, not on the length of the log. Each iteration recomputes only the
members who share a copy with a statement whose outcome has just changed.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from swapshelf.functions.rules import quoted_list
from swapshelf.ledger.accounts import replay_statements
from swapshelf.ledger.changes import (
    UPDATED_COLUMNS,
    with_stored_copy,
    with_dangling_flag,
)
from swapshelf.ledger.guards import GUARDS
from swapshelf.ledger.knots import IS_REPRESENTATIVE_SQL, ConflictGroups
from swapshelf.ledger.timelines import SEGMENT_ROWS, Timelines
from swapshelf.ledger.totals import get_member_balances
from swapshelf.operators.frames import aggregate, max_group_size, look_up, union_all
from swapshelf.operators.key_sets import anti_join_keys
from swapshelf.operators.running import RunningAggregate, with_running_aggregates
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.scratch import materialize, materialize_with_metric

# Row execution order. A statement's `turn` is its lowest seq.
ROW_ORDER = ("turn", "id_copy", "seq")

# A conflict group runs once while a segment runs in every iteration, so a single task can handle
# a group the size of several segments.
SEGMENTS_PER_CONFLICT_GROUP = 10

_FAILURE_OUTCOMES = (*GUARDS, "reference")


class ReplayResult(NamedTuple):
    """Each statement's `outcome` and `failed_seq`, and the accepted request rows."""

    outcomes: DataFrame
    accepted: DataFrame


def replay_requests(
    db: Exchange, requests: DataFrame, stretch_rows: int = SEGMENT_ROWS
) -> ReplayResult:
    """Validate deduplicated requests as if their statements ran sequentially."""
    requests, num_requests = materialize_with_metric(requests.drop("requested_at"))
    is_single_donor = f"bool_and(op = 'donate') AND {_all_equal_sql('id_users')}"
    donation_size = f"IF({is_single_donor}, count(*), NULL)"
    statements = materialize(
        aggregate(requests, ["statement_id"], turn="min(seq)", gift_size=donation_size)
    )
    # Join `turn` while the rows are still narrow, and add the copy columns last.
    sequenced = materialize(
        look_up(with_dangling_flag(db, requests), statements, "statement_id")
    )
    effective = union_all(
        [
            sequenced.where("op = 'donate'"),
            with_stored_copy(db, sequenced, num_requests),
        ]
    )
    rows = materialize(effective)

    member_ids = rows.selectExpr("explode(array(id_users, reserved_by, received_by))")
    accounts = materialize(
        get_member_balances(db, member_ids).withColumnRenamed("id_users", "member")
    )
    groups = ConflictGroups(rows, accounts, SEGMENTS_PER_CONFLICT_GROUP * stretch_rows)
    dangling = materialize(rows.where("dangling").select(*ROW_ORDER, "dangling"))
    failures = _combine_failures(dangling, groups.failures_in_small_knots(dangling))
    if (large_group_rows := groups.rows_of_large_knots()) is not None:
        failures = failures.unionByName(
            _RequestTimelines(large_group_rows, accounts, stretch_rows).settle()
        )

    rank = f"array_position(array({quoted_list(_FAILURE_OUTCOMES)}), outcome)"
    first_failures, num_failed = materialize_with_metric(
        aggregate(failures, ["turn"], first=f"min((id_copy, seq, {rank}, outcome))")
    )
    outcomes = statements.join(first_failures, "turn", "left").selectExpr(
        "statement_id",
        "coalesce(first.outcome, 'ok') AS outcome",
        "first.seq AS failed_seq",
    )
    return ReplayResult(
        outcomes, anti_join_keys(rows, first_failures.select("turn"), num_failed)
    )


def _all_equal_sql(column: str) -> str:
    return f"count({column}) = count(*) AND min({column}) = max({column})"


def _combine_failures(rows: DataFrame, guard_failures: DataFrame | None) -> DataFrame:
    """Union reference failures (unknown ids, with a null `member`) with the guard failures."""
    reference_failures = rows.where("dangling").selectExpr(
        "CAST(NULL AS bigint) AS member", *ROW_ORDER, "'reference' AS outcome"
    )
    return (
        reference_failures
        if guard_failures is None
        else reference_failures.unionByName(guard_failures)
    )


class _RequestTimelines(Timelines):
    rules = staticmethod(replay_statements)
    result_ddl = "turn bigint, id_copy bigint, seq bigint, outcome string"
    order = ROW_ORDER

    def __init__(self, rows: DataFrame, accounts: DataFrame, stretch_rows: int):
        self._all_rows = rows
        rows = rows.where(IS_REPRESENTATIVE_SQL)
        # Rows with the same `subject` key can affect each other. Each donation has a unique key.
        subject_expr = (
            "(op = 'donate' AS is_new, IF(op = 'donate', seq, id_copy) AS id)"
        )
        self._rows = rows.selectExpr("*", f"{subject_expr} AS subject")
        self._mentions = self._rows.selectExpr(
            "explode(array(id_users, reserved_by, received_by)) AS member",
            "turn AS position",
            "subject",
        ).where("member IS NOT NULL")
        self._busiest_copy = max_group_size(self._rows, ["subject"])
        super().__init__(self._mentions, accounts, stretch_rows)

    def also_affected(self, changes: DataFrame) -> DataFrame:
        changed_rows = look_up(self._rows, changes.select("turn"), "turn", "semi")
        subjects = changed_rows.select("subject").distinct()
        return look_up(self._mentions, subjects, "subject", "semi").select("member")

    def events(
        self, previous_results: DataFrame | None, members: DataFrame | None
    ) -> DataFrame:
        rows = self._rows
        if members is not None:
            subjects = look_up(self._mentions, members, "member", "semi").select(
                "subject"
            )
            rows = look_up(rows, subjects.distinct(), "subject", "semi")
        failed_statements = aggregate(
            _combine_failures(self._all_rows, previous_results),
            ["turn"],
            failures="count(*)",
            sole_objector=f"IF({_all_equal_sql('member')}, min(member), NULL)",
        )
        rows = look_up(rows, failed_statements, "turn", "left")
        members_expr = "array(id_users, IF(op = 'reserve', old_reserved_by, NULL), old_received_by)"
        return (
            _with_holders(rows, self._busiest_copy)
            .selectExpr("*", f"explode(array_distinct({members_expr})) AS member")
            .where("member IS NOT NULL")
            .selectExpr(
                "member",
                *ROW_ORDER,
                "op",
                "coalesce(gift_size, 1) AS copies",
                "id_users <=> member AS mine",
                "old_reserved_by <=> member AS was_reserver",
                "old_received_by <=> member AS was_taker",
                "failures IS NOT NULL AND NOT sole_objector <=> member AS vetoed",
            )
        )


def _with_holders(rows: DataFrame, max_rows_per_copy: int) -> DataFrame:
    """Add `old_reserved_by` and `old_received_by`, the copy's holders just before each row.

    Each comes from the latest write in the same statement, falling back to the latest write of an
    accepted statement and then to the ledger.
    """
    aggregates, holder_exprs = {}, []
    for operation, column in UPDATED_COLUMNS.items():
        write_expr = f"IF(op = '{operation}', (turn, seq, id_users), NULL)"
        attempted = f"tried_{operation}"
        accepted = f"stood_{operation}"
        aggregates[attempted] = RunningAggregate("max", write_expr, before=True)
        aggregates[accepted] = RunningAggregate(
            "max", f"IF(failures IS NULL, {write_expr}, NULL)", before=True
        )
        holder_exprs.append(
            f"""CASE WHEN {attempted}.turn = turn THEN {attempted}.id_users
                WHEN {accepted} IS NOT NULL THEN {accepted}.id_users ELSE {column} END AS old_{column}"""
        )
    with_last_writes = with_running_aggregates(
        rows, ["subject"], ["turn", "seq"], max_rows_per_copy, **aggregates
    )
    return with_last_writes.selectExpr(*rows.columns, *holder_exprs)
