"""Partition a desk log into conflict groups: sets of statements with interdependent outcomes.

A member whose balance covers all their claims at once can never fail a guard. The remaining members
are at risk, and a statement's outcome depends only on their donations and on the rows for copies
they hold or claim. At-risk members are connected if those rows share a copy or a statement, and
each connected component is a conflict group. Groups are independent, so they are replayed in
parallel, and all other rows can be skipped.
"""

from collections import ChainMap
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from swapshelf.operators.components import component_stars, with_component
from swapshelf.operators.frames import aggregate, look_up, union_all
from swapshelf.operators.key_sets import prefilter_by_keys
from swapshelf.operators.tasks import map_rows, portable
from swapshelf.sources.scratch import materialize, materialize_with_metric

# A statement of one member's donations is represented by a single row, regardless of its size.
IS_REPRESENTATIVE_SQL = "gift_size IS NULL OR seq = turn"

_FAILURES_DDL = "member bigint, turn bigint, id_copy bigint, seq bigint, outcome string"
_STEP_COLUMNS = (
    "turn",
    "id_copy",
    "seq",
    "op",
    "id_users",
    "reserved_by",
    "received_by",
    "gift_size",
)


class ConflictGroups:
    """The conflict groups in a log's `rows`, given opening `accounts` (member, balance, reserved)."""

    def __init__(self, rows: DataFrame, accounts: DataFrame, max_rows_per_task: int):
        self._all_rows = rows
        self._fits_a_task = f"size <= {max_rows_per_task}"
        rows = rows.where(IS_REPRESENTATIVE_SQL)
        at_risk = materialize(_find_at_risk_members(rows, accounts))
        stakeholders, count = materialize_with_metric(
            _get_copy_stakeholders(rows, at_risk)
        )
        at_risk_rows = materialize(
            _get_at_risk_rows(rows, at_risk, stakeholders, count)
        )
        edges = _build_member_edges(stakeholders, "id_copy", "member").union(
            _build_member_edges(at_risk_rows, "turn", "stakeholder")
        )
        components = component_stars(edges.distinct())
        self._rows = with_component(at_risk_rows, "stakeholder", components)
        self._at_risk = with_component(at_risk, "member", components)
        sizes = aggregate(self._rows, ["component"], size="count(*)")
        self._sizes, self._large = materialize_with_metric(
            sizes, f"count_if(NOT {self._fits_a_task})"
        )

    def failures_in_small_knots(self, dangling_rows: DataFrame) -> DataFrame:
        """Replay each group that fits in one task, and return each statement's first guard failure.

        `dangling_rows` holds the rows with unknown ids, whose statements always fail.
        """
        vetoed_statements = dangling_rows.selectExpr(
            "turn", "true AS vetoed"
        ).distinct()
        steps = union_all(
            [self._at_risk, look_up(self._rows, vetoed_statements, "turn", "left")]
        )
        sorted_steps = (
            look_up(steps, self._sizes.where(self._fits_a_task), "component", "semi")
            .selectExpr(
                *"component turn member balance reserved id_copy seq op id_users".split(),
                *(
                    "reserved_by",
                    "received_by",
                    "coalesce(gift_size, 1) AS copies",
                    "vetoed",
                ),
            )
            .repartition("component")
            .sortWithinPartitions("component", "turn", "id_copy", "seq")
        )
        return materialize(
            map_rows(sorted_steps, _replay_conflict_groups, _FAILURES_DDL)
        )

    def rows_of_large_knots(self) -> DataFrame | None:
        if not self._large:
            return None
        large_groups = self._sizes.where(f"NOT {self._fits_a_task}")
        turns = (
            look_up(self._rows, large_groups, "component", "semi")
            .select("turn")
            .distinct()
        )
        return materialize(look_up(self._all_rows, turns, "turn", "semi"))


def _find_at_risk_members(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    checked_members = rows.where("op <> 'donate'").selectExpr(
        "stack(2, id_users, 1, IF(op = 'reserve', received_by, NULL), 0) AS (member, claims)"
    )
    claim_counts = aggregate(
        checked_members.where("member IS NOT NULL"), ["member"], claims="sum(claims)"
    )
    joined = claim_counts.join(
        accounts.select("member", "balance", "reserved"), "member", "left"
    )
    return joined.fillna(0).where("balance - reserved <= claims").drop("claims")


def _get_copy_stakeholders(rows: DataFrame, at_risk: DataFrame) -> DataFrame:
    """Pair each `id_copy` in the log with every at-risk `member` who holds or claims it."""
    copy_members = rows.where("op <> 'donate'").selectExpr(
        "id_copy", "explode(array(id_users, reserved_by, received_by)) AS member"
    )
    return look_up(copy_members, at_risk, "member", "semi").distinct()


def _get_at_risk_rows(
    rows: DataFrame, at_risk: DataFrame, stakeholders: DataFrame, count: int
) -> DataFrame:
    """Return the rows that may affect at-risk members, each with one of them as `stakeholder`."""
    steps = rows.select(*_STEP_COLUMNS)
    stakeholder_per_copy = aggregate(
        stakeholders, ["id_copy"], stakeholder="min(member)"
    )
    updates = prefilter_by_keys(
        steps.where("op <> 'donate'"), stakeholders.select("id_copy"), count
    )
    donations = steps.where("op = 'donate'").withColumn("stakeholder", col("id_users"))
    at_risk_ids = at_risk.selectExpr("member AS stakeholder")
    return union_all(
        [
            look_up(updates, stakeholder_per_copy, "id_copy"),
            look_up(donations, at_risk_ids, "stakeholder", "semi"),
        ]
    )


def _build_member_edges(rows: DataFrame, shared: str, member: str) -> DataFrame:
    """Build edges from each member to the lowest member id with the same `shared` column value."""
    id_ranges = aggregate(
        rows, [shared], lowest=f"min({member})", highest=f"max({member})"
    )
    connected_rows = look_up(rows, id_ranges.where("lowest < highest"), shared)
    return connected_rows.where(f"{member} <> lowest").selectExpr(
        f"{member} AS a", "lowest AS b"
    )


@portable
def _replay_conflict_groups(steps: Iterator[tuple]) -> Iterator[tuple]:
    """Replay each group's statements in order, and yield their guard failures.

    Rows with a null `turn` initialize the accounts of the group's at-risk members.
    """
    for _, group in groupby(steps, itemgetter(0)):
        accounts, copy_states = {}, {}
        for turn, rows in groupby(group, itemgetter(1)):
            if turn is None:
                accounts = {row[2]: row[3:5] for row in rows}
            elif failure := _replay_statement(
                accounts, copy_states, (row[5:] for row in rows)
            ):
                yield failure[0], turn, *failure[1:]


def _replay_statement(
    accounts: dict, copy_states: dict, rows: Iterator[tuple]
) -> tuple | None:
    """Return the first guard failure. If there is none, commit the statement unless it is vetoed."""
    pending_accounts = ChainMap({}, accounts)
    pending_states = ChainMap({}, copy_states)

    def adjust_account(
        member: int | None, balance_delta: int, reserved_delta: int
    ) -> None:
        if member in accounts:
            balance, reserved = pending_accounts[member]
            pending_accounts[member] = (
                balance + balance_delta,
                reserved + reserved_delta,
            )

    for (
        copy_id,
        seq,
        op,
        member,
        stored_reserver,
        stored_recipient,
        num_copies,
        vetoed,
    ) in rows:
        if op == "donate":
            adjust_account(member, num_copies, 0)
            continue
        old_state = pending_states.get(copy_id, (stored_reserver, stored_recipient))
        reserver, recipient = new_state = (
            (member, old_state[1]) if op == "reserve" else (old_state[0], member)
        )
        if reserver != old_state[0] and reserver in accounts:
            balance, reserved = pending_accounts[reserver]
            if balance <= reserved:
                return reserver, copy_id, seq, "reserve"
        if recipient in accounts and pending_accounts[recipient][0] <= 0:
            return recipient, copy_id, seq, "receive"
        for (reserver, recipient), sign in ((old_state, -1), (new_state, 1)):
            adjust_account(recipient, -sign, 0)
            adjust_account(reserver, 0, sign * (reserver != recipient))
        pending_states[copy_id] = new_state
    if not vetoed:
        accounts.update(pending_accounts.maps[0])
        copy_states.update(pending_states.maps[0])
    return None
