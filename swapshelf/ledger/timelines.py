"""Apply stateful credit rules to each member's timeline, where a rejection affects later events.

Spark shuffles events by member and sorts them, and the rules stream over the result. To handle
skew, a very long timeline is split into segments (the `stretch` column) that run in parallel, each
from an estimated opening state. Each iteration refines the estimates from the previous iteration's
closing states. At least one more segment becomes correct each time, and in practice most do. At
convergence, every segment's opening state equals the previous segment's closing state, so the
result is identical to a sequential run.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from swapshelf.ledger.accounts import Rules, reopen_stretches, run_stretches
from swapshelf.operators.frames import aggregate, differing_rows, look_up, union_all
from swapshelf.operators.running import with_slice
from swapshelf.operators.tasks import map_rows, portable
from swapshelf.sources.scratch import materialize, materialize_with_metric

# A timeline with more events than this is split into segments of about half this size.
SEGMENT_ROWS = 50_000

_LEADING_COLUMNS_DDL = "member bigint, stretch int, closing array<array<bigint>>"
_NULL_SEGMENT_SQL = "CAST(NULL AS int) AS stretch"


class Timelines(ABC):
    """Base class for processing member timelines. Subclasses supply the events and the rules.

    `mentions` has a row (`member`, `position`) for each likely event and must cover every member.
    `accounts` has `member`, `balance` and `reserved`; a member without a row starts at zero.
    """

    # The rules receive every event column except `member`, and yield rows matching `result_ddl`.
    rules: Rules
    result_ddl: str
    # The event columns to sort by. The first is the position.
    order: Sequence[str]

    def __init__(self, mentions: DataFrame, accounts: DataFrame, stretch_rows: int):
        counts = aggregate(mentions, ["member"], events="count(*)")
        initial_states = counts.join(
            accounts.select("member", "balance", "reserved"), "member", "left"
        )
        self._members, max_events = materialize_with_metric(
            initial_states.fillna(0), "max(events)"
        )
        self._cuts, self._most_cuts = None, 0
        if max_events > stretch_rows:
            # Sampled boundaries keep segments balanced even when events are clustered in time.
            skewed_members = self._members.where(f"events > {stretch_rows}")
            sampled = mentions.sample(2 / stretch_rows, seed=0).join(
                skewed_members, "member", "semi"
            )
            boundaries = aggregate(
                sampled, ["member"], _cuts="sort_array(collect_set(position))"
            )
            self._cuts, self._most_cuts = materialize_with_metric(
                boundaries, "max(size(_cuts))"
            )

    @abstractmethod
    def events(
        self, previous_results: DataFrame | None, members: DataFrame | None
    ) -> DataFrame:
        """Return the events for at least `members`, given the previous iteration's results.

        In the first iteration both arguments are None and all members' events are returned.
        """

    def also_affected(self, changes: DataFrame) -> DataFrame | None:
        """Return members whose events depend on `changes`, or None if members are independent."""
        return None

    def settle(self) -> DataFrame:
        """Iterate to convergence and return the rule results for each `member`.

        Later iterations recompute, compare and write only the affected members, overriding their
        results from the first iteration.
        """
        initial = materialize(self._run(self._openings(None), self.events(None, None)))
        current, changes, revisions = (
            initial,
            initial,
            initial.selectExpr("*", "true AS marker").limit(0),
        )
        while (members := self._unsettled(changes)) is not None:
            events = look_up(
                self.events(_get_result_rows(current), members),
                members,
                "member",
                "semi",
            )
            recomputed = self._run(
                self._openings(current).join(members, "member", "semi"), events
            )
            # A tombstone hides a member's initial results even when no new rows replace them.
            tombstones = members.selectExpr("member", "true AS marker")
            retained = revisions.join(members, "member", "anti")
            revisions = materialize(union_all([retained, tombstones, recomputed]))
            revised = revisions.where("marker IS NULL").drop("marker")
            before, after = (
                df.join(members, "member", "semi") for df in (current, revised)
            )
            changes = differing_rows(before, after)
            current = initial.join(
                revisions.where("marker"), "member", "anti"
            ).unionByName(revised)
        return _get_result_rows(current)

    def _unsettled(self, changes: DataFrame) -> DataFrame | None:
        affected_dfs = []
        if self._most_cuts:
            affected_dfs.append(
                changes.select("member").distinct().join(self._cuts, "member", "semi")
            )
        if (dependents := self.also_affected(_get_result_rows(changes))) is not None:
            affected_dfs.append(dependents)
        if not affected_dfs:
            return None
        members, count = materialize_with_metric(union_all(affected_dfs).distinct())
        return members if count else None

    def _run(self, opening_states: DataFrame, events: DataFrame) -> DataFrame:
        columns = [column for column in events.columns if column != "member"]
        sorted_df = (
            union_all([opening_states, self._in_stretches(events)])
            .select("member", "stretch", "balance", "reserved", *columns)
            .repartition("member", "stretch")
            .sortWithinPartitions("member", "stretch", *self.order)
        )
        num_fields = len(StructType.fromDDL(self.result_ddl))
        transform = partial(portable(run_stretches), portable(self.rules), num_fields)
        return map_rows(
            sorted_df, transform, f"{_LEADING_COLUMNS_DDL}, {self.result_ddl}"
        )

    def _in_stretches(self, events: DataFrame) -> DataFrame:
        """Add the segment index `stretch`, which is null if the member's timeline is not split."""
        if not self._most_cuts:
            return events.selectExpr("*", _NULL_SEGMENT_SQL)
        with_boundaries = look_up(events, self._cuts, "member", "left")
        sliced = with_slice(with_boundaries, self.order[0], self._most_cuts)
        return sliced.selectExpr(
            *events.columns, "IF(_cuts IS NULL, NULL, _slice) AS stretch"
        )

    def _openings(self, previous: DataFrame | None) -> DataFrame:
        accounts = self._members.drop("events")
        if not self._most_cuts:
            return accounts.selectExpr("*", _NULL_SEGMENT_SQL)
        estimates = accounts.join(self._cuts, "member").selectExpr(
            *accounts.columns, "explode(sequence(0, size(_cuts))) AS stretch"
        )
        unsplit = accounts.join(self._cuts, "member", "anti")
        return union_all(
            [
                unsplit,
                (
                    estimates
                    if previous is None
                    else _update_opening_states(estimates, previous)
                ),
            ]
        )


def _get_result_rows(iteration_output: DataFrame) -> DataFrame:
    return iteration_output.where("closing IS NULL").drop("stretch", "closing")


def _update_opening_states(segments: DataFrame, previous: DataFrame) -> DataFrame:
    """Derive each segment's opening state from earlier closing states (one row per segment)."""
    key = ["member", "stretch"]
    closing_states = previous.where("closing IS NOT NULL").select(*key, "closing")
    joined = segments.join(closing_states, key, "left").select(
        *key, "balance", "reserved", "closing"
    )
    return map_rows(
        joined.repartition("member").sortWithinPartitions(*key),
        portable(reopen_stretches),
        "member bigint, stretch int, balance bigint, reserved bigint",
    )
