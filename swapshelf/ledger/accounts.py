"""Credit rules applied sequentially to one member's requests. This code runs on the executors."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass, field
from itertools import groupby
from operator import itemgetter

_UNBOUNDED = 2**62


@dataclass
class Guard:
    """A credit check that requires positive headroom and tracks its closest pass and refusal."""

    passed: int = 0
    refused: int = 0
    least_room_passed: int = _UNBOUNDED
    most_room_refused: int = -_UNBOUNDED

    def check(self, headroom: int) -> bool:
        if headroom > 0:
            self.passed += 1
            self.least_room_passed = min(self.least_room_passed, headroom)
        else:
            self.refused += 1
            self.most_room_refused = max(self.most_room_refused, headroom)
        return headroom > 0

    def extra_passes(self, headroom_delta: int) -> int:
        """Estimate the net change in passed requests if headroom shifted by `headroom_delta`."""
        newly_passed = min(
            max(self.most_room_refused + headroom_delta, 0), self.refused
        )
        newly_refused = min(
            max(1 - self.least_room_passed - headroom_delta, 0), self.passed
        )
        return newly_passed - newly_refused


@dataclass
class Account:
    """A member's balance, which may be negative, and their number of open reservations."""

    balance: int
    reserved: int
    receiving: Guard = field(default_factory=Guard)
    reserving: Guard = field(default_factory=Guard)

    def may_reserve(self) -> bool:
        return self.reserving.check(self.balance - self.reserved)

    def may_receive(self) -> bool:
        return self.receiving.check(self.balance)


Rules = Callable[[Account, Iterator[tuple]], Iterable[tuple]]


def replay_statements(account: Account, events: Iterator[tuple]) -> Iterator[tuple]:
    """Replay the statement rows that involve a member, and yield the member's guard failures.

    A statement is rolled back if one of its rows fails here, or if a failure elsewhere has marked
    it as `vetoed`.
    """
    copy_states = {}
    for turn, rows in groupby(events, itemgetter(0)):
        snapshot = (account.balance, account.reserved)
        pending_states = {}
        should_commit = True
        for (
            _,
            copy_id,
            seq,
            op,
            num_copies,
            is_requester,
            was_reserver,
            was_recipient,
            vetoed,
        ) in rows:
            should_commit = not vetoed
            if op == "donate":
                account.balance += num_copies
                continue
            reserved, received = pending_states.get(copy_id) or copy_states.setdefault(
                copy_id, (was_reserver, was_recipient)
            )
            reserves, receives = (
                (is_requester, received)
                if op == "reserve"
                else (reserved, is_requester)
            )
            cannot_reserve = reserves and not reserved and not account.may_reserve()
            if cannot_reserve or (receives and not account.may_receive()):
                yield turn, copy_id, seq, "reserve" if cannot_reserve else "receive"
                should_commit = False
                break
            account.balance += received - receives
            account.reserved += (reserves and not receives) - (
                reserved and not received
            )
            pending_states[copy_id] = reserves, receives
        if should_commit:
            copy_states.update(pending_states)
        else:
            account.balance, account.reserved = snapshot


def admit_requests(account: Account, events: Iterator[tuple]) -> Iterator[tuple]:
    """Accept, reject or defer each of a member's requests, and yield it with the updated account.

    For this member, a copy is 'free', 'held' (reserved by them) or 'gone' (unavailable).
    """
    copy_statuses = {}
    for seq, op, copy_id, status in events:
        status = copy_statuses.setdefault(copy_id, status) if op != "donate" else None
        decision = "accepted"
        if op == "donate":
            account.balance += 1
        elif status == "gone":
            decision = "deferred"
        elif op == "reserve" and (status == "held" or account.may_reserve()):
            account.reserved += status == "free"
            copy_statuses[copy_id] = "held"
        elif op == "issue" and account.may_receive():
            account.balance -= 1
            account.reserved -= status == "held"
            copy_statuses[copy_id] = "gone"
        else:
            decision = "rejected"
        yield seq, op, copy_id, decision, account.balance, account.reserved


def run_stretches(rules: Rules, width: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply `rules` to each segment in sorted rows of (member, segment, balance, reserved, ...).

    The first row of a segment holds its opening account state. Yields (member, segment, closing,
    ...) with either the `width` values of a result or, at the end of a segment with a non-null
    number, its closing state.
    """
    for (member, segment), group in groupby(rows, itemgetter(0, 1)):
        opening_state = next(group)[2:4]
        account = Account(*opening_state)
        for result in rules(account, (row[4:] for row in group)):
            yield member, segment, None, *result
        if segment is not None:
            balance, reserved, *guards = astuple(account)
            yield member, segment, [opening_state, (balance, reserved), *guards], *[
                None
            ] * width


def reopen_stretches(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Re-estimate opening states from sorted rows of (member, segment, balance, reserved, closing).

    Every row holds the member's initial account state. If a segment ran from the correct opening
    state, its closing state is propagated unchanged. Otherwise it is adjusted for the opening error
    and for the guard decisions that would have changed.
    """
    for (member, balance, reserved), segments in groupby(rows, itemgetter(0, 2, 3)):
        for _, segment, _, _, closing in segments:
            yield member, segment, balance, reserved
            if closing is not None:
                opening_state, closing_state, receive_stats, reserve_stats = closing
                balance_error = balance - opening_state[0]
                reserved_error = reserved - opening_state[1]
                balance_error -= Guard(*receive_stats).extra_passes(balance_error)
                reserved_error += Guard(*reserve_stats).extra_passes(
                    balance_error - reserved_error
                )
                balance = closing_state[0] + balance_error
                reserved = closing_state[1] + reserved_error
