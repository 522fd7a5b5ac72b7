"""Test the credit rules and the data that ledger jobs write to the dataset."""

import random
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from swapshelf import open_exchange
from swapshelf.integrity.jobs import delete_cascade
from swapshelf.ledger import jobs, knots, timelines
from swapshelf.ledger.replay import replay_requests
from swapshelf.ledger.sql_api import register_functions
from swapshelf.schema import DEFAULT_CLOCK
from swapshelf.streaming.admission import decide_requests
from tests import brute_force
from tests.support import (
    create_dataframe,
    sort_rows,
    read_export,
    collect_sorted_rows,
    write_export,
)

PAST_TIMESTAMP = datetime(2019, 5, 5)


def make_stock_requests(*statements: tuple[str, int, list[int]]) -> list[tuple]:
    """Build request rows from (operation, member id, donated book ids or requested copy ids)."""
    rows = [
        (
            statement_id,
            op,
            *((None, item_id) if op == "donate" else (item_id, None)),
            member_id,
            DEFAULT_CLOCK,
        )
        for statement_id, (op, member_id, item_ids) in enumerate(statements, 1)
        for item_id in item_ids
    ]
    return [(seq, *row) for seq, row in enumerate(rows, 1)]


def write_small_export(base_dir: Path, **tables) -> str:
    """Write an export where members 1, 2 and 3 have 2, 1 and 0 points. All counters are stale."""
    stale_fields = {"updated_at": PAST_TIMESTAMP}
    defaults = {
        "users": [
            {"id": member_id, "books_count": 9, **stale_fields}
            for member_id in (1, 2, 3)
        ],
        "books": [
            {"id": book_id, "book_count": 9, **stale_fields} for book_id in (10, 20, 30)
        ],
        "books_on_stock": [
            {"id": copy_id, "id_books": 10, "received_from": donor_id, **stale_fields}
            for copy_id, donor_id in ((1, 1), (2, 1), (3, 2))
        ],
    }
    return write_export(base_dir / "export", **(defaults | tables))


def test_replay_applies_mixed_requests_idempotently(spark, tmp_path):
    requests = make_stock_requests(
        ("reserve", 1, [1, 2]),
        ("reserve", 1, [3]),
        ("issue", 1, [1, 2, 3]),
        ("issue", 1, [1, 2]),
        ("issue", 3, [3]),
        ("donate", 3, [20, 99]),
        ("donate", 3, [20, 20]),
        ("issue", 3, [3]),
        ("reserve", 2, [1]),
    )
    source = write_small_export(tmp_path, stock_requests=requests)
    target = str(tmp_path / "dataset")
    expected = [
        (1, "ok", None),
        (2, "reserve", 3),
        (3, "receive", 6),
        (4, "ok", None),
        (5, "receive", 9),
        (6, "reference", 11),
        (7, "ok", None),
        (8, "ok", None),
        (9, "receive", 15),
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(jobs.ledger_replay(spark, source, target)) == expected
        )

    db = open_exchange(spark, target)
    assert collect_sorted_rows(
        db.ledger.select("id", "received_from", "reserved_by", "received_by")
    ) == [
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (3, 2, None, 3),
        (4, 3, None, None),
        (5, 3, None, None),
    ]
    assert collect_sorted_rows(db.users.select("id", "books_count")) == [
        (1, 0),
        (2, 9),
        (3, 1),
    ]
    assert collect_sorted_rows(db.books.select("id", "book_count")) == [
        (10, 0),
        (20, 2),
        (30, 9),
    ]
    assert db["rejected_statements"].count() == 5


def test_replayed_ledger_matches_sequential_reference(spark, exports, tmp_path):
    jobs.ledger_replay(spark, exports["crowded"], str(tmp_path))
    _, expected_state = brute_force.replay(
        read_export(exports["crowded"]), DEFAULT_CLOCK
    )
    expected_rows = sort_rows(
        tuple(copy.values()) for copy in expected_state.copies.values()
    )
    assert (
        collect_sorted_rows(open_exchange(spark, str(tmp_path)).ledger) == expected_rows
    )


def test_chunking_timelines_preserves_replay_outcomes(spark, exports):
    db = open_exchange(spark, exports["crowded"])
    export = read_export(exports["crowded"])
    outcomes_df = replay_requests(
        db, db.requests("stock_requests"), stretch_rows=20
    ).outcomes
    assert collect_sorted_rows(outcomes_df) == sort_rows(
        brute_force.replay(export, DEFAULT_CLOCK)[0]
    )


def test_chunking_timelines_preserves_admission_decisions(spark, exports):
    db = open_exchange(spark, exports["crowded"])
    export = read_export(exports["crowded"])
    requests_df = db.requests("stock_requests", "donate", "reserve", "issue").dropna(
        subset="id_users"
    )
    decisions_df = decide_requests(db, requests_df, stretch_rows=12)
    columns = ["seq", "member", "decision", "balance", "reserved"]
    assert collect_sorted_rows(decisions_df.select(columns)) == sort_rows(
        brute_force.admission(export)
    )


def test_high_volume_member_at_credit_limit_converges_in_few_iterations(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    operations = rng.choices(["donate", "reserve", "issue"], [4, 2, 5], k=6_000)
    requests = [
        (seq, seq, op, max(seq - rng.randrange(30), 0), None, 1, DEFAULT_CLOCK)
        for seq, op in enumerate(operations)
    ]
    copies = [{"id": copy_id} for copy_id in range(6_000)]
    source = write_small_export(
        tmp_path, stock_requests=requests, books_on_stock=copies
    )
    materialize_spy = Mock(wraps=timelines.materialize)
    monkeypatch.setattr(timelines, "materialize", materialize_spy)

    db = open_exchange(spark, source)
    decisions_df = decide_requests(db, db["stock_requests"], stretch_rows=200)
    columns = ["seq", "member", "decision", "balance", "reserved"]
    assert collect_sorted_rows(decisions_df.select(columns)) == brute_force.admission(
        read_export(source)
    )
    assert 1 < materialize_spy.call_count <= 10


def test_dependency_chain_skips_iteration_and_high_balance_members_skip_python(
    spark, tmp_path, monkeypatch
):
    # Each member has spent their point and regains it only if their copy is issued to the previous member.
    member_ids = range(1, 1_001)
    copies = [
        {"id": n, "received_from": n, "received_by": n if n > 1 else None}
        for n in member_ids
    ]
    copies += [{"id": 2_000 + n, "received_from": 0} for n in range(9)]
    requests = make_stock_requests(
        *(("issue", n, [n + 1]) for n in member_ids if n != 900), ("issue", 0, [2_000])
    )
    users = [{"id": member_id} for member_id in (0, *member_ids)]
    source = write_small_export(
        tmp_path, users=users, books_on_stock=copies, stock_requests=requests
    )
    monkeypatch.setattr(timelines.Timelines, "settle", None)
    monkeypatch.setattr(knots, "map_rows", Mock(wraps=knots.map_rows))

    db = open_exchange(spark, source)
    outcomes = collect_sorted_rows(replay_requests(db, db["stock_requests"]).outcomes)
    assert outcomes == brute_force.replay(read_export(source), DEFAULT_CLOCK)[0]
    assert sum(outcome == "receive" for _, outcome, _ in outcomes) == 99
    assert knots.map_rows.call_args.args[0].where("id_users = 0").isEmpty()


# Expected stored counters for titles 10, 20 and 30 and members 1, 2 and 3. All start at 9.
@pytest.mark.parametrize(
    "job, titles, members",
    [
        (jobs.stock_reserve, [3, 9, 9], [9, 9, 9]),
        (jobs.after_stock_insert, [9, 2, 9], [9, 9, 2]),
        (jobs.after_stock_update, [2, 9, 9], [9, 0, 9]),
    ],
)
def test_job_updates_expected_counters(spark, tmp_path, job, titles, members):
    requests = make_stock_requests(
        ("reserve", 1, [1]), ("donate", 3, [20, 20]), ("issue", 2, [2])
    )
    load_rows = [(1, "books_on_stock", ["id_books", "received_from"], ["30", "2"])]
    target = str(tmp_path / "dataset")
    job(
        spark,
        write_small_export(tmp_path, stock_requests=requests, load_rows=load_rows),
        target,
    )
    db = open_exchange(spark, target)
    assert [
        count for _, count in collect_sorted_rows(db.books.select("id", "book_count"))
    ] == titles
    assert [
        count for _, count in collect_sorted_rows(db.users.select("id", "books_count"))
    ] == members


def test_issue_statement_exceeding_balance_is_rejected_atomically(spark, tmp_path):
    requests = make_stock_requests(("issue", 2, [1, 2]), ("issue", 1, [3]))
    source = write_small_export(tmp_path, stock_requests=requests)
    target = str(tmp_path / "dataset")
    jobs.stock_issue(spark, source, target)

    db = open_exchange(spark, target)
    assert collect_sorted_rows(db.ledger.select("id", "received_by", "updated_at")) == [
        (1, None, PAST_TIMESTAMP),
        (2, None, PAST_TIMESTAMP),
        (3, 1, DEFAULT_CLOCK),
    ]
    assert collect_sorted_rows(db.users.select("id", "books_count")) == [
        (1, 1),
        (2, 9),
        (3, 9),
    ]
    rejected_df = db["rejected_claims"].select("seq", "reason")
    assert collect_sorted_rows(rejected_df) == [(1, "receive"), (2, "receive")]


def test_refresh_updates_only_given_ids_and_is_idempotent(spark, tmp_path):
    source = write_small_export(tmp_path)
    target = str(tmp_path / "dataset")
    ids_df = create_dataframe(
        spark, "member bigint", [(1,), (1,), (3,), (None,), (99,)]
    )
    for changed in (True, False):
        assert collect_sorted_rows(
            jobs.refresh_user_points(spark, source, target, ids=ids_df)
        ) == [
            (1, 2, changed, DEFAULT_CLOCK),
            (2, 9, False, PAST_TIMESTAMP),
            (3, 0, changed, DEFAULT_CLOCK),
        ]


def test_archiving_preserves_copies_and_balances(spark, exports, tmp_path):
    source, target = exports["crowded"], str(tmp_path)
    for cutoff in (datetime(2020, 1, 1), datetime(2020, 1, 1), datetime(2020, 6, 1)):
        jobs.ledger_archive(spark, source, target, cutoff)

    db = open_exchange(spark, target)
    assert collect_sorted_rows(db.history) == collect_sorted_rows(
        open_exchange(spark, source).ledger
    )
    assert db.ledger.count() < db.history.count()
    assert list(tmp_path.glob("archived_copies/*/issue_month=2019-10"))
    for job in (jobs.user_points, jobs.user_reserved, jobs.book_on_hand):
        assert collect_sorted_rows(job(spark, target)) == collect_sorted_rows(
            job(spark, source)
        )


def test_archived_ids_are_not_reused_and_deletes_cascade_to_archive(spark, tmp_path):
    source = write_small_export(
        tmp_path,
        books_on_stock=[
            {
                "id": 7,
                "received_from": 1,
                "received_by": 2,
                "updated_at": PAST_TIMESTAMP,
            }
        ],
        stock_requests=make_stock_requests(("donate", 3, [10])),
        catalog_requests=[{"request_id": 1, "op": "delete", "id_users": 2}],
    )
    target = str(tmp_path / "dataset")
    jobs.ledger_archive(spark, source, target)
    assert collect_sorted_rows(
        jobs.stock_donate(spark, source, target).select("id")
    ) == [(8,)]
    delete_cascade(spark, source, target)
    assert collect_sorted_rows(jobs.user_points(spark, target)) == [
        (1, 0, 0, 0),
        (3, 1, 0, 1),
    ]


def test_sql_functions_work_in_aggregates_and_can_be_replaced(spark, exports, tmp_path):
    ratings = [
        (1, 10, None, None, "Bad"),
        (2, 10, None, None, "Normal"),
        (1, 20, None, None, "Good"),
    ]
    register_functions(open_exchange(spark, exports["crowded"]))
    register_functions(
        open_exchange(spark, write_small_export(tmp_path, books_rating=ratings))
    )
    aggregated_df = spark.sql(
        """SELECT avg(f_book_rating(title)), sum(f_book_count_calculate(title)),
                  sum(f_user_points_calculate(member)), max(f_user_reserved_count(member))
           FROM VALUES (10, 1), (20, NULL), (30, 99) AS asked (title, member)"""
    )
    assert collect_sorted_rows(aggregated_df) == [(2.25, 3, 2, 0)]
    literal_result_df = spark.sql(
        "SELECT f_user_points_calculate(2), f_book_rating(NULL)"
    )
    assert collect_sorted_rows(literal_result_df) == [(1, None)]
