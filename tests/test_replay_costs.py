"""Test that request log replay limits its dependency graph size, scans and shuffles."""

from unittest.mock import Mock

from swapshelf import open_exchange
from swapshelf.ledger import knots
from swapshelf.ledger.jobs import ledger_replay
from swapshelf.ledger.replay import replay_requests
from swapshelf.schema import DEFAULT_CLOCK
from tests import brute_force
from tests.support import read_export, rows_moved, collect_sorted_rows, write_export


def test_dependency_graph_includes_only_low_balance_members(
    spark, tmp_path, monkeypatch
):
    # Member 9 cannot run out of points. Members 1 and 2 have one point each and contend for copy 0.
    copies = [{"id": n, "received_from": n if n in (1, 2) else 9} for n in range(500)]
    issues = [
        (0, 1),
        (0, 2),
        (3, 1),
        (4, 2),
        (0, 9),
        (4, 2),
        *((n, 9) for n in range(10, 200)),
    ]
    requests = [
        (n, n, "issue", copy_id, None, member_id, DEFAULT_CLOCK)
        for n, (copy_id, member_id) in enumerate(issues)
    ]
    users = [{"id": member_id} for member_id in (1, 2, 9)]
    source = write_export(
        tmp_path, users=users, books_on_stock=copies, stock_requests=requests
    )
    monkeypatch.setattr(knots, "component_stars", Mock(wraps=knots.component_stars))

    db = open_exchange(spark, source)
    outcomes = collect_sorted_rows(replay_requests(db, db["stock_requests"]).outcomes)
    assert outcomes == brute_force.replay(read_export(source), DEFAULT_CLOCK)[0]
    assert [row for row in outcomes if row[1] != "ok"] == [(3, "receive", 3)]
    assert collect_sorted_rows(knots.component_stars.call_args.args[0]) == [(2, 1)]


def test_large_log_replay_shuffles_only_referenced_copies(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("swapshelf.operators.key_sets.MANY_KEYS", 10)
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    source = write_export(
        tmp_path,
        users=[{"id": 0}, {"id": 1}],
        books_on_stock=[{"id": n, "received_from": 1} for n in range(50_000)],
        stock_requests=[
            (n, n, "issue", n, None, n % 2, DEFAULT_CLOCK) for n in range(100)
        ],
    )
    db = open_exchange(spark, source)
    with rows_moved(spark) as metrics:
        accepted = collect_sorted_rows(
            replay_requests(db, db["stock_requests"]).accepted.select("id_copy")
        )
    assert accepted == [(n,) for n in range(1, 100, 2)]
    assert metrics["shuffled"] < 10_000


def test_replay_scans_ledger_once_for_max_id_and_once_for_rewrite(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("swapshelf.operators.key_sets.MANY_KEYS", 2)
    num_copies = 20_000
    copies = [{"id": n, "received_from": 1} for n in (None, 7, *range(num_copies))]
    # Copy 7 is duplicated, one issue request has a null copy ID, and member 2 does not exist.
    requested_ids = [0, 7, num_copies - 1, None]
    requests = [
        (n, n, "issue", copy_id, None, 1, DEFAULT_CLOCK)
        for n, copy_id in enumerate(requested_ids)
    ]
    requests += [(4, 4, "donate", None, None, None, DEFAULT_CLOCK)] * 2
    requests += [(5, 5, "donate", None, None, 2, DEFAULT_CLOCK)]
    source = write_export(
        tmp_path / "export",
        users=[{"id": 1}],
        books_on_stock=copies,
        stock_requests=requests,
    )
    target = str(tmp_path / "dataset")
    with rows_moved(spark) as metrics:
        outcomes = collect_sorted_rows(ledger_replay(spark, source, target))
    assert outcomes == [*((n, "ok", None) for n in range(5)), (5, "reference", 5)]
    db = open_exchange(spark, target)
    assert collect_sorted_rows(db["rejected_statements"].drop("delivery")) == [
        (5, "reference", 5)
    ]
    changed_or_null_id_df = db.ledger.where(
        "id IS NULL OR received_by IS NOT NULL OR received_from IS NULL"
    )
    issued = [(n, 1) for n in (0, 7, num_copies - 1)]
    assert collect_sorted_rows(changed_or_null_id_df.select("id", "received_by")) == [
        (None, None),
        *issued,
        (num_copies, None),
    ]
    assert db.ledger.count() == num_copies + 2
    # The other four scans find the referenced copies, their files, the accounts and the totals.
    assert metrics["read"] < 6.5 * num_copies
