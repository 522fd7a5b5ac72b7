"""Streaming results are independent of micro-batch boundaries and restarts."""

import tempfile
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from swapshelf import open_exchange
from swapshelf.integrity.jobs import delete_cascade
from swapshelf.ledger.jobs import book_on_hand, user_points
from swapshelf.plain_sql import statement_for
from swapshelf.plans.diff import row_changes
from swapshelf.registry import all_jobs
from swapshelf.streaming import Pace
from swapshelf.streaming.mirror import stream_ledger_upsert
from swapshelf.streaming.postings import POSTED_TOTALS_TABLE, stream_ledger_postings
from swapshelf.streaming.totals import (
    LEDGER_CHANGES_TABLE,
    stream_author_ratings,
    stream_counters,
)
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    append_export_file,
    sort_rows,
    read_export,
    collect_sorted_rows,
    write_export,
)

# Each stream's source table and, if it requires ordered input, the ordering column.
FEEDS = {
    "stream_admission": ("stock_requests", "seq"),
    "stream_ledger_upsert": ("stock_requests", "seq"),
    "stream_ledger_postings": ("stock_requests", "seq"),
    "stream_wish_alerts": ("stock_requests", "seq"),
    "stream_add_books": ("catalog_requests", "request_id"),
    "stream_counters": ("books_on_stock", None),
    "stream_author_ratings": ("books_rating", None),
    "stream_hourly_requests": ("stock_requests", None),
    "stream_member_visits": ("stock_requests", None),
    "stream_reservation_pickups": ("stock_requests", None),
}


def remove_last_checkpoint_commit(target: Path) -> None:
    """Simulate a crash after a batch is published but before its checkpoint commit."""
    (commits_dir,) = target.glob("_streams/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def check_case(spark, exports, job_name):
    job, (table, order_col) = all_jobs()[job_name], FEEDS[job_name]
    export = read_export(exports["crowded"])
    rows = (
        sorted(export[table], key=lambda row: row[order_col])
        if order_col
        else export[table]
    )
    midpoint = len(rows) // 2
    redelivered_rows = [] if table == "books_on_stock" else rows[:midpoint:7]

    work_dir = Path(tempfile.mkdtemp(dir=Path(exports["crowded"]).parent))
    source = write_export(work_dir / "export", **{**export, table: rows[:midpoint]})
    target = work_dir / "dataset"
    job(spark, source, str(target))
    remove_last_checkpoint_commit(target)
    append_export_file(source, table, rows[midpoint:] + redelivered_rows)
    result_df = job(spark, source, str(target))

    if job_name == "stream_admission":
        expected = brute_force.admission(export)
        assert collect_sorted_rows(result_df) == sort_rows(expected)
        deferred_df = open_exchange(spark, str(target))["deferred_requests"].select(
            "seq"
        )
        assert collect_sorted_rows(deferred_df) == [
            row[:1] for row in expected if row[2] == "deferred"
        ]
    else:
        assert_matches_sql(result_df, source, statement_for(job))


@pytest.mark.parametrize("case", [(name,) for name in FEEDS], ids="".join)
def test_stream_resumes_without_data_loss_or_duplicates(run_case, case):
    run_case(case)


def test_stream_raises_when_source_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="books_on_stock"):
        stream_counters(spark, str(tmp_path))


def test_upsert_keeps_highest_seq_when_requests_arrive_out_of_order(spark, tmp_path):
    def make_request(seq, op, copy_id, member_id):
        return seq, seq, op, copy_id, None, member_id, datetime(2021, 1, seq)

    source = write_export(
        tmp_path / "export",
        books_on_stock=[{"id": 1}],
        stock_requests=[make_request(9, "issue", 1, 90)],
    )
    late_requests = [make_request(2, "issue", 1, 20), make_request(3, "reserve", 1, 30)]
    ignored_requests = [
        make_request(4, "inspect", 1, 40),
        make_request(5, "issue", 2, 50),
    ]
    append_export_file(source, "stock_requests", late_requests + ignored_requests)
    target = str(tmp_path / "dataset")

    ledger_df = stream_ledger_upsert(spark, source, target, Pace(files_per_batch=1))
    assert collect_sorted_rows(ledger_df) == [
        (1, None, None, None, datetime(2021, 1, 9), 30, 90)
    ]
    assert collect_sorted_rows(
        open_exchange(spark, target)["ignored_requests"].select("seq")
    ) == [(4,), (5,)]
    assert len(list(Path(target).glob("_manifests/*.json"))) == 2


def test_reissue_refunds_previous_recipient_and_stale_request_posts_nothing(
    spark, tmp_path
):
    def make_request(seq, op, member_id):
        return seq, seq, op, 1, None, member_id, datetime(2021, 1, 1)

    copies = [{"id": 1, "id_books": 7, "received_from": 10}]
    first_batch = [
        make_request(1, "reserve", 10),
        make_request(2, "issue", 10),
        make_request(5, "issue", 20),
    ]
    source = write_export(
        tmp_path / "export", books_on_stock=copies, stock_requests=first_batch
    )
    append_export_file(
        source,
        "stock_requests",
        [make_request(3, "issue", 30), make_request(4, "reserve", None)],
    )
    target = str(tmp_path / "dataset")
    assert collect_sorted_rows(
        stream_ledger_postings(spark, source, target, Pace(files_per_batch=1))
    ) == [
        (1, "reserved", 10, 1, 1, 1),
        (2, "on_hand", 7, -1, 0, 0),
        (2, "points", 10, -1, 0, 0),
        (2, "reserved", 10, -1, 0, 0),
        (4, "reserved", 10, -1, 0, 0),
        (5, "points", 10, 1, 1, 1),
        (5, "points", 20, -1, -1, 0),
        (5, "reserved", 10, 1, 1, 1),
    ]
    totals_df = open_exchange(spark, target)[POSTED_TOTALS_TABLE].where("total <> 0")
    assert collect_sorted_rows(totals_df) == [("points", 10, 1), ("points", 20, -1)]


def test_counters_retract_previous_row_when_copy_changes(spark, tmp_path):
    donated_copy = {"id": 1, "id_books": 7, "received_from": 1}
    unchanged_copy = {"id": 2, "id_books": 7, "received_from": 2}
    snapshots = [
        [donated_copy, unchanged_copy],
        [donated_copy | {"received_by": 2}, unchanged_copy],
        [
            donated_copy | {"received_by": 1},
            unchanged_copy,
            {"id": 3, "id_books": 8, "received_from": 2},
        ],
        [unchanged_copy],
    ]
    tables = {"users": [{"id": 1}, {"id": 2}], "books": [{"id": 7}, {"id": 8}]}
    snapshot_dirs = [
        write_export(tmp_path / f"state{index}", books_on_stock=ledger, **tables)
        for index, ledger in enumerate(snapshots)
    ]
    source = snapshot_dirs[0]
    target = str(tmp_path / "dataset")
    for previous_dir, current_dir in zip([None, *snapshot_dirs], snapshot_dirs):
        if previous_dir:
            previous_df, current_df = (
                open_exchange(spark, path).ledger
                for path in (previous_dir, current_dir)
            )
            changes_df = row_changes(previous_df, current_df, ["id"])
            changes_df.write.parquet(
                f"{source}/{LEDGER_CHANGES_TABLE}.parquet", mode="append"
            )
        expected = [
            (entity, row[0], row[-1])
            for entity, job in (("book", book_on_hand), ("user", user_points))
            for row in collect_sorted_rows(job(spark, current_dir))
            if row[-1]
        ]
        assert (
            collect_sorted_rows(
                stream_counters(spark, source, target).where("counter > 0")
            )
            == expected
        )


def test_stream_reflects_table_changes_made_by_batch_job(spark, tmp_path):
    source = write_export(
        tmp_path / "export",
        authors=[{"id": 1}, {"id": 2}],
        books_links=[{"id_books": 7, "id_authors": author_id} for author_id in (1, 2)],
        books_rating=[{"id_users": 1, "id_books": 7, "rating": "Bad"}],
        catalog_requests=[{"request_id": 1, "op": "delete", "id_authors": 1}],
    )
    target = str(tmp_path / "dataset")
    assert collect_sorted_rows(stream_author_ratings(spark, source, target)) == [
        (1, 1, 1, 1),
        (2, 1, 1, 1),
    ]
    delete_cascade(spark, source, target)
    append_export_file(
        source, "books_rating", [{"id_users": 2, "id_books": 7, "rating": "Normal"}]
    )
    assert collect_sorted_rows(stream_author_ratings(spark, source, target)) == [
        (2, 1, 2, 1.5)
    ]


def test_running_stream_ingests_new_files_and_carries_over_negative_balances(
    spark, tmp_path
):
    session = spark.newSession()
    target = str(tmp_path / "dataset")
    source = write_export(
        tmp_path / "export", books_on_stock=[{"id": 1, "received_by": 5}]
    )

    def wait_for_counters(num_batches: int) -> list[tuple]:
        deadline = time.monotonic() + 120
        while len(list(Path(target).glob("_manifests/*.json"))) < num_batches:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)
        return collect_sorted_rows(open_exchange(spark, target)["live_counters"])

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_counters, session, source, target, Pace(interval="1 second")
        )
        try:
            assert wait_for_counters(1) == [("user", 5, 0)]
            append_export_file(
                source,
                "books_on_stock",
                [{"id": copy_id, "received_from": 5} for copy_id in (2, 3)],
            )
            assert wait_for_counters(2) == [("user", 5, 1)]
        finally:
            for query in session.streams.active:
                query.stop()
