"""Incremental updates need little I/O and keep stored totals equal to a full recomputation."""

import tempfile
from datetime import datetime
from pathlib import Path

import pytest

from swapshelf import Dataset, open_exchange, schema
from swapshelf.integrity.jobs import delete_cascade, update_key_cascade
from swapshelf.ledger import jobs
from swapshelf.ledger.totals import TOTALS, open_totals
from swapshelf.plain_sql import statement_for
from swapshelf.plans.daily_run import exchange_daily_run
from swapshelf.plans.layout import dataset_partition
from swapshelf.registry import all_jobs
from swapshelf.sources.dataset import BUCKETS_SETTING
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    append_export_file,
    rows_moved,
    collect_sorted_rows,
    write_export,
)

STORED_TABLES = [table.name for table in schema.EXPORTED]


def check_case(spark, exports, *job_names):
    source = exports["crowded"]
    target = tempfile.mkdtemp(dir=Path(exports["crowded"]).parent)
    spark.conf.set("spark.swapshelf.buckets", "3")
    dataset = Dataset(spark, source, target)
    with dataset.transaction():
        open_totals(dataset)
        dataset.bucket("books_on_stock", "id")
        dataset.bucket("users", "id")
    for job_name in job_names:
        job = all_jobs()[job_name]
        result_df = job(spark, source, target)
        if job_name == job_names[0] and statement_for(job):
            assert_matches_sql(result_df, source, statement_for(job))
        db = open_exchange(spark, target)
        expected = brute_force.totals(row.asDict() for row in db.history.collect())
        assert {
            row[:2]: row.total for row in db[TOTALS].collect() if row.total
        } == expected
        assert collect_sorted_rows(
            db.rows_for("users", db.users.select("id"))
        ) == collect_sorted_rows(db.users)
    for member_id, _, _, points in collect_sorted_rows(jobs.user_points(spark, target)):
        assert points == max(expected.get(("points", member_id), 0), 0)


def test_incremental_insert_avoids_ledger_scan_and_offsets_negative_balance(
    spark, tmp_path
):
    def make_donation_requests(seqs) -> list[tuple]:
        return [
            (n, n, "donate", None, 1, 1 + n % 2, datetime(2021, 1, 1)) for n in seqs
        ]

    copies = [{"id": n, "received_from": 10 + n % 2_000} for n in range(10, 50_000)]
    copies += [{"id": n, "id_books": 1, "received_by": 1 + (n < 3)} for n in range(10)]
    first_export = write_export(
        tmp_path / "first",
        users=[{"id": 1}, {"id": 2}],
        books=[{"id": 1}],
        books_on_stock=copies,
        stock_requests=make_donation_requests([0]),
    )
    second_export = write_export(
        tmp_path / "second", stock_requests=make_donation_requests(range(1, 11))
    )
    target = str(tmp_path / "dataset")
    jobs.after_stock_insert(spark, first_export, target)
    with rows_moved(spark) as io_rows:
        recounts = collect_sorted_rows(
            jobs.after_stock_insert(spark, second_export, target).drop("updated_at")
        )

    assert io_rows["read"] < 1_000
    assert recounts == [("book", 1, 1, 11), ("user", 1, 0, 0), ("user", 2, None, 2)]
    assert collect_sorted_rows(jobs.user_points(spark, target)) == [
        (1, 6, 7, 0),
        (2, 5, 3, 2),
    ]
    db = open_exchange(spark, target)
    assert collect_sorted_rows(db[TOTALS].where("id = 1")) == [
        ("on_hand", 1, 11),
        ("points", 1, -1),
    ]
    assert collect_sorted_rows(
        db.ledger.selectExpr("count(DISTINCT id)", "max(id)")
    ) == [(50_011, 50_010)]


def get_input_files(spark, path: str) -> set[str]:
    db = open_exchange(spark, path)
    return {file for name in STORED_TABLES for file in db[name].inputFiles()}


def test_stock_requests_on_partitioned_dataset_avoid_full_table_scans(spark, tmp_path):
    spark = spark.newSession()
    num_rows = 32_000
    target = str(tmp_path / "dataset")
    spark.conf.set(BUCKETS_SETTING, "64")
    source = write_export(
        tmp_path / "export",
        users=[{"id": n, "books_count": 1} for n in range(num_rows)],
        books=[{"id": n, "book_count": 1} for n in range(num_rows)],
        books_on_stock=[
            {"id": n, "id_books": n, "received_from": n} for n in range(num_rows)
        ],
    )
    dataset_partition(spark, source, target)
    partitioned_files = get_input_files(spark, target)
    dataset_partition(spark, source, target)
    assert get_input_files(spark, target) == partitioned_files

    # Member 7 earns a second point, so two of the three requested copies are issued.
    # Request 1 is delivered twice.
    batches = [
        (jobs.stock_donate, [(1, "donate", None, 9)]),
        (jobs.stock_reserve, [(2, "reserve", 3, None)]),
        (jobs.stock_issue, [(3, "issue", 3, None)]),
        (
            jobs.ledger_replay,
            [(1, "donate", None, 9), (4, "issue", 4, None), (5, "issue", 5, None)],
        ),
    ]
    for job, requests in batches:
        rows = [
            (seq, seq, *request, 7, datetime(2021, 1, 1)) for seq, *request in requests
        ]
        with rows_moved(spark) as io_rows:
            job(
                spark,
                write_export(tmp_path / job.__name__, stock_requests=rows),
                target,
            ).collect()
        assert (
            0 < io_rows["read"] < num_rows / 2 and 0 < io_rows["written"] < num_rows / 8
        ), (job, io_rows)

    db = open_exchange(spark, target)
    assert collect_sorted_rows(
        db.users.where("books_count <> 1").select("id", "books_count")
    ) == [(7, 0)]
    changed_books_df = db.books.where("book_count <> 1").select("id", "book_count")
    assert collect_sorted_rows(changed_books_df) == [(3, 0), (4, 0), (9, 2)]
    member_copies_df = db.ledger.where("7 IN (received_from, reserved_by, received_by)")
    expected = [(3, 7, 7), (4, None, 7), (7, None, None), (num_rows, None, None)]
    assert (
        collect_sorted_rows(member_copies_df.select("id", "reserved_by", "received_by"))
        == expected
    )
    expected_totals = brute_force.totals(db.ledger.toArrow().to_pylist())
    assert {
        row[:2]: row.total for row in db[TOTALS].collect() if row.total
    } == expected_totals


def write_one_file_per_member(export_dir: Path, *requests: dict) -> str:
    """Write an export in which file n of each table holds the rows for member n and book n."""
    source = write_export(export_dir, catalog_requests=requests)
    for n in (1, 2, 3):
        foreign_keys = {"id_users": n, "id_books": n}
        append_export_file(source, "users", [{"id": n, "books_count": 1}])
        append_export_file(source, "books", [{"id": n, "book_count": 1}])
        append_export_file(
            source, "books_on_stock", [{"id": n, "id_books": n, "received_from": n}]
        )
        append_export_file(source, "users_wishlists", [foreign_keys])
        append_export_file(source, "books_rating", [foreign_keys] if n != 2 else [])
        append_export_file(source, "users_comments", [{"id": n, **foreign_keys}])
        append_export_file(source, "books_links", [{"id_books": n, "id_authors": n}])
    return source


@pytest.mark.parametrize(
    "job, call, donors",
    [
        (delete_cascade, {"op": "delete"}, [1, None, 3]),
        (update_key_cascade, {"op": "rekey", "new_id_users": 20}, [1, 20, 3]),
    ],
)
def test_cascade_rewrites_only_files_containing_affected_key(
    spark, tmp_path, job, call, donors
):
    source = write_one_file_per_member(
        tmp_path / "ex port", {"request_id": 1, "id_users": 2, **call}
    )
    target = str(tmp_path / "dataset")
    job(spark, source, target)

    replaced_files = get_input_files(spark, source) - get_input_files(spark, target)
    affected_tables = ("users", "books_on_stock", "users_wishlists", "users_comments")
    assert {Path(file).parts[-2:] for file in replaced_files} == {
        (f"{name}.parquet", "part-002.parquet") for name in affected_tables
    }
    assert {path.name for path in Path(target).iterdir()} & set(STORED_TABLES) == set(
        affected_tables
    )
    ledger_df = open_exchange(spark, target).ledger
    assert [
        donor
        for _, donor in collect_sorted_rows(ledger_df.select("id", "received_from"))
    ] == donors


def test_daily_run_without_requests_writes_no_stored_tables(spark, tmp_path):
    source = write_one_file_per_member(tmp_path / "export")
    target = tmp_path / "dataset"
    exchange_daily_run(spark, source, str(target))
    assert get_input_files(spark, str(target)) == get_input_files(spark, source)
    assert not {path.name for path in target.iterdir()} & {
        *STORED_TABLES,
        *schema.DECLARED,
    }
