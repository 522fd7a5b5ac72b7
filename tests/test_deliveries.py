"""Test incremental loads into one dataset: requests are applied once and ids are never reused."""

import pytest

from swapshelf import open_exchange
from swapshelf.catalog.jobs import add_books
from swapshelf.integrity.jobs import delete_cascade
from swapshelf.ledger.jobs import ledger_replay, stock_donate
from swapshelf.streaming.additions import stream_add_books
from tests.support import append_export_file, collect_sorted_rows, write_export


def donations(*sequence_numbers: int) -> list[dict]:
    return [
        {"seq": seq, "statement_id": seq, "op": "donate", "id_users": 1}
        for seq in sequence_numbers
    ]


def test_redelivered_donation_is_credited_once(spark, tmp_path):
    target = str(tmp_path / "dataset")
    first_export = write_export(
        tmp_path / "first", users=[{"id": 1}], stock_requests=donations(1)
    )
    stock_donate(spark, first_export, target)
    second_export = write_export(tmp_path / "second", stock_requests=donations(1, 2))
    assert collect_sorted_rows(ledger_replay(spark, second_export, target)) == [
        (2, "ok", None)
    ]

    db = open_exchange(spark, target)
    assert collect_sorted_rows(db.ledger.select("id")) == [(1,), (2,)]
    assert collect_sorted_rows(db.users.select("books_count")) == [(2,)]


def test_stream_skips_requests_applied_by_batch_job(spark, tmp_path):
    payload = {"op": "add_book", "name_book": "Лес", "publish_year": 0}
    payload |= {"id_authors": 7, "id_categories": 8, "id_languages": 9}
    first_export = write_export(
        tmp_path / "first",
        lookups=[{"id": 8, "kind": "category"}, {"id": 9, "kind": "language"}],
        authors=[{"id": 7}],
        catalog_requests=[{"request_id": 1, **payload}],
    )
    requests = [{"request_id": request_id, **payload} for request_id in (1, 5)]
    second_export = write_export(tmp_path / "next", catalog_requests=requests)
    target = str(tmp_path / "live")
    add_books(spark, first_export, target)
    assert collect_sorted_rows(stream_add_books(spark, second_export, target)) == [
        (1, 1, "Лес", 0, None, 7, 8, 9),
        (2, 5, "Лес", 0, None, 7, 8, 9),
    ]
    assert open_exchange(spark, target)["books_links"].count() == 6


def test_late_file_in_processed_directory_is_rejected(spark, tmp_path):
    source = write_export(
        tmp_path / "export", users=[{"id": 1}], stock_requests=donations(1)
    )
    stock_donate(spark, source, str(tmp_path / "dataset"))
    append_export_file(source, "stock_requests", donations(2))
    with pytest.raises(ValueError, match="late files"):
        stock_donate(spark, source, str(tmp_path / "dataset"))


def test_deleted_copy_id_is_not_reused(spark, tmp_path):
    source = write_export(
        tmp_path / "export",
        users=[{"id": 1}, {"id": 2}],
        books_on_stock=[{"id": 1}, {"id": 2, "received_by": 2}],
        catalog_requests=[{"request_id": 1, "op": "delete", "id_users": 2}],
        stock_requests=donations(1),
    )
    target = str(tmp_path / "dataset")
    delete_cascade(spark, source, target)
    stock_donate(spark, source, target)
    assert collect_sorted_rows(open_exchange(spark, target).ledger.select("id")) == [
        (1,),
        (3,),
    ]
