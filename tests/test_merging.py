"""Test the tables written when merging duplicate titles."""

from datetime import datetime

import pytest

from swapshelf import open_exchange
from swapshelf.catalog.jobs import merge_duplicate_titles
from swapshelf.ledger.jobs import user_points
from swapshelf.schema import DEFAULT_CLOCK
from swapshelf.sources.dataset import Dataset
from swapshelf.sources.manifest import Manifest
from tests.support import collect_sorted_rows, write_export

OLD = datetime(2020, 1, 1)
NEW = datetime(2020, 6, 1)


def test_merge_remaps_references_to_survivor_after_interrupted_run(
    spark, tmp_path, monkeypatch
):
    isbn_by_id = {1: "1-1", 2: "other", 3: "11", 4: "1 1"}
    source = write_export(
        tmp_path / "export",
        users=[{"id": 7}, {"id": 8}],
        books=[
            {"id": n, "isbn": isbn_by_id[n], "book_count": 9, "updated_at": OLD}
            for n in isbn_by_id
        ],
        books_links=[(1, 5, None, None), (3, 5, None, None), (4, None, 5, None)],
        books_on_stock=[
            (1, 3, 7, OLD, OLD, None, None),
            (2, 4, 7, OLD, OLD, None, 8),
            (3, None, 8, OLD, OLD, None, None),
        ],
        users_comments=[{"id": 1, "id_books": 4}, {"id": 2, "id_books": 99}],
        users_wishlists=[
            *[(7, 1, 1, OLD, None), (7, 3, 2, OLD, OLD), (7, 4, 5, OLD, NEW)] * 2,
            (8, 99, 1, OLD, OLD),
        ],
        books_rating=[
            (7, 4, OLD, OLD, "Good"),
            (7, 3, OLD, OLD, "Bad"),
            (9, 4, OLD, None, "Good"),
        ],
    )
    target = str(tmp_path / "dataset")

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Dataset, "amend", raise_interrupted)
        merge_duplicate_titles(spark, source, target)
    assert Manifest.latest(spark, target) is None
    for _ in range(2):
        assert collect_sorted_rows(merge_duplicate_titles(spark, source, target)) == [
            (1, 3, 2, 1, 1, 1, 5, 2, 2.0, 2),
            (2, 1, 0, 0, 0, 0, 0, 0, None, 0),
        ]

    db = open_exchange(spark, target)

    def read_rows(table: str, columns: str = "*") -> list[tuple]:
        return collect_sorted_rows(db[table].select(columns.split()))

    assert read_rows("books", "id book_count updated_at") == [
        (1, 1, DEFAULT_CLOCK),
        (2, 9, OLD),
    ]
    assert read_rows("books_links") == [(1, None, 5, None), (1, 5, None, None)]
    assert read_rows("books_on_stock", "id_books updated_at") == [
        (None, OLD),
        (1, OLD),
        (1, OLD),
    ]
    assert read_rows("users_comments", "id id_books") == [(1, 1), (2, 99)]
    assert read_rows("users_wishlists") == [(7, 1, 5, OLD, NEW), (8, 99, 1, OLD, OLD)]
    assert read_rows("books_rating") == [
        (7, 1, OLD, OLD, "Bad"),
        (9, 1, OLD, None, "Good"),
    ]
    assert read_rows("merged_titles", "id_books survivor_id") == [(3, 1), (4, 1)]
    assert read_rows("displaced_wishes", "id_books wish_count survivor_id") == [
        (1, 1, 1),
        (3, 2, 1),
    ]
    assert read_rows("displaced_votes", "id_users id_books rating") == [(7, 4, "Good")]
    assert collect_sorted_rows(spark.range(1).select(db.highest_id("books"))) == [(4,)]
    assert collect_sorted_rows(user_points(spark, target)) == collect_sorted_rows(
        user_points(spark, source)
    )
