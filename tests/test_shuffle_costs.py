"""Test that large tables avoid shuffles, even when the join key set is too large to broadcast."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from swapshelf import Dataset, open_exchange
from swapshelf.catalog.views import build_title_cards
from swapshelf.integrity.checks import orphans
from swapshelf.operators import key_sets
from tests.support import (
    create_dataframe,
    collect_rows,
    rows_moved,
    collect_sorted_rows,
    write_export,
)


def session_with_broadcast_threshold(spark, threshold: str):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    return session


@pytest.mark.parametrize("key", [["a"], ["a", "b"]])
def test_undersized_prefilter_has_no_false_negatives(spark, monkeypatch, key):
    monkeypatch.setattr(key_sets, "SIEVE_BITS", 131)
    values = [None, -(2**63), 2**63 - 1, *range(-300, 300)]
    df = create_dataframe(
        spark, "a bigint, b string", [(n, b) for n in values for b in ("x", "x", None)]
    )
    keys_df = df.where("a IS NULL OR a % 17 = 0 OR a < -300").select(key)
    candidates_df = key_sets.prefilter_by_keys(df, keys_df)
    assert (
        keys_df.exceptAll(candidates_df.select(key)).isEmpty()
        and candidates_df.count() < df.count()
    )
    assert collect_sorted_rows(
        key_sets.anti_join_keys(df, keys_df)
    ) == collect_sorted_rows(df.join(keys_df, key, "anti"))


def test_id_bitmap_membership_is_exact(spark):
    existing_ids = [-(2**63), -65, -1, 0, 63, 63, 64, 2**63 - 1]
    ids_df = create_dataframe(spark, "id bigint", [(n,) for n in (*existing_ids, None)])
    df = ids_df.union(
        create_dataframe(spark, "id bigint", [(n,) for n in (-64, 1, 127, 2**62)])
    )
    assert collect_sorted_rows(key_sets.mark_ids(df, ids_df, "hit").where("hit")) == [
        (n, True) for n in existing_ids
    ]


@pytest.mark.parametrize("words, reads", [(1_000, 1), (20, 1), (2, 2)])
def test_anti_join_scans_once_when_ids_fit_in_bitmap(
    spark, tmp_path, monkeypatch, words, reads
):
    monkeypatch.setattr(key_sets, "MANY_KEYS", 10)
    monkeypatch.setattr(key_sets, "SIEVE_BITS", 64 * words + 3)
    user_ids = [None, -(2**63), 2**63 - 1, *range(-300, 300)] * 2
    source = write_export(tmp_path, users=[{"id": n} for n in user_ids])
    users_df = open_exchange(spark, source).users.select("id")
    excluded_ids = [None, -(2**63), 0, 0, *range(-299, 300, 7)]
    keys_df = create_dataframe(spark, "id bigint", [(n,) for n in excluded_ids])
    with rows_moved(spark) as metrics:
        unmatched_rows = collect_sorted_rows(
            key_sets.anti_join_keys(users_df, keys_df, len(excluded_ids))
        )
    assert unmatched_rows == collect_sorted_rows(users_df.join(keys_df, "id", "anti"))
    assert metrics["read"] == reads * len(user_ids)


def test_large_upsert_avoids_shuffling_unchanged_rows_and_writes_zstd(spark, tmp_path):
    spark = session_with_broadcast_threshold(spark, "-1")
    dataset = Dataset(
        spark, write_export(tmp_path / "export"), str(tmp_path / "dataset")
    )
    with dataset.transaction():
        dataset.replace("marks", spark.range(2_000_000).selectExpr("id", "0 AS mark"))
        updates_df = spark.range(0, 2_000_000, 20).selectExpr("id", "1 AS mark")
        with rows_moved(spark) as metrics:
            dataset.upsert("marks", updates_df, ["id"])
    assert metrics["shuffled"] < 1_000_000
    counts = collect_sorted_rows(dataset.tables["marks"].groupBy("mark").count())
    assert counts == [(0, 1_900_000), (1, 100_000)]
    largest_file = max(
        Path(tmp_path, "dataset").rglob("part-*"), key=lambda file: file.stat().st_size
    )
    assert pq.read_metadata(largest_file).row_group(0).column(0).compression == "ZSTD"


def test_orphan_check_does_not_shuffle_valid_foreign_keys(spark, tmp_path):
    source = write_export(
        tmp_path,
        users=[{"id": n} for n in range(1, 30_000)],
        books_on_stock=[{"id": n, "received_from": n} for n in range(30_000)],
    )
    spark = session_with_broadcast_threshold(spark, "16k")
    with rows_moved(spark) as metrics:
        orphan_rows = collect_sorted_rows(orphans(open_exchange(spark, source)))
    assert orphan_rows == [("books_on_stock", "received_from", 0, 1, "users")]
    assert metrics["shuffled"] < 3_000


def test_title_cards_are_joined_and_sorted_in_one_shuffle(spark, tmp_path):
    source = write_export(
        tmp_path,
        authors=[(1, "Ёж", "Ян", None)],
        books=[{"id": n} for n in reversed(range(30_000))],
        books_links=[(n, 1, None, None) for n in range(30_000)],
    )
    spark = session_with_broadcast_threshold(spark, "16k")
    with rows_moved(spark) as metrics:
        cards = collect_rows(build_title_cards(open_exchange(spark, source)))
    assert [card[0] for card in cards] == list(range(30_000))
    assert metrics["shuffled"] <= 60_000
