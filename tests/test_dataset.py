"""Test that dataset commits are atomic and idempotent, and never modify existing files."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from swapshelf import Dataset, open_exchange
from swapshelf.operators.chains import chain_starts
from swapshelf.sources.dataset import BUCKETS_SETTING
from swapshelf.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from swapshelf.sources.table_files import bucket_of_path
from tests.support import (
    create_dataframe,
    rows_moved,
    collect_sorted_rows,
    write_export,
)


@pytest.fixture
def source(tmp_path):
    return write_export(tmp_path / "export", authors=[(1, "А", "Б", None)])


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "dataset")


def authors(spark, *ids: int):
    ddl = "id bigint, last_name string, first_name string, author_information string"
    return create_dataframe(spark, ddl, [{"id": author_id} for author_id in ids])


def read_author_ids(spark, path: str) -> list[int]:
    return [
        author_id
        for author_id, *_ in collect_sorted_rows(open_exchange(spark, path).authors)
    ]


def test_failed_transaction_rolls_back(spark, source, target):
    dataset = Dataset(spark, source, target)
    with dataset.transaction():
        dataset.append("authors", authors(spark, 2))
    with pytest.raises(InterruptedError), dataset.transaction():
        dataset.claim("job", "rows")
        dataset.replace("authors", authors(spark, 3))
        assert read_author_ids(spark, target) == [1, 2]
        raise InterruptedError

    assert read_author_ids(spark, target) == [1, 2]
    assert read_author_ids(spark, source) == [1]
    assert Dataset(spark, source, target).claim("job", "rows")


def test_conflicting_commit_is_rejected(spark, source, target):
    first_writer = Dataset(spark, source, target)
    second_writer = Dataset(spark, source, target)
    with first_writer.transaction():
        first_writer.append("authors", authors(spark, 2))
    with pytest.raises(FileExistsError), second_writer.transaction():
        second_writer.append("authors", authors(spark, 3))
    assert read_author_ids(spark, target) == [1, 2]


def test_input_batch_is_claimed_once_by_a_single_job(spark, source, target, tmp_path):
    dataset = Dataset(spark, source, target)
    with dataset.transaction():
        assert dataset.claim("job", "rows")
    assert not Dataset(spark, source + "/", target).claim("job", "rows")
    assert Dataset(spark, write_export(tmp_path / "next"), target).claim("job", "rows")
    with pytest.raises(ValueError, match="already applied"):
        Dataset(spark, source, target).claim("another job", "rows")


def values(spark, ids, value: int):
    return create_dataframe(
        spark, "id bigint, value int", [(key, value) for key in ids]
    )


@pytest.mark.parametrize("in_buckets", [False, True])
def test_upserts_and_appends_accumulate(spark, source, tmp_path, in_buckets):
    target = str(tmp_path / "a b%20c" / "ёж")
    dataset = Dataset(spark, source, target)
    expected = {}
    if in_buckets:
        dataset.bucket("values", "id", ddl="id bigint, value int")
    for batch_id, ids in enumerate(
        [range(20_000), [1, -1], [], range(5, 15_000), [-102, 3], [4]]
    ):
        with dataset.transaction():
            dataset.upsert("values", values(spark, ids, batch_id), ["id"])
            dataset.append("values", values(spark, [-100 - batch_id], batch_id))
        expected |= dict.fromkeys([*ids, -100 - batch_id], batch_id)
    assert collect_sorted_rows(open_exchange(spark, target)["values"]) == sorted(
        expected.items()
    )


def test_upsert_rewrites_only_files_with_matching_keys(spark, source, target):
    dataset = Dataset(spark, source, target)
    dataset.replace(
        "t", spark.range(0, 800, numPartitions=8).selectExpr("id", "0 AS value")
    )
    original_files = set(dataset.tables["t"].inputFiles())
    dataset.upsert("t", values(spark, [5, 99, 701, 900], 1), ["id"])
    assert len(original_files - set(dataset.tables["t"].inputFiles())) == 2
    assert collect_sorted_rows(
        dataset.tables["t"].selectExpr("count(*)", "sum(value)")
    ) == [(801, 4)]


@pytest.mark.parametrize("in_buckets", [False, True])
def test_amend_updates_only_given_columns_of_matching_rows(
    spark, source, target, in_buckets
):
    dataset = Dataset(spark, source, target)
    dataset.replace(
        "t", spark.range(0, 800, 1, 8).selectExpr("0 AS value", "id", "-id AS other")
    )
    if in_buckets:
        dataset.bucket("t", "id")
    original_files = set(dataset.tables["t"].inputFiles())
    dataset.amend("t", values(spark, [], 1))
    assert set(dataset.tables["t"].inputFiles()) == original_files

    updates = {5: None, 701: 2**40, 900: 1}
    dataset.amend(
        "t", create_dataframe(spark, "id bigint, value bigint", updates.items())
    )
    assert len(original_files - set(dataset.tables["t"].inputFiles())) <= len(updates)
    expected = [(n, updates.get(n, 0), -n) for n in range(800)]
    assert dataset.tables["t"].columns == ["value", "id", "other"]
    assert (
        collect_sorted_rows(dataset.tables["t"].select("id", "value", "other"))
        == expected
    )


def test_rewrite_rejects_already_replaced_files(spark, source, target):
    dataset = Dataset(spark, source, target)
    matched_files = dataset.files("authors").where(spark, lambda df: df.where("id = 1"))
    dataset.rewrite("authors", matched_files, authors(spark, 2))
    with pytest.raises(ValueError, match="no part of the table"):
        dataset.rewrite("authors", matched_files, authors(spark, 2))


def test_lookups_and_upserts_prune_buckets(spark, source, target):
    dataset = Dataset(spark, source, target)
    dataset.replace("t", spark.range(64_000).selectExpr("id", "0 AS value"))
    dataset.bucket("t", "id")
    original_files = set(dataset.files("t").paths)
    with rows_moved(spark) as row_counts:
        dataset.upsert("t", values(spark, [7], 1), ["id"])
    (rewritten_file,) = original_files - set(dataset.files("t").paths)
    assert 1_800 < row_counts["written"] < 2_200 and row_counts["read"] < 2_200

    # The lookup key's type does not have to match the bucket column's type.
    matched_df = dataset.tables.rows_for(
        "t", create_dataframe(spark, "id int", [(7,), (7,)])
    )
    assert collect_sorted_rows(matched_df) == [(7, 1)]
    assert set(map(bucket_of_path, matched_df.inputFiles())) == {
        bucket_of_path(rewritten_file)
    }
    assert dataset.tables.rows_for(
        "t", create_dataframe(spark, "id bigint", [(None,), (-1,)])
    ).isEmpty()
    assert dataset.tables.rows_for("t", spark.range(5_000)).count() == 5_000


def test_bucket_count_follows_bucket_setting_not_shuffle_partitions(
    spark, source, target
):
    session = spark.newSession()
    dataset = Dataset(session, source, target)
    dataset.bucket("authors", "id")
    original_files = dataset.files("authors")
    session.conf.set("spark.sql.shuffle.partitions", "100")
    dataset.bucket("authors", "id")
    assert dataset.files("authors") == original_files
    session.conf.set(BUCKETS_SETTING, "3")
    dataset.bucket("authors", "id")
    dataset.replace("authors", authors(session, *range(50)))
    assert sorted(map(bucket_of_path, dataset.files("authors").paths)) == [0, 1, 2]


def test_last_id_requires_no_scan_and_never_decreases(spark, source, target):
    dataset = Dataset(spark, source, target)
    with dataset.transaction():
        dataset.append("authors", authors(spark, 9))
        dataset.upsert("authors", authors(spark, 1, 12), ["id"])
        dataset.replace("authors", authors(spark, 3))
    with rows_moved(spark) as row_counts:
        assert Dataset(spark, source, target).last_id("authors") == 12
    assert not row_counts["read"]


def test_iterative_operator_removes_intermediate_tables(spark):
    with scratch_scope(spark):
        result_df = chain_starts(
            spark.range(1, 4).selectExpr("id", "id - 1 AS previous")
        )
        table_dir = Path(urlparse(result_df.inputFiles()[0]).path).parent
        assert list(table_dir.parent.iterdir()) == [table_dir]


@pytest.mark.parametrize("key", [[], ["id"]])
def test_repeated_appends_trigger_compaction(spark, source, target, monkeypatch, key):
    monkeypatch.setattr("swapshelf.sources.dataset.MAX_FOLDERS", 4)
    dataset = Dataset(spark.newSession(), source, target)
    if key:
        dataset.spark.conf.set(BUCKETS_SETTING, "1")
        dataset.bucket("authors", *key)
    with dataset.transaction():
        for author_id in range(2, 8):
            dataset.append("authors", authors(spark, author_id))
    assert len(dataset.files("authors").paths) == 4
    assert read_author_ids(spark, target) == list(range(1, 8))


def test_upsert_widens_column_type(spark, source, target):
    dataset = Dataset(spark, source, target)
    dataset.replace(
        "counts", create_dataframe(spark, "id bigint, n int", [(1, 1), (2, 2)])
    )
    dataset.upsert(
        "counts", create_dataframe(spark, "id bigint, n bigint", [(2, 2**40)]), ["id"]
    )
    dataset.append("counts", create_dataframe(spark, "id bigint, n int", [(3, 3)]))
    assert collect_sorted_rows(dataset.tables["counts"]) == [(1, 1), (2, 2**40), (3, 3)]


def test_scratch_scope_removes_only_its_own_tables(spark):
    def exists(uri: str) -> bool:
        return Path(urlparse(uri).path).exists()

    outer_file = materialize(spark.range(1)).inputFiles()[0]
    with scratch_scope(spark):
        inner_file = materialize(spark.range(1)).inputFiles()[0]
        assert exists(inner_file)
    assert exists(outer_file) and not exists(inner_file)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///scratch"
