"""Test multi-step workflows: cascades, installation, publishing, the daily run and the CLI."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from swapshelf import cli, open_exchange, schema
from swapshelf.catalog.views import register_views
from swapshelf.integrity import jobs as integrity
from swapshelf.ledger.jobs import counter_drift_audit, user_points
from swapshelf.ledger.sql_api import register_functions
from swapshelf.plans import daily_run
from swapshelf.plans.definitions import FUNCTIONS, VIEWS
from swapshelf.plans.install import dataset_install, dataset_provision, dataset_reset
from swapshelf.plans.publish import publish_reports
from swapshelf.registry import all_jobs
from tests.crowded import UNKNOWN_ID
from tests.support import sort_rows, read_export, collect_sorted_rows, write_export


def orphans(spark, path: str) -> set[tuple]:
    return {
        row[:3]
        for row in collect_sorted_rows(integrity.check_foreign_keys(spark, path))
    }


def test_delete_cascade_creates_no_new_orphans(spark, exports, tmp_path):
    source, target = exports["crowded"], str(tmp_path)
    summary = collect_sorted_rows(integrity.delete_cascade(spark, source, target))
    assert (
        collect_sorted_rows(integrity.delete_cascade(spark, source, target)) == summary
    )
    db = open_exchange(spark, target)
    assert all(db[table].count() == rows_after for table, *_, rows_after in summary)
    assert orphans(spark, target) <= orphans(spark, source)


def test_repair_removes_all_orphans_and_preserves_parents(spark, exports, tmp_path):
    summary = collect_sorted_rows(
        integrity.repair_orphans(spark, exports["crowded"], str(tmp_path))
    )
    deleted_counts = {table: count for table, _, count, _, _ in summary}
    assert orphans(spark, exports["crowded"]) and not orphans(spark, str(tmp_path))
    assert [
        deleted_counts[parent] for parent in ("lookups", "authors", "users", "books")
    ] == [0] * 4
    recipient_ids = [
        copy["received_by"]
        for copy in read_export(exports["crowded"])["books_on_stock"]
    ]
    assert deleted_counts["books_on_stock"] == recipient_ids.count(UNKNOWN_ID) > 0


def test_key_updates_cascade_to_all_tables(spark, exports, tmp_path):
    integrity.update_key_cascade(spark, exports["crowded"], str(tmp_path))
    db = open_exchange(spark, str(tmp_path))
    export = read_export(exports["crowded"])
    accepted = db["id_changes"].where("outcome = 'ok'").collect()
    id_mapping = {(change.parent, change.old_id): change.new_id for change in accepted}
    assert {parent for parent, _ in id_mapping} == {"users", "books"}

    for table in schema.EXPORTED:
        parent_by_column = {"id": table.name} | {
            field.name: field.parent for field in table.foreign_keys
        }
        expected = [
            tuple(
                id_mapping.get((parent_by_column.get(column), value), value)
                for column, value in row.items()
            )
            for row in export[table.name]
        ]
        assert collect_sorted_rows(db[table.name]) == sort_rows(expected)


def test_installed_views_and_functions_persist_across_sessions(
    spark, exports, tmp_path
):
    dataset_install(spark, exports["crowded"], "shared", str(tmp_path))
    session = spark.newSession()
    db = open_exchange(session, exports["crowded"])
    register_views(db, schema.DEFAULT_CLOCK)
    register_functions(db)
    function_calls = ", ".join(
        f"{{0}}{name}(nullif(id, 0)) AS {name}" for name in FUNCTIONS
    )
    ids_subquery = (
        "(SELECT id FROM shared.users UNION SELECT id FROM shared.books UNION SELECT 0)"
    )
    view_queries = [f"SELECT * FROM {{0}}{view}" for view in VIEWS]
    for query in (*view_queries, f"SELECT id, {function_calls} FROM {ids_subquery}"):
        actual_df = session.sql(query.format("shared."))
        expected_df = session.sql(query.format(""))
        assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
            actual_df
        ) == collect_sorted_rows(expected_df)


def test_reset_drops_old_catalog_objects_and_preserves_data_files(spark, tmp_path):
    copies = [{"id": 1, "received_from": 1}]
    source = write_export(tmp_path / "export", users=[{"id": 1}], books_on_stock=copies)
    dataset_install(spark, source, "installed", str(tmp_path))
    spark.sql("CREATE VIEW installed.leftover AS SELECT 1 AS one")
    spark.sql("CREATE FUNCTION installed.stale() RETURNS int RETURN 1")
    spark.range(3).write.saveAsTable("installed.notes")
    files = spark.table("installed.notes").inputFiles()
    column_metadata = dataset_reset(spark, source, "installed", str(tmp_path)).collect()

    tables = [
        table
        for table in spark.catalog.listTables("installed")
        if not table.isTemporary
    ]
    assert {table.name: table.description for table in tables} == dict.fromkeys(
        VIEWS
    ) | {name: table.comment for name, table in schema.DECLARED.items()}
    assert not spark.catalog.functionExists("installed.stale")
    assert spark.read.parquet(*files).count() == 3
    assert [row[:4] for row in column_metadata] == [
        (name, field.name, field.sql_type, field.comment)
        for name, table in schema.DECLARED.items()
        for field in table.fields
    ]
    assert {row.row_count for row in column_metadata} == {0}
    assert sum(row.to_load for row in column_metadata) == 3
    assert collect_sorted_rows(
        spark.sql("SELECT installed.f_user_points_calculate(1)")
    ) == [(0,)]


def test_provisioned_databases_are_isolated(spark, tmp_path):
    copies = [{"id": 1, "received_from": 1}]
    source = write_export(tmp_path / "export", users=[{"id": 1}], books_on_stock=copies)
    assert (
        dataset_provision(spark, source, "branch", "sandbox", str(tmp_path)).count()
        == 42
    )
    spark.sql("INSERT INTO sandbox.users (id) VALUES (1), (2)")
    spark.sql(
        "INSERT INTO sandbox.books_on_stock (id, received_from) VALUES (1, 1), (2, 1)"
    )
    query = "SELECT user_id, {0}.f_user_points_calculate(user_id) FROM {0}.vw_users_information"
    session = spark.newSession()
    assert collect_sorted_rows(session.sql(query.format("sandbox"))) == [(1, 2), (2, 0)]
    assert collect_sorted_rows(session.sql(query.format("branch"))) == [(1, 1)]
    with pytest.raises(ValueError, match="different names"):
        dataset_provision(spark, source, "branch", "BRANCH", str(tmp_path))


def test_install_rejects_database_with_unrelated_tables(spark, exports, tmp_path):
    spark.sql(f"CREATE DATABASE occupied LOCATION '{tmp_path}/occupied'")
    spark.range(1).write.saveAsTable("occupied.precious")
    with pytest.raises(ValueError, match="precious"):
        dataset_install(spark, exports["empty"], "occupied", str(tmp_path))
    assert spark.table("occupied.precious").count() == 1


def test_republishing_overwrites_all_reports_even_with_empty_results(
    spark, exports, tmp_path
):
    first = collect_sorted_rows(
        publish_reports(spark, exports["crowded"], str(tmp_path))
    )
    second = collect_sorted_rows(
        publish_reports(spark, exports["empty"], str(tmp_path))
    )
    assert len(first) == 12
    assert second == [(name, columns, 0) for name, columns, _ in first]


def test_daily_run_resumes_after_interruption(spark, tmp_path, monkeypatch):
    requested_at = datetime(2021, 2, 1, 12)
    new_title = {
        "name_book": "Лес",
        "publish_year": 2021,
        "id_categories": 1,
        "id_languages": 2,
    }
    source = write_export(
        tmp_path / "export",
        lookups=[(1, "category", "Проза", None), (2, "language", "Русский", None)],
        users=[{"id": 1, "books_count": 5}, {"id": 2}, {"id": 3, "books_count": 4}],
        books_on_stock=[
            {"id": 1, "received_from": 2},
            {"id": 2, "received_from": 3, "received_by": 2},
        ],
        load_rows=[(1, "authors", ["last_name"], ["Ёж"]), (2, "notes", None, [])],
        catalog_requests=[
            {"request_id": 1, "op": "add_book", "id_authors": 1, **new_title},
            {"request_id": 2, "op": "delete", "id_users": 2},
            {"request_id": 3, "op": "rekey", "id_users": 1, "new_id_users": 100},
        ],
        stock_requests=[
            (1, 1, "donate", None, 1, 1, requested_at),
            (2, 2, "issue", 1, None, 1, requested_at),
            (3, 3, "issue", 1, None, 3, requested_at),
        ],
    )
    target = str(tmp_path / "dataset")

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily_run, "post_statements", raise_interrupted)
        daily_run.exchange_daily_run(spark, source, target)
    run_log = collect_sorted_rows(daily_run.exchange_daily_run(spark, source, target))
    assert (
        collect_sorted_rows(daily_run.exchange_daily_run(spark, source, target))
        == run_log
    )

    assert [entry[1:] for entry in run_log if entry[1] != "publish" and entry[3]] == [
        ("load", "loaded", 1),
        ("load", "shape", 1),
        ("add titles", "ok", 1),
        ("delete", "books_on_stock", 1),
        ("delete", "users", 1),
        ("change ids", "ok", 1),
        ("desk statements", "ok", 2),
        ("desk statements", "receive", 1),
        ("correct counters", "user", 1),
    ]
    db = open_exchange(spark, target)
    assert collect_sorted_rows(
        db["view_books"].select("id", "author", "book_count")
    ) == [(1, "Ёж ", 1)]
    assert collect_sorted_rows(user_points(spark, target)) == [
        (3, 0, 0, 0),
        (100, 1, 1, 0),
    ]
    assert (
        db["check_foreign_keys"].isEmpty()
        and counter_drift_audit(spark, target).isEmpty()
    )


def test_cli_passes_options_to_job(spark, exports, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    output = str(tmp_path / "result")
    cli.main(
        [
            "report_top_wished_categories",
            exports["small"],
            "--count",
            "5",
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).count() == 5


def test_all_registered_jobs_are_documented():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert re.findall(r"^- `(\w+)`", jobs_doc, re.M) == list(all_jobs())
