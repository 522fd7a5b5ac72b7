"""Test SQL access to an installed database: defaults, ids, clock, table functions and bucketing."""

from datetime import date, datetime, timedelta

import pytest

from swapshelf import cli, open_exchange, schema
from swapshelf.catalog.jobs import user_comments, view_books
from swapshelf.desk.listings import read_table
from swapshelf.desk.lookups import wishes_per_language
from swapshelf.integrity.jobs import delete_cascade
from swapshelf.plans.install import dataset_install, install, reset, set_clock
from swapshelf.plans.sql_desk import insert_rows, sql_desk_session
from swapshelf.registry import all_jobs
from swapshelf.schema import DEFAULT_CLOCK
from tests.crowded import MEMBERS, UNKNOWN_ID
from tests.support import (
    create_dataframe,
    collect_rows,
    get_query_plan,
    rows_moved,
    collect_sorted_rows,
    write_export,
)

NOW = DEFAULT_CLOCK


def create_database_session(spark, database: str):
    session = spark.newSession()
    session.sql(f"USE {database}")
    return session


@pytest.fixture(scope="module")
def crowded(spark, exports):
    dataset_install(spark, exports["crowded"], "crowded", buckets=4)


def test_insert_applies_column_defaults(spark):
    reset(spark, "defaults", clock=NOW)
    session = create_database_session(spark, "defaults")
    expected = {
        "categories": (1, "Прочее"),
        "languages": (1, "Неизвестно"),
        "publishers": (1, "Неизвестно", None),
        "authors": (1, "", "", None),
        "users": (1, "Неизвестно", "Неизвестно", None, None, 0, None, None, NOW, NOW),
        "books": (1, "Без названия", None, None, 0, 0, None, NOW, NOW),
        "books_on_stock": (1, None, None, NOW, NOW, None, None),
        "users_wishlists": (1, None, 1, NOW, NOW),
        "books_rating": (1, None, NOW, NOW, "Normal"),
        "users_comments": (1, None, NOW, NOW, None, None),
        "books_photos": (1, None, None, NOW, NOW),
    }
    for table_name, row in expected.items():
        session.sql(
            f"INSERT INTO {table_name} ({schema.DECLARED[table_name].columns[0]}) VALUES (1)"
        )
        assert collect_rows(session.table(table_name)) == [row]
    session.sql("INSERT INTO users_wishlists VALUES (2, 5, NULL, DEFAULT, NULL)")
    assert collect_sorted_rows(session.table("users_wishlists"))[1] == (
        2,
        5,
        None,
        NOW,
        None,
    )


def test_timestamps_and_ages_use_current_time_unless_clock_is_set(spark, tmp_path):
    source = write_export(
        tmp_path, users=[{"id": 1, "date_of_birth": date(2000, 2, 29)}]
    )
    install(open_exchange(spark, source), "ticking")
    session = create_database_session(spark, "ticking")
    view_ddl = collect_rows(session.sql("SHOW CREATE TABLE vw_users_information"))

    def insert_and_get_timestamp_and_age(db_session, copy_id: int) -> tuple:
        db_session.sql(f"INSERT INTO books_on_stock (id) VALUES ({copy_id})")
        age_subquery = "(SELECT max(age) FROM vw_users_information)"
        query = f"SELECT updated_at, {age_subquery} FROM books_on_stock WHERE id = {copy_id}"
        return db_session.sql(query).first()

    def assert_uses_current_time(copy_id: int) -> None:
        (start_time,) = session.sql("SELECT localtimestamp()").first()
        updated_at, age = insert_and_get_timestamp_and_age(session, copy_id)
        assert start_time <= updated_at < start_time + timedelta(minutes=5)
        assert age == updated_at.year - 2000 - (
            (updated_at.month, updated_at.day) < (2, 29)
        )

    assert_uses_current_time(1)
    assert_uses_current_time(2)
    set_clock(session, "ticking", datetime(2021, 2, 28, 23, 59, 59))
    assert insert_and_get_timestamp_and_age(session, 3) == (
        datetime(2021, 2, 28, 23, 59, 59),
        20,
    )
    set_clock(session, "ticking", NOW)
    assert insert_and_get_timestamp_and_age(
        create_database_session(spark, "ticking"), 4
    ) == (NOW, 21)
    set_clock(session, "ticking", None)
    assert_uses_current_time(5)
    assert (
        collect_rows(session.sql("SHOW CREATE TABLE vw_users_information")) == view_ddl
    )


def test_cli_accepts_live_clock_option():
    parse_args = cli.build_parser(all_jobs()).parse_args
    assert parse_args(["dataset_install", "export"]).clock == NOW
    assert parse_args(["dataset_install", "export", "--clock", "live"]).clock is None


def test_inserts_do_not_reuse_ids(spark, tmp_path):
    source = write_export(
        tmp_path / "export",
        users=[{"id": 5}, {"id": 6}],
        books_on_stock=[{"id": 1}, {"id": 9, "received_by": 6}],
        catalog_requests=[{"request_id": 1, "op": "delete", "id_users": 6}],
    )
    delete_cascade(spark, source, str(tmp_path / "dataset"))
    dataset_install(spark, str(tmp_path / "dataset"), "numbered")
    session = create_database_session(spark, "numbered")

    duplicates_df = create_dataframe(
        session, "id_books bigint, received_from bigint", [(2, 5), (2, 5)]
    )
    assert collect_sorted_rows(
        insert_rows("numbered", "books_on_stock", duplicates_df)
    ) == [(2, 5, 10), (2, 5, 11)]
    session.sql(
        """INSERT INTO books_on_stock (id, id_books, received_from)
           SELECT f_last_id('books_on_stock') + n, title, 5 FROM VALUES (1, 3) AS new (n, title)"""
    )
    assert collect_sorted_rows(
        session.table("books_on_stock").select("id", "id_books", "registred_at")
    ) == [
        (1, None, None),
        (10, 2, NOW),
        (11, 2, NOW),
        (12, 3, NOW),
    ]
    assert collect_rows(
        session.sql("SELECT f_user_points_calculate(5), f_last_id('books')")
    ) == [(3, 0)]


def test_user_comments_sql_function_matches_job(spark, exports, crowded):
    session = create_database_session(spark, "crowded")
    all_comments_df = session.sql(
        "SELECT id, sheet.* FROM users, LATERAL sp_user_comments(id) sheet"
    )
    assert "NestedLoop" not in get_query_plan(
        all_comments_df
    ) and "Cartesian" not in get_query_plan(all_comments_df)
    assert collect_sorted_rows(all_comments_df) == collect_sorted_rows(
        user_comments(spark, exports["crowded"])
    )
    for member_id in MEMBERS[-2:]:
        comments_df = session.sql(f"SELECT * FROM sp_user_comments({member_id})")
        assert f"EqualTo(id_users,{member_id})" in get_query_plan(comments_df)
        expected_df = user_comments(spark, exports["crowded"], member_id).drop(
            "user_id"
        )
        assert comments_df.dtypes == expected_df.dtypes and collect_rows(
            comments_df
        ) == collect_rows(expected_df)
    for missing_id in (UNKNOWN_ID, "NULL"):
        assert session.sql(f"SELECT * FROM sp_user_comments({missing_id})").isEmpty()


def test_id_filter_prunes_to_one_bucket(spark, exports, crowded):
    session = create_database_session(spark, "crowded")
    copies_df = read_table(session, "database:crowded", "books_on_stock")
    expected_row = copies_df.first()
    with rows_moved(session) as row_counts:
        assert copies_df.where(f"id = {expected_row.id}").collect() == [expected_row]
    assert (
        row_counts["read"]
        == copies_df.where(
            f"pmod(hash(id), 4) = pmod(hash({expected_row.id}L), 4)"
        ).count()
    )
    # Spark prunes buckets either way, but the plan only reports it for a bucketed scan.
    session.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    assert "SelectedBucketsCount: 1 out of 4" in get_query_plan(
        copies_df.where(f"id = {expected_row.id}")
    )


def test_bucketed_join_of_books_and_links_avoids_shuffle(spark, exports, crowded):
    session = create_database_session(spark, "crowded")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    db = open_exchange(session, "database:crowded")
    api_df = db.ids("books").join(db.links("id_authors"), "id_books")
    sql_df = session.sql(
        """SELECT id, count(*) FROM books
           JOIN books_authors ON id_books = id JOIN books_languages USING (id_books) GROUP BY id"""
    )
    for joined_df in (api_df, sql_df):
        assert "SortMergeJoin" in get_query_plan(
            joined_df
        ) and "Exchange" not in get_query_plan(joined_df)
    for job in (view_books, wishes_per_language):
        assert collect_sorted_rows(
            job(session, "database:crowded")
        ) == collect_sorted_rows(job(spark, exports["crowded"]))


def test_sql_desk_session_counts_inserted_rows_and_is_idempotent(spark, tmp_path):
    past_timestamp = datetime(2020, 1, 1)
    source = write_export(
        tmp_path,
        users=[{"id": 1, "date_of_birth": date(2000, 3, 1)}, {"id": 2}, {"id": 3}],
        authors=[{"id": 4}],
        books=[{"id": 7}, {"id": 8}],
        books_links=[{"id_books": book_id, "id_authors": 4} for book_id in (7, 8)],
        books_on_stock=[{"id": 30, "received_from": 2, "registred_at": past_timestamp}],
        load_rows=[
            (1, "books_on_stock", ["received_from"], ["1"]),
            (1, "books_on_stock", ["received_from"], ["1"]),
            (2, "books_on_stock", ["received_from", "registred_at"], ["2", None]),
            (3, "books_on_stock", ["received_from"], ["99"]),
            (4, "users_wishlists", None, ["1", "7", "DEFAULT", "DEFAULT", None]),
            (
                5,
                "users_wishlists",
                ["id_users", "id_books", "wish_count"],
                ["1", "8", "5"],
            ),
            (
                6,
                "users_wishlists",
                ["id_users", "id_books", "wish_count"],
                ["2", "8", None],
            ),
            (7, "users_comments", ["id_users", "id_books"], ["3", "7"]),
            (8, "authors", ["last_name"], ["Ёж"]),
        ],
    )
    for _ in range(2):
        assert collect_sorted_rows(sql_desk_session(spark, source, "front_desk")) == [
            (1, 22, 1, 6, 1, NOW),
            (2, None, 2, None, 1, past_timestamp),
            (3, None, 0, None, 2, None),
        ]
    copies_df = create_database_session(spark, "front_desk").table("books_on_stock")
    assert collect_sorted_rows(copies_df.select("id", "updated_at")) == [
        (30, None),
        (31, NOW),
        (32, NOW),
    ]
