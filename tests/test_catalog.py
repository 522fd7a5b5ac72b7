"""Tests for result ordering and the data written by the catalog and load jobs."""

import csv

from swapshelf import open_exchange
from swapshelf.catalog import jobs
from swapshelf.catalog.views import TITLES_VIEW
from swapshelf.desk.listings import citations
from swapshelf.reports import jobs as reports
from swapshelf.schema import DEFAULT_CLOCK
from tests.support import collect_rows, collect_sorted_rows, write_export

LOOKUPS = [(1, "category", "Проза", None), (2, "language", "Русский", None)]
AUTHORS = [(1, "Ёж", "Ян", None)]


def test_name_sorting_ignores_case_and_accents(spark, tmp_path):
    names = {1: "Жук", 2: "ёж", 3: None, 4: "Еж", 5: "аист", 6: "жук"}
    source = write_export(
        tmp_path,
        users=[{"id": key, "last_name": name} for key, name in names.items()],
        books=[{"id": key, "name_book": name} for key, name in names.items()],
        lookups=[(key, "publisher", name, None) for key, name in names.items() if name],
    )

    def collect_column(job, column):
        return [row[column] for row in job(spark, source).collect()]

    assert collect_column(reports.report_users_without_wishes, "user_id") == [
        3,
        5,
        2,
        4,
        1,
        6,
    ]
    assert collect_column(jobs.view_wishlists, "user_id") == [3, 5, 2, 4, 1, 6]
    assert collect_column(reports.report_duplicate_titles, "id") == [2, 4, 1, 6]
    publishers = collect_column(reports.report_stock_per_publisher, "name_publisher")
    assert publishers == [None, "аист", "Еж", "Жук"]


def test_user_comments_start_with_header_row(spark, tmp_path):
    source = write_export(
        tmp_path,
        users=[
            {"id": user_id, "last_name": "Ёж", "first_name": "Ян"} for user_id in (5, 6)
        ],
        books=[{"id": 1, "name_book": "Лес"}],
        users_comments=[
            (key, "Ах", None, None, user_id, 1)
            for key, user_id in enumerate((5, 5, 6, 7))
        ],
    )
    assert collect_rows(jobs.user_comments(spark, source, member=5)) == [
        (5, "Пользователь: Ёж Ян", "ID: 5", None),
        (5, "Ах", "Лес", None),
    ]
    assert jobs.user_comments(spark, source, member=7).isEmpty()


def test_adding_title_and_links_is_atomic_and_idempotent(spark, tmp_path):
    request = {"op": "add_book", "name_book": "Лес", "publish_year": 2021}
    request |= {"id_categories": 1, "id_languages": 2, "id_authors": 1}
    invalid_request = {**request, "id_authors": 9, "id_languages": 1}
    requests = [{**invalid_request, "request_id": 1}, {**request, "request_id": 2}]
    source = write_export(
        tmp_path / "in", lookups=LOOKUPS, authors=AUTHORS, catalog_requests=requests
    )
    target = str(tmp_path / "out")

    assert collect_sorted_rows(jobs.add_books(spark, source, target)) == [
        (1, False, None, "language"),
        (2, True, 1, None),
    ]
    jobs.newest_titles_after_add(spark, source, target)
    db = open_exchange(spark, target)
    assert collect_sorted_rows(db.books) == [
        (1, "Лес", None, None, 2021, 0, None, *[DEFAULT_CLOCK] * 2)
    ]
    assert db["books_links"].count() == 3
    assert collect_sorted_rows(
        db["refused_additions"].select("request_id", "reason")
    ) == [(1, "language")]
    titles_df = spark.table(TITLES_VIEW).select("category", "author", "language")
    assert collect_sorted_rows(titles_df) == [("Проза", "Ёж Ян", "Русский")]


def test_export_round_trip_preserves_text_and_order(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " x ",
        "a\r\nb",
        "\r",
        '"',
        '""',
        "\\",
        '\\"',
        "\\N",
        "a,b",
        "#",
        "\t",
    ]
    texts += ["null", "\ufeff📚", "a\0b", "я" * 100_000]
    books = [
        {"id": key, "name_book": text, "anotation": text}
        for key, text in enumerate(texts)
    ]
    copies = [{"id": key, "id_books": key} for key in range(len(texts))]
    source = write_export(tmp_path / "in", books=books, books_on_stock=copies)

    exported_df = jobs.catalog_export(spark, source, str(tmp_path / "out"))
    assert collect_sorted_rows(exported_df.select("id", "name_book", "anotation")) == [
        (key, text, text) for key, text in enumerate(texts)
    ]
    line_numbers = []
    for path in sorted(tmp_path.glob("out/catalog_csv/*/*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            line_numbers += [int(row["line_no"]) for row in csv.DictReader(csv_file)]
    assert line_numbers == list(range(1, len(texts) + 1))

    smaller_source = write_export(
        tmp_path / "later", books=books, books_on_stock=copies[:1]
    )
    jobs.catalog_export(spark, smaller_source, str(tmp_path / "out"))
    assert open_exchange(spark, str(tmp_path / "out"))["catalog_json"].count() == 1


def make_signup_row(row_no: int, email: str) -> tuple:
    """Build a signup row. The email address and password hash are synthetic test data."""
    return row_no, "users", ["e_mail", "user_password_hash"], [email, "made-up"]


def test_citation_requires_known_year_and_isbn(spark, tmp_path):
    year_isbn_pairs = [(2001, "5"), (0, "5"), (2001, ""), (None, None)]
    books = [
        {"id": book_id, "name_book": "Лес", "publish_year": year, "isbn": isbn}
        for book_id, (year, isbn) in enumerate(year_isbn_pairs)
    ]
    rows = collect_sorted_rows(citations(spark, write_export(tmp_path, books=books)))
    assert [citation for _, citation in rows] == [
        "Лес (2001), ISBN 5",
        None,
        None,
        None,
    ]
