"""Test reports, data quality checks and desk queries against hand-computed results.

All names, email addresses and password hashes are synthetic, and the invalid data is intentional.
"""

from datetime import date, datetime

import pytest

from swapshelf.registry import all_jobs
from swapshelf.schema import DEFAULT_CLOCK as NOW
from tests.support import sort_rows, collect_rows, collect_sorted_rows, write_export

JANUARY, FEBRUARY, MARCH = (datetime(2020, month, 1) for month in (1, 2, 3))
BOTH_AUTHORS = "Белых Ян, Волк Ия"
BOTH_SHELVES = "Проза (Иврит, Русский); Стихи (Иврит, Русский)"

TABLES = {
    "lookups": [
        (1, "category", "Проза", None),
        (2, "category", "Стихи", None),
        (3, "category", "Пусто", None),
        (4, "language", "Русский", None),
        (5, "language", "Иврит", None),
        (6, "language", "Латынь", None),
        (7, "publisher", "Ёж", '{"a": 1}'),
        (8, "publisher", "еж", "{a"),
        (9, "publisher", "Лось", None),
    ],
    "authors": [
        (1, "Белых", "Ян", None),
        (2, "Волк", "Ия", None),
        (3, "Грач", None, None),
    ],
    "users": [
        (
            1,
            "Ёлкин",
            "Лев",
            "м",
            date(2000, 3, 1),
            1,
            "a@example.org",
            "-",
            FEBRUARY,
            None,
        ),
        (
            2,
            "елкин",
            "Ада",
            "ж",
            date(1981, 3, 2),
            5,
            "A@example.org",
            "-",
            MARCH,
            None,
        ),
        (
            3,
            "Аистов",
            "Кир",
            "м",
            date(1981, 3, 1),
            -1,
            "c@example.org",
            "-",
            JANUARY,
            None,
        ),
        (4, "Бобров", "Тим", None, None, 0, "d@example.org", "-", None, None),
    ],
    "books": [
        (10, "Лес", "123", None, 2020, 1, 7, None, None),
        (20, "лес", None, None, 2011, 0, 8, None, None),
        (30, "Море", "456", None, 0, 3, None, None, None),
    ],
    "books_links": [
        *(
            (title, author, None, None)
            for title, author in [(10, 1), (10, 1), (10, 2), (20, 1)]
        ),
        *(
            (title, None, category, None)
            for title, category in [(10, 1), (10, 2), (20, 1)]
        ),
        *(
            (title, None, None, language)
            for title, language in [(10, 4), (10, 5), (20, 4)]
        ),
    ],
    "books_on_stock": [
        (1, 10, 1, datetime(2021, 2, 1), None, 2, None),
        (2, 10, 1, datetime(2021, 2, 1), None, 3, 2),
        (3, 20, 2, datetime(2021, 2, 27, 12), None, None, None),
        (4, None, None, None, None, 1, 1),
        (5, 20, 99, None, None, None, None),
    ],
    "users_wishlists": [
        (*wish, None, None)
        for wish in [
            (1, 10, 2),
            (1, 10, 2),
            (2, 10, 1),
            (3, 10, 2),
            (1, 20, None),
            (3, 30, 4),
        ]
    ],
    "books_rating": [
        (1, 10, None, None, "Good"),
        (2, 10, None, None, "Awfull"),
        (1, 20, None, None, "Bad"),
        (3, 20, None, None, "good"),
    ],
    "users_comments": [
        (1, "да", JANUARY, None, 1, 10),
        (2, "нет", FEBRUARY, None, 2, 20),
        (3, "нет", MARCH, None, None, 20),
    ],
}

EXPECTED_ORDERED = {
    "report_titles_per_publisher": [("Ёж", 2), ("Лось", 0)],
    "report_stock_per_publisher": [(None, 4), ("Ёж", 4), ("Лось", 0)],
    "report_users_without_wishes": [("Бобров Тим", 4)],
    "report_empty_categories": [("Пусто", 3)],
    "report_duplicate_titles": [(10, "Лес", BOTH_AUTHORS), (20, "лес", "Белых Ян")],
    "report_top_wished_categories": [(1, "Проза", 5), (2, "Стихи", 5)],
    "report_young_reader_demand": [(10, "Лес", BOTH_AUTHORS, 3)],
    "report_most_commented_category": [(1, "Проза", 3)],
    "report_top_rated_author": [(2, "Волк Ия", 3.5)],
    "newest_members_first": [
        (2, "елкин Ада"),
        (1, "Ёлкин Лев"),
        (3, "Аистов Кир"),
        (4, "Бобров Тим"),
    ],
    "top_donors": [(1, 2), (2, 1), (99, 1)],
}
EXPECTED_UNORDERED = {
    "check_not_null": [("authors", "first_name", 3)],
    "check_unique": [
        ("users_wishlists", 1, 10, 2),
        ("books_authors", 10, 1, 2),
        ("e_mail", 1, 2, 2),
    ],
    "check_foreign_keys": [("books_on_stock", "received_from", 99, 1)],
    "check_domains": [
        ("users", "books_count", 3, None),
        ("books_rating", "rating", 3, 20),
    ],
    "check_json": [("lookups", 8, "{a")],
    "read_table": TABLES["books_on_stock"],
    "shelf_labels": [
        (10, "Лес", 2020, None),
        (20, "лес", 2011, None),
        (30, "Море", None, None),
    ],
    "citations": [(10, "Лес (2020), ISBN 123"), (20, None), (30, None)],
    "recent_titles_running_low": [(10, "Лес", 2020, 1)],
    "copies_awaiting_pickup": [(1, 10, 2)],
    "open_reservations": [(1, 2, None), (2, 3, 2)],
    "days_on_shelf": [(1, NOW, 28), (3, NOW, 1), (5, NOW, None)],
    "favourable_votes": [(1, 10, "Good")],
    "scored_votes": [
        (1, 10, "Good", 3, 3),
        (1, 20, "Bad", 1, 1),
        (2, 10, "Awfull", 4, 0),
        (3, 20, "good", 4, None),
    ],
    "titles_with_publisher": [(10, "Лес", "Ёж"), (20, "лес", "еж")],
    "wishes_per_language": [(4, "Русский", 4), (5, "Иврит", 3)],
    "titles_per_author": [(1, "Белых Ян", 2), (2, "Волк Ия", 1), (3, None, 0)],
    "stock_per_language": [(4, "Русский", 3), (5, "Иврит", 1), (6, "Латынь", 0)],
    "titles_never_donated": [(30, "Море")],
    "members_sharing_an_address": [(1, "a@example.org"), (2, "A@example.org")],
    "donors": [(1, "Ёлкин Лев"), (2, "елкин Ада")],
    "discussion_per_title": [(10, 1, JANUARY), (20, 2, MARCH), (30, 0, None)],
    "turnover_of_wished_titles": [(10, 3, 2, 0.5), (20, 1, 2, 0)],
    "spare_copies": [(10, 1, 0), (20, 2, 1)],
    "titles_with_an_opinion": [(1, 10), (1, 20), (2, 10), (2, 20), (3, 20)],
    "members_short_of_points": [(1, 1, 2), (3, -1, 2)],
    "donations_per_donor": [(None, 1, 0, 1), (1, 2, 2, 1), (2, 1, 1, 0), (99, 1, 1, 0)],
    "copies_wanted_per_member": [(1, 2), (2, 1), (3, 6)],
    "copies_per_wish": [(10, 1.67), (20, None), (30, 4)],
    "voter_generosity": [(1, 2), (2, 0), (3, None)],
    "languages_per_title": [(10, "Иврит, Русский"), (20, "Русский")],
    "publishers_per_author": [(1, "Ёж, еж"), (2, "Ёж")],
    "author_ranges": [(1, BOTH_SHELVES), (2, BOTH_SHELVES)],
    "titles_per_year": [
        (None, True, 3),
        (0, False, 1),
        (2011, False, 1),
        (2020, False, 1),
    ],
    "coauthored_titles": [(10, 2)],
    "commenters": [
        (1, "Ёлкин Лев", "a@example.org", 1),
        (2, "елкин Ада", "A@example.org", 1),
    ],
    "family_names": [("Ёлкин", 2), ("Аистов", 1), ("Бобров", 1)],
    "members_per_age": [(None, 1), (21, 1), (39, 1), (40, 1)],
}


@pytest.fixture(scope="module")
def exports(tmp_path_factory) -> dict[str, str]:
    return {"by hand": write_export(tmp_path_factory.mktemp("by_hand"), **TABLES)}


def check_case(spark, exports, job_name):
    result_df = all_jobs()[job_name](spark, exports["by hand"])
    if job_name in EXPECTED_ORDERED:
        assert collect_rows(result_df) == EXPECTED_ORDERED[job_name]
    else:
        assert collect_sorted_rows(result_df) == sort_rows(EXPECTED_UNORDERED[job_name])


@pytest.mark.parametrize(
    "case", [(name,) for name in EXPECTED_ORDERED | EXPECTED_UNORDERED], ids="".join
)
def test_job_matches_hand_computed_rows(run_case, case):
    run_case(case)
