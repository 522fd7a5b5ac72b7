"""Generate a small random export with frequent conflicts and edge cases.

It covers a few members contending for a few copies, tied timestamps, ids beyond 32 bits, frequent
nulls in nullable columns, and duplicate rows. All names, addresses and password hashes are
synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from itertools import product

MEMBERS = [*range(1, 13), 2**40]
TITLES = [*range(1, 25), 2**41]
AUTHORS = [1, 2, 3, 4, 5]
CATEGORIES = [1, 2, 3, 4]
LANGUAGES = [5, 6, 7]
PUBLISHERS = [8, 9, 10, 11, 12]
UNKNOWN_ID = 777

NAMES = [
    "Ёлка",
    "елка",
    "ЕЛКА ",
    "Ёлки",
    "Елки-палки",
    "Май",
    "Маи",
    "Café",
    "cafe",
    "",
    "a",
    "ab",
]
NAMES += ["Без названия", 'с "кавычками",\nстрокой\r\nи \\', "📚", "я" * 256]
ISBNS = [
    "978-0-306-40615-7",
    "9780306406157",
    "0 306 40615 2",
    "080442957x",
    "0306406153",
]
ISBNS += ["- ", "1x"]
EMAIL_ADDRESSES = [
    "a@example.org",
    "NEW@example.org",
    "néw@example.org",
    "x@example.org ",
    "y",
    "z",
]
GENDERS = ["м", "М", "ж", "m", "муж"]
JSON_TEXTS = ['{"a": [1, null]}', " null\n", '"text"', "", "{'a': 1}", '{"a":', "word"]
LABELS = ["Awfull", "Awful", "Bad", "Normal", "Good", "Good", "Perfect", "good", ""]

COLUMN_VALUES = {
    "users": {
        "e_mail": EMAIL_ADDRESSES,
        "user_password_hash": ["made-up"],
        "last_name": ["Ёж", ""],
        "date_of_birth": ["2000-02-29", "1999-12-31", "1990-01-01", "2001-02-29"],
        "books_count": ["007", "0", "65535", "65536"],
    },
    "books": {
        "name_book": ["Ёлка", " "],
        "publish_year": ["0000", "1901", "2155", "1900", "4294967296", "1e3"],
        "id_publishers": ["8", "9", "1"],
        "created_at": ["2018-11-04", "2018-11-04 00:30:00", "2021-01-05 24:00:00"],
    },
    "authors": {
        "last_name": ["Ёж"],
        "first_name": ["Ян"],
        "author_information": JSON_TEXTS,
    },
    "books_on_stock": {
        "id_books": ["1", "2", "-1", "777"],
        "received_from": ["1", "2", " 3"],
    },
    "users_wishlists": {
        "id_users": ["1", "02", "2"],
        "id_books": ["1", "2", "20", "21"],
    },
    "books_rating": {
        "id_users": ["1", "2"],
        "id_books": ["1", "2", "20", "21"],
        "rating": LABELS,
    },
    "users_comments": {
        "user_comment": ["да", "я" * 32_768],
        "id_users": ["1", "2", "777"],
    },
    "books_photos": {
        "photo": ["img/1.jpg"],
        "id_books": ["1", "2", "9223372036854775808"],
    },
    "books_authors": {
        "id_books": ["1", "2", "3"],
        "id_authors": ["1", "2", "3", "777"],
    },
    "books_categories": {"id_books": ["1", "2", "3"], "id_categories": ["1", "2", "5"]},
    "books_languages": {"id_books": ["1", "2", "3"], "id_languages": ["5", "6", "+5"]},
    "Users": {"e_mail": ["b@example.org"]},
}


class RandomDataGenerator(random.Random):
    def maybe(self, value, nulls: float = 0.12):
        return None if self.random() < nulls else value

    def one_of(self, values, nulls: float = 0.12):
        return self.maybe(self.choice(values), nulls)

    def id_from(self, ids, nulls: float = 0.12):
        return self.one_of([*ids, *ids, UNKNOWN_ID], nulls)

    def stamp(self):
        return self.maybe(
            datetime(2019, 9, 1) + timedelta(days=17 * self.randrange(29))
        )

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 8)
        return self.sample(rows, len(rows))


def generate_crowded_tables(seed: int) -> dict[str, list]:
    rng = RandomDataGenerator(seed)
    return {
        **_generate_catalog_tables(rng),
        **_generate_activity_tables(rng),
        "stock_requests": rng.with_repeats(_generate_stock_requests(rng)),
        "catalog_requests": rng.with_repeats(_generate_catalog_requests(rng)),
        "load_rows": rng.with_repeats(
            [_generate_load_row(rng, 3 * i) for i in range(400)]
        ),
    }


def _generate_catalog_tables(rng: RandomDataGenerator) -> dict[str, list]:
    ids_by_kind = {
        "category": CATEGORIES,
        "language": LANGUAGES,
        "publisher": PUBLISHERS,
    }
    links = [
        (
            rng.id_from(TITLES, nulls=0),
            rng.id_from(AUTHORS[:-1], nulls=0.5),
            rng.id_from([*CATEGORIES[:-1], LANGUAGES[0]], nulls=0.5),
            rng.id_from(LANGUAGES, nulls=0.6),
        )
        for _ in range(80)
    ]
    return {
        "lookups": [
            (lookup_id, kind, rng.choice(NAMES[:10]), rng.one_of(JSON_TEXTS))
            for kind, lookup_ids in ids_by_kind.items()
            for lookup_id in lookup_ids
        ],
        "authors": [
            (
                author,
                rng.one_of(NAMES[:2]),
                rng.one_of(["Ян", ""]),
                rng.one_of(JSON_TEXTS),
            )
            for author in AUTHORS
        ],
        "books": [
            (title, rng.one_of(NAMES), rng.one_of(ISBNS, nulls=0.5), rng.one_of(NAMES))
            + (rng.one_of([0, 1900, 2015, 2156]), rng.one_of([-1, 0, 1, 2]))
            + (rng.id_from([1, *PUBLISHERS]), rng.stamp(), rng.stamp())
            for title in TITLES
        ],
        "books_links": rng.with_repeats(links),
    }


def _generate_activity_tables(rng: RandomDataGenerator) -> dict[str, list]:
    birth_dates = [
        date(1981, 3, 1),
        date(1981, 3, 2),
        date(2000, 2, 29),
        date(2003, 3, 2),
    ]
    birth_dates += [date(1961, 3, 1), date(2021, 3, 2), date(2023, 3, 1)]
    pairs = list(product([*MEMBERS, UNKNOWN_ID], [*TITLES, UNKNOWN_ID]))
    wish_keys = [
        (member, title)
        for member, title in pairs
        if member != 3 and rng.random() < (0.85 if title < 8 else 0.1)
    ]
    wishes = [
        (*key, rng.one_of([-1, 0, 1, 1, 3]), rng.stamp(), rng.stamp())
        for key in wish_keys
    ]
    votes = [(*pair, rng.stamp(), rng.stamp(), rng.one_of(LABELS)) for pair in pairs]
    return {
        "users": [
            (member, rng.one_of(NAMES), rng.one_of(NAMES), rng.one_of(GENDERS))
            + (rng.one_of(birth_dates), rng.one_of([-1, 0, 2]))
            + (rng.one_of(["a@example.org", "Á@example.org", f"{member}@example.org"]),)
            + (rng.maybe("made-up"), rng.stamp(), rng.stamp())
            for member in MEMBERS
        ],
        "books_on_stock": [
            (
                copy_id,
                rng.id_from(TITLES[:10]),
                rng.id_from(MEMBERS),
                rng.stamp(),
                rng.stamp(),
            )
            + (rng.id_from(MEMBERS, nulls=0.8), rng.id_from(MEMBERS, nulls=0.45))
            for copy_id in range(1, 161)
        ],
        "users_wishlists": rng.with_repeats(wishes),
        "books_rating": rng.with_repeats(rng.sample(votes, 240)),
        "users_comments": [
            (comment_id, rng.one_of(NAMES[:4]), rng.stamp(), rng.stamp())
            + (rng.id_from(MEMBERS), rng.id_from(TITLES[:6]))
            for comment_id in range(1, 81)
        ],
    }


def _generate_stock_requests(rng: RandomDataGenerator) -> list[tuple]:
    operations = ["donate", "reserve", "reserve", "issue", "issue", "issue", "inspect"]
    defaults = [(rng.choice(operations), rng.id_from(MEMBERS)) for _ in range(260)]
    rows = []
    for i in range(500):
        statement_id = i // 2 + rng.randrange(4)
        op, member = (
            defaults[statement_id] if rng.random() < 0.8 else rng.choice(defaults)
        )
        copy_id = rng.id_from(range(1, rng.choice([4, 60])), nulls=0.05)
        day = rng.choice(
            [datetime(2020, 3, 6), *(datetime(2021, 2, day) for day in (15, 22, 23))]
        )
        ts = day + timedelta(
            minutes=15 * rng.randrange(12), seconds=rng.choice([0, 0, 0.5])
        )
        rows.append(
            (i * 10**9, statement_id, op, copy_id, rng.id_from(TITLES[:5]), member, ts)
        )
    return rows


def _generate_catalog_requests(rng: RandomDataGenerator) -> list[dict]:
    parents = {
        "categories": CATEGORIES,
        "languages": LANGUAGES,
        "publishers": PUBLISHERS,
    }
    parents["authors"] = AUTHORS
    requests = [
        {
            "op": "add_book",
            "name_book": rng.one_of(NAMES),
            "isbn": rng.one_of(ISBNS),
            "publish_year": rng.one_of([0, 1901, 2020, 2020, 1900]),
            **{f"id_{parent}": rng.id_from(ids) for parent, ids in parents.items()},
        }
        for _ in range(50)
    ]
    for parent, ids in {**parents, "users": MEMBERS, "books": TITLES[:6]}.items():
        ids_to_delete = (rng.choice(ids), 5, UNKNOWN_ID)
        requests += [
            {"op": "delete", f"id_{parent}": parent_id} for parent_id in ids_to_delete
        ]
    for parent, ids in {"users": MEMBERS, "books": TITLES}.items():
        requests += [
            {
                "op": "rekey",
                f"id_{parent}": rng.id_from(ids),
                f"new_id_{parent}": rng.one_of([-1, 2, *range(100, 115)]),
            }
            for _ in range(9)
        ]
    rng.shuffle(requests)
    return [{"request_id": 2 * i, **request} for i, request in enumerate(requests)]


def _generate_load_row(rng: RandomDataGenerator, row_no: int) -> tuple:
    table = rng.choice(list(COLUMN_VALUES))
    columns = [name for name in COLUMN_VALUES[table] if rng.random() < 0.9]
    values = [
        rng.maybe(
            (
                "DEFAULT"
                if rng.random() < 0.08
                else rng.choice(COLUMN_VALUES[table][name])
            ),
            0.05,
        )
        for name in columns
    ]
    if rng.random() < 0.08:
        columns, values = [*columns, rng.choice(["id", None, "shelf", *columns])], [
            *values,
            "1",
        ]
    return (
        row_no,
        table,
        rng.maybe(columns),
        values if rng.random() < 0.97 else values[1:],
    )
