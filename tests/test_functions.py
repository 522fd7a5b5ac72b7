"""Test shared column expressions on edge cases where implementations tend to differ."""

import unicodedata
from datetime import date, datetime

from pyspark.sql.functions import concat, expr, lit, when

from swapshelf import schema
from swapshelf.catalog.ratings import title_ratings
from swapshelf.functions.dates import age_in_years, truncate_to_hour, seconds_between
from swapshelf.functions.isbn import to_isbn13, normalize_isbn, isbn_status
from swapshelf.functions.rules import is_json, quoted
from swapshelf.functions.text import collation_key, concat_sorted_distinct
from tests.support import create_dataframe, collect_sorted_rows


def evaluate(spark, sql_type: str, values, expression) -> dict:
    df = create_dataframe(spark, f"value {sql_type}", [(value,) for value in values])
    return dict(df.select("value", expression).collect())


def test_age_counts_completed_years(spark):
    expected = {
        date(1981, 2, 28): 40,
        date(1981, 3, 1): 39,
        date(2000, 2, 29): 20,
        date(2022, 2, 27): 0,
        date(2022, 2, 28): -1,
        None: None,
    }
    assert (
        evaluate(spark, "date", expected, age_in_years("value", date(2021, 2, 28)))
        == expected
    )


def test_time_arithmetic_ignores_daylight_saving_time(spark):
    in_dst_gap = datetime(2018, 11, 4, 0, 30, 0, 900_000)
    before_dst = datetime(2018, 11, 3, 23)
    df = create_dataframe(
        spark, "a timestamp_ntz, b timestamp_ntz", [(before_dst, in_dst_gap)]
    )
    assert collect_sorted_rows(
        df.select(truncate_to_hour("b"), seconds_between("a", "b"))
    ) == [(datetime(2018, 11, 4), 5_400)]


def test_collation_key_ignores_only_case_and_accents(spark):
    expected = {
        "ЕЛКА МАЙ CAFE": True,
        "ёлка маи café": False,
        "ёлка май café ": False,
        None: None,
    }
    expected[unicodedata.normalize("NFD", "Ёлка маЙ café")] = True
    matches = collation_key("value") == collation_key(lit("ёлка май café"))
    assert evaluate(spark, "string", expected, matches) == expected


def test_collation_key_normalizes_letters_beyond_lowercasing(spark):
    expected = {
        "Λόγος": "λογοσ",
        "ΛΌΓΟΣ": "λογοσ",
        "Straße": "strasse",
        "STRAẞE": "strasse",
    }
    expected |= {
        "Łódź": "lodz",
        "SØREN": "soren",
        "Œuvre ﬁne": "oeuvre fine",
        "İ 한글": "i 한글",
    }
    assert evaluate(spark, "string", expected, collation_key("value")) == expected


def test_collation_key_is_consistent_for_plain_and_accented_text(spark):
    chars = [chr(code_point) for code_point in range(0x500)]
    expected = evaluate(
        spark, "string", chars, concat(collation_key("value"), lit("e"))
    )
    assert (
        evaluate(spark, "string", chars, collation_key(concat("value", lit("é"))))
        == expected
    )


def test_concat_deduplicates_per_id_and_distinguishes_empty_from_null(spark):
    rows = [
        (1, 1, "б"),
        (1, 1, "б"),
        (1, 2, "б"),
        (1, 3, "Я"),
        (2, 1, None),
        (3, 1, ""),
    ]
    df = create_dataframe(spark, "list int, id int, name string", rows)
    assert collect_sorted_rows(
        df.groupBy("list").agg(concat_sorted_distinct("name", per="id"))
    ) == [
        (1, "Я, б, б"),
        (2, None),
        (3, ""),
    ]


def test_ratings_score_worst_label_highest_unless_corrected_and_round_half_even(spark):
    labels_by_book = {1: ["Awfull"], 2: [None]}
    labels_by_book |= {3: ["Normal"] * 7 + ["Good"], 4: ["Normal"] * 5 + ["Good"] * 3}
    ratings = [
        (book_id, label)
        for book_id, labels in labels_by_book.items()
        for label in labels
    ]
    assert collect_sorted_rows(
        title_ratings(
            create_dataframe(spark, "id_books bigint, rating string", ratings)
        )
    ) == [
        (1, 1, 400, 0),
        (2, 1, 400, None),
        (3, 8, 212, 212),
        (4, 8, 238, 238),
    ]


def test_json_validation_is_strict(spark):
    valid = ["null", " 1.5e-3\n", '"\\u00e9 \\" ё"', '{"a": 1, "a": [{}]}', "[]", "-0"]
    valid += ["[" + '"x",' * 50_000 + "1]", '"' + "я" * 200_000 + '"', "1" * 60]
    # Intentionally malformed JSON.
    malformed = ["", " ", "{} x", "1 2", "1,2", "1] [2", "1]", "[1,]"]
    malformed += ["01", "1.", "NaN", "nullnull"]
    malformed += [
        "'a'",
        '"\t"',
        '"\\x"',
        '{"a"}',
        "{1: 2}",
        "[1}",
        "\u00a01",
        '{"a": 1',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    assert evaluate(spark, "string", expected, expr(is_json("value"))) == expected


def test_isbns_are_classified_and_converted(spark):
    expected = {
        "978-0-306-40615-7": ("valid", "9780306406157"),
        "0 306 40615 2": ("valid", "9780306406157"),
        "080442957x": ("valid", "9780804429573"),
        "9780306406158": ("bad_check", None),
        "9780306406157\n": ("malformed", None),
        "08044X9572": ("malformed", None),
        " - ": ("missing", None),
        None: ("missing", None),
    }
    df = create_dataframe(spark, "isbn string", [(isbn,) for isbn in expected])
    validated_df = df.withColumn("bare", normalize_isbn("isbn")).select(
        "isbn",
        isbn_status("bare"),
        when(isbn_status("bare") == "valid", to_isbn13("bare")),
    )
    assert {isbn: tuple(result) for isbn, *result in validated_df.collect()} == expected


def test_quoted_sql_literal_round_trips(spark):
    text = 'it\'s a \\ "test"'
    assert spark.sql(f"SELECT {quoted(text)}").first()[0] == text


def test_schema_declares_fourteen_tables_with_eighteen_foreign_keys():
    foreign_keys = [
        field for table in schema.DECLARED.values() for field in table.foreign_keys
    ]
    assert (len(schema.DECLARED), len(foreign_keys)) == (14, 18)
    assert (
        sum(field.on_delete is schema.OnDelete.SET_NULL for field in foreign_keys) == 5
    )


def test_same_named_columns_have_consistent_definitions():
    fields = [field for table in schema.DECLARED.values() for field in table.fields]
    definitions = {
        (field.name, field.kind, field.length, field.parent) for field in fields
    }
    assert len(definitions) == len({field.name for field in fields})
