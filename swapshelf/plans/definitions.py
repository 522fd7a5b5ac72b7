"""Spark SQL definitions for an installed database: tables, column defaults, views and functions.

The views and functions return the same results as `catalog.views` and `ledger.sql_api`. `{db}` is a
placeholder for the database name.
"""

from collections.abc import Iterator, Mapping
from datetime import datetime

from swapshelf import schema
from swapshelf.catalog.views import (
    FEMALE,
    ID_CAPTION,
    MALE,
    MEMBER_CAPTION,
    MEMBERS_VIEW,
    TITLES_VIEW,
    WISHLISTS_VIEW,
)
from swapshelf.functions.ratings import LEGACY_FALLBACK, LEGACY_SCORES, score_sql
from swapshelf.functions.rules import quoted, quoted_list
from swapshelf.functions.text import MALE_CODES
from swapshelf.schema import Field, FieldKind, Table

CLOCK_FUNCTION = "f_clock"
LAST_ID_FUNCTION = "f_last_id"
SHEET_FUNCTION = "sp_user_comments"

# Bucketing column for each table. One task reads a whole bucket, so avoid skewed columns in which a
# single member or title can account for a large share of the rows.
BUCKETED_BY = {
    **{
        table.name: "id"
        for table in (schema.AUTHORS, schema.USERS, schema.BOOKS, schema.LEDGER)
    },
    **{table.name: "id_books" for table in schema.LINK_TABLES},
}

_FULL_NAME_SQL = "concat(last_name, ' ', first_name)"


def _names_per_title_sql(dimension: str, name_sql: str) -> str:
    return f"""(
        SELECT id_books AS id, listagg({name_sql}, ', ') WITHIN GROUP (ORDER BY {name_sql}) AS names
        FROM {{db}}.books_{dimension} JOIN {{db}}.{dimension} ON id = id_{dimension}
        GROUP BY id_books) AS {dimension}"""


def _date_as_int_sql(date_sql: str) -> str:
    return f"(year({date_sql}) * 10000 + month({date_sql}) * 100 + day({date_sql}))"


VIEWS = {
    MEMBERS_VIEW: f"""
        SELECT id AS user_id, {_FULL_NAME_SQL} AS user_name,
               IF(male IN ({quoted_list(MALE_CODES)}), '{MALE}', '{FEMALE}') AS gender,
               date_of_birth,
               int(({_date_as_int_sql("today")} - {_date_as_int_sql("date_of_birth")}) DIV 10000) AS age,
               e_mail, books_count
        FROM (SELECT *, CAST({{db}}.{CLOCK_FUNCTION}() AS date) AS today FROM {{db}}.users)
        ORDER BY user_id""",
    TITLES_VIEW: f"""
        SELECT id, name_book, isbn, anotation, publish_year, name_publisher,
               categories.names AS category, authors.names AS author, languages.names AS language,
               book_count
        FROM {{db}}.books
        LEFT JOIN (SELECT id AS id_publishers, name_publisher FROM {{db}}.publishers)
            USING (id_publishers)
        LEFT JOIN {_names_per_title_sql("categories", "name_category")} USING (id)
        LEFT JOIN {_names_per_title_sql("authors", _FULL_NAME_SQL)} USING (id)
        LEFT JOIN {_names_per_title_sql("languages", "name_language")} USING (id)
        ORDER BY id""",
    WISHLISTS_VIEW: f"""
        WITH items AS (
            SELECT id_users, wish_count, concat(name_book, ' (', names, '): ', wish_count) AS item
            FROM {{db}}.books
            JOIN {_names_per_title_sql("authors", _FULL_NAME_SQL)} USING (id)
            JOIN {{db}}.users_wishlists ON id_books = id),
        lists AS (
            SELECT id_users AS id,
                   listagg(item, ',\\n') WITHIN GROUP (ORDER BY item) AS books_information,
                   sum(wish_count) AS total_books
            FROM items
            GROUP BY id_users)
        SELECT {_FULL_NAME_SQL} AS user_name, id AS user_id, books_information, total_books
        FROM {{db}}.users LEFT JOIN lists USING (id)
        ORDER BY last_name COLLATE UNICODE_CI_AI, id""",
}

# Function name -> (return type, body). Each function takes a single id parameter, `wanted`.
FUNCTIONS = {
    "f_book_rating": (
        "double",
        f"""SELECT rint(avg(100 * {score_sql(LEGACY_SCORES, LEGACY_FALLBACK)})) / 100
            FROM {{db}}.books_rating WHERE id_books = wanted""",
    ),
    "f_user_points_calculate": (
        "bigint",
        """SELECT greatest(sum(points), 0L)
           FROM (SELECT stack(2, received_from, 1, received_by, -1) AS (member, points)
                 FROM {db}.books_on_stock)
           WHERE member = wanted""",
    ),
    "f_book_count_calculate": (
        "bigint",
        """SELECT count(*) FROM {db}.books_on_stock
           WHERE id_books = wanted AND received_by IS NULL""",
    ),
    "f_user_reserved_count": (
        "bigint",
        """SELECT count(*) FROM {db}.books_on_stock
           WHERE reserved_by = wanted AND NOT received_by <=> reserved_by""",
    ),
}

# Filter by member last, so that a lateral call over many members is planned as a single equi-join.
_COMMENT_SHEET_SQL = f"""
    SELECT comments, book, book_author
    FROM (
        SELECT member, comments, book, book_author, min(section) AS section
        FROM (
            SELECT id AS member, concat('{MEMBER_CAPTION}', {_FULL_NAME_SQL}) AS comments,
                   concat('{ID_CAPTION}', id) AS book, string(NULL) AS book_author, 0 AS section
            FROM {{db}}.users
            UNION ALL
            SELECT id_users, user_comment, name_book, names, 1
            FROM (SELECT id_users, id_books AS id, user_comment FROM {{db}}.users_comments)
            JOIN {{db}}.books USING (id)
            LEFT JOIN {_names_per_title_sql("authors", _FULL_NAME_SQL)} USING (id)
            SEMI JOIN (SELECT id AS id_users FROM {{db}}.users) USING (id_users))
        GROUP BY member, comments, book, book_author)
    WHERE member = wanted
    ORDER BY section, book, comments"""


def column_default_sql(field: Field, clock: datetime | None) -> str | None:
    """Return the SQL expression for a column's default, or None if the default is null."""
    if field.kind is FieldKind.STAMP:
        return _clock_sql(clock)
    if field.default is None:
        return None
    return quoted(field.default) if field.sql_type == "string" else field.default


def create_table_statement(
    name: str,
    table: Table,
    column_types: Mapping[str, str],
    buckets: int,
    clock: datetime | None,
) -> str:
    """Build the CREATE TABLE statement for a declared table under `name`, without LOCATION."""
    columns = ", ".join(
        f"{field.name} {column_types[field.name]} COMMENT {quoted(field.comment)}"
        + (
            f" DEFAULT {default}"
            if (default := column_default_sql(field, clock))
            else ""
        )
        for field in table.fields
    )
    key = BUCKETED_BY.get(table.name)
    layout = (
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS" if key else ""
    )
    return f"CREATE TABLE {name} ({columns}) USING parquet {layout} COMMENT {quoted(table.comment)}"


def routine_statements(
    db: str, clock: datetime | None, last_ids: Mapping[str, int]
) -> Iterator[str]:
    """Yield DDL for all views and functions. `last_ids` stay allocated even if no row has them."""
    yield _clock_statement(db, clock)
    for name, query in VIEWS.items():
        yield f"CREATE VIEW {db}.{name} AS {query.format(db=db)}"
    for name, (return_type, body) in FUNCTIONS.items():
        signature = f"{db}.{name}(wanted bigint) RETURNS {return_type}"
        yield f"CREATE FUNCTION {signature} RETURN ({body.format(db=db)})"
    yield (
        f"CREATE FUNCTION {db}.{SHEET_FUNCTION}(wanted bigint)"
        f" RETURNS TABLE (comments string, book string, book_author string)"
        f" RETURN {_COMMENT_SHEET_SQL.format(db=db)}"
    )
    max_ids_sql = " UNION ALL ".join(
        f"SELECT '{name}' AS name, greatest(max(id), {last_ids.get(name, 0)}) AS id"
        f" FROM {db}.{name}"
        for name, table in schema.DECLARED.items()
        if table.has_id
    )
    yield (
        f"CREATE FUNCTION {db}.{LAST_ID_FUNCTION}(table_name string) RETURNS bigint"
        f" RETURN (SELECT max(id) FROM ({max_ids_sql}) WHERE name = table_name)"
    )


def clock_statements(db: str, clock: datetime | None) -> Iterator[str]:
    """Yield DDL to set the clock. Defaults cannot call stored functions, so each is altered too."""
    yield _clock_statement(db, clock)
    for name, table in schema.DECLARED.items():
        for field in table.fields:
            if field.kind is FieldKind.STAMP:
                yield f"ALTER TABLE {db}.{name} ALTER {field.name} SET DEFAULT {_clock_sql(clock)}"


def _clock_statement(db: str, clock: datetime | None) -> str:
    signature = f"{db}.{CLOCK_FUNCTION}() RETURNS timestamp_ntz"
    return f"CREATE OR REPLACE FUNCTION {signature} RETURN {_clock_sql(clock)}"


def _clock_sql(clock: datetime | None) -> str:
    return f"TIMESTAMP_NTZ '{clock:%Y-%m-%d %H:%M:%S}'" if clock else "localtimestamp()"
