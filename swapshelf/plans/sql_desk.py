"""Run desk operations against an installed database through SQL."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from swapshelf import schema
from swapshelf.loading.cells import DEFAULT, TUPLE_COLUMNS, match_cells, parse_tuples
from swapshelf.loading.jobs import for_targets
from swapshelf.loading.validation import vet_tuples
from swapshelf.operators.running import with_new_ids
from swapshelf.plans.definitions import LAST_ID_FUNCTION, column_default_sql
from swapshelf.plans.install import insert_into, install, set_clock
from swapshelf.schema import DEFAULT_CLOCK, Table
from swapshelf.sources.dataset import open_exchange, run_concurrently
from swapshelf.sources.scratch import materialize

DESK_TABLES = (schema.LEDGER, schema.WISHES, schema.COMMENTS)

_MEMBER_SUMMARIES_SQL = """
    SELECT user_id, age, f_user_points_calculate(user_id) AS points, total_books, sheet_rows,
           last_given
    FROM vw_users_information
    JOIN vw_wishlists_information USING (user_id)
    JOIN (SELECT id AS user_id, count(*) AS sheet_rows
          FROM users, LATERAL sp_user_comments(id)
          GROUP BY id) USING (user_id)
    LEFT JOIN (SELECT received_from AS user_id, max(registred_at) AS last_given
               FROM books_on_stock
               GROUP BY received_from) USING (user_id)
"""


def sql_desk_session(
    spark: SparkSession,
    source: str,
    database: str = "exchange_desk",
    location: str | None = None,
    clock: datetime | None = DEFAULT_CLOCK,
    later: datetime | None = datetime(2022, 3, 1),
) -> DataFrame:
    """Install a database, insert incoming copies, wishes and comments, and summarize each member.

    The work runs through SQL in a new session with nothing registered. The session inserts the
    valid tuples at `clock`, sets the clock to `later`, and queries each member's age, points,
    wishlist total, comment sheet row count and latest donation.
    """
    db = open_exchange(spark, source)
    install(db, database, location, clock)
    session = spark.newSession()
    session.catalog.setCurrentDatabase(database)

    tuples = for_targets(db["load_rows"], DESK_TABLES).distinct()
    parsed = materialize(parse_tuples(tuples, DESK_TABLES, clock or DEFAULT_CLOCK))
    validated = vet_tuples(db, parsed, DESK_TABLES)
    valid = materialize(validated.where("outcome = 'loaded'"), reader=session)
    run_concurrently(
        session,
        [partial(_insert_tuples, database, table, valid) for table in DESK_TABLES],
    )

    set_clock(session, database, later)
    return materialize(session.sql(_MEMBER_SUMMARIES_SQL), reader=spark)


def insert_rows(database: str, name: str, df: DataFrame) -> DataFrame:
    """Insert rows into an installed table, using the table's defaults for missing columns.

    Parquet tables cannot generate ids, so rows without an `id` are assigned sequential ids after
    the last one used, and are returned with them. Concurrent writes to a table are not supported.
    No constraints are validated.
    """
    if schema.DECLARED[name].has_id and "id" not in df.columns:
        (last_id,) = df.sparkSession.sql(
            f"SELECT {database}.{LAST_ID_FUNCTION}('{name}')"
        ).first()
        indexed = materialize(df.withColumn("_place", monotonically_increasing_id()))
        df = with_new_ids(indexed, "_place", lit(last_id)).drop("_place")
    insert_into(f"{database}.{name}", df)
    return df


def _insert_tuples(database: str, table: Table, valid: DataFrame) -> None:
    """Run one INSERT per set of defaulted columns, omitting them from the column list."""
    tuples = for_targets(valid, [table])
    omitted_exprs = (
        f"IF({field.name} = '{DEFAULT}', '{field.name}', NULL)"
        for field in table.fields
        if column_default_sql(field, clock=None)
    )
    omitted_by_row = match_cells(tuples.select(*TUPLE_COLUMNS), [table]).selectExpr(
        "row_no", f"concat_ws(' ', {', '.join(omitted_exprs)}) AS omitted"
    )
    df = materialize(
        tuples.join(omitted_by_row, "row_no").select(*table.columns, "omitted")
    )
    for (omitted,) in df.select("omitted").distinct().collect():
        batch = df.where(df["omitted"] == omitted)
        insert_rows(database, table.name, batch.drop("omitted", *omitted.split()))
