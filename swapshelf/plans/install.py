"""Install the exchange as a SQL database containing the fourteen declared tables."""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swapshelf import schema
from swapshelf.functions.rules import quoted
from swapshelf.operators.frames import get_shuffle_partitions, table_sizes, union_all
from swapshelf.plans.definitions import (
    FUNCTIONS,
    VIEWS,
    clock_statements,
    routine_statements,
    create_table_statement,
)
from swapshelf.schema import DEFAULT_CLOCK
from swapshelf.sources.dataset import open_exchange, run_concurrently
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.files import Folder
from swapshelf.sources.scratch import unique_path, materialize

DEFAULT_DATABASE = "book_exchange"

# The database property that marks an installation.
_INSTALLED_PROPERTY = "swapshelf.installed"


def install(
    db: Exchange,
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
    clock: datetime | None = None,
    buckets: int | None = None,
) -> None:
    """Create or replace `database` with the declared tables of `db`, plus views and functions.

    Declared column defaults apply to every insert. Default timestamps and ages use the current time
    unless `clock` is set. Members, authors, titles, links and copies are bucketed, and `buckets`
    defaults to the number of shuffle partitions. An id lookup therefore reads a single bucket, and
    titles join to their link tables without a shuffle.

    All files are staged in a new directory under `location` (the warehouse by default) before the
    catalog entries are swapped. A previous installation's tables, views and functions are then
    dropped, but its files are kept. A database used for anything else raises ValueError. An
    interrupted run is safe to retry.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"not a plain database name: {database!r}")
    spark = db.spark
    parent = Folder(spark, location or spark.conf.get("spark.sql.warehouse.dir")).uri
    db_path = unique_path(parent, database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quoted(db_path)}")
    drops = _drop_statements(spark, database, db_path)
    spark.sql(
        f"ALTER DATABASE {database} SET DBPROPERTIES ('{_INSTALLED_PROPERTY}' = 'true')"
    )

    tables = db.declared_tables()
    staging_prefix = f"{database}.staged_{uuid.uuid4().hex}_"
    writes = []
    for name, df in tables.items():
        table = schema.DECLARED[name]
        column_types = dict(df.dtypes)
        ddl = create_table_statement(
            staging_prefix + name,
            table,
            column_types,
            buckets or get_shuffle_partitions(df),
            clock,
        )
        spark.sql(f"{ddl} LOCATION {quoted(f'{db_path}/{name}')}")
        # Sort files by key so that lookups can skip Parquet pages outside their key range.
        writes.append(
            partial(
                insert_into, staging_prefix + name, df.sortWithinPartitions(*table.key)
            )
        )
    run_concurrently(spark, writes)

    renames = (
        f"ALTER TABLE {staging_prefix}{name} RENAME TO {database}.{name}"
        for name in tables
    )
    for statement in (
        *drops,
        *renames,
        *routine_statements(database, clock, db.last_ids),
    ):
        spark.sql(statement)


def insert_into(table: str, rows: DataFrame) -> None:
    """Insert `rows` with an explicit column list, adding at most one file per bucket."""
    spark = rows.sparkSession
    metadata = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
    }
    if (bucket_col := metadata.get("Bucket Columns", "").strip("[`]")) in rows.columns:
        rows = rows.repartition(int(metadata["Num Buckets"]), bucket_col)
    spark.sql(
        f"INSERT INTO {table} ({', '.join(rows.columns)}) SELECT * FROM {{rows}}",
        rows=rows,
    )


def set_clock(spark: SparkSession, database: str, clock: datetime | None) -> None:
    """Freeze the database clock at a timestamp, or pass None to use the current time again.

    Views and rows are not modified. Spark caches definitions, so the change is visible only to the
    given session and to sessions that have not used the database yet.
    """
    for statement in clock_statements(database, clock):
        spark.sql(statement)


def reset(
    spark: SparkSession,
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
    clock: datetime | None = None,
) -> None:
    """Recreate `database` with empty declared tables, plus the views and functions."""
    install(Exchange.of(spark), database, location, clock)


def _drop_statements(spark: SparkSession, database: str, db_path: str) -> list[str]:
    """Build the statements that drop every object in a database without deleting any files."""
    tables = [
        table for table in spark.catalog.listTables(database) if not table.isTemporary
    ]
    function_rows = spark.sql(f"SHOW USER FUNCTIONS IN {database}").collect()
    functions = [
        name for (name,) in function_rows if f".{database.lower()}." in name.lower()
    ]
    metadata = spark.sql(f"DESCRIBE DATABASE EXTENDED {database}").collect()
    if (tables or functions) and f"({_INSTALLED_PROPERTY},true)" not in dict(metadata)[
        "Properties"
    ]:
        names = [*(table.name for table in tables), *functions]
        raise ValueError(
            f"{database} is not an installation of the exchange, and holds {names}"
        )

    statements = [f"DROP FUNCTION {name}" for name in functions]
    for table in tables:
        name = f"{database}.`{table.name}`"
        if table.tableType == "MANAGED":
            if any(column.isPartition for column in spark.catalog.listColumns(name)):
                raise ValueError(
                    f"drop {name} first, since that deletes its partitions' files"
                )
            # Dropping a managed table deletes its directory, so point it at an unused path first.
            unused_path = unique_path(db_path, "dropped")
            statements.append(f"ALTER TABLE {name} SET LOCATION {quoted(unused_path)}")
        statements.append(
            f"DROP {'VIEW' if table.tableType == 'VIEW' else 'TABLE'} {name}"
        )
    return statements


def dataset_install(
    spark: SparkSession,
    source: str,
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
    clock: datetime | None = DEFAULT_CLOCK,
    buckets: int | None = None,
) -> DataFrame:
    """Replace `database` with the tables of `source`, and return the installed row counts."""
    install(open_exchange(spark, source), database, location, clock, buckets)
    tables = {name: spark.table(f"{database}.{name}") for name in schema.DECLARED}
    return table_sizes(tables, "table_name")


def dataset_provision(
    spark: SparkSession,
    source: str,
    live: str = "exchange_live",
    blank: str = "exchange_blank",
    location: str | None = None,
    clock: datetime | None = DEFAULT_CLOCK,
) -> DataFrame:
    """Provision a populated and an empty database, and smoke-test both in a new session.

    Returns one row per table, view and function in each database. For tables and views, `amount` is
    the row count. For functions, it is the sum of the results over all members or titles in `live`,
    with ratings in hundredths.
    """
    if live.lower() == blank.lower():
        raise ValueError("the filled and the empty database need different names")
    install(open_exchange(spark, source), live, location, clock)
    reset(spark, blank, location, clock)
    smoke_test_sql = " UNION ALL ".join(
        f"SELECT '{role}' AS dataset, '{name}' AS object_name, '{kind}' AS kind, * FROM ({query})"
        for role, database in (("live", live), ("blank", blank))
        for name, kind, query in _smoke_test_queries(database, ids_from=live)
    )
    return materialize(spark.newSession().sql(smoke_test_sql), reader=spark)


def _smoke_test_queries(database: str, ids_from: str) -> Iterator[tuple[str, str, str]]:
    """Yield each database object's name and kind, and a query that aggregates it as `amount`."""
    for kind, names in (("table", schema.DECLARED), ("view", VIEWS)):
        for name in names:
            yield name, kind, f"SELECT count(*) AS amount FROM {database}.{name}"
    for name, (return_type, _) in FUNCTIONS.items():
        call = f"{database}.{name}(id)"
        table = "users" if name.startswith("f_user_") else "books"
        integer_sql = f"bigint(rint(100 * {call}))" if return_type == "double" else call
        results_sql = f"SELECT {integer_sql} AS result FROM {ids_from}.{table}"
        yield name, "function", f"SELECT coalesce(sum(result), 0) AS amount FROM ({results_sql})"


def dataset_reset(
    spark: SparkSession,
    source: str,
    database: str = DEFAULT_DATABASE,
    location: str | None = None,
    clock: datetime | None = DEFAULT_CLOCK,
) -> DataFrame:
    """Reset `database`, and return its column metadata with counts of the values in `source`.

    Each row has a column's type and comment from the catalog, its table's current row count, and
    the number of non-null values that loading `source` would add to it.
    """
    db = open_exchange(spark, source)
    reset(spark, database, location, clock)
    profiles = []
    for name in schema.DECLARED:
        empty_df = spark.table(f"{database}.{name}")
        stack_args = ", ".join(
            f"'{column.name}', '{column.dataType.simpleString()}',"
            f" {quoted(column.metadata['comment'])}, count({column.name})"
            for column in empty_df.schema
        )
        aliases = "column_name, data_type, comment, to_load"
        stack_sql = f"stack({len(empty_df.columns)}, {stack_args}) AS ({aliases})"
        row_count = empty_df.selectExpr("count(*)").scalar()
        profile = db.declared(name).selectExpr(f"'{name}' AS table_name", stack_sql)
        profiles.append(profile.withColumn("row_count", row_count))
    return union_all(profiles)
