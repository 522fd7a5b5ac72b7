"""Test helpers for building small exports and comparing results."""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from swapshelf import schema

EXPORT_TABLES = [*(table.name for table in schema.EXPORTED), *schema.FEEDS]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_DUCKDB_TYPES = {"int": "integer", "string": "varchar", "timestamp_ntz": "timestamp"}


def create_arrow_table(ddl: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from full-row tuples or dicts, where missing keys become null."""
    columns = dict(column.split() for column in ddl.split(", "))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() <= columns.keys() for record in records)
    fields = [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_dataframe(spark, ddl: str, rows: Iterable[dict | tuple]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(ddl, rows), ddl)


def append_export_file(
    folder: Path | str, table: str, rows: Iterable[dict | tuple]
) -> None:
    """Append rows to an export table as a new Parquet part file."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Spark skips hidden files, so a running stream never reads a partially written file.
    pq.write_table(
        create_arrow_table(schema.SCHEMAS[table], rows), table_dir / ".arriving"
    )
    (table_dir / ".arriving").rename(table_dir / f"part-{part_number:03d}.parquet")


def write_export(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write an export and return its path. Omitted tables are written empty."""
    assert tables.keys() <= set(EXPORT_TABLES)
    for name in EXPORT_TABLES:
        append_export_file(folder, name, tables.get(name, []))
    return str(folder)


def read_export(folder: Path | str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in EXPORT_TABLES
    }


def connect(folder: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each export table."""
    connection = duckdb.connect()
    for name in EXPORT_TABLES:
        path = Path(folder) / f"{name}.parquet"
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return connection


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sort_rows(collect_rows(df))


def get_query_plan(df: DataFrame) -> str:
    """Return the output of `explain("formatted")` as a string."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def rows_moved(spark) -> Iterator[Counter]:
    """Collect I/O and shuffle metrics for the Spark jobs run inside the `with` block.

    On exit, the counter holds the `read`, `written` and `shuffled` row counts and `shuffled_bytes`.
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    totals = Counter()
    sc.addJobTag(tag)
    try:
        yield totals
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    store, completed_stages = jvm_sc.statusStore(), {}
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(tag):
        stage_ids = set(sc.statusTracker().getJobInfo(job_id).stageIds)
        for stage_id in stage_ids:
            # In long sessions the status store evicts skipped stages first; they processed no rows.
            with suppress(Py4JJavaError):
                if (
                    metrics := store.lastStageAttempt(stage_id)
                ).status().name() == "COMPLETE":
                    completed_stages[stage_id] = metrics
        assert (
            len(stage_ids & completed_stages.keys())
            >= store.job(job_id).numCompletedStages()
        )
    for metrics in completed_stages.values():
        totals.update(read=metrics.inputRecords(), written=metrics.outputRecords())
        totals["shuffled"] += metrics.shuffleWriteRecords()
        totals["shuffled_bytes"] += metrics.shuffleWriteBytes()


def assert_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in order, comparing floats with a relative tolerance."""
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(x, rel=1e-9) if isinstance(x, float) else x
                for x in expected_row
            ]
            assert list(actual_row) == approx_row, f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: Path | str, query: str) -> int:
    """Assert that the schema and rows match the DuckDB query result, and return the row count.

    Row order is checked only if the query ends with an ORDER BY clause.
    """
    with connect(folder) as connection:
        cursor = connection.execute(query)
        expected_schema = [
            (name, str(sql_type).lower()) for name, sql_type, *_ in cursor.description
        ]
        expected = cursor.fetchall()
    actual_schema = [
        (name, _DUCKDB_TYPES.get(sql_type, sql_type)) for name, sql_type in df.dtypes
    ]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    if any(line.startswith("ORDER BY") for line in query.splitlines()[-2:]):
        assert_rows(collect_rows(df), expected)
    else:
        assert_rows(collect_sorted_rows(df), sort_rows(expected))
    return len(expected)
