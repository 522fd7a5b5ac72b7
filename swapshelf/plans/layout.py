"""Partition a dataset so that small batches of desk requests stay cheap at any table size."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swapshelf import schema
from swapshelf.ledger.totals import TOTALS, open_totals
from swapshelf.operators.frames import union_all
from swapshelf.sources.dataset import Dataset, run_concurrently
from swapshelf.sources.manifest import REQUEST_ID_COLUMNS

# Tables used for request lookups. Their ids are unique, so the buckets are not skewed.
PARTITIONED_TABLES = [
    table.name for table in (schema.AUTHORS, schema.USERS, schema.BOOKS, schema.LEDGER)
]


def dataset_partition(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Partition authors, members, titles, copies and totals by id, and return their row counts.

    Donations, reservations, issues and desk log replays then avoid full table scans: they read and
    rewrite only the partitions for the ids they reference. Every job preserves the layout. A rerun
    rewrites nothing unless `spark.swapshelf.buckets` specifies a different partition count.
    """
    dataset = Dataset(spark, source, target)
    with dataset.transaction():
        tasks = [
            partial(open_totals, dataset),
            *(partial(dataset.bucket, name, "id") for name in PARTITIONED_TABLES),
            *(partial(dataset.last_id, name) for name in PARTITIONED_TABLES),
            *(partial(dataset.bucket_applied, feed) for feed in REQUEST_ID_COLUMNS),
        ]
        run_concurrently(spark, tasks)
    db = dataset.tables
    tables = {name: db[name] for name in PARTITIONED_TABLES} | {
        TOTALS: db[TOTALS].where("total <> 0")
    }
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count", "max(id) AS highest_id"
        )
        for name, df in tables.items()
    )
