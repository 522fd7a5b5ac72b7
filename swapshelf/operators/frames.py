"""Common DataFrame helpers for joins, unions and windows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, struct


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def aggregate(
    rows: DataFrame, keys: Sequence[Column | str], **measures: str
) -> DataFrame:
    """Group by `keys` and compute named SQL aggregates."""
    return rows.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def look_up(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `rows` with `table`, tolerating skewed join keys in `rows`.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and no later step relies on the join's partitioning. That fails whenever `table`
    is aggregated by the join key. Wrapping the key in a no-op expression hides its partitioning
    from the planner, which costs one more shuffle of `table` but keeps the split possible. A small
    `table` is broadcast as usual.
    """
    keys = [on] if isinstance(on, str) else list(on)
    opaque_key = {keys[0]: expr(f"greatest({keys[0]}, {keys[0]})")}
    return rows.join(table.withColumns(opaque_key), keys, how).withColumns(opaque_key)


def mark_matches(rows: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean `flag_column` marking the rows that match `keys`, which must be distinct."""
    joined = look_up(
        rows, keys.selectExpr("*", f"true AS {flag_column}"), keys.columns, "left"
    )
    return joined.withColumn(flag_column, isnotnull(flag_column))


def only_for(totals: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter an aggregate to the rows whose key is in `ids`.

    If `ids` is small enough to broadcast, Spark pushes the semi join below the aggregation, which
    avoids shuffling the whole table for a few ids.
    """
    return totals.join(ids.distinct(), ids.columns, "semi")


def upsert_rows(rows: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `updates` into `rows`, replacing existing rows with the same `key`."""
    unchanged = rows.join(updates.select(*key), list(key), "anti")
    return unchanged.unionByName(updates).select(rows.columns)


def update_columns(
    rows: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Overwrite columns of `rows` with `updates` where `key` matches, including null values."""
    update_names = [name for name in updates.columns if name not in key]
    new_values = updates.select(*key, struct(*update_names).alias("_new"))
    assignments = {
        name: expr(f"IF(_new IS NULL, {name}, _new.{name})") for name in update_names
    }
    return (
        rows.join(new_values, list(key), "left")
        .withColumns(assignments)
        .select(rows.columns)
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number as `place`.

    Spark applies the limit in every task before the shuffle, so large groups are not shuffled in
    full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(f"place <= {limit}")


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between two DataFrames."""
    combined = left.selectExpr("*", "1 AS _side").unionByName(
        right.selectExpr("*", "-1 AS _side")
    )
    count_diffs = aggregate(combined, left.columns, _surplus="sum(_side)")
    return count_diffs.where("_surplus <> 0").drop("_surplus")


def table_sizes(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return one row per table with its name in `name_column`, `column_count` and `row_count`."""
    return union_all(
        rows.selectExpr(
            f"'{name}' AS {name_column}",
            f"{len(rows.columns)} AS column_count",
            "count(*) AS row_count",
        )
        for name, rows in tables.items()
    )


def max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group when grouping by `keys`."""
    return rows.groupBy(*keys).count().selectExpr("coalesce(max(count), 0)").first()[0]
