"""Change data capture (CDC): row-level changes between two snapshots of the exchange."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, struct

from swapshelf import schema
from swapshelf.operators.frames import aggregate, differing_rows, union_all
from swapshelf.operators.key_sets import prefilter_by_keys, anti_join_keys
from swapshelf.schema import Table
from swapshelf.sources.dataset import Dataset, open_exchange, run_concurrently
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.files import Folder
from swapshelf.sources.scratch import materialize_with_metric


def dataset_diff(
    spark: SparkSession, source: str, later: str, target: str | None = None
) -> DataFrame:
    """Publish the row changes from snapshot `source` to `later`, and return the changed keys.

    Each snapshot is an export or a dataset, and is not modified. A `<name>_changes` table is
    written to the `target` dataset for every declared table, overwriting any previous run's output.
    """
    dataset = Dataset(spark, source, target)
    if dataset.folder in (Folder(spark, path).uri for path in (source, later)):
        raise ValueError(
            "publish the changes in a folder that is neither of the two states"
        )
    publish_changes(dataset, open_exchange(spark, source), open_exchange(spark, later))
    return changed_keys(dataset.tables)


def publish_changes(dataset: Dataset, old_db: Exchange, new_db: Exchange) -> None:
    """Write each table's changes, and publish them after verifying that they reproduce `new_db`.

    Both snapshots are scanned once to compare every value of every row, and the differences are
    materialized. Replaying the changes must turn those old rows into the new ones without deleting
    any other row. A table backed by the same files in both snapshots is unchanged and not scanned.
    """
    old_tables = old_db.declared_tables()
    new_tables = new_db.declared_tables()

    def write_changes(name: str, table: Table) -> DataFrame:
        """Write one table's changes and return a row with its name for each replay mismatch."""
        if old_tables[name].sameSemantics(new_tables[name]):
            candidates = [old_tables[name].limit(0)] * 2
            count = 0
        else:
            candidates, count = _find_change_candidates(old_db, new_db, table)
        dataset.replace(f"{name}_changes", row_changes(*candidates, table.key))
        written = dataset.files(f"{name}_changes").read(dataset.spark)
        return _find_replay_mismatches(
            *candidates, written, table.key, count
        ).selectExpr(f"'{name}' AS name")

    with dataset.transaction():
        writes = [partial(write_changes, *table) for table in schema.DECLARED.items()]
        mismatches = run_concurrently(dataset.spark, writes)
        if failed_tables := union_all(mismatches).agg(collect_set("name")).first()[0]:
            raise ValueError(
                f"changes by key cannot reproduce {sorted(failed_tables)}; check their keys"
            )


def _find_change_candidates(
    old_db: Exchange, new_db: Exchange, table: Table
) -> tuple[list[DataFrame], int]:
    """Return both snapshots' rows for keys that may have changed, and their distinct row count.

    Every other key has a single row version, which occurs equally often in both snapshots.
    """
    snapshots = {
        "_earlier": _read_with_duplicates(old_db, table),
        "_later": _read_with_duplicates(new_db, table),
    }
    combined = union_all(
        df.selectExpr("*", f"{label == '_later'} AS _is_later")
        for label, df in snapshots.items()
    )
    # Only tables with ids expose duplicate rows, so track presence instead of counts for the rest.
    agg_func = "sum" if table.has_id else "max"
    versions = aggregate(
        combined,
        snapshots["_earlier"].columns,
        _earlier=f"{agg_func}(int(NOT _is_later))",
        _later=f"{agg_func}(int(_is_later))",
    )
    compared = versions.selectExpr(*table.key, "_earlier = _later AS same")
    # Link tables have only key columns. In other tables a key may have a second version, but rarely
    # within one task, so partial aggregation before the shuffle would only widen rows.
    if table not in schema.LINK_TABLES:
        unchanged_sql = "count(*) = 1 AND bool_and(same)"
        compared = aggregate(
            compared.repartition(*table.key), table.key, same=unchanged_sql
        )
    null_key_sql = " OR ".join(f"{name} IS NULL" for name in table.key)
    candidate_keys = compared.where(f"NOT same OR {null_key_sql}").select(*table.key)
    # Within a single query, the keys and their rows reuse the same shuffle of `versions`.
    candidates, count = materialize_with_metric(
        prefilter_by_keys(versions, candidate_keys)
    )
    return [
        _replicate_versions(candidates, label, df) for label, df in snapshots.items()
    ], count


def _replicate_versions(
    versions: DataFrame, count_col: str, snapshot: DataFrame
) -> DataFrame:
    """Repeat each row version `count_col` times and cast it to the column types of `snapshot`."""
    repeated = versions.selectExpr(
        "*", f"explode(array_repeat(true, int({count_col})))"
    )
    return repeated.select(
        *(col(name).cast(sql_type) for name, sql_type in snapshot.dtypes)
    )


def _find_replay_mismatches(
    old_df: DataFrame,
    new_df: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    key_count: int,
) -> DataFrame:
    """Return keys where `changes` fail to reproduce `new_df` or delete a row not in `old_df`."""
    mismatches = differing_rows(apply_changes(old_df, changes, key, key_count), new_df)
    unmatched_deletes = changes.where("action = 'delete'").join(
        old_df, list(key), "anti"
    )
    return mismatches.select(*key).union(unmatched_deletes.select(*key))


def _read_with_duplicates(db: Exchange, table: Table) -> DataFrame:
    """Read a declared table without the deduplication shuffle."""
    if table in schema.LINK_TABLES:
        return (
            db[schema.LINKS.name]
            .where(f"{table.key[1]} IS NOT NULL")
            .select(*table.key)
        )
    if table is schema.LEDGER:
        return db.history
    return db.declared(table.name) if table.has_id else db[table.name]


def row_changes(old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each changed `key` with its `action`, `changed_columns`, and `old` and `new` rows.

    The action is 'insert', 'delete' or 'update', and `changed_columns` is set only for updates.
    Values are compared using exact, null-safe equality.
    """
    changed_columns_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in sorted(old_df.columns)
    )
    row_struct = struct(*old_df.columns)
    return (
        old_df.select(*key, row_struct.alias("old"))
        .join(new_df.select(*key, row_struct.alias("new")), list(key), "full")
        .where("NOT old <=> new")
        .selectExpr(
            *key,
            "IF(old IS NULL, 'insert', IF(new IS NULL, 'delete', 'update')) AS action",
            f"IF(action = 'update', concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
            "old",
            "new",
        )
    )


def apply_changes(
    df: DataFrame, changes: DataFrame, key: Sequence[str], key_count: int | None = None
) -> DataFrame:
    """Apply the output of `row_changes` to a table. This operation is idempotent.

    `key_count` is the number of changed keys, or an upper bound on it, if known.
    """
    unchanged = anti_join_keys(df, changes.select(*key), key_count)
    return unchanged.unionByName(changes.where("action <> 'delete'").select("new.*"))


def changed_keys(published: Exchange) -> DataFrame:
    """List all published changes without row values. A key is `id_a`, plus `id_b` if composite."""
    return union_all(
        published[f"{name}_changes"].selectExpr(
            f"'{name}' AS table_name",
            f"{table.key[0]} AS id_a",
            f"bigint({'NULL' if table.has_id else table.key[1]}) AS id_b",
            "action",
            "changed_columns",
        )
        for name, table in schema.DECLARED.items()
    )
