"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64

from swapshelf.operators.frames import look_up
from swapshelf.sources.scratch import materialize_with_metric

# The definition of a word for size counts: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_BYTES = 32 * 2**20


class ColumnScope:
    """Temporarily renames an operator's pass-through columns to avoid name collisions.

    Input columns can therefore have any name. They are restored unchanged, unless the operator adds
    a column of the same name, which replaces the original.
    """

    def __init__(self, df: DataFrame, *required_cols: str):
        names = df.columns
        if missing := [name for name in required_cols if name not in names]:
            raise ValueError(f"the input lacks the columns {missing}")
        required_by_index = {names.index(name): name for name in required_cols}
        self._names = {
            required_by_index.get(i, f"_given{i}"): name for i, name in enumerate(names)
        }
        self.unused = [name for name in self._names if name not in required_cols]
        self.rows = df.toDF(*self._names)

    def inner_name(self, name: str) -> str:
        """Return the internal name of an input column in `rows`."""
        for internal_name, original_name in self._names.items():
            if original_name == name:
                return internal_name
        raise ValueError(f"the input lacks the column {name}")

    def result(self, rows: DataFrame, *added: str) -> DataFrame:
        """Select the input columns under their original names, followed by the `added` columns."""
        input_cols = (
            col(internal_name).alias(name)
            for internal_name, name in self._names.items()
            if name.lower() not in added
        )
        return rows.select(*input_cols, *added)


def adaptive_left_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Materialize and left-join a table with one row per `key`, choosing the strategy by size.

    A small table is broadcast to avoid shuffling `rows`. A larger one uses a shuffle join that lets
    adaptive query execution split skewed keys. A struct `key` also matches on null fields.
    """
    fields = ", ".join(table.columns)
    lookup_df, size_bytes = materialize_with_metric(
        table, f"sum(octet_length(to_json(struct({fields}))))"
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), key, "left")
    return look_up(rows, lookup_df, key, "left")


def document_key(rank: str = "doc_id") -> Column:
    """Build a document key that sorts by integer `rank`, nulls last, then by a hash of `text`."""
    return struct(
        coalesce(col(rank).cast("long"), lit(2**63 - 1)).alias("rank"),
        xxhash64(rank, "text").alias("tie_break"),
    )
