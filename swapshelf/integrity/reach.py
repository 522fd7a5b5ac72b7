"""Limit a cascading change to the affected files.

Deleting, renumbering or merging a row changes only the rows that reference it. One scan of a
table's id columns finds their files through Spark's `_metadata.file_path`, and only those files are
rewritten. Tables that cannot reference any of the rows are not scanned.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from swapshelf import schema
from swapshelf.ledger.archive import compute_carried_balances
from swapshelf.ledger.totals import post_changes
from swapshelf.operators.frames import only_for, union_all
from swapshelf.schema import ARCHIVE, CARRIED_BALANCES, LEDGER, Table
from swapshelf.sources.dataset import Dataset, run_concurrently
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.scratch import materialize
from swapshelf.sources.table_files import FILE


class AffectedFiles:
    """The files of a dataset that contain or reference any of `ids`.

    `ids` has the columns `parent` (a table name) and `id`. `tables` is a view of the exchange
    restricted to the affected files.
    """

    def __init__(self, dataset: Dataset, ids: DataFrame):
        self._dataset, spark = dataset, dataset.spark
        ids = materialize(ids.select("parent", "id"))
        parent_tables = {
            parent for (parent,) in ids.select("parent").distinct().collect()
        }
        scans = {}
        for table in dataset.tables.stored_tables:
            if pairs := _get_id_columns(table, parent_tables):
                files = dataset.files(table.name)
                scans[table.name] = partial(
                    files.where, spark, partial(_filter_by_referenced_ids, ids, pairs)
                )
        scan_results = zip(scans, run_concurrently(spark, scans.values()))
        self._parts = {name: part for name, part in scan_results if part.locations}
        self.tables = Exchange.of(
            spark, **{name: part.read(spark) for name, part in self._parts.items()}
        )

    def rewrite(
        self, tables: Mapping[str, DataFrame], log: Mapping[str, DataFrame]
    ) -> None:
        """Replace the affected files with `tables`, then update the carried balances and totals."""
        dataset = self._dataset
        writes = [
            *(
                partial(dataset.rewrite, *part, tables[part[0]])
                for part in self._parts.items()
            ),
            *(partial(dataset.log, *entry) for entry in log.items()),
        ]
        written = dict(zip(self._parts, run_concurrently(dataset.spark, writes)))
        if ARCHIVE.name in written:
            new_archive = written[ARCHIVE.name]
            old_archive = self.tables[ARCHIVE.name]
            dataset.replace(
                CARRIED_BALANCES,
                compute_carried_balances(dataset.tables, new_archive, old_archive),
            )
        if copies := [
            written[table.name] for table in (LEDGER, ARCHIVE) if table.name in written
        ]:
            post_changes(dataset, added=union_all(copies), removed=self.tables.history)


def _get_id_columns(table: Table, parent_tables: set[str]) -> list[tuple[str, str]]:
    """Return (parent, SQL expression) pairs for the keys of `table` that refer to `parent_tables`."""
    primary_keys = [(table.name, "id")]
    if table is schema.LOOKUPS:
        primary_keys = [
            (name, f"IF(kind = '{kind}', id, NULL)")
            for name, kind in schema.LOOKUP_KINDS.items()
        ]
    pairs = [
        *primary_keys,
        *((field.parent, field.name) for field in table.foreign_keys),
    ]
    return [(parent, id_expr) for parent, id_expr in pairs if parent in parent_tables]


def _filter_by_referenced_ids(
    ids: DataFrame, pairs: list[tuple[str, str]], rows: DataFrame
) -> DataFrame:
    """Return the distinct (file, parent, id) references in `rows` that match `ids`.

    A small id set is applied as a scan filter. For a large one, deduplication reduces a hot key to
    one row per file before the join.
    """
    stack_args = ", ".join(f"'{parent}', {id_expr}" for parent, id_expr in pairs)
    references = rows.selectExpr(
        FILE, f"stack({len(pairs)}, {stack_args}) AS (parent, id)"
    )
    return only_for(references.where("id IS NOT NULL").distinct(), ids)
