"""A snapshot of the exchange, exposed as lazily loaded DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from swapshelf import schema
from swapshelf.operators.frames import only_for, union_all
from swapshelf.schema import Table
from swapshelf.sources.table_files import TableFiles


def empty_frame(spark: SparkSession, ddl: str) -> DataFrame:
    """Return a typed empty DataFrame that the optimizer removes from unions and joins."""
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(ddl)
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


class Exchange:
    """Access by name to stored tables, feeds and the declared tables derived from them.

    `db[name]` returns a table exactly as stored, including duplicates. A known table missing from
    the snapshot reads as empty. `files` and `last_ids`, when available, are used to avoid scans.
    """

    def __init__(
        self,
        spark: SparkSession,
        readers: Mapping[str, Callable[[], DataFrame]],
        files: Mapping[str, TableFiles] | None = None,
        last_ids: Mapping[str, int] | None = None,
    ):
        self.spark = spark
        self._readers = {name: cache(reader) for name, reader in readers.items()}
        self._files = files or {}
        self.last_ids = last_ids or {}

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> Exchange:
        """Build a snapshot from arbitrary DataFrames."""
        return cls(spark, {}).with_tables(**tables)

    @classmethod
    def of_database(cls, spark: SparkSession, database: str) -> Exchange:
        """Read the current state of an installed database. Scans and joins keep its bucketing."""
        tables = {name: spark.table(f"{database}.{name}") for name in schema.DECLARED}
        lookup_dfs = []
        for name, kind in schema.LOOKUP_KINDS.items():
            df = tables.pop(name)
            stored_columns = ("id", "entry_name", "information")[: len(df.columns)]
            lookup_dfs.append(
                df.toDF(*stored_columns).selectExpr("*", f"'{kind}' AS kind")
            )
        links = union_all([tables.pop(table.name) for table in schema.LINK_TABLES])
        lookups = union_all(lookup_dfs).select(schema.LOOKUPS.columns)
        return cls.of(spark, lookups=lookups, books_links=links, **tables)

    def with_tables(self, **tables: DataFrame) -> Exchange:
        """Return a copy of this snapshot with the given tables added or replaced."""
        overrides = {name: (lambda df=df: df) for name, df in tables.items()}
        files, last_ids = (
            {name: value for name, value in metadata.items() if name not in tables}
            for metadata in (self._files, self.last_ids)
        )
        return Exchange(self.spark, {**self._readers, **overrides}, files, last_ids)

    def __contains__(self, name: str) -> bool:
        return name in self._readers

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self._readers[name]()
            if name in self
            else self.get(name, schema.SCHEMAS[name])
        )

    def get(self, name: str, ddl: str) -> DataFrame:
        """Return a table, or an empty DataFrame with schema `ddl` if it has not been written."""
        return self[name] if name in self else empty_frame(self.spark, ddl)

    def pruned(self, name: str, keys: DataFrame) -> DataFrame:
        """Read a table to join with `keys`, pruning buckets if `keys` includes the bucket key."""
        files = self._files.get(name)
        if files and files.is_pruned_by(keys):
            return files.pruned(keys).read(self.spark)
        return self[name]

    def rows_for(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows of a table that match a row of `keys` on all key columns."""
        return only_for(self.pruned(name, keys), keys)

    @property
    def stored_tables(self) -> list[Table]:
        """The tables that integrity constraints apply to."""
        return [
            *schema.EXPORTED,
            *(table for table in schema.OPTIONAL if table.name in self),
        ]

    @property
    def users(self) -> DataFrame:
        return self["users"]

    @property
    def books(self) -> DataFrame:
        return self["books"]

    @property
    def authors(self) -> DataFrame:
        return self["authors"]

    @property
    def ledger(self) -> DataFrame:
        """The unarchived copies, which stock requests can still modify."""
        return self["books_on_stock"]

    @property
    def history(self) -> DataFrame:
        """The full ledger, including archived copies."""
        if schema.ARCHIVE.name not in self:
            return self.ledger
        return self.ledger.unionByName(self[schema.ARCHIVE.name])

    @property
    def comments(self) -> DataFrame:
        return self["users_comments"]

    def wishes(self, *columns: str) -> DataFrame:
        """Return deduplicated wishlist entries with `id_users`, `id_books` and `columns`."""
        return (
            self["users_wishlists"].select("id_users", "id_books", *columns).distinct()
        )

    def votes(self, *columns: str) -> DataFrame:
        """Return deduplicated votes with `id_users`, `id_books` and `columns`."""
        return self["books_rating"].select("id_users", "id_books", *columns).distinct()

    def requests(self, feed: str, *operations: str) -> DataFrame:
        """Return a feed's deduplicated rows, optionally filtered to `operations`."""
        df = self[feed]
        return (df.where(df["op"].isin(*operations)) if operations else df).distinct()

    def links(self, column: str) -> DataFrame:
        """Return deduplicated links of one type, as `id_books` and `column`."""
        df = self["books_links"].where(f"{column} IS NOT NULL")
        return df.select("id_books", column).distinct()

    def title_categories(self) -> DataFrame:
        """Return the category links that reference an existing category."""
        valid_links = self.links("id_categories").join(
            self.ids("categories"), "id_categories", "semi"
        )
        return valid_links.select("id_books", "id_categories")

    def declared(self, name: str) -> DataFrame:
        """Return one of the fourteen declared tables, with its declared columns."""
        table = schema.DECLARED[name]
        if name in schema.LOOKUP_KINDS:
            lookup_df = self["lookups"].where(f"kind = '{schema.LOOKUP_KINDS[name]}'")
            renames = zip(("id", "entry_name", "information"), table.columns)
            return lookup_df.selectExpr(
                *(f"{column} AS {alias}" for column, alias in renames)
            )
        if table in schema.LINK_TABLES:
            return self.links(table.key[1])
        return self[name] if table.has_id else self[name].distinct()

    def declared_tables(self) -> dict[str, DataFrame]:
        """Return all declared tables by name, with archived copies included in the ledger."""
        tables = {name: self.declared(name) for name in schema.DECLARED}
        return tables | {schema.LEDGER.name: self.history}

    def ids(self, name: str, alias: str | None = None) -> DataFrame:
        """Return the ids of a declared table as `alias`, which defaults to `id_<name>`."""
        return self.declared(name).selectExpr(f"id AS {alias or 'id_' + name}")

    def ids_for(self, name: str, df: DataFrame) -> DataFrame:
        """Return a stored table's `ids` to join with `df`, pruning buckets as in `pruned`."""
        referenced_ids = df.selectExpr(f"id_{name} AS id").where("id IS NOT NULL")
        return self.pruned(name, referenced_ids).selectExpr(f"id AS id_{name}")

    def highest_id(self, name: str) -> Column:
        """Return the id high-water mark (or 0) as a literal if known, else a scalar subquery."""
        if name in self.last_ids:
            return lit(self.last_ids[name]).cast("bigint")
        df = self.history if name == schema.LEDGER.name else self[name]
        return df.selectExpr("coalesce(max(id), 0)").scalar()
