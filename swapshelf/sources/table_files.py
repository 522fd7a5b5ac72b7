"""Table file listings, with bucket and file pruning for lookups and updates."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

# The partition column of a bucketed table.
BUCKET = "_bucket"
# The column that `TableFiles.where` adds with each row's source file path.
FILE = "_file"


@dataclass(frozen=True)
class TableFiles:
    """A table's locations: whole folders (`paths`) and files kept from partly rewritten folders.

    A table with a `key` is hash-partitioned into `buckets` by those columns, and each of its
    paths is one partition folder.
    """

    ddl: str
    paths: list[str]
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    leftovers: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    buckets: int = 0

    @property
    def locations(self) -> list[str]:
        return [*self.paths, *self.leftovers]

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(self.locations, self.format, self.ddl, **self.options)

    def bucket_of_row(self) -> Column:
        """Return the bucket id column. Hashes depend on type, so keys are cast to the table's."""
        table_schema = StructType.fromDDL(self.ddl)
        key_columns = (col(name).cast(table_schema[name].dataType) for name in self.key)
        return pmod(xxhash64(*key_columns), lit(self.buckets)).alias(BUCKET)

    def is_pruned_by(self, keys: DataFrame) -> bool:
        return bool(self.key) and set(self.key) <= set(keys.columns)

    def pruned(self, keys: DataFrame) -> TableFiles:
        """Return the partitions that `keys` hash to. Spark neither lists nor reads the others."""
        if not (self.is_pruned_by(keys) and self.locations):
            return self
        bucket_ids = {
            bucket
            for (bucket,) in keys.select(self.bucket_of_row()).distinct().collect()
        }
        return replace(
            self,
            paths=[path for path in self.paths if bucket_of_path(path) in bucket_ids],
            leftovers=[
                file for file in self.leftovers if bucket_of_path(file) in bucket_ids
            ],
        )

    def where(
        self, spark: SparkSession, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> TableFiles:
        """Return the files with rows matched by `filter_fn`, which must keep the `FILE` column."""
        if not self.locations:
            return self
        matched_df = filter_fn(
            self.read(spark).withColumn(FILE, col("_metadata.file_path"))
        )
        files = [
            _uri_to_path(uri) for (uri,) in matched_df.select(FILE).distinct().collect()
        ]
        return replace(self, paths=[], leftovers=sorted(files))

    def without(self, spark: SparkSession, subset: TableFiles) -> TableFiles:
        """Exclude `subset`. A partly excluded folder is replaced by its remaining files."""
        excluded = set(subset.locations)
        ancestor_paths = {
            file[: slash.start()]
            for file in excluded
            for slash in re.finditer("/", file)
        }
        partial_folders = replace(
            self,
            paths=[path for path in self.paths if path in ancestor_paths],
            leftovers=[],
        )
        sibling_files = (
            map(_uri_to_path, partial_folders.read(spark).inputFiles())
            if partial_folders.paths
            else ()
        )
        files = {*self.leftovers, *sibling_files}
        if unknown_paths := excluded.difference(files, self.paths):
            raise ValueError(f"{min(unknown_paths)} is no part of the table")
        intact_paths = [
            path
            for path in self.paths
            if path not in excluded and path not in ancestor_paths
        ]
        return replace(self, paths=intact_paths, leftovers=sorted(files - excluded))


def bucket_of_path(path: str) -> int | None:
    """Parse the bucket id from a partition folder or file path; return None for other paths."""
    match = re.search(rf"/{BUCKET}=(\d+)(/[^/]+)?$", path)
    return int(match[1]) if match else None


def _uri_to_path(uri: str) -> str:
    """Convert a file URI reported by Spark to a path that it can read.

    Spark reports percent-encoded URIs, with or without an empty authority.
    """
    return unquote(uri.replace(":///", ":/", 1))
