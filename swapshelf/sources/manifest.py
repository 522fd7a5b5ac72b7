"""Versioned manifests that list the folders of each table in a dataset snapshot."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from swapshelf import schema
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.files import Folder
from swapshelf.sources.table_files import TableFiles

# The request id column of each feed, used to deduplicate requests across deliveries.
REQUEST_ID_COLUMNS = {"stock_requests": "seq", "catalog_requests": "request_id"}


@dataclass
class Manifest:
    """Snapshot metadata: the export that supplied the feeds, the table files and job progress.

    `last_ids` holds the id high-water mark of each modified table.
    """

    delivery: str
    version: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)
    progress: dict[str, str | int] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, dataset_path: str) -> Manifest | None:
        """Load the latest manifest of a dataset, or return None if it has none."""
        folder = Folder(spark, f"{dataset_path}/_manifests")
        version = _last_version(folder)
        if version == 0:
            return None
        content = json.loads(folder.read_text(_file_name(version)))
        tables = {
            name: TableFiles(**files) for name, files in content["tables"].items()
        }
        return cls(**content | {"tables": tables})

    @classmethod
    def of_source(cls, spark: SparkSession, source: str) -> Manifest:
        """Build an initial manifest from a raw export or another dataset."""
        published = cls.latest(spark, source)
        if published:
            return replace(published, version=0)
        names = [*(table.name for table in schema.EXPORTED), *schema.FEEDS]
        export_uri = Folder(spark, source).uri
        tables = {
            name: TableFiles(schema.SCHEMAS[name], [f"{export_uri}/{name}.parquet"])
            for name in names
        }
        return cls(export_uri, tables=tables)

    def publish(self, spark: SparkSession, dataset_path: str) -> None:
        self.version += 1
        text = json.dumps(asdict(self), indent=1)
        Folder(spark, f"{dataset_path}/_manifests").create_text(
            _file_name(self.version), text
        )

    def exchange(self, spark: SparkSession) -> Exchange:
        """Return a snapshot of the tables. Feeds exclude requests applied by other deliveries."""
        snapshot = replace(self, tables=self.tables.copy())
        readers = {
            name: partial(snapshot._read, spark, name) for name in snapshot.tables
        }
        return Exchange(spark, readers, snapshot.tables, self.last_ids.copy())

    def new_requests(self, feed: str, requests: DataFrame) -> DataFrame:
        """Return the `requests` of a feed that were not already applied by another delivery."""
        if (files := self.tables.get(f"applied_{feed}")) is None:
            return requests
        applied_df = files.pruned(requests).read(requests.sparkSession)
        other_deliveries_df = applied_df.where(applied_df["delivery"] != self.delivery)
        return requests.join(
            other_deliveries_df, REQUEST_ID_COLUMNS[feed], "anti"
        ).select(requests.columns)

    def _read(self, spark: SparkSession, name: str) -> DataFrame:
        df = self.tables[name].read(spark)
        return self.new_requests(name, df) if name in REQUEST_ID_COLUMNS else df


def _file_name(version: int) -> str:
    return f"{version:010d}.json"


def _last_version(folder: Folder) -> int:
    """Find the latest manifest version by exponential search, assuming contiguous versions.

    This avoids listing the folder, where a stream can accumulate many manifests.
    """
    version, step = 0, 1
    while step:
        if folder.holds(_file_name(version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version
