"""Atomic commits across multiple tables.

Jobs write Parquet to new folders and never overwrite existing files. A versioned JSON manifest
then lists the folders of each table, and creating it is the only step visible to readers.
A job that fails before the commit leaves the previous snapshot intact. Unchanged data is
referenced in place: an append adds a folder, and an update rewrites only the affected files.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import replace
from functools import partial
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit

from swapshelf import schema
from swapshelf.operators.frames import update_columns
from swapshelf.operators.key_sets import prefilter_by_keys, anti_join_keys
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.files import Folder
from swapshelf.sources.manifest import REQUEST_ID_COLUMNS, Manifest
from swapshelf.sources.scratch import (
    unique_path,
    materialize_with_metric,
    scratch_scope,
    get_checkpoint_dir,
)
from swapshelf.sources.table_files import BUCKET, TableFiles, bucket_of_path

# Config key for the bucket count. If unset, a table gets one bucket per shuffle partition.
BUCKETS_SETTING = "spark.swapshelf.buckets"
MIN_BUCKETS = 32
# A stream appends one folder per micro-batch. Above this limit, the smaller half is compacted.
MAX_FOLDERS = 32
CONCURRENT_WRITES = 8
# Superseded files are retained, and Spark's default, Snappy, nearly doubles text-heavy table sizes.
COMPRESSION = "zstd"

# Maps each stored table to the table whose id sequence it uses.
_SEQUENCES = {
    table.name: schema.LEDGER.name if table is schema.ARCHIVE else table.name
    for table in (*schema.EXPORTED, *schema.OPTIONAL)
    if table.has_id
}

Result = TypeVar("Result")


def open_exchange(spark: SparkSession, source: str) -> Exchange:
    """Read a raw export, the latest snapshot of a dataset, or `database:<name>`."""
    if str(source).startswith("database:"):
        return Exchange.of_database(spark, source.removeprefix("database:"))
    return Manifest.of_source(spark, source).exchange(spark)


def to_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in df.dtypes)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


class Dataset:
    """Transactional access to the dataset at `target`. Supports one writer at a time.

    A new dataset starts from the tables of `source`. An existing one resumes from its latest
    snapshot and reads only the feeds from `source`, whose URI identifies the delivery. If `target`
    is omitted, a new dataset is created in the shared checkpoint directory.

    Writes are visible in `tables` immediately, and to other readers when their `transaction`
    commits. Reopen the dataset after an error.
    """

    def __init__(self, spark: SparkSession, source: str, target: str | None = None):
        self.spark = spark
        self.folder = Folder(
            spark, target or unique_path(get_checkpoint_dir(spark), "dataset")
        ).uri
        source_manifest = Manifest.of_source(spark, source)
        self._state = Manifest.latest(spark, self.folder) or source_manifest
        self.delivery = self._state.delivery = source_manifest.delivery
        self._state.tables.update(
            {feed: source_manifest.tables[feed] for feed in schema.FEEDS}
        )
        self._changing = RLock()

    @property
    def tables(self) -> Exchange:
        return self._state.exchange(self.spark)

    @property
    def progress(self) -> dict[str, str | int]:
        """Progress metadata committed with the tables, such as a stream's last batch."""
        return self._state.progress

    @contextmanager
    def transaction(self) -> Iterator[Exchange]:
        """Yield the current snapshot, and commit all writes if the block exits without error."""
        with scratch_scope(self.spark, COMPRESSION):
            yield self.tables
            self._state.publish(self.spark, self.folder)

    def claim(self, job: str, *parts: str, feed: str | None = None) -> bool:
        """Claim parts of the delivery for `job`. Return False if it has already applied them.

        If `feed` is given, it must not have changed since any job first claimed it.
        """
        claim_keys = [f"{part} of {self.delivery}" for part in parts]
        owners = {self.progress[key] for key in claim_keys if key in self.progress}
        if owners - {job}:
            raise ValueError(
                f"{job} would repeat requests that {sorted(owners)} already applied"
            )
        if feed:
            size = self.size(self.files(feed).paths)
            if (
                self.progress.setdefault(f"bytes in {feed} of {self.delivery}", size)
                != size
            ):
                raise ValueError(
                    f"{feed} in {self.delivery} has changed since it was applied;"
                    " deliver late files in a new folder"
                )
        self.progress.update(dict.fromkeys(claim_keys, job))
        return not owners

    def claim_requests(self, job: str, feed: str, *operations: str) -> bool:
        """`claim` a feed's `operations` and exclude their requests from later deliveries."""
        if is_new := self.claim(
            job, *(f"{op} requests" for op in operations), feed=feed
        ):
            self.take(
                feed,
                self.files(feed).read(self.spark).where(col("op").isin(*operations)),
            )
        return is_new

    def take(self, feed: str, requests: DataFrame) -> DataFrame:
        """Return the `requests` not applied by another delivery, and record them as applied."""
        new_requests = self._state.new_requests(feed, requests)
        request_ids = new_requests.select(
            REQUEST_ID_COLUMNS[feed], lit(self.delivery).alias("delivery")
        )
        self.append(f"applied_{feed}", request_ids)
        return new_requests

    def size(self, paths: Iterable[str]) -> int:
        return sum(Folder(self.spark, path).size() for path in paths)

    def files(self, name: str) -> TableFiles:
        return self._state.tables[name]

    def new_path(self, name: str) -> str:
        return unique_path(f"{self.folder}/{name}", f"v{self._state.version + 1}")

    def attach(self, name: str, files: TableFiles) -> None:
        """Register existing files as the contents of a table."""
        self._state.tables[name] = files

    def last_id(self, name: str) -> int:
        """Return a table's id high-water mark, which is computed once and then updated on write."""
        if name not in self._state.last_ids:
            (max_id,) = self.spark.range(1).select(self.tables.highest_id(name)).first()
            self._state.last_ids.setdefault(name, max_id)
        return self._state.last_ids[name]

    def bucket(self, name: str, *key: str, ddl: str | None = None) -> None:
        """Hash-partition a table by `key`, creating an empty one from `ddl` if it does not exist.

        Lookups and upserts by that key then read only the matching buckets. All later writes
        preserve the layout. The table is rewritten only if the key or `BUCKETS_SETTING` changes.
        """
        files = self._state.tables.get(name) or TableFiles(
            ddl or schema.SCHEMAS[name], []
        )
        default_buckets = max(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")), MIN_BUCKETS
        )
        num_buckets = int(
            self.spark.conf.get(BUCKETS_SETTING, None)
            or files.buckets
            or default_buckets
        )
        if (files.key, files.buckets) != (list(key), num_buckets):
            layout = TableFiles(files.ddl, [], key=list(key), buckets=num_buckets)
            paths = (
                self._write(name, files.read(self.spark), layout)
                if files.locations
                else []
            )
            self.attach(name, replace(layout, paths=paths))

    def bucket_applied(self, feed: str) -> None:
        """Bucket a feed's applied request ids, so that lookups read only the matching buckets."""
        id_column = REQUEST_ID_COLUMNS[feed]
        self.bucket(
            f"applied_{feed}", id_column, ddl=f"{id_column} bigint, delivery string"
        )

    def replace(self, name: str, df: DataFrame) -> None:
        self._remember_ids(name)
        previous = self._state.tables.get(name, TableFiles("", []))
        layout = TableFiles(to_ddl(df), [], key=previous.key, buckets=previous.buckets)
        self.attach(name, replace(layout, paths=self._write(name, df, layout)))

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows with new keys. `partition_by` partitions the output and is not read back.

        The three link tables are written to separate folders and read together as `books_links`.
        """
        self._remember_ids(name)
        is_link = any(name == table.name for table in schema.LINK_TABLES)
        stored_name = schema.LINKS.name if is_link else name
        files = self._state.tables.get(stored_name)
        if files is None:
            stored_df = df.drop(partition_by) if partition_by else df
            files = TableFiles(
                to_ddl(stored_df), [], options={"recursiveFileLookup": "true"}
            )
        paths = self._write(name, df, files, partition_by)
        with self._changing:
            files = self._state.tables.get(stored_name, files)
            files = replace(files, paths=[*files.paths, *paths])
            self.attach(
                stored_name,
                (
                    files
                    if partition_by
                    else self._merge_small_folders(stored_name, files)
                ),
            )

    def rewrite(self, name: str, old_files: TableFiles, df: DataFrame) -> DataFrame:
        """Replace a subset of a table's files with `df`, and return the rows as written."""
        self._remember_ids(name)
        return self._swap(name, old_files, df).read(self.spark)

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert the rows of `df`, replacing all existing rows with the same key.

        Only the matching buckets are rewritten or, if pruning does not apply, the files found by
        a key scan. `df` may widen a column's type, for example when a counter would overflow.
        """
        files = self._state.tables.get(name)
        if files is None or not files.locations:
            self.replace(name, df)
            return
        df, row_count = materialize_with_metric(df)
        if row_count:
            keys = df.select(*key)
            affected_files = self._holding(name, keys, row_count)
            unchanged_df = anti_join_keys(
                affected_files.read(self.spark), keys, row_count
            )
            self._swap(name, affected_files, unchanged_df.unionByName(df))

    def amend(self, name: str, updates_df: DataFrame) -> None:
        """Update columns from `updates_df`, a materialized DataFrame with one row per `id`.

        Rewrites the same files as `upsert`, but the caller does not have to fetch the remaining
        columns from the full table first. Ids that are not in the table are ignored.
        """
        affected_files = self._holding(name, updates_df.select("id"))
        if affected_files.locations:
            self._swap(
                name,
                affected_files,
                update_columns(affected_files.read(self.spark), updates_df, ["id"]),
            )

    def log(self, name: str, df: DataFrame) -> DataFrame:
        """Append log rows, such as outcomes or rejects, and return the log for this delivery."""
        self.append(name, df.withColumn("delivery", lit(self.delivery)))
        return self.logged(name)

    def logged(self, name: str) -> DataFrame:
        df = self.files(name).read(self.spark)
        return df.where(df["delivery"] == self.delivery).drop("delivery")

    def write(
        self,
        *,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        update: Mapping[str, DataFrame] | None = None,
        upsert: Mapping[str, DataFrame] | None = None,
        log: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Write several distinct tables concurrently.

        `update` upserts by `id`, and `upsert` by the table's bucket key.
        """
        write_groups = (
            (self.append, append),
            (self.replace, replace),
            (partial(self.upsert, key=["id"]), update),
            (lambda name, df: self.upsert(name, df, self.files(name).key), upsert),
            (self.log, log),
        )
        run_concurrently(
            self.spark,
            [
                partial(write_fn, *table)
                for write_fn, tables in write_groups
                for table in (tables or {}).items()
            ],
        )

    def _remember_ids(self, name: str) -> None:
        """Record the id high-water mark before inserts or deletes, so that ids are never reused."""
        if name in _SEQUENCES:
            self.last_id(_SEQUENCES[name])

    def _holding(self, name: str, keys: DataFrame, key_count: int = 0) -> TableFiles:
        files = self.files(name)
        if files.is_pruned_by(keys):
            return files.pruned(keys)
        return files.where(
            self.spark,
            lambda df: prefilter_by_keys(df, keys, key_count).join(
                keys, keys.columns, "semi"
            ),
        )

    def _swap(self, name: str, old_files: TableFiles, df: DataFrame) -> TableFiles:
        remaining_files = replace(
            self.files(name).without(self.spark, old_files), ddl=to_ddl(df)
        )
        paths = self._write(name, df, remaining_files)
        self.attach(
            name, replace(remaining_files, paths=[*remaining_files.paths, *paths])
        )
        return replace(remaining_files, paths=paths, leftovers=[])

    def _write(
        self,
        name: str,
        df: DataFrame,
        layout: TableFiles,
        partition_by: str | None = None,
    ) -> list[str]:
        """Write `df` to a new folder and return its path, or its bucket paths if bucketed."""
        path = self.new_path(name)
        sequence = _SEQUENCES.get(name)
        id_observation = None
        if layout.key:
            # Unlike `repartition`, a rebalance splits a skewed bucket across several tasks.
            df = df.select("*", layout.bucket_of_row()).hint("rebalance", BUCKET)
        if sequence in self._state.last_ids:
            df = df.observe(id_observation := Observation(), expr("max(id) AS highest"))
        partition_column = BUCKET if layout.key else partition_by
        df.write.parquet(path, partitionBy=partition_column, compression=COMPRESSION)
        if id_observation and (max_id := id_observation.get["highest"]) is not None:
            with self._changing:
                self._state.last_ids[sequence] = max(
                    self._state.last_ids[sequence], max_id
                )
        if not layout.key:
            return [path]
        children = sorted(Folder(self.spark, path).children())
        return [f"{path}/{child}" for child in children if child.startswith(BUCKET)]

    def _merge_small_folders(self, name: str, files: TableFiles) -> TableFiles:
        paths_by_bucket = defaultdict(list)
        small_paths = set()
        for path in files.paths:
            paths_by_bucket[bucket_of_path(path)].append(path)
        for paths in paths_by_bucket.values():
            if len(paths) > MAX_FOLDERS:
                small_paths.update(
                    sorted(paths, key=lambda path: self.size([path]))[
                        : MAX_FOLDERS // 2
                    ]
                )
        if not small_paths:
            return files
        df = replace(files, paths=sorted(small_paths), leftovers=[]).read(self.spark)
        remaining_paths = [path for path in files.paths if path not in small_paths]
        return replace(files, paths=[*remaining_paths, *self._write(name, df, files)])
