"""Run a streaming query into a dataset with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from swapshelf.schema import SCHEMAS
from swapshelf.sources.dataset import Dataset
from swapshelf.sources.exchange import Exchange
from swapshelf.sources.files import Folder
from swapshelf.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a stream.

    `files_per_batch` limits the size of a micro-batch; files are then read in modification time
    order. With a trigger `interval` such as "1 minute", the stream runs until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


CATCH_UP = Pace()


class Feed:
    """A streaming file source for one table, and the target dataset the stream writes to."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        table: str,
        target: str | None,
        pace: Pace,
    ):
        if not Folder(spark, source).holds(f"{table}.parquet"):
            raise FileNotFoundError(
                f"{source} is not an export with a table {table} to follow"
            )
        self._spark = spark
        self._source = source
        self._pace = pace
        self._target = Dataset(spark, source, target).folder
        self.rows = self.follow(table, SCHEMAS[table])

    def follow(self, table: str, ddl: str) -> DataFrame:
        """Return a streaming DataFrame for any source table. The table need not exist yet."""
        reader = self._spark.readStream.schema(ddl)
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        # A glob pattern lets the path match either a single file or a directory.
        return reader.parquet(f"{self._source}/{{{table}.parquet}}")

    def run(
        self,
        name: str,
        stream_df: DataFrame,
        apply_batch: Callable[[Dataset, DataFrame], None],
        output_mode: str = "append",
    ) -> Exchange:
        """Apply each micro-batch of `stream_df` in one transaction, and return the updated tables.

        The batch id is committed atomically with the batch's writes. A batch that Spark replays
        after a restart is therefore evaluated to rebuild the streaming state, but not reapplied.
        """
        last_batch_key = f"last batch of stream {name} into {self._target}"

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                # The stream's session has adaptive query execution disabled, so switch to ours.
                materialized_df = materialize(batch_df, reader=self._spark)
                dataset = self._open()
                if batch_id > dataset.progress.get(last_batch_key, -1):
                    with dataset.transaction():
                        apply_batch(dataset, materialized_df)
                        dataset.progress[last_batch_key] = batch_id

        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self._target}/_streams/{name}")
            .foreachBatch(process_batch)
        )
        if self._pace.interval:
            writer = writer.trigger(processingTime=self._pace.interval)
        else:
            writer = writer.trigger(availableNow=True)
        writer.start().awaitTermination()
        return self._open().tables

    def _open(self) -> Dataset:
        return Dataset(self._spark, self._source, self._target)
