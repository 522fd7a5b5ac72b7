"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, allows
column pruning downstream, and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from swapshelf.sources.files import TemporaryFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_compression: ContextVar[str | None] = ContextVar("scratch_compression", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="swapshelf-"))
    return sc.getCheckpointDir()


def unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under `parent`."""
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(
    spark: SparkSession, compression: str | None = None
) -> Iterator[None]:
    """Delete the tables materialized inside the context when it exits.

    They are written with `compression`, defaulting to the outer scope's codec, then the session's.
    """
    with TemporaryFolder(spark, get_checkpoint_dir(spark)) as folder:
        scope_token = _scope.set(folder)
        compression_token = _compression.set(compression or _compression.get())
        try:
            yield
        finally:
            _compression.reset(compression_token)
            _scope.reset(scope_token)


def leaves_only_its_result(
    compute: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Wrap an iterative transformation to materialize its result and delete intermediate tables."""

    @wraps(compute)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = _table_path(rows.sparkSession)
        with scratch_scope(rows.sparkSession):
            return _write_and_reload(
                compute(rows, *args, **kwargs), path, rows.sparkSession
            )

    return wrapper


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, using `reader` or their own session."""
    spark = reader or rows.sparkSession
    return _write_and_reload(rows, _table_path(spark), spark)


def materialize_with_metric(
    rows: DataFrame, metric_expr: str = "count(*)"
) -> tuple[DataFrame, int]:
    """Materialize `rows` and compute an aggregate metric in the same pass (0 if null)."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, expr(f"coalesce({metric_expr}, 0) AS measure"))
    )
    return materialized_df, observation.get["measure"]


def _table_path(spark: SparkSession) -> str:
    return unique_path(_scope.get() or get_checkpoint_dir(spark), "table")


def _write_and_reload(rows: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    rows.write.parquet(path, compression=_compression.get())
    return reader.read.schema(rows.schema).parquet(path)
