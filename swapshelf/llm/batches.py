"""Helpers for processing text with NumPy in size-bounded batches inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Maximum bytes of text deserialized at once. A longer text gets its own slice and is never split.
SLICE_BYTES = 2**19

Value = TypeVar("Value")


def share(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast an object. Each Python worker deserializes it once and caches it across tasks."""
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def get_value() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]

    return get_value


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose `sizes` sum to at most `limit`. An oversized item gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        limit_index = np.searchsorted(
            end_offsets, end_offsets[start] - sizes[start] + limit, side="right"
        )
        stop = max(int(limit_index), start + 1)
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, *other_columns: pa.Array) -> Iterator[list[list]]:
    """Convert Arrow columns to Python lists one slice at a time. Null texts become empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        yield [column[row_slice].to_pylist() for column in (texts, *other_columns)]


def with_computed_columns(
    df: DataFrame, compute: Callable[..., Sequence], ddl: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in `ddl` by applying `compute` to slices of `inputs`.

    The first input must be a text column. Only the inputs and the new columns are transferred
    between the JVM and Python.
    """
    schema = StructType.fromDDL(ddl)
    arrow_type = to_arrow_type(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for values in iter_text_slices(*columns):
            results = zip(compute(*values), arrow_type, strict=True)
            arrays = [pa.array(result, field.type) for result, field in results]
            chunks.append(pa.StructArray.from_arrays(arrays, type=arrow_type))
        return pa.concat_arrays(chunks)

    # The `inline` generator blocks predicate pushdown, which would duplicate the UDF call.
    return df.select("*", inline(array(arrow_udf(process_batch, schema)(*inputs))))
