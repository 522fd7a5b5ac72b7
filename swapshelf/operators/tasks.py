"""Utilities for running Python functions inside Spark tasks."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 10_000


def portable(function: Callable) -> Callable:
    """Register the function's module for pickling by value, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def map_rows(
    rows: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Stream each partition through `transform` as tuples, one Arrow batch in memory at a time."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def column_to_list(column: pa.Array) -> list:
        # Several times faster than `to_pylist`, and keeps large integers exact in columns with nulls.
        return column.to_pandas(integer_object_nulls=True).tolist()

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tuples = (
            row for batch in batches for row in zip(*map(column_to_list, batch.columns))
        )
        results = iter(transform(tuples))
        while chunk := list(islice(results, BATCH_ROWS)):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk)], schema=arrow_schema
            )

    return rows.mapInArrow(transform_batches, schema)
