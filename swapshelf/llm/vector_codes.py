"""Compress embeddings to one byte per subvector by product quantisation (Jégou et al., 2011).

Components are converted to integers first, so sums are exact and results do not depend on row or
task order. Training runs k-means over all rows. Each task emits one partial sum per codebook entry
and dimension, so vectors are never shuffled and a dominant cluster does not become a hot key. Only
the codebooks are collected and broadcast: at most 256 integers per vector dimension.
"""

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    desc,
    floor,
    forall,
    inline,
    lit,
    size,
    transform,
)

from swapshelf.llm.batches import share
from swapshelf.llm.frames import ColumnScope
from swapshelf.llm.sliced_search import SlicedCodebook
from swapshelf.operators.frames import aggregate

MAX_ENTRIES = 256
# Number of vector components a task searches at a time.
COMPONENTS_PER_SLICE = 2**18


class Codebooks(NamedTuple):
    """Integer `entries` indexed by (subvector, entry, component); x maps to floor(`scale` * x)."""

    entries: np.ndarray
    scale: int

    @property
    def dimensions(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Return the hex digest of all components, serialised as comma-separated decimals."""
        return sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


def train_codebooks(
    vectors_df: DataFrame,
    parts: int = 16,
    entries: int = 64,
    passes: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Split each valid `embedding` into `parts` equal subvectors and train a codebook per subspace.

    A valid vector has the most common length (the longer on a tie) and no null or non-finite
    components. Quantised values saturate at 64 bits. Centroids are initialised from the vectors
    with the lowest `vec_id`s (nulls last, ties broken by value), so `entries` is capped at the row
    count. Each pass updates a centroid to the floored mean of its assigned subvectors, including
    duplicates. Centroids of empty clusters are unchanged. Input with no valid vectors produces
    empty codebooks.
    """
    if not 0 < entries <= MAX_ENTRIES:
        raise ValueError(f"a code has one byte per part, so 1 to {MAX_ENTRIES} entries")
    df = ColumnScope(vectors_df, "vec_id", "embedding").rows
    lengths_df = (
        df.where(_is_finite()).groupBy(size("embedding").alias("length")).count()
    )
    mode_row = (
        lengths_df.where("length > 0").orderBy(desc("count"), desc("length")).first()
    )
    if mode_row is None:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    if mode_row.length % parts:
        raise ValueError(
            f"vectors of {mode_row.length} components have no {parts} equal parts"
        )

    points_df = _quantize_embeddings(df, mode_row.length, scale)
    seeds_df = (
        points_df.orderBy(asc_nulls_last("vec_id"), "point")
        .limit(entries)
        .select("point")
    )
    seeds = np.array([row.point for row in seeds_df.collect()], np.int64)
    codebooks = Codebooks(
        seeds.reshape(len(seeds), parts, -1).swapaxes(0, 1).copy(), scale
    )
    for _ in range(passes):
        codebooks = _update_centroids(codebooks, points_df.select("point"))
    return codebooks


def encode_vectors(vectors_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add `code` and `error` to rows with a valid `embedding`, and drop all other rows.

    The code has one byte per subvector: the index of the nearest entry, or the lowest on a tie. The
    error is the sum of squared distances, or null if it overflows 64 bits. Duplicate rows get equal
    codes, empty input returns no rows, and there is no shuffle. Other columns pass through, unless
    overwritten by an output of the same name.
    """
    scope = ColumnScope(vectors_df, "embedding")
    get_entries = share(vectors_df.sparkSession, codebooks.entries)

    def encode(points: pa.Array) -> pa.Array:
        codes, errors = [], []
        for _, assignments, distances in _assign_nearest_entries(get_entries(), points):
            codes += map(bytes, assignments.T.astype(np.uint8))
            errors += (
                error if error < 2**63 else None for error in distances.sum(0).tolist()
            )
        columns = [pa.array(codes, pa.binary()), pa.array(errors, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["code", "error"])

    points_df = _quantize_embeddings(scope.rows, codebooks.dimensions, codebooks.scale)
    encoded = arrow_udf(encode, "code binary, error long")("point")
    return scope.result(points_df.select("*", inline(array(encoded))), "code", "error")


def decode_vectors(codes_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add the `embedding` reconstructed from each `code`, using quantisation bin midpoints.

    Returns one row per input row. A code that is null or invalid for the codebooks decodes to null.
    """
    scope = ColumnScope(codes_df, "code")
    get_centroids = share(
        codes_df.sparkSession, (codebooks.entries + 0.5) / codebooks.scale
    )

    def decode(codes: pa.Array) -> pa.Array:
        n_parts, n_entries, _ = get_centroids().shape
        vectors = (
            (
                get_centroids()[np.arange(n_parts), list(code)].ravel()
                if code and len(code) == n_parts and max(code) < n_entries
                else None
            )
            for code in codes.to_pylist()
        )
        return pa.array(vectors, pa.list_(pa.float64()))

    decoded = arrow_udf(decode, "array<double>")("code").cast("array<float>")
    return scope.result(scope.rows.withColumn("embedding", decoded), "embedding")


def _is_finite() -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))


def _quantize_embeddings(df: DataFrame, dimensions: int, scale: int) -> DataFrame:
    valid_df = df.where(
        _is_finite() & (size("embedding") == dimensions) & lit(dimensions > 0)
    )
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return valid_df.withColumn("point", quantized)


def _update_centroids(codebooks: Codebooks, points_df: DataFrame) -> Codebooks:
    sum_partition = partial(
        _sum_by_entry, share(points_df.sparkSession, codebooks.entries)
    )
    sums_df = points_df.mapInArrow(
        sum_partition, "cell long, total decimal(38, 0), members long"
    )
    entries = codebooks.entries.copy()
    for row in aggregate(
        sums_df, ["cell"], total="sum(total)", members="sum(members)"
    ).collect():
        entries.flat[row.cell] = int(row.total) // row.members
    return codebooks._replace(entries=entries)


def _sum_by_entry(
    shared: Callable[[], np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's partial sum and count per `cell` (one component of one entry)."""
    entries = shared()
    totals = np.zeros(entries.size, object)
    counts = np.zeros(entries.size, np.int64)
    cell_indices = np.arange(entries.size).reshape(entries.shape)
    for batch in batches:
        for subvectors, assignments, _ in _assign_nearest_entries(
            entries, batch["point"]
        ):
            cells = np.take_along_axis(
                cell_indices, assignments[:, :, None], axis=1
            ).ravel()
            sums = np.zeros(entries.size, subvectors.dtype)
            np.add.at(sums, cells, subvectors.ravel())
            totals += sums.astype(object)
            counts += np.bincount(cells, minlength=entries.size)
    non_empty = np.flatnonzero(counts)
    total = pa.array(totals[non_empty].tolist(), pa.decimal128(38))
    yield pa.record_batch(
        {"cell": non_empty, "total": total, "members": counts[non_empty]}
    )


def _assign_nearest_entries(
    entries: np.ndarray, points: pa.Array
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (subvectors, nearest entries, distances) per chunk, indexed by subspace, then point."""
    n_parts, _, sub_dim = entries.shape
    chunk_size = COMPONENTS_PER_SLICE // (n_parts * sub_dim + 1) + 1
    for start in range(0, len(points), chunk_size):
        values = points[start : start + chunk_size].flatten().to_numpy()
        span = int(max(values.max(), entries.max(), 0)) - int(
            min(values.min(), entries.min(), 0)
        )
        dtype = np.int64 if span**2 * n_parts * sub_dim < 2**63 else object
        subvectors = values.astype(dtype).reshape(-1, n_parts, sub_dim).swapaxes(0, 1)
        results = map(
            SlicedCodebook.nearest,
            map(SlicedCodebook, entries.astype(dtype)),
            subvectors,
        )
        yield subvectors, *map(np.array, zip(*results))
