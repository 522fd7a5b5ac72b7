import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swapshelf.llm.jobs import embedding_codes
from swapshelf.llm.sliced_search import SlicedCodebook
from swapshelf.llm.vector_codes import decode_vectors, encode_vectors, train_codebooks
from tests.llm.corpus import collect_row_counts

COLUMNS = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float32()),
    "label": pa.int32(),
}
MAGNITUDES = [2, 100, 2**29, 2**61]


def table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(COLUMNS, row)) for row in rows], pa.schema(COLUMNS)
    )


def nearest(point, entries) -> tuple[int, int]:
    distances = (sum((a - b) ** 2 for a, b in zip(point, entry)) for entry in entries)
    return min((distance, index) for index, distance in enumerate(distances))


def reference_quantization(rows: list[dict]) -> Counter:
    valid_rows = []
    for row in rows:
        vector = row["embedding"]
        if (
            vector
            and len(vector) == 64
            and all(x is not None and math.isfinite(x) for x in vector)
        ):
            point = [math.floor(256 * x) for x in vector]
            subvectors = [point[i : i + 4] for i in range(0, 64, 4)]
            valid_rows.append((row["vec_id"], subvectors, row["label"]))
    valid_rows.sort(key=lambda row: (row[0] is None, row[:2]))
    codebooks = [
        [subvectors[i] for _, subvectors, _ in valid_rows[:64]] for i in range(16)
    ]
    for i, codebook in [*enumerate(codebooks)] * 2:
        assignments = [
            (nearest(subvectors[i], codebook)[1], subvectors[i])
            for _, subvectors, _ in valid_rows
        ]
        for index in range(len(codebook)):
            if members := [
                subvector for cluster, subvector in assignments if cluster == index
            ]:
                codebook[index] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
    serialized = ",".join(
        str(value) for codebook in codebooks for entry in codebook for value in entry
    )
    encoded_rows, error_by_label = [], Counter()
    for vec_id, subvectors, label in valid_rows:
        distances, code = zip(*map(nearest, subvectors, codebooks))
        encoded_rows.append((vec_id, bytes(code).hex(), sum(distances), label))
        error_by_label[label] += sum(distances)
    digest = sha256(serialized.encode()).hexdigest()
    return Counter(
        (
            vec_id,
            code,
            *(n if n < 2**63 else None for n in (error, error_by_label[label])),
            digest,
        )
        for vec_id, code, error, label in encoded_rows
    )


def generate_edge_case_vectors() -> list[tuple]:
    """Generate rows with frequent ties, invalid vectors, and one vector in a third of the rows."""
    rng = random.Random(1)
    vectors = [[rng.randint(-2, 2) / 200 for _ in range(64)] for _ in range(150)]
    rows = [
        (n - 9, vectors[n if n % 3 else 0], rng.choice([1, 2, None]))
        for n in range(150)
    ]
    invalid = [
        [value, *vectors[1][1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    rows += [
        (-20 - n, vector, 1)
        for n, vector in enumerate([None, [], [0.5] * 32, *invalid])
    ]
    rows += [rows[5], (rows[7][0], vectors[3], 3), (None, vectors[6], None)]
    return [*rows, (900, [1e6] * 64, 4), (901, [-1e15, 1e12] * 32, 5)]


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.integers(1, 200), st.integers(1, 5), st.sampled_from(MAGNITUDES), st.integers(0)
)
def test_nearest_neighbor_search_matches_brute_force(
    entries, dimensions, magnitude, seed
):
    values = np.random.default_rng(seed).integers(
        -magnitude, magnitude, (entries + 20, dimensions)
    )
    codebook, points = np.split(
        values.astype(object if magnitude > 2**30 else np.int64), [entries]
    )
    indices, distances = SlicedCodebook(codebook).nearest(points)
    expected = [nearest(point, codebook.tolist()) for point in points.tolist()]
    assert list(zip(distances.tolist(), indices.tolist())) == expected


def test_candidates_match_entries_within_chebyshev_radius():
    codebook, points = np.split(
        np.random.default_rng(0).integers(-9, 9, (130, 3)), [100]
    )
    radii = np.arange(len(points)) % 7
    masks = SlicedCodebook(codebook).candidates(points, radii)
    within_radius = np.abs(points[:, None] - codebook).max(axis=2) <= radii[:, None]
    assert masks.shape == (30, 2)
    assert (
        np.unpackbits(masks.view(np.uint8), 1, 100, "little") == within_radius
    ).all()


@pytest.mark.parametrize(
    "rows",
    [
        "sample",
        generate_edge_case_vectors(),
        generate_edge_case_vectors()[140:160],
        [(1, None, 1)],
        [],
    ],
)
def test_codes_match_reference_quantization(spark, exports, tmp_path, rows):
    sample_path = f"{exports['small']}/embeddings.parquet"
    vectors = pq.read_table(sample_path) if rows == "sample" else table(rows)
    (tmp_path / "embeddings.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            vectors[part::3], tmp_path / "embeddings.parquet" / f"{part}.parquet"
        )
    assert collect_row_counts(
        embedding_codes(spark, str(tmp_path))
    ) == reference_quantization(vectors.to_pylist())


def test_reconstruction_error_matches_reported_error(spark):
    vectors_df = spark.createDataFrame(table(generate_edge_case_vectors()[:150]))
    vectors_df = vectors_df.selectExpr(
        "*", "embedding AS point", "'mine' AS length", "0 AS Error"
    )
    codebooks = train_codebooks(vectors_df, parts=4, entries=70, passes=1)
    rows = decode_vectors(encode_vectors(vectors_df, codebooks), codebooks).collect()
    assert len(rows) == 150 and {row.length for row in rows} == {"mine"}
    for row in rows:
        original, decoded = (
            np.floor(256 * np.array(vector)) for vector in (row.point, row.embedding)
        )
        assert ((original - decoded) ** 2).sum() == row.error
    invalid_df = spark.createDataFrame(
        [(None,), (b"",), (b"\0",), (b"\0\0\0\xff",)], "code binary"
    )
    assert collect_row_counts(decode_vectors(invalid_df, codebooks), "embedding") == {
        (None,): 4
    }


def test_rejects_invalid_codebook_parameters(spark):
    vectors_df = spark.createDataFrame(table([(1, [0.5] * 10, 1)]))
    with pytest.raises(ValueError, match="equal parts"):
        train_codebooks(vectors_df)
    with pytest.raises(ValueError, match="one byte"):
        train_codebooks(vectors_df, parts=2, entries=257)
