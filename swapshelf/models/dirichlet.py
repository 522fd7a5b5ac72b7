"""Latent Dirichlet allocation by batch variational EM (Blei, Ng and Jordan, 2003).

MLlib's online optimizer trains on random samples, and its EM optimizer shuffles the corpus in every
iteration. Here each iteration processes every document within its partition. Tasks accumulate
expected term-topic counts, and only those partial aggregates are shuffled.

A document is a row with `terms`, an array of zero-based vocabulary indices.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, explode

from swapshelf.operators.frames import aggregate
from swapshelf.operators.tasks import portable

STEPS_PER_DOCUMENT = 12
DOCUMENTS_PER_BATCH = 512


def fit_topics(
    documents: DataFrame,
    weights: np.ndarray,
    num_topics: int,
    num_iterations: int,
    seed: int,
) -> np.ndarray:
    """Fit the model and return expected term-topic counts, weighting each term by `weights`.

    Terms absent from the corpus should have weight 0, or their priors can dominate a small corpus.
    """
    counts = np.random.default_rng(seed).gamma(100, 0.01, (len(weights), num_topics))
    sums_sql = ", ".join(f"sum(counts[{topic}])" for topic in range(num_topics))
    for _ in range(num_iterations):
        model = _broadcast_model(documents, counts, weights)
        e_step = partial(portable(_expected_counts), model)
        partials = documents.select("terms").mapInArrow(
            e_step, "term long, counts array<double>"
        )
        totals = aggregate(partials, ["term"], counts=f"array({sums_sql})").toArrow()
        model.destroy()
        counts = np.full(counts.shape, 1 / num_topics)
        expected = totals["counts"].combine_chunks().flatten().to_numpy()
        counts[totals["term"].to_numpy()] += expected.reshape(-1, num_topics)
    return counts


def with_topic_shares(
    documents: DataFrame, counts: np.ndarray, weights: np.ndarray
) -> DataFrame:
    """Add `shares`, each document's topic distribution, which sums to 1."""
    model = _broadcast_model(documents, counts, weights)
    infer = portable(_infer)

    def infer_topic_shares(terms: pa.Array) -> pa.Array:
        mixtures = np.vstack(
            [batch_mixtures for batch_mixtures, _, _ in infer(*model.value, terms)]
        )
        return _to_list_array(mixtures / mixtures.sum(axis=1, keepdims=True))

    # Wrap the UDF in a generator so that predicate pushdown cannot duplicate the call.
    shares_col = arrow_udf(infer_topic_shares, "array<double>")("terms")
    return documents.select("*", explode(array(shares_col)).alias("shares"))


def _broadcast_model(
    documents: DataFrame, counts: np.ndarray, weights: np.ndarray
) -> Broadcast:
    affinity = (
        np.exp(_digamma(counts) - _digamma(counts[weights > 0].sum(axis=0))) + 1e-100
    )
    return documents.sparkSession.sparkContext.broadcast((affinity, weights))


def _expected_counts(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    affinity, weights = model.value
    counts = np.zeros(affinity.T.shape)
    for batch in batches:
        for _, terms, expected in _infer(affinity, weights, batch["terms"]):
            counts += [
                np.bincount(terms, topic_counts, len(weights))
                for topic_counts in expected
            ]
    seen_terms = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"term": seen_terms, "counts": _to_list_array(counts.T[seen_terms])}
    )


def _infer(
    affinity: np.ndarray, weights: np.ndarray, documents: pa.Array
) -> Iterator[tuple]:
    """Yield topic mixtures, terms and each token's expected topic counts, batch by batch.

    Every document must have at least one term.
    """
    num_topics = affinity.shape[1]
    for start in range(0, len(documents), DOCUMENTS_PER_BATCH):
        batch = documents[start : start + DOCUMENTS_PER_BATCH]
        terms = batch.flatten().to_numpy()
        sizes = batch.value_lengths().to_numpy()
        term_affinity = affinity[terms].T.copy()
        mixtures = np.ones((num_topics, len(batch)))
        for _ in range(STEPS_PER_DOCUMENT):
            expected = (
                np.repeat(np.exp(_digamma(mixtures)), sizes, axis=1) * term_affinity
            )
            expected *= weights[terms] / expected.sum(axis=0)
            mixtures = 1 / num_topics + np.add.reduceat(
                expected, np.cumsum(sizes) - sizes, axis=1
            )
        yield mixtures.T, terms, expected


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma using the asymptotic series at x + 4 and the recurrence relation."""
    shifted = x + 4
    series = (
        np.log(shifted) - 1 / (2 * shifted) - (1 - 0.1 / shifted**2) / (12 * shifted**2)
    )
    return series - sum(1 / (x + step) for step in range(4))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )
