"""Topic modelling of comments with latent Dirichlet allocation."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, posexplode

from swapshelf.functions.text import words
from swapshelf.models.dirichlet import fit_topics, with_topic_shares
from swapshelf.operators.frames import aggregate, get_shuffle_partitions, top_per_group
from swapshelf.sources.exchange import Exchange, empty_frame
from swapshelf.sources.scratch import materialize, materialize_with_metric

PASSES = 15
TOPIC_LABEL_WORDS = 8

_TOPIC_MIXTURE_SCHEMA = "id_books bigint, topic int, comments bigint, share double"


def compute_topic_mixtures(
    db: Exchange,
    num_topics: int,
    num_buckets: int = 2**15,
    doc_freq_ratio: float = 0.02,
    seed: int = 1,
) -> DataFrame:
    """Return each commented title's `share` of every topic, averaged over comments with tokens.

    A title whose comments have no tokens gets a uniform distribution. Each iteration uses every
    comment. Words are hashed into `num_buckets` buckets to bound the model size. Words that occur
    in more than `doc_freq_ratio` of the comments carry little topic information and are
    down-weighted proportionally.
    """
    comments = db.comments.select(
        "id", "id_books", words("user_comment").alias("tokens")
    )
    corpus, doc_count = materialize_with_metric(
        comments.where("size(tokens) > 0").repartition(
            get_shuffle_partitions(comments), "id"
        )
    )
    mixtures = empty_frame(db.spark, _TOPIC_MIXTURE_SCHEMA)
    labels = [""] * num_topics
    if doc_count:
        vocabulary = materialize(_build_vocabulary(corpus, num_buckets))
        weights = _word_weights(vocabulary, num_buckets, doc_freq_ratio * doc_count)
        terms = f"transform(tokens, word -> pmod(hash(word), {num_buckets})) AS terms"
        documents = materialize(corpus.selectExpr("id_books", terms))
        counts = fit_topics(documents, weights, num_topics, PASSES, seed)
        shares = with_topic_shares(documents, counts, weights).selectExpr(
            "id_books", "posexplode(shares) AS (topic, share)"
        )
        mixtures = aggregate(
            shares, ["id_books", "topic"], comments="count(*)", share="avg(share)"
        )
        labels = _build_topic_labels(vocabulary, counts)
    return (
        db.books.selectExpr("id AS id_books", "name_book")
        .join(db.comments.select("id_books").distinct(), "id_books", "semi")
        .select("*", posexplode(lit(labels)).alias("topic", "top_words"))
        .join(mixtures, ["id_books", "topic"], "left")
        .fillna({"comments": 0, "share": 1 / num_topics})
        .select("id_books", "name_book", "comments", "topic", "top_words", "share")
    )


def _build_vocabulary(corpus: DataFrame, num_buckets: int) -> DataFrame:
    """Return each `word` with its document frequency (`comments`) and hash `bucket`."""
    tokens = corpus.selectExpr("explode(array_distinct(tokens)) AS word")
    doc_freqs = aggregate(tokens, ["word"], comments="count(*)")
    return doc_freqs.selectExpr("*", f"pmod(hash(word), {num_buckets}) AS bucket")


def _word_weights(
    vocabulary: DataFrame, num_buckets: int, doc_freq_threshold: float
) -> np.ndarray:
    """Compute a weight per non-empty bucket, normalised to a frequency-weighted mean of 1."""
    totals = aggregate(vocabulary, ["bucket"], comments="sum(comments)").toArrow()
    counts = np.bincount(totals["bucket"], totals["comments"], num_buckets)
    weights = (counts > 0) * doc_freq_threshold / np.maximum(counts, doc_freq_threshold)
    return weights / np.average(weights, weights=counts)


def _build_topic_labels(vocabulary: DataFrame, counts: np.ndarray) -> list[str]:
    """Label each topic with the most frequent word from each of its most distinctive buckets."""
    term_probs = counts / counts.sum(axis=0)
    relevance = term_probs * np.log(term_probs / term_probs.mean(axis=1, keepdims=True))
    top_buckets = np.argsort(-relevance, axis=0)[:TOPIC_LABEL_WORDS].T
    candidates = vocabulary.where(col("bucket").isin(top_buckets.ravel().tolist()))
    top_words = top_per_group(candidates, ["bucket"], [desc("comments"), "word"], 1)
    word_by_bucket = dict(top_words.select("bucket", "word").collect())
    return [
        ", ".join(
            word_by_bucket[bucket] for bucket in topic if bucket in word_by_bucket
        )
        for topic in top_buckets
    ]
