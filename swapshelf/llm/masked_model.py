"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn, and a `WindowNetwork` predicts it from its left and right context. The
most frequent words get dedicated classes, and the rest are hashed into shared classes. Within a
shared class, every frequent word has its own leaf in a tree that grows with the vocabulary. A rare
word's probability within its class is proportional to its exact corpus count. The vocabulary size
is therefore unbounded: frequent words are broadcast, and rare words are looked up with a join.
"""

from collections.abc import Callable, Iterator
from copy import deepcopy
from functools import partial
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, pmod

from swapshelf.llm.batches import (
    SLICE_BYTES,
    share,
    iter_text_slices,
    with_computed_columns,
)
from swapshelf.llm.frames import ColumnScope, adaptive_left_join
from swapshelf.llm.window_network import (
    CLASS_BITS,
    CLASSES,
    BOUNDARY_CLASS,
    WindowNetwork,
    repeat_per_unit,
    totals,
)
from swapshelf.llm.word_trees import TREE_VECTOR_DIM, WordTrees
from swapshelf.llm.words import Words, unicode_alphabet
from swapshelf.operators.frames import aggregate
from swapshelf.sources.scratch import materialize, materialize_with_metric

SHARED_CLASSES = 256

# A word is frequent if its relative frequency is at least 1 / MAX_FREQUENT_WORDS. This caps the
# broadcast at that many words and leaves no hot join key among the rare words.
MAX_FREQUENT_WORDS = 2**21

# Pseudo-count for words not seen in the training corpus.
UNSEEN_COUNT = 0.5

# Number of words a task buffers before pre-aggregating, so that it returns fewer rows to Spark.
COUNTED_WORDS = 2**21

# Target number of words per shard. Each shard trains one replica of the network.
SHARD_WORDS = 2**22
# Duplicates of a text are spread across shards when their total size exceeds this limit.
MAX_COPIED_BYTES = 2**22

BATCH_WORDS = 2048
LEARNING_RATE = 0.1
# A tree node is updated far less often than a class, and its whole vector shares one step size.
TREE_LEARNING_RATE = 0.2
# Updates are quantised to multiples of this value, so that their sum is order-independent.
_RESOLUTION = 2.0**-12


class Lexicon:
    """Maps every word to a class, and frequent words in shared classes to tree leaves."""

    def __init__(
        self, words: np.ndarray, counts: np.ndarray, counts_by_hash: np.ndarray
    ):
        order = np.lexsort([words, -counts])
        words = words[order]
        counts = counts[order]
        top = slice(CLASSES - SHARED_CLASSES)
        self.alphabet = unicode_alphabet()
        self._index = pd.Index(words)
        self.class_counts = np.zeros(CLASSES)
        self.class_counts[:SHARED_CLASSES] = counts_by_hash
        np.subtract.at(self.class_counts, words[top] % SHARED_CLASSES, counts[top])
        self.class_counts[SHARED_CLASSES:][: len(counts)] = counts[top]

        shared_classes = words[top.stop :] % SHARED_CLASSES
        leaf_counts = counts[top.stop :]
        self.trees = WordTrees(shared_classes, leaf_counts, SHARED_CLASSES)
        tree_counts = np.bincount(shared_classes, leaf_counts, SHARED_CLASSES)
        dedicated_classes = SHARED_CLASSES + np.arange(len(words[top]))
        self._tokens = np.concatenate(
            [dedicated_classes, self.trees.leaves << CLASS_BITS | shared_classes, [0]]
        )
        self._log_counts = np.log(
            np.concatenate([counts[top], tree_counts[shared_classes], [1]])
        )

    def classify(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token and frequency rank. Rare words have rank -1."""
        hashes = words.hashes.view(np.int64)
        ranks = self._index.get_indexer(hashes)
        return np.where(ranks < 0, hashes % SHARED_CLASSES, self._tokens[ranks]), ranks

    def log_shares(self, tokens: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the log-probability of each word's tree within its class. Rare words count as 1."""
        log_class_counts = np.log(np.maximum(self.class_counts, 1))
        return self._log_counts[ranks] - log_class_counts[tokens & 2**CLASS_BITS - 1]


class MaskedModel(NamedTuple):
    lexicon: Lexicon
    network: WindowNetwork
    word_counts: DataFrame


def train_masked_model(
    documents: DataFrame, radius: int = 2, averagings: int = 3, seed: int = 0
) -> MaskedModel:
    """Count the words in the `text` column and train the network on all of them for one epoch.

    Every word is masked once and predicted from the `radius` words on either side within the same
    text. Texts are hash-partitioned into shards, which are processed in `averagings` rounds. In
    each round, every shard trains a replica of the network with AdaGrad, and Spark averages the
    updates weighted by batch count. The model therefore depends only on the texts and settings, not
    on the file layout. Duplicate texts count once per occurrence; null and empty texts are ignored.
    """
    spark = documents.sparkSession
    texts = ColumnScope(documents, "text").rows.select("text")
    count_fn = partial(_count_words, share(spark, unicode_alphabet()))
    partial_counts = texts.mapInArrow(count_fn, "word long, count long")
    word_counts, total_words = materialize_with_metric(
        aggregate(partial_counts, ["word"], count="sum(count)"), "sum(count)"
    )
    lexicon = _build_lexicon(word_counts, total_words)
    network = WindowNetwork(lexicon.class_counts, lexicon.trees, radius, seed)
    shards_per_round = total_words // (SHARD_WORDS * max(averagings, 1)) + 1
    sharded_texts = _assign_shards(texts, shards_per_round * max(averagings, 1))
    for round_index in range(averagings):
        train_fn = partial(_train_replica, share(spark, (lexicon, network)), seed)
        round_texts = (
            sharded_texts.where(f"shard DIV {shards_per_round} = {round_index}")
            .repartitionById(shards_per_round, expr(f"int(shard % {shards_per_round})"))
            .sortWithinPartitions("draw", "text")
        )
        _apply_averaged_updates(
            network,
            round_texts.mapInArrow(train_fn, "row long, batches long, step array<int>"),
        )
    return MaskedModel(lexicon, network, word_counts)


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Replace `text` with `n_tokens`, `log_likelihood` and `perplexity`.

    Tokens are the words of the whole text, ignoring case and punctuation. `log_likelihood` sums
    their conditional natural log-probabilities; `perplexity` is exp(-log_likelihood / n_tokens).

    Returns one row per input row, so empty input gives empty output. Identical texts get the same
    score up to rounding. A text that is null or has no words gets 0 tokens, log-likelihood 0 and a
    null perplexity. Task memory is proportional to the task's longest text. Other columns pass
    through, unless an added column of the same name overwrites them.
    """
    scope = ColumnScope(documents, "text")
    score_fn = partial(
        _score_texts, share(documents.sparkSession, (model.lexicon, model.network))
    )
    score_schema = "n_tokens long, known double, rare array<long>"
    scored = with_computed_columns(scope.rows, score_fn, score_schema, "text")
    scored = materialize(
        scored.withColumns({"text": lit(""), "row": monotonically_increasing_id()})
    )
    rare_words = scored.selectExpr("row", "explode(rare) AS word").join(
        model.word_counts, "word", "left"
    )
    scaled_log_count = (
        f"bigint(rint(1e6 * ln(coalesce(double(count), {UNSEEN_COUNT}))))"
    )
    rare_scores = aggregate(rare_words, ["row"], rest=f"sum({scaled_log_count}) / 1e6")
    final_scores = scored.join(rare_scores, "row", "left").selectExpr(
        "*",
        "known + coalesce(rest, 0) AS log_likelihood",
        "exp(-try_divide(log_likelihood, n_tokens)) AS perplexity",
    )
    return scope.result(final_scores, "n_tokens", "log_likelihood", "perplexity").drop(
        "text"
    )


def _count_words(
    alphabet: Callable[[], np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_words = [], 0
    for batch in batches:
        for (texts,) in iter_text_slices(batch["text"]):
            buffer.append(Words(texts, alphabet()).hashes.view(np.int64))
            if (buffered_words := buffered_words + len(buffer[-1])) >= COUNTED_WORDS:
                yield _build_count_batch(buffer)
                buffer, buffered_words = [], 0
    if buffer:
        yield _build_count_batch(buffer)


def _build_count_batch(hashes: list[np.ndarray]) -> pa.RecordBatch:
    words, counts = np.unique(np.concatenate(hashes), return_counts=True)
    return pa.record_batch({"word": words, "count": counts})


def _assign_shards(texts: DataFrame, num_shards: int) -> DataFrame:
    """Add each text's hash (`draw`), its `shard` and its repeat count in that shard (`times`)."""
    hashed = texts.where("text <> ''").selectExpr("text", "xxhash64(text) AS draw")
    duplicate_sizes = aggregate(
        hashed, ["draw"], copied="(count(*) - 1) * max(octet_length(text))"
    )
    hot_keys, num_hot_keys = materialize_with_metric(
        duplicate_sizes.where(f"copied > {MAX_COPIED_BYTES}")
    )
    columns = ("text", "draw", f"pmod(draw, {num_shards}) AS shard", "1L AS times")
    if not num_hot_keys:
        return hashed.selectExpr(*columns)
    flagged = adaptive_left_join(hashed, hot_keys, "draw")
    copy_counts = aggregate(
        flagged.where("copied IS NOT NULL"), ["text", "draw"], copies="count(*)"
    )
    salted = materialize(copy_counts).selectExpr(
        "*", f"explode(sequence(1, least(copies, {num_shards}))) n"
    )
    rebalanced = salted.selectExpr(
        "text",
        "draw",
        f"(pmod(draw, {num_shards}) + n) % {num_shards}",
        f"1 + (copies - n) DIV {num_shards}",
    )
    return flagged.where("copied IS NULL").selectExpr(*columns).union(rebalanced)


def _iter_shard_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
    """Yield a shard's texts in slices that are independent of Spark's batch boundaries."""
    buffer, buffered_chars = [], 0
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], batch["times"]):
            for text in chain.from_iterable(map(repeat, *text_slice)):
                buffer.append(text)
                if (buffered_chars := buffered_chars + len(text)) >= SLICE_BYTES:
                    yield buffer
                    buffer, buffered_chars = [], 0
    yield buffer


def _build_lexicon(word_counts: DataFrame, total: int) -> Lexicon:
    frequent = word_counts.where(
        col("count") >= -(-total // MAX_FREQUENT_WORDS)
    ).toArrow()
    counts_by_hash = np.zeros(SHARED_CLASSES)
    shared_class = pmod("word", lit(SHARED_CLASSES))
    for class_id, count in word_counts.groupBy(shared_class).sum("count").collect():
        counts_by_hash[class_id] = count
    return Lexicon(
        frequent["word"].to_numpy(), frequent["count"].to_numpy(), counts_by_hash
    )


def _iter_masked_batches(
    words: Words, tokens: np.ndarray, masked_indices: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of context and target tokens. Context windows never cross text boundaries."""
    positions = np.arange(len(tokens)) + radius * (words.owner + 1)
    padded = np.full(len(tokens) + radius * (len(words.counts) + 1), BOUNDARY_CLASS)
    padded[positions] = tokens
    context_offsets = np.delete(np.arange(-radius, radius + 1), radius)[:, None]
    for start in range(0, len(masked_indices), BATCH_WORDS):
        indices = masked_indices[start : start + BATCH_WORDS]
        yield padded.take(positions.take(indices) + context_offsets), tokens.take(
            indices
        )


def _train_replica(
    shared: Callable[[], tuple], seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lexicon, initial = shared()
    network = deepcopy(initial)
    num_steps = 0
    rng = np.random.default_rng(seed)
    grad_sq_sums = np.ones_like(initial.weights)
    node_grad_sq_sums = np.ones(len(initial.vectors), np.float32)
    buffer = np.empty_like(grad_sq_sums)
    for texts in _iter_shard_slices(batches):
        words = Words(texts, lexicon.alphabet)
        tokens = lexicon.classify(words)[0]
        for batch in _iter_masked_batches(
            words, tokens, rng.permutation(len(tokens)), network.radius
        ):
            grad, nodes, node_grads = network.gradient(*batch)
            grad_sq_sums += np.square(grad, out=buffer)
            grad *= LEARNING_RATE
            grad /= np.sqrt(grad_sq_sums, out=buffer)
            network.move(grad)
            np.add.at(node_grad_sq_sums, nodes, totals(np.square(node_grads)))
            node_grads *= repeat_per_unit(
                TREE_LEARNING_RATE / np.sqrt(node_grad_sq_sums.take(nodes))
            )
            network.move_vectors(nodes, node_grads)
            num_steps += 1
    if num_steps:
        deltas = [network.weights - initial.weights, network.vectors - initial.vectors]
        step = np.vstack([delta.reshape(-1, TREE_VECTOR_DIM) for delta in deltas])
        rows = np.flatnonzero(step.any(axis=1))
        step = np.rint(step[rows] / _RESOLUTION).astype(np.int32)
        step_column = pa.ListArray.from_arrays(
            np.arange(0, step.size + 1, TREE_VECTOR_DIM), step.ravel()
        )
        yield pa.record_batch(
            {"row": rows, "batches": np.full_like(rows, num_steps), "step": step_column}
        )


def _apply_averaged_updates(network: WindowNetwork, updates: DataFrame) -> None:
    """Average the replicas' updates, weighted by batch count, and apply them to `network`.

    Update rows hold the weights in chunks of `TREE_VECTOR_DIM`, followed by the tree node vectors.
    """
    mean_exprs = (
        f"float(sum(batches * step[{i}]) / sum(batches))"
        for i in range(TREE_VECTOR_DIM)
    )
    averaged = aggregate(
        updates, ["row"], step=f"array({', '.join(mean_exprs)})"
    ).toArrow()
    first_node_row = network.weights.size // TREE_VECTOR_DIM
    step = np.zeros(
        (first_node_row + len(network.vectors), TREE_VECTOR_DIM), np.float32
    )
    values = averaged["step"].combine_chunks().flatten().to_numpy()
    step[averaged["row"].to_numpy()] = _RESOLUTION * values.reshape(-1, TREE_VECTOR_DIM)
    network.move(step[:first_node_row].reshape(network.weights.shape))
    network.vectors += step[first_node_row:]


def _score_texts(shared: Callable[[], tuple], texts: list[str]) -> list:
    lexicon, network = shared()
    words = Words(texts, lexicon.alphabet)
    tokens, ranks = lexicon.classify(words)
    batches = _iter_masked_batches(
        words, tokens, np.arange(len(tokens)), network.radius
    )
    log_probs = np.concatenate(
        [[], *(network.log_probabilities(*batch) for batch in batches)]
    )
    partial_scores = np.bincount(
        words.owner, log_probs + lexicon.log_shares(tokens, ranks), len(texts)
    )
    rare_indices = np.flatnonzero(ranks < 0)
    offsets = np.searchsorted(rare_indices, words.first)
    return [
        words.counts,
        partial_scores,
        pa.ListArray.from_arrays(offsets, words.hashes[rare_indices].view(np.int64)),
    ]
