"""A small neural network that predicts a masked word from its left and right context."""

from typing import NamedTuple

import numpy as np

from swapshelf.llm.word_trees import TREE_VECTOR_DIM, WordTrees

# Two-level softmax, over groups and then within the group: 64 terms instead of 1,024.
BRANCHES = 32
CLASSES = BRANCHES**2
# Padding class for context positions beyond either end of a text.
BOUNDARY_CLASS = CLASSES
HIDDEN_DIM = 32
# A token packs the word's class into this many low bits, and its leaf (if any) into the high bits.
CLASS_BITS = BOUNDARY_CLASS.bit_length()

# Clipping bounds that keep the exponential of every logit from overflowing float32.
_MAX_WEIGHT, _MAX_ODDS = 2.0, 60.0


class Gradient(NamedTuple):
    """Dense gradient of `weights`, and sparse gradient of `vectors` at `nodes` (may repeat)."""

    weights: np.ndarray
    nodes: np.ndarray
    vectors: np.ndarray


class WindowNetwork:
    """Sums per-position class embeddings into a tanh layer, followed by a two-level softmax.

    Words that share a class are predicted by that class's tree, and a context word with a leaf adds
    its leaf embedding. The output biases are corpus log frequencies, so an untrained network is the
    unigram model and training learns only the contribution of the context.

    `weights` stacks the group output rows, the class output rows and then the embeddings. `vectors`
    has one row per tree node: output weights for internal nodes and embeddings for leaves.
    """

    def __init__(
        self, class_counts: np.ndarray, trees: WordTrees, radius: int, seed: int = 0
    ):
        self.radius = radius
        self._trees = trees
        rng = np.random.default_rng(seed)
        smoothed = (class_counts + 1e-3).reshape(BRANCHES, BRANCHES)
        priors = smoothed.sum(1) / smoothed.sum(), smoothed / smoothed.sum(
            1, keepdims=True
        )
        self._biases = np.log(np.broadcast_arrays(*priors)).astype(np.float32)
        self._cells = np.arange((CLASSES + 1) * HIDDEN_DIM // 2).reshape(
            CLASSES + 1, -1
        )
        self._first_rows = (
            BRANCHES + CLASSES + np.arange(2 * radius)[:, None] * (CLASSES + 1)
        )
        embeddings = rng.normal(0, 0.1, (2 * radius * (CLASSES + 1), HIDDEN_DIM))
        output_weights = np.zeros((BRANCHES + CLASSES, HIDDEN_DIM))
        self.weights = np.vstack([output_weights, embeddings]).astype(np.float32)
        self.vectors = np.zeros((trees.nodes, TREE_VECTOR_DIM), np.float32)
        self.vectors[trees.leaves] = rng.normal(
            0, 0.1, (len(trees.leaves), TREE_VECTOR_DIM)
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's log probability given its `contexts` column, in text order."""
        order, groups = _sort_by_group(_parts(targets)[0])
        context_classes, context_leaves = _parts(contexts.take(order, axis=1))
        targets, leaves = _parts(targets[order])
        hidden, logits = self._forward(context_classes, context_leaves, targets, groups)
        target_logits = logits.take(_target_logit_indices(targets))
        log_probs = np.empty(len(targets))
        log_probs[order] = (
            target_logits - np.log(totals(np.exp(logits, out=logits)))
        ).sum(axis=0)
        leaf_idx = np.flatnonzero(leaves > 0)
        _, is_right, _, log_odds = self._descend(
            leaves[leaf_idx], hidden[leaf_idx, :TREE_VECTOR_DIM]
        )
        log_probs[order[leaf_idx]] -= np.log1p(
            np.exp(log_odds * (1 - 2 * is_right))
        ).sum(axis=0)
        return log_probs

    def gradient(self, contexts: np.ndarray, targets: np.ndarray) -> Gradient:
        """Return the gradient of the summed `log_probabilities`."""
        order, groups = _sort_by_group(_parts(targets)[0])
        context_classes, context_leaves = _parts(contexts.take(order, axis=1))
        targets, leaves = _parts(targets[order])
        hidden, logits = self._forward(context_classes, context_leaves, targets, groups)
        d_logits = np.exp(logits, out=logits)
        d_logits *= (-1 / totals(d_logits))[:, :, None]
        d_logits.ravel()[_target_logit_indices(targets)] += 1

        d_weights = np.zeros_like(self.weights)
        d_weights[:BRANCHES] = d_logits[0].T @ hidden
        d_hidden = d_logits[0] @ self.weights[:BRANCHES]
        for target_rows, weight_rows in groups:
            d_class_logits = d_logits[1, target_rows]
            d_class_logits.T.dot(hidden[target_rows], out=d_weights[weight_rows])
            d_hidden[target_rows] += d_class_logits.dot(self.weights[weight_rows])

        leaf_idx = np.flatnonzero(leaves > 0)
        tree_inputs = hidden[leaf_idx, :TREE_VECTOR_DIM]
        nodes, is_right, vectors, log_odds = self._descend(
            leaves[leaf_idx], tree_inputs
        )
        d_log_odds = repeat_per_unit(is_right - 1 / (1 + np.exp(-log_odds)))
        d_hidden[leaf_idx, :TREE_VECTOR_DIM] += np.multiply(
            vectors, d_log_odds, out=vectors
        ).sum(axis=0)
        d_nodes = np.multiply(d_log_odds, tree_inputs, out=d_log_odds).reshape(
            -1, TREE_VECTOR_DIM
        )

        d_hidden *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        d_embeddings = _as_complex(d_weights[BRANCHES + CLASSES :]).reshape(
            len(context_classes), -1
        )
        for table, classes in zip(d_embeddings, context_classes):
            np.add.at(
                table,
                self._cells.take(classes, axis=0).ravel(),
                _as_complex(d_hidden).ravel(),
            )
        context_leaf_idx = np.flatnonzero(context_leaves > 0)
        d_leaves = d_hidden[:, :TREE_VECTOR_DIM].take(
            context_leaf_idx, axis=0, mode="wrap"
        )
        nodes_to_update = np.concatenate(
            [nodes.ravel(), context_leaves.take(context_leaf_idx)]
        )
        return Gradient(d_weights, nodes_to_update, np.concatenate([d_nodes, d_leaves]))

    def move(self, update: np.ndarray) -> None:
        self.weights += update
        self.weights.clip(-_MAX_WEIGHT, _MAX_WEIGHT, out=self.weights)

    def move_vectors(self, nodes: np.ndarray, updates: np.ndarray) -> None:
        """Add `updates` to the vectors of `nodes`, accumulating over duplicate nodes."""
        for column, column_updates in zip(
            _as_complex(self.vectors).T, _as_complex(updates).T
        ):
            np.add.at(column, nodes, column_updates)

    def _descend(
        self, leaves: np.ndarray, inputs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the nodes, directions, vectors and right-branch log odds on each leaf's path."""
        nodes, is_right = self._trees.paths(leaves)
        vectors = self.vectors.take(nodes, axis=0)
        log_odds = totals(vectors * inputs) + self._trees.biases.take(nodes)
        return nodes, is_right, vectors, log_odds.clip(-_MAX_ODDS, _MAX_ODDS)

    def _forward(
        self,
        context_classes: np.ndarray,
        leaves: np.ndarray,
        targets: np.ndarray,
        groups: list,
    ) -> tuple[np.ndarray, np.ndarray]:
        embedding_rows = context_classes + self._first_rows
        hidden = self.weights.take(embedding_rows[0], axis=0)
        for position_rows in embedding_rows[1:]:
            hidden += self.weights.take(position_rows, axis=0)
        hidden[:, :TREE_VECTOR_DIM] += self.vectors.take(leaves, axis=0).sum(axis=0)
        np.tanh(hidden, out=hidden)
        logits = np.empty((2, len(hidden), BRANCHES), np.float32)
        hidden.dot(self.weights[:BRANCHES].T, out=logits[0])
        for target_rows, weight_rows in groups:
            hidden[target_rows].dot(
                self.weights[weight_rows].T, out=logits[1, target_rows]
            )
        logits += self._biases.take(targets // BRANCHES, axis=1)
        return hidden, logits


def repeat_per_unit(factors: np.ndarray) -> np.ndarray:
    """Repeat each factor `TREE_VECTOR_DIM` times, as broadcasting over a short axis is slow."""
    return factors.repeat(TREE_VECTOR_DIM).reshape(*factors.shape, TREE_VECTOR_DIM)


def _parts(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tokens & 2**CLASS_BITS - 1, tokens >> CLASS_BITS


def _as_complex(matrix: np.ndarray) -> np.ndarray:
    """View pairs of floats as complex numbers, which halves the work of a scatter-add."""
    return matrix.astype(np.float32, copy=False).view(np.complex64)


def _sort_by_group(targets: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return the indices that sort targets by group, and each group's target and weight slices."""
    group_ids = (targets // BRANCHES).astype(np.uint8)
    offsets = [0, *np.bincount(group_ids).cumsum().tolist()]
    groups = [
        (slice(start, stop), slice((group + 1) * BRANCHES, (group + 2) * BRANCHES))
        for group, (start, stop) in enumerate(zip(offsets, offsets[1:]))
        if start < stop
    ]
    return np.argsort(group_ids, kind="stable"), groups


def _target_logit_indices(targets: np.ndarray) -> tuple:
    """Return the flat indices of each target's group logit and within-group logit."""
    rows = np.arange(2 * len(targets)).reshape(2, -1)
    return rows * BRANCHES + np.divmod(targets, BRANCHES)


def totals(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis. For a short axis, a matrix product is faster than `sum`."""
    return values @ np.ones(values.shape[-1], np.float32)
