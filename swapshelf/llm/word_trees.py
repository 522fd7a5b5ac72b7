"""Binary trees for hierarchical softmax over words that share a class (Morin and Bengio, 2005).

Each word is a leaf, and its probability within its class is the product of the branch probabilities
on its path. Tree depth, and hence the cost per word, grows logarithmically with vocabulary size.
"""

import numpy as np

# Number of hidden units that the trees take as input and add leaf embeddings to.
TREE_VECTOR_DIM = 8


class WordTrees:
    """Tree layout for words with the given `classes` and `counts`.

    Each class has a contiguous block of `nodes`, indexed like a binary heap. `leaves` maps each
    word to its node. Node 0 belongs to no tree and is the sentinel for words without a leaf.
    """

    def __init__(self, classes: np.ndarray, counts: np.ndarray, n_classes: int):
        order = np.argsort(classes, kind="stable")
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order)) - np.searchsorted(
            classes[order], classes[order]
        )
        self.depth = int(ranks.max(initial=0)).bit_length()
        self._block = 2 ** (self.depth + 1)
        self.nodes = n_classes * self._block
        self.leaves = classes * self._block + self._block // 2 + ranks

        # Use the log odds of the counts as biases, so an untrained tree predicts word frequencies.
        node_counts = np.full((n_classes, self._block), 1e-9)
        node_counts.flat[self.leaves] = counts
        biases = np.zeros(node_counts.shape, np.float32)
        for start in (2**level for level in reversed(range(self.depth))):
            left, right = (
                node_counts[:, 2 * start + side : 4 * start : 2] for side in (0, 1)
            )
            node_counts[:, start : 2 * start] = left + right
            biases[:, start : 2 * start] = np.log(right / left)
        self.biases = biases.ravel()

    def paths(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ancestor nodes and branch directions (1 for right), with one column per leaf."""
        heap_idx = leaves & self._block - 1
        children = heap_idx >> np.arange(self.depth)[:, None]
        return leaves - heap_idx + (children >> 1), (children & 1).astype(np.float32)
