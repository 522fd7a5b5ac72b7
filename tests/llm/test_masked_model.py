import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from swapshelf.llm import masked_model
from swapshelf.llm.jobs import pseudo_likelihoods
from swapshelf.llm.masked_model import score_documents, train_masked_model
from swapshelf.llm.window_network import (
    CLASS_BITS,
    CLASSES,
    BOUNDARY_CLASS,
    WindowNetwork,
)
from swapshelf.llm.word_trees import WordTrees
from swapshelf.llm.words import Words, unicode_alphabet
from tests.llm.corpus import collect_column_by_doc_id, numbered, generate_text


def make_random_network() -> tuple[WindowNetwork, np.ndarray]:
    """Return a random network and all its tokens, with 40 words in the first three classes."""
    rng = np.random.default_rng(1)
    word_classes = np.arange(40) % 3
    trees = WordTrees(word_classes, rng.integers(1, 9, size=40), 3)
    network = WindowNetwork(rng.integers(100, size=CLASSES), trees, radius=2)
    network.move(rng.normal(0, 0.3, network.weights.shape))
    network.vectors[1:] += rng.normal(0, 0.3, network.vectors[1:].shape)
    return network, np.concatenate(
        [trees.leaves << CLASS_BITS | word_classes, np.arange(3, CLASSES)]
    )


def test_token_probabilities_sum_to_one():
    network, tokens = make_random_network()
    contexts = np.tile(tokens[38:42, None], len(tokens))
    probabilities = np.exp(network.log_probabilities(contexts, tokens[::-1]))
    assert probabilities.sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("reach, tree_reach", [(1e-3, 0), (0, 1e-2), (1e-3, 1e-3)])
def test_gradient_matches_finite_differences(reach, tree_reach):
    (network, tokens), rng = make_random_network(), np.random.default_rng(2)
    batch = rng.choice(tokens[30:50], (4, 200)), np.append(
        tokens[:40], rng.choice(tokens, 160)
    )
    nodes = np.arange(1, len(network.vectors))
    for _ in range(3):
        weight_step = rng.normal(0, reach, network.weights.shape)
        vector_step = rng.normal(0, tree_reach, network.vectors.shape)
        gradient = network.gradient(*batch)
        log_likelihoods = []
        slope = (gradient.weights * weight_step).sum() + (
            gradient.vectors * vector_step[gradient.nodes]
        ).sum()
        for factor in (1, -2):
            network.move(factor * weight_step)
            network.move_vectors(nodes, factor * vector_step[nodes])
            log_likelihoods.append(network.log_probabilities(*batch).sum())
        assert (log_likelihoods[0] - log_likelihoods[1]) / 2 == pytest.approx(
            slope, 0.02
        )


@pytest.mark.parametrize("frequent", [1000, 4000])
def test_untrained_model_scores_match_exact_unigram_frequencies(
    spark, monkeypatch, frequent
):
    monkeypatch.setattr(masked_model, "MAX_FREQUENT_WORDS", frequent)
    texts = [generate_text(seed, 300) for seed in range(40)]
    counts = Counter(" ".join(texts).split())
    documents = numbered(spark, texts)
    scores = score_documents(documents, train_masked_model(documents, averagings=0))
    expected = [
        sum(math.log(counts[word] / 12_000) for word in text.split()) for text in texts
    ]
    assert collect_column_by_doc_id(scores, "log_likelihood") == pytest.approx(
        expected, rel=1e-4
    )


def test_partial_word_counts_sum_to_exact_totals(monkeypatch):
    monkeypatch.setattr(masked_model, "COUNTED_WORDS", 500)
    texts = [generate_text(seed, 300) for seed in range(5)]
    alphabet = unicode_alphabet()
    batches = [pa.record_batch({"text": [text, None]}) for text in texts]
    blocks = list(masked_model._count_words(lambda: alphabet, batches))
    counts = Counter()
    for block in blocks:
        counts.update(dict(zip(*block.to_pydict().values())))
    assert len(blocks) == 3 and counts == Counter(
        Words(texts, alphabet).hashes.view(int).tolist()
    )


def test_training_uses_each_context_window_once(spark, monkeypatch):
    texts = [generate_text(seed, size) for seed, size in enumerate([1, 3, 40, 5000])]
    lexicon, network, _ = train_masked_model(numbered(spark, texts), averagings=0)
    expected = Counter()
    actual = Counter()
    original_gradient = WindowNetwork.gradient
    for text in texts:
        padded = [
            BOUNDARY_CLASS,
            BOUNDARY_CLASS,
            *lexicon.classify(Words([text], lexicon.alphabet))[0],
            BOUNDARY_CLASS,
            BOUNDARY_CLASS,
        ]
        expected.update(zip(*(padded[offset:] for offset in range(5))))

    def spy_gradient(self, contexts, targets):
        actual.update(zip(*contexts[:2], targets, *contexts[2:]))
        return original_gradient(self, contexts, targets)

    monkeypatch.setattr(WindowNetwork, "gradient", spy_gradient)
    batches = [pa.record_batch({"text": texts, "times": [1] * len(texts)})]
    list(masked_model._train_replica(lambda: (lexicon, network), 0, batches))
    assert actual == expected


def test_predicts_unseen_text_from_bidirectional_context(spark):
    rng = random.Random(1)

    def generate_pairs() -> list[str]:
        return [
            f"{side}{n}"
            for n in rng.choices(range(20), k=500)
            for side in ("open", "close")
        ]

    model = train_masked_model(
        numbered(spark, [" ".join(generate_pairs()) for _ in range(600)]).coalesce(2)
    )
    unseen = [
        " ".join(generate_pairs()),
        " ".join(rng.sample(generate_pairs(), 1000)),
        "never seen before",
    ]
    regular, shuffled, out_of_vocab = collect_column_by_doc_id(
        score_documents(numbered(spark, unseen), model), "perplexity"
    )
    # With one-sided context, every other word has 20 candidates, giving a perplexity of 4.5.
    assert regular < 1.5 and shuffled > 40 and math.inf > out_of_vocab > 1000


def test_trained_scores_match_reference_forward_pass(spark, monkeypatch):
    monkeypatch.setattr(masked_model, "MAX_FREQUENT_WORDS", 10_000)
    texts = [generate_text(seed, 300) for seed in range(100)]
    lexicon, network, _ = model = train_masked_model(numbered(spark, texts))
    counts = Counter(" ".join(texts).split())
    class_counts = np.full(CLASSES, 1e-3)
    subtree_counts = Counter()
    tokens = lexicon.classify(Words(list(counts), lexicon.alphabet))[0].tolist()
    word_codes = {
        word: divmod(token, 2**CLASS_BITS) for word, token in zip(counts, tokens)
    }
    tree_size = lexicon.trees.nodes // 256
    weights = network.weights.astype(float)
    for word, (leaf, class_id) in word_codes.items():
        class_counts[class_id] += counts[word]
        for shift in range((leaf % tree_size).bit_length()):
            subtree_counts[class_id, leaf % tree_size >> shift] += counts[word]

    def compute_probability(words: list[str], position: int) -> float:
        hidden = np.zeros(32)
        for slot, context_pos in enumerate(
            (position - 2, position - 1, position + 1, position + 2)
        ):
            leaf, class_id = (
                word_codes[words[context_pos]]
                if 0 <= context_pos < len(words)
                else (0, BOUNDARY_CLASS)
            )
            hidden += weights[32 + CLASSES + slot * (CLASSES + 1) + class_id]
            hidden[:8] += network.vectors[leaf]
        hidden, (leaf, class_id) = np.tanh(hidden), word_codes[words[position]]
        group_scores = np.exp(weights[:32] @ hidden) * class_counts.reshape(32, 32).sum(
            axis=1
        )
        class_scores = (np.exp(weights[32:][:CLASSES] @ hidden) * class_counts).reshape(
            32, 32
        )[class_id // 32]
        probability = (
            group_scores[class_id // 32]
            / group_scores.sum()
            * class_scores[class_id % 32]
            / class_scores.sum()
        )
        probability *= (
            subtree_counts[class_id, 1] if leaf else counts[words[position]]
        ) / round(class_counts[class_id])
        for node in (
            leaf % tree_size >> shift
            for shift in range((leaf % tree_size).bit_length() - 1)
        ):
            odds_ratio = math.exp(
                network.vectors[class_id * tree_size + node // 2] @ hidden[:8]
            )
            branch_scores = (
                subtree_counts[class_id, node & ~1],
                subtree_counts[class_id, node | 1] * odds_ratio,
            )
            probability *= branch_scores[node % 2] / sum(branch_scores)
        return probability

    samples = [text.split() for text in texts[:3]]
    expected = [
        sum(math.log(compute_probability(words, position)) for position in range(300))
        for words in samples
    ]
    scores = collect_column_by_doc_id(
        score_documents(numbered(spark, texts[:3]), model), "log_likelihood"
    )
    assert lexicon.trees.depth > 2 and scores == pytest.approx(expected, rel=1e-6)


def test_context_distinguishes_words_in_same_class(spark):
    words = [f"w{n}" for n in range(8_000)]
    texts = [" ".join(words[start:] + words[:start]) for start in range(150)]
    model = train_masked_model(numbered(spark, texts))
    # With about 30 words per class, perfect class prediction alone would give a perplexity of 20.
    assert (
        collect_column_by_doc_id(
            score_documents(numbered(spark, texts[:1]), model), "perplexity"
        )[0]
        < 10
    )


def test_model_is_independent_of_partitioning_and_row_order(spark, monkeypatch):
    monkeypatch.setattr(masked_model, "SHARD_WORDS", 3_000)
    monkeypatch.setattr(masked_model, "MAX_COPIED_BYTES", 5_000)
    texts = [generate_text(min(seed, 50) // 2, 300) for seed in range(80)]
    sharded_rows = masked_model._assign_shards(
        numbered(spark, texts).select("text"), 7
    ).collect()
    assert sorted(
        text for row in sharded_rows for text in [row.text] * row.times
    ) == sorted(texts)
    assert len({row.shard for row in sharded_rows if row.text == texts[-1]}) == 7

    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    input_dfs = [
        numbered(spark, texts).coalesce(2),
        numbered(small_batch_session, texts[::-1]).repartition(16),
    ]
    first, second = (train_masked_model(df, averagings=2).network for df in input_dfs)
    assert (first.weights == second.weights).all() and (
        first.vectors == second.vectors
    ).all()


def test_every_row_gets_a_score(spark, sample):
    folder, documents = sample
    rows = pseudo_likelihoods(spark, folder).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc["doc_id"] for doc in documents
    )
    scores = {row.doc_id: row[1:] for row in rows}
    assert scores[10_001] == scores[10_002] == scores[10_003] == (0, 0, None)
    assert scores[10_008][0] == 120_000
    assert all(1 < row.perplexity < math.inf for row in rows if row.n_tokens)
    assert all(
        row[1:] == pytest.approx(scores[10_012]) for row in rows if row.doc_id == 10_012
    )
