import math
from collections import Counter

import pytest

from swapshelf.llm import frames
from swapshelf.llm.jobs import source_mix
from swapshelf.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import (
    collect_row_counts,
    make_document,
    create_dataframe,
    split_on_whitespace,
)


def reference_source_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        if not (
            capped_sources := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


def create_three_source_df(spark):
    sources = ["books"] * 1000 + ["web"] * 4000 + [None] * 1000
    return create_dataframe(
        spark,
        [make_document(n, "a b", "en", source) for n, source in enumerate(sources)],
    )


def test_targets_match_iterative_budget_reallocation(spark, sample):
    folder, documents = sample
    sizes = Counter()
    for doc in documents:
        sizes[doc["source"]] += len(split_on_whitespace(doc["text"]))
    targets = reference_source_targets(sizes)
    rows = source_mix(spark, folder).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (doc["doc_id"], len(split_on_whitespace(doc["text"])), sizes[doc["source"]])
        for doc in documents
    )
    for row in rows:
        rate = targets[row.source] / sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (row.size * math.floor(rate), row.size * math.ceil(rate))


def test_sampled_word_counts_approximate_targets(spark):
    weights = {"books": 5, "web": 2, None: 1}
    row_counts = collect_row_counts(
        mix_sources(create_three_source_df(spark), weights, max_rate=2.5), "source"
    )
    for source, target_words in {
        "books": 5000,
        "web": 14_000 / 3,
        None: 7000 / 3,
    }.items():
        assert 2 * row_counts[(source,)] == pytest.approx(target_words, rel=0.04)


def test_sampling_depends_on_seed_but_not_partitioning(spark, monkeypatch):
    documents = create_three_source_df(spark)
    baseline = collect_row_counts(plan_mix(documents, [1]))
    assert collect_row_counts(plan_mix(documents, [1], seed=1)) != baseline
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    assert collect_row_counts(plan_mix(documents.repartition(5), [1])) == baseline


def test_excludes_sources_without_weight_or_words(spark):
    documents = [
        make_document(n, text, "en", f"s{n}")
        for n, text in enumerate(["a b", "c d", None])
    ]
    mixed = mix_sources(
        create_dataframe(spark, documents), {"s0": 1, "s2": 1}, budget=10.0, max_rate=3
    )
    assert collect_row_counts(mixed, "doc_id") == {(0,): 3}
