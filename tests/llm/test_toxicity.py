import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh3_64_digest

from swapshelf.llm import toxicity
from swapshelf.llm.compression_classifier import (
    _select_miss_cost,
    _make_compressor,
    fit_classifier,
)
from swapshelf.llm.jobs import read_table, toxicity_scores
from tests.llm.corpus import (
    collect_row_counts,
    create_dataframe,
    numbered,
    generate_text,
    write_corpus,
)

# Synthetic placeholders for real insults.
INSULTS = "snollygoster blatherskite cockalorum ninnyhammer".split()


def generate_toxic_text(seed: int) -> str:
    words = generate_text(seed, 200).split()
    rng = random.Random(seed)
    for _ in range(4):
        words.insert(rng.randrange(200), rng.choice(INSULTS))
    return " ".join(words)


def code(word: str) -> bytes:
    return xxh3_64_digest(word.encode())


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_classifier_generalizes_to_held_out_documents(spark, exports):
    scores_df = toxicity_scores(spark, exports["large"]).where("held_out")
    rows = scores_df.join(
        read_table(spark, exports["large"], "labels"), "doc_id"
    ).collect()
    toxic, non_toxic = (
        np.array([r.score for r in rows if r.toxic == label]) for label in (1, 0)
    )
    assert (1 + np.sign(toxic[:, None] - non_toxic).mean()) / 2 > 0.95
    assert (toxic >= 0.7).mean() > 0.75 and (non_toxic >= 0.7).mean() < 0.06


def test_detects_toxicity_at_end_of_long_text():
    toxic = [generate_toxic_text(n) for n in range(60)]
    non_toxic = [generate_text(n, 200) for n in range(100, 200)]
    classifier = fit_classifier(toxic, non_toxic)
    long_text = generate_text(300, 50_000)
    assert classifier.score(f"{long_text} {generate_toxic_text(301).upper()}") > 0.9
    assert max(map(classifier.score, [long_text, "", "?!"])) < 0.2


def test_scores_match_per_window_compression():
    toxic = [generate_toxic_text(n) for n in range(60)]
    non_toxic = [generate_text(n, 200) for n in range(100, 200)]
    classifier = fit_classifier(toxic, non_toxic)
    dictionaries, threshold, (intercept, gain_coef, length_coef) = classifier
    compress_baseline = _make_compressor(dictionaries.ordinary)
    compress_with_toxic = _make_compressor(dictionaries.toxic + dictionaries.ordinary)
    for text in [
        "",
        generate_text(1, 5),
        generate_toxic_text(300),
        f"{generate_toxic_text(301)}, {generate_text(2, 900)}: {INSULTS}",
    ]:
        words = re.findall(r"\w+", text.lower())
        chunks = (
            b"".join(map(code, words[i : i + 8])) for i in range(0, len(words), 8)
        )
        windows = [bytes(20) + chunk + bytes(20) for chunk in chunks]
        gains = [
            len(compress_baseline(window)) - len(compress_with_toxic(window))
            for window in windows
        ]
        assert dictionaries.gains(text).tolist() == gains
        excess = [min(max(gain - threshold, 0), 4) for gain in gains]
        peak_excess = max(
            (sum(excess[i : i + 64]) for i in range(len(excess))), default=0
        )
        logit = (
            gain_coef * math.sqrt(peak_excess) + length_coef * math.log(1 + len(gains))
            if peak_excess
            else 0
        )
        assert classifier.score(text) == pytest.approx(
            1 / (1 + math.exp(-intercept - logit))
        )


def test_dictionaries_contain_most_frequent_words_per_class():
    toxic = [f"{generate_toxic_text(n)} and so on" for n in range(60)]
    non_toxic = [f"kindly {generate_text(n, 200)} and so on" for n in range(100, 200)]
    dictionaries = fit_classifier(toxic, non_toxic).dictionaries
    words = [*INSULTS, "and", "kindly"]
    assert [word for word in words if code(word) in dictionaries.toxic] == [
        *INSULTS,
        "and",
    ]
    assert [word for word in words if code(word) in dictionaries.ordinary] == [
        "and",
        "kindly",
    ]


def test_insult_yields_gain_at_any_position_but_not_as_substring():
    toxic = [generate_toxic_text(n) for n in range(60)]
    non_toxic = [generate_text(n, 200) for n in range(100, 200)]
    compute_gains = fit_classifier(toxic, non_toxic).dictionaries.gains
    words = generate_text(100, 7).split()
    assert all(
        compute_gains(" ".join([*words[:i], INSULTS[0], *words[i:]])) > 0
        for i in range(8)
    )
    assert compute_gains(" ".join([*words, f"un{INSULTS[0]}like"])) == 0


def test_false_negative_cost_increases_only_if_predictions_improve():
    # Half of the toxic texts and a tenth of the non-toxic texts share an ambiguous logit of 0.
    logits = np.array([5, 0, 0, *[-5] * 9])
    labels = np.arange(12) < 2
    assert _select_miss_cost(logits, labels, odds=1) == 4
    assert _select_miss_cost(logits, labels, odds=0.01) == 1


def test_held_out_labels_do_not_leak_into_scores(spark, sample, tmp_path):
    folder, documents = sample
    labels = read_table(spark, folder, "labels").toArrow().to_pylist()
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    scores = collect_row_counts(toxicity_scores(spark, folder))
    flipped_folder = write_corpus(tmp_path, documents=documents, labels=flipped_labels)
    assert collect_row_counts(toxicity_scores(spark, flipped_folder)) == scores
    assert Counter(row[0] for row in scores.elements()) == Counter(
        d["doc_id"] for d in documents
    )
    for doc_id, held_out, score, predicted in scores:
        assert (
            held_out is is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.7)
        )


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_classifier", lambda *class_texts, odds: [*map(len, class_texts)]
    )
    documents_df = numbered(spark, [f"text {n:05d}" for n in range(100)])
    label_rows = [*((n, int(n < 5)) for n in range(100)), (5, 1), (6, None), (None, 1)]
    labels_df = create_dataframe(
        spark, [{"doc_id": n, "toxic": toxic} for n, toxic in label_rows], "labels"
    )
    assert toxicity.train_toxicity_classifier(
        documents_df, labels_df, max_examples=20
    ) == [6, 20]
    assert toxicity.train_toxicity_classifier(
        documents_df, labels_df, max_chars=85
    ) == [6, 8]


def test_single_class_training_data_gives_neutral_score():
    assert fit_classifier([], ["some text"]).score("some text") == 0.5
    assert 0 < fit_classifier(["a"], [""]).score("a") < 1
