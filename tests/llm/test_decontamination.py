import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np

from swapshelf.llm import decontamination
from swapshelf.llm.decontamination import (
    WindowSet,
    cut_benchmark_spans,
    find_contamination,
)
from swapshelf.llm.jobs import benchmark_contamination, read_table
from swapshelf.llm.words import Words
from tests.llm.corpus import (
    collect_row_counts,
    collect_column_by_doc_id,
    create_dataframe,
    lower_ascii,
    numbered,
    generate_text,
    write_corpus,
)

LONG_ITEM = generate_text(100, 20)
BENCHMARK_ITEMS = [
    {"item_id": item_id, "text": text}
    for item_id, text in [
        (10, LONG_ITEM),
        (9, LONG_ITEM),
        (9, "two words"),
        (None, "one"),
        (3, None),
        (4, " ... "),
        (5, "ÉCOLE"),
    ]
]


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def reference_contamination(documents: list[dict], items: list[dict]) -> Counter:
    ngram_index = defaultdict(set)
    for item in items:
        for start in range(max(len(tokens := words(item["text"])) - 12, bool(tokens))):
            ngram_index[tokens[start : start + 13]].add(item["item_id"])
    result = Counter()
    lengths = {len(ngram) for ngram in ngram_index}
    for doc in documents:
        tokens = words(doc["text"])
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if item_ids := ngram_index.get(tokens[start : start + length]):
                    hits.update(range(start, start + length))
                    matched_ids.update(map(str, item_ids - {None}))
        digest = sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        contaminated = bool(hits) and 20 * len(hits) >= len(tokens)
        result[
            doc["doc_id"],
            len(tokens),
            len(hits),
            len(matched_ids),
            digest,
            contaminated,
        ] += 1
    return result


def test_contamination_matches_brute_force(spark, sample, tmp_path):
    corpus_dir, documents = sample
    items = [
        *BENCHMARK_ITEMS,
        *read_table(spark, corpus_dir, "benchmark").toArrow().to_pylist(),
    ]
    source = write_corpus(tmp_path, documents=documents, benchmark=items)
    assert collect_row_counts(
        benchmark_contamination(spark, source)
    ) == reference_contamination(documents, items)


def test_threshold_is_five_percent_of_words_regardless_of_shard_count(spark):
    item_words = LONG_ITEM.split()
    texts = [
        f"{generate_text(1, 38)} Two, words!",
        f"{generate_text(1, 39)} Two, words!",
        " ".join(item_words[:12]),
        " ".join(item_words[7:]).upper() + " one two words",
        "two",
        "words",
    ]
    for shard_chars in (1000, 100):
        benchmark = create_dataframe(spark, BENCHMARK_ITEMS, "benchmark")
        result = find_contamination(
            numbered(spark, texts), benchmark, shard_chars=shard_chars
        )
        assert collect_column_by_doc_id(
            result.selectExpr("doc_id", "(n_hit, contaminated, items) AS all"), "all"
        ) == [
            (2, True, ["9"]),
            (2, False, ["9"]),
            (0, False, []),
            (16, True, ["10", "9"]),
            (0, False, []),
            (0, False, []),
        ]


def test_removes_spans_by_code_point_offset(spark):
    texts = [f"😀 é [{LONG_ITEM}] and two\nwords.", "nothing here", None]
    result = cut_benchmark_spans(
        numbered(spark, texts), create_dataframe(spark, BENCHMARK_ITEMS, "benchmark")
    )
    assert collect_column_by_doc_id(result, "text") == [
        "😀 é [] and .",
        "nothing here",
        None,
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(
        numbered(spark, [LONG_ITEM]), create_dataframe(spark, [], "benchmark")
    )
    assert collect_row_counts(result, "n_words", "n_hit", "contaminated") == {
        (20, 0, False): 1
    }


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    def make_constant_hasher(values):
        return lambda start, stop: np.zeros(len(start), np.uint64)

    monkeypatch.setattr(decontamination, "run_hasher", make_constant_hasher)
    windows = WindowSet(["a", "b"], ["red fox", "old dog"], 13)
    matches = windows.occurrences(
        Words(["the old fox and the old dog"], windows.alphabet)
    )
    assert list(matches) == [(5, 7, {"b"})]
