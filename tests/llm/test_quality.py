import math
from collections import Counter

import pytest

from swapshelf.llm import quality
from swapshelf.llm.jobs import quality_verdicts, read_table
from swapshelf.llm.quality import (
    RULES,
    judge_quality,
    sketch_signals,
    compute_thresholds,
    with_counts,
)
from tests.llm.corpus import (
    collect_row_counts,
    make_document,
    create_dataframe,
    generate_text,
    split_on_whitespace,
)


def reference_quality_counts(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 2 * len(repeated_positions) > len(words)


def generate_text_with_symbols(seed: int) -> str:
    return generate_text(seed, 80).replace(" ", "& ")


def test_counts_match_brute_force(spark, sample):
    folder, documents = sample
    rows = quality_verdicts(spark, folder).collect()
    expected = Counter(
        (doc["doc_id"], *reference_quality_counts(doc["text"])) for doc in documents
    )
    assert Counter(row[:7] for row in rows) == expected
    assert all(
        row.kept is (not row.base_failed and not row.failed_rules) for row in rows
    )


def test_same_text_passes_or_fails_depending_on_group(spark):
    documents = [
        *(make_document(n, generate_text(n, 80), "en", "news") for n in range(200)),
        *(
            make_document(n, generate_text_with_symbols(n), "sh", "code")
            for n in range(200, 260)
        ),
        *(
            make_document(n, generate_text_with_symbols(0), *group)
            for n, group in enumerate(
                [
                    ("en", "news"),
                    ("sh", "code"),
                    ("en", "new"),
                    ("sh", None),
                    (None, None),
                ],
                300,
            )
        ),
    ]
    rejected = (
        judge_quality(create_dataframe(spark, documents)).where("NOT kept").collect()
    )
    # Small groups fall back to language thresholds, and rare languages to corpus thresholds.
    assert {row.doc_id: row.failed_rules for row in rejected} == dict.fromkeys(
        (300, 302, 304), ["symbols"]
    )


def test_thresholds_and_verdicts_match_exact_quantile_reference(spark, exports):
    verdicts_df = judge_quality(
        read_table(spark, exports["medium"], "documents"), reach=1, min_tail=2
    )
    eligible_df = verdicts_df.where("NOT base_failed")
    rows = eligible_df.collect()
    thresholds_df = compute_thresholds(sketch_signals(eligible_df), reach=1, min_tail=2)
    expected_failures = {row.doc_id: [] for row in rows}
    for lang, source, thresholds in thresholds_df.collect():
        language_rows = [row for row in rows if row.lang == lang]
        group_rows = [row for row in language_rows if row.source == source]
        for rule in RULES:
            population = next(
                level
                for level in (group_rows, language_rows, rows)
                if len(level) * rule.tail >= 2
            )
            values = sorted(row[rule.count] / row[rule.size] for row in population)
            low, high = (
                values[math.ceil(q * len(values)) - 1]
                for q in (rule.tail, 1 - rule.tail)
            )
            low, high = (
                2 * low - high if rule.also_too_little else -math.inf
            ), 2 * high - low
            assert tuple(thresholds[rule.name]) == pytest.approx((low, high))
            for row in group_rows:
                margin = 0.5 / math.sqrt(row[rule.size])
                if (
                    not low - margin
                    <= row[rule.count] / row[rule.size]
                    <= high + margin
                ):
                    expected_failures[row.doc_id].append(rule.name)
    assert {row.doc_id: row.failed_rules for row in rows} == expected_failures
    assert all(row.kept == (not expected_failures[row.doc_id]) for row in rows)


def test_duplicate_lines_rule_rejects_only_group_outliers(spark):
    def generate_with_duplicates(seed: int, n_duplicates: int) -> str:
        lines = [generate_text(100 * seed + n, 12) for n in range(17 - n_duplicates)]
        return "\n".join([*lines, *["la"] * (n_duplicates + 1)])

    documents = [
        *(
            make_document(n, generate_with_duplicates(n, int(n == 0)), source="news")
            for n in range(120)
        ),
        *(
            make_document(n, generate_with_duplicates(n, n % 9), source="songs")
            for n in range(120, 240)
        ),
        make_document(300, generate_with_duplicates(300, 8), source="news"),
        make_document(301, generate_with_duplicates(300, 8), source="songs"),
        make_document(302, generate_with_duplicates(302, 0) + " & more", source="news"),
    ]
    rejected = (
        judge_quality(create_dataframe(spark, documents)).where("NOT kept").collect()
    )
    assert [(row.doc_id, row.failed_rules) for row in rejected] == [
        (300, ["duplicate_lines"])
    ]


def test_merged_batch_sketches_match_full_dataset_thresholds(spark):
    texts = [
        generate_text_with_symbols(n) if n % 3 else generate_text(n, 80)
        for n in range(90)
    ]
    counts_df = with_counts(
        create_dataframe(
            spark, [make_document(n, text) for n, text in enumerate(texts)]
        )
    )
    sketches = [
        sketch_signals(counts_df.where(predicate))
        for predicate in ("doc_id % 3 = 0", "doc_id % 3 > 0")
    ]
    assert collect_row_counts(
        compute_thresholds(sketches[0].union(sketches[1]))
    ) == collect_row_counts(compute_thresholds(sketch_signals(counts_df)))


def test_thresholds_are_independent_of_merge_tree_shape(spark, monkeypatch):
    texts = [
        generate_text_with_symbols(n) if n % 3 else generate_text(n, 80)
        for n in range(90)
    ]
    documents = create_dataframe(
        spark, [make_document(n, text) for n, text in enumerate(texts)]
    )
    counts_df = with_counts(documents.repartition(7))
    baseline = collect_row_counts(compute_thresholds(sketch_signals(counts_df)))
    monkeypatch.setattr(quality, "TASKS_PER_MERGE", 2)
    assert [row.documents for row in sketch_signals(counts_df).collect()] == [90]
    assert collect_row_counts(compute_thresholds(sketch_signals(counts_df))) == baseline


def test_verdicts_match_labels(spark, exports):
    verdicts = quality_verdicts(spark, exports["medium"]).where("NOT base_failed")
    labels = read_table(spark, exports["medium"], "labels")
    assert set(
        collect_row_counts(verdicts.join(labels, "doc_id"), "quality", "kept")
    ) == {(0, False), (1, True)}


def test_query_plans_contain_no_python_udfs(spark, sample):
    sketches = sketch_signals(with_counts(read_table(spark, sample[0], "documents")))
    for df in (sketches, quality_verdicts(spark, sample[0])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan
