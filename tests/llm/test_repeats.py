import random
import re

import pytest

from swapshelf.llm.jobs import repeated_passages
from swapshelf.llm.repeats import DedupConfig, cut_repeats, find_repeats
from tests.llm.corpus import (
    collect_row_counts,
    collect_column_by_doc_id,
    numbered,
    generate_text,
)
from tests.support import get_query_plan


def test_line_dedup_matches_sequential_reference(spark):
    rng = random.Random(1)
    line_pool = [generate_text(seed, 2 + seed % 6) for seed in range(150)]
    formatters = [str, str.upper, "- {}!".format, lambda line: line.replace(" ", ",  ")]
    texts = [
        "\n".join(rng.choice(formatters)(rng.choice(line_pool)) for _ in range(4))
        for _ in range(100)
    ]
    seen, expected = set(), []
    for text in texts:
        expected.append("")
        for line in text.splitlines(keepends=True):
            words = tuple(re.findall(r"\w+", line.lower()))
            expected[-1] += "" if words in seen else line
            seen.add(words)
    assert (
        collect_column_by_doc_id(
            cut_repeats(numbered(spark, texts).repartition(5)), "text"
        )
        == expected
    )


def test_keeps_lines_with_different_symbols(spark):
    lines = [
        "x = a + b",
        "x = a - b",
        "x + a = b",
        "x != a + b",
        "x = a + b}",
        "x a b",
        "-x a b",
    ]
    lines += [
        "Price: 5%",
        "Price: $5",
        "Price: 5$",
        "f(x)",
        "f[x]",
        "1.5",
        "1,5",
        "1 5",
    ]
    reformatted = ["X=A+B;", "* «price» 5 %.", "f( x )", "x, a, b…"]
    deduplicated_df = cut_repeats(numbered(spark, lines + reformatted))
    assert collect_column_by_doc_id(deduplicated_df, "text") == lines + [""] * len(
        reformatted
    )


def test_code_line_dedup_matches_sequential_token_reference(spark):
    rng = random.Random(3)
    lines = [" ".join(rng.choices("ab+=(", k=rng.randint(0, 4))) for _ in range(1200)]
    lines = [f"{left} a {right[:3]}\n" for left, right in zip(lines[::2], lines[1::2])]
    seen, deduplicated = set(), []
    for line in lines:
        deduplicated.append("" if tuple(line.split()) in seen else line)
        seen.add(tuple(line.split()))
    texts, expected = (
        ["".join(line_list[start:][:5]) for start in range(0, 600, 5)]
        for line_list in (lines, deduplicated)
    )
    assert (
        collect_column_by_doc_id(
            cut_repeats(numbered(spark, texts).repartition(5)), "text"
        )
        == expected
    )


def test_passage_matching_uses_inner_symbols_and_ignores_surrounding_ones(spark):
    added, subtracted = (
        generate_text(1, 60).replace(" ", sign) for sign in (" + ", " - ")
    )
    texts = [added, subtracted, f"total = ({added}) / 2"]
    assert collect_column_by_doc_id(
        find_repeats(numbered(spark, texts)), "n_removed_words"
    ) == [0, 0, 60]


def test_removes_short_duplicate_lines_without_flagging_a_passage(spark):
    # The footer is synthetic test data.
    footer = "All rights reserved.\nHome\n本网站的所有内容均受版权保护"
    bodies = [f"{generate_text(seed, 20)}\n---\n" for seed in range(3)]
    result_df = find_repeats(numbered(spark, [body + footer for body in bodies]))
    rows = sorted(result_df.collect())
    assert [row.clean_text for row in rows] == [bodies[0] + footer, *bodies[1:]]
    assert [row.n_removed_words for row in rows] == [0, 5, 5]
    assert not any(row.lost_passage for row in rows)


def test_removes_inline_passage_from_all_but_first_document(spark):
    passages = [generate_text(seed, 50 + seed) for seed in range(40)]
    texts = [
        f"{generate_text(100 + n, n)} [{passages[n % 40]}] {generate_text(200 + n, 60)}"
        for n in range(80)
    ]
    rows = find_repeats(numbered(spark, texts)).collect()
    for row in rows:
        if row.doc_id < 40:
            assert row.clean_text == row.text and not row.spans and not row.lost_passage
        else:
            ((start, end),) = row.spans
            assert row.text.index("[") < start < end <= row.text.index("]")
            assert (
                row.lost_passage
                and row.n_removed_words >= 50 + row.doc_id % 40 - 2 * 15
            )
    assert len(rows) == 80


def test_removes_full_passage_overlap_with_any_earlier_document(spark):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(3000)]
    texts, seen, expected = [], set(), []
    for n in range(120):
        start = rng.randrange(2800)
        words = [
            f"before{n}",
            *vocabulary[start : start + rng.randint(50, 150)],
            f"after{n}",
        ]
        texts.append(" ".join(words))
        bounds = []
        for size in (50, 35):
            ngrams = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
            bounds.append({word for ngram in ngrams if ngram in seen for word in ngram})
            seen.update(ngrams)
        expected.append(bounds)
    rows = sorted(find_repeats(numbered(spark, texts).repartition(5)).collect())
    for row, (required, allowed) in zip(rows, expected, strict=True):
        removed = set(row.text.split()) - set(row.clean_text.split())
        assert required <= removed <= allowed and row.n_removed_words == len(removed)


@pytest.mark.parametrize("rank", ["age", "key", "winners", "n_words"])
def test_paragraph_dedup_accepts_any_rank_column(spark, rank):
    paragraph = "Über den Wolken\nmuss es sein"
    texts = [
        f"😀 Title\n\n{paragraph}\n\nEnd",
        f"{paragraph.upper()}.",
        f"{paragraph}\nand more",
    ]
    ranked_df = numbered(spark, texts).selectExpr("*", f"-doc_id AS {rank}")
    result_df = find_repeats(ranked_df, DedupConfig(paragraphs=True), rank=rank)
    assert collect_column_by_doc_id(result_df, "spans") == [[(9, 38)], [], []]


def test_heavily_duplicated_row_triggers_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    skewed_df = session.range(0, 20_000, 1, 8).selectExpr(
        "least(id, 2) AS doc_id", "concat('shared line\\nline ', doc_id) AS text"
    )
    result_df = find_repeats(skewed_df).select("doc_id", "clean_text")
    assert collect_row_counts(result_df) == {
        (0, "shared line\nline 0"): 1,
        (1, "line 1"): 1,
        (2, "line 2"): 19_998,
    }
    assert "skew=true" in get_query_plan(result_df)


def test_ngram_length_line_does_not_match_itself(spark):
    text = "\n".join(generate_text(seed, 35) for seed in range(100))
    assert collect_column_by_doc_id(
        find_repeats(numbered(spark, [text, text])), "n_removed_words"
    ) == [0, 3500]


def test_clean_text_equals_original_with_spans_removed(spark, sample):
    folder, documents = sample
    rows = repeated_passages(spark, folder).collect()
    assert len(rows) == len(documents)
    texts = {doc["doc_id"]: doc["text"] for doc in documents}
    for row in rows:
        if row.doc_id not in (None, 10_013):
            text = texts[row.doc_id]
            for start, end in reversed(re.findall(r"(\d+):(\d+)", row.spans)):
                text = text[: int(start)] + text[int(end) :]
            assert row.clean_text == text
    assert [row.n_removed_words for row in rows if row.doc_id == 10_012] == [0, 0, 0]
