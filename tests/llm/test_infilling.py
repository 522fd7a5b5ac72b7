import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from swapshelf.llm.infilling import (
    Sentinels,
    hash_pieces,
    fill_in_middle,
    plan_infilling,
    restore_texts,
)
from swapshelf.llm.jobs import infilling_checksums
from tests.llm.corpus import collect_row_counts, collect_column_by_doc_id, numbered
from tests.support import get_query_plan

FRAGMENTS = [*"<>PSMaé😀\n\0", "<P", "S>", "<M>", "é", "«mid»", "«"]


def example(
    doc_id,
    text,
    sentinels=Sentinels(),
    seed=1,
    percent=90,
    spm_percent=20,
    unit="(?s).",
):
    """Return a row's expected unit count, form, prefix length, middle length and output text."""
    units = re.findall(unit, text or "")
    digest = sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    if (
        doc_id is None
        or not text
        or any(s in text for s in sentinels)
        or draws[2] % 100 >= percent
    ):
        return len(units), "plain", None, None, text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = ["".join(part) for part in (units[:start], units[start:end], units[end:])]
    prefix, middle, suffix = (
        sentinel + part for sentinel, part in zip(sentinels, parts)
    )
    if draws[3] % 100 < spm_percent:
        return len(units), "spm", len(parts[0]), len(parts[1]), suffix + prefix + middle
    return len(units), "psm", len(parts[0]), len(parts[1]), prefix + suffix + middle


def hexdigest(text: str | None) -> str:
    return sha256((text or "").encode()).hexdigest()


def generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    return [None, *("".join(rng.choices(FRAGMENTS, k=n % 12)) for n in range(600))]


def test_checksums_match_brute_force(spark, sample):
    corpus_dir, documents = sample
    expected = Counter()
    for doc in documents:
        *plan, output = example(doc["doc_id"], doc["text"])
        expected[doc["doc_id"], *plan, hexdigest(output), hexdigest(doc["text"])] += 1
    result = infilling_checksums(spark, corpus_dir)
    assert collect_row_counts(result) == expected and {row[2] for row in expected} == {
        "plain",
        "psm",
        "spm",
    }
    assert "Exchange" not in get_query_plan(result)


@pytest.mark.parametrize(
    "marks", [Sentinels(), Sentinels("«pre»", "«mid»", "😀[suffix]")]
)
@pytest.mark.parametrize(
    "boundary, unit", [(None, "(?s)."), (r"(?<=\n)", "[^\n]*\n|[^\n]+")]
)
def test_examples_match_brute_force_and_round_trip(spark, marks, boundary, unit):
    texts = generate_edge_case_texts()
    options = {"seed": 7, "percent": 80, "spm_percent": 50}
    documents = numbered(spark, texts)
    examples = fill_in_middle(documents, marks, boundary=boundary, **options)
    expected = [
        example(*row, marks, unit=unit, **options)[-1] for row in enumerate(texts)
    ]
    assert collect_column_by_doc_id(examples, "text") == expected
    assert collect_row_counts(restore_texts(examples, marks)) == collect_row_counts(
        documents
    )
    planned = plan_infilling(documents, sentinels=marks, boundary=boundary, **options)
    digests = planned.withColumn("digest", hash_pieces(marks))
    assert collect_column_by_doc_id(digests, "digest") == list(map(hexdigest, expected))


def test_restore_returns_null_for_malformed_examples(spark):
    # Synthetic examples; all but the first two are deliberately malformed.
    rows = [
        ("<P>a<S>c<M>b", "psm"),
        ("<S><P><M>", "spm"),
        ("<P>a<S>c<M>b", "spm"),
        ("<P>a<S>c", "psm"),
        ("<P>a<M>b<S>c", "psm"),
        ("x<P>a<S>c<M>b", "psm"),
        ("", "psm"),
        ("abc", None),
        ("abc", "other"),
    ]
    restored = restore_texts(spark.createDataFrame(rows, "text string, form string"))
    assert [text for (text,) in restored.collect()] == ["abc", "", *[None] * 7]


@pytest.mark.parametrize("marks", ["a,a,b", "aa,b,c", "ab,bc,d", "abc,b,d", ",b,c"])
def test_rejects_overlapping_sentinels(spark, marks):
    with pytest.raises(ValueError, match="overlap"):
        plan_infilling(numbered(spark, []), sentinels=Sentinels(*marks.split(",")))
