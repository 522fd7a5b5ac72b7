"""An exact self-join of texts with an edit distance of one or two.

The shorter text of a pair is split into four segments. Two edits affect at most two segments, so
the other two appear in the longer text at nearly the same offsets. Texts are bucketed by these
segment pairs, so the distance is only computed for texts that match on half their length. This
extends the partition scheme of Li et al., "Pass-Join" (2011), which matches on a single segment.

Buckets can be skewed: the volumes of a long series all share half their title. A similar pair stays
similar without its shared segments, so large buckets are split recursively on the remaining text.
"""

from itertools import combinations, product
from typing import NamedTuple

from pyspark.sql import DataFrame

from swapshelf.operators.frames import aggregate, look_up, union_all
from swapshelf.sources.scratch import materialize, materialize_with_metric

MAX_EDITS = 2
NUM_SEGMENTS = MAX_EDITS + 2
LARGE_BUCKET_THRESHOLD = 256

_BUCKET_KEY = ["bucket", "scope"]


class Alignment(NamedTuple):
    """Two unedited segments and their shifts in a text that is `growth` characters longer."""

    growth: int
    one: int
    one_shift: int
    two: int
    two_shift: int


def find_similar_texts(
    texts: DataFrame, large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Self-join distinct (`scope`, `text`) rows into `scope`, `text_a`, `text_b` and `distance`."""
    all_alignments = _enumerate_alignments()
    unshifted_alignments = [
        Alignment(0, first, 0, second, 0)
        for first, second in combinations(range(NUM_SEGMENTS), 2)
    ]
    shorter = longer = texts.selectExpr("scope", "text", "0L AS bucket", "text AS rest")
    matches = []
    while True:
        shorter, longer = _assign_buckets(
            shorter, unshifted_alignments
        ), _assign_buckets(longer, all_alignments)
        bucket_sizes = aggregate(
            shorter.where(f"length(rest) >= {NUM_SEGMENTS}"),
            _BUCKET_KEY,
            size="count(*)",
        )
        large_buckets, large_bucket_count = materialize_with_metric(
            bucket_sizes.where(f"size > {large_bucket_threshold}")
        )
        matches.append(
            _verify_candidates(
                look_up(shorter, large_buckets, _BUCKET_KEY, "anti"), longer
            )
        )
        if large_bucket_count == 0:
            return union_all(matches).distinct()
        shorter, longer = (
            materialize(look_up(side, large_buckets, _BUCKET_KEY, "semi").distinct())
            for side in (shorter, longer)
        )


def _enumerate_alignments() -> list[Alignment]:
    """Return all alignments that leave two segments intact without shortening the text."""
    alignments = set()
    for length_deltas in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=NUM_SEGMENTS):
        if sum(map(abs, length_deltas)) <= MAX_EDITS and sum(length_deltas) >= 0:
            intact = [
                segment
                for segment in range(NUM_SEGMENTS)
                if length_deltas[segment] == 0
            ]
            alignments.update(
                Alignment(
                    sum(length_deltas),
                    first,
                    sum(length_deltas[:first]),
                    second,
                    sum(length_deltas[:second]),
                )
                for first, second in combinations(intact, 2)
            )
    return sorted(alignments)


def _assign_buckets(texts: DataFrame, alignments: list[Alignment]) -> DataFrame:
    """For each alignment, hash two segments into `bucket` and remove them from `rest`."""
    alignments_sql = ", ".join(f"struct{tuple(alignment)}" for alignment in alignments)
    bounds = [
        f"int(({segment} + {offset}) * size DIV {NUM_SEGMENTS} + {segment}_shift) AS {segment}_{bound}"
        for segment in ("one", "two")
        for offset, bound in enumerate(("from", "to"))
    ]

    def substring_sql(start: str, end: str) -> str:
        return f"substr(rest, {start} + 1, {end} - {start})"

    segments_sql = (
        f"{substring_sql('one_from', 'one_to')}, {substring_sql('two_from', 'two_to')}"
    )
    remainder_sql = f"{substring_sql('0', 'one_from')}, {substring_sql('one_to', 'two_from')}, substr(rest, two_to + 1)"
    return (
        texts.selectExpr(
            "*", f"inline(array({alignments_sql})) AS ({', '.join(Alignment._fields)})"
        )
        .selectExpr("*", "length(rest) - growth AS size", *bounds)
        .where("size >= 0")
        .selectExpr(
            "scope",
            "text",
            f"xxhash64(bucket, size, one, two, {segments_sql}) AS bucket",
            f"concat({remainder_sql}) AS rest",
        )
    )


def _verify_candidates(shorter: DataFrame, longer: DataFrame) -> DataFrame:
    distance_sql = f"levenshtein(text_a, text_b, {MAX_EDITS}) AS distance"
    return (
        longer.selectExpr(*_BUCKET_KEY, "text AS text_b")
        .join(shorter.selectExpr(*_BUCKET_KEY, "text AS text_a"), _BUCKET_KEY)
        .where("length(text_a) < length(text_b) OR text_a < text_b")
        .selectExpr("scope", "text_a", "text_b", distance_sql)
        .where("distance > 0")
    )
