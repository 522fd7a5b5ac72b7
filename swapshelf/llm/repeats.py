"""Deduplicate lines, paragraphs and passages across a corpus, keeping the first occurrence.

Texts are split into units. The normalized units are grouped by 128-bit digest across the corpus to
find the first occurrence of each (the `winners`). Each document keeps its first occurrences and
drops its other units. Digests are never used as a join key, so a line present in every document
causes no skew: partial aggregation reduces it to one row per task before the shuffle.

Line matching misses a passage pasted into the middle of a line, so there is a second kind of unit:
word shingles at content-defined positions, selected by winnowing (Schleimer, Wilkerson and Aiken,
2003). Every copy of a passage selects the same shingles, regardless of the surrounding text. When a
selected shingle is duplicated, a second aggregation compares all neighboring shingles, extending
the match word by word to the passage boundaries.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct
from xxhash import xxh3_128_digest

from swapshelf.llm.batches import share, with_computed_columns
from swapshelf.llm.frames import ColumnScope, document_key
from swapshelf.llm.words import Words, run_hasher, unicode_alphabet, remove_spans
from swapshelf.operators.frames import aggregate, max_group_size, look_up

# If more rows than this share a rank, process only distinct rows and join the results back.
MAX_TIED_ROWS = 100

_REMOVAL_SCHEMA = """
    n_words long, n_removed_words long, lost_passage boolean,
    spans array<struct<start: long, end: long>>, clean_text string
"""


class DedupConfig(NamedTuple):
    """Settings for splitting texts into units and comparing them.

    Each line containing a word is a unit or, with `paragraphs`, each block between blank lines.
    Shingles are `stretch_words` long, and every window of `passage_words` contains a selected one.
    A duplicate passage of that length is therefore always detected, and any detected passage is
    removed in full.

    Units are compared by their words and symbols, so `a + b` does not match `a - b`. Case,
    whitespace, quotes, bullets and sentence punctuation are ignored. Leading and trailing symbols
    are also ignored in units of at least shingle length, so that a unit can match a shingle.
    """

    paragraphs: bool = False
    passage_words: int = 50
    stretch_words: int = 35

    def cut(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return unit start and stop word indices in text order, and each text's first unit."""
        bounds = np.append(
            words.line_starts(2 if self.paragraphs else 1), len(words.hashes)
        )
        shingle_starts = self._stretches(words)
        starts = np.concatenate([bounds[:-1], shingle_starts])
        stops = np.concatenate([bounds[1:], shingle_starts + self.stretch_words])
        order = np.argsort(starts, kind="stable")
        starts, stops = starts[order], stops[order]
        # A line that is also a shingle must not count as a duplicate of itself.
        distinct = (np.diff(starts, prepend=-1) != 0) | (
            np.diff(stops, prepend=-1) != 0
        )
        return (
            starts[distinct],
            stops[distinct],
            np.searchsorted(starts[distinct], words.first),
        )

    def near_repeats(
        self,
        words: Words,
        starts: np.ndarray,
        stops: np.ndarray,
        is_dup: np.ndarray,
        has_dups: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all shingles near a repeated shingle, in the same format as `cut`.

        `is_dup` marks later occurrences; `has_dups` marks first occurrences that have duplicates.
        """
        size = self.stretch_words
        radius = self.passage_words - self.stretch_words
        anchors = starts[(is_dup | has_dups) & (stops - starts == size)]
        text_indices = words.owner[anchors]
        min_starts = np.maximum(anchors - radius, words.first[text_indices])
        max_starts = np.minimum(anchors + radius, words.first[text_indices + 1] - size)
        # Skip duplicate lines of at least passage length: they are removed anyway, and their
        # first occurrence already emits all their shingles.
        skipped = is_dup & (stops - starts >= self.passage_words)
        near_starts = np.flatnonzero(
            _coverage_mask(words, min_starts, max_starts + 1)
            & ~_coverage_mask(words, starts[skipped], stops[skipped] - size + 1)
        )
        return (
            near_starts,
            near_starts + size,
            np.searchsorted(near_starts, words.first),
        )

    def _stretches(self, words: Words) -> np.ndarray:
        """Return the start of the minimum-hash shingle in each window of `passage_words`."""
        starts = np.arange(len(words.hashes) - self.stretch_words + 1)
        hashes = run_hasher(words.hashes)(starts, starts + self.stretch_words)
        minima = hashes >> 32 << 32 | starts.astype(np.uint64)
        covered = 1
        window_size = self.passage_words - self.stretch_words + 1
        while step := min(covered, window_size - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        selected = (
            minima[words.window_starts(self.passage_words)] & 0xFFFFFFFF
        ).astype(int)
        return selected[np.diff(selected, prepend=-1) != 0]


def find_repeats(
    documents: DataFrame, units: DedupConfig = DedupConfig(), rank: str = "doc_id"
) -> DataFrame:
    """Find the units of each `text` that also occur at a lower `rank` or earlier in the same text.

    Added columns:

    - `n_words`, `n_removed_words`: the total word count, and the count in duplicate units;
    - `lost_passage`: whether at least `stretch_words` consecutive words are removed;
    - `spans`: the duplicate ranges in the original text, in code points; a full line includes its
      punctuation and line break;
    - `clean_text`: the text with the spans removed.

    Returns one row per input row, so empty input gives empty output. Null text has no words and
    stays null. The integer column `rank` sorts nulls last, with a hash of the text as tiebreaker.
    Rows with equal rank and text count as one document and get the same result. Task memory is
    proportional to the task's longest text. Other columns pass through unless an added column has
    the same name.
    """
    if not 0 < units.stretch_words <= units.passage_words:
        raise ValueError("a stretch needs between one word and the words of a passage")
    scope = ColumnScope(documents, "text")
    rank = scope.inner_name(rank)
    key = document_key(rank)
    max_ties = max_group_size(scope.rows.select(key["rank"].alias("rank")), ["rank"])
    if max_ties <= 1:
        # The key is shuffled with every digest, and zeros compress well while a hash does not.
        key = struct(key["rank"].alias("rank"), lit(0).alias("tie_break"))
    if max_ties <= MAX_TIED_ROWS:
        cleaned = _remove_duplicate_units(scope.rows, key, units)
    else:
        deduped = _remove_duplicate_units(
            scope.rows.select(rank, "text").distinct(), key, units
        )
        cleaned = look_up(
            scope.rows.withColumn("key", key), deduped.drop(rank, "text"), "key"
        )
    cleaned = cleaned.withColumn("clean_text", coalesce("clean_text", "text"))
    return scope.result(
        cleaned, "n_words", "n_removed_words", "lost_passage", "spans", "clean_text"
    )


def cut_repeats(
    documents: DataFrame, units: DedupConfig = DedupConfig(), rank: str = "doc_id"
) -> DataFrame:
    """Return all rows, with the spans found by `find_repeats` removed from `text`."""
    scope = ColumnScope(documents, "text")
    annotated = find_repeats(scope.rows, units, scope.inner_name(rank))
    return scope.result(annotated.withColumn("text", col("clean_text")))


def _remove_duplicate_units(
    rows: DataFrame, key: Column, units: DedupConfig
) -> DataFrame:
    keyed = rows.withColumn("key", key)
    alphabet = share(rows.sparkSession, unicode_alphabet())

    hash_fn = partial(_hash_units, alphabet, units)
    winners = aggregate(
        _first_occurrences(keyed, key, hash_fn),
        ["key"],
        winners="collect_list(unit)",
        copied="collect_list(unit) FILTER (WHERE copies > 1)",
    )
    joined = keyed.join(winners, "key", "left")

    near_hash_fn = partial(_hash_near_duplicates, alphabet, units)
    near_winners = aggregate(
        _first_occurrences(joined, key, near_hash_fn, "winners", "copied"),
        ["key"],
        near_winners="collect_list(unit)",
    )
    joined = joined.join(near_winners, "key", "left")

    remove_fn = partial(_remove_duplicate_spans, alphabet, units)
    return with_computed_columns(
        joined, remove_fn, _REMOVAL_SCHEMA, "text", "winners", "copied", "near_winners"
    )


def _first_occurrences(
    rows: DataFrame, key: Column, hash_fn: Callable[..., list], *extra_cols: str
) -> DataFrame:
    """Return the `key` and `unit` of each digest's first occurrence, and its count as `copies`."""
    schema = "units array<struct<high: long, low: long>>"
    hashed = with_computed_columns(rows, hash_fn, schema, "text", *extra_cols)
    # Referencing the rank lets both aggregations and the result reuse one shuffle of the texts.
    keyed = hashed.select(key.alias("key"), "units")
    return aggregate(
        keyed.selectExpr("key.*", "posexplode(units) AS (unit, digest)"),
        ["digest.high", "digest.low"],
        first="min(struct(rank, tie_break, unit))",
        copies="count(*)",
    ).selectExpr("struct(first.rank, first.tie_break) AS key", "first.unit", "copies")


def _hash_units(
    alphabet: Callable[[], np.ndarray], units: DedupConfig, texts: list[str]
) -> list:
    words = Words(texts, alphabet())
    return _build_digest_arrays(words, units, *units.cut(words))


def _hash_near_duplicates(
    alphabet: Callable[[], np.ndarray],
    units: DedupConfig,
    texts: list[str],
    winners: list[list | None],
    copied: list[list | None],
) -> list:
    words = Words(texts, alphabet())
    starts, stops, offsets = units.cut(words)
    is_dup = ~_membership_mask(offsets, winners)
    has_dups = _membership_mask(offsets, copied)
    return _build_digest_arrays(
        words, units, *units.near_repeats(words, starts, stops, is_dup, has_dups)
    )


def _build_digest_arrays(
    words: Words,
    units: DedupConfig,
    starts: np.ndarray,
    stops: np.ndarray,
    offsets: np.ndarray,
) -> list:
    hashes = memoryview(words.hashes)
    spans = map(slice, starts.tolist(), stops.tolist())
    seeds = words.symbol_hashes(
        starts, stops, stops - starts < units.stretch_words
    ).tolist()
    digests = b"".join(
        xxh3_128_digest(hashes[span], seed) for span, seed in zip(spans, seeds)
    )
    halves = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    return [
        pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(halves, ["high", "low"])
        )
    ]


def _membership_mask(offsets: np.ndarray, index_lists: list[list | None]) -> np.ndarray:
    """Return a mask of the listed units. Each text's indices are relative to its offset."""
    mask = np.zeros(offsets[-1], bool)
    for offset, indices in zip(offsets, index_lists):
        mask[offset:][indices or []] = True
    return mask


def _coverage_mask(words: Words, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by any [start, stop) range."""
    size = len(words.hashes) + 1
    deltas = np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
    return deltas.cumsum()[:-1] > 0


def _remove_duplicate_spans(
    alphabet: Callable[[], np.ndarray],
    units: DedupConfig,
    texts: list[str],
    winners: list[list | None],
    copied: list[list | None],
    near_winners: list[list | None],
) -> list:
    words = Words(texts, alphabet())
    starts, stops, offsets = units.cut(words)
    is_dup = ~_membership_mask(offsets, winners)
    has_dups = _membership_mask(offsets, copied)
    near_starts, near_stops, near_offsets = units.near_repeats(
        words, starts, stops, is_dup, has_dups
    )
    near_is_dup = ~_membership_mask(near_offsets, near_winners)
    is_removed = _coverage_mask(words, starts[is_dup], stops[is_dup])
    is_removed |= _coverage_mask(
        words, near_starts[near_is_dup], near_stops[near_is_dup]
    )
    starts_line = np.zeros(len(words.hashes) + 1, bool)
    starts_line[words.line_starts()] = starts_line[-1] = True
    lengths, spans = [], []
    for text, begin, end in zip(texts, words.first, words.first[1:]):
        bounds = np.flatnonzero(
            np.diff(is_removed[begin:end], prepend=False, append=False)
        )
        runs = (begin + bounds).reshape(-1, 2).tolist()
        lengths.append([stop - start for start, stop in runs])
        spans.append(
            [
                _expand_span(text, *words.offsets(a, b), starts_line[a], starts_line[b])
                for a, b in runs
            ]
        )
    return [
        words.counts,
        [sum(run_lengths) for run_lengths in lengths],
        [max(run_lengths, default=0) >= units.stretch_words for run_lengths in lengths],
        spans,
        [
            remove_spans(text, ranges) if ranges else None
            for text, ranges in zip(texts, spans)
        ],
    ]


def _expand_span(
    text: str, start: int, end: int, starts_line: bool, ends_line: bool
) -> tuple[int, int]:
    """Extend a span over punctuation at line boundaries, and the line break after a full line."""
    if starts_line:
        start = text.rfind("\n", 0, start) + 1
    if ends_line:
        line_break = text.find("\n", end)
        end = len(text) if line_break < 0 else line_break + starts_line
    return int(start), int(end)
