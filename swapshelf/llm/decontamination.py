"""Detect benchmark contamination in training documents and remove the passages or documents.

The hashes of all normalised word windows (n-grams) in the benchmark are broadcast. Tasks compute
the same rolling hash over their documents and verify each match word by word, so the corpus is
never shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_union, coalesce, col, expr, sort_array

from swapshelf.llm.batches import share, with_computed_columns
from swapshelf.llm.frames import ColumnScope
from swapshelf.llm.words import (
    Words,
    ascii_alphabet,
    merge_intervals,
    run_hasher,
    remove_spans,
)
from swapshelf.operators.running import RunningAggregate, with_running_aggregates
from swapshelf.sources.scratch import materialize, materialize_with_metric

_SCAN_RESULT_DDL = """
    n_words long, n_hit long, hit_words array<array<long>>, items array<string>,
    spans array<struct<start: long, end: long>>, clean_text string
"""


class WindowSet:
    """An index of benchmark windows, stored as sorted hashes with a hash-prefix prefilter."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[str], window: int
    ):
        self.alphabet = ascii_alphabet()
        self._item_ids = item_ids
        self._words = words = Words(texts, self.alphabet)
        full_starts = words.window_starts(window)
        is_short = (0 < words.counts) & (words.counts < window)
        starts = np.concatenate([full_starts, words.first[:-1][is_short]])
        stops = np.concatenate([full_starts + window, words.first[1:][is_short]])
        hashes = run_hasher(words.hashes)(starts, stops)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._starts = starts[order]
        self._stops = stops[order]
        self._lengths = np.unique(stops - starts).tolist()
        prefix_bits = len(hashes).bit_length() + 4
        self._shift = 64 - prefix_bits
        self._has_prefix = np.zeros(2**prefix_bits, bool)
        self._has_prefix[hashes >> self._shift] = True

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, set]]:
        """Yield the start, stop and item ids of each benchmark window found in `words`."""
        hasher = run_hasher(words.hashes)
        items_by_ngram = {}
        for length in self._lengths:
            starts = words.window_starts(length)
            hashes = hasher(starts, starts + length)
            is_candidate = self._has_prefix[hashes >> self._shift]
            lows = np.searchsorted(self._hashes, hashes[is_candidate], side="left")
            highs = np.searchsorted(self._hashes, hashes[is_candidate], side="right")
            hits = np.column_stack([starts[is_candidate], lows, highs])[lows < highs]
            for start, low, high in hits.tolist():
                ngram = words.spelling(start, start + length)
                if ngram not in items_by_ngram:
                    items_by_ngram[ngram] = self._items_spelling(
                        ngram, slice(low, high)
                    )
                if items_by_ngram[ngram]:
                    yield start, start + length, items_by_ngram[ngram]

    def _items_spelling(self, ngram: tuple[str, ...], entries: slice) -> set:
        return {
            self._item_ids[self._words.owner[start]]
            for start, stop in zip(self._starts[entries], self._stops[entries])
            if self._words.spelling(start, stop) == ngram
        }


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    percent: float = 5,
    shard_chars: int = 4_000_000,
) -> DataFrame:
    """Measure the n-gram overlap between each `text` and the `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window
    is `window` consecutive words of an item, or all words of a shorter item. Adds these columns:

    - `n_words` and `n_hit`: the total word count and the number of words in matching windows;
    - `contaminated`: whether `n_hit` is non-zero and at least `percent` percent of `n_words`;
    - `items`: the ids of the matching items, as sorted strings;
    - `spans`: the code point offsets of the matches; `clean_text`: the text with them removed.

    Returns one row per input row, so empty input gives empty output. A null text has no words and
    stays null. Items without words match nothing, item ids are deduplicated, and items with a null
    id can match but are not listed.

    Each broadcast holds at most `shard_chars` characters plus one item, at about 15 bytes per
    character. A larger benchmark takes one scan per shard and gives the same result. Texts are
    scanned whole, so memory use is proportional to the longest. Other columns pass through unless
    replaced by an added column of the same name.
    """
    scope = ColumnScope(documents, "text")
    input_df = scope.rows.selectExpr(
        "*",
        "CAST(array() AS array<array<long>>) AS earlier_words",
        "array() AS earlier_items",
    )
    scanned_df = None
    for item_ids, texts in _iter_benchmark_shards(benchmark, shard_chars):
        if scanned_df is not None:
            state_exprs = ("hit_words AS earlier_words", "items AS earlier_items")
            input_df = materialize(
                scanned_df.selectExpr(*scope.rows.columns, *state_exprs)
            )
        scan = partial(
            _scan_texts,
            share(documents.sparkSession, WindowSet(item_ids, texts, window)),
        )
        scanned_df = with_computed_columns(
            input_df, scan, _SCAN_RESULT_DDL, "text", "earlier_words"
        )
        scanned_df = scanned_df.withColumn(
            "items", sort_array(array_union("earlier_items", "items"))
        )
    flagged_df = scanned_df.withColumns(
        {
            "contaminated": expr(f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words"),
            "clean_text": coalesce("clean_text", "text"),
        }
    )
    return scope.result(
        flagged_df, "n_words", "n_hit", "contaminated", "items", "spans", "clean_text"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    scope = ColumnScope(documents, "text")
    flagged_df = find_contamination(scope.rows, benchmark, **options)
    return scope.result(flagged_df.where("NOT contaminated"))


def cut_benchmark_spans(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove the spans matched by `find_contamination` from `text`, keeping all rows."""
    scope = ColumnScope(documents, "text")
    flagged_df = find_contamination(scope.rows, benchmark, **options)
    return scope.result(flagged_df.withColumn("text", col("clean_text")))


def _iter_benchmark_shards(
    benchmark: DataFrame, shard_chars: int
) -> Iterator[tuple[list, list]]:
    """Yield the ids and texts of each size-bounded shard, or one empty shard if there are none."""
    items_df = benchmark.selectExpr("string(item_id) AS item_id", "text").where(
        "text <> ''"
    )
    preceding_chars = RunningAggregate("sum", "length(text)", before=True)
    offsets_df = with_running_aggregates(
        items_df.distinct(), [], ["item_id", "xxhash64(text)"], before=preceding_chars
    )
    sharded_df, max_shard = materialize_with_metric(
        offsets_df.withColumn("shard", expr(f"before div {shard_chars}")), "max(shard)"
    )
    for shard in range(max_shard + 1):
        table = sharded_df.where(f"shard = {shard}").select("item_id", "text").toArrow()
        yield table["item_id"].to_pylist(), table["text"].to_pylist()


def _scan_texts(
    shared: Callable[[], WindowSet], texts: list[str], hit_words: list[list]
) -> list:
    """Merge this shard's matches with earlier ones and return the `_SCAN_RESULT_DDL` columns."""
    windows = shared()
    words = Words(texts, windows.alphabet)
    matched_items = [set() for _ in texts]
    for start, stop, item_ids in windows.occurrences(words):
        text_index = words.owner[start]
        hit_words[text_index].append(
            (start - words.first[text_index], stop - words.first[text_index])
        )
        matched_items[text_index] |= item_ids
    hit_words = [merge_intervals(intervals) for intervals in hit_words]
    spans = [
        (
            list(zip(*words.offsets(*(first_word + np.transpose(intervals)))))
            if intervals
            else []
        )
        for first_word, intervals in zip(words.first, hit_words)
    ]
    return [
        words.counts,
        [sum(stop - start for start, stop in intervals) for intervals in hit_words],
        hit_words,
        [list(item_ids - {None}) for item_ids in matched_items],
        spans,
        [
            remove_spans(text, text_spans) if text_spans else None
            for text, text_spans in zip(texts, spans)
        ],
    ]
