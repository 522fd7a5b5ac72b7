"""Vectorised word tokenisation, normalisation and hashing for batches of texts."""

import sys
import unicodedata
from collections.abc import Callable, Iterable, Sequence

import numpy as np

from swapshelf.llm.symbols import find_symbols

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**64)
_LOW_BITS = 12

# Higher Unicode planes contain no cased letters or punctuation.
_FOLDED_CODE_POINTS = 0x20000


def ascii_alphabet() -> np.ndarray:
    """Build a code point lookup table that lowercases ASCII and maps ASCII separators to 0."""
    alphabet = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    alphabet[:128] = [
        ord(char.lower()) * char.isalnum() for char in map(chr, range(128))
    ]
    return alphabet


def unicode_alphabet() -> np.ndarray:
    """Build a case-folding lookup table that maps all but letters, marks and numbers to 0."""
    alphabet = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    alphabet[:_FOLDED_CODE_POINTS] = [
        ord(min(char.casefold(), char.lower(), key=len)[0])
        * (unicodedata.category(char)[0] in "LMN")
        for char in map(chr, range(_FOLDED_CODE_POINTS))
    ]
    return alphabet


def run_hasher(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a polynomial hash function that hashes each slice `values[start:stop]` in O(1)."""
    terms = np.multiply.outer(*_power_tables(_HASH_MULTIPLIER, len(values))).ravel()[
        : len(values) + 1
    ]
    terms[1:] *= values
    prefix_sums, (high, low) = terms.cumsum(), _power_tables(
        _HASH_MULTIPLIER_INVERSE, len(values)
    )

    def hash_slices(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        inverses = high[(start + 1) >> _LOW_BITS] * low[(start + 1) & (len(low) - 1)]
        mixed = (prefix_sums[stop] - prefix_sums[start]) * inverses
        mixed = (mixed ^ mixed >> 32) * np.uint64(_HASH_MULTIPLIER)
        return mixed ^ mixed >> 29

    return hash_slices


def _power_tables(base: int, max_exponent: int) -> tuple[np.ndarray, np.ndarray]:
    """Precompute powers of `base` for the high and low bits of exponents up to `max_exponent`."""
    low = np.ones(2**_LOW_BITS + 1, np.uint64)
    np.cumprod(np.full(2**_LOW_BITS, base, np.uint64), out=low[1:])
    return (
        low[-1] ** np.arange((max_exponent >> _LOW_BITS) + 1, dtype=np.uint64),
        low[:-1],
    )


class Words:
    """A tokenised batch of texts, with a 64-bit hash of each normalised word.

    Words are indexed across the batch. Text i spans indices `first[i]` to `first[i + 1]`
    (exclusive), and `owner` maps each word to the index of its text.
    """

    def __init__(self, texts: Sequence[str], alphabet: np.ndarray):
        self._points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        self._alphabet = alphabet
        self._origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        normalised = alphabet.take(self._points)
        is_word_char = normalised != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        self.hashes = run_hasher(normalised)(self._starts, self._ends)
        self.first = np.searchsorted(self._starts, self._origins)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of `length` words within a single text."""
        end_text_ids = self.owner[length - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_ids)] == end_text_ids)

    def spelling(self, start: int, stop: int) -> tuple[str, ...]:
        """Return the words in a span as normalised strings."""
        chars = self._alphabet.take(
            self._points[self._starts[start] : self._ends[stop - 1]]
        )
        return tuple(
            filter(None, chars.astype("<u4").tobytes().decode("utf-32-le").split("\0"))
        )

    def offsets(
        self, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of word spans in their original texts."""
        text_offsets = self._origins[self.owner[start]]
        return self._starts[start] - text_offsets, self._ends[stop - 1] - text_offsets

    def line_starts(self, min_newlines: int = 1) -> np.ndarray:
        """Return indices of words that start a text or follow at least `min_newlines` newlines."""
        next_word = np.searchsorted(
            self._starts, np.flatnonzero(self._points == ord("\n"))
        )
        word_indices, newline_counts = np.unique(next_word, return_counts=True)
        starts = np.union1d(word_indices[newline_counts >= min_newlines], self.first)
        return starts[starts < len(self.hashes)]

    def symbol_hashes(
        self, start: np.ndarray, stop: np.ndarray, expand: np.ndarray
    ) -> np.ndarray:
        """Hash each span's symbols and their relative word positions; 0 if it has no symbols.

        Spans where `expand` is true are extended to their line boundaries.
        """
        symbol_offsets = find_symbols(
            self._points, self._alphabet.take(self._points) == 0
        )
        newlines = np.flatnonzero(self._points == ord("\n"))
        begin = self._starts[start]
        end = self._ends[stop - 1]
        begin = np.where(expand, newlines[np.searchsorted(newlines, begin) - 1], begin)
        end = np.where(expand, newlines[np.searchsorted(newlines, end)], end)
        low, high = np.searchsorted(symbol_offsets, [begin, end])
        has_symbols = low < high
        low, high = low[has_symbols], high[has_symbols]
        next_word = np.searchsorted(self._starts, symbol_offsets)
        gaps = np.diff(next_word, append=len(self.hashes)).astype(np.uint64)
        position_hashes = run_hasher(gaps)(low, high - 1) + np.uint64(
            next_word[low] - start[has_symbols]
        )
        hashes = np.zeros(len(start), np.uint64)
        hashes[has_symbols] = run_hasher(self._points[symbol_offsets])(
            low, high
        ) + position_hashes * np.uint64(_HASH_MULTIPLIER)
        return hashes


def merge_intervals(intervals: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Sort half-open intervals and merge overlapping or adjacent ones."""
    merged = []
    for start, stop in sorted(map(tuple, intervals)):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def remove_spans(text: str, spans: Sequence[tuple[int, int]]) -> str:
    """Remove sorted, disjoint spans from a text."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
