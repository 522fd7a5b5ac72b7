"""Vectorised hashing of the context around spans and tokens in a batch of texts.

A span has up to four context features, or *cues*: one word of left context, two words of left
context, one word of context on each side, and two words of right context. Case, digits and runs of
whitespace are normalised. Each cue is hashed in constant time, so the cost of matching does not
depend on the number of cues being searched for.
"""

import re
import sys
from collections.abc import Sequence

import numpy as np

from swapshelf.llm.words import run_hasher

# Characters that can join words into a single token.
CONNECTORS = ".@%+/-"
# Maximum characters per side when a cue is rendered as text. Its hash covers the full context.
SPELT_CHARS = 48

_IN_WORD, _CONNECTS = 1 << 31, 1 << 30
_SPACE = ord(" ")


def build_cue_alphabet() -> np.ndarray:
    """Build a code point normalisation table, with flags for word and connector characters."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    alphabet = np.arange(len(all_chars), dtype=np.uint32)
    for char in filter(str.istitle, all_chars):
        alphabet[ord(char)] = ord(char.lower()[0])
    for pattern, value in ((r"\s+", _SPACE), (r"\d+", ord("0"))):
        for match in re.finditer(pattern, all_chars):
            alphabet[slice(*match.span())] = value
    for match in re.finditer(r"\w+", all_chars):
        alphabet[slice(*match.span())] |= _IN_WORD
    alphabet[list(map(ord, CONNECTORS))] |= _CONNECTS
    return alphabet


class CueExtractor:
    """Extracts cues from concatenated texts. `starts` and `stops` index the normalised buffer."""

    def __init__(self, texts: Sequence[str], alphabet: np.ndarray):
        code_points = np.frombuffer(
            "\0".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        letters = alphabet.take(code_points)
        is_space = letters == _SPACE
        self._dropped = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
        self._letters = np.delete(letters, self._dropped)
        self._origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._begins = self._origins - np.searchsorted(self._dropped, self._origins)
        boundaries = np.flatnonzero(np.diff(self._letters >= _IN_WORD)) + 1
        self._word_starts = boundaries[0::2].copy()
        self._word_stops = boundaries[1::2].copy()
        self._hash = run_hasher(self._letters + 1)

    def spans(
        self, spans_by_text: Sequence[Sequence[tuple[int, int]]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text offsets to start and stop positions in the normalised buffer."""
        offsets = (
            np.array([span for spans in spans_by_text for span in spans], int)
            .reshape(-1, 2)
            .T
        )
        offsets += self._origins[:-1].repeat(list(map(len, spans_by_text)))
        return tuple(offsets - np.searchsorted(self._dropped, offsets))

    def offsets(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each start position to its text index and its offset in the original text."""
        text_indices = self._owners(starts)
        skipped = np.searchsorted(
            self._dropped - np.arange(len(self._dropped)), starts, "right"
        )
        return text_indices, starts + skipped - self._origins[text_indices]

    def tokens_outside(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the tokens (runs of connected words) that do not overlap the given spans."""
        token_ids = np.cumsum(self._letters < _CONNECTS, dtype=np.int32)[
            self._word_starts
        ]
        token_starts = self._word_starts[np.diff(token_ids, prepend=-1) != 0]
        token_stops = self._word_stops[np.diff(token_ids, append=-1) != 0]
        is_outside = np.ones(len(token_starts), bool)
        for low, high in zip(
            token_stops.searchsorted(starts, "right"), token_starts.searchsorted(stops)
        ):
            is_outside[low:high] = False
        return token_starts[is_outside], token_stops[is_outside]

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return one row of hashes for each of the four cues. Blank or duplicate cues are 0."""
        (near_left, far_left), (near_right, far_right) = self._reaches(starts, stops)
        left_hash = self._hash(near_left, starts)
        # Rotate the right-context hashes to distinguish them from the same text on the left.
        right_hashes = [
            x << 1 | x >> 63
            for x in (self._hash(stops, near_right), self._hash(stops, far_right))
        ]
        cues = np.stack(
            [
                left_hash,
                self._hash(far_left, starts),
                left_hash ^ right_hashes[0],
                right_hashes[1],
            ]
        )
        has_left = starts - near_left > (self._letters[near_left] == _SPACE)
        has_right = near_right - stops > (self._letters[stops] == _SPACE)
        has_two_sided = (has_left | has_right) & (near_right > stops)
        valid_masks = [
            has_left,
            far_left < near_left,
            has_two_sided,
            has_right & (cues[3] != cues[2]),
        ]
        return (cues * np.stack(valid_masks)).view(np.int64)

    def spellings(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> list[list[tuple[str, str]]]:
        """Return the left and right context strings of each span's four cues."""
        left_bounds, right_bounds = self._reaches(starts, stops)
        lefts = [
            map(self._text, np.maximum(pos, starts - SPELT_CHARS), starts)
            for pos in left_bounds
        ]
        rights = [
            map(self._text, stops, np.minimum(pos, stops + SPELT_CHARS))
            for pos in right_bounds
        ]
        return [
            [(a, ""), (b, ""), (a, c), ("", d)] for a, b, c, d in zip(*lefts, *rights)
        ]

    def _reaches(self, starts: np.ndarray, stops: np.ndarray) -> tuple[list, list]:
        """Return the one- and two-word context bounds around each span, clipped to its text."""
        text_indices = self._owners(starts)
        padded_starts = np.concatenate([[0, 0], self._word_starts])
        padded_stops = np.concatenate([self._word_stops, [len(self._letters)] * 2])
        left = self._word_starts.searchsorted(starts)
        right = padded_stops.searchsorted(stops, "right")
        text_starts = self._begins[text_indices]
        text_stops = self._begins[text_indices + 1] - 1
        return (
            [np.maximum(padded_starts[left + step], text_starts) for step in (1, 0)],
            [np.minimum(padded_stops[right + step], text_stops) for step in (0, 1)],
        )

    def _owners(self, starts: np.ndarray) -> np.ndarray:
        return self._begins.searchsorted(starts, "right") - 1

    def _text(self, start: int, stop: int) -> str:
        return (self._letters[start:stop] & _CONNECTS - 1).tobytes().decode("utf-32-le")
