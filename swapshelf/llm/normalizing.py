"""SentencePiece normalisation that tracks the source offset of every output byte.

A model stores its rules as a precompiled character map: a double-array trie of byte strings and a
pool of replacements. The longest matching rule applies at each position, and every byte of its
replacement maps to the start of the match. The trie is traversed only from positions whose first
two bytes can start a match. Whitespace rules are then applied as vectorised array operations.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

# The symbol that represents a space in pieces.
SPACE_MARKER = "▁".encode()
_SPACE = ord(" ")


class CharacterMap:
    """A model's `compiled` rules. User-defined `symbols` take precedence and are left unchanged."""

    def __init__(self, compiled: bytes, symbols: Sequence[bytes] = ()):
        trie_size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4 : 4 + trie_size], "<u4").tolist()
        self._replacements = compiled[4 + trie_size :]
        self._symbols = sorted(symbols, key=len, reverse=True)
        self._leads_in = np.zeros((256, 256), bool)
        self._leads_in[[symbol[0] for symbol in symbols]] = True
        for first in range(256):
            for unit, node in self._walk([first]):
                for second in range(256):
                    self._leads_in[first, second] |= _has_leaf(unit) or self._has(
                        node, second
                    )

    def replacements(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Yield (start, stop, replacement) for each longest match, from left to right."""
        if not (self._units or self._symbols):
            return
        data = np.frombuffer(text + b"\0", np.uint8)
        prev_stop = 0
        for start in np.flatnonzero(self._leads_in[data[:-1], data[1:]]).tolist():
            if start >= prev_stop and (match := self.longest(text, start)):
                prev_stop = match[0]
                yield start, *match

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Return (stop, replacement) for the longest match at `start`, or None if there is none."""
        for symbol in self._symbols:
            if text.startswith(symbol, start):
                return start + len(symbol), symbol
        match = None
        for stop, (unit, node) in zip(
            count(start + 1), self._walk(memoryview(text)[start:])
        ):
            if _has_leaf(unit):
                offset = self._units[node] & 0x7FFFFFFF
                match = (
                    stop,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return match

    def _walk(self, path: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the trie unit and child base index for each byte, up to the first mismatch."""
        node = _offset(self._units[0]) if self._units else 0
        for byte in path:
            if not self._has(node, byte):
                return
            unit = self._units[node ^ byte]
            node ^= byte ^ _offset(unit)
            yield unit, node

    def _has(self, node: int, byte: int) -> bool:
        child = node ^ byte
        return (
            0 < byte
            and child < len(self._units)
            and self._units[child] & 0x800000FF == byte
        )


def _has_leaf(unit: int) -> bool:
    return bool(unit & 0x100)


def _offset(unit: int) -> int:
    return unit >> 10 << (8 if unit & 0x200 else 0)


class Normalizer(NamedTuple):
    """Applies the character map in `rules`, followed by the whitespace settings.

    `pad` adds a dummy space, `squeeze` collapses consecutive spaces and trims both ends, and `mark`
    replaces each space with `SPACE_MARKER`. The dummy space is prepended, unless `trailing` is set
    to treat spaces as word suffixes.
    """

    rules: CharacterMap
    pad: bool
    squeeze: bool
    mark: bool
    trailing: bool

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised bytes and their offsets in `text`, including the end offset."""
        normalized, offsets = self._mapped(text)
        if self.squeeze:
            normalized, offsets = _remove_extra_spaces(normalized, offsets)
        start = self._after_leading_spaces(text) if self.squeeze else 0
        if self.pad and text and not self.trailing:
            normalized = b" " + normalized
            offsets = np.concatenate([[start], offsets], dtype=np.int32)
        if self.mark:
            is_space = np.frombuffer(normalized + b"\0", np.uint8) == _SPACE
            offsets = offsets.repeat(np.where(is_space, len(SPACE_MARKER), 1))
            normalized = normalized.replace(b" ", SPACE_MARKER)
        space = SPACE_MARKER if self.mark else b" "
        if self.squeeze:
            normalized = normalized.decode().rstrip(space.decode()).encode()
        offsets = offsets[: len(normalized) + 1]
        if self.pad and self.trailing and start < len(text):
            return normalized + space, np.pad(offsets, (0, len(space)), "edge")
        return normalized, offsets

    def _after_leading_spaces(self, text: bytes) -> int:
        pos = 0
        while (
            match := self.rules.longest(text, pos) or (pos + 1, text[pos : pos + 1])
        )[1] == b" ":
            pos = match[0]
        return pos

    def _mapped(self, text: bytes) -> tuple[bytes, np.ndarray]:
        # UTF-8 continuation bytes map to the offset of their lead byte.
        is_lead_byte = np.frombuffer(text + b"\0", np.uint8) & 0xC0 != 0x80
        char_starts = np.maximum.accumulate(
            is_lead_byte * np.arange(len(text) + 1, dtype=np.int32)
        )
        parts, offsets, prev_stop = [], [], 0
        for start, stop, replacement in self.rules.replacements(text):
            parts += [text[prev_stop:start], replacement]
            offsets += [
                char_starts[prev_stop:start],
                np.full(len(replacement), start, np.int32),
            ]
            prev_stop = stop
        return b"".join([*parts, text[prev_stop:]]), np.concatenate(
            [*offsets, char_starts[prev_stop:]]
        )


def _remove_extra_spaces(text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Drop leading spaces. In other runs, keep only spaces with the run's first source offset."""
    data = np.frombuffer(text + b"\0", np.uint8)
    is_non_space = data != _SPACE
    run_starts = np.maximum.accumulate(is_non_space * np.arange(1, len(data) + 1))
    keep_mask = is_non_space | (run_starts > 0) & (
        offsets.take(run_starts, mode="clip") == offsets
    )
    return data[keep_mask][:-1].tobytes(), offsets[keep_mask]
