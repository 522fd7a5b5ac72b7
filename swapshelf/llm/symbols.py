"""Detect symbols between words that affect meaning, such as operators, units and brackets."""

import unicodedata

import numpy as np

_QUOTES = "\"'«»‘’‚“”„¡¿"
# Treated as sentence punctuation unless directly followed by more text, as in `1.5` or `!=`.
_PUNCTUATION = ".,;:!?…。、，；：！？"
# Treated as list bullets when they start a line and are followed by a space.
_BULLETS = "-*•"


def find_symbols(code_points: np.ndarray, non_word_mask: np.ndarray) -> np.ndarray:
    """Return the indices of symbols in `code_points`, which must start and end with a newline."""
    indices = np.flatnonzero(non_word_mask & (code_points > ord(" ")))
    before = code_points[indices - 1]
    chars = code_points[indices]
    after = code_points[indices + 1]
    distinct_chars = map(chr, np.union1d(chars, after).tolist())
    blanks = "".join(
        char for char in distinct_chars if unicodedata.category(char)[0] in "CZ"
    )
    is_punct = _char_mask(chars, _PUNCTUATION) & _char_mask(
        after, blanks + _QUOTES + _PUNCTUATION
    )
    is_bullet = (
        _char_mask(chars, _BULLETS) & (before == ord("\n")) & (after == ord(" "))
    )
    return indices[~(_char_mask(chars, blanks + _QUOTES) | is_punct | is_bullet)]


def _char_mask(code_points: np.ndarray, characters: str) -> np.ndarray:
    return np.isin(code_points, [ord(char) for char in characters])
