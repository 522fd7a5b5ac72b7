"""Classify text as toxic or ordinary by which of two zstandard dictionaries compresses it better.

zstandard trains one dictionary on windows of toxic texts and one on windows of ordinary texts.
Most of a toxic text is ordinary, so two techniques keep noise from masking the informative words:

- Every word is encoded as an eight-byte hash. A match is then a whole word, and a short word
  saves as many bytes as a long one.
- The ordinary dictionary is large and the toxic one small, and the toxic compressor uses both. It
  therefore gains only on content that is common in toxic text and absent from the large dictionary.
"""

import math
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from itertools import chain, compress, product
from typing import NamedTuple

import numpy as np
import zstandard
from xxhash import xxh3_64_digest

WINDOW_WORDS = 8
# Score a text by its most toxic segment of this many windows, so length does not dilute a passage.
SEGMENT_WINDOWS = 64
# Cap on a single window's gain above the threshold.
MAX_EXCESS_GAIN = 4
ORDINARY_DICTIONARY_BYTES = 2**21
# Minimum score for a text to be classified as toxic.
CUTOFF = 0.7

CALIBRATION_FOLDS = 3
# Hyperparameter grid for calibration: the toxic dictionary size, the per-window gain threshold in
# bytes, and the cost of a false negative relative to a false positive.
TOXIC_DICTIONARY_BYTES = (2**10, 2**13, 2**16)
THRESHOLDS = range(6)
MISS_COSTS = (1, 2, 4, 8, 16)

_NON_WORD_PATTERN = re.compile(r"\W+")
_CODE_BYTES = 8
# zstandard stores a window uncompressed unless it shrinks by a few bytes, and does not search for
# matches at the very end. Either would hide small gains, so windows are padded on both sides.
_PADDING = bytes(20)
# Maximum header size of a trained dictionary.
_HEADER_BYTES = 256


class CompressionDictionaries:
    """Compares how well text windows compress with a toxic and an ordinary dictionary."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = toxic, ordinary

    def __reduce__(self) -> tuple:
        return type(self), (self.toxic, self.ordinary)

    @cached_property
    def _compressors(self) -> list[Callable[[bytes], bytes]]:
        return [
            _make_compressor(self.ordinary),
            _make_compressor(self.toxic + self.ordinary),
        ]

    def gains(self, text: str) -> np.ndarray:
        """Return the bytes saved by the toxic dictionary for each window of the full text."""
        coded, (ordinary, toxic) = _encode_words(text), self._compressors
        return _lengths(ordinary, coded) - _lengths(toxic, coded)


class CompressionClassifier(NamedTuple):
    dictionaries: CompressionDictionaries
    threshold: int
    coefficients: np.ndarray

    def score(self, text: str) -> float:
        """Return a score from 0 to 1, where higher means the text is more likely toxic."""
        features = _extract_features(self.dictionaries.gains(text), self.threshold)
        return float(_sigmoid(self.coefficients @ features))


def fit_classifier(
    toxic: Sequence[str], ordinary: Sequence[str], odds: float = 1.0
) -> CompressionClassifier:
    """Train the dictionaries and tune the other parameters by cross-validation on the same texts.

    `odds` is the prior odds of a text being toxic. If either class is empty, every score is 0.5.
    """
    if not toxic or not ordinary:
        return CompressionClassifier(CompressionDictionaries(b"", b""), 0, np.zeros(3))
    texts = [_encode_words(text) for text in chain(toxic, ordinary)]
    labels = np.arange(len(texts)) < len(toxic)
    gains = _cross_validated_gains(texts, labels)
    features = {
        (size, threshold): np.array(
            [_extract_features(text_gains, threshold) for text_gains in gains[size]]
        )
        for size, threshold in product(gains, THRESHOLDS)
    }
    fits = {
        params: _fit_logistic(matrix, labels) for params, matrix in features.items()
    }
    size, threshold = best_params = min(fits, key=lambda params: fits[params][0])
    coefficients = fits[best_params][1] + [math.log(odds), 0, 0]
    coefficients[0] += math.log(
        _select_miss_cost(features[best_params] @ coefficients, labels, odds)
    )
    dictionaries = CompressionDictionaries(
        _train_dictionary(compress(texts, labels), size),
        _train_dictionary(compress(texts, ~labels), ORDINARY_DICTIONARY_BYTES),
    )
    return CompressionClassifier(dictionaries, threshold, coefficients)


def _cross_validated_gains(
    texts: list[bytes], labels: np.ndarray
) -> dict[int, list[np.ndarray]]:
    """Return each text's out-of-fold gains, keyed by toxic dictionary size."""
    folds = np.arange(len(texts)) % CALIBRATION_FOLDS
    gains = {size: [None] * len(texts) for size in TOXIC_DICTIONARY_BYTES}
    for fold in range(CALIBRATION_FOLDS):
        train_mask = folds != fold
        ordinary = _train_dictionary(
            compress(texts, train_mask & ~labels), ORDINARY_DICTIONARY_BYTES
        )
        ordinary_compressor = _make_compressor(ordinary)
        baseline_lengths = {
            i: _lengths(ordinary_compressor, texts[i])
            for i in np.flatnonzero(~train_mask)
        }
        for size in TOXIC_DICTIONARY_BYTES:
            toxic_compressor = _make_compressor(
                _train_dictionary(compress(texts, train_mask & labels), size) + ordinary
            )
            for i, lengths in baseline_lengths.items():
                gains[size][i] = lengths - _lengths(toxic_compressor, texts[i])
    return gains


def _select_miss_cost(logits: np.ndarray, labels: np.ndarray, odds: float) -> int:
    """Return the odds multiplier that maximizes F1 at `CUTOFF`, given the prior `odds`."""

    def f1(cost: int) -> float:
        flagged = _sigmoid(logits + math.log(cost)) >= CUTOFF
        true_positives = odds * flagged[labels].mean()
        false_positives = flagged[~labels].mean()
        return 2 * true_positives / (odds + true_positives + false_positives)

    return max(MISS_COSTS, key=f1)


def _encode_words(text: str) -> bytes:
    """Encode a text as concatenated word hashes, ignoring case and punctuation."""
    return b"".join(
        map(xxh3_64_digest, _NON_WORD_PATTERN.sub(" ", text.lower()).encode().split())
    )


def _windows(coded: bytes) -> Iterable[bytes]:
    size = WINDOW_WORDS * _CODE_BYTES
    return (coded[offset : offset + size] for offset in range(0, len(coded), size))


def _lengths(compressor: Callable[[bytes], bytes], coded: bytes) -> np.ndarray:
    return np.array(
        [len(compressor(_PADDING + window + _PADDING)) for window in _windows(coded)],
        int,
    )


def _train_dictionary(texts: Iterable[bytes], size: int) -> bytes:
    """Train a dictionary of at most `size` bytes on the deduplicated windows of the texts.

    The trainer selects content from each part of its input in turn, then drops its first (and best)
    selections to make room for the header. Noise is prepended so that it is dropped instead, which
    also allows training on very few windows.
    """
    windows = list(dict.fromkeys(chain.from_iterable(map(_windows, texts))))
    dropped_bytes = sum(map(len, windows)) * _HEADER_BYTES // (size - _HEADER_BYTES)
    noise = np.random.default_rng(0).bytes(max(dropped_bytes, 10 * _HEADER_BYTES))
    settings = {
        "k": _CODE_BYTES,
        "d": _CODE_BYTES,
        "f": 22,
        "split_point": 1.0,
        "level": 1,
    }
    return zstandard.train_dictionary(
        size, [*_windows(noise), *windows], **settings
    ).as_bytes()


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    """Build a compressor from a raw-content dictionary.

    Raw content has no entropy tables, so only dictionary matches affect the compressed size.
    """
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=22,
        hash_log=22,
        search_log=2,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=settings
    ).compress


def _extract_features(gains: np.ndarray, threshold: int) -> np.ndarray:
    """Return features for the intercept, the highest segment excess gain and the text length.

    The length term corrects for chance matches, which are more likely in longer texts.
    """
    totals = np.append(
        np.zeros(SEGMENT_WINDOWS), (gains - threshold).clip(0, MAX_EXCESS_GAIN)
    ).cumsum()
    max_gain = (totals[SEGMENT_WINDOWS:] - totals[:-SEGMENT_WINDOWS]).max(initial=0)
    return np.array([1, math.sqrt(max_gain), math.log1p(len(gains)) * (max_gain > 0)])


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a class-balanced ridge logistic regression and return its loss and coefficients."""
    weights = 0.5 / np.where(labels, labels.mean(), 1 - labels.mean())
    coefficients, ridge = np.zeros(3), 0.5 * np.eye(3)
    for _ in range(30):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + ridge @ coefficients
        hessian = (features.T * weights * probs * (1 - probs)) @ features + ridge
        coefficients -= np.linalg.solve(hessian, gradient)
    margins = np.where(labels, 1, -1) * (features @ coefficients)
    return weights @ np.logaddexp(0, -margins), coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
