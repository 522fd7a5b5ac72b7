import numpy as np
import pytest

from swapshelf.llm.words import run_hasher

MULTIPLIER = 0x9E3779B97F4A7C15


def reference_ngram_hash(ngram: list[int]) -> int:
    mixed = (
        sum(value * pow(MULTIPLIER, i, 2**64) for i, value in enumerate(ngram)) % 2**64
    )
    mixed = (mixed ^ mixed >> 32) * MULTIPLIER % 2**64
    return mixed ^ mixed >> 29


@pytest.mark.parametrize("size", [0, 1, 4095, 4096, 4097, 9000])
def test_ngram_hash_is_position_independent(size):
    values = np.random.default_rng(size).integers(2**64, size=size, dtype=np.uint64)
    starts = np.arange(size)
    stops = np.minimum(starts + starts % 5, size)
    expected = [
        reference_ngram_hash(values[start:stop].tolist())
        for start, stop in zip(starts, stops)
    ]
    assert run_hasher(values)(starts, stops).tolist() == expected
