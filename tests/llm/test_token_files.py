import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from swapshelf.llm import tokenizing
from swapshelf.llm.jobs import TOKENIZER_NAME, token_checksums
from swapshelf.llm.range_coder import (
    CorruptBlockError,
    _DigitBuffer,
    decode_block,
    encode_block,
)
from swapshelf.llm.token_files import read_token_files, write_token_files
from swapshelf.llm.tokenizing import TextEncoder
from tests.llm.corpus import collect_column_by_doc_id, numbered, generate_text

FRAGMENTS = st.sampled_from(
    [*"aZÉßÿЖё×Σİ7.,!'<|>_-😀́̌ \x1c \n", "J", "'s", "the", "<|endoftext|>"]
)


@pytest.mark.parametrize("vocabulary", [1, 2, 300, 49_408, 2**16, 200_000])
@pytest.mark.parametrize("count", [1, 2, 512, 513, 20_000])
def test_blocks_round_trip(vocabulary, count):
    rng = np.random.default_rng(count)
    skewed_ids = (vocabulary - rng.zipf(1.3, count)) % vocabulary
    for ids in (rng.integers(vocabulary, size=count), skewed_ids):
        assert np.array_equal(decode_block(encode_block(ids, vocabulary)), ids)


def test_each_context_order_improves_compression():
    def bits_per_token(ids: np.ndarray) -> float:
        block = encode_block(ids, 4096)
        assert np.array_equal(decode_block(block), ids)
        return 8 * len(block) / len(ids)

    rng = np.random.default_rng(1)
    assert bits_per_token(rng.integers(16, size=100_000)) < 4.6
    assert bits_per_token(np.tile(rng.permutation(1000), 100)) < 0.6
    # Each token has about ten possible successors here, but most bigrams have only one.
    assert bits_per_token(np.tile(rng.integers(200, size=2000), 50)) < 2


def test_carry_propagates_through_max_value_digits():
    digits, lane = _DigitBuffer(1), np.array([0])
    for value in (5, 2**32 - 1, 2**32 - 1, 2**32 + 7):
        digits.emit(lane, np.array([value], np.uint64))
    assert np.frombuffer(digits.to_bytes(), "<u4").tolist() == [6, 0, 0, 7]


def test_decode_rejects_truncated_or_corrupt_blocks():
    block = encode_block(np.arange(40), 100)
    for i in range(len(block)):
        for corrupted in (
            block[:i],
            block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_NAME, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(
    tokenizer_folder, monkeypatch, name, by_word
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 30)
    tokenizer_json = Path(tokenizer_folder, name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    assert encoder.by_word is by_word

    def assert_encodings_match(texts: list[str]) -> None:
        encoded = encoder.encode(pa.array(texts, pa.string()))
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(ids, "H").tolist() for ids in encoded] == [
            e.ids for e in expected
        ]

    assert_encodings_match(
        [" ".join(f"{char} a{char}b {char}a." for char in map(chr, range(0x500)))]
    )
    texts_strategy = st.lists(st.one_of(st.lists(FRAGMENTS).map("".join), st.text()))
    settings(deadline=None, database=None)(
        given(texts_strategy)(assert_encodings_match)
    )()


def test_token_files_contain_all_documents_in_order(spark, sample, tokenizer_folder):
    folder, documents = sample
    tokenizer = Tokenizer.from_file(f"{tokenizer_folder}/{TOKENIZER_NAME}")
    expected = Counter()
    for doc in documents:
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 2]
        expected[doc["doc_id"], len(ids), zlib.crc32(np.array(ids, "<u4"))] += 1
    rows = sorted(token_checksums(spark, folder).collect(), key=lambda row: row.start)
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows])[:-1],
    ]
    sort_keys = [(row.doc_id is None, row.doc_id) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_blocks_decode_independently(spark, tmp_path, tokenizer_folder):
    texts = [generate_text(seed, 50) for seed in range(60)]
    tokenizer_path = f"{tokenizer_folder}/byte_bpe_50k.json"
    folder = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    write_token_files(
        numbered(spark, texts), folder, tokenizer_path, end_id=50_256, block_tokens=500
    )
    stored_ids = collect_column_by_doc_id(read_token_files(spark, folder), "ids")
    assert tokenizer.decode_batch(stored_ids) == texts
    blocks = spark.read.parquet(folder).collect()
    assert len(blocks) > 10
    for block in blocks:
        ids = [token_id for doc_id in block.doc_ids for token_id in stored_ids[doc_id]]
        assert decode_block(bytes(block.coded)).tolist() == ids
