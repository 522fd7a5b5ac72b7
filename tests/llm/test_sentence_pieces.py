from collections import Counter
from hashlib import sha256
from importlib.resources import files
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from swapshelf.llm import piece_model
from swapshelf.llm.jobs import PIECE_MODEL_NAME, piece_checksums
from swapshelf.llm.piece_model import PieceModel
from swapshelf.llm.sentence_pieces import piece_substrings, decode_pieces, encode_pieces
from tests.llm.corpus import (
    collect_row_counts,
    collect_column_by_doc_id,
    numbered,
    generate_text,
)
from tests.support import get_query_plan

FRAGMENTS = [*" \t\n\r\0\x01▁aA😀🦩ﬁ①㈱ｶﾞ¨İß　\xa0​̣́�ﷺ", " " * 17]
FRAGMENTS += ["the", "ing", "ệ", "각", "<s>", "<0x41>", "<Ｘ>", "<Ｘ"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
    "".join
)


def encode_protobuf_field(field_number: int, value: int | bytes) -> bytes:
    """Encode a protobuf field. Appending it to a serialized model overrides or extends the model."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def encode_normalizer_spec(
    rule_name: str, add_dummy_prefix: int, remove_extra_whitespaces: int
) -> bytes:
    charsmap = (
        files("sentencepiece") / "package_data" / f"{rule_name}.bin"
    ).read_bytes()
    return encode_protobuf_field(
        3,
        encode_protobuf_field(2, charsmap)
        + encode_protobuf_field(3, add_dummy_prefix)
        + encode_protobuf_field(4, remove_extra_whitespaces),
    )


def without_byte_pieces(model: bytes) -> bytes:
    return b"".join(
        encode_protobuf_field(field_number, value)
        for field_number, values in piece_model._fields(model).items()
        for value in values
        if b"<0x" not in value
    ) + encode_protobuf_field(2, encode_protobuf_field(35, 0))


USER_DEFINED_SYMBOL = encode_protobuf_field(
    1, encode_protobuf_field(1, "<Ｘ>".encode()) + encode_protobuf_field(3, 4)
)
WHITESPACE_AS_SUFFIX = encode_protobuf_field(2, encode_protobuf_field(24, 1))
# The supplied model has no normalization rules, so variants add precompiled maps and other settings.
MODEL_VARIANTS = {
    "as supplied": lambda model: model,
    "squeezing": lambda model: model + encode_normalizer_spec("nmt_nfkc", 1, 1),
    "case folding": lambda model: model + encode_normalizer_spec("nfkc_cf", 0, 0),
    "own symbol": lambda model: model
    + encode_normalizer_spec("nmt_nfkc_cf", 0, 1)
    + USER_DEFINED_SYMBOL,
    "piece across words": lambda model: model
    + encode_protobuf_field(1, encode_protobuf_field(1, "a▁the".encode())),
    "unigram": lambda model: model
    + encode_protobuf_field(2, encode_protobuf_field(3, 1)),
    "trailing space": lambda model: model
    + WHITESPACE_AS_SUFFIX
    + encode_protobuf_field(1, encode_protobuf_field(1, "the▁".encode())),
    "trailing, squeezing": lambda model: model
    + WHITESPACE_AS_SUFFIX
    + encode_normalizer_spec("nmt_nfkc", 1, 1),
    "unknown pieces": without_byte_pieces,
}


@pytest.fixture(scope="module")
def model_file(tokenizer_folder) -> str:
    return f"{tokenizer_folder}/{PIECE_MODEL_NAME}"


@pytest.fixture(scope="module", params=MODEL_VARIANTS)
def models(request, model_file) -> tuple[PieceModel, SentencePieceProcessor]:
    serialized = MODEL_VARIANTS[request.param](Path(model_file).read_bytes())
    model = PieceModel(serialized)
    whole_text_variants = ("piece across words", "unigram", "trailing space")
    assert model.by_word == (request.param not in whole_text_variants)
    return model, SentencePieceProcessor(model_proto=serialized)


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_ids_and_byte_spans_match_sentencepiece(models, texts):
    model, reference = models
    for text, ids, offsets in zip(texts, *model.encode(texts), strict=True):
        expected = reference.encode_as_offset_mapping(text.encode())
        assert model.normalizer.normalize(text.encode())[
            0
        ].decode() == reference.normalize(text)
        assert ids.tolist() == expected["ids"]
        assert list(pairwise(offsets.tolist())) == expected["offsets"]


def test_full_word_cache_does_not_change_ids(model_file, monkeypatch):
    monkeypatch.setattr(piece_model, "REMEMBERED_WORDS", 50)
    model = PieceModel(Path(model_file).read_bytes())
    reference = SentencePieceProcessor(model_file)
    for text in (generate_text(seed % 3, 80) for seed in range(8)):
        assert model.encode([text])[0][0].tolist() == reference.encode(text)


def test_checksums_match_sentencepiece(spark, sample, model_file):
    (folder, documents), reference = sample, SentencePieceProcessor(model_file)
    expected = Counter()
    for doc in documents:
        text = doc["text"] or ""
        ids = reference.encode(text)
        serialized_ids, decoded = ",".join(map(str, ids)), reference.decode(ids) or ""
        digests = (
            sha256(value.encode()).hexdigest() for value in (serialized_ids, decoded)
        )
        expected[doc["doc_id"], len(ids), *digests, len(text.encode())] += 1
    result_df = piece_checksums(spark, folder)
    assert collect_row_counts(
        result_df
    ) == expected and "Exchange" not in get_query_plan(result_df)


def test_piece_offsets_map_to_original_text(spark, model_file, tmp_path):
    variant_path = tmp_path / "model"
    variant_path.write_bytes(MODEL_VARIANTS["squeezing"](Path(model_file).read_bytes()))
    encoded = encode_pieces(
        numbered(spark, ["  ﬁne \t Ｔｅａ🦩 ", None]), str(variant_path)
    )
    assert collect_column_by_doc_id(
        encoded.withColumn("covered", piece_substrings()), "covered"
    ) == [
        ["ﬁne", " \t Ｔｅ", "ａ", "", "", "", "🦩"],
        [],
    ]
    assert collect_column_by_doc_id(
        decode_pieces(encoded, str(variant_path)), "decoded"
    ) == ["fine Tea🦩", ""]


def test_char_offsets_align_with_byte_offsets(spark, model_file):
    texts = ["Grüße an 🦩 и ёжика", "plain", "", None, "각" * 500]
    encoded = encode_pieces(
        numbered(spark, texts), model_file, round_trip=True, characters=True
    )
    rows = encoded.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row.text or ""
        assert [
            len(text[:offset].encode()) for offset in row.char_offsets
        ] == row.offsets
        assert row.char_offsets[-1] == len(text) and row.decoded == text


def test_invalid_id_lists_decode_to_null(spark, model_file):
    id_lists = [
        [1, 264, 2],
        [243],
        [],
        None,
        [264, None],
        [-1],
        [32_000],
        [2**32 + 264],
    ]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<long>"
    )
    assert collect_column_by_doc_id(decode_pieces(df, model_file), "decoded") == [
        "a",
        "�",
        "",
        *[None] * 5,
    ]
