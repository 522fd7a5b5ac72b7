"""Encode texts with a `tokenizers` file, deduplicating and caching words to avoid repeated work."""

import re
from array import array
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# ASCII, Latin-1 and basic Cyrillic letters (unchanged by normalization), and trailing punctuation.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿА-я"
_CLOSING_PUNCTUATION = '!"#$%&()*+,./:;?'

_PROBE_TEXT = " It's  a\tNAÏVE test,\nof Straße. Привет!! (42) é don't stop\r\n"

# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]

# Number of pieces an encoder caches across batches, at about 30 bytes each.
REMEMBERED_PIECES = 2**20


class TextEncoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)`, packed as `typecode`.

    A lowercasing byte-level tokenizer that drops whitespace encodes each word independently. For
    these tokenizers, each distinct word is encoded once per batch, which is over ten times as fast.
    All other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary = max(tokenizer.get_vocab().values()) + 1
        self.typecode = "H" if self.vocabulary <= 2**16 else "I"
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT])
        self.by_word = all(
            re.fullmatch(r"<\S+>", token) for token in added_tokens
        ) and (self._word_by_word(probe) == self._whole(probe))

    def encode(self, texts: pa.Array) -> list[bytes]:
        return (
            self._word_by_word(texts) if self.by_word else self._whole(texts)
        ).to_pylist()

    def _whole(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        return self._packed(
            texts, lambda text: encode(text, add_special_tokens=False).ids
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        ids = _map_distinct_values(self._words, words.values)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode each alphabetic stem as one piece, and the remainder with the full tokenizer."""
        stems = pc.ascii_rtrim(words, _CLOSING_PUNCTUATION)
        is_alphabetic = pc.match_substring_regex(stems, f"^[{_LETTERS}]+$")
        letters = re.sub(f"[^{_LETTERS}]", "", "".join(map(chr, range(0x500))))
        pieces = pc.if_else(is_alphabetic, pc.utf8_lower(stems), "")
        remainders = pc.if_else(is_alphabetic, pc.utf8_ltrim(words, letters), words)
        remainder_ids = _map_distinct_values(self._whole, remainders)
        return pc.binary_join_element_wise(self._pieces(pieces), remainder_ids, b"")

    def _pieces(self, pieces: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize

        def encode_piece(piece: str) -> list[int]:
            if not piece.isascii():
                piece = piece.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            return [token.id for token in tokenize(piece)]

        # Frequent pieces tend to be cached first, so evict the newer half when the cache is full.
        n_cached = (
            len(self._known)
            if len(self._known) < REMEMBERED_PIECES
            else REMEMBERED_PIECES // 2
        )
        dict_encoded = pa.concat_arrays(
            [self._known[:n_cached], pieces]
        ).dictionary_encode()
        new_ids = self._packed(dict_encoded.dictionary[n_cached:], encode_piece)
        self._known_ids = pa.concat_arrays([self._known_ids[:n_cached], new_ids])
        self._known = dict_encoded.dictionary
        return self._known_ids.take(dict_encoded.indices[n_cached:])

    def _packed(self, strings: pa.Array, ids: Callable[[str], list[int]]) -> pa.Array:
        texts = strings.to_numpy(zero_copy_only=False)
        return pa.array(
            [array(self.typecode, ids(text)).tobytes() for text in texts], pa.binary()
        )


def _map_distinct_values(
    func: Callable[[pa.Array], pa.Array], strings: pa.Array
) -> pa.Array:
    dict_encoded = strings.dictionary_encode()
    return func(dict_encoded.dictionary).take(dict_encoded.indices)
