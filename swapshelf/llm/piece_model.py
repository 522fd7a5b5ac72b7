"""A SentencePiece model wrapper that maps each piece to its byte range in the original text."""

import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from swapshelf.llm.normalizing import SPACE_MARKER, CharacterMap, Normalizer

# Protobuf field numbers in a model file, one line per message: ModelProto, SentencePiece,
# TrainerSpec and NormalizerSpec. The last line holds enum values for piece type and model type.
_PIECES, _TRAINING, _NORMALIZATION = 1, 2, 3
_SPELLING, _KIND = 1, 3
_ALGORITHM, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _PAD, _SQUEEZE, _MARK = 2, 3, 4, 5
_USER_DEFINED, _BPE = 4, 2

# Later protobuf field values override earlier ones, so appending these disables normalisation.
_SETTINGS_OFF = bytes(
    [_CHARACTER_MAP << 3 | 2, 0, _PAD << 3, 0, _SQUEEZE << 3, 0, _MARK << 3, 0]
)
_NO_NORMALIZATION = bytes([_NORMALIZATION << 3 | 2, len(_SETTINGS_OFF)]) + _SETTINGS_OFF

# Limits of a task's word-to-ids cache: number of entries (about 150 bytes each) and word length.
REMEMBERED_WORDS = 2**19
MAX_CACHED_WORD_BYTES = 64


class PieceModel:
    """Normalises texts with `Normalizer`, then tokenises them with the `sentencepiece` library.

    If no piece of a BPE model crosses a word boundary, no merge does either, so each distinct word
    is encoded only once. With any other model, texts are encoded whole.
    """

    def __init__(self, serialized: bytes):
        self._original = SentencePieceProcessor(model_proto=serialized)
        self._cutter = SentencePieceProcessor(
            model_proto=serialized + _NO_NORMALIZATION
        )
        model = _fields(serialized)
        pieces = [_parse_last_field_values(piece) for piece in model[_PIECES]]
        trainer_spec, normalizer_spec = (
            _parse_last_field_values(*model[field])
            for field in (_TRAINING, _NORMALIZATION)
        )

        symbols = [
            piece[_SPELLING] for piece in pieces if piece.get(_KIND) == _USER_DEFINED
        ]
        rules = CharacterMap(normalizer_spec.get(_CHARACTER_MAP, b""), symbols)
        flags = (
            bool(normalizer_spec.get(field, True)) for field in (_PAD, _SQUEEZE, _MARK)
        )
        self.normalizer = Normalizer(
            rules, *flags, bool(trainer_spec.get(_SPACE_AS_SUFFIX))
        )
        vocab = [piece[_SPELLING] for piece in pieces]
        is_byte = self._original.is_byte(list(range(len(pieces))))
        self._sizes = np.where(is_byte, 1, list(map(len, vocab)))
        inner_boundary = re.compile(b"(?s).(?<!%s)%s" % (SPACE_MARKER, SPACE_MARKER))
        self.by_word = (
            trainer_spec.get(_ALGORITHM) == _BPE
            and SPACE_MARKER in vocab
            and not any(map(inner_boundary.search, vocab))
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return each text's ids and byte offsets: every piece's start, then the last one's end."""
        normalized_texts, offsets = zip(
            *(self.normalizer.normalize(text.encode()) for text in texts)
        )
        ids = (
            self._cut_words(normalized_texts)
            if self.by_word
            else list(map(self._cut, normalized_texts))
        )
        return ids, list(map(self._project, ids, normalized_texts, offsets))

    def decode(self, ids: np.ndarray) -> str | None:
        """Decode `ids` with `sentencepiece`, or return None if any id is not in the vocabulary."""
        if not len(ids):
            return ""
        if not 0 <= ids.min() <= ids.max() < len(self._sizes):
            return None
        return self._original.decode(ids.astype(np.int32, copy=False))

    def _project(
        self, ids: np.ndarray, normalized: bytes, offsets: np.ndarray
    ) -> np.ndarray:
        sizes = self._sizes.take(ids)
        if self._cutter.unk_id() in ids:
            # An unknown piece takes the length of the text it replaces.
            sizes = [
                len(piece.encode())
                for piece in self._cutter.encode_as_pieces(normalized.decode())
            ]
        boundaries = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(sizes, out=boundaries[1:])
        return offsets.take(boundaries)

    def _cut(self, normalized: bytes) -> np.ndarray:
        return np.array(self._cutter.encode(normalized), np.int32)

    def _cut_words(self, normalized_texts: Sequence[bytes]) -> list[np.ndarray]:
        joined = b"".join(normalized_texts)
        data = np.frombuffer(joined + bytes(2), np.uint8)
        markers = np.flatnonzero(data == SPACE_MARKER[0])
        markers = markers[
            (data[markers + 1] == SPACE_MARKER[1])
            & (data[markers + 2] == SPACE_MARKER[2])
        ]
        text_offsets = np.cumsum([0, *map(len, normalized_texts)])
        is_boundary = np.zeros(len(data), bool)
        is_boundary[markers[np.diff(markers, prepend=-9) > len(SPACE_MARKER)]] = (
            is_boundary[text_offsets]
        ) = True
        word_offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        encoded = words.dictionary_encode()
        packed = pa.array(self._packed_ids(encoded.dictionary), pa.large_binary()).take(
            encoded.indices
        )
        _, offsets_buffer, ids_buffer = packed.buffers()
        id_offsets = (
            np.frombuffer(offsets_buffer, np.int64)[
                np.searchsorted(word_offsets, text_offsets)
            ]
            // 4
        )
        return np.split(
            np.frombuffer(ids_buffer, np.int32, id_offsets[-1]), id_offsets[1:-1]
        )

    def _packed_ids(self, distinct_words: pa.Array) -> list[bytes]:
        if len(self._known) > REMEMBERED_WORDS:
            # Keep the oldest cache entries, since they include the most common words.
            self._known = dict(islice(self._known.items(), REMEMBERED_WORDS // 2))
        words = distinct_words.to_numpy(zero_copy_only=False)
        packed = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._cutter.encode(words[cache_misses].tolist(), num_threads=1),
        ):
            packed[i] = np.array(ids, np.int32).tobytes()
            if len(words[i]) <= MAX_CACHED_WORD_BYTES:
                self._known[words[i]] = packed[i]
        return packed


def _parse_last_field_values(*messages: bytes) -> dict[int, int | bytes]:
    return {field: values[-1] for field, values in _fields(b"".join(messages)).items()}


def _fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into values by field number: ints for varints, else raw bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    stop = next(pos for pos in range(start, len(message)) if message[pos] < 0x80) + 1
    return (
        sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:stop])),
        stop,
    )
