"""An adaptive context-mixing range coder for one block of token ids.

Each id is coded using a mixture of three predictions: the block's id frequencies so far (order 0),
and the ids that usually followed the previous id (order 1) and the previous two (order 2). The
mixture weights adapt to each prediction's hit rate. The model is reset for every block, so blocks
can be decoded independently.

A block is split into lanes of `STEPS` consecutive ids. Each lane has its own coder; all lanes run
in lockstep as NumPy vectors and update one shared model. Only integer arithmetic is used.

Block layout (little-endian): the header, the 32-bit digits of all lanes in the order the decoder
reads them, and a CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

# Magic bytes, vocabulary size, number of ids, CRC-32 of the ids as 32-bit integers.
HEADER_FORMAT = "<4sIQI"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
MAGIC = b"CMR1"
STEPS = 512
MAX_VOCABULARY = 2**20

# More slots improve compression by under 1% and push the model out of the CPU cache.
_ORDER_2_SLOTS = 2**16
_MAX_CONFIDENCE = 7
_NUM_MIXER_CONTEXTS = 2 * (_MAX_CONFIDENCE + 1) ** 2
# Maximum weight of a prediction, as a multiple of the total order-0 frequency.
_MAX_ODDS = 100
_RADIX = 2**32


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _ContextMixingModel:
    """Models the next id of every lane as intervals of integer frequencies.

    Each context stores one predicted id and a confidence counter that rises on a hit and falls on
    a miss; a prediction with zero confidence is replaced. A prediction is mixed in by adding a
    bonus to its order-0 interval.
    """

    def __init__(self, vocab_size: int, lanes: int):
        self._base = 8 << (vocab_size - 1).bit_length()
        self._counts = np.zeros(vocab_size, np.int64)
        self._entries = np.zeros(_ORDER_2_SLOTS + vocab_size, np.int32)
        self._contexts = np.array([[_ORDER_2_SLOTS], [0]]).repeat(lanes, axis=1)
        # Hit counts per mixer context: neither prediction, order 1 only, order 2 only, or both.
        # As a prior for unseen mixer contexts, weight each prediction by its confidence.
        self._outcomes = np.zeros((_NUM_MIXER_CONTEXTS, 4), np.int64)
        self._outcomes.T[1:3] = np.divmod(
            np.arange(_NUM_MIXER_CONTEXTS) // 2, _MAX_CONFIDENCE + 1
        )
        self._step = 0

    def predict(self) -> np.ndarray:
        """Look up the predictions and return each lane's total frequency."""
        if self._step.bit_count() <= 1:
            self._reweigh()
        entries = self._entries.take(self._contexts)
        self._guesses, self._trust = preds, conf = (
            entries >> 3,
            entries & _MAX_CONFIDENCE,
        )
        self._situation = (conf[0] * 16 + conf[1] * 2 + (preds[0] == preds[1])).astype(
            int
        )
        self._bonus = self._bonuses.take(self._situation, axis=1)
        return (self._bonus[0] + self._bonus[1] + self._total).astype(np.uint64)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose cumulative frequency intervals contain `targets`."""
        if self._owners is None:
            ids = np.arange(
                len(self._sizes), dtype=np.min_scalar_type(len(self._sizes))
            )
            self._owners = np.repeat(ids, self._sizes)
        swapped = self._guesses[1] < self._guesses[0]
        offsets = targets - self._starts.take(self._guesses)
        offsets[0] -= self._bonus[1] * swapped
        offsets[1] -= self._bonus[0] * ~swapped
        offsets = np.minimum(offsets * (offsets > 0), self._bonus)
        return self._owners.take(targets - offsets[0] - offsets[1]).astype(np.int32)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size for each of `ids`, and update the model."""
        preds = self._guesses
        conf = self._trust
        index = ids.astype(int)
        hit = (preds == ids).astype(np.int32)
        start_bonus = self._bonus * (preds < ids)
        size_bonus = self._bonus * hit
        start = self._starts.take(index) + start_bonus[0] + start_bonus[1]
        size = self._sizes.take(index) + size_bonus[0] + size_bonus[1]

        if self._step < STEPS // 2:
            np.add.at(self._counts, index, 1)
            np.add.at(
                self._outcomes.ravel(), self._situation * 4 + (hit[0] + 2 * hit[1]), 1
            )
        updated_preds = preds + (ids - preds) * (conf == 0)
        conf = (conf + 2 * hit - 1).clip(0, _MAX_CONFIDENCE)
        self._entries[self._contexts.ravel()] = (updated_preds << 3 | conf).ravel()
        self._contexts[1] = (self._contexts[0] * 40_503 + index) & (_ORDER_2_SLOTS - 1)
        self._contexts[0] = index + _ORDER_2_SLOTS
        self._step += 1
        return start.astype(np.uint64), size.astype(np.uint64)

    def _reweigh(self) -> None:
        """Rebuild the frequency tables from the counts. Called each time the step count doubles."""
        budget = self._base - len(self._counts)
        self._sizes = (1 + self._counts * budget // max(self._counts.sum(), 1)).astype(
            np.int32
        )
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        self._total, self._owners = int(self._sizes.sum()), None
        misses, order1_hits, order2_hits, both_hits = self._outcomes.T
        bonuses = (
            np.stack([order1_hits, order2_hits + both_hits])
            * self._total
            // (misses + 1)
        )
        self._bonuses = np.minimum(bonuses, _MAX_ODDS * self._total).astype(np.int32)


class _DigitBuffer:
    """Encoder output buffer. Slots are reserved two digits early to match decoder lookahead."""

    def __init__(self, lanes: int):
        self._lanes, self._booked = lanes, 2 * lanes
        self._latest = np.arange(lanes, 2 * lanes)
        # Maps each slot to the previous slot reserved by the same lane.
        self._earlier = [np.arange(lanes)] * 2
        self._values = []

    def emit(self, lanes: np.ndarray, values: np.ndarray) -> None:
        """Append a digit to each of `lanes`. The 33rd bit carries into the previous digit."""
        self._values.append(values)
        self._earlier.append(self._latest[lanes])
        self._latest[lanes] = np.arange(self._booked, self._booked + len(lanes))
        self._booked += len(lanes)

    def to_bytes(self) -> bytes:
        prev_slots = np.concatenate(self._earlier)
        values = np.concatenate(self._values)
        slots = prev_slots[prev_slots[2 * self._lanes :]]
        digits = np.empty(len(values), "<u4")
        digits[slots] = values
        carry_slots = slots[values >= _RADIX]
        while carry_slots.size:
            carry_slots = prev_slots[carry_slots]
            digits[carry_slots] += 1
            carry_slots = carry_slots[digits[carry_slots] == 0]
        return digits.tobytes()


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode a non-empty array of token ids in the range [0, `vocab_size`)."""
    if not 0 <= ids.min() <= ids.max() < vocab_size <= MAX_VOCABULARY:
        raise ValueError(
            f"ids must lie below a vocabulary size of at most {MAX_VOCABULARY}"
        )
    lanes, steps = _block_shape(len(ids))
    padded = np.pad(ids, (0, lanes * steps - len(ids))).reshape(lanes, steps)
    model = _ContextMixingModel(vocab_size, lanes)
    digits = _DigitBuffer(lanes)
    low, carry = np.zeros((2, lanes), np.uint64)
    width = np.full(lanes, 2**64 - 1, np.uint64)
    for step_ids in _blocked_transpose(padded):
        scale = width // model.predict()
        start, size = model.advance(step_ids.astype(np.int32))
        start *= scale
        low += start
        carry += low < start
        width = scale * size
        renorm_lanes = np.flatnonzero(width < _RADIX)
        renorm_low = low[renorm_lanes]
        digits.emit(renorm_lanes, carry[renorm_lanes] << 32 | renorm_low >> 32)
        low[renorm_lanes], carry[renorm_lanes] = renorm_low << 32, 0
        width[renorm_lanes] <<= 32
    digits.emit(np.arange(lanes), carry << 32 | low >> 32)
    digits.emit(np.arange(lanes), low % _RADIX)

    header = struct.pack(
        HEADER_FORMAT, MAGIC, vocab_size, len(ids), zlib.crc32(ids.astype("<u4"))
    )
    block = header + digits.to_bytes()
    return block + zlib.crc32(block).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into int32 token ids. Raises `CorruptBlockError` on a checksum mismatch."""
    if (
        not block.startswith(MAGIC)
        or zlib.crc32(block[:-4]).to_bytes(4, "little") != block[-4:]
    ):
        raise CorruptBlockError(
            "the bytes of a token block do not match their checksum"
        )
    _, vocab_size, count, checksum = struct.unpack_from(HEADER_FORMAT, block)
    lanes, steps = _block_shape(count)
    digits = np.frombuffer(block, "<u4", offset=HEADER_BYTES)
    cursor = 2 * lanes
    model = _ContextMixingModel(vocab_size, lanes)
    code = digits[:lanes].astype(np.uint64) << 32 | digits[lanes:cursor]
    width = np.full(lanes, 2**64 - 1, np.uint64)
    ids_by_step = np.empty((steps, lanes), np.min_scalar_type(vocab_size))
    for step in range(steps):
        scale = width // model.predict()
        ids_by_step[step] = step_ids = model.find((code // scale).astype(np.int32))
        start, size = model.advance(step_ids)
        code -= scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width < _RADIX)
        code[renorm_lanes] = (
            code[renorm_lanes] << 32 | digits[cursor : cursor + len(renorm_lanes)]
        )
        width[renorm_lanes] <<= 32
        cursor += len(renorm_lanes)
    ids = _blocked_transpose(ids_by_step).ravel()[:count].astype("<i4")
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the ids of a token block do not match their checksum")
    return ids


def _block_shape(count: int) -> tuple[int, int]:
    lanes = -(-count // STEPS)
    return lanes, -(-count // lanes)


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built a few rows at a time for CPU cache locality."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for row in range(0, len(matrix), 32):
        result[:, row : row + 32] = matrix[row : row + 32].T
    return result
