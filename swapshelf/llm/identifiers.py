"""Detect identifiers in a single text, both format-validated matches and heuristic candidates."""

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from xxhash import xxh64_digest

from swapshelf.llm.bit_filter import BitFilter
from swapshelf.llm.cues import CONNECTORS
from swapshelf.llm.words import merge_intervals


class Mention(NamedTuple):
    """A possible identifier. Its `kind` is format-validated (`proven`), inferred or None.

    `instance` is the hash of its value, and `shape` is its coarse format category.
    """

    kind: str | None
    start: int
    end: int
    proven: bool
    instance: int
    shape: str


def _is_ip_address(text: str) -> bool:
    return all(
        len(octet) <= 3 and int("0" + octet) <= 255
        for octet in re.split(r"^0*|\.0*", text)
    )


def _is_card_number(text: str) -> bool:
    digits = [int(char) for char in reversed(text) if char.isdigit()]
    luhn = sum(digits[0::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and luhn % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 9 <= sum(map(str.isdigit, text)) <= 15


# The regex and validator for each kind. Where a pattern has an optional suffix, a match without it
# fails validation. This consumes a long run in one pass instead of retrying at every character.
FORMATS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (
        re.compile(r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?"),
        lambda text: "." in text and _is_ip_address(text),
    ),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}

# A candidate is a number with optional separators, or a token. It counts as a plain token unless it
# has at least six characters and contains a digit or an @.
_NUMBER_PATTERN = r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){5,}(?![\w@])"
_CANDIDATE_PATTERN = re.compile(rf"{_NUMBER_PATTERN}|\w(?:[\w{CONNECTORS}]*\w)?")
_DIGIT_OR_AT_PATTERN = re.compile(r"[0-9@]")
_MIN_CANDIDATE_CHARS = 6
_TOKEN_PATTERN = re.compile(rf"{_CANDIDATE_PATTERN.pattern}|\W")

_SECRET_CANDIDATE_PATTERN = re.compile(r"(?=.*[A-Za-z])[A-Za-z0-9_-]{16,}")
_MIN_SECRET_BITS_PER_CHAR = 3.25


def hash_value(value: str) -> int:
    """Hash a string to the same value as Spark's `xxhash64`."""
    return int.from_bytes(xxh64_digest(value.encode(), 42), signed=True)


def value_hashes(value: str) -> list[int]:
    """Return a value's filter keys: its hash and the bit-inverted hash of each token prefix."""
    *prefix_hashes, full_hash = (
        hash_value(value[: token.end()]) for token in _TOKEN_PATTERN.finditer(value)
    )
    return [full_hash, *(~prefix_hash for prefix_hash in prefix_hashes)]


def find_candidate_values(
    text: str, value_filter: BitFilter, max_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and hash of each token-aligned span that may be in `value_filter`."""
    boundaries = [0, *(token.end() for token in _TOKEN_PATTERN.finditer(text))]
    for start_index, start in enumerate(boundaries):
        for end_index in range(start_index + 1, len(boundaries)):
            span_hash = hash_value(text[start : boundaries[end_index]])
            if value_filter.passes(span_hash):
                yield start, boundaries[end_index], span_hash
            if boundaries[end_index] - start >= max_length or not value_filter.passes(
                ~span_hash
            ):
                break


def mentions(text: str, seed_spans: Iterable[tuple[int, int]] = ()) -> list[Mention]:
    """Return validated identifiers by kind and start, then `seed_spans`, then candidates.

    Seed spans and candidates that overlap an earlier mention are skipped. Among seed spans with the
    same start, the longest takes priority.
    """
    has_digit_or_at = _DIGIT_OR_AT_PATTERN.search(text)
    results = [
        _build_mention(text, *match.span(), kind)
        for kind, (pattern, is_valid) in FORMATS.items()
        if has_digit_or_at and (kind != "email" or "@" in text)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    covered_spans, last_end = (
        merge_intervals((mention.start, mention.end) for mention in results),
        0,
    )
    for start, end in sorted(seed_spans, key=lambda span: (span[0], -span[1])):
        if start >= last_end and _is_span_free(covered_spans, start, end):
            results.append(_build_mention(text, start, end))
            last_end = end
    if has_digit_or_at:
        covered_spans = merge_intervals(
            (mention.start, mention.end) for mention in results
        )
        spans = (
            match.span()
            for match in _CANDIDATE_PATTERN.finditer(text)
            if not _is_plain_token(match[0])
        )
        results += [
            _build_mention(text, *span)
            for span in spans
            if _is_span_free(covered_spans, *span)
        ]
    return results


def _build_mention(
    text: str, start: int, end: int, validated_kind: str | None = None
) -> Mention:
    value = text[start:end]
    shape = _classify_shape(value)
    kind = validated_kind or (
        "secret" if shape == "code" and _is_high_entropy(value) else None
    )
    return Mention(kind, start, end, bool(validated_kind), hash_value(value), shape)


def _classify_shape(value: str) -> str:
    if "@" in value:
        return "address"
    if _is_plain_token(value):
        return "token"
    return "code" if any(map(str.isalpha, value)) else "number"


def _is_plain_token(value: str) -> bool:
    return len(value) < _MIN_CANDIDATE_CHARS or not _DIGIT_OR_AT_PATTERN.search(value)


def _is_span_free(covered_spans: list[tuple[int, int]], start: int, end: int) -> bool:
    index = bisect_left(covered_spans, (end,))
    return not index or covered_spans[index - 1][1] <= start


def _is_high_entropy(value: str) -> bool:
    probabilities = (count / len(value) for count in Counter(value).values())
    return bool(_SECRET_CANDIDATE_PATTERN.fullmatch(value)) and (
        -sum(p * math.log2(p) for p in probabilities) >= _MIN_SECRET_BITS_PER_CHAR
    )
