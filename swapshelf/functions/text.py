"""String expressions for name formatting, list aggregation, collation and tokenization."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collect_set,
    expr,
    isnotnull,
    lit,
    lower,
    named_struct,
    regexp_extract_all,
    replace,
    rlike,
    size,
    sort_array,
    translate,
    when,
)

# The Unicode Combining Diacritical Marks block.
_ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))

# Cyrillic gender codes used in member records, in lowercase and uppercase.
MALE_CODES = ("м", "М")
FEMALE_CODES = ("ж", "Ж")

# Ligatures that collate as two letters but have no Unicode decomposition.
_DIGRAPHS = {"æ": "ae", "œ": "oe"}

# Matches characters outside ASCII and basic Cyrillic. Within those ranges, folding is one-to-one.
_UNCOMMON_CHAR_PATTERN = r"[^\x00-\x7F\u0400-\u045F]"


def _fold_letter(letter: str) -> str:
    """Fold case and strip accents and strokes. й remains a distinct letter, unlike ё."""
    if (casefolded := letter.casefold()) == "й":
        return casefolded
    folded = ""
    for char in unicodedata.normalize("NFD", casefolded):
        stroke_match = re.fullmatch(
            r"LATIN SMALL LETTER (.) WITH STROKE", unicodedata.name(char, "")
        )
        if char not in _ACCENTS:
            folded += (
                stroke_match[1].lower() if stroke_match else _DIGRAPHS.get(char, char)
            )
    return folded


@cache
def _build_fold_maps() -> tuple[dict[str, str], dict[str, str]]:
    """Build a character translation map and a map of placeholders to multi-letter expansions."""
    char_map, placeholders = {}, {}
    for letter in map(chr, range(0x10000)):
        has_case = letter.isalpha() and (letter.islower() or letter != letter.lower())
        if has_case and (folded := _fold_letter(letter)) != letter:
            char_map[letter] = (
                folded if len(folded) == 1 else placeholders.setdefault(folded, letter)
            )
    return char_map, {letter: folded for folded, letter in placeholders.items()}


def collation_key(text: Column | str) -> Column:
    """Build a case- and accent-insensitive key for comparing, grouping and sorting text.

    Whitespace is significant. The key is a plain string because a collated string would force slow
    sort aggregation instead of hash aggregation. Most values take a fast path, a single `translate`
    with a small map, which runs in half the time of full folding.
    """
    common_map = {
        old: new
        for old, new in _build_fold_maps()[0].items()
        if not re.match(_UNCOMMON_CHAR_PATTERN, old)
    }
    fast_path = translate(text, "".join(common_map), "".join(common_map.values()))
    return when(
        rlike(text, lit(_UNCOMMON_CHAR_PATTERN)), _apply_full_folding(text)
    ).otherwise(fast_path)


def _apply_full_folding(text: Column | str) -> Column:
    char_map, expansions = _build_fold_maps()
    for short_i in "йЙ":
        text = replace(text, lit(unicodedata.normalize("NFD", short_i)), lit(short_i))
    # `translate` drops characters that have no replacement, which removes the combining accents.
    text = translate(text, "".join(char_map) + _ACCENTS, "".join(char_map.values()))
    for placeholder, expansion in expansions.items():
        text = replace(text, lit(placeholder), lit(expansion))
    return text


def person_name() -> Column:
    """Format an author or member name as 'last_name first_name'; null if either part is null."""
    return expr("concat(last_name, ' ', first_name)")


def concat_sorted_distinct(
    item: Column | str, per: Column | str, separator: str = ", "
) -> Column:
    """Concatenate one `item` per distinct value of `per`, sorted by code point.

    Skips null items and returns null if none remain. Rows are deduplicated within the same
    aggregation, which avoids the shuffle of a separate `distinct`.
    """
    entry = when(isnotnull(item), named_struct(lit("item"), item, lit("per"), per))
    items = sort_array(collect_set(entry))["item"]
    return when(size(items) > 0, array_join(items, separator))


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
