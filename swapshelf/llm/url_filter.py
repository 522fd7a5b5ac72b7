"""Allow or block pages by glob rules, all matched in a single pass by a bit-parallel automaton.

Uses Shift-And (Baeza-Yates and Gonnet, 1992) with self-loops for wildcards. Each position in each
glob is one bit, and the bits are packed into as many 64-bit words as needed. Each character costs
a shift and a few mask operations regardless of how many rules match it, with no backtracking.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    substring_index,
    translate,
    try_url_decode,
)

from swapshelf.llm.batches import share, with_computed_columns
from swapshelf.llm.frames import ColumnScope

# Caps the broadcast masks, which take 64 bytes per state, at 256 MB.
MAX_STATES = 2**22

# Number of state words processed per step, small enough to fit in the CPU cache.
WORDS_PER_STEP = 2**15

_SLASH = ord("/")
_ANY_BYTE = np.arange(256)
_NON_SLASH_BYTES = np.delete(_ANY_BYTE, _SLASH)
_CONTINUATION_BYTES = np.arange(0x80, 0xC0)
_CHAR_START_BYTES = np.setdiff1d(_NON_SLASH_BYTES, _CONTINUATION_BYTES)


class GlobRule(NamedTuple):
    """An 'allow' or 'block' rule for canonical URLs that fully match `glob`.

    `*` matches any sequence of characters except `/`, `**` matches any sequence, `?` matches one
    character except `/`, and a backslash escapes the next character.
    """

    verdict: str
    glob: str


class SiteRule(NamedTuple):
    """A rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        escaped = re.sub(r"[*?\\]", r"\\\g<0>", self.name)
        return f"{escaped}**", f"*.{escaped}**"


class GlobAutomaton:
    """Matches UTF-8 text against many globs at once."""

    def __init__(self, globs: Sequence[str]):
        n_states = sum(len(glob.encode()) + 1 for glob in globs)
        if n_states > MAX_STATES:
            raise ValueError(
                f"the globs need {n_states} states, but at most {MAX_STATES} fit"
            )
        n_words = n_states // 64 + 1
        # Per-byte transition masks: states entered from the previous state, and self-loops.
        self._enters, self._stays = np.zeros((2, 256, n_words), np.uint64)
        self._initial, self._final = np.zeros((2, n_words), np.uint64)
        self._final_states = []
        for glob in globs:
            self._add(glob, self._final_states[-1] + 1 if self._final_states else 0)

    def _add(self, glob: str, state: int) -> None:
        def set_state_bit(masks: np.ndarray, *byte_values) -> None:
            masks[(*byte_values, state // 64)] |= np.uint64(1 << state % 64)

        # Initial states have no incoming transition, so no bit carries over from the previous glob.
        set_state_bit(self._initial)
        for token in re.findall(r"\*\*|\\.|.", glob, re.DOTALL):
            if token in ("*", "**"):
                set_state_bit(
                    self._stays, _NON_SLASH_BYTES if token == "*" else _ANY_BYTE
                )
            elif token == "?":
                state += 1
                set_state_bit(self._enters, _CHAR_START_BYTES)
                set_state_bit(self._stays, _CONTINUATION_BYTES)
            else:
                for byte in token[-1].encode():
                    state += 1
                    set_state_bit(self._enters, byte)
        set_state_bit(self._final)
        self._final_states.append(state)

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or -1 if none does."""
        encoded = [text.encode() for text in texts]
        lengths = np.array([len(text) for text in encoded], np.int64)
        data = np.frombuffer(b"".join(encoded), np.uint8)
        offsets = np.cumsum(lengths) - lengths
        longest_first = np.argsort(-lengths)
        matches = np.full(len(texts), -1)
        batch_size = max(WORDS_PER_STEP // len(self._initial), 1)
        for start in range(0, len(texts), batch_size):
            indices = longest_first[start : start + batch_size]
            matches[indices] = self._first_glob(
                self._run(data, offsets[indices], lengths[indices])
            )
        return matches

    def _run(
        self, data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the automaton on a batch sorted by descending length and return the end states."""
        states = np.tile(self._initial, (len(offsets), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active = states[:n_active]
            byte_values = data[offsets[:n_active] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active[:] = (
                shifted & self._enters[byte_values] | active & self._stays[byte_values]
            )
        return states

    def _first_glob(self, states: np.ndarray) -> np.ndarray:
        accepting = states & self._final
        word_idx = (accepting != 0).argmax(axis=1)
        bits = accepting[np.arange(len(accepting)), word_idx]
        lowest_set_bit = 64 * word_idx + np.bitwise_count(~bits & (bits - 1))
        return np.where(
            bits != 0, np.searchsorted(self._final_states, lowest_set_bit), -1
        )


def judge_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    glob_rules: Sequence[GlobRule] = (),
    default: str = "allow",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `canonical_url` and `glob` to rows with a `url`.

    The host spans from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    follows it, up to `?` or `#`. The longest matching site `rule` takes precedence, with ties going
    to the earlier rule. Otherwise the first `glob` matching the canonical URL sets the verdict,
    falling back to `default`.

    The canonical URL is the lowercased host and path, with user info, port and trailing host dots
    removed, percent escapes decoded and repeated slashes collapsed, so none can bypass a glob.

    Returns one row per input row, without a shuffle. A null URL, or one without `://`, has an empty
    host and path. Empty input returns no rows, and URLs are matched in full regardless of length.
    Other columns pass through, unless overwritten by an output of the same name.
    """
    if {default, *(rule.verdict for rule in (*site_rules, *glob_rules))} - {
        "allow",
        "block",
    }:
        raise ValueError("a verdict is 'allow' or 'block'")
    scope = ColumnScope(pages, "url")
    url, pattern = coalesce("url", lit("")), "://([^/?#]*)([^?#]*)"
    host = translate(
        regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase
    )
    urls_df = scope.rows.withColumns(
        {"host": host, "path": regexp_extract(url, pattern, 2)}
    )
    urls_df = urls_df.withColumn("canonical_url", _canonical_url())

    longest_first = sorted(site_rules, key=lambda rule: -len(rule.name))
    sites = [
        (glob, rule.name, rule.verdict) for rule in longest_first for glob in rule.globs
    ]
    globs = [(rule.glob, rule.glob, rule.verdict) for rule in glob_rules]
    get_matchers = share(pages.sparkSession, [_Matcher(sites), _Matcher(globs)])

    def match(host_paths: list[str], canonical_urls: list[str]) -> list:
        site_matcher, glob_matcher = get_matchers()
        return [
            *site_matcher.outcomes(host_paths),
            *glob_matcher.outcomes(canonical_urls),
        ]

    schema = "rule string, by_site string, glob string, by_glob string"
    matched_df = with_computed_columns(
        urls_df, match, schema, concat("host", "path"), "canonical_url"
    )
    verdicts_df = matched_df.withColumn(
        "verdict", coalesce("by_site", "by_glob", lit(default))
    )
    return scope.result(
        verdicts_df, "host", "path", "rule", "verdict", "canonical_url", "glob"
    )


def drop_blocked(pages: DataFrame, **rules) -> DataFrame:
    """Return the rows that `judge_urls` allows, unchanged."""
    scope = ColumnScope(pages, "url")
    return scope.result(judge_urls(scope.rows, **rules).where("verdict = 'allow'"))


class _Matcher:
    """Matches texts against (glob, name, verdict) entries using a `GlobAutomaton`."""

    def __init__(self, entries: Sequence[tuple[str, str, str]]):
        self._automaton = GlobAutomaton([entry[0] for entry in entries])
        self._outcomes = np.array(
            [*(entry[1:] for entry in entries), (None, None)], object
        )

    def outcomes(self, texts: Sequence[str]) -> np.ndarray:
        """Return the names and verdicts of each text's first matching entry, None if unmatched."""
        return self._outcomes[self._automaton.first_matches(texts)].T


def _canonical_url() -> Column:
    hostname = regexp_replace(substring_index("host", "@", -1), r":[0-9]*\z", "")
    # Escape plus signs first: the decoder assumes form encoding and would turn them into spaces.
    decoded = coalesce(try_url_decode(replace("path", lit("+"), lit("%2B"))), "path")
    path = regexp_replace(concat(lit("/"), decoded), "//+", "/")
    return lower(concat(rtrim(hostname, lit(".")), path))
