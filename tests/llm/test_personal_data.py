"""All addresses, numbers and credentials in these tests are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from swapshelf.llm import bit_filter
from swapshelf.llm.cues import CueExtractor, build_cue_alphabet
from swapshelf.llm.identifiers import mentions
from swapshelf.llm.jobs import personal_data_spans
from swapshelf.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
    find_trusted_patterns,
)
from tests.llm.corpus import (
    collect_row_counts,
    collect_column_by_doc_id,
    numbered,
    generate_text,
)

FRAGMENTS = [
    *"a_@.+ -()05é",
    "255",
    "256",
    "0001",
    "1.2.3",
    "b.c",
    "4111111111111111",
    "12345",
]
ALPHABET = build_cue_alphabet()


def passes_luhn(digits: str) -> bool:
    doubled = (
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, "".join(doubled))) % 10 == 0


def reference_regex_spans(text: str) -> list[tuple[str, int, int]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    validators = {
        "email": lambda value, digits: True,
        "ip": lambda value, digits: max(map(int, value.split("."))) <= 255,
        "card": lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        "phone": lambda value, digits: 9 <= len(digits) <= 15,
    }
    return [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text)
        if validators[kind](match[0], re.sub("[^0-9]", "", match[0]))
    ]


def generate_call_notes() -> list[str]:
    """Generate texts where known numbers bootstrap a pattern whose local numbers seed a second."""
    lines = [
        *(f"call me on +44 20 7946 {n:04d}" for n in range(200)),
        *(f"call me on 555-01{n:02d}" for n in range(30)),
        *(f"desk line: 555-01{n:02d}" for n in range(30)),
        "desk line: 555-0199",
        *(f"order number 880-01{n:02d}" for n in range(30)),
        "call me on Monday",
    ]
    return [
        f"{generate_text(n, 3)} {line} {generate_text(-n, 3)}"
        for n, line in enumerate(lines)
    ]


def extract_context_cues(text: str, start: int, end: int) -> set[tuple[str, str]]:
    def get_leading_ngrams(context: str) -> tuple[str, str]:
        normalized = re.sub(r"\d", "0", re.sub(r"\s+", " ", context.lower()))
        return re.match(r"(\W*\w*)\W*\w*", normalized).group(1, 0)

    (left_word, left_bigram), (right_word, right_bigram) = get_leading_ngrams(
        text[:start][::-1]
    ), get_leading_ngrams(text[end:])
    cues = {
        (left_word[::-1], ""),
        (left_bigram[::-1], ""),
        (left_word[::-1], right_word),
        ("", right_bigram),
    }
    return {cue for cue in cues if "".join(cue).strip(" ")}


def find_unmatched_token_spans(text: str) -> list[tuple[int, int]]:
    spans = (m.span() for m in re.finditer(r"\w([\w.@%+/-]*\w)?", text))
    text_mentions = mentions(text)
    return [
        (start, end)
        for start, end in spans
        if not any(
            start < mention.end and mention.start < end for mention in text_mentions
        )
    ]


def reference_bootstrap_spans(
    texts: list[str], config: BootstrapConfig
) -> list[list[tuple]]:
    """Return the expected (start, end, kind, confidence) spans for each text."""
    pattern_instances, pattern_counts, mention_counts, unmatched_counts, known = (
        defaultdict(set),
        Counter(),
        Counter(),
        Counter(),
        {},
    )
    mentions_by_text = [mentions(text) for text in texts]
    for text, text_mentions in zip(texts, mentions_by_text):
        unmatched_counts.update(
            cue
            for span in find_unmatched_token_spans(text)
            for cue in extract_context_cues(text, *span)
        )
        for mention in text_mentions:
            if mention.kind:
                known[mention.instance] = max(
                    known.get(mention.instance, ()), (1, mention.kind)
                )
            for cue in extract_context_cues(text, mention.start, mention.end):
                pattern_instances[cue, mention.shape].add(mention.instance)
                pattern_counts[cue, mention.shape] += 1
                mention_counts[cue] += 1
    confirmed, z = {
        mention.instance
        for text_mentions in mentions_by_text
        for mention in text_mentions
        if mention.proven
    }, config.z

    def iter_trusted_patterns():
        for (cue, shape), instances in pattern_instances.items():
            for kind in {known[instance][1] for instance in instances & known.keys()}:
                votes = [
                    known[instance][0]
                    for instance in instances & known.keys()
                    if known[instance][1] == kind
                ]
                n = len(instances)
                proportion = sum(votes) / len(instances)
                margin = z * math.sqrt(
                    proportion * (1 - proportion) / n + z * z / (4 * n * n)
                )
                precision = (proportion + z * z / 2 / n - margin) / (1 + z * z / n)
                confidence = (
                    precision
                    * mention_counts[cue]
                    / (mention_counts[cue] + unmatched_counts[cue])
                )
                if (
                    len(votes) >= config.min_support
                    and confidence >= config.min_confidence
                ):
                    yield cue, shape, kind, confidence, confidence * pattern_counts[
                        cue, shape
                    ] / mention_counts[cue]

    previously_confirmed = None
    while previously_confirmed != confirmed:
        previously_confirmed, candidates = set(confirmed), defaultdict(list)
        for cue, shape, kind, confidence, _ in iter_trusted_patterns():
            for instance in pattern_instances[cue, shape]:
                candidates[instance].append((confidence, kind))
        known = {
            instance: max(labels) for instance, labels in candidates.items()
        } | known
        confirmed |= candidates.keys()
    token_patterns = [
        (token_confidence, kind, cue)
        for cue, shape, kind, _, token_confidence in iter_trusted_patterns()
        if shape in ("code", "token") and token_confidence >= config.min_confidence
    ]
    results = []
    for text, text_mentions in zip(texts, mentions_by_text):
        spans = [
            (
                mention.start,
                mention.end,
                *(
                    (mention.kind, 1)
                    if mention.proven
                    else known[mention.instance][::-1]
                ),
            )
            for mention in text_mentions
            if mention.instance in confirmed
        ]
        for span in find_unmatched_token_spans(text):
            if votes := [
                pattern[:2]
                for pattern in token_patterns
                if pattern[2] in extract_context_cues(text, *span)
            ]:
                spans.append((*span, *max(votes)[::-1]))
        results.append(sorted(spans))
    return results


def collect_inferred_spans(df) -> set[tuple[str, str]]:
    spans = ((row.text, span) for row in df.collect() for span in row.spans)
    return {
        (span.kind, text[span.start : span.end])
        for text, span in spans
        if not span.proven
    }


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_validated_mentions_match_reference_regexes(text):
    assert [
        mention[:3] for mention in mentions(text) if mention.proven
    ] == reference_regex_spans(text)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, *"\n\0 A😀"])).map("".join), max_size=3
    )
)
def test_tokens_and_cues_match_reference_regexes(texts):
    extractor = CueExtractor(texts, ALPHABET)
    mention_spans = extractor.spans(
        [[(mention.start, mention.end) for mention in mentions(text)] for text in texts]
    )
    starts, stops = extractor.tokens_outside(*mention_spans)
    expected = [
        (i, *span)
        for i, text in enumerate(texts)
        for span in find_unmatched_token_spans(text)
    ]
    text_indices, offsets = extractor.offsets(starts)
    assert list(zip(text_indices, offsets, offsets + stops - starts)) == expected
    token_cues = zip(
        expected, extractor.hashes(starts, stops).T, extractor.spellings(starts, stops)
    )
    for (i, *span), hashes, cues in token_cues:
        truncated = [
            (left[-48:], right[:48])
            for left, right in extract_context_cues(texts[i], *span)
        ]
        assert sorted(cue for cue_hash, cue in zip(hashes, cues) if cue_hash) == sorted(
            truncated
        )


@pytest.mark.parametrize("filter_words", [bit_filter.MAX_WORDS, 1])
def test_spans_match_reference_bootstrap_regardless_of_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(bit_filter, "MAX_WORDS", filter_words)
    rng = random.Random(1)
    keys = [sha256(bytes(n)).hexdigest() for n in range(40)]
    values_by_cue = {
        "Token:  ": [*keys, "hunter22", "opensesame"],
        "pin ": [*keys[:9], "hunter22", "hunter33", "1234", "a@b.example"],
        "the ": [*keys[:20], "ISO9001", *generate_text(0, 40).split()],
    }
    texts = generate_call_notes() + [
        f"{generate_text(n, n % 3)} {cue}{rng.choice(values_by_cue[cue])}{rng.choice(['', '.', ' is valid'])}"
        for n in range(70)
        for cue in values_by_cue
    ]
    expected = reference_bootstrap_spans(texts, BootstrapConfig(0.4))
    actual = collect_column_by_doc_id(
        find_personal_data(numbered(spark, texts), caution=BootstrapConfig(0.4)),
        "spans",
    )
    assert [[span[:3] for span in spans] for spans in actual] == [
        [span[:3] for span in spans] for spans in expected
    ]
    confidences = [
        [span[3] for spans in result for span in spans] for result in (actual, expected)
    ]
    assert confidences[0] == pytest.approx(confidences[1], abs=1e-5)
    values = {
        text[start:end]
        for text, spans in zip(texts, expected)
        for start, end, *_ in spans
    }
    assert {"opensesame", "555-0199"} <= values and "ISO9001" not in values


def test_common_word_preceding_many_identifiers_is_not_a_cue(spark):
    texts = [
        f"{generate_text(n, 2)} the {sha256(bytes(n)).hexdigest()}" for n in range(30)
    ]
    texts += ["read the ISO9001 standard", *["the cat sat on the mat"] * 15]
    assert (
        collect_column_by_doc_id(redact_personal_data(numbered(spark, texts)), "text")
        == texts
    )


def test_counts_and_digests_match_brute_force(spark, sample):
    folder, documents = sample
    expected = Counter()
    for doc in documents:
        # The reference regexes take quadratic time on this text, which contains no identifiers.
        spans = (
            [] if doc["doc_id"] == 10_009 else reference_regex_spans(doc["text"] or "")
        )
        kind_counts = Counter(kind for kind, _, _ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (kind_counts[kind] for kind in ("email", "ip", "card", "phone"))
        expected[
            doc["doc_id"], *counts, sha256(serialized.encode()).hexdigest(), serialized
        ] += 1
    assert collect_row_counts(personal_data_spans(spark, folder)) == expected


def test_inferred_values_seed_next_bootstrap_iteration(spark):
    documents = numbered(spark, generate_call_notes())
    first_iteration = {("phone", f"555-01{n:02d}") for n in range(30)}
    assert (
        collect_inferred_spans(
            find_personal_data(documents, caution=BootstrapConfig(generations=1))
        )
        == first_iteration
    )
    assert collect_inferred_spans(find_personal_data(documents)) == {
        *first_iteration,
        ("phone", "555-0199"),
    }


def test_duplicate_texts_do_not_increase_pattern_support(spark):
    texts = [
        *["ring +44 20 7946 0000 now"] * 50,
        *(f"mail u{n}@example.com" for n in range(9)),
    ]
    assert collect_row_counts(
        find_trusted_patterns(numbered(spark, texts)), "pattern", "kind", "support"
    ) == {("mail <address>", "email", 9): 1}


def test_user_seeds_and_random_tokens_bootstrap_new_kinds(spark):
    keys = [sha256(bytes(n)).hexdigest() for n in range(21)]
    texts = [
        *(f"password={key}" for key in [*keys[:20], "hunter22"]),
        f"commit {keys[20]}",
        *(f"patient PX{n:05d}" for n in range(21)),
    ]
    seeds = spark.createDataFrame(
        [("record", f"PX{n:05d}") for n in range(20)], ["kind", "value"]
    )
    assert collect_inferred_spans(
        find_personal_data(numbered(spark, texts), seeds)
    ) == {
        *(("secret", key) for key in [*keys[:20], "hunter22"]),
        *(("record", f"PX{n:05d}") for n in range(21)),
    }


def test_seeds_and_trusted_patterns_match_tokens_of_any_shape(spark):
    keys = [sha256(bytes(n)).hexdigest() for n in range(20)]
    texts = ["PASSWORD=swordfish", "a swordfish swims", "ask Ann Lee, not Ann Leeds"]
    documents = numbered(spark, [*texts, *(f"password={key}" for key in keys)])
    seeds = spark.createDataFrame([("name", "Ann Lee")], ["kind", "value"])
    redacted = collect_column_by_doc_id(
        redact_personal_data(documents, seeds=seeds), "text"
    )
    assert redacted[:3] == ["PASSWORD=[SECRET]", texts[1], "ask [NAME], not Ann Leeds"]


def test_bootstrap_runs_until_convergence(spark):
    texts = [
        f"{cue} 55500{n + step}" for n, cue in enumerate("abcde") for step in (0, 1)
    ]
    seeds = spark.createDataFrame([("record", "555000")], ["kind", "value"])
    result_df = find_personal_data(
        numbered(spark, texts), seeds, BootstrapConfig(0.01, 1, 0)
    )
    assert collect_inferred_spans(result_df) == {
        ("record", f"55500{n}") for n in range(6)
    }


def test_redaction_covers_overlapping_spans(spark):
    texts = [
        "😀 to ann@10.0.0.1, card 4111 1111 1111 1111.",
        "4111 1111 1111 1112",
        None,
    ]
    redacted = collect_column_by_doc_id(
        redact_personal_data(numbered(spark, texts)), "text"
    )
    assert redacted == ["😀 to [EMAIL], card [CARD].", *texts[1:]]
