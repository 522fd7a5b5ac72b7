"""Detect personal data (PII) by bootstrapping from identifiers with known formats.

Email addresses, IP addresses, card numbers and international phone numbers are recognised by format
and serve as seeds. As in Snowball and Espresso (Agichtein and Gravano, 2000; Pantel and
Pennacchiotti, 2006), their context words (cues) form patterns, such as `call me on <number>`.
Patterns and the identifiers they match form a bipartite graph over the whole corpus. A pattern is
trusted if most of its matches are of one known kind. That kind then propagates to its other
matches, which may in turn support further patterns.

Random-looking tokens seed the kind `secret`. Since they could also be checksums, they are used only
to learn patterns, and are not reported until a trusted pattern extracts them.

Identifiers also follow uninformative words such as "the". A second pass over the corpus therefore
counts how often each cue occurs with a plain token instead, such as a word or a short number, and
discounts the cue's patterns accordingly. If a cue still indicates one kind of code, as `password=`
does, its few plain tokens are flagged too. A third and final pass reports the spans.

Seeds and cues stay in DataFrames and are joined. Tasks receive only a `BitFilter` built from them.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    sqrt,
)

from swapshelf.llm.batches import share, iter_text_slices, with_computed_columns
from swapshelf.llm.bit_filter import BitFilter, build_bit_filter
from swapshelf.llm.cues import CueExtractor, build_cue_alphabet
from swapshelf.llm.frames import ColumnScope
from swapshelf.llm.identifiers import (
    Mention,
    mentions,
    value_hashes,
    find_candidate_values,
)
from swapshelf.operators.frames import aggregate, look_up
from swapshelf.sources.scratch import materialize, materialize_with_metric

MAX_BUFFERED_CUES = 2**19

_MENTION_FIELDS = "kind: string, start: long, end: long, proven: boolean, instance: long, shape: string"
_PATTERN_COLUMNS = ["cue", "shape", "pattern"]


class BootstrapConfig(NamedTuple):
    """Thresholds for trusting a pattern, and the maximum number of bootstrap iterations.

    A pattern's precision is the lower bound of the Wilson interval, at `z` standard deviations, for
    the fraction of its distinct matches that are of its kind, each weighted by its own confidence.
    The pattern's confidence is that precision times the fraction of its cue's occurrences that have
    an identifier. If `generations` is None, iteration continues until nothing new is confirmed.
    """

    min_confidence: float = 0.5
    min_support: int = 4
    z: float = 2.0
    generations: int | None = None


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    caution: BootstrapConfig = BootstrapConfig(),
    keep_text: bool = True,
) -> DataFrame:
    """Add a `spans` column with the personal data found in `text`, sorted by start offset.

    Each span has `start` and `end` offsets in code points, a `kind`, a `confidence`, and a `proven`
    flag set if it was recognised by format. Only proven spans of different kinds can overlap.
    `seeds` can supply known identifiers of any kind, as rows of `kind` and `value`. Once an
    identifier is discovered, all its occurrences are reported; ties between kinds go to the name
    that sorts last. A plain token that is not a seed is reported only next to its cue.

    Returns one row per input row, so empty input gives empty output. A null or empty text has no
    spans. Duplicate texts count towards cue occurrences but add no support. Task memory is
    proportional to the task's longest text. Other columns pass through, except that an existing
    `spans` column is overwritten. If `keep_text` is false, texts are neither stored nor returned.
    """
    scope = ColumnScope(documents, "text")
    graph = _BootstrapGraph(scope.rows, seeds, caution)
    scanned = graph.scan().withColumn("row", monotonically_increasing_id())
    scanned = materialize(scanned if keep_text else scanned.withColumn("text", lit("")))

    unproven = scanned.selectExpr("row", "inline(mentions)").where("NOT proven")
    candidates = unproven.selectExpr(
        "row", "start", "end", "instance AS key", "false AS is_cue"
    ).union(scanned.selectExpr("row", "inline(cued)", "true"))
    confirmed_spans = aggregate(
        look_up(candidates, graph.verdicts(), ["key", "is_cue"]),
        ["row", "start", "end"],
        best="max(struct(confidence, kind))",
    )
    discovered_expr = (
        "collect_list(struct(start, end, best.kind, best.confidence, false AS proven))"
    )
    proven_expr = """
        transform(
            filter(mentions, one -> one.proven),
            one -> struct(one.start, one.end, one.kind, 1D AS confidence, one.proven))
    """
    joined = scanned.withColumn("proven", expr(proven_expr)).join(
        aggregate(confirmed_spans, ["row"], discovered=discovered_expr), "row", "left"
    )
    spans = expr("sort_array(concat(proven, coalesce(discovered, array())))")
    result = scope.result(joined.withColumn("spans", spans), "spans")
    return result if keep_text else result.drop("text")


def redact_personal_data(documents: DataFrame, **options) -> DataFrame:
    """Return all rows with each `find_personal_data` span replaced by its kind, e.g. `[EMAIL]`."""
    scope = ColumnScope(documents, "text")

    def redact(texts: list[str], spans_by_text: list[list[dict]]) -> list:
        return [
            [
                _redact_spans(text, spans) if spans else None
                for text, spans in zip(texts, spans_by_text)
            ]
        ]

    with_spans = find_personal_data(scope.rows, **options)
    redacted = with_computed_columns(
        with_spans, redact, "redacted string", "text", "spans"
    )
    return scope.result(redacted.withColumn("text", coalesce("redacted", "text")))


def find_trusted_patterns(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    caution: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return each `pattern` `find_personal_data` trusts, with `kind`, `support`, `confidence`."""
    texts = ColumnScope(documents, "text").rows.select("text")
    return _BootstrapGraph(texts, seeds, caution).trusted.select(
        "pattern", "kind", "support", "confidence"
    )


class _BootstrapGraph:
    """Runs bootstrapping and holds the labelled instances (`known`) and the `trusted` patterns."""

    def __init__(
        self, rows: DataFrame, seeds: DataFrame | None, caution: BootstrapConfig
    ):
        self._spark = rows.sparkSession
        self._caution = caution
        self._alphabet = share(self._spark, build_cue_alphabet())
        self._rows = rows.withColumn("seeded", expr("CAST(NULL AS array<array<long>>)"))
        if seeds is not None:
            seeds = (
                seeds.selectExpr("kind", "string(value)").dropna().where("value <> ''")
            )
            self._rows = _with_seeded_spans(rows, seeds)

        patterns_field = "patterns: array<struct<cue: long, pattern: string>>"
        schema = f"found array<struct<{_MENTION_FIELDS}, {patterns_field}>>"
        extract_fn = partial(_find_mentions_in_context, self._alphabet)
        mentions_df = with_computed_columns(
            self._rows, extract_fn, schema, "text", "seeded"
        ).selectExpr("inline(found)")
        mentions_df = materialize(mentions_df)
        seed_labels = mentions_df.dropna(subset="kind").selectExpr(
            "instance", "kind", "proven AS confirmed"
        )
        if seeds is not None:
            seed_labels = seed_labels.union(
                seeds.selectExpr("xxhash64(value)", "kind", "true")
            )
        edges = self._edges(mentions_df)
        self.known = _bootstrap(edges, seed_labels, caution)
        self._marks_plain = f"shape IN ('code', 'token') AND plain > 0 AND reach >= {caution.min_confidence}"
        self.trusted, self._marking = materialize_with_metric(
            _select_trusted_patterns(edges, self.known, caution),
            f"count_if({self._marks_plain})",
        )

    def scan(self) -> DataFrame:
        """Return the rows with their `mentions` and the plain tokens a cue may flag (`cued`)."""
        cues = self.trusted.where(self._marks_plain).select("cue")
        cue_filter = (
            share(self._spark, build_bit_filter(cues, self._marking))
            if self._marking
            else None
        )
        schema = f"""mentions array<struct<{_MENTION_FIELDS}>>,
                  cued array<struct<start: long, end: long, cue: long>>"""
        extract_fn = partial(_find_mentions_and_cued_tokens, self._alphabet, cue_filter)
        return with_computed_columns(self._rows, extract_fn, schema, "text", "seeded")

    def verdicts(self) -> DataFrame:
        """Return a lookup table of span `kind` and `confidence` by `key`, an instance or a cue."""
        cues = self.trusted.where(self._marks_plain).selectExpr(
            "cue", "true", "kind", "reach"
        )
        columns = ("instance AS key", "false AS is_cue", "kind", "confidence")
        return self.known.where("confirmed").selectExpr(*columns).union(cues)

    def _edges(self, mentions_df: DataFrame) -> DataFrame:
        """Return the distinct pattern-instance pairs, with counts for each pattern and its cue.

        `fillers` and `uses` count a pattern's distinct and total matches. `marked` and `plain`
        count its cue's occurrences with and without an identifier.
        """
        matches = mentions_df.selectExpr("inline(patterns)", "shape", "instance")
        matches = materialize(
            aggregate(matches, [*_PATTERN_COLUMNS, "instance"], uses="count(*)")
        )
        has_support = f"fillers >= {self._caution.min_support}"
        patterns = aggregate(
            matches, _PATTERN_COLUMNS, fillers="count(*)", uses="sum(uses)"
        )
        patterns, num_supported = materialize_with_metric(
            patterns, f"count_if({has_support})"
        )
        occurrences = patterns.selectExpr("cue", "uses AS marked", "0L AS plain")
        if num_supported:
            cue_filter = build_bit_filter(
                patterns.where(has_support).select("cue"), num_supported
            )
            count_fn = partial(
                _count_plain_tokens, self._alphabet, share(self._spark, cue_filter)
            )
            plain_counts = self._rows.select("text", "seeded").mapInArrow(
                count_fn, "cue long, plain long"
            )
            occurrences = occurrences.union(
                plain_counts.selectExpr("cue", "0L", "plain")
            )
        cue_counts = aggregate(
            occurrences, ["cue"], marked="sum(marked)", plain="sum(plain)"
        )
        pattern_stats = patterns.where(has_support).join(cue_counts, "cue")
        return materialize(
            look_up(matches.drop("uses"), pattern_stats, _PATTERN_COLUMNS)
        )


def _with_seeded_spans(rows: DataFrame, seeds: DataFrame) -> DataFrame:
    """Add `seeded`: the start and end offsets of each seed match, or null if there are none."""
    hashed = with_computed_columns(
        seeds,
        lambda values: [list(map(value_hashes, values))],
        "hashes array<long>",
        "value",
    )
    hashes, num_hashes = materialize_with_metric(hashed.selectExpr("explode(hashes)"))
    seed_filter = share(rows.sparkSession, build_bit_filter(hashes, num_hashes))
    (max_length,) = seeds.selectExpr("coalesce(max(length(value)), 0)").first()

    def find_candidates(texts: list[str]) -> list:
        return [
            [
                list(find_candidate_values(text, seed_filter(), max_length))
                for text in texts
            ]
        ]

    schema = "hits array<struct<start: long, end: long, instance: long>>"
    scanned = with_computed_columns(rows, find_candidates, schema, "text")
    scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))
    candidates = scanned.selectExpr("row", "inline(hits)")
    matches = candidates.join(
        seeds.selectExpr("xxhash64(value) AS instance"), "instance", "semi"
    )
    seed_spans = aggregate(matches, ["row"], seeded="collect_list(array(start, end))")
    return scanned.join(materialize(seed_spans), "row", "left").select(
        *rows.columns, "seeded"
    )


def _bootstrap(
    edges: DataFrame, seed_labels: DataFrame, caution: BootstrapConfig
) -> DataFrame:
    """Propagate the seed labels through trusted patterns and return all labelled instances."""
    labels, num_confirmed = _resolve_claims(
        seed_labels.selectExpr("*", "1D AS confidence", "0 AS generation")
    )
    for generation in islice(count(1), caution.generations):
        extracted = look_up(
            edges, _select_trusted_patterns(edges, labels, caution), _PATTERN_COLUMNS
        ).selectExpr(
            "instance",
            "kind",
            "true AS confirmed",
            "confidence",
            f"{generation} AS generation",
        )
        (labels, num_confirmed), prev_confirmed = (
            _resolve_claims(labels.unionByName(extracted)),
            num_confirmed,
        )
        if num_confirmed == prev_confirmed:
            break
    return labels


def _resolve_claims(candidates: DataFrame) -> tuple[DataFrame, int]:
    """Materialise one label per instance, and return the labels with the number confirmed.

    The earliest generation takes precedence, so a pattern cannot raise the confidence of instances
    it extracted itself.
    """
    best_expr = "max_by(struct(kind, confidence, generation), struct(-generation, confidence, kind))"
    resolved = aggregate(
        candidates, ["instance"], best=best_expr, confirmed="bool_or(confirmed)"
    )
    labels = resolved.select("instance", "best.*", "confirmed")
    return materialize_with_metric(labels, "count_if(confirmed)")


def _select_trusted_patterns(
    edges: DataFrame, labels: DataFrame, caution: BootstrapConfig
) -> DataFrame:
    """Return the patterns that meet the support and confidence thresholds.

    A pattern's `reach` is the confidence that its cue alone gives to a token of any shape.
    """
    pattern_stats = aggregate(
        look_up(edges, labels, "instance"),
        [*_PATTERN_COLUMNS, "kind", "fillers", "uses", "marked", "plain"],
        support="count(*)",
        mass="double(sum(CAST(confidence AS decimal(7, 6))))",
    )
    successes = col("mass")
    trials = col("fillers")
    z = caution.z
    margin = z * sqrt(successes * (trials - successes) / trials + z * z / 4)
    scored = pattern_stats.withColumn(
        "precision", (successes + z * z / 2 - margin) / (trials + z * z)
    )
    return scored.selectExpr(
        *_PATTERN_COLUMNS,
        "kind",
        "support",
        "plain",
        "precision * marked / (marked + plain) AS confidence",
        "precision * uses / (marked + plain) AS reach",
    ).where(
        f"support >= {caution.min_support} AND confidence >= {caution.min_confidence}"
    )


def _mentions(texts: list[str], seeded: list[list | None]) -> list[list[Mention]]:
    return [mentions(text, spans or ()) for text, spans in zip(texts, seeded)]


def _get_mention_spans(
    extractor: CueExtractor, mentions_by_text: list[list[Mention]]
) -> tuple[np.ndarray, np.ndarray]:
    return extractor.spans(
        [
            [(m.start, m.end) for m in text_mentions]
            for text_mentions in mentions_by_text
        ]
    )


def _find_mentions_in_context(
    alphabet: Callable, texts: list[str], seeded: list
) -> list:
    mentions_by_text = _mentions(texts, seeded)
    extractor = CueExtractor(
        [
            text if text_mentions else ""
            for text, text_mentions in zip(texts, mentions_by_text)
        ],
        alphabet(),
    )
    spans = _get_mention_spans(extractor, mentions_by_text)
    contexts = zip(extractor.hashes(*spans).T.tolist(), extractor.spellings(*spans))

    def with_patterns(mention: Mention) -> tuple:
        cue_contexts = zip(*next(contexts))
        return *mention, [
            (cue, f"{left}<{mention.shape}>{right}")
            for cue, (left, right) in cue_contexts
            if cue
        ]

    return [
        [list(map(with_patterns, text_mentions)) for text_mentions in mentions_by_text]
    ]


def _find_plain_tokens(
    extractor: CueExtractor, mentions_by_text: list[list[Mention]], sought: BitFilter
) -> tuple:
    """Return the start, stop and cue of tokens outside mentions, for each cue passing `sought`."""
    starts, stops = extractor.tokens_outside(
        *_get_mention_spans(extractor, mentions_by_text)
    )
    hashes = extractor.hashes(starts, stops)
    cue_indices, token_indices = np.nonzero(sought.passes(hashes) & (hashes != 0))
    return (
        starts[token_indices],
        stops[token_indices],
        hashes[cue_indices, token_indices],
    )


def _count_plain_tokens(
    alphabet: Callable, sought: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one plain-token count per cue and task, flushing early above `MAX_BUFFERED_CUES`."""
    counts = Counter()
    for batch in chain(batches, [None]):
        for texts, seeded in iter_text_slices(*batch.columns) if batch else ():
            *_, cue_hashes = _find_plain_tokens(
                CueExtractor(texts, alphabet()), _mentions(texts, seeded), sought()
            )
            cues, slice_counts = np.unique(cue_hashes, return_counts=True)
            counts.update(dict(zip(cues.tolist(), slice_counts.tolist())))
        if len(counts) > (0 if batch is None else MAX_BUFFERED_CUES):
            yield pa.record_batch({"cue": list(counts), "plain": list(counts.values())})
            counts.clear()


def _find_mentions_and_cued_tokens(
    alphabet: Callable, sought: Callable | None, texts: list[str], seeded: list
) -> list:
    mentions_by_text = _mentions(texts, seeded)
    cued_tokens = [[] for _ in texts]
    if sought:
        extractor = CueExtractor(texts, alphabet())
        starts, stops, cue_hashes = _find_plain_tokens(
            extractor, mentions_by_text, sought()
        )
        text_indices, offsets = extractor.offsets(starts)
        tokens = np.stack(
            [text_indices, offsets, offsets + stops - starts, cue_hashes], axis=1
        )
        for text_index, *token in tokens.tolist():
            cued_tokens[text_index].append(tuple(token))
    return [mentions_by_text, cued_tokens]


def _redact_spans(text: str, spans: Sequence[dict]) -> str:
    parts, prev_end = [], 0
    for span in spans:
        if span["start"] >= prev_end:
            parts += [text[prev_end : span["start"]], f"[{span['kind'].upper()}]"]
        prev_end = max(prev_end, span["end"])
    return "".join(parts) + text[prev_end:]
