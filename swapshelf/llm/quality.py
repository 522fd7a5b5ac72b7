"""Quality rules with adaptive thresholds per language and source.

A fixed cutoff tuned for English prose rejects German for its long words and source code for its
symbols. Instead, each (language, source) group gets a KLL quantile sketch per signal, and a
document fails a rule if it falls outside Tukey-style fences derived from two of its group's
quantiles. Unlike a percentile cutoff, fences reject nothing from a group without outliers. Only
built-in SQL functions are used.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    spark_partition_id,
    split,
    struct,
    when,
)

from swapshelf.llm.frames import WORD_PATTERN, ColumnScope, adaptive_left_join
from swapshelf.operators.frames import look_up
from swapshelf.sources.scratch import materialize


class QualityRule(NamedTuple):
    """A rule that flags a high `count` / `size` ratio. Both are SQL over `COUNT_COLUMNS`.

    Fences are derived from the `tail` and 1 - `tail` quantiles, so up to that fraction of a group
    can be outliers without shifting them. Use a smaller `tail` for a signal that is zero in most
    good documents.
    """

    name: str
    count: str
    size: str
    tail: float
    also_too_little: bool = False

    @property
    def signal(self) -> Column:
        return expr(f"try_divide(double({self.count}), {self.size})")


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.1, also_too_little=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.25),
    QualityRule("capitals", "n_capitals", "word_chars", 0.1),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.05),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.02),
)
COUNT_COLUMNS = tuple(
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals".split()
)

# Rejected regardless of group: too short to evaluate, or mostly repetition.
BASE_FAILURE_SQL = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
SYMBOL_PATTERN = "[#*$%&|<>]"

# Quantiles are exact for groups up to this size. Larger ones have a random rank error <= 0.15%.
SKETCH_SIZE = 2048
# Merge fan-in: the number of scan tasks whose sketches for a group are merged together.
TASKS_PER_MERGE = 512


def judge_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reach: float = 3.0,
    min_tail: int = 5,
    keep_text: bool = True,
) -> DataFrame:
    """Evaluate the rules, adding `COUNT_COLUMNS`, `base_failed`, `kept` and `failed_rules`.

    Requires `text`, `lang` and `source` columns. The fences from `compute_thresholds` are widened
    by a sampling tolerance: the maximum standard error of a proportion at the document's size. A
    single symbol therefore never fails a document.

    Returns one row per input row, so empty input gives empty output, and duplicate rows are each
    counted. Null or empty text has no words and fails the base rule. A null language or source
    forms its own group. Other columns pass through unless an added column has the same name. Each
    text is measured once, in full, using memory proportional to the longest text. If `keep_text`
    is false, texts are neither materialized nor returned.
    """
    scope = ColumnScope(documents, "text", "lang", "source")
    metrics = with_counts(scope.rows).withColumn("base_failed", expr(BASE_FAILURE_SQL))
    metrics = materialize(metrics if keep_text else metrics.withColumn("text", lit("")))

    sketches = sketch_signals(metrics.where("NOT base_failed"), rules)
    thresholds = compute_thresholds(sketches, rules, reach, min_tail)
    key = struct("lang", "source").alias("group")
    joined = adaptive_left_join(
        metrics.select("*", key), thresholds.select(key, "fences"), "group"
    )

    failed = array_compact(
        array(*(when(_violates_rule(rule), rule.name) for rule in rules))
    )
    evaluated = joined.withColumn("failed_rules", failed).withColumn(
        "kept", expr("NOT base_failed AND size(failed_rules) = 0")
    )
    result = scope.result(
        evaluated, *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )
    return result if keep_text else result.drop("text")


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """Return the rows that pass `judge_quality`, with only the input columns."""
    scope = ColumnScope(documents, "text", "lang", "source")
    return scope.result(judge_quality(scope.rows, **options).where("kept"))


def with_counts(rows: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS`. Takes O(n log n) time for a text of n words."""
    text = coalesce("text", lit(""))
    pattern = lit(WORD_PATTERN)
    tokenized = rows.withColumns(
        {
            "_words": regexp_extract_all(text, pattern, 0),
            "_lines": F.filter(
                split(text, "\n"), lambda line: regexp_like(line, pattern)
            ),
        }
    )
    counts = {
        "n_words": F.size("_words"),
        "word_chars": length(concat_ws("", "_words")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("_lines") - F.size(array_distinct("_lines")),
        # Each repeated trigram contributes three words, minus its overlap with the next one.
        "n_repeat_words": expr(
            "aggregate(transform(_repeats, (at, i) -> least(3, get(_repeats, i + 1) - at)),"
            " 0, (total, words) -> total + words)"
        ),
        "n_lines": F.size("_lines"),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    return _with_repeats(tokenized).select(
        *rows.columns,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _with_repeats(rows: DataFrame) -> DataFrame:
    """Add `_repeats`: the sorted positions of word trigrams that occur more than once."""
    trigrams_sql = """
        sort_array(transform(
            slice(_words, 1, greatest(size(_words) - 2, 0)),
            (word, i) -> struct(xxhash64(word, _words[i + 1], _words[i + 2]) AS digest, i AS at)))
    """
    duplicate_positions_sql = """
        sort_array(filter(
            _windows,
            (this, i) -> this.digest = get(_windows, i - 1).digest
                      OR this.digest = get(_windows, i + 1).digest).at)
    """
    return rows.withColumn("_windows", expr(trigrams_sql)).withColumn(
        "_repeats", expr(duplicate_positions_sql)
    )


def sketch_signals(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Aggregate a `documents` count and a sketch named after each rule, per `lang` and `source`.

    Each task sketches its own rows. A hot source produces a sketch in every task, so sketches are
    merged with a two-level tree aggregation. The result can be stored and unioned with the results
    of other batches.
    """
    keys = ("lang", "source")
    aggs = (
        kll_sketch_agg_double(rule.signal, SKETCH_SIZE).alias(rule.name)
        for rule in rules
    )
    partials = _group_by_salted_key(metrics, *keys).agg(
        F.count("*").alias("documents"), *aggs
    )
    return partials.groupBy(*keys).agg(*_sketch_merge_aggs(rules))


def compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    reach: float = 3.0,
    min_tail: int = 5,
) -> DataFrame:
    """Merge sketches and compute `fences` (`low` and `high` per rule) per `lang` and `source`.

    Each fence lies `reach` times the rule's interquantile range beyond the nearer quantile. A
    group with fewer than `min_tail` documents in a rule's tail falls back to that rule's
    language-level fences, then to the corpus-level ones. Each level is rolled up from the previous.
    """
    levels = []
    for keys in (["lang", "source"], ["lang"], []):
        partials = _group_by_salted_key(sketches, *keys).agg(*_sketch_merge_aggs(rules))
        sketches = materialize(partials.groupBy(*keys).agg(*_sketch_merge_aggs(rules)))
        fences = (
            _compute_fences(rule, reach, min_tail if keys else 0).alias(rule.name)
            for rule in rules
        )
        levels.append(sketches.select(*keys, struct(*fences).alias("fences")))

    groups = levels[0].selectExpr("*", "struct(lang) AS language")
    languages = levels[1].selectExpr("struct(lang) AS language", "fences AS wider")
    joined = look_up(groups, languages, "language").withColumn(
        "widest", levels[2].scalar()
    )
    resolved_fences = (
        coalesce(*(col(level)[rule.name] for level in ("fences", "wider", "widest")))
        for rule in rules
    )
    fences = struct(
        *(value.alias(rule.name) for value, rule in zip(resolved_fences, rules))
    )
    return joined.select("lang", "source", fences.alias("fences"))


def _group_by_salted_key(rows: DataFrame, *keys: str) -> GroupedData:
    salt = floor(spark_partition_id() / TASKS_PER_MERGE)
    return rows.withColumn("_branch", salt).groupBy(*keys, "_branch")


def _sketch_merge_aggs(rules: Sequence[QualityRule]) -> list[Column]:
    sketches = (
        kll_merge_agg_double(rule.name, SKETCH_SIZE).alias(rule.name) for rule in rules
    )
    return [F.sum("documents").alias("documents"), *sketches]


def _compute_fences(rule: QualityRule, reach: float, min_tail: int) -> Column:
    ranks = (rule.tail, 1 - rule.tail)
    lower, upper = (
        kll_sketch_get_quantile_double(rule.name, lit(rank)) for rank in ranks
    )
    margin = reach * (upper - lower)
    low = lower - margin if rule.also_too_little else lit(float("-inf"))
    fences = struct(low.alias("low"), (upper + margin).alias("high"))
    return when(col("documents") * rule.tail >= min_tail, fences)


def _violates_rule(rule: QualityRule) -> Column:
    fences = col("fences")[rule.name]
    tolerance = expr(f"try_divide(0.5D, sqrt({rule.size}))")
    in_bounds = rule.signal.between(fences.low - tolerance, fences.high + tolerance)
    return when(~col("base_failed"), ~in_bounds)
