"""Mix the sources of a corpus to target weights by upsampling or downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from swapshelf.llm.frames import WORD_PATTERN, ColumnScope, adaptive_left_join
from swapshelf.operators.running import RunningAggregate, with_running_aggregates
from swapshelf.sources.scratch import materialize

# Either a mapping from source to weight, where missing sources get weight 0, or a sequence of
# weights assigned cyclically to the sources sorted by code point, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `rate` and `copies` to rows with doc_id, text, source.

    Sizes are word counts. A total of `budget` times the corpus size is allocated to the sources by
    `weights`, with each source capped at `max_rate` times its own size. A document gets floor(rate)
    copies, plus one more with probability equal to the rate's fractional part. Sampling uses a hash
    of `seed`, `doc_id` and `text`, so it is consistent across reruns, task retries and duplicates.

    Returns one row per input row, so empty input gives empty output. A null text has size 0, a null
    source is treated as a separate source, and a source with no words has rate 0. Documents are not
    shuffled as long as the rates are small enough to broadcast. Texts are sampled whole and never
    truncated. Other columns pass through, unless an added column of the same name overwrites them.
    """
    scope = ColumnScope(documents, "doc_id", "text", "source")
    word_count = regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")
    sized = scope.rows.withColumn("size", word_count)
    sources = materialize(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    rates = compute_sampling_rates(_with_weight(sources, weights), budget, max_rate)

    join_key = struct("source").alias("group")
    rates = rates.select(join_key, "source_size", "target", "rate")
    joined = adaptive_left_join(sized.select("*", join_key), rates, "group")
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11) / 2.0**53
    )
    copies = floor("rate") + (uniform_draw < col("rate") % 1).cast("long")
    planned = joined.withColumn("copies", copies)
    return scope.result(planned, "size", "source_size", "target", "rate", "copies")


def mix_sources(documents: DataFrame, weights: Weights, **options) -> DataFrame:
    """Replicate each row by its `copies` count from `plan_mix`, keeping the input columns."""
    scope = ColumnScope(documents, "doc_id", "text", "source")
    planned = plan_mix(scope.rows, weights, **options)
    return scope.result(
        planned.selectExpr("*", "explode(array_repeat(0, int(copies)))")
    )


def compute_sampling_rates(
    sources: DataFrame, budget: float, max_rate: float
) -> DataFrame:
    """Add `target` and `rate` to rows with `source`, `source_size` and `weight`.

    Uses water-filling: repeatedly redistributing the excess of capped sources converges to a single
    level of words per unit of weight. Sources reach their caps in order of cap / weight. Capping
    any prefix of that order other than the correct one gives a lower level, so the level is found
    in one pass as the maximum over all prefixes.
    """
    with_caps = materialize(
        sources.withColumn("cap", col("source_size") * float(max_rate))
    )
    total_size, total_weight = with_caps.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = with_running_aggregates(
        with_caps.where("weight > 0"),
        [],
        ["try_divide(cap, weight)", "source"],
        caps_before=RunningAggregate("sum", "cap", before=True),
        weight_before=RunningAggregate("sum", "weight", before=True),
    )
    remaining_words = budget * (total_size or 0) - col("caps_before")
    remaining_weight = greatest((total_weight or 0) - col("weight_before"), "weight")
    level = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    targets = with_caps.withColumn("target", least("cap", col("weight") * level)).drop(
        "cap"
    )
    return targets.withColumn(
        "rate", expr("coalesce(try_divide(target, source_size), 0)")
    )


def _with_weight(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and no negative one")
    if isinstance(weights, Mapping):
        return sources.withColumn("weight", _weight_by_name(weights))
    row_index = RunningAggregate("sum", "1", before=True)
    indexed = with_running_aggregates(
        sources, [], ["isnull(source)", "source"], place=row_index
    )
    weight = lit([float(value) for value in values])[
        (col("place") % len(values)).cast("int")
    ]
    return indexed.withColumn("weight", weight).drop("place")


def _weight_by_name(weights: Mapping[str | None, float]) -> Column:
    named = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named)).cast("array<string>"),
        lit(list(named.values())).cast("array<double>"),
    )
    null_source_weight = when(isnull("source"), float(weights.get(None, 0)))
    return coalesce(
        try_element_at(weight_map, col("source")), null_source_weight, lit(0.0)
    )
