"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): any two
fingerprints within the Hamming radius match on all bits of at least one mask, so no pair is missed.

Exact duplicates share a fingerprint and are searched once. Oversized buckets are split recursively
on their unmasked bits. Each level roughly halves the number of unmasked bits, so a few levels bound
every bucket's size. Each task checks distances within its buckets and emits at most one edge per
member.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    map_from_arrays,
)
from xxhash import xxh64_intdigest

from swapshelf.llm.batches import slice_by_size, with_computed_columns
from swapshelf.llm.frames import ColumnScope, document_key, adaptive_left_join
from swapshelf.operators.components import component_stars, spanning_stars
from swapshelf.operators.frames import aggregate, look_up, top_per_group, union_all
from swapshelf.sources.scratch import materialize, materialize_with_metric

HASH_SEED = 42

# Number of bucket members a task compares at a time.
MEMBERS_PER_SLICE = 2**14


def near_duplicate_groups(
    documents: DataFrame, shingle: int = 3, radius: int = 3, bucket_limit: int = 4096
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set
    in more than half the XXH64 hashes of the `shingle`-word shingles, including duplicates. A
    shorter text forms one shingle; null or blank text has fingerprint 0. Fingerprints within
    Hamming distance `radius` are connected, and a component's id is its lowest `doc_id`.

    Rows are matched on text only, so duplicate rows share a component and a shared `doc_id` creates
    no edge. A component with only null ids has a null `component_id`. Other columns are ignored.
    `bucket_limit` only controls how the search is partitioned and never affects the result. Empty
    input gives empty output. Texts are hashed in full, using memory proportional to the longest.
    """
    rows = ColumnScope(documents, "doc_id", "text").rows
    labeled = _with_component(rows, shingle, radius, bucket_limit)
    groups = aggregate(
        labeled, ["component"], component_id="min(doc_id)", component_size="count(*)"
    )
    return look_up(labeled, groups, "component").select(
        "doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 3, radius: int = 3, bucket_limit: int = 4096
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by `near_duplicate_groups`.

    The row with the lowest `doc_id` is kept, nulls last. Ties are broken by a hash of the text,
    then by the other columns.

    Only keys that have rows to drop are joined back to the input. Texts are not shuffled if those
    keys are small enough to broadcast, and are shuffled once otherwise.
    """
    scope = ColumnScope(documents, "doc_id", "text")
    labeled = _with_component(scope.rows, shingle, radius, bucket_limit)
    groups = aggregate(
        labeled, ["component"], keeper="min(key)", size="count(*)"
    ).where("size > 1")
    keys = aggregate(
        look_up(labeled, groups, "component"), ["key"], claims="count_if(key = keeper)"
    )
    duplicate_keys, tie_count = materialize_with_metric(
        keys.where("claims <> 1"), "sum(claims)"
    )

    joined = adaptive_left_join(
        scope.rows.withColumn("key", document_key()), duplicate_keys, "key"
    )
    deduped = scope.result(joined.where("claims IS NULL"))
    if not tie_count:
        return deduped
    order = ["doc_id", *(col(name).cast("string") for name in scope.unused)]
    return deduped.union(
        scope.result(top_per_group(joined.where("claims > 1"), ["key"], order, 1))
    )


def fingerprint(text: str, shingle: int = 3) -> int:
    """Return the SimHash of a text as a signed 64-bit integer."""
    words = text.encode().lower().split()
    ngrams = zip(*(words[offset:] for offset in range(min(shingle, len(words)))))
    hashes = np.array(
        [xxh64_intdigest(gram, HASH_SEED) for gram in map(b" ".join, ngrams)], "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed masks extending `base_mask`; for any `radius` free bits, one excludes them all.

    Each free bit is assigned a non-zero binary vector of length radius + 1. Mask v includes the
    bits whose vector has an odd dot product with v. For any `radius` vectors, some non-zero v is
    orthogonal to all of them.
    """
    n_masks = 2 ** (radius + 1) - 1
    free = [
        bit for bit in (*(2**pos for pos in range(63)), -(2**63)) if not base_mask & bit
    ]
    return [
        base_mask
        | sum(
            bit for i, bit in enumerate(free) if ((i % n_masks + 1) & v).bit_count() % 2
        )
        for v in range(1, n_masks + 1)
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int = 3, bucket_limit: int = 4096
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values.

    The edges yield the same connected components as linking every pair within `radius`.
    """
    entries = fingerprints.selectExpr("fingerprint", "0L AS mask")
    masks = [0]
    buckets = []
    while masks:
        entries = _assign_buckets(entries, masks, radius)
        sizes = aggregate(entries, ["bucket", "mask"], size="count(*)").where(
            "size > 1"
        )
        # A bucket with at most `radius` free bits cannot be split, and its size is already bounded.
        oversized_sql = (
            f"size > {bucket_limit} AND bit_count(~mask) > {radius} AS crowded"
        )
        stats, n_oversized = materialize_with_metric(
            sizes.selectExpr("*", oversized_sql), "count_if(crowded)"
        )
        members = look_up(entries, stats, ["bucket", "mask"])
        bounded = members.where("NOT crowded")
        buckets.append(
            aggregate(bounded, ["bucket", "mask"], members="collect_list(fingerprint)")
        )
        masks = []
        if n_oversized:
            entries = materialize(
                members.where("crowded").select("fingerprint", "mask")
            )
            masks = entries.agg(collect_set("mask")).first()[0]
    member_lists = materialize(union_all(buckets).select("members"))
    return member_lists.mapInArrow(
        partial(_link_bucket_members, radius), "a long, b long"
    )


def _assign_buckets(entries: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Assign each fingerprint to one `bucket` per covering mask that extends its current mask."""
    children = array(
        *(expr(_long_array_sql(covering_masks(radius, mask))) for mask in masks)
    )
    extended_masks = map_from_arrays(expr(_long_array_sql(masks)), children)[
        col("mask")
    ]
    exploded = entries.select("fingerprint", explode(extended_masks).alias("mask"))
    # Different parent masks can produce the same child mask.
    exploded = exploded.distinct() if len(masks) > 1 else exploded
    return exploded.withColumn("bucket", expr("fingerprint & mask"))


def _long_array_sql(values: list[int]) -> str:
    return f"array({', '.join(f'{value}L' for value in values)})"


def _link_bucket_members(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for chunk in slice_by_size(sizes, MEMBERS_PER_SLICE):
            members = batch["members"][chunk].flatten().to_numpy()
            roots = members[
                _find_component_roots(members.view(np.uint64), sizes[chunk], radius)
            ]
            edges = spanning_stars(members, roots)
            yield pa.record_batch(list(edges), names=["a", "b"])


def _find_component_roots(
    members: np.ndarray, sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Given concatenated buckets, return the lowest index in each member's in-bucket component."""
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    left = roots = np.arange(len(members))
    for offset in range(1, sizes.max()):
        left = left[left + offset < bucket_ends[left]]
        matches = left[
            np.bitwise_count(members[left] ^ members[left + offset]) <= radius
        ]
        if (to_merge := matches[roots[matches] != roots[matches + offset]]).size:
            old_roots, new_roots = spanning_stars(
                roots[to_merge], roots[to_merge + offset]
            )
            root_map = np.arange(len(members))
            root_map[old_roots] = new_roots
            roots = root_map[roots]
    return roots


def _with_component(
    rows: DataFrame, shingle: int, radius: int, bucket_limit: int
) -> DataFrame:
    """Return `doc_id`, `key`, `fingerprint` and `component` (the lowest connected fingerprint)."""

    def compute_fingerprints(texts: list[str]) -> list:
        return [[fingerprint(text, shingle) for text in texts]]

    hashed = with_computed_columns(
        rows, compute_fingerprints, "fingerprint long", "text"
    )
    hashed = materialize(
        hashed.select("doc_id", "fingerprint", document_key().alias("key"))
    )
    distinct = materialize(hashed.select("fingerprint").distinct())
    components = component_stars(
        find_near_duplicate_edges(distinct, radius, bucket_limit)
    )
    joined = hashed.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return materialize(
        joined.selectExpr(*hashed.columns, "nvl(parent, fingerprint) AS component")
    )
