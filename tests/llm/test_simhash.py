import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from swapshelf.llm import frames
from swapshelf.llm.jobs import near_duplicates
from swapshelf.llm.simhash import (
    find_near_duplicate_edges,
    covering_masks,
    drop_near_duplicates,
)
from tests.llm.corpus import (
    collect_row_counts,
    make_document,
    create_dataframe,
    lower_ascii,
    numbered,
    generate_text,
    split_on_whitespace,
)
from tests.support import get_query_plan


def simhash(text: str | None) -> int:
    words = split_on_whitespace(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles)
    )
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def groups(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_pairs_within_hamming_radius(
    fingerprints, radius: int = 3
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def test_clusters_match_brute_force(spark, sample):
    folder, documents = sample
    fingerprints = [(doc["doc_id"], simhash(doc["text"])) for doc in documents]
    distinct = {fingerprint for _, fingerprint in fingerprints}
    components = groups(distinct, find_pairs_within_hamming_radius(distinct))
    expected = Counter()
    for doc_id, fingerprint in fingerprints:
        ids = [
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fingerprint]
        ]
        min_id = min(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        expected[doc_id, f"{fingerprint:016x}", min_id, len(ids)] += 1
    assert collect_row_counts(near_duplicates(spark, folder)) == expected


@pytest.mark.parametrize("radius", range(4))
def test_masks_cover_all_bit_flips_within_radius(radius):
    for matched_bits in (0, covering_masks(radius)[-1]):
        masks = covering_masks(radius, matched_bits)
        free_bits = [1 << bit for bit in range(64) if not matched_bits >> bit & 1]
        for flipped_bits in combinations(free_bits, radius):
            assert any(mask & sum(flipped_bits) == 0 for mask in masks)


@pytest.mark.parametrize("radius, bucket_limit", [(3, 4096), (3, 40), (1, 1)])
def test_connected_components_match_all_pairs_search(spark, radius, bucket_limit):
    rng = random.Random(1)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for center, size in [(0, 500), *((rng.getrandbits(64), 6) for _ in range(50))]:
        for _ in range(size):
            value = center ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 5))
            )
            fingerprints.add(value - (value >> 63 << 64))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, radius, bucket_limit).collect()
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_pairs_within_hamming_radius(fingerprints, radius)
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    deduplicated_df = drop_near_duplicates(
        numbered(spark, [generate_text(n % 3, 50) for n in range(5)])
    )
    assert "hashpartitioning" not in get_query_plan(deduplicated_df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 2]


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, 0])
def test_deduplication_keeps_one_row_per_cluster(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    long_text = generate_text(1, 3000)
    documents = [
        make_document(7, long_text),
        make_document(5, long_text.upper() + " more"),
        make_document(None, long_text),
        *[make_document(8, generate_text(2, 50))] * 3,
        make_document(9, generate_text(3, 50), source="b"),
        make_document(9, generate_text(3, 50), source="a"),
        make_document(9, generate_text(4, 50), source="c"),
        make_document(None, generate_text(5, 50)),
        make_document(11, ""),
        make_document(10, None),
    ]
    actual = collect_row_counts(
        drop_near_duplicates(create_dataframe(spark, documents)), "doc_id", "source"
    )
    assert actual == Counter(
        [(5, "web"), (8, "web"), (9, "a"), (9, "c"), (None, "web"), (10, "web")]
    )
