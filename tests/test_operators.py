"""Test generic operators against brute-force results on inputs with hot keys and long chains."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, product
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import count, count_distinct, lit, spark_partition_id

from swapshelf.operators import matching
from swapshelf.operators.chains import chain_starts
from swapshelf.operators.components import connected_components
from swapshelf.operators.cooccurrence import frequent_pairs
from swapshelf.operators.edit_distance import find_similar_texts
from swapshelf.operators.frames import differing_rows
from swapshelf.operators.matching import grant_in_order
from swapshelf.operators.pagerank import pagerank
from swapshelf.operators.running import (
    RunningAggregate,
    with_new_ids,
    with_running_aggregates,
)
from swapshelf.operators.set_similarity import similar_sets
from tests import brute_force
from tests.support import assert_rows, create_dataframe, collect_sorted_rows


@pytest.fixture
def spread(spark):
    """Return a session with AQE partition coalescing disabled, to mimic large shuffles."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def skewed_rows(spark):
    return spark.range(60_000).selectExpr(
        "id",
        "CASE id % 4 WHEN 0 THEN id % 997 WHEN 1 THEN NULL ELSE 7 END AS key",
        "IF(id % 3 = 0, NULL, hash(id) % 50) AS moment",
        "IF(id % 11 = 0, NULL, hash(id, 1) % 1000000) AS value",
    )


def test_running_aggregates_match_window_functions(spark):
    df = skewed_rows(spark)
    window_prefix = (
        "PARTITION BY key ORDER BY moment, id ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    expected_df = df.selectExpr(
        "*",
        f"coalesce(sum(value) OVER ({window_prefix} CURRENT ROW), 0) AS total",
        f"min(value) OVER ({window_prefix} 1 PRECEDING) AS lowest",
        f"max((moment, id)) OVER ({window_prefix} 1 PRECEDING) AS previous",
    )
    actual_df = with_running_aggregates(
        df,
        ["key"],
        ["moment", "id"],
        total=RunningAggregate("sum", "value"),
        lowest=RunningAggregate("min", "value", before=True),
        previous=RunningAggregate("max", "(moment, id)", before=True),
    )
    assert differing_rows(actual_df, expected_df).isEmpty()


def test_running_aggregates_split_hot_key_across_partitions(spread):
    numbered_df = with_running_aggregates(
        skewed_rows(spread), ["key"], ["moment", "id"], n=RunningAggregate("sum", "1")
    )
    partition_ids_df = numbered_df.select("n", spark_partition_id().alias("task"))
    partition_sizes = (
        partition_ids_df.groupBy("task").agg(count_distinct("n"), count("*")).collect()
    )
    assert max(size for *_, size in partition_sizes) < 60_000 / 4


def test_new_ids_are_consecutive_regardless_of_partitioning(spark):
    df = spark.range(5_000).selectExpr("id * id AS arrival", "id % 3 > 0 AS ok")
    expected = [
        (n * n, n % 3 > 0, 2**33 + n - n // 3 if n % 3 else None) for n in range(5_000)
    ]
    for num_partitions in (1, 13):
        numbered_df = with_new_ids(
            df.repartition(num_partitions), "arrival", lit(2**33), where="ok"
        )
        assert collect_sorted_rows(numbered_df) == expected


def test_differing_rows_counts_duplicates(spark):
    single_df = create_dataframe(spark, "a int", [(None,)])
    duplicated_df = create_dataframe(spark, "a int", [(None,), (None,)])
    assert collect_sorted_rows(differing_rows(duplicated_df, duplicated_df)) == []
    assert collect_sorted_rows(differing_rows(single_df, duplicated_df)) == [(None,)]


def test_connected_components_handles_long_path_hub_and_degenerate_edges(
    spread, monkeypatch
):
    monkeypatch.setattr("swapshelf.operators.components.LINKS_PER_BLOCK", 100)
    path = random.Random(1).sample(range(3_000), 3_000)
    edges = [*pairwise(path), *((2**40, leaf) for leaf in range(5_000, 6_000))]
    edges += [(-1, -2), (-2, -1), (9_000, 9_000)]
    edges_df = create_dataframe(
        spread, "a bigint, b bigint", [*edges, (None, 9_001)]
    ).repartition(8)
    expected = sorted(
        (node, *component) for node, component in brute_force.components(edges).items()
    )
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_chain_starts_resolves_short_and_long_chains(spark):
    chains = [random.Random(2).sample(range(100), 70), [200, 201], [302, 301, 300]]
    links = [
        (node, predecessor) for chain in chains for predecessor, node in pairwise(chain)
    ]
    expected = [
        (chain[depth], chain[0], depth)
        for chain in chains
        for depth in range(1, len(chain))
    ]
    starts_df = chain_starts(
        create_dataframe(spark, "id bigint, previous bigint", links)
    )
    assert collect_sorted_rows(starts_df) == sorted(expected)


def test_pagerank_is_unchanged_by_salting_hub_nodes(spark):
    edges = [(0, leaf) for leaf in range(1, 30)] + [
        (1, 0),
        (1, 0),
        (1, 2),
        (2, 3),
        (40, 0),
    ]
    ranks_df = pagerank(
        create_dataframe(spark, "source bigint, target bigint", edges),
        3,
        0.85,
        edges_per_lane=4,
    )
    assert_rows(
        collect_sorted_rows(ranks_df), sorted(brute_force.pagerank(edges, iterations=3))
    )


def generate_random_sets(seed: int) -> dict[int, set[int]]:
    """Generate many small sets of frequent items, a few large sets and one with almost all items."""
    rng = random.Random(seed)
    sets = {
        set_id: set(rng.sample(range(12), rng.randint(1, 9))) for set_id in range(60)
    }
    sets |= {
        set_id: set(rng.sample(range(400), rng.randint(20, 300)))
        for set_id in range(60, 68)
    }
    return sets | {68: set(range(2, 900)), 69: sets[67], 70: sets[66] | {1_000, 1_001}}


def sets_to_dataframe(spark, ddl: str, sets: dict[int, set[int]]):
    return create_dataframe(
        spark, ddl, [(set_id, item) for set_id, items in sets.items() for item in items]
    )


@pytest.mark.parametrize("support", [2, 3])
def test_frequent_pairs_does_not_truncate_large_baskets(spark, support):
    sets = generate_random_sets(support)
    item_counts = Counter(item for items in sets.values() for item in items)
    pair_counts = Counter(
        pair for items in sets.values() for pair in combinations(sorted(items), 2)
    )
    expected = [
        (a, b, item_counts[a], item_counts[b], n)
        for (a, b), n in pair_counts.items()
        if n >= support
    ]
    actual_df = frequent_pairs(
        sets_to_dataframe(spark, "basket bigint, item bigint", sets), support
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 4)])
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    sets = generate_random_sets(4)
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(
            [set_id for set_id in sorted(sets) if len(sets[set_id]) >= 3], 2
        )
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    actual_df = similar_sets(
        sets_to_dataframe(spark, "owner bigint, item bigint", sets),
        threshold,
        min_size=3,
    )
    assert_rows(collect_sorted_rows(actual_df), expected)


@pytest.mark.parametrize("crowded_bucket", [3, 1_000])
def test_find_similar_texts_returns_all_pairs_within_edit_distance(
    spark, crowded_bucket
):
    rng = random.Random(5)
    texts = {
        "".join(chars) for length in range(7) for chars in product("а📚", repeat=length)
    }
    for _ in range(150):
        chars = list("собрание сочинений")
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 1)] = rng.choice(["", "о", "ё"])
        texts.add("".join(chars))
    pairs = combinations(sorted(texts), 2)
    distances = ((*pair, brute_force.edit_distance(*pair)) for pair in pairs)

    texts_df = create_dataframe(
        spark, "scope int, text string", [*((1, text) for text in texts), (2, "аб")]
    )
    matches = find_similar_texts(texts_df, crowded_bucket).collect()
    actual = [(*sorted(pair), distance) for _, *pair, distance in matches]
    assert sorted(actual) == [entry for entry in distances if entry[2] <= 2]


@pytest.mark.parametrize("block_rows", [4, 1_000])
def test_grant_in_order_matches_sequential_allocation(spark, block_rows):
    rng = random.Random(6)
    quotas = defaultdict(lambda: rng.randrange(4))
    pairs = rng.sample(list(product(range(15), range(100, 115))), 120)
    requests = [
        (a, b, position, quotas[a], quotas[b]) for position, (a, b) in enumerate(pairs)
    ]
    expected = []
    for a, b in pairs:
        if quotas[a] and quotas[b]:
            quotas[a], quotas[b] = quotas[a] - 1, quotas[b] - 1
            expected.append((a, b))
    requests_df = create_dataframe(
        spark, "a bigint, b bigint, turn int, quota_a bigint, quota_b bigint", requests
    )
    assert collect_sorted_rows(grant_in_order(requests_df, block_rows)) == sorted(
        expected
    )


@pytest.mark.parametrize("block_rows, passes", [(matching.BLOCK_ROWS, 1), (6_000, 2)])
def test_long_request_chain_takes_one_pass_per_block(
    spark, monkeypatch, block_rows, passes
):
    monkeypatch.setattr(matching, "_mark_certain", Mock(wraps=matching._mark_certain))
    chain_df = spark.range(10_000).selectExpr(
        "(id + 1) DIV 2 AS a",
        "id DIV 2 AS b",
        "id AS turn",
        "1L AS quota_a",
        "1L AS quota_b",
    )
    assert collect_sorted_rows(grant_in_order(chain_df, block_rows)) == [
        (n, n) for n in range(5_000)
    ]
    assert matching._mark_certain.call_count == passes
