"""Test the skew-resistant operators against brute-force Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql.functions import (
    collect_list,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from spinledger.operators import itemsets, skew
from spinledger.operators.baskets import build_baskets
from spinledger.operators.graphs import ancestors, connected_components
from spinledger.operators.item_classes import build_item_classes
from spinledger.operators.itemsets import (
    BASKET_WEIGHT_SCALE,
    candidate_triples,
    frequent_pairs,
    frequent_itemsets,
    frequent_triples,
    strong_cooccurrences,
    top_cooccurring_items,
)
from spinledger.operators.ranking import dense_rank_large, top_with_ties
from spinledger.operators.sequences import with_running_values
from tests.support import (
    make_df,
    sort_rows,
    get_physical_plan,
    collect_sorted,
    session_settings,
)


@pytest.fixture
def small_groups(spark):
    with session_settings(spark, {skew.MAX_GROUP_ROWS_KEY: 25}):
        yield


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_split_heavy_groups_keeps_groups_intact(
    spark, small_groups, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_limit)
    df = make_df(spark, [(1,)] * 25 + [(2,)] * 26 + [(None,)] * 30, "key long")
    light_df, heavy_df = skew.split_heavy_groups(df, ["key"])
    assert Counter(collect_sorted(light_df)) == {(1,): 25}
    assert Counter(collect_sorted(heavy_df)) == {(2,): 26, (None,): 30}
    assert skew.split_heavy_groups(light_df, ["key"])[1] is None


def test_running_values_forward_fill_across_slices(spark, small_groups):
    rng = random.Random(3)
    keys = [1] * 6 + [None] * 2 + list(range(2, 6))
    rows = [
        (
            rng.choice(keys),
            rng.choice([0, 0, 0, 1, 2]),
            n,
            n if rng.random() < 0.04 else None,
        )
        for n in range(280)
    ]
    expected = []
    row_counts = Counter()
    last_values = {}
    for key, time, number, value in sorted(rows, key=lambda row: row[1:3]):
        row_counts[key] += 1
        expected.append(
            (key, time, number, value, row_counts[key], last_values.get(key))
        )
        last_values[key] = last_values.get(key) if value is None else value

    df = make_df(spark, rows, "key long, time long, number long, value long")
    assert collect_sorted(
        with_running_values(df, ["key"], ["time", "number"], ["value"])
    ) == sort_rows(expected)


def test_running_values_sum_across_slices(spark, small_groups):
    rows = [(number // 95, number, number % 7 or None) for number in range(100)]
    df = make_df(spark, rows, "key long, number long, value long")
    result = with_running_values(df, ["key"], ["number"], add_up=["value"])
    expected = [
        (n, sum(row[2] or 0 for row in rows[95 * key : n])) for key, n, _ in rows
    ]
    assert collect_sorted(result.select("number", "earlier_value")) == expected


def test_dense_rank_large_handles_any_group_size(spark, small_groups):
    rng = random.Random(4)
    rows = [("big", rng.choice([0, rng.randint(-40, 40)])) for _ in range(200)]
    rows += [("small", 5), ("small", 5), ("small", -1)]
    expected = [
        (key, value, len({v for k, v in rows if k == key and v >= value}))
        for key, value in rows
    ]
    ranked_df = dense_rank_large(
        make_df(spark, rows, "key string, value long"), "value", ["key"]
    )
    assert collect_sorted(ranked_df) == sort_rows(expected)


@pytest.mark.parametrize("dense", [False, True])
def test_top_with_ties_matches_window_rank(spark, dense):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), rng.randint(0, 25), n) for n in range(200)]
    rows += [("few", 3, 0), ("few", 3, 0), *[("few", None, n) for n in range(20)]]

    def rank(key, value) -> int:
        higher_values = [v for k, v, _ in rows if k == key and v is not None]
        higher_values = [v for v in higher_values if value is None or v > value]
        return len(set(higher_values) if dense else higher_values) + 1

    expected = [(*row, rank(*row[:2])) for row in rows if rank(*row[:2]) <= 4]
    df = make_df(spark, rows, "key string, value long, number long").repartition(5)
    assert collect_sorted(top_with_ties(df, ["key"], "value", 4, dense)) == sort_rows(
        expected
    )


def test_top_with_ties_keeps_large_tie_distributed(spark):
    tied_df = spark.range(8000, numPartitions=8).select("id", lit(1).alias("key"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        top_df = top_with_ties(tied_df.withColumn("value", lit(5)), ["key"], "value", 1)
        sizes = [
            row["count"]
            for row in top_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 8000 and max(sizes) <= 4000


def make_baskets(spark, transactions, **limits):
    rows = [
        (basket, item)
        for basket, items in enumerate(transactions)
        for item in [*items, None]
    ]
    lines_df = make_df(spark, rows + rows[:9], "id long, x long")
    return build_baskets(lines_df, "id", ["x"], **limits)


def count_itemsets(transactions, size):
    return Counter(
        itemset
        for items in transactions
        for itemset in combinations(sorted(items), size)
    )


@pytest.mark.parametrize(
    ("wide_sizes", "max_masked"),
    [
        pytest.param([], 3, id="narrow"),
        pytest.param([6, 7, 8, 8] * 2, 1, id="one tile each"),
        pytest.param([40], 3, id="one masked"),
        pytest.param([6, 7, 12, 20, 20, 25, 30, 30, 40], 3, id="tiled and masked"),
        pytest.param(
            [6, 8, 30, 40] + [9, 12] * 40, 70, id="frequent in the masks alone"
        ),
    ],
)
def test_itemset_counts_are_exact_for_every_strategy(
    spark, small_groups, wide_sizes, max_masked
):
    rng = random.Random(5)
    transactions = [rng.sample(range(-3, 7), rng.randint(0, 5)) for _ in range(120)]
    transactions += [rng.sample(range(-3, 45), size) for size in wide_sizes]
    baskets = make_baskets(spark, transactions, narrow_items=5, tile_items=8)
    singles, pairs, triples = (count_itemsets(transactions, size) for size in (1, 2, 3))

    assert collect_sorted(baskets.level_counts()) == [
        ("x", sum(map(bool, transactions)))
    ]
    assert collect_sorted(frequent_pairs(baskets, 4, max_masked)) == sorted(
        ("x", a, b, n, singles[a,], singles[b,])
        for (a, b), n in pairs.items()
        if n >= 4
    )
    assert collect_sorted(frequent_triples(baskets, 4, max_masked)) == sorted(
        ("x", *items, n) for items, n in triples.items() if n >= 4
    )

    cooccurrences = defaultdict(list)
    for (a, b), n in pairs.items():
        cooccurrences[a].append((-n, b))
        cooccurrences[b].append((-n, a))
    result = top_cooccurring_items(baskets, 3).select("item_a", "rnk", "item_b", "n")
    assert collect_sorted(result) == sorted(
        (item, rnk, other, -neg_count)
        for item, others in cooccurrences.items()
        for rnk, (neg_count, other) in enumerate(sorted(others)[:3], start=1)
    )


def test_very_wide_basket_is_counted_without_exploding_pairs(spark):
    width = 80_000
    baskets = make_baskets(spark, [range(width)] + [[7, 8, 9]] * 4)
    assert collect_sorted(frequent_triples(baskets, 5)) == [("x", 7, 8, 9, 5)]
    top_lists = top_cooccurring_items(baskets, 3).groupBy("item_a")
    top_lists = top_lists.agg(
        sort_array(collect_list(struct("rnk", "item_b"))).item_b.alias("best")
    )
    list_counts = {
        tuple(row.best): row["count"]
        for row in top_lists.groupBy("best").count().collect()
    }
    assert list_counts[0, 1, 2] == width - 6
    assert list_counts[1, 2, 3] == list_counts[8, 9, 0] == 1


@pytest.mark.parametrize(
    ("n_baskets", "shift"), [(6, 0), (50, 0), (6, 1000), (50, 100)]
)
def test_wide_baskets_are_counted_by_item_class(spark, n_baskets, shift):
    width = 6000
    transactions = [range(shift * i, shift * i + width) for i in range(n_baskets)]
    baskets = make_baskets(spark, transactions)
    members_df = build_item_classes(baskets.wide, baskets.tile_items, lit(1)).members
    assert members_df.select("class").distinct().count() < 2 * n_baskets

    result = (
        top_cooccurring_items(baskets, 3)
        .filter("item_a % 997 = 1")
        .select("item_a", "item_b", "n")
    )
    expected = []
    for item in range(1, transactions[-1].stop, 997):
        counts = Counter(
            other for items in transactions if item in items for other in items
        )
        top_items = sorted((-n, other) for other, n in counts.items() if other != item)[
            :3
        ]
        expected += [(item, other, -neg_count) for neg_count, other in top_items]
    assert collect_sorted(result) == sorted(expected)


@pytest.mark.parametrize("tile_items", [22, 256], ids=["with a hot class", "in blocks"])
def test_randomly_overlapping_baskets_emit_only_top_pairs(spark, tile_items):
    incidence = np.random.default_rng(7).random((40, 2000)) < 0.3
    incidence[:, 5] = True
    transactions = [np.flatnonzero(row).tolist() for row in incidence]
    baskets = make_baskets(spark, transactions, tile_items=tile_items)
    classes = build_item_classes(baskets.wide, tile_items, lit(1))
    requested_df = make_df(
        spark, [("x", 5, 9), ("x", 9, 5)], "level string, class_a long, class_b long"
    )
    assert classes.overlaps(requested_df, 4).count() == 4 * 2000 + 2

    pair_counts = incidence.T.astype(int) @ incidence
    np.fill_diagonal(pair_counts, 0)
    top_items = np.sort(np.argsort(-pair_counts, kind="stable")[:, :3])
    expected = [
        (a, b, pair_counts[a, b])
        for a, neighbours in enumerate(top_items)
        for b in neighbours
    ]
    assert (
        collect_sorted(
            top_cooccurring_items(baskets, 3).select("item_a", "item_b", "n")
        )
        == expected
    )


def test_triples_without_frequent_pairs_are_pruned(spark):
    rng = random.Random(8)
    transactions = [rng.sample(range(300), 12) for _ in range(150)] + [[1, 2, 3]] * 4
    candidates = collect_sorted(candidate_triples(make_baskets(spark, transactions), 4))
    assert ("x", 1, 2, 3, 4) in candidates and len(candidates) < len(
        count_itemsets(transactions, 3)
    ) / 100


@pytest.mark.parametrize(
    ("n_words", "wide_sizes", "is_shuffled"),
    [
        pytest.param(20, [], False, id="screened in place"),
        pytest.param(1, [], True, id="too many for the screen"),
        pytest.param(100, [41, 45, 50], True, id="with wide baskets"),
    ],
)
def test_triples_are_exact_when_pairs_exceed_broadcast_limit(
    spark, monkeypatch, n_words, wide_sizes, is_shuffled
):
    for module in (skew, itemsets):
        monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", n_words)
    rng = random.Random(10)
    transactions = [rng.sample(range(60), size) for size in [7] * 150 + wide_sizes] + [
        [1, 2, 3]
    ] * 4
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = frequent_triples(make_baskets(spark, transactions), 4, max_masked=1)
        assert ("SortMergeJoin" in get_physical_plan(result)) == is_shuffled
    assert collect_sorted(result) == sorted(
        ("x", *items, n)
        for items, n in count_itemsets(transactions, 3).items()
        if n >= 4
    )


def test_strong_cooccurrences_returns_all_pairs_meeting_threshold(spark, small_groups):
    rng = random.Random(9)
    sizes = [1, 2, 2, 3, 4, 5] * 8 + [7, 9, 13, 14, 30, 40, 40]
    transactions = [rng.sample(range(45), size) for size in sizes]
    singles = count_itemsets(transactions, 1)
    pair_weights = Counter()
    for items in transactions:
        for pair in permutations(items, 2):
            pair_weights[pair] += BASKET_WEIGHT_SCALE // (len(items) - 1)
    result = strong_cooccurrences(
        make_baskets(spark, transactions, narrow_items=5, tile_items=8), one_in=12
    )
    assert collect_sorted(result.select("item_a", "item_b", "n")) == sorted(
        (a, b, n)
        for (a, b), n in pair_weights.items()
        if n >= singles[a,] * (BASKET_WEIGHT_SCALE // 12)
    )


def test_frequent_itemsets_finds_all_sizes(spark):
    rng = random.Random(6)
    transactions = [
        sorted(rng.sample(range(-2, 7), rng.randint(1, 6))) for _ in range(60)
    ]
    transactions += [list(range(7))] * 6
    basket_counts = [
        (list(items), n) for items, n in Counter(map(tuple, transactions)).items()
    ]
    result = frequent_itemsets(
        make_df(spark, basket_counts, "items array<long>, n long"), 6
    )
    itemset_counts = sum(
        (count_itemsets(transactions, size) for size in range(1, 10)), Counter()
    )
    assert collect_sorted(result) == sorted(
        (list(items), n) for items, n in itemset_counts.items() if n >= 6
    )


def test_connected_components_of_chain_star_and_ring(spark):
    chain = [(n, n + 1) for n in range(-5, 300)]
    star = [(1500, n) for n in range(1000, 1200)]
    ring = [(2000, 2001), (2002, 2001), (2000, 2002), (2001, 2000)]
    result = connected_components(
        make_df(spark, chain + star + ring, "x long, y long"), "x", "y"
    )
    expected = []
    for edges in (chain, star, ring):
        nodes = {node for edge in edges for node in edge}
        expected += [(node, min(nodes), len(nodes)) for node in nodes]
    assert collect_sorted(result) == sorted(expected)


def test_ancestors_handles_deep_hierarchies_cycles_and_missing_parents(spark):
    parents = {n: n + 1 for n in range(40)} | {
        40: 35,
        50: 50,
        60: 999,
        61: 60,
        70: None,
    }
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor in parents and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]
    result = ancestors(
        make_df(spark, list(parents.items()), "id long, up long"), "id", "up"
    )
    assert collect_sorted(result) == sorted(expected)
