"""Check closed itemset mining against a brute-force enumeration of basket intersections."""

import random

import pytest

from spinledger import FolderStore
from spinledger.operators import closed_sets as search
from spinledger.operators.baskets import build_baskets
from spinledger.operators.closed_sets import mine_closed_itemsets
from spinledger.operators.skew import MAX_GROUP_ROWS_KEY
from spinledger.reports.affinity import closed_item_sets
from tests.support import (
    make_df,
    collect_sorted,
    get_sample_tables_path,
    session_settings,
)


def make_mixed_baskets() -> list[frozenset[int]]:
    """Generate small baskets skewed to one item, plus identical, similar and random wide ones."""
    rng = random.Random(1)
    small_baskets = [
        rng.choices([0] * 8 + list(range(14)), k=rng.randint(1, 6)) for _ in range(150)
    ]
    similar_baskets = [set(range(5, 150)) - {rng.randrange(150)} for _ in range(4)]
    random_baskets = [rng.sample(range(120), 75) for _ in range(7)]
    return list(
        map(
            frozenset,
            [*small_baskets, *similar_baskets, *random_baskets, *[range(200, 300)] * 3],
        )
    )


def reference_closed_sets(
    baskets: list[frozenset[int]], min_baskets: int
) -> list[tuple]:
    closed_itemsets = set()
    for basket in baskets:
        closed_itemsets |= {basket, *(basket & items for items in closed_itemsets)}
    support_counts = [
        (sorted(items), sum(items <= basket for basket in baskets))
        for items in closed_itemsets
    ]
    return sorted(
        ("item", items, n) for items, n in support_counts if items and n >= min_baskets
    )


@pytest.mark.parametrize(
    "max_group_rows, sizes",
    [
        pytest.param(1000, {"narrow_items": 1000}, id="in tasks"),
        pytest.param(1000, {"narrow_items": 3}, id="wide baskets in later tiers"),
        pytest.param(
            1000, {"narrow_items": 1000, "task_load": 700}, id="heavy branches split"
        ),
        pytest.param(80, {"task_load": 600}, id="heavy baskets left scattered"),
    ],
)
def test_each_strategy_finds_all_closed_itemsets_without_duplicates(
    spark, max_group_rows, sizes
):
    baskets = make_mixed_baskets()
    rows = [
        (order_id, item) for order_id, basket in enumerate(baskets) for item in basket
    ]
    spark_baskets = build_baskets(
        make_df(spark, rows, "order long, item long"), "order", ["item"]
    )
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: max_group_rows}):
        assert collect_sorted(
            mine_closed_itemsets(spark_baskets, 3, **sizes)
        ) == reference_closed_sets(baskets, 3)


def test_item_common_to_all_baskets_appears_in_every_itemset(spark):
    baskets = [frozenset(items) for items in ([1, 2, 3], [1, 2, 3], [1, 2, 4], [1, 5])]
    rows = [
        (order_id, item) for order_id, basket in enumerate(baskets) for item in basket
    ]
    spark_baskets = build_baskets(
        make_df(spark, rows, "order long, item long"), "order", ["item"]
    )
    assert collect_sorted(
        mine_closed_itemsets(spark_baskets, 2, task_load=1)
    ) == reference_closed_sets(baskets, 2)


def test_small_baskets_are_routed_to_branches_without_lookup_join(spark, monkeypatch):
    lookup_row_counts = []
    original_attach = search.attach

    def spy_attach(df, summary_df, keys, how="left"):
        if "row" in keys:
            lookup_row_counts.append(summary_df.count())
        return original_attach(df, summary_df, keys, how)

    monkeypatch.setattr(search, "attach", spy_attach)
    baskets = make_mixed_baskets()[:150]
    rows = [
        (order_id, item) for order_id, basket in enumerate(baskets) for item in basket
    ]
    spark_baskets = build_baskets(
        make_df(spark, rows, "order long, item long"), "order", ["item"]
    )
    assert collect_sorted(
        mine_closed_itemsets(spark_baskets, 3, task_load=150)
    ) == reference_closed_sets(baskets, 3)
    assert lookup_row_counts and not any(lookup_row_counts)


def test_identical_bulk_orders_produce_single_itemset(spark):
    store = FolderStore(spark, get_sample_tables_path("sf0.001"))
    bulk_lines_df = spark.range(5 * 30_000).selectExpr(
        "-1 - id % 5 AS invoice_id", "id DIV 5 AS track_id"
    )
    tracks_df = spark.range(30_000).selectExpr(
        "id AS track_id",
        "'' AS name",
        "id AS album_id",
        "1 AS genre_id",
        "1 AS unit_price",
    )
    lines_df = store["invoice_line"].unionByName(
        bulk_lines_df, allowMissingColumns=True
    )
    store = store.replace(invoice_line=lines_df, track=tracks_df)
    result_df = closed_item_sets(spark, store, levels=["album"])
    assert collect_sorted(result_df.filter("n_baskets = 5").select("set_size")) == [
        (30_000,)
    ]
