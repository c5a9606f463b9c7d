"""Exact co-occurrence counts and frequent itemsets for baskets of any size.

A basket of w items has about w^2 / 2 pairs and w^3 / 6 triples, so the strategy depends on width:

* Narrow baskets are exploded into combinations in place, a bounded number per item.
* Wide baskets are split into ``tiles`` that are distributed across the cluster.
* For frequent itemsets, the widest baskets are encoded as ``bitmasks`` instead of being expanded.
  For top co-occurring items, all wide baskets are reduced to ``item_classes``. Both representations
  complete the counts of candidates from other baskets, and generate only the candidates that could
  qualify without any other basket.

Frequent itemsets are pruned before they are enumerated: infrequent items are dropped first, and
triples are built only from frequent pairs, once per group of identical baskets.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    size,
)

from spinledger.functions.numbers import or_zero, sum_columns
from spinledger.operators.baskets import Baskets, with_width
from spinledger.operators.bitmasks import MaskedBaskets, mask_widest_baskets
from spinledger.operators.graphs import symmetrise_pairs
from spinledger.operators.item_classes import build_item_classes
from spinledger.operators.ranking import top_per_group
from spinledger.operators.screens import MAX_KEYS_PER_WORD, BloomFilter
from spinledger.operators.sizing import LoadProfile, required_tasks
from spinledger.operators.skew import MAX_BROADCAST_KEYS, attach, broadcast_if_small
from spinledger.operators.stacking import union_by_name
from spinledger.operators.tiles import (
    PAIR_COLUMNS,
    TRIPLE_COLUMNS,
    pairs_by_tile,
    triples_by_tile,
)
from spinledger.sources.scratch import materialise

# Total weight each item distributes over the other items in a basket. Integers keep sums exact.
BASKET_WEIGHT_SCALE = 1 << 30

_MAX_MASKED = 500


class _PrunedBaskets(NamedTuple):
    """Baskets restricted to their frequent items, which ``common`` lists as ``level, item, n``."""

    common: DataFrame
    narrow: DataFrame
    wide_pairs: DataFrame | None
    masked: MaskedBaskets | None


def frequent_pairs(
    baskets: Baskets,
    min_baskets: int,
    max_masked: int = _MAX_MASKED,
    one_in: int | None = None,
) -> DataFrame:
    """Return ``level, item_a, item_b, n, n_a, n_b`` for ascending pairs in at least ``min_baskets``.

    ``n`` baskets contain both items, ``n_a`` the first and ``n_b`` the second. If ``one_in`` is set,
    a pair must also occur in at least ``1 / one_in`` of each item's baskets, which lets wide baskets
    skip pairs whose item counts differ too much.
    """
    return _frequent_pairs(
        _prune_infrequent_items(baskets, min_baskets, max_masked), min_baskets, one_in
    )


def frequent_triples(
    baskets: Baskets, min_baskets: int, max_masked: int = _MAX_MASKED
) -> DataFrame:
    """Return ``level, item_a, item_b, item_c, n`` for ascending triples in at least ``min_baskets``."""
    return candidate_triples(baskets, min_baskets, max_masked).filter(
        col("n") >= min_baskets
    )


def candidate_triples(
    baskets: Baskets, min_baskets: int, max_masked: int = _MAX_MASKED
) -> DataFrame:
    """Count the candidate triples generated from frequent pairs.

    If there are too many pairs to broadcast, a Bloom filter is used to avoid shuffling the baskets'
    combinations for a join. A false positive contains an infrequent pair, so it stays infrequent.
    """
    pruned = _prune_infrequent_items(baskets, min_baskets, max_masked)
    distinct_baskets = materialise(
        pruned.narrow.groupBy("level", "items").agg(*sum_columns("weight"))
    )
    repartitioned = _estimate_pair_load(distinct_baskets).deal(
        distinct_baskets, "items"
    )
    pairs = _frequent_pairs(pruned._replace(narrow=repartitioned), min_baskets)
    pairs = materialise(pairs.select("level", *PAIR_COLUMNS))
    n_pairs = pairs.count()
    bloom_filter = (
        BloomFilter(pairs, MAX_BROADCAST_KEYS) if n_pairs > MAX_BROADCAST_KEYS else None
    )

    def filter_frequent(
        itemsets: DataFrame, pair_cols: Sequence[str], exact: bool = False
    ) -> DataFrame:
        if bloom_filter is not None:
            itemsets = bloom_filter.sift(itemsets, ["level", *pair_cols])
            if not exact and n_pairs <= MAX_KEYS_PER_WORD * MAX_BROADCAST_KEYS:
                return itemsets
        pair_lookup = broadcast_if_small(pairs.toDF("level", *pair_cols), n_pairs)
        return itemsets.join(pair_lookup, pair_lookup.columns, "left_semi")

    triples = _explode_next_item(
        filter_frequent(_explode_pairs(distinct_baskets), PAIR_COLUMNS), "item_c"
    )
    occurrences = [
        filter_frequent(
            filter_frequent(triples, TRIPLE_COLUMNS[::2]), TRIPLE_COLUMNS[1:]
        )
    ]
    if pruned.wide_pairs is not None:
        # Filter exactly: in a wide basket, each false positive pair would generate many triples.
        frequent_wide_pairs = filter_frequent(
            pruned.wide_pairs, PAIR_COLUMNS, exact=True
        )
        occurrences.append(
            triples_by_tile(
                frequent_wide_pairs, ["level", "basket", "weight"], baskets.tile_items
            )
        )
    if pruned.masked is None:
        return _count(occurrences, TRIPLE_COLUMNS)
    counts = _count(
        [*occurrences, pruned.masked.frequent_triples(min_baskets)], TRIPLE_COLUMNS
    )
    return pruned.masked.add_to(counts, TRIPLE_COLUMNS).select(*counts.columns)


def top_cooccurring_items(baskets: Baskets, n: int) -> DataFrame:
    """Return ``level, item_a, item_b, n, n_a, rnk`` for each item's top ``n`` co-occurring items.

    Ties go to the lower id. A single shared basket is enough to qualify.
    """
    load = _estimate_pair_load(baskets.narrow)
    occurrences = _explode_pairs(load.deal(baskets.narrow, "basket"))
    counts = _count([occurrences.withColumn("weight", lit(1))], PAIR_COLUMNS)
    if baskets.wide is None:
        counts = load.deal(counts, *PAIR_COLUMNS)
    else:
        counts = build_item_classes(baskets.wide, baskets.tile_items, lit(1)).add_to(
            counts, n, load
        )
    pairs = symmetrise_pairs(counts, *PAIR_COLUMNS)
    top_pairs = top_per_group(pairs, ["level", "item_a"], [desc("n"), "item_b"], n)
    return _with_item_a_count(top_pairs, baskets)


def strong_cooccurrences(baskets: Baskets, one_in: int) -> DataFrame:
    """Return ``level, n, item_a, item_b, n_a`` where b gets at least ``1 / one_in`` of a's weight.

    Each of the ``n_a`` baskets of ``item_a`` splits ``BASKET_WEIGHT_SCALE`` evenly among its other
    items, and ``n`` is the total that ``item_b`` receives. An item therefore has at most ``one_in``
    such pairs. A basket with more than ``one_in`` other items contributes to a pair's total, but
    cannot make it qualify on its own and is not expanded.
    """

    def pair_weight(width: Column) -> Column:
        return floor(BASKET_WEIGHT_SCALE / greatest(width - 1, lit(1)))

    occurrences = [
        _explode_pairs(baskets.narrow.withColumn("weight", pair_weight(size("items"))))
    ]
    if baskets.wide is None:
        counts = _count(occurrences, PAIR_COLUMNS)
    else:
        weight = pair_weight(col("width"))
        is_low_weight = col("width") - 1 > one_in
        expandable = baskets.wide.filter(~is_low_weight).withColumn("weight", weight)
        occurrences.append(
            pairs_by_tile(expandable, ["level", "basket", "weight"], baskets.tile_items)
        )
        classes = build_item_classes(
            baskets.wide.filter(is_low_weight), baskets.tile_items, weight
        )
        counts = classes.add_to(_count(occurrences, PAIR_COLUMNS))
    pairs = _with_item_a_count(symmetrise_pairs(counts, *PAIR_COLUMNS), baskets)
    return pairs.filter(col("n") >= col("n_a") * (BASKET_WEIGHT_SCALE // one_in))


def frequent_itemsets(distinct_baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Return ``chosen, n`` for the sorted itemsets of any size in at least ``min_baskets``.

    Intended for short item lists, such as genres, where the same combination recurs:
    ``distinct_baskets`` has one row per sorted ``items`` array, with its basket count ``n``. Spark's
    FP-growth does not support such weights and would scan every basket. Each iteration extends the
    previous iteration's frequent itemsets by one later item, until none is frequent.
    """
    frontier = distinct_baskets.withColumn("chosen", F.slice("items", 1, 0))
    itemsets_by_size: list[DataFrame] = []
    while not itemsets_by_size or not frontier.isEmpty():
        candidates = (
            _explode_next_item(frontier, "item")
            .groupBy(array_append("chosen", col("item")).alias("chosen"), "items")
            .agg(*sum_columns("n"))
        )
        frequent = (
            candidates.groupBy("chosen")
            .agg(*sum_columns("n"))
            .filter(col("n") >= min_baskets)
        )
        frontier = materialise(
            attach(candidates, frequent.drop("n"), ["chosen"], "left_semi")
        )
        itemsets_by_size.append(frontier)
    return union_by_name(itemsets_by_size).groupBy("chosen").agg(*sum_columns("n"))


def _prune_infrequent_items(
    baskets: Baskets, min_baskets: int, max_masked: int
) -> _PrunedBaskets:
    item_keys = ["level", "item"]
    basket_keys = ["level", "basket"]
    counts = materialise(baskets.item_counts())
    frequent = counts.filter(col("n") >= min_baskets)
    infrequent = counts.filter(col("n") < min_baskets)

    # Infrequent items occur in few baskets, so collect and remove those rather than the reverse.
    narrow = baskets.narrow.filter(size("items") > 1)
    infrequent_occurrences = narrow.withColumn("item", explode("items")).join(
        infrequent, item_keys, "left_semi"
    )
    items_to_drop = infrequent_occurrences.groupBy(*basket_keys).agg(
        collect_list("item").alias("rare")
    )
    # Materialising lets Spark broadcast the list when it is small, so the baskets are not shuffled.
    narrow = narrow.join(materialise(items_to_drop), basket_keys, "left").withColumns(
        {"items": coalesce(array_except("items", "rare"), "items"), "weight": lit(1)}
    )
    if baskets.wide is None:
        return _PrunedBaskets(frequent, narrow, None, None)

    wide = with_width(baskets.wide.drop("width").join(frequent, item_keys), basket_keys)
    wide, masked = mask_widest_baskets(wide, max_masked, baskets.tile_items)
    if wide is None:
        return _PrunedBaskets(frequent, narrow, None, masked)
    wide_pairs = pairs_by_tile(wide, basket_keys, baskets.tile_items).withColumn(
        "weight", lit(1)
    )
    return _PrunedBaskets(frequent, narrow, wide_pairs, masked)


def _frequent_pairs(
    pruned: _PrunedBaskets, min_baskets: int, one_in: int | None = None
) -> DataFrame:
    def meets_min_confidence(n: Column) -> Column:
        return lit(True) if one_in is None else n * one_in >= greatest("n_a", "n_b")

    wide_pair_dfs = [
        pruned.wide_pairs,
        pruned.masked and pruned.masked.frequent_pairs(min_baskets),
    ]
    can_qualify = meets_min_confidence(least("n_a", "n_b"))
    candidates = [
        pairs.filter(can_qualify) for pairs in wide_pair_dfs if pairs is not None
    ]
    counts = _count([_explode_pairs(pruned.narrow), *candidates], PAIR_COLUMNS)
    if pruned.masked is not None:
        counts = pruned.masked.add_to(counts, PAIR_COLUMNS)
    pairs = counts.filter(col("n") >= min_baskets)
    for item_col, count_col in zip(PAIR_COLUMNS, ("n_a", "n_b")):
        pairs = attach(
            pairs, pruned.common.toDF("level", item_col, count_col), ["level", item_col]
        )
    return pairs.filter(meets_min_confidence(col("n"))).select(
        "level", *PAIR_COLUMNS, "n", "n_a", "n_b"
    )


def _count(occurrences: Sequence[DataFrame | None], keys: Sequence[str]) -> DataFrame:
    """Sum ``weight`` per itemset as ``n``. Candidate-only rows have no weight and count as zero."""
    itemsets = union_by_name(df for df in occurrences if df is not None)
    return itemsets.groupBy("level", *keys).agg(F.sum(or_zero("weight")).alias("n"))


def _with_item_a_count(pairs: DataFrame, baskets: Baskets) -> DataFrame:
    return attach(
        pairs, baskets.item_counts().toDF("level", "item_a", "n_a"), ["level", "item_a"]
    )


def _estimate_pair_load(narrow: DataFrame) -> LoadProfile:
    """Estimate the tasks needed for all pairs of ``items``, which far exceed the stored arrays."""
    width = size("items").cast("long")
    n_pairs = narrow.agg(or_zero(F.sum(width * (width - 1)))).first()[0] // 2
    return LoadProfile(required_tasks(narrow.sparkSession, n_pairs))


def _explode_pairs(narrow: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per pair, in array order, keeping the items after the pair."""
    return reduce(_explode_next_item, PAIR_COLUMNS, narrow.filter(size("items") > 1))


def _explode_next_item(rows: DataFrame, name: str) -> DataFrame:
    """Explode ``items`` into column ``name``, leaving only the subsequent items in ``items``."""
    exploded = rows.select("*", posexplode("items").alias("at", name))
    return exploded.withColumn(
        "items", F.slice("items", col("at") + 2, size("items"))
    ).drop("at")
