"""Mine closed frequent itemsets of any size: those with no superset of equal support.

The search uses prefix-preserving closure extension (Uno, Kiyomi and Arimura, "LCM", 2004). Items
are ordered by ascending support. A *branch* consists of a closed itemset, a later item as its
pivot, and the baskets containing both. The intersection of those baskets is the next closed
itemset, unless it adds an item before the pivot, in which case another branch finds it. Each
itemset is therefore visited once, and the subsets of a bulk order are never enumerated.

* Branches with bounded load are hash-partitioned into groups, each searched exhaustively in one
  task. For a heavier branch, such as a best seller's, DataFrame aggregations compute the closure
  and split it into child branches.
* Items that occur in exactly the same baskets are merged into one for the search.
* Only narrow baskets generate candidate items (``proposes``). Wide baskets only add support to
  those candidates, which is cheap. Itemsets that occur only in wide baskets are mined in a later
  pass over those baskets, where far more items can be merged: identical bulk orders reduce to a
  single item. A basket too large for one row is never collected while it only adds support.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from spinledger.functions.numbers import or_zero, sum_columns
from spinledger.operators.baskets import MAX_NARROW_ITEMS, Baskets, basket_set_signature
from spinledger.operators.skew import (
    attach,
    broadcast_if_small,
    max_group_rows,
    split_heavy_groups,
)
from spinledger.operators.stacking import union_by_name
from spinledger.session import shuffle_partitions
from spinledger.sources.scratch import materialise
from spinledger.workers import ship_library

# Approximate number of basket items that a task scans at the roots of its branches.
TASK_LOAD = 1 << 20
# Cap on one basket's contribution to a branch's load. Wider ones are rare and shared within a task.
_MAX_BASKET_LOAD = 1 << 10
# Each pass multiplies the maximum width of candidate-generating baskets by this factor.
_EXPANSION_FACTOR = 16
_SETS_PER_BATCH = 10_000
_BASKET = ["level", "basket"]
_BRANCH = ["chosen", "pivot"]
_ROW = ["chosen", "row"]


class _Basket(NamedTuple):
    items: frozenset[int]
    weight: int
    proposes: bool


def mine_closed_itemsets(
    baskets: Baskets,
    min_baskets: int,
    narrow_items: int = MAX_NARROW_ITEMS,
    task_load: int = TASK_LOAD,
) -> DataFrame:
    """Return ``level, items, n`` for each closed itemset with support ``n >= min_baskets``.

    ``items`` is a sorted array.
    """
    members, results = baskets.members(), []
    while True:
        codes = _encode_frequent_items(members, min_baskets)
        encoded = attach(members, codes.filter("is_lowest"), ["level", "item"], "inner")
        encoded = materialise(encoded.select(*_BASKET, "code"))
        collected, scattered, wide = _group_baskets(encoded, narrow_items)
        results.append(
            _decoded(
                union_by_name(
                    _search_branches(collected, scattered, min_baskets, task_load)
                ),
                codes,
            )
        )
        if wide.count() < max(min_baskets, 1):
            break
        members = materialise(members.join(wide, _BASKET, "left_semi"))
        narrow_items *= _EXPANSION_FACTOR
    # Deduplicate, since a later pass may find the same itemset with lower support.
    return union_by_name(results).groupBy("level", "items").agg(F.max("n").alias("n"))


def _encode_frequent_items(members: DataFrame, min_baskets: int) -> DataFrame:
    """Return ``level, item, code, is_lowest`` for frequent items. Codes increase with support."""
    item_counts = members.groupBy("level", "item").agg(
        count("*").alias("n"), basket_set_signature()
    )
    frequent = materialise(item_counts.filter(col("n") >= min_baskets))
    class_keys = ["level", "signature"]
    classes = (
        frequent.groupBy("n", *class_keys)
        .agg(F.min("item").alias("lowest"))
        .orderBy("n", *class_keys)
    )
    classes = materialise(classes.withColumn("code", monotonically_increasing_id()))
    is_lowest = (col("item") == col("lowest")).alias("is_lowest")
    return materialise(
        attach(frequent, classes, class_keys).select("level", "item", "code", is_lowest)
    )


def _group_baskets(
    encoded: DataFrame, narrow_items: int
) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """Return the collected baskets, the scattered baskets and the keys of the wide baskets.

    The first two have columns ``row, items, weight, proposes``. Identical collected baskets are
    merged into one weighted row. A wide basket too large to collect is *scattered*: it keeps one
    row per item and gets a negative ``row`` id. That DataFrame is None if there are no such baskets.
    """
    widths = encoded.groupBy(*_BASKET).count().filter(col("count") > narrow_items)
    wide = materialise(widths.withColumn("row", -1 - monotonically_increasing_id()))
    oversized = wide.filter(col("count") > max_group_rows(encoded.sparkSession))
    light, heavy = split_heavy_groups(encoded, _BASKET, oversized.select(*_BASKET))
    collected = materialise(
        light.groupBy(*_BASKET)
        .agg(sort_array(collect_list("code")).alias("items"))
        .groupBy("items")
        .agg(count("*").alias("weight"))
        .withColumn("proposes", size("items") <= narrow_items)
        .withColumn("row", monotonically_increasing_id())
    )
    if heavy is None:
        return collected, None, wide
    singleton_cols = {"items": array("code"), "weight": lit(1), "proposes": lit(False)}
    return (
        collected,
        attach(heavy, oversized, _BASKET)
        .withColumns(singleton_cols)
        .select(*collected.columns),
        wide,
    )


def _decoded(found: DataFrame, codes: DataFrame) -> DataFrame:
    itemsets = materialise(found.withColumn("set", monotonically_increasing_id()))
    return (
        attach(
            itemsets.select("set", "n", explode("chosen").alias("code")),
            codes,
            ["code"],
        )
        .groupBy("set", "level", "n")
        .agg(sort_array(collect_list("item")).alias("items"))
    )


def _search_branches(
    collected: DataFrame, scattered: DataFrame | None, min_baskets: int, task_load: int
) -> Iterator[DataFrame]:
    """Yield one or two ``chosen, n`` DataFrames per search depth until no heavy branches remain."""
    baskets = collected if scattered is None else collected.unionByName(scattered)
    baskets = baskets.withColumns(
        {"chosen": array().cast("array<long>"), "last_pivot": lit(-1)}
    )
    while True:
        occurrences = (
            baskets.withColumn("load", least(size("items"), lit(_MAX_BASKET_LOAD)))
            .withColumn("pivot", explode("items"))
            .filter(col("pivot") > col("last_pivot"))
        )
        branches = materialise(
            occurrences.groupBy(*_BRANCH)
            .agg(
                F.sum("weight").alias("n"),
                *sum_columns("load"),
                bool_or("proposes").alias("open"),
            )
            .filter("open")
        )
        is_frequent = col("n") >= min_baskets
        is_heavy = is_frequent & (col("load") > task_load)
        light_load = or_zero(F.sum(when(~is_heavy, col("load"))))
        load, n_heavy = branches.agg(light_load, count_if(is_heavy)).first()

        # Replicating a small basket to each of its branches is cheaper than joining it back later.
        is_small = col("proposes") & (size("items") <= MAX_NARROW_ITEMS)
        heavy = broadcast_if_small(
            branches.filter(is_heavy).select(*_BRANCH, "n"), n_heavy
        )
        inlined = attach(occurrences.filter(is_small), heavy, _BRANCH, "left_anti")
        basket_refs = occurrences.filter(~is_small).select("row", *_BRANCH)
        basket_refs = attach(
            basket_refs, branches.filter(is_frequent & ~is_heavy), _BRANCH, "left_semi"
        )
        n_groups = max(load // task_load + 1, shuffle_partitions(baskets.sparkSession))
        assigned = _distribute_baskets(
            inlined,
            baskets.filter(~is_small),
            basket_refs,
            n_groups,
            scattered is not None,
        )
        yield _search_in_tasks(assigned, min_baskets)
        if not n_heavy:
            return
        inlined = attach(
            occurrences.filter(is_small).drop("load"), heavy, _BRANCH, "inner"
        )
        basket_refs = attach(
            occurrences.filter(~is_small).select("row", *_BRANCH),
            heavy,
            _BRANCH,
            "inner",
        )
        branch_baskets = inlined.unionByName(
            attach(baskets.filter(~is_small), basket_refs, _ROW, "inner")
        )
        closures = materialise(_compute_closures(branch_baskets))
        yield closures.select(concat("chosen", "closure").alias("chosen"), "n")
        baskets = materialise(
            _conditional_baskets(
                attach(branch_baskets, closures.drop("n"), _BRANCH, "inner")
            )
        )


def _compute_closures(branch_baskets: DataFrame) -> DataFrame:
    """Intersect each branch's baskets, dropping closures that include an item before the pivot."""
    return (
        branch_baskets.withColumn("item", explode("items"))
        .groupBy(*_BRANCH, "n", "item")
        .agg(*sum_columns("weight"))
        .filter(col("weight") == col("n"))
        .groupBy(*_BRANCH, "n")
        .agg(sort_array(collect_list("item")).alias("closure"))
        .filter(col("closure")[0] == col("pivot"))
    )


def _conditional_baskets(branch_baskets: DataFrame) -> DataFrame:
    """Remove each branch's closure from its baskets, keeping those that may still extend it."""
    projected = branch_baskets.withColumn("items", array_except("items", "closure"))
    return (
        projected.filter(_is_scattered() | (array_max("items") > col("pivot")))
        .withColumns(
            {"chosen": concat("chosen", "closure"), "last_pivot": col("pivot")}
        )
        .select(*_ROW, "last_pivot", *_Basket._fields)
    )


def _distribute_baskets(
    inlined: DataFrame,
    baskets: DataFrame,
    basket_refs: DataFrame,
    n_groups: int,
    has_scattered: bool,
) -> DataFrame:
    """Assign each basket once to every ``group`` that has any of its branches, with their ``pivots``.

    Rows in ``inlined`` already include their basket's items and need no join. Scattered baskets are
    pruned to the candidate items generated by the group's other baskets.
    """
    group = pmod(xxhash64(*_BRANCH), lit(n_groups)).cast("int").alias("group")
    assignments = basket_refs.groupBy(*_ROW, group).agg(
        collect_list("pivot").alias("pivots")
    )
    collected = attach(assignments, baskets.filter(~_is_scattered()), _ROW, "inner")
    inlined = inlined.withColumns({"group": group, "pivots": array("pivot")})
    collected = collected.unionByName(inlined.select(*collected.columns))
    if not has_scattered:
        return collected
    candidates = collected.filter("proposes").select(
        "chosen", "group", explode("items").alias("item")
    )
    members = baskets.filter(_is_scattered()).withColumn("item", explode("items"))
    pruned = (
        attach(candidates.distinct(), members, ["chosen", "item"], "inner")
        .groupBy(*_ROW, "group", "weight", "proposes")
        .agg(collect_list("item").alias("items"))
    )
    return collected.unionByName(pruned.join(assignments, [*_ROW, "group"]))


def _is_scattered() -> Column:
    return col("row") < 0


def _search_in_tasks(df: DataFrame, min_baskets: int) -> DataFrame:
    ship_library(df.sparkSession)

    def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branches = defaultdict(list)
        for batch in batches:
            columns = batch.select(["chosen", "pivots", *_Basket._fields]).columns
            for prefix, pivots, items, weight, proposes in zip(*map(_values, columns)):
                basket = _Basket(frozenset(items), weight, proposes)
                for pivot in pivots:
                    branches[frozenset(prefix), pivot].append(basket)
        frequent = [
            (*key, baskets)
            for key, baskets in branches.items()
            if _total_weight(baskets) >= min_baskets
        ]
        itemsets = _extend(frequent, min_baskets)
        while batch := list(islice(itemsets, _SETS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch)), names=["chosen", "n"])

    partitioned = df.repartitionById(shuffle_partitions(df.sparkSession), "group")
    return partitioned.groupBy("group").applyInArrow(
        search_group, "chosen array<long>, n long"
    )


def _values(column: pa.Array) -> Iterable:
    """Convert a null-free column to Python values, via NumPy to avoid creating Arrow scalars."""
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    values = _values(column.flatten())
    offsets = column.offsets.to_numpy()
    return (
        values[start:end] for start, end in pairwise((offsets - offsets[0]).tolist())
    )


def _total_weight(baskets: list[_Basket]) -> int:
    return sum([basket.weight for basket in baskets])


def _extend(
    branches: list[tuple[frozenset[int], int, list[_Basket]]], min_baskets: int
) -> Iterator[tuple[list[int], int]]:
    """Search the branches depth first, yielding each closed itemset and its support."""
    while branches:
        itemset, pivot, baskets = branches.pop()
        closure = frozenset.intersection(
            *sorted((basket.items for basket in baskets), key=len)
        )
        if min(closure - itemset) < pivot:
            continue
        itemset |= closure
        yield list(itemset), _total_weight(baskets)

        candidates = set().union(
            *(basket.items for basket in baskets if basket.proposes)
        )
        extensions = {item for item in candidates - closure if item > pivot}
        baskets_by_item = defaultdict(list)
        for basket in baskets:
            for item in extensions & basket.items:
                baskets_by_item[item].append(basket)
        for item, item_baskets in baskets_by_item.items():
            if _total_weight(item_baskets) >= min_baskets:
                branches.append((itemset, item, item_baskets))
