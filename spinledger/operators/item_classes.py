"""Reduce wide baskets to equivalence classes of items that occur in exactly the same baskets.

Items in a class are interchangeable with respect to those baskets. Any number of identical baskets
yield one class, and k overlapping baskets yield fewer than 2^k. Baskets that overlap at random
yield about as many classes as items, so class pairs are never fully enumerated. Instead, each task
receives a block of classes and their baskets, counts the overlap of one class at a time with all
others, and emits only the requested pairs and the top few. A hot class with too many co-occurrences
for one task, such as that of a promoted track, is counted with a distributed aggregation.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    pmod,
    when,
    xxhash64,
)

from spinledger.functions.numbers import or_zero
from spinledger.operators.baskets import basket_set_signature, with_width
from spinledger.operators.ranking import top_per_group
from spinledger.operators.sizing import LoadProfile
from spinledger.operators.skew import attach
from spinledger.operators.tiles import PAIR_COLUMNS, ascending
from spinledger.session import shuffle_partitions
from spinledger.sources.scratch import materialise
from spinledger.workers import ship_library

_CLASS_PAIR = ("class_a", "class_b")
_BASKET_KEYS = ["level", "basket"]
_OVERLAP_SCHEMA = (
    "level string, class_a long, class_b long, shared long, is_asked boolean"
)


@dataclass(frozen=True)
class ItemClasses:
    """The item-to-class mapping (``members``) and the classes in each basket (``holdings``).

    ``members`` has ``level, item, class`` and ``holdings`` has ``level, basket, weight, width,
    class``. When overlaps are counted, one row lists at most about ``tile_items`` squared classes
    of a basket, and one task holds the equivalent of about ``tile_items`` such rows.
    """

    members: DataFrame
    holdings: DataFrame
    tile_items: int

    def add_to(
        self, counts: DataFrame, top_n: int = 0, load: LoadProfile = LoadProfile()
    ) -> DataFrame:
        """Add each ascending pair's overlap in the wide baskets to its count ``n``.

        Also adds the pairs that rank in an item's ``top_n`` on the wide baskets alone, using as
        many tasks as the pairs' ``load`` requires.
        """
        pairs = counts
        for item_col, class_col in zip(PAIR_COLUMNS, _CLASS_PAIR):
            pairs = attach(
                pairs,
                self.members.toDF("level", item_col, class_col),
                ["level", item_col],
            )
        pairs = materialise(pairs)
        requested_pairs = pairs.select("level", *_CLASS_PAIR).dropna().distinct()
        # Fetch one extra in case the item itself is in the top N.
        overlaps = materialise(self.overlaps(requested_pairs, top_n and top_n + 1))
        updated_counts = attach(
            pairs, overlaps.filter("is_asked"), ["level", *_CLASS_PAIR]
        )
        updated_counts = updated_counts.select(
            "level", *PAIR_COLUMNS, (col("n") + or_zero("shared")).alias("n")
        )
        if not top_n:
            return updated_counts
        candidates = self._companions(overlaps.filter(~col("is_asked")), top_n + 1)
        combined = load.deal(updated_counts.union(candidates), *PAIR_COLUMNS)
        return combined.groupBy("level", *PAIR_COLUMNS).agg(F.max("n").alias("n"))

    def overlaps(self, requested_pairs: DataFrame, top_n: int) -> DataFrame:
        """Return ``level, class_a, class_b, shared, is_asked`` for the requested and top pairs.

        A class's ``top_n`` are the classes with the largest overlap with it, including itself.
        Ties go to the lower class id.
        """
        class_baskets = self.holdings.withColumnRenamed("class", "class_a")
        keys = ["level", "class_a"]
        if not top_n:
            class_baskets = class_baskets.join(
                requested_pairs.select(*keys).distinct(), keys, "left_semi"
            )
        class_loads = materialise(
            class_baskets.groupBy(*keys).agg(F.sum("width").alias("load"))
        )
        max_task_load = self.tile_items**3
        is_hot = col("load") > max_task_load
        light_load_sum = or_zero(F.sum(when(~is_hot, col("load"))))
        light_load, n_hot = class_loads.agg(light_load_sum, count_if(is_hot)).first()

        n_tasks = shuffle_partitions(class_baskets.sparkSession)
        # A block reads each basket only once, so extra blocks do not help if all baskets fit in one.
        n_blocks = n_tasks + light_load // max_task_load * (
            self.holdings.count() > max_task_load
        )
        block = pmod(xxhash64("class_a"), lit(n_blocks))
        light_dfs = [
            attach(df, class_loads.filter(~is_hot), keys, "left_semi")
            for df in (class_baskets, requested_pairs)
        ]
        light_overlaps = self._tally_blocks(
            *[df.withColumn("block", block) for df in light_dfs], top_n
        )
        if not n_hot:
            return light_overlaps
        hot_df = attach(class_baskets, class_loads.filter(is_hot), keys, "left_semi")
        return light_overlaps.unionByName(
            self._tally_hot(hot_df, requested_pairs, top_n)
        )

    def _tally_blocks(
        self, class_baskets: DataFrame, requested_pairs: DataFrame, top_n: int
    ) -> DataFrame:
        ship_library(class_baskets.sparkSession)

        def count_block_overlaps(
            key: tuple, baskets: pa.Table, pairs: pa.Table
        ) -> pa.Table:
            columns = map(np.concatenate, zip(*_count_overlaps(baskets, pairs, top_n)))
            overlaps = pa.table(
                list(columns), names=[*_CLASS_PAIR, "shared", "is_asked"]
            )
            return overlaps.add_column(0, "level", pa.repeat(key[0], len(overlaps)))

        chunk_id = pmod(xxhash64("class"), ceil(col("width") / self.tile_items**2))
        chunks = self.holdings.groupBy(*_BASKET_KEYS, chunk_id).agg(
            collect_list("class").alias("others")
        )
        by_basket_block = class_baskets.groupBy(*_BASKET_KEYS, "weight", "block")
        baskets = attach(
            by_basket_block.agg(collect_list("class_a").alias("own")),
            chunks,
            _BASKET_KEYS,
        )
        # The computation is large relative to the input, so Spark must not coalesce partitions by size.
        n_tasks = shuffle_partitions(class_baskets.sparkSession)
        left, right = (
            df.repartition(n_tasks, "level", "block").groupBy("level", "block")
            for df in (baskets, requested_pairs)
        )
        return left.cogroup(right).applyInArrow(count_block_overlaps, _OVERLAP_SCHEMA)

    def _tally_hot(
        self, class_baskets: DataFrame, requested_pairs: DataFrame, top_n: int
    ) -> DataFrame:
        other_classes = self.holdings.select(
            *_BASKET_KEYS, col("class").alias("class_b")
        )
        pair_keys = ["level", *_CLASS_PAIR]
        overlaps = (
            class_baskets.join(other_classes, _BASKET_KEYS)
            .groupBy(*pair_keys)
            .agg(F.sum("weight").alias("shared"))
        )
        requested_overlaps = overlaps.join(
            requested_pairs, pair_keys, "left_semi"
        ).withColumn("is_asked", lit(True))
        top_overlaps = top_per_group(
            overlaps, pair_keys[:2], [desc("shared"), "class_b"], top_n
        ).drop("rnk")
        return requested_overlaps.unionByName(
            top_overlaps.withColumn("is_asked", lit(False))
        )

    def _companions(self, top_overlaps: DataFrame, n: int) -> DataFrame:
        """Expand the top class pairs into item pairs.

        Items in a class tie, so only its ``n`` lowest ids can rank, and all share one top list.
        """
        lowest_items = top_per_group(
            self.members, ["level", "class"], ["item"], n
        ).drop("rnk")
        candidates = top_overlaps.join(
            lowest_items.toDF("level", "other", "class_b"), ["level", "class_b"]
        )
        top_items = top_per_group(
            candidates, ["level", "class_a"], [desc("shared"), "other"], n
        )
        return (
            attach(
                self.members.toDF("level", "item", "class_a"),
                top_items,
                ["level", "class_a"],
            )
            .filter(col("item") != col("other"))
            .withColumns(ascending(["item", "other"], PAIR_COLUMNS))
            .select("level", *PAIR_COLUMNS, col("shared").alias("n"))
        )


def build_item_classes(wide: DataFrame, tile_items: int, weight: Column) -> ItemClasses:
    """Build item classes from ``level, basket, width, item`` rows; a class id is its lowest item.

    Each basket contributes its ``weight`` to overlap counts.
    """
    wide = wide.withColumn("weight", weight.cast("long"))
    signatures = wide.groupBy("level", "item").agg(basket_set_signature())
    classes = signatures.groupBy("level", "signature").agg(
        F.min("item").cast("long").alias("class")
    )
    members = materialise(
        attach(signatures, classes, ["level", "signature"]).drop("signature")
    )
    representatives = members.filter(col("item") == col("class"))
    basket_classes = with_width(
        wide.drop("width").join(representatives, ["level", "item"]), _BASKET_KEYS
    )
    return ItemClasses(members, materialise(basket_classes.drop("item")), tile_items)


def _count_overlaps(
    baskets: pa.Table, requested_pairs: pa.Table, top_n: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``class_a, class_b, shared, is_asked`` arrays for each class in the ``own`` column."""
    other_classes, block_classes = (
        baskets[name].combine_chunks() for name in ("others", "own")
    )
    requested_pairs = requested_pairs.sort_by("class_a")
    requested_a, requested_b = (
        requested_pairs[name].to_numpy() for name in _CLASS_PAIR
    )
    class_ids, codes = np.unique(
        np.append(other_classes.flatten(), requested_b), return_inverse=True
    )
    *basket_codes, requested_b = np.split(
        codes, np.cumsum(other_classes.value_lengths())
    )
    weights = baskets["weight"].to_numpy()

    class_rows = pa.table(
        {"class": block_classes.flatten(), "row": pc.list_parent_indices(block_classes)}
    )
    class_rows = class_rows.group_by("class").aggregate([("row", "list")]).to_pydict()
    overlap_counts = np.zeros(len(class_ids), np.int64)
    for class_id, rows in zip(class_rows["class"], class_rows["row_list"]):
        for row in rows:
            overlap_counts[basket_codes[row]] += weights[row]
        candidate_codes = np.concatenate([basket_codes[row] for row in rows])
        requested_codes = requested_b[
            np.searchsorted(requested_a, class_id) : np.searchsorted(
                requested_a, class_id, "right"
            )
        ]
        result_codes = np.append(
            requested_codes,
            _top_overlaps(candidate_codes, overlap_counts, top_n, len(rows)),
        )
        is_requested = np.arange(len(result_codes)) < len(requested_codes)
        yield np.full(len(result_codes), class_id), class_ids[
            result_codes
        ], overlap_counts[result_codes], is_requested
        overlap_counts[candidate_codes] = 0


def _top_overlaps(
    codes: np.ndarray, overlap_counts: np.ndarray, n: int, max_repeats: int
) -> np.ndarray:
    """Return the ``n`` distinct ``codes`` with the largest overlap; ties go to the lowest code."""
    if not n:
        return codes[:0]
    sort_keys = codes - overlap_counts[codes] * len(overlap_counts)
    n_candidates = min(n * max_repeats, len(codes))
    return np.unique(np.partition(sort_keys, n_candidates - 1)[:n_candidates])[
        :n
    ] % len(overlap_counts)
