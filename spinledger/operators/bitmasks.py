"""Encode the widest baskets as per-item bitmasks to avoid expanding them into pairs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    sort_array,
)

from spinledger.functions.bits import (
    collect_bitset,
    intersect_bitsets,
    count_bitset_intersection,
)
from spinledger.functions.numbers import or_zero
from spinledger.operators.baskets import with_width
from spinledger.operators.ranking import top_per_group
from spinledger.operators.tiles import PAIR_COLUMNS, pairs_by_tile, triples_by_tile
from spinledger.sources.scratch import materialise


@dataclass(frozen=True)
class MaskedBaskets:
    """Up to ``n_baskets`` baskets per level, stored as ``level, item, n, mask, ranks``.

    ``mask`` has a bit set for each basket containing the item, and ``ranks`` lists those baskets,
    widest first. The baskets containing an itemset are given by the intersection of its items'
    masks (Zaki, "Scalable algorithms for association mining", 2000).
    """

    masks: DataFrame
    n_baskets: int
    tile_items: int

    def add_to(self, counts: DataFrame, item_cols: Sequence[str]) -> DataFrame:
        """Increase each itemset's count ``n`` by the number of masked baskets that contain it."""
        mask_cols = [f"mask_{item_col}" for item_col in item_cols]
        for item_col, mask_col in zip(item_cols, mask_cols):
            item_masks = self.masks.select("level", "item", "mask").toDF(
                "level", item_col, mask_col
            )
            counts = counts.join(item_masks, ["level", item_col], "left")
        return counts.withColumn("n", col("n") + or_zero(self._count(*mask_cols))).drop(
            *mask_cols
        )

    def frequent_pairs(self, min_baskets: int) -> DataFrame | None:
        """Return the pairs that are frequent in the masked baskets alone, with ``n_a, n_b, mask``.

        Uses prefix filtering: the items of a frequent pair still share a basket after each drops
        its ``min_baskets - 1`` widest, so candidates are generated only from the remaining baskets.
        Support is checked in the same task, so only frequent pairs are shuffled. Returns None if
        there are fewer than ``min_baskets`` baskets.
        """
        if self.n_baskets < min_baskets:
            return None
        keys = ["level", "basket"]
        candidate_basket = explode(F.slice("ranks", min_baskets, self.n_baskets))
        members = with_width(
            self.masks.withColumn("basket", candidate_basket).drop("ranks"), keys
        )
        return (
            pairs_by_tile(members, keys, self.tile_items)
            .filter(self._count("mask_a", "mask_b") >= min_baskets)
            .withColumn("mask", intersect_bitsets(["mask_a", "mask_b"], self.n_baskets))
            .select("level", *PAIR_COLUMNS, "n_a", "n_b", "mask")
            .distinct()
        )

    def frequent_triples(self, min_baskets: int) -> DataFrame | None:
        """Return the triples that are frequent in the masked baskets alone.

        Returns None if there are fewer than ``min_baskets`` baskets.
        """
        pairs = self.frequent_pairs(min_baskets)
        if pairs is None:
            return None
        triples = triples_by_tile(pairs, ["level"], self.tile_items)
        return triples.filter(self._count("mask_a", "mask_b") >= min_baskets)

    def _count(self, *mask_cols: str) -> Column:
        return count_bitset_intersection(list(mask_cols), self.n_baskets)


def mask_widest_baskets(
    wide: DataFrame, max_baskets: int, tile_items: int
) -> tuple[DataFrame | None, MaskedBaskets | None]:
    """Encode the widest ``max_baskets`` baskets per level as bitmasks.

    ``wide`` has columns ``level, basket, width, item, n``. Returns the remaining rows to expand and
    the masked baskets; either is None if it has no baskets.
    """
    keys = ["level", "basket"]
    widths = wide.select(*keys, "width").distinct()
    widest = top_per_group(widths, ["level"], [desc("width"), "basket"], max_baskets)
    widest = materialise(widest.drop("width"))
    n_baskets = widest.agg(F.max("rnk")).first()[0]
    if n_baskets is None:
        return None, None

    masks = (
        wide.join(broadcast(widest), keys)
        .groupBy("level", "item", "n")
        .agg(
            collect_bitset(col("rnk") - 1, n_baskets).alias("mask"),
            sort_array(collect_list("rnk")).alias("ranks"),
        )
    )
    masked = MaskedBaskets(materialise(masks), n_baskets, tile_items)
    remaining = wide.join(broadcast(widest), keys, "left_anti")
    return None if remaining.isEmpty() else remaining, masked
