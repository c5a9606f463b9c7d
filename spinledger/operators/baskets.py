"""Group rows into baskets of distinct items without collecting heavy (skewed) baskets."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from spinledger.operators.sizing import LoadProfile
from spinledger.operators.skew import attach, split_heavy_groups
from spinledger.sources.scratch import materialise

# Up to this width, a basket expands to fewer than 20 pairs and 250 triples per item.
MAX_NARROW_ITEMS = 40
# Crossing two blocks of this many items gives a tile of about 65,000 comparisons.
TILE_ITEMS = 256

# Adds item columns without adding rows; typically a join to the catalogue.
LookupFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Baskets:
    """Baskets at one or more levels of granularity, such as genre, album and artist.

    ``narrow`` (``level, basket, items``) stores each regular basket as a sorted array. ``wide``
    (``level, basket, width, item``) stores baskets with many items or many rows as one row per
    item, and is None if there are none. Each task compares about ``tile_items`` of those items at
    a time.
    """

    narrow: DataFrame
    wide: DataFrame | None
    tile_items: int

    def members(self) -> DataFrame:
        """Return one ``level, basket, item`` row per item in each basket."""
        members = self.narrow.select("level", "basket", explode("items").alias("item"))
        return (
            members
            if self.wide is None
            else members.unionByName(self.wide.drop("width"))
        )

    def item_counts(self) -> DataFrame:
        """Count the baskets containing each item, as ``level, item, n``."""
        return self.members().groupBy("level", "item").agg(count("*").alias("n"))

    def level_counts(self) -> DataFrame:
        """Count the baskets at each level, as ``level, n_all``."""
        baskets = self.narrow.select("level", "basket")
        if self.wide is not None:
            baskets = baskets.unionByName(
                self.wide.select("level", "basket").distinct()
            )
        return baskets.groupBy("level").agg(count("*").alias("n_all"))


def build_baskets(
    df: DataFrame,
    basket_col: str,
    levels: Sequence[str],
    lookup_fn: LookupFn = lambda df: df,
    narrow_items: int = MAX_NARROW_ITEMS,
    tile_items: int = TILE_ITEMS,
    load: LoadProfile = LoadProfile(),
) -> Baskets:
    """Group rows into baskets for all levels in a single shuffle, sized according to ``load``.

    After ``lookup_fn`` is applied, each of ``levels`` must be a column of item ids. Null ids are
    ignored.
    """
    light, heavy = _split(df, basket_col, lookup_fn, load=load)
    item_arrays = materialise(
        light.groupBy(col(basket_col).alias("basket"))
        .agg(*[sort_array(collect_set(level)).alias(level) for level in levels])
        .unpivot("basket", list(levels), "level", "items")
        .withColumn("width", size("items").cast("long"))
        .filter(col("width") > 0)
    )
    is_narrow = col("width") <= narrow_items
    wide = (
        item_arrays.filter(~is_narrow)
        .withColumn("item", explode("items"))
        .drop("items")
    )
    if heavy is not None:
        members = heavy.unpivot(basket_col, list(levels), "level", "item").dropna(
            subset="item"
        )
        members = members.withColumnRenamed(basket_col, "basket").distinct()
        wide = materialise(wide.unionByName(with_width(members, ["level", "basket"])))
    narrow = item_arrays.filter(is_narrow).drop("width")
    return Baskets(narrow, None if wide.isEmpty() else wide, tile_items)


def basket_members(
    df: DataFrame,
    basket_col: str,
    lookup_fn: LookupFn,
    heavy_baskets: DataFrame | None = None,
    levels: Sequence[str] = ("item",),
    load: LoadProfile = LoadProfile(),
) -> DataFrame:
    """Return one row per basket, ``level`` and distinct ``item``, with the level's basket ``width``.

    ``lookup_fn`` adds an item column for each of ``levels``, and all levels share one shuffle. Null
    items are kept but do not count towards the width.
    """
    if load.n_tasks > 1:
        load = LoadProfile(load.n_tasks * len(levels))
    light, heavy = _split(
        df,
        basket_col,
        lambda df: lookup_fn(df).select(basket_col, *levels),
        heavy_baskets,
        load,
    )
    # Inline an array of structs, because Spark would shuffle again after an unpivot.
    structs = [
        struct(lit(level).alias("level"), col(level).alias("item")) for level in levels
    ]
    items = inline(array(*structs))
    keys = [basket_col, "level"]
    width = count("item").over(Window.partitionBy(*keys))
    members = light.select(basket_col, items).distinct().withColumn("width", width)
    if heavy is None:
        return members
    return members.unionByName(
        with_width(heavy.select(basket_col, items).distinct(), keys)
    )


def with_width(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``width``, the number of non-null items in the row's group. Safe for skewed groups."""
    members = materialise(members)
    return attach(
        members, members.groupBy(*keys).agg(count("item").alias("width")), keys
    )


def basket_set_signature() -> Column:
    """Return an aggregate ``signature`` that is equal for items with the same set of baskets.

    The signature is a 128-bit hash, which avoids collecting each item's baskets.
    """
    hashes = [bit_xor(xxhash64(lit(seed), "basket")) for seed in (0, 1)]
    return struct(*hashes).alias("signature")


def _split(
    df: DataFrame,
    basket_col: str,
    lookup_fn: LookupFn,
    heavy_baskets: DataFrame | None = None,
    load: LoadProfile = LoadProfile(),
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular baskets, partitioned by basket, and heavy baskets.

    Rows in a regular basket are mostly distinct items, so map-side aggregation would cost more than
    it saves. Heavy baskets are mostly duplicates, so they are deduplicated first.
    """
    light, heavy = split_heavy_groups(df, [basket_col], heavy_baskets)
    light = lookup_fn(light)
    light = (
        load.deal(light, basket_col)
        if load.n_tasks > 1
        else light.repartition(basket_col)
    )
    return light, None if heavy is None else lookup_fn(heavy.distinct())
