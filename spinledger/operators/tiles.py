"""Tiled self-joins that generate a large group's item pairs and triples in bounded-size tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from spinledger.operators.baskets import with_width
from spinledger.session import shuffle_partitions

PAIR_COLUMNS = ("item_a", "item_b")
TRIPLE_COLUMNS = ("item_a", "item_b", "item_c")


def pairs_by_tile(
    items_df: DataFrame, keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Return each group's ``item`` pairs with ``item_a < item_b``. ``width`` is the group size.

    Every other column is returned twice, suffixed ``_a`` and ``_b``. Items are hashed into buckets
    of about ``tile_size``. Each pair of buckets (a tile) has its own join key, which spreads even
    a single group across all tasks.
    """
    value_cols = [name for name in items_df.columns if name not in (*keys, "width")]
    n_buckets = ceil(col("width") / tile_size)
    join_keys = [*keys, "strip_a", "strip_b"]
    # A tile's input is tiny relative to its output, so Spark must not coalesce partitions by size.
    n_partitions = shuffle_partitions(items_df.sparkSession)

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return items_df.select(
            *keys,
            *[col(name).alias(f"{name}_{suffix}") for name in value_cols],
            pmod(xxhash64("item"), n_buckets).alias(f"strip_{suffix}"),
            explode(sequence(lit(0), n_buckets - 1)).alias(f"strip_{other_suffix}"),
        ).repartition(n_partitions, *join_keys)

    joined_df = build_join_side("a", "b").join(
        build_join_side("b", "a").hint("merge"), join_keys
    )
    return joined_df.filter(col("item_a") < col("item_b")).drop("strip_a", "strip_b")


def triples_by_tile(
    pairs_df: DataFrame, keys: Sequence[str], tile_size: int
) -> DataFrame:
    """Return each group's sorted triples whose least frequent item is paired with both others.

    ``n_a`` and ``n_b`` are the frequencies of a pair's items; other columns are returned once for
    each of the two pairs. Anchoring on the least frequent item generates each triple once and
    avoids long adjacency lists for best sellers, which pair with almost everything.
    """
    a, b = map(col, PAIR_COLUMNS)
    a_is_rarer = col("n_a") <= col("n_b")
    neighbours_df = (
        pairs_df.withColumn("rarest", when(a_is_rarer, a).otherwise(b))
        .withColumn("item", when(a_is_rarer, b).otherwise(a))
        .drop(*PAIR_COLUMNS, "n_a", "n_b")
    )
    anchor_keys = [*keys, "rarest"]
    triples_df = pairs_by_tile(
        with_width(neighbours_df, anchor_keys), anchor_keys, tile_size
    )
    return triples_df.withColumns(
        ascending(["rarest", *PAIR_COLUMNS], TRIPLE_COLUMNS)
    ).drop("rarest")


def ascending(columns: Sequence[str], output_names: Sequence[str]) -> dict[str, Column]:
    """Map ``output_names`` to the values of ``columns``, sorted in ascending order within a row."""
    sorted_values = sort_array(array(*columns))
    return {name: sorted_values[index] for index, name in enumerate(output_names)}
