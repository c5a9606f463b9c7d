"""Market basket analysis for bundles, playlists and cross-selling.

A basket is the set of distinct items for one invoice id. Baskets of all sizes are included and all
counts are exact; see ``operators.itemsets`` for how bulk orders are handled efficiently.
"""

import math
from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    size,
    sort_array,
)

from spinledger.functions.dates import start_of_day
from spinledger.functions.numbers import or_zero, safe_divide
from spinledger.operators.baskets import basket_members
from spinledger.operators.closed_sets import mine_closed_itemsets
from spinledger.operators.graphs import connected_components
from spinledger.operators.itemsets import (
    frequent_pairs,
    frequent_itemsets,
    frequent_triples,
    top_cooccurring_items,
)
from spinledger.operators.sequential_patterns import frequent_sequences
from spinledger.operators.tiles import PAIR_COLUMNS, TRIPLE_COLUMNS
from spinledger.plans.baskets import LEVELS, heavy_invoices, invoice_baskets
from spinledger.plans.catalogue import albums, tracks, with_artist, with_genre
from spinledger.plans.sales import invoiced_lines, get_line_load
from spinledger.plans.sharing import SharingStore, shareable
from spinledger.sources.scratch import cleans_up, materialise
from spinledger.sources.store import Source, Store, open_store


def basket_genres(spark: SparkSession, source: Source) -> DataFrame:
    """List the genre names on each invoice that has more than one."""
    return _mixed_baskets(open_store(spark, source), "genre")


def basket_albums(spark: SparkSession, source: Source) -> DataFrame:
    """List the album titles on each invoice that has more than one."""
    return _mixed_baskets(open_store(spark, source), "album")


def basket_artists(spark: SparkSession, source: Source) -> DataFrame:
    """List the artist names on each invoice that has more than one."""
    return _mixed_baskets(open_store(spark, source), "artist")


def _mixed_baskets(store: Store, level: str) -> DataFrame:
    """List multi-item baskets. Lines with no name yield one null item, excluded from ``n_items``."""
    # Compute all three levels together so that reports in the same run share one shuffle.
    levels = (
        LEVELS if isinstance(store, SharingStore) and store.has(*LEVELS) else (level,)
    )
    members = _mixed_members(store, levels).filter(col("level") == level)
    return members.select("invoice_id", col("width").alias("n_items"), "item")


@shareable
def _mixed_members(store: Store, levels: tuple[str, ...]) -> DataFrame:
    track_lookup = tracks(store)
    if "genre" in levels:
        track_lookup = with_genre(track_lookup, store)
    if "album" in levels:
        track_lookup = track_lookup.join(albums(store), "album_id", "left")
    if "artist" in levels:
        track_lookup = with_artist(track_lookup, store)
    lines = store["invoice_line"].select("invoice_id", "track_id")
    load_profile = get_line_load(store)

    def join_item_names(df: DataFrame) -> DataFrame:
        return load_profile.look_up(
            df, track_lookup.select("track_id", *levels), "track_id", "left"
        )

    members = basket_members(
        lines,
        "invoice_id",
        join_item_names,
        heavy_invoices(store),
        levels,
        load_profile,
    )
    return members.filter(col("width") > 1)


def copurchase_pairs(
    spark: SparkSession,
    source: Source,
    *,
    levels: Sequence[str] = LEVELS,
    min_baskets: int = 5,
) -> DataFrame:
    """Find pairs of genres, albums and artists bought together, with support, confidence and lift.

    A lift above 1 means that the two items co-occur more often than expected under independence.
    """
    baskets = invoice_baskets(open_store(spark, source), levels)
    pair_count = col("n").cast("double")
    return (
        frequent_pairs(baskets, min_baskets)
        .join(broadcast(baskets.level_counts()), "level")
        .select(
            col("level").alias("item_level"),
            *PAIR_COLUMNS,
            col("n").alias("n_both"),
            safe_divide(pair_count, "n_all").alias("support"),
            safe_divide(pair_count, "n_a").alias("confidence_ab"),
            safe_divide(pair_count, "n_b").alias("confidence_ba"),
            safe_divide(
                pair_count * col("n_all"), col("n_a").cast("double") * col("n_b")
            ).alias("lift"),
        )
    )


def copurchase_triples(
    spark: SparkSession,
    source: Source,
    *,
    levels: Sequence[str] = LEVELS,
    min_baskets: int = 5,
) -> DataFrame:
    """Find triples of genres, albums or artists that co-occur in at least ``min_baskets`` baskets."""
    baskets = invoice_baskets(open_store(spark, source), levels)
    return (
        frequent_triples(baskets, min_baskets)
        .join(broadcast(baskets.level_counts()), "level")
        .select(
            col("level").alias("item_level"),
            *TRIPLE_COLUMNS,
            col("n").alias("n_baskets"),
            safe_divide("n", "n_all").alias("support"),
        )
    )


def cross_sell(
    spark: SparkSession, source: Source, *, levels: Sequence[str] = LEVELS, n: int = 3
) -> DataFrame:
    """Return the top ``n`` co-purchased items for each genre, album and artist.

    Confidence is the fraction of the item's baskets that also contain the co-purchased item.
    """
    return top_cooccurring_items(
        invoice_baskets(open_store(spark, source), levels), n
    ).select(
        col("level").alias("item_level"),
        col("item_a").alias("item_id"),
        col("item_b").alias("companion_id"),
        col("n").alias("n_both"),
        safe_divide("n", "n_a").alias("confidence"),
        "rnk",
    )


@cleans_up
def artist_bundles(
    spark: SparkSession, source: Source, *, min_baskets: int = 5, one_in: int = 20
) -> DataFrame:
    """Cluster artists into promotional bundles, each identified by its lowest artist id.

    Two artists share an edge if they co-occur in at least ``min_baskets`` baskets and in at least
    ``1 / one_in`` of each artist's baskets. A bundle is a connected component of that graph.
    """
    baskets = invoice_baskets(open_store(spark, source), ["artist"])
    edges = frequent_pairs(baskets, min_baskets, one_in=one_in)
    return connected_components(edges, *PAIR_COLUMNS).toDF(
        "artist_id", "bundle_id", "bundle_size"
    )


def frequent_genre_sets(
    spark: SparkSession, source: Source, *, min_baskets: int = 10, one_in: int = 1000
) -> DataFrame:
    """Find all frequent itemsets of two or more genres.

    An itemset must occur in at least ``min_baskets`` baskets and have support >= ``1 / one_in``.
    """
    store = open_store(spark, source)
    # Array size is bounded by the number of genres, regardless of the invoice's line count.
    basket_counts = materialise(
        store["invoice_line"]
        .join(tracks(store).filter(isnotnull("genre_id")), "track_id")
        .groupBy("invoice_id")
        .agg(sort_array(collect_set("genre_id")).alias("items"))
        .groupBy("items")
        .agg(count("*").alias("n"))
    )
    total_baskets = basket_counts.agg(or_zero(F.sum("n"))).first()[0]
    itemsets = frequent_itemsets(
        basket_counts, max(min_baskets, math.ceil(Fraction(total_baskets, one_in)))
    )
    return itemsets.filter(size("chosen") > 1).select(
        _format_id_list("chosen").alias("genre_ids"),
        size("chosen").alias("set_size"),
        col("n").alias("n_baskets"),
        safe_divide("n", lit(total_baskets)).alias("support"),
    )


@cleans_up
def closed_item_sets(
    spark: SparkSession,
    source: Source,
    *,
    levels: Sequence[str] = ("album", "artist"),
    min_baskets: int = 5,
) -> DataFrame:
    """Find closed itemsets of two or more albums or artists in at least ``min_baskets`` baskets.

    An itemset is closed if no other item occurs in all of its baskets. Subsets with the same
    support are redundant and omitted, so identical bulk orders produce a single row.
    """
    baskets = invoice_baskets(open_store(spark, source), levels)
    return (
        mine_closed_itemsets(baskets, min_baskets)
        .filter(size("items") > 1)
        .join(broadcast(baskets.level_counts()), "level")
        .select(
            col("level").alias("item_level"),
            _format_id_list("items").alias("item_ids"),
            size("items").alias("set_size"),
            col("n").alias("n_baskets"),
            safe_divide("n", "n_all").alias("support"),
        )
    )


@cleans_up
def next_purchase_patterns(
    spark: SparkSession, source: Source, *, min_buyers: int = 10, one_in: int = 20
) -> DataFrame:
    """Find frequent sequential patterns of genre purchases, with support and confidence.

    A buyer matches a pattern of distinct genres if they bought them at strictly increasing times,
    with any purchases in between. A pattern needs at least ``min_buyers`` buyers and support >=
    ``1 / one_in``. Confidence is the fraction of buyers matching the prefix who take the last step.
    """
    store = open_store(spark, source)
    purchases = materialise(
        get_line_load(store)
        .look_up(
            invoiced_lines(store),
            tracks(store).filter(isnotnull("genre_id")),
            "track_id",
        )
        .select(
            "customer_id",
            col("invoice_date") - start_of_day(date(1970, 1, 1)),
            "genre_id",
        )
        .toDF("owner", "time", "item")
        .distinct()
    )
    total_buyers = purchases.select("owner").distinct().count()
    patterns = frequent_sequences(
        purchases, max(min_buyers, math.ceil(Fraction(total_buyers, one_in)))
    )
    return patterns.filter(size("steps") > 1).select(
        _format_id_list("steps").alias("genre_ids"),
        size("steps").alias("n_steps"),
        col("n").alias("n_buyers"),
        safe_divide("n", lit(total_buyers)).alias("support"),
        safe_divide("n", "n_before").alias("confidence"),
    )


def _format_id_list(ids_column: str) -> Column:
    return array_join(col(ids_column).cast("array<string>"), ",")
