"""Catalogue drill-down reports: listings, prices and sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull

from spinledger.functions.numbers import as_double, or_zero, percent, safe_divide
from spinledger.plans.catalogue import albums, tracks, with_artist, with_genre
from spinledger.plans.sales import aggregate_track_revenue
from spinledger.sources.store import Source, Store, open_store


def price_list(spark: SparkSession, source: Source) -> DataFrame:
    """List every track with the unit price used to compute its revenue."""
    return tracks(open_store(spark, source)).select(
        "track_id", "track", as_double("unit_price")
    )


def track_listing(spark: SparkSession, source: Source) -> DataFrame:
    """List every track with its artist and genre as shown in reports, or null where missing."""
    store = open_store(spark, source)
    enriched_tracks = with_genre(with_artist(tracks(store), store), store)
    return enriched_tracks.select("track_id", "track", "artist", "genre")


def tracks_without_composer(spark: SparkSession, source: Source) -> DataFrame:
    """List the tracks whose composer is null."""
    missing_composer = open_store(spark, source)["track"].filter(isnull("composer"))
    return missing_composer.select("track_id", col("name").alias("track"), "album_id")


def unsold_tracks(spark: SparkSession, source: Source) -> DataFrame:
    """List the tracks that do not appear on any invoice line."""
    store = open_store(spark, source)
    ordered_track_ids = store["invoice_line"].select("track_id").distinct()
    unsold = tracks(store).join(ordered_track_ids, "track_id", "left_anti")
    return unsold.select("track_id", "track", "album_id", "genre_id")


def track_units(spark: SparkSession, source: Source) -> DataFrame:
    """Return the units ordered per track, or 0 if it was never ordered."""
    units_per_track = _tracks_with_units(open_store(spark, source))
    return units_per_track.select("track_id", "track", or_zero("units").alias("units"))


def genre_sell_through(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the percentage of each genre's tracks that have been ordered at least once."""
    store = open_store(spark, source)
    by_genre = _tracks_with_units(store).groupBy("genre_id")
    by_genre = by_genre.agg(
        count("*").alias("n_tracks"), count("units").alias("n_ordered")
    )
    ordered_pct = percent("n_ordered", "n_tracks").alias("ordered_pct")
    return with_genre(by_genre, store).select(
        "genre_id", "genre", "n_tracks", "n_ordered", ordered_pct
    )


def _tracks_with_units(store: Store) -> DataFrame:
    units = (
        store["invoice_line"].groupBy("track_id").agg(F.sum("quantity").alias("units"))
    )
    return tracks(store).join(units, "track_id", "left")


def genre_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each genre's average list price, both unweighted and weighted by units ordered."""
    return (
        _tracks_with_units(open_store(spark, source))
        .groupBy("genre_id")
        .agg(
            safe_divide(F.sum("unit_price"), count("*")).alias("avg_listed"),
            safe_divide(F.sum(col("units") * col("unit_price")), F.sum("units")).alias(
                "avg_ordered"
            ),
        )
    )


def discount_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the list value ordered and the total discount amount per genre."""
    store = open_store(spark, source)
    return (
        aggregate_track_revenue(store["invoice_line"], store, ["discount"])
        .groupBy("genre_id")
        .agg(
            F.sum("revenue").cast("double").alias("list_value"),
            or_zero(F.sum(col("revenue") * col("discount")))
            .cast("double")
            .alias("given_away"),
        )
    )


def artist_catalogues(spark: SparkSession, source: Source) -> DataFrame:
    """Count the tracks, albums and genres of every artist, defaulting to 0."""
    store = open_store(spark, source)
    counts = (
        albums(store)
        .join(tracks(store), "album_id", "left")
        .groupBy("artist_id")
        .agg(
            count("track_id").alias("n_tracks"),
            count_distinct("album_id").alias("n_albums"),
            count_distinct("genre_id").alias("n_genres"),
        )
    )
    return (
        store["artist"].select("artist_id").join(counts, "artist_id", "left").fillna(0)
    )
