"""Catalogue tables, with each name column aliased to its table name to avoid collisions in joins.

Tracks, albums and artists grow with the business, so joins to them have no broadcast hint. Spark
broadcasts them while their measured size allows, and otherwise falls back to a shuffle join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spinledger.sources.store import Store


def tracks(store: Store) -> DataFrame:
    """Return tracks as ``track_id, track, album_id, genre_id, unit_price``."""
    track_name = col("name").alias("track")
    return store["track"].select(
        "track_id", track_name, "album_id", "genre_id", "unit_price"
    )


def albums(store: Store) -> DataFrame:
    """Return albums as ``album_id, album, artist_id``."""
    return store["album"].select("album_id", col("title").alias("album"), "artist_id")


def artists(store: Store) -> DataFrame:
    """Return artists as ``artist_id, artist``."""
    return store["artist"].select("artist_id", col("name").alias("artist"))


def genres(store: Store) -> DataFrame:
    """Return genres as ``genre_id, genre``."""
    return store["genre"].select("genre_id", col("name").alias("genre"))


def album_tracks(store: Store) -> DataFrame:
    """Return the tracks that have a matching album, with ``album`` and ``artist_id``."""
    return tracks(store).join(albums(store), "album_id")


def with_genre(df: DataFrame, store: Store) -> DataFrame:
    """Add ``genre`` by joining on ``genre_id``; null for unmatched rows."""
    return df.join(genres(store), "genre_id", "left")


def with_artist(df: DataFrame, store: Store) -> DataFrame:
    """Add ``artist`` by joining on ``album_id``; null for unmatched rows."""
    album_artists_df = (
        albums(store).join(artists(store), "artist_id").select("album_id", "artist")
    )
    return df.join(album_artists_df, "album_id", "left")
