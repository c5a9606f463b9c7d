"""Sparse binary invoice-by-album and invoice-by-artist matrices over the full catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    lit,
    size,
    sort_array,
    when,
)

from spinledger.jobs.running import start_job
from spinledger.operators.sequences import look_back_in_slices
from spinledger.plans.catalogue import album_tracks
from spinledger.sources.outputs import Location
from spinledger.sources.store import Source, Store

_NAME_COLUMNS = {"album": "title", "artist": "name"}


def album_artist_matrix(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    *,
    albums: Sequence[int] = (),
    artists: Sequence[int] = (),
) -> DataFrame:
    """Write sparse album and artist matrices for invoices with multiple albums or artists.

    ``matrix_columns`` assigns zero-based indices to albums and to artists, each ordered by id.
    ``item_matrices`` stores each row's non-zero indices in ``positions``. Ids passed in ``albums``
    and ``artists`` are also returned as 0/1 indicator columns such as ``album_7``, which are null
    for rows of the other matrix.
    """
    store, output_folder = start_job(
        spark, source, output, ["invoice_line", "track", "album", "artist"]
    )
    item_index = output_folder.publish("matrix_columns", _index_items(store))
    matrices = output_folder.publish(
        "item_matrices", _get_invoice_item_positions(store, item_index)
    )

    indicator_cols = {}
    for level, item_ids in {"album": albums, "artist": artists}.items():
        is_level = col("item_level") == level
        requested_items = item_index.filter(is_level & col("item_id").isin(*item_ids))
        position_by_id = (
            dict(requested_items.select("item_id", "position").collect())
            if item_ids
            else {}
        )
        if unknown_ids := set(item_ids) - position_by_id.keys():
            raise ValueError(f"there is no {level} with the id {min(unknown_ids)}")
        for item_id in item_ids:
            has_item = array_contains(
                "positions", lit(position_by_id[item_id]).cast("long")
            )
            indicator_cols[f"{level}_{item_id}"] = when(is_level, has_item.cast("int"))

    column_counts = item_index.groupBy("item_level").agg(count("*").alias("n_columns"))
    return matrices.join(broadcast(column_counts), "item_level").select(
        "item_level",
        "invoice_id",
        size("positions").cast("long").alias("n_items"),
        "n_columns",
        array_join(col("positions").cast("array<string>"), ",").alias("positions"),
        *[indicator.alias(name) for name, indicator in indicator_cols.items()],
    )


def _index_items(store: Store) -> DataFrame:
    albums, artists = (
        store[level]
        .select(lit(level), f"{level}_id", name_col)
        .toDF("item_level", "item_id", "name")
        for level, name_col in _NAME_COLUMNS.items()
    )
    indexed_items = look_back_in_slices(
        albums.union(artists), ["item_level"], ["item_id"]
    )
    return indexed_items.withColumn("position", col("position") - 1)


def _get_invoice_item_positions(store: Store, item_index: DataFrame) -> DataFrame:
    """Build both matrices in a single shuffle, deduplicating items map-side."""
    catalogue = album_tracks(store)
    for level in _NAME_COLUMNS:
        level_index = item_index.filter(col("item_level") == level).select(
            "item_id", "position"
        )
        catalogue = catalogue.join(
            level_index.toDF(f"{level}_id", f"{level}_at"), f"{level}_id", "left"
        )
    return (
        store["invoice_line"]
        .join(catalogue, "track_id")
        .groupBy("invoice_id")
        .agg(
            *[
                sort_array(collect_set(f"{level}_at")).alias(level)
                for level in _NAME_COLUMNS
            ]
        )
        .unpivot("invoice_id", list(_NAME_COLUMNS), "item_level", "positions")
        .filter(size("positions") > 1)
    )
