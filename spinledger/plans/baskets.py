"""Invoices as baskets of genres, albums or artists. Quantities and duplicate lines are ignored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spinledger.operators.baskets import Baskets, build_baskets
from spinledger.operators.skew import find_heavy_groups
from spinledger.plans.catalogue import albums, tracks
from spinledger.plans.sales import get_line_load
from spinledger.plans.sharing import shareable
from spinledger.sources.store import Store

LEVELS = ("genre", "album", "artist")


def invoice_baskets(store: Store, levels: Sequence[str] = LEVELS) -> Baskets:
    """Return the distinct ids on each invoice at each level. ``"track"`` is also a valid level."""
    unknown_levels = set(levels) - {*LEVELS, "track"}
    if unknown_levels or not levels:
        raise ValueError(
            f"levels must be some of track, {', '.join(LEVELS)}; got {levels!r}"
        )
    catalogue_df = tracks(store)
    if "artist" in levels:
        catalogue_df = catalogue_df.join(albums(store), "album_id", "left")
    ids_df = catalogue_df.select(
        "track_id", *[col(f"{level}_id").alias(level) for level in levels]
    )
    lines_df = store["invoice_line"].select("invoice_id", "track_id")
    load = get_line_load(store)
    return build_baskets(
        lines_df,
        "invoice_id",
        levels,
        lambda df: load.look_up(df, ids_df, "track_id"),
        load=load,
    )


@shareable
def heavy_invoices(store: Store) -> DataFrame:
    """Return the ``invoice_id`` of each invoice with too many lines for one task."""
    return find_heavy_groups(store["invoice_line"], ["invoice_id"])
