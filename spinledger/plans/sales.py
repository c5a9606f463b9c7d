"""Sales aggregations at the grains that reports build on.

A *sale* is an invoice line whose invoice and track exist. *Revenue* is quantity times the track's
catalogue price, before any discount. It differs from *billed*, the sum of invoice totals.
"""

from collections.abc import Sequence
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from spinledger.operators.sizing import LoadProfile, measure_load
from spinledger.plans.catalogue import genres, tracks
from spinledger.plans.sharing import shareable
from spinledger.sources.store import Store

_line_load_cache: WeakKeyDictionary[DataFrame, LoadProfile] = WeakKeyDictionary()
_line_load_lock = Lock()


def get_line_load(store: Store) -> LoadProfile:
    """Return the cached load profile of the invoice lines: task count and hot invoice/track keys."""
    lines = store["invoice_line"]
    with _line_load_lock:
        if lines not in _line_load_cache:
            _line_load_cache[lines] = measure_load(lines, ["invoice_id", "track_id"])
        return _line_load_cache[lines]


def billing_location(*parts: str) -> list[Column]:
    """Return ``billing_country``, ``billing_state`` or ``billing_city``, aliased without the prefix."""
    return [col(f"billing_{part}").alias(part) for part in parts]


def is_billed_in(country: str) -> Column:
    """Return whether an invoice is billed in ``country``, or null if its billing country is null."""
    return col("billing_country") == country


def invoiced_lines(store: Store, where: Column | None = None) -> DataFrame:
    """Join invoice lines to their invoices, optionally filtering the invoices by ``where``."""
    invoices = store["invoice"] if where is None else store["invoice"].filter(where)
    return get_line_load(store).look_up(store["invoice_line"], invoices, "invoice_id")


def track_sales(
    store: Store, by: Sequence[Column | str] = (), where: Column | None = None
) -> DataFrame:
    """Return ``units`` and ``revenue`` per track and ``by``, along with the track columns."""
    return aggregate_track_revenue(invoiced_lines(store, where), store, by)


@shareable
def country_track_sales(store: Store, country: str) -> DataFrame:
    """Return one billing country's ``track_sales``; ``on_invoices`` sums each sale's invoice total."""
    lines_by_track = invoiced_lines(store, is_billed_in(country)).groupBy("track_id")
    units = lines_by_track.agg(_total_units(), F.sum("total").alias("on_invoices"))
    return _with_revenue(units.join(tracks(store), "track_id"))


def aggregate_track_revenue(
    lines: DataFrame, store: Store, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Sum units per track and ``by``, then join the catalogue price to compute revenue.

    Pre-aggregating limits join skew: a hot track has one row per group rather than one per sale.
    """

    def sum_units(df: DataFrame) -> DataFrame:
        return df.groupBy(*by, "track_id").agg(_total_units())

    if not by:
        return _with_revenue(sum_units(lines).join(tracks(store), "track_id"))
    # There can be nearly as many groups as lines, so a hot track can still skew the join.
    return _with_revenue(
        get_line_load(store).look_up(
            lines, tracks(store), "track_id", combine=sum_units
        )
    )


def _total_units() -> Column:
    return F.sum("quantity").alias("units")


def _with_revenue(df: DataFrame) -> DataFrame:
    return df.withColumn("revenue", col("units") * col("unit_price"))


def revenue_by(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``revenue`` grouped by ``keys``."""
    return sales.groupBy(*keys).agg(F.sum("revenue").alias("revenue"))


def known_genre_revenue(sales: DataFrame, store: Store) -> DataFrame:
    """Return ``genre_id, genre, revenue``, grouping null and unmatched genres under a null id."""
    known_genres = genres(store).withColumn("known_id", col("genre_id"))
    genre_revenue = revenue_by(sales, "genre_id").join(known_genres, "genre_id", "left")
    return revenue_by(genre_revenue, col("known_id").alias("genre_id"), "genre")


def priced_lines(store: Store, how: str = "inner") -> DataFrame:
    """Add ``revenue`` to each line. ``how="left"`` keeps unmatched tracks, with null revenue."""
    lines = get_line_load(store).look_up(
        store["invoice_line"], tracks(store), "track_id", how
    )
    return lines.withColumn("revenue", col("quantity") * col("unit_price"))


def aggregate_per_invoice(
    lines: DataFrame, store: Store, *aggregations: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``aggregations`` per ``by`` and ``invoice_id`` over a subset of the store's lines."""
    return get_line_load(store).aggregate(
        lines, "invoice_id", lambda df: df.groupBy(*by, "invoice_id").agg(*aggregations)
    )


def invoice_contents(store: Store, how: str) -> DataFrame:
    """Return each invoice with ``n_lines``, ``units`` and ``discounted``.

    ``how="left"`` keeps invoices without lines, with nulls. Lines are pre-aggregated to one row per
    invoice, so the join is one-to-one regardless of order size.
    """
    return store["invoice"].join(_line_totals(store), "invoice_id", how)


@shareable
def _line_totals(store: Store) -> DataFrame:
    has_discount = bool_or(col("discount") > 0).alias("discounted")
    lines_by_invoice = store["invoice_line"].groupBy("invoice_id")
    return lines_by_invoice.agg(
        count("*").alias("n_lines"), _total_units(), has_discount
    )
