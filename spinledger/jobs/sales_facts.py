"""Denormalised sales fact table, so analysts do not have to repeat the reports' joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from spinledger.functions.dates import truncate_to_month
from spinledger.functions.numbers import as_double, safe_divide
from spinledger.jobs.running import run_concurrently, start_job
from spinledger.operators.skew import attach
from spinledger.plans.catalogue import albums, artists, tracks, with_genre
from spinledger.plans.sales import billing_location, aggregate_track_revenue
from spinledger.sources.outputs import Location
from spinledger.sources.scratch import materialise
from spinledger.sources.store import Source, Store

_INPUT_TABLES = ("invoice", "invoice_line", "track", "album", "artist", "genre")


def sales_fact_table(
    spark: SparkSession, source: Source, output: Location = None
) -> DataFrame:
    """Write one row per invoice and track, with catalogue names and its share of the invoice total.

    ``billed`` allocates the total in proportion to revenue, or evenly if the invoice's revenue is
    0, so it can be summed by any column without double counting. Lines whose invoice or track does
    not exist are written to ``unmatched_lines`` with the reason. Returns the stored sales table.
    """
    store, output_dir = start_job(spark, source, output, _INPUT_TABLES)
    builders = {"sales": _build_sales_facts, "unmatched_lines": _find_unmatched_lines}
    sales, _ = run_concurrently(
        spark, lambda name: output_dir.publish(name, builders[name](store)), builders
    )
    return sales


def _build_sales_facts(store: Store) -> DataFrame:
    """Allocate invoice totals on narrow rows, then join the potentially long name columns last."""
    track_revenue = aggregate_track_revenue(
        store["invoice_line"], store, ["invoice_id"]
    )
    track_sales = materialise(
        track_revenue.select("invoice_id", "track_id", "units", "revenue")
    )
    invoices = (
        track_sales.groupBy("invoice_id")
        .agg(F.sum("revenue").alias("whole"), count("*").alias("n_rows"))
        .join(store["invoice"], "invoice_id")
    )
    catalogue = with_genre(tracks(store), store).join(
        albums(store).join(artists(store), "artist_id", "left"), "album_id", "left"
    )
    share = coalesce(safe_divide("revenue", "whole"), 1 / col("n_rows"))
    return (
        attach(track_sales, invoices, ["invoice_id"], "inner")
        .join(catalogue, "track_id")
        .select(
            *("invoice_id", "track_id", "customer_id", *billing_location("country")),
            truncate_to_month("invoice_date").alias("sale_month"),
            *(
                "album_id",
                "artist_id",
                "genre_id",
                "track",
                "album",
                "artist",
                "genre",
                "units",
            ),
            as_double("revenue"),
            (col("total") * share).alias("billed"),
        )
    )


def _find_unmatched_lines(store: Store) -> DataFrame:
    lines = store["invoice_line"]
    for table in ("invoice", "track"):
        existing_keys = store[table].select(
            f"{table}_id", lit(True).alias(f"has_{table}")
        )
        lines = lines.join(existing_keys, f"{table}_id", "left")
    reason = when(isnull("has_invoice"), "unknown_invoice").when(
        isnull("has_track"), "unknown_track"
    )
    flagged_lines = lines.select(*store["invoice_line"].columns, reason.alias("reason"))
    return flagged_lines.dropna(subset="reason")
