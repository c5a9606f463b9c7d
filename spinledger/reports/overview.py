"""Store overview reports: summary metrics and simple distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from spinledger.functions.dates import truncate_to_month
from spinledger.functions.numbers import as_double, percent
from spinledger.operators.ranking import dense_rank_small
from spinledger.plans.buyers import invoice_totals, purchase_span
from spinledger.plans.sales import billing_location
from spinledger.sources.store import Source, open_store


def store_size(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the number of accounts, invoices, lines, tracks, albums and artists."""
    store = open_store(spark, source)
    tables_by_alias = {
        "n_customers": "store_customer",
        "n_invoices": "invoice",
        "n_lines": "invoice_line",
        "n_tracks": "track",
        "n_albums": "album",
        "n_artists": "artist",
    }
    counts = [
        store[table].agg(count("*")).scalar().alias(alias)
        for alias, table in tables_by_alias.items()
    ]
    return spark.range(1).select(*counts)


def billing_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of control totals that every invoice breakdown must reconcile to."""
    totals = open_store(spark, source)["invoice"].agg(
        *invoice_totals(), *purchase_span()
    )
    return totals.withColumn("billed", as_double("billed"))


def billing_places(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct billing country, state and city combinations, for dashboard filters."""
    invoices = open_store(spark, source)["invoice"]
    return invoices.select(*billing_location("country", "state", "city")).distinct()


def market_lifespans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and latest purchase dates for each billing country."""
    invoices = open_store(spark, source)["invoice"]
    return invoices.groupBy(*billing_location("country")).agg(*purchase_span())


def weekday_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return invoice count and amount billed by weekday (Monday is 1), for campaign scheduling."""
    weekday = (F.weekday("invoice_date") + 1).alias("weekday")
    totals = (
        open_store(spark, source)["invoice"].groupBy(weekday).agg(*invoice_totals())
    )
    return totals.withColumn("billed", as_double("billed"))


def best_months(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the months with sales by amount billed; ties share a rank."""
    month = truncate_to_month("invoice_date").alias("sale_month")
    totals = open_store(spark, source)["invoice"].groupBy(month).agg(*invoice_totals())
    return totals.withColumn("rnk", dense_rank_small("billed")).withColumn(
        "billed", as_double("billed")
    )


def order_value_bands(
    spark: SparkSession, source: Source, *, limits: Sequence[int] = (2, 5, 10, 25)
) -> DataFrame:
    """Return invoice count and amount billed by order value band.

    ``limits`` are the exclusive upper bounds of the bands.
    """
    band = lit(f"{max(limits)} and over")
    for limit in sorted(limits, reverse=True):
        band = when(col("total") < limit, f"under {limit}").otherwise(band)
    totals = (
        open_store(spark, source)["invoice"]
        .groupBy(band.alias("band"))
        .agg(*invoice_totals())
    )
    return totals.withColumn("billed", as_double("billed"))


def basket_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct invoice ids by their number of lines."""
    lines = open_store(spark, source)["invoice_line"]
    line_counts = lines.groupBy("invoice_id").agg(count("*").alias("n_lines"))
    return line_counts.groupBy("n_lines").agg(count("*").alias("n_invoices"))


def assisted_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of lines sold by staff rather than self-service, per discount rate."""
    return (
        open_store(spark, source)["invoice_line"]
        .groupBy(as_double("discount"))
        .agg(count("*").alias("n_lines"), count("employee_id").alias("n_assisted"))
        .withColumn("assisted_pct", percent("n_assisted", "n_lines"))
    )
