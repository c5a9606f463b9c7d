"""Drill-down reports that list the individual invoices behind the summary reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc

from spinledger.functions.dates import between_dates, truncate_to_day
from spinledger.functions.numbers import as_double, or_zero, safe_divide
from spinledger.functions.text import collate_insensitive
from spinledger.operators.profiling import find_duplicates
from spinledger.operators.ranking import top_rows, top_with_ties
from spinledger.operators.skew import attach
from spinledger.plans.buyers import months_before_latest
from spinledger.plans.sales import (
    is_billed_in,
    billing_location,
    invoice_contents,
    aggregate_per_invoice,
    priced_lines,
)
from spinledger.settings import HOME_COUNTRY, INACTIVE_MONTHS, OPENING_PERIOD, Period
from spinledger.sources.store import Source, open_store


def invoice_register(spark: SparkSession, source: Source) -> DataFrame:
    """List every invoice, with the base columns shared by all reports in this module."""
    return _select_invoice_columns(open_store(spark, source)["invoice"])


def home_invoices(
    spark: SparkSession, source: Source, *, home: str = HOME_COUNTRY
) -> DataFrame:
    """List the invoices billed in ``home``, which feed the home-market reports."""
    return _select_invoice_columns(
        open_store(spark, source)["invoice"].filter(is_billed_in(home))
    )


def export_invoices(
    spark: SparkSession, source: Source, *, home: str = HOME_COUNTRY
) -> DataFrame:
    """List the invoices billed outside ``home``. A null country counts as neither home nor export."""
    return _select_invoice_columns(
        open_store(spark, source)["invoice"].filter(~is_billed_in(home))
    )


def period_invoices(
    spark: SparkSession, source: Source, *, period: Period = OPENING_PERIOD
) -> DataFrame:
    """List the invoices dated within ``period``, as used to compute the churn rate."""
    invoices = open_store(spark, source)["invoice"]
    return _select_invoice_columns(
        invoices.filter(between_dates("invoice_date", period))
    )


def recent_invoices(
    spark: SparkSession, source: Source, *, recent_months: int = INACTIVE_MONTHS
) -> DataFrame:
    """List the invoices in the last ``recent_months`` of the data, whose buyers count as active."""
    store = open_store(spark, source)
    is_recent = col("invoice_date") > months_before_latest(store, recent_months)
    return _select_invoice_columns(store["invoice"].filter(is_recent))


def late_bookings(
    spark: SparkSession, source: Source, *, grace_days: int = 7
) -> DataFrame:
    """List invoices posted more than ``grace_days`` after purchase, which restate past figures."""
    days_late = datediff("posted_date", truncate_to_day("invoice_date"))
    invoices = open_store(spark, source)["invoice"].withColumn("days_late", days_late)
    return _select_invoice_columns(
        invoices.filter(col("days_late") > grace_days), "days_late"
    )


def cross_border_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """List invoices whose billing country differs from the buyer's country of residence.

    Country names are compared ignoring case, accents and surrounding whitespace.
    """
    store = open_store(spark, source)
    customer_countries = store["store_customer"].select(
        "customer_id", col("country").alias("lives_in")
    )
    matched_invoices = store["invoice"].join(customer_countries, "customer_id")
    is_cross_border = collate_insensitive("billing_country") != collate_insensitive(
        "lives_in"
    )
    return _select_invoice_columns(matched_invoices.filter(is_cross_border), "lives_in")


def double_submits(spark: SparkSession, source: Source) -> DataFrame:
    """List invoices that duplicate an earlier one in every column but the id, and may need a refund."""
    invoices = open_store(spark, source)["invoice"]
    dedup_keys = invoices.drop("invoice_id").columns
    duplicates = attach(
        invoices,
        find_duplicates(invoices, dedup_keys, "invoice_id"),
        dedup_keys,
        "inner",
    )
    return _select_invoice_columns(
        duplicates.filter(col("invoice_id") != col("first_id")), "first_id", "n_rows"
    )


def bulk_orders(
    spark: SparkSession, source: Source, *, min_lines: int = 25
) -> DataFrame:
    """List invoices with at least ``min_lines`` lines, which dominate the line-weighted reports."""
    invoices = invoice_contents(open_store(spark, source), "inner")
    return _select_invoice_columns(
        invoices.filter(col("n_lines") >= min_lines), "n_lines", "units"
    )


def outsized_invoices(
    spark: SparkSession, source: Source, *, times: int = 5
) -> DataFrame:
    """List invoices whose total exceeds ``times`` the average, with their ratio to the average."""
    invoices = open_store(spark, source)["invoice"]
    avg_total = invoices.agg(safe_divide(F.sum("total"), count("*"))).scalar()
    invoices_with_ratio = invoices.withColumn(
        "times_average", safe_divide("total", avg_total)
    )
    return _select_invoice_columns(
        invoices_with_ratio.filter(col("times_average") > times), "times_average"
    )


def largest_invoices(spark: SparkSession, source: Source, *, n: int = 100) -> DataFrame:
    """Return the top ``n`` invoices by total, breaking ties by lowest id."""
    invoices = open_store(spark, source)["invoice"]
    return _select_invoice_columns(
        top_rows(invoices, [desc("total"), "invoice_id"], n), "rnk"
    )


def largest_invoices_per_country(
    spark: SparkSession, source: Source, *, n: int = 3
) -> DataFrame:
    """Return the top ``n`` invoices by total per billing country, including ties."""
    invoices = open_store(spark, source)["invoice"]
    return _select_invoice_columns(
        top_with_ties(invoices, ["billing_country"], "total", n), "rnk"
    )


def unexplained_charges(spark: SparkSession, source: Source) -> DataFrame:
    """List invoices whose total does not reconcile with their lines after discounts.

    ``net_value`` is the discounted value of the matched tracks, rounded to the cent, or 0 if there
    are none. Any remaining difference suggests a fee, a price change, or missing tracks or lines.
    """
    store = open_store(spark, source)
    net_value = F.round(F.sum(col("revenue") * (1 - or_zero("discount"))), 2)
    net_totals = aggregate_per_invoice(
        priced_lines(store), store, net_value.alias("net_value")
    )
    reconciliation = (
        store["invoice"].join(net_totals, "invoice_id", "left").fillna(0, "net_value")
    )
    reconciliation = reconciliation.withColumn(
        "unexplained", col("total") - col("net_value")
    )
    mismatches = reconciliation.filter(col("unexplained") != 0)
    return _select_invoice_columns(
        mismatches, as_double("net_value"), as_double("unexplained")
    )


def _select_invoice_columns(
    invoices: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    base_columns = [
        "invoice_id",
        "customer_id",
        "invoice_date",
        *billing_location("country"),
    ]
    return invoices.select(*base_columns, as_double("total"), *extra_columns)
