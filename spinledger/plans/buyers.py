"""Purchase histories. A *buyer* is any customer id on an invoice, with or without an account."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from spinledger.functions.dates import month_interval, full_months_between
from spinledger.functions.numbers import is_above_mean, safe_divide, sum_columns
from spinledger.sources.store import Store


def invoice_totals() -> list[Column]:
    """Return the invoice aggregates ``n_invoices`` and ``billed``."""
    return [count("*").alias("n_invoices"), F.sum("total").alias("billed")]


def purchase_span() -> list[Column]:
    """Return the invoice aggregates ``first_purchase`` and ``last_purchase``."""
    return [
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    ]


def purchase_order() -> Column:
    """Return the sort key for a buyer's invoices: timestamp, then invoice id."""
    return struct("invoice_date", "invoice_id")


def favourite_genre(amount_col: str) -> Column:
    """Return an aggregate for the genre id with the largest ``amount_col``; lowest id on ties."""
    sort_key = when(isnotnull("genre_id"), struct(-col(amount_col), "genre_id"))
    return min_by("genre_id", sort_key)


def buyer_history(invoices_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each buyer's totals, first and last purchase, ``tenure_months`` and ``extra_aggs``."""
    history_df = invoices_df.groupBy("customer_id").agg(
        *invoice_totals(), *purchase_span(), *extra_aggs
    )
    return history_df.withColumn(
        "tenure_months", full_months_between("first_purchase", "last_purchase")
    )


def order_stats(invoices_df: DataFrame, key: Column | str) -> DataFrame:
    """Return ``n_invoices`` and the unrounded ``avg_total`` per key."""
    return invoices_df.groupBy(key).agg(
        count("*").alias("n_invoices"),
        safe_divide(F.sum("total"), count("*")).alias("avg_total"),
    )


def months_before_latest(store: Store, n_months: int) -> Column:
    """Return the timestamp ``n_months`` before the latest invoice, regardless of today's date."""
    return store["invoice"].agg(F.max("invoice_date")).scalar() - month_interval(
        n_months
    )


def active_buyers(store: Store, recent_months: int) -> DataFrame:
    """Return each ``customer_id`` with a purchase in the last ``recent_months`` of the data."""
    is_recent = col("invoice_date") > months_before_latest(store, recent_months)
    return store["invoice"].filter(is_recent).select("customer_id").distinct()


def with_account(df: DataFrame, store: Store, *columns: str) -> DataFrame:
    """Add the given customer account columns; null for buyers without an account."""
    return df.join(
        store["store_customer"].select("customer_id", *columns), "customer_id", "left"
    )


def period_spend(store: Store, period_months: int) -> DataFrame:
    """Return the prior period's buyers with their ``n_prior`` invoices and ``prior`` spend.

    ``lapsed`` flags buyers with no purchase in the latest period, and ``reduced`` flags those who
    bought but spent less. Periods are ``period_months`` long, counted back from the latest invoice.
    """
    invoice_date = col("invoice_date")
    is_recent = col("is_recent")
    return (
        store["invoice"]
        .filter(invoice_date > months_before_latest(store, 2 * period_months))
        .withColumn(
            "is_recent", invoice_date > months_before_latest(store, period_months)
        )
        .groupBy("customer_id")
        .agg(
            count_if(~is_recent).alias("n_prior"),
            F.sum(when(~is_recent, col("total"))).alias("prior"),
            F.sum(when(is_recent, col("total"))).alias("recent"),
        )
        .filter(col("n_prior") > 0)
        .withColumn("lapsed", isnull("recent"))
        .withColumn("reduced", isnotnull("recent") & (col("recent") < col("prior")))
    )


def quadrant_totals() -> Column:
    """Aggregate the buyer count and sums of ``tenure_months`` and ``billed`` for ``quadrant``."""
    return struct(count("*").alias("n"), *sum_columns("tenure_months", "billed"))


def quadrant(totals_col: str) -> Column:
    """Return a buyer's marketing segment by whether tenure and spend strictly exceed the mean."""
    long_tenure, high_spend = (
        is_above_mean(measure, col(totals_col)[measure], col(totals_col)["n"])
        for measure in ("tenure_months", "billed")
    )
    return (
        when(long_tenure & high_spend, "loyal high-value")
        .when(high_spend, "high potential")
        .when(long_tenure, "at-risk")
        .otherwise("low ROI")
    )


def with_quadrant(buyers_df: DataFrame) -> DataFrame:
    """Add each buyer's ``quadrant`` relative to all buyers in ``buyers_df``."""
    with_totals_df = buyers_df.withColumn(
        "totals", buyers_df.agg(quadrant_totals()).scalar()
    )
    return with_totals_df.withColumn("quadrant", quadrant("totals"))
