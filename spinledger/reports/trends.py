"""Sales and customer trends over time, based on invoice date rather than posted date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    months_between,
    struct,
    year,
)

from spinledger.functions.dates import truncate_to_month
from spinledger.functions.numbers import as_double, percent, sum_columns
from spinledger.operators.sequences import with_running_values
from spinledger.operators.timelines import fill_missing_months
from spinledger.plans.buyers import buyer_history, invoice_totals
from spinledger.plans.catalogue import with_genre
from spinledger.plans.sales import billing_location, revenue_by, track_sales
from spinledger.sources.store import Source, open_store


def monthly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return the amount billed per month, with its month-over-month change and running total.

    Months without sales are filled with 0.
    """
    invoices = open_store(spark, source)["invoice"]
    monthly_totals = invoices.groupBy(
        truncate_to_month("invoice_date").alias("sale_month")
    ).agg(*invoice_totals())
    month_window = Window.orderBy("sale_month")
    return fill_missing_months(monthly_totals, "sale_month").select(
        "sale_month",
        "n_invoices",
        as_double("billed"),
        (col("billed") - lag("billed").over(month_window))
        .cast("double")
        .alias("billed_change"),
        F.sum("billed").over(month_window).cast("double").alias("running_billed"),
    )


def genre_country_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue by genre and billing country."""
    store = open_store(spark, source)
    group_cols = [
        *billing_location("country"),
        truncate_to_month("invoice_date").alias("sale_month"),
    ]
    revenue = revenue_by(
        track_sales(store, group_cols), "country", "genre_id", "sale_month"
    )
    genre_revenue = with_genre(revenue, store)
    return genre_revenue.select(
        "country", "genre_id", "genre", "sale_month", as_double("revenue")
    )


def customer_spend_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each invoice with its per-buyer sequence number and change from the previous total."""
    invoices = open_store(spark, source)["invoice"]
    invoices = invoices.select("invoice_id", "customer_id", "invoice_date", "total")
    history = with_running_values(
        invoices, ["customer_id"], ["invoice_date", "invoice_id"], ["total"]
    )
    return history.select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        as_double("total"),
        col("position").alias("purchase_no"),
        (col("total") - col("previous_total")).cast("double").alias("total_change"),
    )


def repeat_customers(
    spark: SparkSession, source: Source, *, min_invoices: int = 2
) -> DataFrame:
    """Return the number and share of buyers with at least ``min_invoices`` orders in each year."""
    return (
        open_store(spark, source)["invoice"]
        .groupBy(year("invoice_date").alias("sale_year"), "customer_id")
        .count()
        .groupBy("sale_year")
        .agg(
            count("*").alias("n_buyers"),
            count_if(col("count") >= min_invoices).alias("n_repeat"),
        )
        .withColumn("repeat_pct", percent("n_repeat", "n_buyers"))
    )


def customer_acquisition(spark: SparkSession, source: Source) -> DataFrame:
    """Return new and cumulative buyer counts per month, up to the latest invoice."""
    buyers = buyer_history(open_store(spark, source)["invoice"])
    # Last purchases add 0 new buyers, but extend the month range to the end of the data.
    purchase_events = [
        struct(
            truncate_to_month(date_col).alias("sale_month"), lit(n_new).alias("n_new")
        )
        for date_col, n_new in (("first_purchase", 1), ("last_purchase", 0))
    ]
    new_buyer_counts = (
        buyers.select(inline(array(*purchase_events)))
        .groupBy("sale_month")
        .agg(*sum_columns("n_new"))
    )
    running_total = F.sum("n_new").over(Window.orderBy("sale_month"))
    return fill_missing_months(new_buyer_counts, "sale_month").withColumn(
        "n_total", running_total
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return retention and spend for each monthly cohort, by months since first purchase."""
    invoices = open_store(spark, source)["invoice"]
    # With one row per buyer and month, the number of months bounds both window partitions below.
    monthly_spend = invoices.groupBy(
        "customer_id", truncate_to_month("invoice_date").alias("sale_month")
    )
    monthly_spend = monthly_spend.agg(F.sum("total").alias("billed"))
    months_since = (
        months_between("sale_month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        monthly_spend.withColumn(
            "cohort_month", F.min("sale_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("n_active"), *sum_columns("billed"))
        # Every member is active in the cohort's first month, so the maximum is the cohort size.
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_month"))
        )
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "n_active",
            percent("n_active", "cohort_size").alias("retention_pct"),
            as_double("billed"),
        )
    )
