"""Streaming billing and revenue aggregations."""

from pyspark.sql import DataFrame, SparkSession

from spinledger.functions.dates import truncate_to_month
from spinledger.functions.numbers import as_double, sum_columns
from spinledger.operators.lookups import build_range_filter
from spinledger.plans.buyers import invoice_totals
from spinledger.plans.sales import billing_location, track_sales
from spinledger.sources.outputs import Location
from spinledger.sources.store import Source
from spinledger.streaming.runner import FILES_PER_BATCH, StreamJob


def stream_billing_by_location(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update monthly billing totals per city, state and country as invoices arrive."""
    job = StreamJob(
        spark,
        source,
        output,
        "live_billing_by_location",
        ["invoice"],
        files_per_batch,
        every,
    )
    location_columns = ("city", "state", "country")
    totals = (
        job.stream("invoice")
        .groupBy(
            truncate_to_month("invoice_date").alias("sale_month"),
            *billing_location(*location_columns),
        )
        .agg(*invoice_totals())
    )
    return job.upsert(totals, ["sale_month", *location_columns]).withColumn(
        "billed", as_double("billed")
    )


def stream_genre_revenue(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update revenue and units per billing country and genre as invoice lines arrive.

    A line's invoice and track must exist before the line arrives. The joins run inside each
    micro-batch, where Spark can split skewed keys, and scan only invoices in the batch's ID range.
    """
    input_tables = ["invoice_line", "invoice", "track"]
    job = StreamJob(
        spark,
        source,
        output,
        "live_genre_revenue",
        input_tables,
        files_per_batch,
        every,
    )
    keys = ("country", "genre_id")

    def sum_sales(sales: DataFrame) -> DataFrame:
        return sales.groupBy(*keys).agg(*sum_columns("revenue", "units"))

    def aggregate_batch(invoice_lines: DataFrame) -> DataFrame:
        store = job.store.reopened()
        invoices = store["invoice"].filter(
            build_range_filter(invoice_lines, "invoice_id")
        )
        store = store.replace(invoice_line=invoice_lines, invoice=invoices)
        return sum_sales(track_sales(store, billing_location("country")))

    totals = job.merge(job.stream("invoice_line"), keys, aggregate_batch, sum_sales)
    return totals.withColumn("revenue", as_double("revenue"))
