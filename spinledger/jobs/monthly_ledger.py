"""An incrementally updated table of monthly sales per country."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, sort_array, struct

from spinledger.functions.dates import truncate_to_month
from spinledger.functions.numbers import as_double, sum_columns
from spinledger.jobs.running import start_job
from spinledger.plans.buyers import invoice_totals
from spinledger.plans.sales import billing_location
from spinledger.sources.outputs import Location
from spinledger.sources.scratch import materialise
from spinledger.sources.store import Source
from spinledger.sources.upserts import UpsertTable

_KEY_COLUMNS = ("country", "sale_month")
_TOTAL_COLUMNS = ("n_invoices", "billed", "last_posted")


def monthly_sales_upsert(
    spark: SparkSession, source: Source, output: Location = None
) -> DataFrame:
    """Upsert newly posted invoices into the monthly sales per country table and return it.

    Invoices are batched by year of ``posted_date`` and merged oldest first, so a late-arriving
    invoice updates a month written by an earlier batch. Each row tracks every batch's contribution
    in ``by_year``. A rerun therefore merges only the years with new invoices, however old, and
    never double-counts. The job fails if a year's invoice count has decreased, but archiving an
    entire year is allowed.
    """
    store, output_folder = start_job(spark, source, output, ["invoice"])
    invoices = store["invoice"].withColumn("year", F.year("posted_date"))
    schema = _aggregate_by_month(_aggregate_batch_totals(invoices)).schema
    table = UpsertTable(
        spark, output_folder.claim("monthly_sales"), schema, _KEY_COLUMNS, max_folders=1
    )

    if years := _find_years_with_new_invoices(invoices, table.read()):
        # Materialise the totals so that all pending batches share one scan of the invoices.
        is_pending = (col("posted_date") >= date(years[0], 1, 1)) & col("year").isin(
            years
        )
        pending = materialise(_aggregate_batch_totals(invoices.filter(is_pending)))
        for year in years:
            table.merge(
                _aggregate_by_month(pending.filter(col("year") == year)),
                table.next_batch(),
                _merge_monthly_totals,
            )
    return table.read().withColumn("billed", as_double("billed")).drop("by_year")


def _find_years_with_new_invoices(invoices: DataFrame, target: DataFrame) -> list[int]:
    source_counts = dict(invoices.groupBy("year").count().collect())
    target_counts = dict(
        target.select(inline("by_year")).groupBy("year").sum("n_invoices").collect()
    )
    if incomplete_years := sorted(
        year for year, n in source_counts.items() if n < target_counts.get(year, 0)
    ):
        raise ValueError(
            f"fewer invoices are posted in {incomplete_years} than have been merged already"
        )
    return sorted(
        year for year, n in source_counts.items() if n > target_counts.get(year, 0)
    )


def _aggregate_batch_totals(invoices: DataFrame) -> DataFrame:
    return invoices.groupBy(
        "year",
        *billing_location("country"),
        truncate_to_month("invoice_date").alias("sale_month"),
    ).agg(*invoice_totals(), F.max("posted_date").alias("last_posted"))


def _aggregate_by_month(batch_totals: DataFrame) -> DataFrame:
    return batch_totals.groupBy(*_KEY_COLUMNS).agg(
        *sum_columns("n_invoices", "billed"),
        F.max("last_posted").alias("last_posted"),
        sort_array(collect_list(struct("year", *_TOTAL_COLUMNS))).alias("by_year"),
    )


def _merge_monthly_totals(months: DataFrame) -> DataFrame:
    """Re-aggregate from the latest totals per key and year, i.e. those with the most invoices."""
    versions = months.select(*_KEY_COLUMNS, inline("by_year"))
    latest = versions.groupBy(*_KEY_COLUMNS, "year").agg(
        F.max(struct(*_TOTAL_COLUMNS)).alias("totals")
    )
    return _aggregate_by_month(latest.select(*_KEY_COLUMNS, "year", "totals.*"))
