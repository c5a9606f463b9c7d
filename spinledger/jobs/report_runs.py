"""Whole sets of reports in one run, from the source tables to one written result each."""

import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from spinledger.jobs.running import run_concurrently, start_job
from spinledger.operators.stacking import union_by_name
from spinledger.plans.sharing import SharingStore
from spinledger.reports import (
    affinity,
    customers,
    genres,
    geography,
    loyalty,
    products,
    quality,
    retention,
)
from spinledger.sources.outputs import Location
from spinledger.sources.schemas import DATABASE_TABLES
from spinledger.sources.store import Source

Report = Callable[[SparkSession, Source], DataFrame]

OBJECTIVE_REPORTS: tuple[Report, ...] = (
    quality.null_counts,
    products.top_tracks,
    geography.customers_by_city,
    geography.customers_by_country,
    geography.country_count,
    geography.billing_by_location,
    customers.top_customers_per_country,
    customers.customer_track_units,
    customers.customer_order_stats,
    retention.churn_rate,
    genres.genre_share_artists,
    customers.multi_genre_customers,
    genres.genre_rank,
    retention.inactive_customers,
)

SUBJECTIVE_REPORTS: tuple[Report, ...] = (
    genres.albums_to_promote,
    genres.genre_revenue_abroad,
    loyalty.tenure_segments,
    affinity.basket_genres,
    affinity.basket_albums,
    affinity.basket_artists,
    retention.churn_by_country,
    retention.churn_by_city,
    retention.churn_by_state,
    geography.country_order_stats,
    customers.customer_spend_by_date,
    geography.country_purchase_summary,
    customers.distinct_tracks_per_customer,
)


def objective_report_run(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    *,
    run_id: str | None = None
) -> DataFrame:
    """Write the reports that state the facts: data quality, customers, billing, best sellers.

    Give a ``run_id``, such as the date, and a restart skips the reports that this run completed.
    """
    return run_reports(
        spark, source, output, OBJECTIVE_REPORTS, DATABASE_TABLES, run_id
    )


def subjective_report_run(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    *,
    run_id: str | None = None
) -> DataFrame:
    """Write the reports that inform decisions on promotion, loyalty, affinity, regions and risk.

    Give a ``run_id``, such as the date, and a restart skips the reports that this run completed.
    """
    reads = [table for table in DATABASE_TABLES if table != "employee"]
    return run_reports(spark, source, output, SUBJECTIVE_REPORTS, reads, run_id)


def run_reports(
    spark: SparkSession,
    source: Source,
    output: Location,
    reports: Sequence[Report],
    reads: Sequence[str],
    run_id: str | None = None,
) -> DataFrame:
    """Write each report in full under its name, and return ``report, n_rows`` as written.

    Reports run side by side and compute the aggregates they have in common only once. Every result
    replaces whatever another run left of it, complete or not.
    """
    store, folder = start_job(spark, source, output, reads)
    sharing = SharingStore(store, reads)
    this_run = run_id or uuid.uuid4().hex
    builders = {report.__name__: partial(report, spark, sharing) for report in reports}

    def write(name: str) -> DataFrame:
        written = folder.publish_once(name, builders[name], this_run)
        return written.agg(lit(name).alias("report"), count("*").alias("n_rows"))

    return union_by_name(run_concurrently(spark, write, builders))
