"""Sessionization of purchases into activity periods (spells), to track churn and reactivation."""

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spinledger.functions.dates import time_bucket
from spinledger.functions.numbers import as_double, sum_columns
from spinledger.operators.timelines import merge_intervals
from spinledger.plans.buyers import invoice_totals, purchase_span
from spinledger.sources import files
from spinledger.sources.outputs import Location
from spinledger.sources.store import Source
from spinledger.sources.upserts import AppendTable
from spinledger.streaming.runner import FILES_PER_BATCH, StreamJob

_JOB_NAME = "live_spell_pieces_{}d"
_SPELL_SCHEMA = (
    "customer_id long, first_purchase timestamp_ntz, last_purchase timestamp_ntz, "
    "n_invoices long, billed decimal(38, 2)"
)


def stream_customer_spells(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    *,
    gap_days: int = 90,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Update each customer's spells as invoices arrive; a gap of over ``gap_days`` ends a spell.

    A late invoice may extend a spell or merge two. A day's customers are spread across the whole ID
    range, so a batch does not look up their existing spells. It appends partial spells built from
    its own invoices, which are merged during compaction and by ``read_customer_spells``.
    """
    job_name = _JOB_NAME.format(gap_days)
    job = StreamJob(
        spark, source, output, job_name, ["invoice"], files_per_batch, every
    )
    table = _open_spells_table(spark, job.home, gap_days)

    def write_batch(invoices: DataFrame, batch_id: int) -> None:
        table.upsert(_build_spells(invoices, gap_days), batch_id)

    job.for_each_batch(job.stream("invoice"), write_batch)
    return table.read().withColumn("billed", as_double("billed"))


def read_customer_spells(
    spark: SparkSession, output: Location, gap_days: int = 90
) -> DataFrame:
    """Read the current spells written by ``stream_customer_spells``, even while it is running."""
    job_dir = files.join_path(os.fspath(output), _JOB_NAME.format(gap_days))
    if not files.exists(spark, job_dir):
        raise FileNotFoundError(job_dir)
    return (
        _open_spells_table(spark, job_dir, gap_days)
        .read()
        .withColumn("billed", as_double("billed"))
    )


def _open_spells_table(spark: SparkSession, job_dir: str, gap_days: int) -> AppendTable:
    schema = StructType.fromDDL(_SPELL_SCHEMA)
    path = files.join_path(job_dir, "result")
    return AppendTable(spark, path, schema, partial(_merge_spells, gap_days=gap_days))


def _build_spells(invoices: DataFrame, gap_days: int) -> DataFrame:
    """Build spells from invoices, pre-aggregating by customer and ``gap_days`` time bucket.

    A customer's invoices in one bucket always belong to the same spell. Pre-aggregating them
    leaves at most one row per bucket, even for the most active customer.
    """
    by_bucket = invoices.groupBy("customer_id", time_bucket("invoice_date", gap_days))
    return _merge_spells(by_bucket.agg(*purchase_span(), *invoice_totals()), gap_days)


def _merge_spells(pieces: DataFrame, gap_days: int) -> DataFrame:
    totals = sum_columns("n_invoices", "billed")
    return merge_intervals(
        pieces, "customer_id", "first_purchase", "last_purchase", gap_days, totals
    )
