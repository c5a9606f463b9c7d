"""Deduplicate customer accounts and double-submitted invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from spinledger.functions.numbers import or_zero
from spinledger.jobs.running import run_concurrently, start_job
from spinledger.operators.profiling import find_duplicates
from spinledger.operators.skew import attach
from spinledger.operators.stacking import union_by_name
from spinledger.sources.outputs import Location
from spinledger.sources.store import Source


def duplicate_cleanup(
    spark: SparkSession, source: Source, output: Location = None
) -> DataFrame:
    """Write deduplicated customer and invoice tables, and return a summary per customer.

    Accounts that differ only by id are merged into the one with the lowest id, and their invoices
    are reassigned to it. An invoice without lines is then removed if a duplicate has lines or a
    lower id. Invoices with lines were charged and are always kept. ``merged_accounts`` and
    ``removed_invoices`` record the two steps. Rerunning on the deduplicated tables is a no-op.
    """
    store, output_folder = start_job(
        spark, source, output, ["store_customer", "invoice", "invoice_line"]
    )
    accounts = store["store_customer"]
    invoices = store["invoice"]

    merged_accounts = output_folder.publish(
        "merged_accounts", _find_duplicate_accounts(accounts)
    )
    remapped_invoices = (
        invoices.join(merged_accounts, "customer_id", "left")
        .withColumn("customer_id", coalesce("kept_id", "customer_id"))
        .select(*invoices.columns)
    )
    removed_invoices = output_folder.publish(
        "removed_invoices",
        _find_duplicate_invoices(remapped_invoices, store["invoice_line"]),
    )
    outputs = {
        "store_customer.parquet": accounts.join(
            merged_accounts, "customer_id", "left_anti"
        ),
        "invoice.parquet": remapped_invoices.join(
            removed_invoices, "invoice_id", "left_anti"
        ),
    }
    published = run_concurrently(
        spark, lambda name: output_folder.publish(name, outputs[name]), outputs
    )
    return _summarise_cleanup(*published, merged_accounts, removed_invoices)


def _find_duplicate_accounts(accounts: DataFrame) -> DataFrame:
    dedup_cols = accounts.drop("customer_id").columns
    candidates = attach(
        accounts,
        find_duplicates(accounts, dedup_cols, "customer_id"),
        dedup_cols,
        "inner",
    )
    duplicates = candidates.filter(col("customer_id") != col("first_id"))
    return duplicates.select("customer_id", col("first_id").alias("kept_id"))


def _find_duplicate_invoices(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    dedup_cols = invoices.drop("invoice_id").columns
    non_empty_ids = lines.select("invoice_id", lit(False).alias("is_empty")).distinct()
    flagged_invoices = invoices.join(non_empty_ids, "invoice_id", "left").fillna(
        True, "is_empty"
    )
    # Keep each duplicate group's first invoice by (is_empty, invoice_id), even if it has no lines.
    originals = (
        flagged_invoices.groupBy(*dedup_cols)
        .agg(
            F.min(struct("is_empty", "invoice_id")).alias("original"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    candidates = attach(
        flagged_invoices.filter("is_empty"), originals, dedup_cols, "inner"
    )
    return candidates.filter("invoice_id != original.invoice_id").select(
        *invoices.columns
    )


def _summarise_cleanup(
    accounts: DataFrame,
    invoices: DataFrame,
    merged_accounts: DataFrame,
    removed_invoices: DataFrame,
) -> DataFrame:
    dfs = [
        accounts.select("customer_id", lit(1).alias("account")),
        merged_accounts.select(
            col("kept_id").alias("customer_id"), lit(1).alias("account")
        ),
        invoices.select("customer_id", col("total").alias("kept")),
        removed_invoices.select("customer_id", col("total").alias("removed")),
    ]
    return (
        union_by_name(dfs)
        .groupBy("customer_id")
        .agg(
            count("account").alias("n_accounts"),
            count("kept").alias("n_invoices"),
            or_zero(F.sum("kept")).cast("double").alias("billed"),
            count("removed").alias("n_removed"),
            or_zero(F.sum("removed")).cast("double").alias("removed_billed"),
        )
    )
