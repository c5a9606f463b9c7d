"""Quarterly SCD Type 2 history of each customer's marketing segment and activity status."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    isnull,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    trunc,
)

from spinledger.functions.dates import truncate_to_day, full_months_between
from spinledger.jobs.running import start_job
from spinledger.plans.buyers import (
    invoice_totals,
    purchase_span,
    quadrant,
    quadrant_totals,
)
from spinledger.sources.outputs import Location
from spinledger.sources.scratch import materialise
from spinledger.sources.store import Source
from spinledger.sources.upserts import UpsertTable


def customer_segment_history(
    spark: SparkSession, source: Source, output: Location = None
) -> DataFrame:
    """Update the customer segment history and return one row per run of unchanged quarters.

    Each quarter with invoices gets a snapshot based on all invoices up to its end. A row is valid
    from the day after the quarter in which the customer's ``quadrant`` changed, or in which they
    stopped or resumed buying (``active``), until ``valid_to``. A late-arriving invoice shifts the
    means and so can change any customer's history. The job therefore recomputes all snapshots from
    quarterly totals, and upserts only the customers whose history changed, in one atomic batch.
    """
    store, output_dir = start_job(spark, source, output, ["invoice"])
    current = _build_segment_runs(_build_quarterly_snapshots(store["invoice"]))
    table = UpsertTable(
        spark, output_dir.claim("segment_history"), current.schema, ["customer_id"]
    )

    stored = table.read().withColumnRenamed("runs", "stored_runs")
    changed = materialise(
        current.join(stored, "customer_id", "full")
        .withColumn("runs", coalesce("runs", array()))
        .filter(~col("runs").eqNullSafe(col("stored_runs")))
        .drop("stored_runs")
    )
    if not changed.isEmpty():
        table.upsert(changed, table.next_batch())
    return table.read().select("customer_id", inline("runs"))


def _build_quarterly_snapshots(invoices: DataFrame) -> DataFrame:
    """Return ``customer_id, closing, quadrant, active`` per quarter since a customer's first."""
    customer_window = Window.partitionBy("customer_id").orderBy("quarter")
    cumulative_metrics = materialise(
        invoices.groupBy(
            "customer_id",
            trunc(truncate_to_day("invoice_date"), "quarter").alias("quarter"),
        )
        .agg(*purchase_span(), *invoice_totals())
        .withColumn("first_purchase", F.min("first_purchase").over(customer_window))
        .select(
            "customer_id",
            "quarter",
            full_months_between("first_purchase", "last_purchase").alias(
                "tenure_months"
            ),
            F.sum("billed").over(customer_window).alias("billed"),
            lead("quarter").over(customer_window).alias("next_active"),
        )
    )
    # Forward-fill the metrics until the customer's next active quarter. The list of quarters is
    # bounded by the calendar, so it is safe to collect.
    quarters = cumulative_metrics.agg(collect_set("quarter")).first()[0]
    snapshot_quarter = col("closing")
    snapshots = (
        cumulative_metrics.withColumn(
            "closing", explode(lit(quarters).cast("array<date>"))
        )
        .filter(snapshot_quarter >= col("quarter"))
        .filter(isnull("next_active") | (snapshot_quarter < col("next_active")))
    )
    totals = snapshots.groupBy("closing").agg(quadrant_totals().alias("totals"))
    return snapshots.join(broadcast(totals), "closing").select(
        "customer_id",
        "closing",
        quadrant("totals").alias("quadrant"),
        (snapshot_quarter == col("quarter")).alias("active"),
    )


def _build_segment_runs(snapshots: DataFrame) -> DataFrame:
    """Collect each customer's ``runs`` into one row, so that an upsert also drops stale runs."""
    customer_window = Window.partitionBy("customer_id").orderBy("closing")
    state = struct("quadrant", "active")
    run = struct("valid_from", "valid_to", "quadrant", "active")
    return (
        snapshots.withColumn(
            "is_change", ~state.eqNullSafe(lag(state).over(customer_window))
        )
        .filter("is_change")
        .withColumn("valid_from", add_months("closing", 3))
        .withColumn("valid_to", lead("valid_from").over(customer_window))
        .groupBy("customer_id")
        .agg(sort_array(collect_list(run)).alias("runs"))
    )
