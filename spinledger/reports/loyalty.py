"""Customer tenure and lifetime value reports.

*Tenure* is the number of whole months from a buyer's first invoice to their last.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from spinledger.functions.numbers import (
    is_above_mean,
    as_double,
    or_zero,
    percent,
    safe_divide,
    sum_columns,
)
from spinledger.plans.buyers import (
    active_buyers,
    buyer_history,
    months_before_latest,
    with_quadrant,
)
from spinledger.plans.sales import invoice_contents
from spinledger.settings import INACTIVE_MONTHS
from spinledger.sources.store import Source, Store, open_store

# Segment labels for buyers whose tenure is above the mean, and for the rest.
LONG_TERM = "Long-term Customer"
SHORT_TERM = "Short-term Customer"


def tenure_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Return line-weighted spend and units for long-term and short-term customers.

    Only invoices with lines are included, and each invoice total is counted once per line.
    ``tenure_habits`` counts every invoice once.
    """
    buyers = buyer_history(
        invoice_contents(open_store(spark, source), "inner"),
        F.sum(col("total") * col("n_lines")).alias("spend"),
        *sum_columns("units"),
    )
    segments = _aggregate_by_tenure_segment(buyers, "spend", "units")
    return segments.select("segment", as_double("spend"), "units", "n_customers")


def tenure_habits(spark: SparkSession, source: Source) -> DataFrame:
    """Return purchase frequency, basket size and spend for long-term and short-term customers."""
    buyers = buyer_history(
        invoice_contents(open_store(spark, source), "left"), *sum_columns("units")
    )
    return _aggregate_by_tenure_segment(buyers, "n_invoices", "units", "billed").select(
        "segment",
        "n_customers",
        safe_divide("n_invoices", "n_customers").alias("invoices_per_customer"),
        safe_divide(or_zero("units"), "n_invoices").alias("units_per_invoice"),
        as_double("billed"),
        safe_divide("billed", "n_customers").alias("billed_per_customer"),
    )


def tenure_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the buyer count and amount billed for each tenure length."""
    tenure_totals = _aggregate_by_tenure(
        buyer_history(open_store(spark, source)["invoice"]), "billed"
    )
    return tenure_totals.withColumn("billed", as_double("billed"))


def _aggregate_by_tenure(buyers: DataFrame, *measures: str) -> DataFrame:
    agg_exprs = [count("*").alias("n_customers"), *sum_columns(*measures)]
    return buyers.groupBy("tenure_months").agg(*agg_exprs)


def _aggregate_by_tenure_segment(buyers: DataFrame, *measures: str) -> DataFrame:
    """Sum the measures per tenure segment.

    Buyers are pre-aggregated to one row per month of tenure. The mean is computed from that small
    result, so the invoices are scanned only once.
    """
    tenure_totals = _aggregate_by_tenure(buyers, *measures)
    global_window = Window.partitionBy()
    is_long_term = is_above_mean(
        "tenure_months",
        F.sum(col("tenure_months") * col("n_customers")).over(global_window),
        F.sum("n_customers").over(global_window),
    )
    return (
        tenure_totals.withColumn(
            "segment", when(is_long_term, LONG_TERM).otherwise(SHORT_TERM)
        )
        .groupBy("segment")
        .agg(*sum_columns("n_customers", *measures))
    )


def value_quadrants(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each buyer a marketing segment based on whether tenure and spend are above the mean.

    The segment is ``loyal high-value`` if both are, ``high potential`` if only spend is,
    ``at-risk`` if only tenure is and ``low ROI`` if neither is.
    """
    buyers = _buyers_with_quadrant(open_store(spark, source))
    return buyers.select(
        "customer_id", "tenure_months", as_double("billed"), "quadrant"
    )


def lifetime_value(
    spark: SparkSession, source: Source, *, horizon_months: int = 12
) -> DataFrame:
    """Estimate each buyer's lifetime value, along with the mean for their segment.

    The estimate is spend to date plus ``horizon_months`` at the same run rate, treating a tenure of
    0 as one month. See ``lifetime_value_prediction`` for a model-based forecast.
    """
    projected_spend = safe_divide(
        col("billed") * horizon_months, greatest("tenure_months", lit(1))
    )
    buyer_values = _buyers_with_quadrant(open_store(spark, source)).select(
        "customer_id",
        "quadrant",
        as_double("billed"),
        (col("billed") + projected_spend).alias("lifetime_value"),
    )
    quadrant_means = buyer_values.groupBy("quadrant").agg(
        avg("lifetime_value").alias("quadrant_avg_value")
    )
    with_means = buyer_values.join(broadcast(quadrant_means), "quadrant")
    return with_means.select(*buyer_values.columns, "quadrant_avg_value")


def quadrant_lapse_rate(
    spark: SparkSession, source: Source, *, inactive_months: int = INACTIVE_MONTHS
) -> DataFrame:
    """Return the number, share and prior spend of lapsed buyers in each marketing segment.

    Segments are those of ``value_quadrants`` as of ``inactive_months`` before the latest invoice,
    so later activity does not leak into a buyer's segment.
    """
    store = open_store(spark, source)
    is_within_cutoff = col("invoice_date") <= months_before_latest(
        store, inactive_months
    )
    retained_buyers = active_buyers(store, inactive_months).withColumn(
        "returned", lit(True)
    )
    has_lapsed = isnull("returned")
    lapsed_billed = when(has_lapsed, col("billed"))
    return (
        with_quadrant(buyer_history(store["invoice"].filter(is_within_cutoff)))
        .join(retained_buyers, "customer_id", "left")
        .groupBy("quadrant")
        .agg(
            count("*").alias("n_customers"),
            count_if(has_lapsed).alias("n_lapsed"),
            percent(count_if(has_lapsed), count("*")).alias("lapse_pct"),
            F.sum("billed").cast("double").alias("billed"),
            or_zero(F.sum(lapsed_billed)).cast("double").alias("lapsed_billed"),
        )
    )


def _buyers_with_quadrant(store: Store) -> DataFrame:
    return with_quadrant(buyer_history(store["invoice"]))
