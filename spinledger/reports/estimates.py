"""Approximate dashboard metrics computed from sketches.

Sketches are fixed-size and mergeable across tasks, so these reports shuffle a few kilobytes per
group where an exact aggregation would shuffle every distinct value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    year,
)

from spinledger.functions.dates import truncate_to_month
from spinledger.functions.numbers import sum_columns
from spinledger.operators.stacking import union_by_name
from spinledger.plans.sales import billing_location, invoiced_lines
from spinledger.sources.store import Source, open_store

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Frequent-item sketches are large, so pre-merge them in this many salt buckets per country.
_MERGE_BUCKETS = 256


def approx_active_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct buyers and tracks per billing country, by month and for all time.

    The all-time row has a null month. It merges the monthly sketches instead of recounting.
    """
    store = open_store(spark, source)
    group_keys = [
        *billing_location("country"),
        truncate_to_month("invoice_date").alias("sale_month"),
    ]
    buyer_sketches = store["invoice"].groupBy(*group_keys)
    buyer_sketches = buyer_sketches.agg(
        count("*").alias("n_invoices"),
        hll_sketch_agg("customer_id", _HLL_PRECISION_BITS).alias("buyers"),
    )
    track_sketches = invoiced_lines(store).groupBy(*group_keys)
    track_sketches = track_sketches.agg(
        hll_sketch_agg("track_id", _HLL_PRECISION_BITS).alias("tracks")
    )
    return (
        union_by_name([buyer_sketches, track_sketches])
        .groupingSets([["country", "sale_month"], ["country"]], "country", "sale_month")
        .agg(
            *sum_columns("n_invoices"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("est_buyers"),
            hll_sketch_estimate(hll_union_agg("tracks")).alias("est_tracks"),
        )
    )


def approx_order_value_quantiles(
    spark: SparkSession,
    source: Source,
    *,
    percentiles: Sequence[int] = (25, 50, 90, 99),
) -> DataFrame:
    """Estimate order value percentiles per billing country and year, to show what a mean would hide.

    Each value is an actual invoice total whose rank is within 0.05% of the requested percentile.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("total").cast("double"), probabilities, _QUANTILE_ACCURACY
    )
    return (
        open_store(spark, source)["invoice"]
        .groupBy(*billing_location("country"), year("invoice_date").alias("sale_year"))
        .agg(count("*").alias("n_invoices"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p}": col("quantiles")[index] for index, p in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def approx_best_sellers(
    spark: SparkSession, source: Source, *, one_in: int = 1000
) -> DataFrame:
    """Find tracks on at least ``1 / one_in`` of a billing country's lines, with estimated counts.

    The sketch is sized to keep the count error below 25% of that threshold. Filtering at 75% of
    the threshold returns every track that reaches it, and none below 50% of it.
    """
    # A sketch tracking m items has a count error of at most 3.5 / (4m / 3) of its input rows.
    max_items_tracked = lit(11 * one_in)
    salt = pmod(spark_partition_id(), lit(_MERGE_BUCKETS))
    partial_sketches = (
        invoiced_lines(open_store(spark, source))
        .select(*billing_location("country"), "track_id", salt.alias("lane"))
        .groupBy("country", "lane")
        .agg(
            count("*").alias("country_lines"),
            call_function(
                "approx_top_k_accumulate", col("track_id"), max_items_tracked
            ).alias("sketch"),
        )
    )
    country_sketches = partial_sketches.groupBy("country").agg(
        *sum_columns("country_lines"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    top_tracks = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    return (
        country_sketches.select("country", "country_lines", inline(top_tracks))
        .filter(col("count") * 4 * one_in >= col("country_lines") * 3)
        .select(
            "country",
            col("item").alias("track_id"),
            "country_lines",
            col("count").alias("est_lines"),
        )
    )
