"""Customer audience segments for marketing promotions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    median,
    months_between,
    when,
)

from spinledger.functions.dates import truncate_to_month
from spinledger.functions.numbers import as_double, is_finite, sum_columns
from spinledger.jobs.running import run_concurrently, start_job
from spinledger.operators.stacking import union_by_name
from spinledger.plans.buyers import buyer_history, months_before_latest, with_quadrant
from spinledger.plans.events import select_events
from spinledger.plans.sales import billing_location
from spinledger.settings import INACTIVE_MONTHS
from spinledger.sources.outputs import Location
from spinledger.sources.scratch import cleans_up, materialise
from spinledger.sources.store import Source, Store

AUDIENCES = ("loyalty", "stagnant_market", "lower_income")


def marketing_audiences(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    *,
    inactive_months: int = INACTIVE_MONTHS,
) -> DataFrame:
    """Write an audience table for each of three promotions, excluding unsubscribed customers.

    ``loyalty`` targets buyers with above-average spend and at most average tenure. The other two
    are win-back audiences of inactive buyers: ``stagnant_market`` covers countries whose revenue in
    the last twelve months did not exceed the previous twelve, and ``lower_income`` covers countries
    with below-median income. Each audience is written to ``audience_<name>``, and a customer may
    belong to several. Members who have ever unsubscribed are written to ``suppressed`` instead.
    Returns the union of all four tables.
    """
    input_tables = ["store_customer", "invoice", "country_indicator", "campaign_event"]
    store, output_folder = start_job(spark, source, output, input_tables)
    members = _members(store, inactive_months)
    subscribed = members.filter(~col("suppressed"))
    outputs = {
        f"audience_{name}": subscribed.filter(col("audience") == name)
        for name in AUDIENCES
    }
    outputs["suppressed"] = members.filter("suppressed")
    return union_by_name(
        run_concurrently(
            spark, lambda name: output_folder.publish(name, outputs[name]), outputs
        )
    )


@cleans_up
def _members(store: Store, inactive_months: int) -> DataFrame:
    is_inactive = col("last_purchase") <= months_before_latest(store, inactive_months)
    conditions = (
        col("quadrant") == "high potential",
        is_inactive & isnotnull("country") & isnull("is_growing"),
        is_inactive & col("has_lower_income"),
    )
    audiences = array_compact(array(*map(when, conditions, AUDIENCES)))
    unsubscribed = select_events(store["campaign_event"], "unsubscribe").select(
        "customer_id"
    )
    growing_countries = _get_growing_countries(store).select(
        "country", _true_column("is_growing")
    )
    lower_income_countries = _get_lower_income_countries(store).select(
        "country", _true_column("has_lower_income")
    )
    return (
        with_quadrant(materialise(buyer_history(store["invoice"])))
        .join(store["store_customer"].select("customer_id", "country"), "customer_id")
        .join(
            unsubscribed.distinct().select("*", _true_column("has_unsubscribed")),
            "customer_id",
            "left",
        )
        .join(growing_countries, "country", "left")
        .join(lower_income_countries, "country", "left")
        .select(
            explode(audiences).alias("audience"),
            "customer_id",
            "country",
            as_double("billed"),
            isnotnull("has_unsubscribed").alias("suppressed"),
        )
    )


def _get_growing_countries(store: Store) -> DataFrame:
    group_cols = [
        *billing_location("country"),
        truncate_to_month("invoice_date").alias("month"),
    ]
    monthly_sales = materialise(
        store["invoice"].groupBy(*group_cols).agg(*sum_columns("total"))
    )
    months_ago, total = col("age"), col("total")
    return (
        monthly_sales.withColumn(
            "age", months_between(monthly_sales.agg(F.max("month")).scalar(), "month")
        )
        .groupBy("country")
        .agg(
            F.sum(when(months_ago < 12, total).when(months_ago < 24, -total)).alias(
                "growth"
            )
        )
        .filter(col("growth") > 0)
    )


def _get_lower_income_countries(store: Store) -> DataFrame:
    valid_incomes = store["country_indicator"].filter(is_finite("income"))
    return valid_incomes.filter(
        col("income") < valid_incomes.agg(median("income")).scalar()
    )


def _true_column(name: str) -> Column:
    return lit(True).alias(name)
