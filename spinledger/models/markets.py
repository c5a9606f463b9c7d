"""Change-point detection and forecasting for each market's monthly billing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
)

from spinledger.functions.dates import truncate_to_month
from spinledger.functions.numbers import as_double, or_zero, sum_columns
from spinledger.operators.change_points import with_trend_segments, with_seasonality
from spinledger.operators.skew import attach
from spinledger.operators.smoothing import reconcile_forecasts, smoothing_forecast
from spinledger.operators.stacking import union_by_name
from spinledger.operators.timelines import fill_missing_months
from spinledger.plans.sales import billing_location
from spinledger.sources.scratch import cleans_up, materialise
from spinledger.sources.store import Source, Store, open_store


@cleans_up
def market_turning_points(
    spark: SparkSession, source: Source, *, min_months: int = 6
) -> DataFrame:
    """Decompose each country's monthly billing into seasonality and linear trend segments.

    A turning point is the start of a new segment. The series is seasonally adjusted first, so a
    strong December does not count as one. Each segment spans at least ``min_months`` and must explain
    more than the series' noise could. The segmentation with the lowest ``cost`` is selected.
    """
    monthly = _monthly_billing(open_store(spark, source))
    month_range = [monthly.agg(agg_fn("month")).scalar() for agg_fn in (F.min, F.max)]
    series = with_seasonality(
        fill_missing_months(monthly, "month", ["country"], month_range),
        ["country"],
        "billed",
    )
    series = series.withColumn("billed", as_double("billed"))
    series = series.withColumn("adjusted", col("billed") - col("seasonal"))
    segmented = with_trend_segments(series, ["country"], "adjusted", min_months)
    return segmented.drop("adjusted").withColumnRenamed("month", "sale_month")


@cleans_up
def sales_forecast(
    spark: SparkSession,
    source: Source,
    *,
    last_origin: date = date(2021, 1, 1),
    n_origins: int = 5,
    horizon_months: int = 3,
) -> DataFrame:
    """Forecast monthly billing per country and overall, with rolling-origin backtests.

    Forecasts start at the month of ``last_origin`` and at earlier origins ``horizon_months`` apart.
    Each is fitted only on invoices before its origin and is returned alongside actual billing.
    Every country with a prior invoice is forecast; small ones use the store-wide seasonality.
    Country forecasts sum to the ``all`` scope, whose actual billing also includes new countries.
    """
    if n_origins < 1 or horizon_months < 1:
        raise ValueError("a forecast needs at least one origin and one month")
    monthly = _monthly_billing(open_store(spark, source))
    latest_origin = lit(last_origin.replace(day=1))
    origins = [add_months(latest_origin, -horizon_months * n) for n in range(n_origins)]
    history = monthly.withColumn("origin", explode(array(*origins))).filter(
        "month < origin"
    )

    overall = _collect_series(history, ["origin"]).withColumn(
        "fit", smoothing_forecast("values", horizon_months)
    )
    overall = materialise(overall.drop("values"))
    seasonality = overall.select("origin", "fit.season")
    countries = attach(
        _collect_series(history, ["origin", "country"]), seasonality, ["origin"]
    )
    countries = countries.withColumn(
        "fit", smoothing_forecast("values", horizon_months, "season")
    )
    country_forecasts = materialise(
        _explode_forecasts(countries, ["origin", "country"])
    )

    # Round to whole cents so that the forecasts sum exactly.
    rounded_forecast = col("forecast").cast("decimal(28, 2)")
    forecasts = reconcile_forecasts(
        country_forecasts, _explode_forecasts(overall, ["origin"]), ["origin", "month"]
    )
    forecasts = forecasts.withColumn("forecast", rounded_forecast)

    def with_actuals(scope: str, *keys: str) -> DataFrame:
        forecast = forecasts.groupBy("origin", *keys).agg(*sum_columns("forecast"))
        actual = monthly.groupBy(*keys).agg(*sum_columns("billed"))
        return attach(forecast, actual, keys).withColumn("scope", lit(scope))

    scopes = [with_actuals("country", "country", "month"), with_actuals("all", "month")]
    return union_by_name(scopes).select(
        "origin",
        "scope",
        "country",
        col("month").alias("sale_month"),
        or_zero("billed").cast("double").alias("actual_billed"),
        col("forecast").cast("double").alias("forecast_billed"),
    )


def _monthly_billing(store: Store) -> DataFrame:
    """Aggregate invoices to ``country, month, billed``. This is the only step that scans invoices."""
    group_cols = [
        *billing_location("country"),
        truncate_to_month("invoice_date").alias("month"),
    ]
    return materialise(
        store["invoice"].groupBy(*group_cols).agg(F.sum("total").alias("billed"))
    )


def _collect_series(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each series into a ``values`` array, from its first month to the one before its origin."""
    totals = history.groupBy(*keys, "month").agg(*sum_columns("billed"))
    filled = fill_missing_months(totals, "month", keys, [add_months("origin", -1)])
    sorted_months = sort_array(collect_list(struct("month", as_double("billed"))))
    return filled.groupBy(*keys).agg(sorted_months["billed"].alias("values"))


def _explode_forecasts(fitted: DataFrame, keys: Sequence[str]) -> DataFrame:
    forecasts = posexplode("fit.forecasts").alias("n", "forecast")
    exploded = fitted.select(*keys, "fit.variance", forecasts)
    return exploded.withColumn("month", add_months("origin", col("n"))).drop("n")
