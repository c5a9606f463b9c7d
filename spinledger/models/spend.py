"""Per-buyer spend prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    greatest,
    least,
    lit,
    log1p,
    signum,
    sqrt,
    try_divide,
)

from spinledger.models.features import (
    build_buyer_snapshots,
    missed_purchases,
    with_engagement,
)
from spinledger.models.regression import (
    TWEEDIE_VARIANCE_POWER,
    fit_tweedie,
    with_group_effect,
)
from spinledger.sources.scratch import materialise
from spinledger.sources.store import Source, open_store

_COUNTRY_SHRINKAGE = 1_000.0
# Prior-period invoice count at which prior spend and the model prediction get equal weight.
_CREDIBILITY_INVOICES = 200
# Cap on the log of the multiplier that the model applies to a buyer's baseline spend rate.
_MAX_LOG_MULTIPLE = 3.0


def lifetime_value_prediction(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = date(2020, 1, 1),
    horizon_months: int = 12,
) -> DataFrame:
    """Predict each existing buyer's billed amount over the horizon starting at ``cutoff``.

    The baseline is the buyer's historical spend rate. A Tweedie regression, trained one horizon
    earlier, adjusts it for recency, tenure, trend and campaign engagement, and a country effect is
    applied on top. High-volume accounts are too rare to learn from, so their predictions are
    weighted towards their own prior-period spend.
    """
    store = open_store(spark, source)
    months_back = [0, horizon_months]
    snapshots = build_buyer_snapshots(store, cutoff, horizon_months, months_back)
    snapshots = materialise(
        with_engagement(snapshots, store, cutoff, horizon_months, months_back)
    )
    train_df = snapshots.filter(col("months_back") > 0)
    current_df = snapshots.filter(col("months_back") == 0)

    baseline = _smoothed_spend_rate(current_df, horizon_months)
    target = greatest("next_billed", lit(0.0))
    score = fit_tweedie(
        train_df, _build_features(horizon_months), target, baseline
    ).score()
    expected = baseline * exp(least(score, lit(_MAX_LOG_MULTIPLE)))
    weight = F.pow(expected + 0.01, 1 - TWEEDIE_VARIANCE_POWER)
    buyers = with_group_effect(
        current_df,
        train_df,
        "country",
        surprise=(target - expected) * weight,
        evidence=(target + expected) / 2 * weight,
        doubt=_COUNTRY_SHRINKAGE,
    )

    credibility = col("prior_invoices") / (
        col("prior_invoices") + _CREDIBILITY_INVOICES
    )
    modelled = expected * exp("group_effect")
    predicted = (
        credibility * greatest("prior_billed", lit(0.0)) + (1 - credibility) * modelled
    )
    return buyers.select(
        "customer_id",
        "prior_billed",
        col("next_billed").alias("actual_billed"),
        predicted.alias("predicted_billed"),
    )


def _smoothed_spend_rate(buyers: DataFrame, horizon_months: int) -> Column:
    """Return historical spend per horizon, smoothed with priors.

    The priors are three average orders for order value and one purchase in 90 days for frequency.
    """
    billed = greatest("billed", lit(0.0))
    mean_order_value = buyers.agg(
        try_divide(F.sum(billed), F.sum("n_invoices"))
    ).first()[0]
    prior_order_value = max(round(mean_order_value or 0.0, 2), 0.01)
    order_value = (billed + 3 * prior_order_value) / (col("n_invoices") + 3)
    orders_per_day = (col("n_invoices") + 1) / (col("age_days") + 90)
    return order_value * orders_per_day * _months_to_days(horizon_months)


def _build_features(horizon_months: int) -> dict[str, Column]:
    """Build features that saturate for large histories, limiting extrapolation on huge accounts."""
    newness = 1 / sqrt("n_invoices")
    tenure_fraction = least(_months_to_days(horizon_months) / col("age_days"), lit(1.0))
    return {
        "idle_years": col("idle_days") / 365,
        "newness": newness,
        "age_when_sparse": log1p("age_days") * newness,
        "log_missed_purchases": log1p(missed_purchases()),
        "missed_purchases": least(missed_purchases(), lit(20.0)),
        "trend": log1p("prior_invoices") - log1p(col("n_invoices") * tenure_fraction),
        "viewing": col("views") / (col("views") + 3),
        "responding": col("responses") / (col("responses") + 3),
        "unsubscribed": signum("unsubscribes"),
    }


def _months_to_days(months: int) -> float:
    return months * 365 / 12
