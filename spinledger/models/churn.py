"""Customer churn prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from spinledger.models.features import (
    build_buyer_snapshots,
    missed_purchases,
    avg_order_value,
)
from spinledger.models.regression import fit_logistic, sigmoid, with_group_effect
from spinledger.sources.scratch import materialise
from spinledger.sources.store import Source, open_store

# Prior precision (1 / 0.1^2): countries are expected to differ by about 0.1 in log-odds.
_COUNTRY_SHRINKAGE = 100.0


def churn_prediction(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = date(2020, 7, 1),
    horizon_months: int = 6
) -> DataFrame:
    """Predict each existing buyer's probability of no purchase in the horizon starting at ``cutoff``.

    A logistic regression is trained on two earlier periods whose labels were known at the cutoff:
    the most recent one, and the same season a year earlier. The score is based on recency, customer
    age, frequency and order value, and is adjusted by a per-country effect.
    """
    months_back = [0, horizon_months, max(12, horizon_months)]
    store = open_store(spark, source)
    snapshots = materialise(
        build_buyer_snapshots(store, cutoff, horizon_months, months_back)
    )
    train_df = snapshots.filter(col("months_back") > 0)
    churned = col("next_invoices") == 0
    features = {
        "idle_years": col("idle_days") / 365,
        "log_idle_days": log1p("idle_days"),
        "log_age_days": log1p("age_days"),
        "log_invoices": log1p("n_invoices"),
        "log_prior_invoices": log1p("prior_invoices"),
        "log_missed_purchases": log1p(missed_purchases()),
        "log_order_value": log1p(avg_order_value()),
    }
    score = fit_logistic(train_df, features, churned).score()

    probability = sigmoid(score)
    buyers = with_group_effect(
        snapshots.filter(col("months_back") == 0),
        train_df,
        "country",
        surprise=churned.cast("double") - probability,
        evidence=probability * (1 - probability),
        doubt=_COUNTRY_SHRINKAGE,
    )
    return buyers.select(
        "customer_id",
        churned.alias("churned"),
        sigmoid(score + col("group_effect")).alias("churn_probability"),
    )
