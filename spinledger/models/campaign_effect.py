"""Estimate the effect of a campaign on the spend of the customers it reached.

Campaigns are more likely to reach engaged customers, who would have spent more anyway. To correct
for this selection bias, each treated customer is matched to an untreated one with a similar history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    col,
    datediff,
    floor,
    lit,
    log,
    log2,
    sqrt,
    when,
)

from spinledger.functions.dates import truncate_to_day
from spinledger.functions.numbers import as_double, or_zero
from spinledger.operators.bootstrap import bootstrap_mean_intervals
from spinledger.operators.matching import (
    covariate_balance,
    match_controls,
    with_propensity,
)
from spinledger.operators.skew import attach
from spinledger.plans.buyers import invoice_totals
from spinledger.plans.events import is_campaign_active
from spinledger.sources.scratch import cleans_up, materialise
from spinledger.sources.store import Source, Store, open_store

_COVARIATES = ("log_invoices", "idle_days", "log_billed")


@cleans_up
def campaign_matched_effect(
    spark: SparkSession, source: Source, *, n_replicates: int = 200
) -> DataFrame:
    """Return each treated customer with their matched control and the campaign's mean effect.

    Candidates are the accounts in the campaign's country with a purchase before it started. A
    candidate is treated if they have any event for the campaign while it is active. Matching uses
    purchase frequency, recency and spend, computed only from data before the campaign start.

    ``effect`` is the mean difference in billing between treated customers and their controls during
    the campaign, with a 95% confidence interval that accounts for matching with replacement. A
    campaign that reached all or none of its candidates produces no rows.
    """
    candidates = _score_candidates(open_store(spark, source))
    pairs = materialise(
        match_controls(candidates, carry=["billed"]).select(
            col("study").alias("campaign_id"),
            col("unit").alias("customer_id"),
            col("control.unit").alias("control_id"),
            "billed",
            col("control.billed").alias("control_billed"),
        )
    )
    differences = pairs.withColumn("gain", col("billed") - col("control_billed"))
    effects = bootstrap_mean_intervals(
        differences, ["campaign_id"], "gain", "control_id", n_replicates
    )
    effects = effects.toDF("campaign_id", "effect", "effect_low", "effect_high")
    double_cols = {name: as_double(name) for name in ("billed", "control_billed")}
    return attach(pairs, effects, ["campaign_id"]).withColumns(double_cols)


@cleans_up
def campaign_match_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Report pre-campaign balance between treated customers and controls, per campaign and covariate.

    Each gap is a standardised mean difference: treated minus control, in standard deviations of the
    treated group. Before matching it uses all untreated candidates; after matching, the controls
    from ``campaign_matched_effect``. An effect is unreliable if its gaps remain above about 0.1.
    """
    candidates = _score_candidates(open_store(spark, source))
    pairs = match_controls(candidates, carry=_COVARIATES)
    return covariate_balance(candidates, pairs, _COVARIATES).withColumnRenamed(
        "study", "campaign_id"
    )


def _score_candidates(store: Store) -> DataFrame:
    frequency = log("n_earlier")
    idle_days = col("idle_days")
    spend = asinh("earlier_billed")
    bands = array(*map(floor, [2 * log2("n_earlier"), sqrt(idle_days) / 3, spend]))
    covariate_cols = dict(zip(_COVARIATES, (frequency, idle_days, spend)), bands=bands)
    candidates = materialise(_build_candidates(store).withColumns(covariate_cols))
    return with_propensity(
        candidates, [frequency, log(idle_days), idle_days / 1000, spend]
    )


def _build_candidates(store: Store) -> DataFrame:
    """Return each campaign's candidates with their prior history and the amount ``billed`` during it.

    Invoices are pre-aggregated by buyer and day, so even the busiest account contributes at most
    one row per day to the campaign join.
    """
    campaigns = store["campaign"].filter(col("end_date") > col("start_date"))
    day = col("day")
    is_pre_campaign = col("day") < col("start_date")
    histories = (
        store["invoice"]
        .groupBy("customer_id", truncate_to_day("invoice_date").alias("day"))
        .agg(*invoice_totals())
        .join(store["store_customer"].select("customer_id", "country"), "customer_id")
        .join(campaigns, "country")
        .filter(day < col("end_date"))
        .groupBy("campaign_id", "customer_id")
        .agg(
            F.sum(when(is_pre_campaign, col("n_invoices"))).alias("n_earlier"),
            F.sum(when(is_pre_campaign, col("billed"))).alias("earlier_billed"),
            F.min(when(is_pre_campaign, datediff("start_date", day))).alias(
                "idle_days"
            ),
            or_zero(F.sum(when(is_campaign_active(day), col("billed")))).alias(
                "billed"
            ),
        )
        .filter(col("n_earlier") > 0)
    )
    treated = (
        store["campaign_event"]
        .join(campaigns, "campaign_id")
        .filter(is_campaign_active(truncate_to_day("ts")))
        .select("campaign_id", "customer_id", lit(True).alias("is_treated"))
        .distinct()
    )
    candidates = histories.join(treated, ["campaign_id", "customer_id"], "left")
    column_mapping = {"campaign_id": "study", "customer_id": "unit"}
    return candidates.fillna(False, "is_treated").withColumnsRenamed(column_mapping)
