"""Risk factor analysis for customer churn and reduced spend."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    exp,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    when,
)

from spinledger.functions.dates import start_of_day, month_interval
from spinledger.functions.numbers import or_zero, percent, safe_divide, sum_columns
from spinledger.models.features import build_buyer_snapshots, avg_order_value
from spinledger.models.regression import DECIMALS, Term, fit_logistic, sigmoid
from spinledger.operators.sequences import with_running_values
from spinledger.operators.stacking import union_by_name
from spinledger.plans.buyers import favourite_genre, with_account
from spinledger.plans.catalogue import tracks
from spinledger.plans.sales import invoiced_lines
from spinledger.sources.scratch import materialise
from spinledger.sources.store import Source, Store, open_store

_OUTPUT_SCHEMA = (
    "outcome string, trait string, factor string, n_customers bigint, risk_high_pct double, "
    "risk_low_pct double, odds_ratio double, odds_ratio_low double, odds_ratio_high double, "
    "significant boolean, rnk bigint"
)
_Z_95 = 1.96
# Pseudo-count of buyers at the expected risk; shrinks a small category's odds ratio towards 1.
_SHRINKAGE_BUYERS = 10

# (trait, label prefix, identifying columns), with the most specific column first.
_CATEGORICAL_FACTORS = (
    ("taste", "favourite genre is", ["favourite_genre"]),
    ("location", "lives in", ["country"]),
    ("location", "lives in the state", ["state", "country"]),
    ("location", "lives in the city", ["city", "state", "country"]),
)


class _Factor(NamedTuple):
    trait: str
    name: str
    value: Column


def churn_risk_factors(
    spark: SparkSession, source: Source, *, period_months: int = 12
) -> DataFrame:
    """Estimate how location, tenure, frequency, spend and taste relate to churn and reduced spend.

    Features are computed for the previous period's buyers as of the end of that period, and
    outcomes are observed over the latest ``period_months``. The outcomes are ``lapsed`` (no
    purchases) and, among retained buyers, ``reduced`` (lower spend). Returns one row per outcome
    and factor, covering each behavioural feature and every country, state, city and favourite
    genre, regardless of size.

    ``n_customers`` counts the exposed buyers: those in the category or above the feature's mean.
    ``risk_high_pct`` is their unadjusted outcome rate and ``risk_low_pct`` is that of all other
    buyers. ``odds_ratio`` and its 95% confidence interval compare a category with all other buyers,
    or give the effect of a one standard deviation increase, controlling for the behavioural
    features. ``rnk`` ranks factors by absolute z-score. The results are associations only, and with
    many locations tested some will be ``significant`` by chance. Outcomes and factors that are
    constant across buyers are omitted.
    """
    store = open_store(spark, source)
    period_start = (F.max("invoice_date") - month_interval(period_months)).cast(
        "date"
    ) + 1
    cutoff = store["invoice"].agg(period_start).first()[0]
    empty_result = spark.createDataFrame([], _OUTPUT_SCHEMA)
    if cutoff is None:
        return empty_result

    buyers = build_buyer_snapshots(store, cutoff, period_months).filter(
        col("prior_invoices") > 0
    )
    buyers = with_account(buyers, store, "state", "city")
    buyers = materialise(
        buyers.join(_genre_preferences(store, cutoff), "customer_id", "left")
    )
    factors = [
        _Factor("tenure", "days since first purchase (log)", log("age_days")),
        _Factor("frequency", "days since last purchase", col("idle_days")),
        _Factor("frequency", "invoices in the period (log)", log("prior_invoices")),
        _Factor("spend", "average order value (log)", log1p(avg_order_value())),
        _Factor("spend", "share of lines discounted", or_zero("discounted_share")),
        _Factor("taste", "genres bought (log)", log1p(or_zero("n_genres"))),
        _Factor(
            "taste", "share of lines in favourite genre", or_zero("favourite_share")
        ),
    ]
    lapsed = col("next_invoices") == 0
    reduced = col("next_billed") < col("prior_billed")
    effects = [
        effect_df.withColumn("outcome", lit(name))
        for name, at_risk, outcome in (
            ("lapsed", lit(True), lapsed),
            ("reduced", ~lapsed, reduced),
        )
        for effect_df in _estimate_effects(buyers.filter(at_risk), factors, outcome)
    ]
    return (
        _rank_effects(union_by_name(effects)).select(*empty_result.columns)
        if effects
        else empty_result
    )


def _genre_preferences(store: Store, cutoff: date) -> DataFrame:
    known_genre_lines = when(isnotnull("genre_id"), col("n_lines"))
    return (
        invoiced_lines(store, col("invoice_date") < start_of_day(cutoff))
        .join(tracks(store), "track_id")
        .groupBy("customer_id", "genre_id")
        .agg(
            count("*").alias("n_lines"),
            count_if(col("discount") > 0).alias("discounted"),
        )
        .groupBy("customer_id")
        .agg(
            count("genre_id").alias("n_genres"),
            favourite_genre("n_lines").alias("favourite_genre"),
            safe_divide(F.max(known_genre_lines), F.sum("n_lines")).alias(
                "favourite_share"
            ),
            safe_divide(F.sum("discounted"), F.sum("n_lines")).alias(
                "discounted_share"
            ),
        )
    )


def _estimate_effects(
    buyers: DataFrame, factors: list[_Factor], outcome: Column
) -> list[DataFrame]:
    """Estimate each factor's outcome rates, log-odds ``effect`` and standard ``error``."""
    if buyers.agg(count_distinct(outcome)).first()[0] < 2:
        return []
    trait_by_factor = {factor.name: factor.trait for factor in factors}
    features = {factor.name: factor.value for factor in factors}
    model = fit_logistic(buyers, features, outcome, with_errors=True)
    effects = [_category_effects(buyers, outcome, sigmoid(model.score()))]
    if model.terms:
        structs = [
            _behaviour_effect(trait_by_factor[term.name], term, outcome)
            for term in model.terms
        ]
        effects.append(buyers.agg(array(*structs).alias("rows")).select(inline("rows")))
    return effects


def _behaviour_effect(trait: str, term: Term, outcome: Column) -> Column:
    """Return an aggregate struct with the rates and effect of one behavioural feature."""
    is_high = term.value > term.mean
    return struct(
        lit(trait).alias("trait"),
        lit(term.name).alias("factor"),
        count_if(is_high).alias("n_customers"),
        percent(count_if(is_high & outcome), count_if(is_high)).alias("risk_high_pct"),
        percent(count_if(~is_high & outcome), count_if(~is_high)).alias("risk_low_pct"),
        lit(term.weight * term.spread).alias("effect"),
        lit(term.error * term.spread).alias("error"),
    )


def _category_effects(
    buyers: DataFrame, outcome: Column, expected: Column
) -> DataFrame:
    """Estimate each category's log odds ratio against all other buyers, adjusted for behaviour."""

    def category_struct(trait: str, prefix: str, columns: list[str]) -> Column:
        label = concat(lit(f"{prefix} "), concat_ws(", ", *columns))
        label_or_null = when(isnotnull(columns[0]), label)
        return struct(lit(trait).alias("trait"), label_or_null.alias("factor"))

    metrics = {"n": lit(1), "cases": outcome.cast("int"), "expected": expected}
    buyers = buyers.withColumns(metrics)
    group_totals = [col(name) for name in metrics]
    rest_totals = [col("everyone")[name] - col(name) for name in metrics]

    def log_odds_ratio(
        n: Column, cases: Column, expected: Column
    ) -> tuple[Column, Column]:
        """Return the log ratio of observed to expected odds, and its variance."""
        rate = greatest(least(expected / n, lit(1 - 1e-6)), lit(1e-6))
        n_pos = cases + _SHRINKAGE_BUYERS * rate
        n_neg = n - cases + _SHRINKAGE_BUYERS * (1 - rate)
        return log(n_pos / n_neg * (1 - rate) / rate), 1 / n_pos + 1 / n_neg

    (group_effect, group_var), (rest_effect, rest_var) = log_odds_ratio(
        *group_totals
    ), log_odds_ratio(*rest_totals)
    return (
        buyers.select(
            *metrics,
            inline(array(*[category_struct(*spec) for spec in _CATEGORICAL_FACTORS])),
        )
        .dropna(subset="factor")
        .groupBy("trait", "factor")
        .agg(*sum_columns(*metrics))
        .withColumn("everyone", buyers.agg(struct(*sum_columns(*metrics))).scalar())
        .filter(rest_totals[0] > 0)
        .select(
            "trait",
            "factor",
            col("n").alias("n_customers"),
            percent("cases", "n").alias("risk_high_pct"),
            percent(rest_totals[1], rest_totals[0]).alias("risk_low_pct"),
            (group_effect - rest_effect).alias("effect"),
            sqrt(group_var + rest_var).alias("error"),
        )
    )


def _rank_effects(effects: DataFrame) -> DataFrame:
    def odds_ratio(z: float) -> Column:
        return exp(F.round(col("effect") + z * col("error"), DECIMALS))

    abs_z_score = F.round(F.abs(safe_divide("effect", "error")), DECIMALS)
    results = materialise(effects).withColumns(
        {
            "odds_ratio": odds_ratio(0),
            "odds_ratio_low": odds_ratio(-_Z_95),
            "odds_ratio_high": odds_ratio(_Z_95),
            "significant": abs_z_score > _Z_95,
            "doubt": -abs_z_score,
        }
    )
    ranked = with_running_values(results, ["outcome"], ["doubt", "factor"])
    return ranked.withColumnRenamed("position", "rnk")
