"""Churn risk reports: lapsed buyers and reduced spend, by location and segment.

All reports track the buyers of one period through the next, which ends at the latest invoice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    grouping,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    when,
)

from spinledger.functions.numbers import is_above_mean, percent, sum_columns
from spinledger.plans.buyers import period_spend, with_account
from spinledger.sources.scratch import materialise
from spinledger.sources.store import Source, open_store

_COUNT_COLUMNS = ("n_customers", "n_lapsed", "n_reduced")
_LOCATION_COLUMNS = ("country", "state", "city")
_CUBE_DIMENSIONS = ("country", "business", "frequent", "high_spend")
_Z_95 = 1.96


def churn_risk_segments(
    spark: SparkSession,
    source: Source,
    *,
    period_months: int = 12,
    by: Sequence[str] = ("country",),
) -> DataFrame:
    """Count the prior period's buyers who lapsed, spent less or held steady in the latest period.

    Segments are formed by grouping on the account columns in ``by``.
    """
    store = open_store(spark, source)
    by = [by] if isinstance(by, str) else by
    n_steady = col("n_customers") - col("n_lapsed") - col("n_reduced")
    segments = _count_outcomes(
        with_account(period_spend(store, period_months), store, *by), by
    )
    return segments.withColumns({"n_steady": n_steady, "risk_pct": _churn_risk_pct()})


def churn_segment_cube(
    spark: SparkSession, source: Source, *, period_months: int = 12
) -> DataFrame:
    """Return the risk of lapsing or spending less for every combination of four buyer dimensions.

    The dimensions are country, whether the account has a company, and whether order count and spend
    were each above the mean in the prior period. ``traits`` lists the dimensions that a row is
    grouped by; the others are null.
    """
    store = open_store(spark, source)
    buyers = period_spend(store, period_months)
    totals = buyers.agg(struct(count("*").alias("n"), *sum_columns("n_prior", "prior")))

    def exceeds_mean(measure: str) -> Column:
        return is_above_mean(measure, col("totals")[measure], col("totals")["n"])

    enriched_buyers = (
        with_account(buyers, store, "country", "company")
        .withColumns({"totals": totals.scalar(), "business": isnotnull("company")})
        .withColumns(
            {"frequent": exceeds_mean("n_prior"), "high_spend": exceeds_mean("prior")}
        )
    )
    grouping_label = concat_ws(
        ",", *[when(grouping(name) == 0, name) for name in _CUBE_DIMENSIONS]
    )
    # Pre-aggregate to the finest grain, because the cube expands each input row 16 times.
    return (
        _count_outcomes(enriched_buyers, _CUBE_DIMENSIONS)
        .cube(*_CUBE_DIMENSIONS)
        .agg(
            when(grouping_label == "", "none")
            .otherwise(grouping_label)
            .alias("traits"),
            *sum_columns(*_COUNT_COLUMNS),
        )
        .select(
            "traits",
            *_CUBE_DIMENSIONS,
            *_COUNT_COLUMNS,
            _churn_risk_pct().alias("risk_pct"),
        )
    )


def location_churn_odds(
    spark: SparkSession, source: Source, *, period_months: int = 12
) -> DataFrame:
    """Return odds ratios for lapsing and for spending less, per country, state and city.

    Each location is compared with all other buyers. Every location with buyers is included, however
    small the sample; ``odds_low`` and ``odds_high`` give the 95% confidence interval. To avoid zero
    counts, 0.5 is added to each cell of the 2x2 contingency table (Haldane-Anscombe correction).
    """
    store = open_store(spark, source)
    buyers = with_account(period_spend(store, period_months), store, *_LOCATION_COLUMNS)
    city_counts = materialise(_count_outcomes(buyers, _LOCATION_COLUMNS))

    def build_outcome_struct(name: str) -> Column:
        cases = col(f"n_{name}")
        all_cases = col("everyone")[f"n_{name}"]
        return struct(
            lit(name).alias("outcome"),
            cases.alias("n_cases"),
            all_cases.alias("all_cases"),
        )

    other_cases = col("all_cases") - col("n_cases")
    other_customers = col("everyone")["n_customers"] - col("n_customers")
    non_cases = col("n_customers") - col("n_cases")
    a, b, c, d = (
        n + 0.5
        for n in (col("n_cases"), non_cases, other_cases, other_customers - other_cases)
    )
    odds_ratio = a * d / (b * c)
    ci_factor = exp(_Z_95 * sqrt(1 / a + 1 / b + 1 / c + 1 / d))

    scope = coalesce(
        *[when(grouping(name) == 0, name) for name in reversed(_LOCATION_COLUMNS)]
    )
    return (
        city_counts.groupingSets(
            [_LOCATION_COLUMNS[:1], _LOCATION_COLUMNS[:2], _LOCATION_COLUMNS],
            *_LOCATION_COLUMNS,
        )
        .agg(scope.alias("scope"), *sum_columns(*_COUNT_COLUMNS))
        .withColumn(
            "everyone", city_counts.agg(struct(*sum_columns(*_COUNT_COLUMNS))).scalar()
        )
        .select(
            "*",
            inline(
                array(build_outcome_struct("lapsed"), build_outcome_struct("reduced"))
            ),
        )
        .select(
            "outcome",
            "scope",
            *_LOCATION_COLUMNS,
            "n_customers",
            "n_cases",
            odds_ratio.alias("odds_ratio"),
            (odds_ratio / ci_factor).alias("odds_low"),
            (odds_ratio * ci_factor).alias("odds_high"),
        )
    )


def _count_outcomes(buyers: DataFrame, by: Sequence[str]) -> DataFrame:
    return buyers.groupBy(*by).agg(
        count("*").alias("n_customers"),
        count_if("lapsed").alias("n_lapsed"),
        count_if("reduced").alias("n_reduced"),
    )


def _churn_risk_pct() -> Column:
    return percent(col("n_lapsed") + col("n_reduced"), "n_customers")
