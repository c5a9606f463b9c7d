"""Survival analysis of right-censored data: Kaplan-Meier curves and the log-rank test.

Subjects are first counted per group and integer ``duration``. Later steps use only those counts,
so a window holds one row per duration regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    exp,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from spinledger.functions.numbers import or_zero, safe_divide, sum_columns

# Floating-point error can push a product of ratios that is exactly 0.5 slightly above it.
_MEDIAN_THRESHOLD = 0.5 + 1e-12


def count_exits(subjects_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``n_ended`` and ``n_censored`` per group and ``duration``, based on ``has_ended``."""
    has_ended = col("has_ended")
    return subjects_df.groupBy(*keys, "duration").agg(
        count_if(has_ended).alias("n_ended"), count_if(~has_ended).alias("n_censored")
    )


def kaplan_meier(exits_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Roll exits up to ``keys``, adding ``n_at_risk`` and ``survival`` beyond each duration.

    A subject censored at a given duration still counts as at risk at that duration.
    """
    window = Window.partitionBy(*keys)
    at_risk = F.sum(col("n_ended") + col("n_censored")).over(
        window.orderBy(desc("duration"))
    )
    conditional_survival = safe_divide(col("n_at_risk") - col("n_ended"), "n_at_risk")
    survival = exp(F.sum(log(conditional_survival)).over(window.orderBy("duration")))
    return (
        exits_df.groupBy(*keys, "duration")
        .agg(*sum_columns("n_ended", "n_censored"))
        .withColumn("n_at_risk", at_risk)
        .withColumn("survival", when(conditional_survival > 0, survival).otherwise(0.0))
    )


def summarise_curves(
    curves_df: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    """Return each curve's ``n``, ``n_ended``, ``median`` and ``survival`` beyond ``horizon``.

    ``error`` is the standard error of ``survival``, by Greenwood's formula. Statistics are null
    when the curve ends too early to estimate them.
    """
    ended = col("n_ended")
    at_risk = col("n_at_risk").cast("double")
    in_horizon = col("duration") <= horizon
    duration = col("duration")
    survival = coalesce(F.min(when(in_horizon, col("survival"))), lit(1.0))
    greenwood = or_zero(
        F.sum(when(in_horizon, try_divide(ended, at_risk * (at_risk - ended))))
    )
    horizon_survival = when((F.max(duration) >= horizon) | (survival == 0), survival)
    return curves_df.groupBy(*keys).agg(
        F.max("n_at_risk").alias("n"),
        *sum_columns("n_ended"),
        F.min(when(col("survival") <= _MEDIAN_THRESHOLD, duration)).alias("median"),
        horizon_survival.alias("survival"),
        (horizon_survival * sqrt(greenwood)).alias("error"),
    )


def log_rank(exits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's one-vs-rest ``log_rank`` chi-square, or null if its variance is zero.

    The test sums a term for every group at every event time. A subject is at risk up to its own
    duration, so its contribution is a cumulative sum over the pooled curve. Joining that sum to
    each exit avoids a cross join of groups and durations.
    """
    ended = col("n_ended")
    at_risk = col("n_at_risk").cast("double")
    variance_factor = or_zero(try_divide(ended * (at_risk - ended), at_risk - 1))
    cumulative_window = Window.orderBy("duration")
    pooled_df = kaplan_meier(exits_df).select(
        "duration",
        F.sum(ended / at_risk).over(cumulative_window).alias("hazard"),
        F.sum(variance_factor / at_risk).over(cumulative_window).alias("per_subject"),
        F.sum(variance_factor / at_risk**2).over(cumulative_window).alias("per_pair"),
        F.max(when(variance_factor > 0, at_risk))
        .over(Window.partitionBy())
        .alias("n_compared"),
    )

    n_exits = ended + col("n_censored")
    n_pair_exits = n_exits * (2 * at_risk - n_exits)
    excess_events = F.sum(ended - n_exits * col("hazard"))
    variance = F.sum(n_exits * col("per_subject") - n_pair_exits * col("per_pair"))
    # The variance is 0 if and only if the group holds none or all of the first event's risk set.
    n_compared = F.sum(when(col("per_subject") > 0, n_exits))
    chi_square = when(
        n_compared < F.max("n_compared"), try_divide(excess_events**2, variance)
    )
    curves_df = kaplan_meier(exits_df, keys).join(pooled_df, "duration")
    return curves_df.groupBy(*keys).agg(chi_square.alias("log_rank"))
