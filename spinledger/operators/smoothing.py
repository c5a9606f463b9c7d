"""Seasonal exponential smoothing of monthly series, and hierarchical forecast reconciliation."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    greatest,
    lit,
    try_divide,
)

from spinledger.functions.numbers import or_zero
from spinledger.operators.skew import attach
from spinledger.workers import ship_library

MONTHS_PER_YEAR = 12

# Grid of smoothing parameters: the share of an error applied to the level (alpha), and the share
# of that adjustment applied to the trend (beta).
_LEVEL_GAINS = (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)
_TREND_GAINS = (0.0, 0.1, 0.3)
_DAMPING = 0.98
_MIN_SEASONAL_FACTOR = 0.05


def smoothing_forecast(
    values: Column | str, horizon: int, prior_season: Column | str | None = None
) -> Column:
    """Forecast a monthly array, returning ``forecasts``, one-step ``variance`` and ``season``.

    ``season`` holds twelve factors, starting at the first forecast month. They are shrunk towards
    ``prior_season`` (flat by default), deviating only where the difference exceeds the noise.
    """
    ship_library(SparkSession.active())

    @arrow_udf("forecasts array<double>, variance double, season array<double>")
    def smooth(series: pa.Array, priors: pa.Array) -> pa.Array:
        pairs = zip(series.to_pylist(), priors.to_pylist())
        fits = [
            forecast_series(np.array(history), np.array(prior), horizon)
            for history, prior in pairs
        ]
        fields = [pa.array(field) for field in zip(*fits)]
        return pa.StructArray.from_arrays(fields, ["forecasts", "variance", "season"])

    return smooth(
        values,
        (
            array_repeat(lit(1.0), MONTHS_PER_YEAR)
            if prior_season is None
            else prior_season
        ),
    )


def reconcile_forecasts(
    children_df: DataFrame, parents_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Reconcile each child's ``forecast`` with that of the parent series with the same ``keys``.

    The gap is allocated in proportion to ``variance``, including the parent's, which gives the
    weighted least squares solution (Hyndman, Lee and Wang, "Fast computation of reconciled
    forecasts", 2016). Results are clipped at 0. Their sum is the parent's reconciled forecast.
    """
    sums_df = (
        children_df.groupBy(*keys)
        .sum("forecast", "variance")
        .toDF(*keys, "sum", "doubt")
    )
    scaled_gap = try_divide(
        col("forecast") - col("sum"), col("variance") + col("doubt")
    )
    gaps_df = attach(sums_df, parents_df, keys).select(
        *keys, or_zero(scaled_gap).alias("gap")
    )
    reconciled = greatest(col("forecast") + col("variance") * col("gap"), lit(0.0))
    return (
        attach(children_df, gaps_df, keys)
        .withColumn("forecast", reconciled)
        .drop("gap")
    )


def forecast_series(
    values: np.ndarray, prior_season: np.ndarray, horizon: int
) -> tuple[np.ndarray, float, np.ndarray]:
    """Compute ``smoothing_forecast`` for one series, choosing parameters by in-sample error."""
    n = len(values)
    month_indices = np.arange(-n, 0) % MONTHS_PER_YEAR
    season = _seasonal_factors(np.maximum(values, 0), month_indices, prior_season)
    level_gains, trend_gains = np.array(list(product(_LEVEL_GAINS, _TREND_GAINS))).T
    initial_level = (
        values[:MONTHS_PER_YEAR].sum() / season[month_indices[:MONTHS_PER_YEAR]].sum()
    )
    levels = initial_level
    trends = 0.0
    sse = np.zeros(len(level_gains))
    for value, factor in zip(values, season[month_indices]):
        levels = levels + _DAMPING * trends
        trends = _DAMPING * trends
        errors = value / factor - levels
        levels = levels + level_gains * errors
        trends = trends + level_gains * trend_gains * errors
        sse += (errors * factor) ** 2
    # Select by AIC, which penalises trend models for their two extra parameters.
    best = np.argmin(sse * np.exp(4 * (trend_gains > 0) / n))
    steps = np.arange(horizon)
    baseline = levels[best] + trends[best] * np.cumsum(_DAMPING ** (steps + 1))
    return (
        np.maximum(baseline * season[steps % MONTHS_PER_YEAR], 0),
        float(sse[best] / n),
        season,
    )


def _seasonal_factors(
    values: np.ndarray, month_indices: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return monthly ratios to the centred moving average, shrunk towards ``prior`` by variance."""
    if len(values) < 2 * MONTHS_PER_YEAR:
        return prior
    kernel = np.convolve(np.ones(MONTHS_PER_YEAR), np.ones(2)) / (2 * MONTHS_PER_YEAR)
    moving_avg = np.convolve(values, kernel, "valid")
    trend = np.maximum(
        np.pad(moving_avg, MONTHS_PER_YEAR // 2, "reflect", reflect_type="odd"), 0
    )
    exposure = np.bincount(month_indices, trend)
    if not exposure.all():
        return prior
    raw_factors = np.bincount(month_indices, values) / exposure
    residual_var = np.sum((values - trend * raw_factors[month_indices]) ** 2) / (
        len(values) - MONTHS_PER_YEAR
    )
    sampling_var = np.mean(residual_var * np.bincount(month_indices) / exposure**2)
    mean_sq_diff = np.mean((raw_factors - prior) ** 2)
    weight = 1 - sampling_var / mean_sq_diff if mean_sq_diff > sampling_var else 0
    return np.maximum(prior + weight * (raw_factors - prior), _MIN_SEASONAL_FACTOR)
