"""Seasonal decomposition and piecewise linear change point detection for monthly series.

A series has exactly one row per ``month``, so its size is bounded by its date range.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    element_at,
    month,
    when,
    zeroifnull,
)

from spinledger.workers import ship_library


def with_seasonality(
    series: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``seasonal``, the calendar month's mean deviation from a centred 12-month moving average.

    The twelve components sum to 0. With less than two years of data, some calendar months have no
    moving average and every component is set to 0.
    """
    series_window = Window.partitionBy(*keys)
    inner, outer = (
        series_window.orderBy("month").rowsBetween(-radius, radius) for radius in (5, 6)
    )
    # 2x12 moving average: the two sums count the endpoint months once and the others twice.
    scaled_deviation = (
        24 * col(value_col)
        - F.sum(value_col).over(inner)
        - F.sum(value_col).over(outer)
    )
    deviation = when(count("*").over(outer) == 13, scaled_deviation.cast("double") / 24)
    monthly_means = [
        avg(when(month("month") == n + 1, col("deviation"))) for n in range(12)
    ]
    offset = sum(col("means")[n] for n in range(12)) / 12
    return (
        series.withColumn("deviation", deviation)
        .withColumn(
            "means", array(*[mean.over(series_window) for mean in monthly_means])
        )
        .withColumn(
            "seasonal", zeroifnull(element_at("means", month("month")) - offset)
        )
        .drop("deviation", "means")
    )


def with_trend_segments(
    series: DataFrame, keys: Sequence[str], value_col: str, min_months: int
) -> DataFrame:
    """Split each series into optimal linear segments, adding ``phase_start``, ``slope`` and ``cost``.

    A segment spans at least ``min_months`` or the whole series. Its cost is the residual sum of
    squares of a linear fit, plus a penalty that grows with the series' noise and length.
    """
    if min_months < 1:
        raise ValueError("a phase lasts at least one month")
    ship_library(series.sparkSession)

    def segment_series(table: pa.Table) -> pa.Table:
        table = table.sort_by("month")
        starts, slopes, cost = fit_linear_segments(
            table[value_col].to_numpy(), min_months
        )
        lengths = np.diff([*starts, len(table)])
        return (
            table.append_column(
                "phase_start", table["month"].take(np.repeat(starts, lengths))
            )
            .append_column("slope", pa.array(np.repeat(slopes, lengths)))
            .append_column("cost", pa.array(np.full(len(table), cost)))
        )

    schema = f"{series.schema.toDDL()}, phase_start date, slope double, cost double"
    return series.groupBy(*keys).applyInArrow(segment_series, schema)


def fit_linear_segments(
    values: np.ndarray, min_length: int
) -> tuple[list[int], list[float], float]:
    """Return the start indices, slopes and total cost of the minimum-cost segmentation.

    Uses optimal partitioning: the best segmentation up to each end index is the best one up to some
    start index, plus one segment from there.
    """
    n = len(values)
    min_size = min(min_length, n)
    penalty = np.log(n) * np.sum(np.diff(values) ** 2) / max(n - 1, 1)
    costs = np.append(0.0, np.full(n, np.inf))
    last_segment = {}
    for end in range(min_size, n + 1):
        slopes, rss = _fit_suffix_lines(values[:end])
        candidate_costs = (costs[:end] + rss + penalty)[: end - min_size + 1]
        start = int(candidate_costs.argmin())
        costs[end], last_segment[end] = candidate_costs[start], (
            start,
            float(slopes[start]),
        )
    segments = [last_segment[n]]
    while segments[0][0]:
        segments.insert(0, last_segment[segments[0][0]])
    return *map(list, zip(*segments)), float(costs[n])


def _fit_suffix_lines(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the least-squares slope and residual sum of squares for every suffix of ``values``."""
    # Subtract the last value to avoid catastrophic cancellation when the values are large.
    y = values[::-1] - values[-1]
    lag = np.arange(len(values), dtype=float)
    n, sum_y = lag + 1, np.cumsum(y)
    s_xy = sum_y * lag / 2 - np.cumsum(lag * y)
    slopes = s_xy / np.maximum(n * (n * n - 1) / 12, 0.5)
    rss = np.cumsum(y * y) - sum_y**2 / n - slopes * s_xy
    return slopes[::-1], np.maximum(rss, 0)[::-1]
