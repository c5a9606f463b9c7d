"""Time series operators: gap filling for monthly series and merging of activity intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lead,
    row_number,
    sequence,
    when,
)

from spinledger.functions.dates import days


def fill_missing_months(
    series_df: DataFrame,
    month_col: str,
    keys: Sequence[str] = (),
    extend_to: Sequence[Column] = (),
) -> DataFrame:
    """Zero-fill the missing months of a series that has at most one row per month.

    Each value of ``keys`` is a separate series, extended to cover the months in ``extend_to``.
    """
    measures = [name for name in series_df.columns if name not in (month_col, *keys)]
    window = Window.partitionBy(*keys).orderBy(month_col)
    bounds = array(month_col, *extend_to)
    fill_start = when(row_number().over(window) == 1, array_min("_bounds"))
    fill_end = coalesce(
        add_months(lead(month_col).over(window), -1), array_max("_bounds")
    )
    exploded_df = (
        series_df.withColumn("_bounds", bounds)
        .withColumns({"_since": coalesce(fill_start, month_col), "_until": fill_end})
        .withColumn(
            "_month", explode(sequence("_since", "_until", expr("INTERVAL 1 MONTH")))
        )
    )
    is_original = col("_month") == col(month_col)
    return exploded_df.select(
        *keys,
        col("_month").alias(month_col),
        *[when(is_original, col(name)).otherwise(0).alias(name) for name in measures],
    )


def merge_intervals(
    intervals_df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    gap_days: int,
    aggs: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``gap_days`` apart.

    ``aggs`` are computed per merged interval. All of a key's intervals are processed in one task,
    so pre-aggregate them to one interval per ``gap_days`` calendar bucket.
    """
    window = Window.partitionBy(key).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "_after_gap", col(start_col) > max_previous_end + days(gap_days)
        )
        .withColumn("_span", count_if("_after_gap").over(window))
        .groupBy(key, "_span")
        .agg(F.min(start_col).alias(start_col), F.max(end_col).alias(end_col), *aggs)
        .drop("_span")
    )
