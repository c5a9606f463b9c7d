"""Exact Kendall rank correlation without a self-join or a single-task sort.

Duplicate rows are aggregated into one weighted point. Two points are discordant if their order by
(x, y) differs from their order by (y, x). The two orderings are split into equal-sized strips, the
columns and rows of a grid, which gives three kinds of inversion: within a column, within a row but
across columns, and between cells that share neither. The first two are counted per strip with a
merge sort, and the third with cumulative sums over the grid. The strip size is at least the square
root of the number of points, so no task processes much more than one strip's worth of data.
"""

import math
from collections.abc import Sequence
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    lead,
    lit,
    sequence,
    sqrt,
    when,
)

from spinledger.functions.numbers import safe_divide, sum_columns
from spinledger.operators.sequences import with_running_values
from spinledger.operators.stacking import union_by_name
from spinledger.sources.scratch import materialise
from spinledger.workers import ship_library

POINTS_PER_STRIP = 100_000


def kendall_tau(
    df: DataFrame,
    keys: Sequence[str],
    x: Column | str,
    y: Column | str,
    strip_points: int = POINTS_PER_STRIP,
) -> DataFrame:
    """Return ``n, tau`` per group of ``keys``, over its ``n`` rows with non-null ``x`` and ``y``.

    Computes tau-b, which adjusts for ties. It ranges from -1 to 1 and is null if either variable is
    constant. Only the order of the values matters, so it is robust to outliers.
    """
    observations = (
        df.select(*keys, x, y).toDF(*keys, "x", "y").dropna(subset=["x", "y"])
    )
    points = materialise(
        observations.groupBy(*keys, "x", "y").agg(count("*").alias("weight"))
    )
    strip_points = max(strip_points, math.isqrt(points.count()) + 1)

    def squared_tie_counts(name: str, *tie_cols: str) -> DataFrame:
        totals = points.groupBy(*keys, *tie_cols).agg(*sum_columns("weight"))
        return totals.select(
            *keys, _multiply_counts("weight", col("weight")).alias(name)
        )

    joint_ties = points.select(
        *keys, "weight", _multiply_counts("weight", col("weight")).alias("tied_in_both")
    )
    tie_terms = [
        joint_ties,
        squared_tie_counts("tied_in_x", "x"),
        squared_tie_counts("tied_in_y", "y"),
    ]
    sums = (
        union_by_name(
            [*tie_terms, *_count_discordant_pairs(points, keys, strip_points)]
        )
        .groupBy(*keys)
        .agg(
            *sum_columns(
                "weight", "tied_in_x", "tied_in_y", "tied_in_both", "discordant"
            )
        )
    )
    # Squared counts include every pair twice, and every row paired with itself as a tie.
    untied_x, untied_y = (
        _multiply_counts("weight", col("weight")) - col(f"tied_in_{axis}")
        for axis in "xy"
    )
    untied_both = untied_x - col("tied_in_y") + col("tied_in_both")
    numerator = untied_both - 4 * col("discordant")
    tau = safe_divide(
        numerator, sqrt(untied_x.cast("double") * untied_y.cast("double"))
    )
    return sums.select(*keys, col("weight").alias("n"), tau.alias("tau"))


def count_weighted_inversions(values: np.ndarray, weights: np.ndarray) -> int:
    """Sum ``weights[i] * weights[j]`` over all ``i < j`` with ``values[i] > values[j]``.

    As in a bottom-up merge sort, each level compares the second half of every block with its first.
    """
    n = len(values)
    sorted_indices = np.argsort(values, kind="stable")
    greater_weight_before = np.zeros(n, np.int64)
    for level in range((n - 1).bit_length()):
        merged = sorted_indices[np.argsort(sorted_indices >> level + 1, kind="stable")]
        is_first_half = (merged >> level) % 2 == 0
        cumulative_weight = np.cumsum(weights[merged] * is_first_half)
        block_ends = np.minimum(np.arange(n) | (2 << level) - 1, n - 1)
        greater_weight_before[merged] += ~is_first_half * (
            cumulative_weight[block_ends] - cumulative_weight
        )
    return sum(map(mul, weights.tolist(), greater_weight_before.tolist()))


def _count_discordant_pairs(
    points: DataFrame, keys: Sequence[str], strip_points: int
) -> list[DataFrame]:
    """Return DataFrames of partial ``discordant`` counts that sum to each group's total."""
    x_ranked = with_running_values(points, keys, ["x", "y"]).withColumnRenamed(
        "position", "x_rank"
    )
    ranked = with_running_values(
        materialise(x_ranked), keys, ["y", "x"]
    ).withColumnRenamed("position", "y_rank")
    strip_ids = {
        strip_col: call_function("div", col(rank_col) - 1, lit(strip_points))
        for strip_col, rank_col in (("column", "x_rank"), ("row", "y_rank"))
    }
    grid_points = materialise(ranked.drop("x", "y").withColumns(strip_ids))
    return [
        _count_within_strips(
            grid_points, keys, "column", order="x_rank", value="y_rank"
        ),
        _count_within_strips(grid_points, keys, "row", order="y_rank", value="column"),
        _count_between_cells(
            grid_points.groupBy(*keys, "column", "row").agg(*sum_columns("weight")),
            keys,
        ),
    ]


def _count_within_strips(
    points: DataFrame, keys: Sequence[str], strip_col: str, order: str, value: str
) -> DataFrame:
    ship_library(points.sparkSession)

    def count_strip_inversions(strip: pa.Table) -> pa.Table:
        strip = strip.sort_by(order)
        n_inversions = count_weighted_inversions(
            strip[value].to_numpy(), strip["weight"].to_numpy()
        )
        group_keys = strip.select(keys)[:1]
        return group_keys.append_column(
            "discordant", pa.array([n_inversions], pa.decimal128(38))
        )

    schema = points.select(*keys).schema.add("discordant", "decimal(38,0)")
    projected = points.select(*keys, strip_col, order, value, "weight")
    return projected.groupBy(*keys, strip_col).applyInArrow(
        count_strip_inversions, schema
    )


def _count_between_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count discordant pairs between each cell and all cells above and to the left of it.

    Each cell's cumulative weight is filled down into the empty cells below it.
    """
    column_window = Window.partitionBy(*keys, "column").orderBy(desc("row"))
    row_window = Window.partitionBy(*keys, "height").orderBy("column")
    row_window = row_window.rowsBetween(Window.unboundedPreceding, -1)
    cell_weight = when(col("height") == col("row"), col("weight")).otherwise(0)
    return (
        cells.withColumn("upwards", F.sum("weight").over(column_window))
        .withColumn("lowest", lead("row", default=-1).over(column_window) + 1)
        .withColumn("height", explode(sequence("lowest", "row")))
        .withColumn("own", cell_weight)
        .withColumn("opposite", F.sum(col("upwards") - col("own")).over(row_window))
        .select(*keys, _multiply_counts("own", col("opposite")).alias("discordant"))
    )


def _multiply_counts(count_col: str, other: Column) -> Column:
    """Multiply counts as decimals, since the product overflows a long beyond three billion rows."""
    return col(count_col).cast("decimal(19)") * other
