"""Compute a Hilbert curve index over multiple columns using only DataFrame operations."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    getbit,
    grouping,
    lit,
    when,
)

from spinledger.operators.sequences import look_back_in_slices

# The state transition table has n * 4^n entries for n dimensions.
MAX_DIMENSIONS = 6


def quantise(df: DataFrame, columns: Sequence[str], bits: int) -> DataFrame:
    """Replace numeric, string or time columns with their index among ``2 ** bits`` ordered buckets.

    Buckets are roughly equal-frequency, based on exact counts from a single scan, so outliers and
    skewed values do not waste the curve's range. Nulls sort first. Only the minimum value of each
    bucket is collected to the driver.
    """
    axis_expr = sum(
        axis * (1 - grouping(column)) for axis, column in enumerate(columns)
    ).alias("_axis")
    grouped = df.groupingSets([[column] for column in columns], *columns)
    counts_df = grouped.agg(axis_expr, count("*").alias("_n"))
    cumulative_df = look_back_in_slices(counts_df, ["_axis"], columns, add_up=["_n"])
    n_rows = cumulative_df.agg(F.sum("_n") / len(columns)).scalar()
    bucket = floor((col("earlier__n") + col("_n") / 2) / n_rows * (1 << bits))
    min_value = coalesce(*[F.min(column).cast("string") for column in columns])
    bucket_rows = sorted(
        cumulative_df.withColumn("_cell", bucket)
        .groupBy("_axis", "_cell")
        .agg(min_value)
        .collect()
    )

    for axis, column in enumerate(columns):
        buckets, min_values = zip(
            *[row[1:] for row in bucket_rows if row[0] == axis] or [(0, None)]
        )
        bounds = lit(list(min_values)).cast(
            f"array<{df.schema[column].dataType.simpleString()}>"
        )
        df = with_bucket_index(df, column, bounds, len(buckets), "_interval")
        df = df.withColumn(column, get(lit(np.array(buckets)), "_interval"))
    return df.drop("_interval")


def with_bucket_index(
    df: DataFrame, value_col: str, bounds: Column, n_bounds: int, output_col: str
) -> DataFrame:
    """Add the index of the last of the ascending ``bounds`` that is <= ``value_col``, or 0 if none.

    The binary search is unrolled into projections so that it stays within whole-stage codegen.
    """
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range((n_bounds - 1).bit_length())):
        candidate_index = col(output_col) + (1 << bit)
        should_advance = get(bounds, candidate_index) <= col(value_col)
        df = df.withColumn(
            output_col, when(should_advance, candidate_index).otherwise(col(output_col))
        )
    return df


def with_hilbert_index(
    df: DataFrame, coord_cols: Sequence[str], bits: int, output_col: str
) -> DataFrame:
    """Add the Hilbert index of the point whose ``bits``-bit coordinates are in ``coord_cols``.

    Consecutive indices map to adjacent points. Each bit level selects a corner of the current
    hypercube, and a transition table gives that corner's rank and the curve's orientation within it.
    """
    n_dims = len(coord_cols)
    if not 1 <= n_dims <= MAX_DIMENSIONS or not 1 <= n_dims * bits < 64:
        raise ValueError(
            f"a curve has 1 to {MAX_DIMENSIONS} dimensions and 1 to 63 bits in all"
        )
    transitions = lit(np.array(_build_transition_table(n_dims), np.int32))
    n_corners = 1 << n_dims
    rank = col("_turn") % n_corners
    df = df.withColumns({output_col: lit(0).cast("long"), "_turn": lit(0)})
    for level in reversed(range(bits)):
        corner = sum(
            getbit(coord, lit(level)) * (1 << axis)
            for axis, coord in enumerate(coord_cols)
        )
        df = df.withColumn("_turn", get(transitions, col("_turn") - rank + corner))
        df = df.withColumn(output_col, col(output_col) * n_corners + rank)
    return df.drop("_turn")


def _build_transition_table(n_dims: int) -> list[int]:
    """Build the state transition table of the Hilbert curve.

    Index ``orientation * 2^n_dims + corner`` holds ``next_orientation * 2^n_dims + rank``. An
    orientation encodes the corner where the curve enters a hypercube and the axis along which it
    exits (Hamilton, "Compact Hilbert indices", 2006). Corners are visited in Gray code order.
    """
    n_corners = 1 << n_dims

    def rotated_gray_code(rank: int, axis: int) -> int:
        code = (rank ^ rank >> 1) << (axis + 1)
        return (code | code >> n_dims) % n_corners

    table = [0] * (n_dims * n_corners * n_corners)
    for orientation in range(n_dims * n_corners):
        axis, entry = divmod(orientation, n_corners)
        for rank in range(n_corners):
            odd_rank = (rank - 1) | 1 if rank else 0
            next_entry = entry ^ rotated_gray_code(odd_rank & ~1, axis)
            next_axis = (axis + (odd_rank ^ odd_rank + 1).bit_length()) % n_dims
            next_orientation = next_axis * n_corners + next_entry
            corner = entry ^ rotated_gray_code(rank, axis)
            table[orientation * n_corners + corner] = (
                next_orientation * n_corners + rank
            )
    return table
