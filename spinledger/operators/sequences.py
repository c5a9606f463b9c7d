"""Row numbers, running totals and previous values over ordered groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from spinledger.functions.numbers import or_zero
from spinledger.operators.skew import attach, split_heavy_groups
from spinledger.session import shuffle_partitions
from spinledger.sources.scratch import materialise

# ``with_running_values`` or either of its two implementations.
RunningValuesFn = Callable[..., DataFrame]


def with_running_values(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    add_up: Sequence[str] = (),
) -> DataFrame:
    """Add row numbers, previous values and running totals within each group.

    Adds ``position``, 1-based in ascending ``order``; ties are broken arbitrarily. For each
    ``carry`` column it adds ``previous_<column>``: the last non-null value in the preceding rows.
    For each ``add_up`` column it adds ``earlier_<column>``: the sum over the preceding rows.
    Light groups use a plain window; heavy groups are range-partitioned into slices.
    """
    light_df, heavy_df = split_heavy_groups(rows, keys)
    result_df = look_back_in_window(light_df, keys, order, carry, add_up)
    if heavy_df is None:
        return result_df
    return result_df.unionByName(
        look_back_in_slices(heavy_df, keys, order, carry, add_up)
    )


def look_back_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    add_up: Sequence[str] = (),
) -> DataFrame:
    """Compute ``with_running_values`` for groups too large for one task.

    Range partitioning splits each group into balanced, consecutive slices. Running values are
    computed per slice, then combined with the totals and last values of the preceding slices.
    With no ``keys``, the whole DataFrame is one group.
    """
    partitioned_df = rows.repartitionByRange(
        shuffle_partitions(rows.sparkSession), *keys, *order
    )
    # Spark samples the range bounds, so materialise the slices to keep both reads consistent.
    sliced_df = materialise(partitioned_df.withColumn("_slice", spark_partition_id()))
    slice_keys = [*keys, "_slice"]

    totals = {"position": count("*")} | {
        f"earlier_{name}": F.sum(name) for name in add_up
    }
    last_values = {
        f"previous_{name}": max_by(name, when(col(name).isNotNull(), struct(*order)))
        for name in carry
    }
    preceding_slices = _preceding_rows(Window.partitionBy(*keys).orderBy("_slice"))
    offsets_df = materialise(
        sliced_df.groupBy(*slice_keys)
        .agg(*[value.alias(name) for name, value in (totals | last_values).items()])
        .select(
            *slice_keys,
            *[
                _sum_or_zero(name, preceding_slices).alias(f"_handed_{name}")
                for name in totals
            ],
            *[
                _last_non_null(name, preceding_slices).alias(f"_handed_{name}")
                for name in last_values
            ],
        )
    )
    per_slice_df = look_back_in_window(sliced_df, slice_keys, order, carry, add_up)
    return attach(per_slice_df, offsets_df, slice_keys).select(
        *rows.columns,
        *[(col(f"_handed_{name}") + col(name)).alias(name) for name in totals],
        *[coalesce(name, f"_handed_{name}").alias(name) for name in last_values],
    )


def look_back_in_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    add_up: Sequence[str] = (),
) -> DataFrame:
    """Compute ``with_running_values`` for groups that are known to fit in one task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.select(
        "*",
        row_number().over(window).cast("long").alias("position"),
        *[
            _sum_or_zero(name, _preceding_rows(window)).alias(f"earlier_{name}")
            for name in add_up
        ],
        *[
            _last_non_null(name, _preceding_rows(window)).alias(f"previous_{name}")
            for name in carry
        ],
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_non_null(col_name: str, window: WindowSpec) -> Column:
    return last(col_name, ignorenulls=True).over(window)


def _sum_or_zero(col_name: str, window: WindowSpec) -> Column:
    return or_zero(F.sum(col_name).over(window))
