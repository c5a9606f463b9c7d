"""Ranking operators. Each adds a 1-based ``rnk`` column."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    lit,
    rank,
    row_number,
    spark_partition_id,
)

from spinledger.operators.sequences import look_back_in_slices
from spinledger.operators.skew import attach, split_heavy_groups
from spinledger.sources.scratch import materialise


def top_rows(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order``. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn(
        "rnk", row_number().over(Window.orderBy(*order)).cast("long")
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_fn: Callable[[], Column] = row_number,
) -> DataFrame:
    """Return each group's rows with rank at most ``n``; ``F.rank`` and ``F.dense_rank`` keep ties.

    Because the filter is directly on the rank, Spark applies it in every task before the shuffle
    (for ``n`` up to 1000), so even a skewed group shuffles only its top rows. If a very large
    number of rows may tie, use ``top_with_ties``.
    """
    ranked_df = df.withColumn(
        "rnk", rank_fn().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col("rnk") <= n).withColumn("rnk", col("rnk").cast("long"))


def top_with_ties(
    df: DataFrame, keys: Sequence[str], measure: str, n: int, dense: bool = False
) -> DataFrame:
    """Return rows with rank at most ``n`` by ``measure`` (descending, nulls last), including ties.

    Intended for a few large groups. Candidates are selected within each partition, and only the
    top ``n`` values are ranked across partitions, so no task receives every row of a large tie.
    """
    order = [desc(measure)]
    rank_fn = dense_rank if dense else rank
    with_partition_df = df.withColumn("_task", spark_partition_id())
    candidates_df = top_per_group(
        with_partition_df, [*keys, "_task"], order, n, rank_fn
    )
    candidates_df = materialise(candidates_df.drop("_task", "rnk"))

    values_df = candidates_df.select(*keys, measure)
    top_values_df = top_per_group(
        values_df.distinct() if dense else values_df, keys, order, n
    )
    ranks_df = top_values_df.groupBy(*keys, measure).agg(F.min("rnk").alias("rnk"))
    return attach(candidates_df, ranks_df, [*keys, measure], "inner")


def dense_rank_small(measure: str) -> Column:
    """Return a descending dense rank computed in one task, for small inputs such as genres."""
    return dense_rank().over(Window.orderBy(desc(measure))).cast("long")


def dense_rank_large(
    df: DataFrame, measure: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a descending dense rank to inputs that grow with the data. ``measure`` must not be null.

    Heavy groups are reduced to their distinct values, which are numbered across range partitions.
    """
    light_df, heavy_df = split_heavy_groups(
        materialise(df.withColumn("_all", lit(0))), [*keys, "_all"]
    )
    window = Window.partitionBy(*keys, "_all").orderBy(desc(measure))
    ranked_df = light_df.select(
        *df.columns, dense_rank().over(window).cast("long").alias("rnk")
    )
    if heavy_df is None:
        return ranked_df
    values_df = (
        heavy_df.select(*keys, measure)
        .distinct()
        .withColumn("_descending", -col(measure))
    )
    ranks_df = look_back_in_slices(values_df, keys, ["_descending"])
    ranks_df = ranks_df.select(*keys, measure, col("position").alias("rnk"))
    return ranked_df.unionByName(
        attach(heavy_df.drop("_all"), ranks_df, [*keys, measure])
    )
