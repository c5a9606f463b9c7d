"""Joins and aggregations whose task size stays bounded as the input grows.

Spark sizes shuffle partitions by compressed bytes. Rows of a few ids compress so well that one task
can get many millions of them to sort or hash, and hot keys go undetected. This module uses row
counts instead. Regular keys are spread over as many partitions as their rows need, and the rows of
a hot key are never shuffled to one task. A ``LoadProfile`` affects only the plan, not the results.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnull, lit, pmod, xxhash64

# Session config: target number of rows per join or aggregation task.
TASK_ROWS_KEY = "spark.spinledger.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

_BUCKETS_PER_TASK = 64

# Aggregates rows by a key and, optionally, additional columns.
CombineFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LoadProfile:
    """The number of tasks a table needs, and the ``hot`` ids in each of its key columns.

    Inputs that fit in one task use Spark's default plan.
    """

    n_tasks: int = 1
    hot: Mapping[str, Sequence[int]] = field(default_factory=dict)

    def deal(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition ``df`` by ``keys``. Spark does not coalesce these partitions."""
        return df.repartition(self.n_tasks, *keys) if self.n_tasks > 1 else df

    def aggregate(self, df: DataFrame, key: str, combine: CombineFn) -> DataFrame:
        """Return ``combine(df)``. Only hot keys are pre-aggregated, since others gain little."""
        regular_df, hot_df = self._split(df, key)
        aggregated_df = combine(self.deal(regular_df, key))
        return (
            aggregated_df
            if hot_df is None
            else aggregated_df.unionByName(combine(hot_df))
        )

    def look_up(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        key: str,
        how: str = "inner",
        combine: CombineFn | None = None,
    ) -> DataFrame:
        """Inner- or left-join ``df``, or ``combine(df)``, to ``lookup_df`` on ``key``.

        The few lookup rows for hot keys are broadcast.
        """
        regular_df, hot_df = self._split(df, key)
        if combine is not None:
            regular_df = combine(self.deal(regular_df, key))
        # The join adopts the lookup table's partitioning, unless it is small enough to broadcast.
        joined_df = regular_df.join(self.deal(lookup_df, key), key, how)
        if hot_df is None:
            return joined_df
        if combine is not None:
            hot_df = combine(hot_df)
        return joined_df.unionByName(
            hot_df.join(broadcast(self._split(lookup_df, key)[1]), key, how)
        )

    def _split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
        if not self.hot.get(key):
            return df, None
        is_hot = col(key).isin(*self.hot[key])
        return df.filter(isnull(key) | ~is_hot), df.filter(is_hot)


def required_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows``: either one, or at least one per core."""
    n_tasks = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_KEY, str(DEFAULT_TASK_ROWS)))
    )
    return max(n_tasks, spark.sparkContext.defaultParallelism) if n_tasks > 1 else 1


def measure_load(df: DataFrame, keys: Sequence[str], min_tasks: int = 1) -> LoadProfile:
    """Profile ``df`` by row count. An id is hot if it would fill over half a task, so few can be.

    Use ``min_tasks`` when ``df`` is a proxy for a larger table, as tracks are for their sales.
    """
    n_rows = df.count()
    n_tasks = max(required_tasks(df.sparkSession, n_rows), min_tasks)
    if n_tasks == 1:
        return LoadProfile()
    threshold = n_rows // (2 * n_tasks)

    def find_hot_ids(key: str) -> list[int]:
        # Count individual ids only within hot hash buckets, so no task has to hold every id.
        bucket = pmod(xxhash64(key), lit(_BUCKETS_PER_TASK * n_tasks))
        hot_buckets = _find_hot_values(df, bucket, threshold)
        return hot_buckets and _find_hot_values(
            df.filter(bucket.isin(hot_buckets)), col(key), threshold
        )

    return LoadProfile(n_tasks, {key: find_hot_ids(key) for key in keys})


def _find_hot_values(df: DataFrame, column: Column, threshold: int) -> list[int]:
    counts_df = df.groupBy(column.alias("value")).count().dropna()
    return sorted(
        row.value for row in counts_df.filter(col("count") > threshold).collect()
    )
