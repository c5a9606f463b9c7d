"""Skew handling for very large groups, such as a guest account or a bulk order.

Aggregations are already safe because Spark pre-aggregates before the shuffle, and adaptive query
execution (AQE) splits skewed joins. Windows and collected arrays have neither protection.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from spinledger.sources.scratch import materialise

# Session config: maximum rows of one group in a single window partition or collected array.
MAX_GROUP_ROWS_KEY = "spark.spinledger.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 25_000

MAX_BROADCAST_KEYS = 1_000_000

_log = logging.getLogger(__name__)


def max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is considered heavy."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def find_heavy_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``keys`` of the groups that are too large for one task."""
    threshold = max_group_rows(rows.sparkSession)
    return rows.groupBy(*keys).count().filter(col("count") > threshold).select(*keys)


def split_heavy_groups(
    rows: DataFrame, keys: Sequence[str], known_keys_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into light and heavy groups. The latter is None if no group is heavy.

    Pass the result of ``find_heavy_groups`` as ``known_keys_df`` to avoid recounting the groups.
    """
    heavy_keys_df = materialise(
        find_heavy_groups(rows, keys) if known_keys_df is None else known_keys_df
    )
    n_heavy = heavy_keys_df.count()
    if n_heavy == 0:
        return rows, None
    _log.info("splitting off %d heavy groups by %s", n_heavy, ", ".join(keys))
    heavy_keys_df = broadcast_if_small(heavy_keys_df, n_heavy)
    return attach(rows, heavy_keys_df, keys, "left_anti"), attach(
        rows, heavy_keys_df, keys, "left_semi"
    )


def broadcast_if_small(keys: DataFrame, n_keys: int) -> DataFrame:
    """Add a broadcast hint to ``keys`` if ``n_keys`` is at most ``MAX_BROADCAST_KEYS``."""
    return broadcast(keys) if n_keys <= MAX_BROADCAST_KEYS else keys


def attach(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``summary`` with one row per group, using null-safe key equality.

    A null-safe join also forces a new shuffle of the summary. AQE needs that to split a skewed
    key, because it skips joins that reuse the partitioning of an aggregation.
    """
    aliases = {key: f"_group_{key}" for key in keys}
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(summary.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
