"""Mining frequent sequences of distinct items with PrefixSpan (Pei et al., 2001).

If an owner's history matches a pattern, it also matches greedily, taking the earliest occurrence
of each item. So the only state needed per owner is where that match ends: the *projection* on the
pattern. Each pass counts the items that follow the projections on the latest frequent patterns.

* A light history is stored as one row. Each task computes the projections of its own histories, so
  a pass shuffles only counts.
* A heavy history is never collected into one row. Its projections are kept in a table and advanced
  by a range-partitioned as-of join. All histories use this strategy once there are too many
  patterns to broadcast.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    col,
    collect_list,
    count_distinct,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from spinledger.functions.numbers import sum_columns
from spinledger.operators.sequences import with_running_values
from spinledger.operators.skew import attach, split_heavy_groups
from spinledger.operators.stacking import union_by_name
from spinledger.sources.scratch import materialise
from spinledger.workers import ship_library

# Maximum cells in each of a task's two matrices: patterns by items, and events by items.
_MAX_CELLS = 1 << 22


def frequent_sequences(
    events_df: DataFrame, min_support: int, max_cells: int = _MAX_CELLS
) -> DataFrame:
    """Return ``steps, n, n_before`` for each distinct-item sequence that meets ``min_support``.

    ``events_df`` holds distinct rows of ``owner, time, item``, where time is a number or an
    interval. An owner supports a sequence if its items occur at strictly increasing times; gaps
    are allowed. ``n`` is the number of supporting owners, and ``n_before`` is the support of the
    sequence without its last step (null for a single item).
    """
    item_support_df = events_df.groupBy("item").agg(count_distinct("owner").alias("n"))
    levels = [
        _assign_pattern_ids(
            item_support_df.withColumn("steps", array("item")), min_support
        )
    ]
    n_items = n_patterns = levels[0].count()
    light_df, heavy_df = split_heavy_groups(
        events_df.join(levels[0], "item", "left_semi"), ["owner"]
    )
    sorted_events = sort_array(collect_list(struct("time", "item"))).alias("events")
    histories_df = materialise(
        light_df.groupBy("owner").agg(sorted_events).drop("owner")
    )
    projections = [] if heavy_df is None else [_Projections(materialise(heavy_df))]

    while n_patterns:
        if histories_df is not None and n_patterns * n_items > max_cells:
            histories_df = None
            projections.append(_Projections(light_df))
        count_dfs = [projection.count_next(levels) for projection in projections]
        if histories_df is not None:
            count_dfs.append(_count_per_partition(histories_df, levels[-1], levels[0]))
        parents_df = (
            levels[-1]
            .select("pattern", "steps", "n")
            .toDF("parent", "steps", "n_before")
        )
        candidates_df = (
            union_by_name(count_dfs)
            .groupBy("parent", "item")
            .agg(*sum_columns("n"))
            .join(parents_df, "parent")
            .filter(~array_contains("steps", col("item")))
            .withColumn("steps", array_append("steps", col("item")))
        )
        levels.append(_assign_pattern_ids(candidates_df, min_support))
        n_patterns = levels[-1].count()
    single_items_df = levels[0].withColumn("n_before", lit(None).cast("long"))
    return union_by_name([single_items_df, *levels[1:]]).select(
        "steps", "n", "n_before"
    )


class _Projections:
    """Tables of ``owner, pattern, time`` recording where each pattern's earliest match ends."""

    def __init__(self, events_df: DataFrame):
        self._events = events_df
        span_aggs = F.min("time").alias("time"), F.max("time").alias("last_time")
        self._spans = materialise(events_df.groupBy("owner", "item").agg(*span_aggs))
        self._ends: list[DataFrame] = []

    def count_next(self, levels: Sequence[DataFrame]) -> DataFrame:
        """Return ``parent, item, n`` for each owner and item that extends a last-level pattern."""
        for level_df in levels[len(self._ends) :]:
            ends_df = (
                self._advance(level_df)
                if self._ends
                else self._spans.join(level_df, "item")
            )
            self._ends.append(materialise(ends_df.select("owner", "pattern", "time")))
        return self._continuations().select("parent", "item", lit(1).alias("n"))

    def _continuations(self) -> DataFrame:
        ends_df = self._ends[-1].withColumnRenamed("pattern", "parent")
        candidates_df = attach(ends_df, self._spans.drop("time"), ["owner"], "inner")
        return candidates_df.filter(col("last_time") > col("time"))

    def _advance(self, level_df: DataFrame) -> DataFrame:
        probes_df = self._continuations().join(level_df, ["parent", "item"])
        events_df = self._events.withColumn("found", col("time"))
        combined_df = union_by_name(
            [probes_df.select("owner", "item", "time", "pattern"), events_df]
        )
        # Sort by descending time. Probes sort first on ties, so only strictly later events match.
        combined_df = combined_df.withColumn("descent", -col("time"))
        matched_df = with_running_values(
            combined_df, ["owner", "item"], ["descent", "found"], carry=["found"]
        )
        return matched_df.filter(isnull("found")).withColumn(
            "time", col("previous_found")
        )


def _assign_pattern_ids(patterns_df: DataFrame, min_support: int) -> DataFrame:
    frequent_df = patterns_df.filter(col("n") >= min_support)
    return materialise(frequent_df.withColumn("pattern", monotonically_increasing_id()))


def _count_per_partition(
    histories_df: DataFrame, level_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """Return ``parent, item, n`` per partition. Patterns and items must fit on the driver."""
    spark = histories_df.sparkSession
    ship_library(spark)
    items = np.sort(items_df.select("item").toArrow()["item"].to_numpy())
    pattern_table = level_df.select("pattern", "steps").toArrow()
    steps = np.searchsorted(
        items, pattern_table["steps"].combine_chunks().flatten().to_numpy()
    )
    steps = steps.reshape(len(pattern_table), -1)
    order = np.lexsort(steps.T[::-1])
    patterns_bc = spark.sparkContext.broadcast(
        (pattern_table["pattern"].to_numpy()[order], steps[order])
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern_ids, patterns = patterns_bc.value
        counts = np.zeros((len(pattern_ids), len(items)), np.int64)
        for batch in batches:
            for chunk in _chunk_histories(
                batch["events"], _MAX_CELLS // len(items) + 1
            ):
                _count_next_items(counts, chunk, patterns.tolist(), items)
        rows, columns = np.nonzero(counts)
        result = {
            "parent": pattern_ids[rows],
            "item": items[columns],
            "n": counts[rows, columns],
        }
        yield pa.record_batch(result)

    item_ddl = items_df.select("item").schema.toDDL()
    return histories_df.mapInArrow(count_partition, f"parent long, {item_ddl}, n long")


def _chunk_histories(
    histories: pa.ListArray, max_events: int
) -> Iterator[pa.ListArray]:
    starts = np.unique(
        histories.offsets.to_numpy()[:-1] // max_events, return_index=True
    )[1]
    for start, end in zip(starts, [*starts[1:], len(histories)]):
        yield histories[start:end]


def _count_next_items(
    counts: np.ndarray,
    histories: pa.ListArray,
    patterns: list[list[int]],
    items: np.ndarray,
) -> None:
    """Add to ``counts`` the histories in which each item follows each of the sorted patterns."""
    times, event_items = (field.to_numpy() for field in histories.flatten().flatten())
    offsets = np.append(0, np.cumsum(histories.value_lengths()))
    positions = np.arange(len(times))
    next_occurrence = np.full(
        (len(positions) + 1, len(items)), len(positions), np.int32
    )
    next_occurrence[positions, np.searchsorted(items, event_items)] = positions
    next_occurrence = np.minimum.accumulate(next_occurrence[::-1])[::-1]
    time_boundaries = np.union1d(offsets, positions[1:][times[1:] != times[:-1]])
    next_boundary = time_boundaries[
        np.searchsorted(time_boundaries, positions, side="right")
    ]

    # A projection holds the start and end offsets of each matching history's suffix. Adjacent
    # patterns reuse the projections of their common prefix.
    prefix = []
    projections = [(offsets[:-1], offsets[1:])]
    for pattern_index, pattern in enumerate(patterns):
        while prefix != pattern[: len(prefix)]:
            del prefix[-1], projections[-1]
        for item in pattern[len(prefix) :]:
            starts, ends = projections[-1]
            matches = next_occurrence[starts, item]
            prefix.append(item)
            projections.append(
                (next_boundary[matches[matches < ends]], ends[matches < ends])
            )
        starts, ends = projections[-1]
        counts[pattern_index] += (next_occurrence[starts] < ends[:, None]).sum(axis=0)
