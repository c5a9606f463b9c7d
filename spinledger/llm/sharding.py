"""Build balanced shards clustered by metadata, using only DataFrame operations.

Rows are sorted along a Hilbert curve over several quantised columns and split into contiguous
ranges. Each range has a small bounding box, so a filter on any of those columns skips most files.

Boundaries are computed from those columns alone. The full rows are shuffled once, into one balanced
curve range per shuffle partition, however few shards there are. Rows at the same curve point are
salted with a hash of their key, so a skewed source is split too.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    greatest,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from spinledger.functions.numbers import sum_columns
from spinledger.llm.hilbert import quantise, with_hilbert_index, with_bucket_index
from spinledger.operators.sequences import look_back_in_slices
from spinledger.session import shuffle_partitions
from spinledger.sources import files
from spinledger.sources.scratch import materialise

# The 63-bit sort key (``place``) is the row's Hilbert index followed by bits of its key hash.
_CURVE_BITS, _MAX_CELL_BITS = 24, 8
_DATA = "data"
_COLUMNS = "columns"
_MANIFEST = "manifest"


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: Column | None = None,
    size: Column | None = None,
    key: str = "doc_id",
) -> DataFrame:
    """Add ``shard`` (0-based, in curve order) and ``slot`` (0-based, consecutive within the shard).

    Shard row counts differ by at most one. Given an integer ``weight``, such as a size in bytes,
    each shard's total weight instead differs from the mean by at most the largest row weight. Null
    weights and weights below 1 are treated as 1. Tasks and files are balanced by ``size``, which
    defaults to the weight. Neither ``size`` nor the input partitioning affects the result.

    Nulls sort first in each dimension. Ties on all dimensions are broken by ``key``; duplicate rows
    and rows with a null key each get their own slot. Text content and length have no effect. All
    columns are kept, except that existing ``shard`` and ``slot`` columns are replaced. Some shards
    are empty if there are fewer rows than shards, and empty input returns an empty DataFrame.
    """
    if n_shards < 1 or not dimensions:
        raise ValueError("sharding needs at least one shard and one dimension")
    weight = lit(1) if weight is None else weight
    measures = {"weight": weight, "size": weight if size is None else size}
    keyed = _with_curve_position(df.drop("shard", "slot"), dimensions, measures, key)
    ranked = materialise(
        look_back_in_slices(keyed.drop("row"), [], ["place"], add_up=[*measures])
    )
    totals = ranked.agg(*sum_columns(*measures)).first()

    def collect_lower_bounds(column: str, measure: str, n_buckets: int) -> np.ndarray:
        scaled = col(f"earlier_{measure}").cast("decimal(20)") * n_buckets
        return _collect_group_minimums(
            ranked, call_function("div", scaled, lit(totals[measure] or 1)), column
        )

    boundaries = np.unique(
        collect_lower_bounds("place", "size", shuffle_partitions(df.sparkSession))[1]
    )

    def with_partition_id(keyed_df: DataFrame) -> DataFrame:
        return with_bucket_index(
            keyed_df, "place", lit(boundaries), len(boundaries), "stretch"
        )

    partition_starts = lit(
        _collect_group_minimums(with_partition_id(ranked), col("stretch"), "position")[
            1
        ]
    )
    shard_ids, shard_starts = collect_lower_bounds("position", "weight", n_shards)
    window = Window.partitionBy("stretch").orderBy("place", col("row")[key])
    numbered = (
        with_partition_id(keyed)
        .repartitionById(len(boundaries), "stretch")
        .withColumn(
            "position", get(partition_starts, "stretch") + row_number().over(window) - 1
        )
    )
    return with_bucket_index(
        numbered, "position", lit(shard_starts), len(shard_ids), "run"
    ).select(
        "row.*",
        get(lit(shard_ids), "run").cast("int").alias("shard"),
        (col("position") - get(lit(shard_starts), "run")).alias("slot"),
    )


def write_shards(
    sharded: DataFrame, output_dir: str, dimensions: Sequence[str]
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory as Parquet and return the manifest.

    The manifest has one row per ``file``, with its ``shard``, ``first_slot``, ``n_rows`` and the
    ``lowest`` and ``highest`` value of each dimension. It is written last, as a completion marker.
    """
    spark = sharded.sparkSession
    if files.list_dir(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(files.join_path(output_dir, _DATA))
    # Write an empty table so that the schema is available even when there are no data files.
    sharded.limit(0).write.parquet(files.join_path(output_dir, _COLUMNS))

    written = _read(spark, output_dir, [files.join_path(output_dir, _DATA)])
    file_name = written.metadataColumn("_metadata")["file_name"]
    manifest = written.groupBy("shard", file_name.alias("file")).agg(
        F.min("slot").alias("first_slot"),
        count("*").alias("n_rows"),
        struct(*[F.min(column).alias(column) for column in dimensions]).alias("lowest"),
        struct(*[F.max(column).alias(column) for column in dimensions]).alias(
            "highest"
        ),
    )
    manifest.write.parquet(files.join_path(output_dir, _MANIFEST))
    return spark.read.parquet(files.join_path(output_dir, _MANIFEST))


def read_shards(
    spark: SparkSession, base_dir: str, bounds: Mapping[str, tuple] | None = None
) -> DataFrame:
    """Read a shard directory, optionally filtering dimensions to the inclusive ``bounds``.

    Files whose min/max statistics fall outside the bounds are pruned without being listed.
    """
    manifest = spark.read.parquet(files.join_path(base_dir, _MANIFEST))
    data_dir = files.join_path(base_dir, _DATA)
    if not bounds:
        return _read(spark, base_dir, [data_dir])
    predicate = lit(True)
    for name, (low, high) in bounds.items():
        manifest = manifest.filter(
            (col("lowest")[name] <= high) & (col("highest")[name] >= low)
        )
        predicate &= col(name).between(low, high)
    matching_files = manifest.select("shard", "file").collect()
    paths = [
        files.join_path(data_dir, f"shard={shard}/{file}")
        for shard, file in matching_files
    ]
    return _read(spark, base_dir, paths).filter(predicate)


def _with_curve_position(
    df: DataFrame, dimensions: Sequence[str], measures: Mapping[str, Column], key: str
) -> DataFrame:
    """Return the input columns as a ``row`` struct, plus the measures and the sort key ``place``."""
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    bits = min(_CURVE_BITS // len(axes), _MAX_CELL_BITS)
    points = df.select(
        struct("*").alias("row"),
        *[
            greatest(value, lit(1)).cast("long").alias(name)
            for name, value in measures.items()
        ],
        col(key).alias("key"),
        *[col(name).alias(axis) for name, axis in zip(dimensions, axes)],
    )
    points = quantise(points, axes, bits)
    curve_bits = bits * len(axes)
    salt = shiftrightunsigned(xxhash64("key", "weight"), curve_bits + 1)
    sort_key = (shiftleft("index", 63 - curve_bits) + salt).alias("place")
    return with_hilbert_index(points, axes, bits, "index").select(
        "row", *measures, sort_key
    )


def _collect_group_minimums(df: DataFrame, group: Column, column: str) -> np.ndarray:
    """Collect the sorted group ids and each group's minimum ``column`` as a two-row array.

    Assumes a small number of groups. Returns zeros for empty input.
    """
    minimums = sorted(df.groupBy(group).agg(F.min(column)).collect())
    return np.array(minimums or [(0, 0)], np.int64).T


def _read(spark: SparkSession, base_dir: str, paths: Sequence[str]) -> DataFrame:
    empty_df = spark.read.parquet(files.join_path(base_dir, _COLUMNS))
    reader = spark.read.schema(empty_df.schema).option(
        "basePath", files.join_path(base_dir, _DATA)
    )
    return reader.parquet(*paths).to(empty_df.schema) if paths else empty_df
