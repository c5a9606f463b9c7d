"""Exact nearest-neighbour search by inner product, as a block matrix join on int8 codes.

Vectors and queries are hash-partitioned into blocks, and each pair of blocks forms a tile. Each
tile multiplies the quantised codes of both sides to estimate every inner product within a known
error. Only pairs whose upper bound reaches the query's k-th best lower bound are rescored in double
precision. The per-tile results are then heap-merged. The bounds are guaranteed, so no neighbour is
missed.
"""

import heapq
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
)

from spinledger.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from spinledger.llm.workers import prepare_workers
from spinledger.session import shuffle_partitions

_NEIGHBOURS_TYPE = "array<struct<score: double, vec_id: long>>"
_NEIGHBOURS_ARROW_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "vec_id": pa.int64()})
)
_TILE_KEYS = ["dimension", "vector_block", "query_block"]
_MAX_CODE = 127
_CELLS_PER_STEP = 1 << 20
_LISTS_PER_MERGE = 256
# Allows for floating-point error in the bounds themselves, relative to the vector norms.
_ROUNDING_TOLERANCE = 1e-9


class _QuantisedVectors(NamedTuple):
    """Vectors approximated as ``scales * codes``, with their norms and quantisation error norms."""

    exact: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    exclude_own: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` vectors by inner product.

    Both inputs need ``vec_id`` and ``embedding``; extra columns are ignored. Ranks start at 1, ties
    are broken by the smaller id, and ``score`` is exact in double precision. ``exclude_own``
    excludes the vector that has the same id as the query.

    Rows are dropped if the id or vector is null, or if the vector is zero or has a null or
    non-finite component. Duplicate ids keep the lexicographically greatest vector. Only vectors of
    the same dimension are compared. A query with fewer than ``k`` candidates returns all of them,
    and empty input gives empty output.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    n_vector_blocks = vectors.count() // block_rows + 1
    n_query_blocks = queries.count() // block_rows + 1
    n_tasks = min(shuffle_partitions(spark), 4 * n_vector_blocks * n_query_blocks)

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_col: str,
        n_other_blocks: int,
    ):
        assigned = _get_valid_vectors(df).withColumn(
            block_col, pmod(F.hash("vec_id"), lit(n_blocks))
        )
        replicated = assigned.withColumn(
            other_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
        )
        return replicated.repartition(n_tasks, *_TILE_KEYS).groupBy(*_TILE_KEYS)

    def search_tile(tile_vectors: pa.Table, tile_queries: pa.Table) -> pa.Table:
        return _search_tile(tile_vectors, tile_queries, k, exclude_own)

    @arrow_udf(_NEIGHBOURS_TYPE)
    def merge_top_k(lists: pa.Array) -> pa.Array:
        return _merge_top_k(lists, k)

    top_k = (
        group_by_tile(
            vectors, "vector_block", n_vector_blocks, "query_block", n_query_blocks
        )
        .cogroup(
            group_by_tile(
                queries, "query_block", n_query_blocks, "vector_block", n_vector_blocks
            )
        )
        .applyInArrow(search_tile, f"query_id long, part int, found {_NEIGHBOURS_TYPE}")
    )
    n_parts = n_vector_blocks
    while n_parts > 1:
        merge_group = floor(col("part") / _LISTS_PER_MERGE).alias("part")
        grouped = top_k.groupBy("query_id", merge_group).agg(
            collect_list("found").alias("found")
        )
        top_k = grouped.withColumn("found", merge_top_k("found"))
        n_parts = -(-n_parts // _LISTS_PER_MERGE)
    return top_k.select("query_id", posexplode("found")).select(
        "query_id", (col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component) < float("inf"), lit(False))

    is_valid = forall("embedding", is_finite) & exists("embedding", lambda x: x != 0)
    return (
        df.filter(isnotnull("vec_id") & is_valid)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("dimension", F.size("embedding"))
    )


def _search_tile(
    vectors: pa.Table, queries: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    if not len(vectors) or not len(queries):
        columns = {
            "query_id": pa.int64(),
            "part": pa.int32(),
            "found": _NEIGHBOURS_ARROW_TYPE,
        }
        return pa.schema(columns).empty_table()
    ids = vectors["vec_id"].to_numpy()
    quantised_vectors = _quantise(vectors)
    batch_size = max(1, _CELLS_PER_STEP // len(ids))
    results = []
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        quantised_queries = _quantise(batch)
        is_excluded = (batch["vec_id"].to_numpy()[:, None] == ids) & exclude_own
        rows, columns = _find_candidate_pairs(
            quantised_queries, quantised_vectors, is_excluded, k
        )
        scores = _exact_inner_products(
            quantised_queries.exact, rows, quantised_vectors.exact, columns
        )
        results.append(_top_k_per_query(len(batch), rows, ids[columns], scores, k))
    return pa.table(
        {
            "query_id": queries["vec_id"],
            "part": queries["vector_block"],
            "found": pa.concat_arrays(results),
        }
    )


def _quantise(table: pa.Table) -> _QuantisedVectors:
    flat = table["embedding"].combine_chunks().flatten().to_numpy()
    exact = flat.astype(np.float64).reshape(len(table), -1)
    scales = np.abs(exact).max(axis=1) / _MAX_CODE
    scaled = exact / scales[:, None]
    codes = np.rint(scaled).astype(np.int8)
    norms = scales * np.linalg.norm(scaled, axis=1)
    errors = (
        scales * np.linalg.norm(scaled - codes, axis=1) + _ROUNDING_TOLERANCE * norms
    )
    return _QuantisedVectors(exact, codes, scales, norms, errors)


def _find_candidate_pairs(
    queries: _QuantisedVectors,
    vectors: _QuantisedVectors,
    is_excluded: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector indices of pairs the bounds cannot prune from the top ``k``."""
    # BLAS has no integer matmul, but float sums of integers are exact while they fit the mantissa.
    fits_float32 = queries.codes.shape[1] * _MAX_CODE**2 < 1 << 24
    dtype = np.float32 if fits_float32 else np.float64
    products = queries.codes.astype(dtype) @ vectors.codes.astype(dtype).T
    estimates = products * np.outer(queries.scales, vectors.scales)
    # With q = q' + e and v = v' + f, q.v - q'.v' = q'.f + e.v, and Cauchy-Schwarz bounds both.
    margins = np.column_stack(
        [queries.lengths + queries.errors, queries.errors]
    ) @ np.stack([vectors.errors, vectors.lengths])
    lower_bounds = np.where(is_excluded, -np.inf, estimates - margins)
    kth = max(lower_bounds.shape[1] - k, 0)
    thresholds = np.partition(lower_bounds, kth, axis=1)[:, kth, None]
    return np.nonzero(~(is_excluded | (estimates + margins < thresholds)))


def _exact_inner_products(
    queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Score each pair independently, so identical vectors get identical scores in every tile."""
    scores = np.empty(len(rows))
    batch_size = max(1, _CELLS_PER_STEP // queries.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (queries[rows[batch]] * vectors[columns[batch]]).sum(axis=1)
    return scores


def _top_k_per_query(
    n_queries: int, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.ListArray:
    counts = np.bincount(rows, minlength=n_queries)
    offsets = lengths_to_offsets(counts)
    ranks = np.arange(len(rows)) - offsets[offsets_to_segment_ids(offsets)]
    top_indices = np.lexsort((ids, -scores, rows))[ranks < k]
    pairs = pa.StructArray.from_arrays(
        [scores[top_indices], ids[top_indices]], ["score", "vec_id"]
    )
    return to_list_array(pairs, lengths_to_offsets(np.minimum(counts, k)))


def _merge_top_k(lists_per_query: pa.ListArray, k: int) -> pa.ListArray:
    """Heap-merge each query's sorted neighbour lists and keep the top ``k``."""
    lists = lists_per_query.flatten()
    scores, ids = (field.to_numpy() for field in lists.flatten().flatten())
    pairs = zip((-scores).tolist(), ids.tolist())
    sorted_lists = (
        list(islice(pairs, size)) for size in lists.value_lengths().to_pylist()
    )
    merged = []
    for n_lists in lists_per_query.value_lengths().to_pylist():
        top_k = islice(heapq.merge(*islice(sorted_lists, n_lists)), k)
        merged.append([(-neg_score, vec_id) for neg_score, vec_id in top_k])
    return pa.array(merged, _NEIGHBOURS_ARROW_TYPE)
