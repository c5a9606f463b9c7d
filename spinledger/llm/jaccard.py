"""Exact Jaccard self-join of documents on word shingles, implemented as a T-occurrence search.

A set of ``n`` shingles can only match sets that contain at least ``T = ceil(threshold * n)`` of
them. None of the steps below introduces false negatives.

1. Filter out documents with more than ``n - T`` shingles that occur in no other document, since
   they cannot match anything. This single aggregation resolves most documents.
2. Collapse identical sets into one equivalence class, regardless of the number of duplicates.
3. Partition the classes into blocks of bounded size, co-locating similar ones. Route each class as
   a query to every block that shares one of its ``n - T + 1`` rarest shingles (prefix filtering).
4. Search each tile, which is a block plus a bounded subset of its queries: build the block's
   inverted index, run ``divide_skip`` for each query, and return a spanning forest and match counts
   instead of pairs.
5. Merge the forests into connected components.

Shingles are compared by 64-bit hash and whole sets by 128-bit hash.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from spinledger.functions.numbers import or_zero, sum_columns
from spinledger.llm.batches import to_list_array, lengths_to_offsets, iter_row_chunks
from spinledger.llm.divide_skip import InvertedIndex
from spinledger.llm.shingles import shingle_sets
from spinledger.llm.workers import prepare_workers
from spinledger.operators.graphs import connected_components
from spinledger.operators.skew import attach, broadcast_if_small
from spinledger.session import shuffle_partitions
from spinledger.sources.scratch import cleans_up, materialise

_MIN_BLOCK_SHINGLES = 1 << 16
_MAX_BLOCK_SHINGLES = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard index of their ``width``-word shingles is >= ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive and threshold above 0 and at most 1"
            )

    def min_overlap(self, size):
        """Return ``ceil(threshold * size)`` in integer arithmetic for a scalar, array or column."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        scaled = size * ratio.numerator + (ratio.denominator - 1)
        if isinstance(size, Column):
            return call_function("div", scaled, lit(ratio.denominator))
        return scaled // ratio.denominator


@cleans_up
def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int | None = None,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for each document in ``doc_id, text``.

    ``component_id`` is the lowest id in the document's connected component, including its own.
    ``n_links`` counts the other documents it matches, including exact duplicates. The threshold is
    inclusive. Null or empty texts have no shingles and match nothing; long texts are not truncated.
    Rows with the same id are treated as one document, represented by the largest shingle set. Rows
    with a null id and extra columns are ignored, and empty input gives empty output.
    ``block_shingles`` only affects task size.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    docs = docs.filter(isnotnull("doc_id"))

    prefiltered = materialise(_prefilter_unique_docs(docs, similarity))
    is_unique = isnotnull("n_shingles")
    candidate_ids = prefiltered.filter(~is_unique).select("doc_id")
    candidate_docs = docs.join(
        broadcast_if_small(candidate_ids, candidate_ids.count()), "doc_id", "left_semi"
    )
    sets = materialise(_build_shingle_sets(candidate_docs, similarity.width))

    members = materialise(_group_identical_sets(sets))
    representatives = members.filter("doc_id = class_id AND n_shingles > 0")
    family_weights = representatives.groupBy("family").agg(
        F.sum("n_shingles").alias("weight")
    )
    total_weight, max_weight = family_weights.agg(
        or_zero(F.sum("weight")), or_zero(F.max("weight"))
    ).first()
    block_shingles = block_shingles or _choose_block_size(
        max_weight, shuffle_partitions(docs.sparkSession)
    )
    assignments = _assign_blocks(
        attach(representatives, family_weights, ["family"]),
        total_weight,
        block_shingles,
    )
    classes = materialise(_with_shingles(assignments, sets))

    matches = materialise(_find_linked_classes(classes, similarity, block_shingles))
    components = connected_components(
        matches.filter("class_id != root"), "class_id", "root"
    )
    match_counts = matches.groupBy("class_id").agg(*sum_columns("n_linked"))
    class_results = match_counts.join(
        components.withColumnRenamed("node", "class_id"), "class_id"
    )

    candidate_results = attach(members, class_results, ["class_id"]).select(
        "doc_id",
        "n_shingles",
        coalesce("component", "class_id").alias("component_id"),
        (col("n_copies") - 1 + or_zero("n_linked")).alias("n_links"),
    )
    return candidate_results.union(
        prefiltered.filter(is_unique).select("*", "doc_id", lit(0))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the lowest id in each cluster of near-duplicates.

    All columns are preserved. Texts without words match nothing and are always kept, as are rows
    with a null id. Rows with the same id are kept or dropped together.
    """
    clusters = jaccard_join(docs, similarity)
    duplicate_ids = clusters.filter("doc_id != component_id").select("doc_id")
    deduplicated = docs.join(
        broadcast_if_small(duplicate_ids, duplicate_ids.count()), "doc_id", "left_anti"
    )
    return deduplicated.select(docs["*"])


def _prefilter_unique_docs(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id, n_shingles``, with a null size unless the document provably has no match.

    The proof only needs enough unique shingles, not all of them, so this samples a hash range twice
    as wide as the fraction by which two matching sets can differ. Unresolved documents go through
    the full search.
    """
    width = similarity.width
    max_hash = np.uint64(min(int(2 * (1 - similarity.threshold) * 2**64), 2**64 - 1))

    def sample_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_row_chunks(batches):
            shingles, offsets = shingle_sets(texts, width)
            in_range = shingles.view(np.uint64) <= max_hash
            sampled = to_list_array(
                shingles[in_range], lengths_to_offsets(in_range)[offsets]
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "shingles": sampled,
                }
            )

    size = col("n_shingles")
    unique_docs = (
        docs.mapInArrow(
            sample_shingles, "doc_id long, n_shingles long, shingles array<long>"
        )
        .select("doc_id", size, explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("n"),
            F.min("doc_id").alias("doc_id"),
            F.min(size).alias("size"),
        )
        .filter("n = 1")
        .groupBy("doc_id", col("size").alias("n_shingles"))
        .count()
        .filter(col("count") > size - similarity.min_overlap(size))
    )
    doc_ids = docs.groupBy("doc_id").agg((count("*") == 1).alias("is_single"))
    unique_sizes = unique_docs.select("doc_id", lit(True).alias("is_single"), size)
    return doc_ids.join(unique_sizes, ["doc_id", "is_single"], "left").drop("is_single")


def _build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_row_chunks(batches):
            shingles, offsets = shingle_sets(texts, width)
            # Empty sets must not count as duplicates, so use the document id as their digest.
            digests = [
                xxh3_128_digest(doc_shingles) if len(doc_shingles) else doc_id.tobytes()
                for doc_shingles, doc_id in zip(
                    np.split(shingles, offsets[1:-1]), rows["doc_id"].to_numpy()
                )
            ]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(digests, pa.binary()),
                    "shingles": to_list_array(shingles, offsets),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, shingles array<long>"
    return docs.mapInArrow(shingle_batches, schema).withColumn(
        "family", get("shingles", 0)
    )


def _group_identical_sets(sets: DataFrame) -> DataFrame:
    """Label each document with the lowest id and the count of documents with an identical set."""
    largest_set = F.max(struct("n_shingles", "digest", "family")).alias("set")
    members = sets.groupBy("doc_id").agg(largest_set).select("doc_id", "set.*")
    classes = members.groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("n_copies")
    )
    return attach(members, classes, ["digest"])


def _choose_block_size(max_family_weight: int, n_tasks: int) -> int:
    """Size blocks so the largest family yields about one tile per task, within memory limits.

    A family's sets are replicated to each of its blocks, so more blocks would only add shuffle.
    """
    return min(
        max(int(max_family_weight / n_tasks**0.5), _MIN_BLOCK_SHINGLES),
        _MAX_BLOCK_SHINGLES,
    )


def _assign_blocks(
    classes: DataFrame, total_shingles: int, block_shingles: int
) -> DataFrame:
    """Assign each class a ``block`` by ``family``, the minimum hash that similar sets often share.

    A family is salted across several blocks if its ``weight`` in shingles exceeds the block size.
    """
    salt = pmod(F.hash("class_id"), ceil(col("weight") / block_shingles))
    n_blocks = total_shingles // block_shingles + 1
    return classes.withColumn("block", pmod(xxhash64("family", salt), lit(n_blocks)))


def _with_shingles(classes: DataFrame, sets: DataFrame) -> DataFrame:
    join_keys = ["doc_id", "digest"]
    joined = classes.join(
        sets.select(*join_keys, "shingles"), join_keys
    ).dropDuplicates(join_keys)
    return joined.select("class_id", "n_copies", "n_shingles", "block", "shingles")


def _find_linked_classes(
    classes: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return ``class_id, root, n_linked`` for each matched class in each tile."""
    routes = materialise(_route_to_candidate_blocks(classes, similarity))
    # Most blocks are queried mainly by their own classes, over short posting lists. Hot blocks are
    # salted into more lanes to bound both the query count and the list merging work per tile.
    load = greatest(F.sum("n_shingles") / 2, F.sum("n_entries") / 8)
    lane_counts = routes.groupBy("block").agg(
        ceil(load / block_shingles).alias("n_lanes")
    )
    assignments = classes.select(
        "class_id", "block", lit(False).alias("is_query")
    ).union(routes.select("class_id", "block", lit(True)))
    query_lane = array(pmod(xxhash64("class_id"), "n_lanes"))
    all_lanes = sequence(lit(0).cast("long"), col("n_lanes") - 1)

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, similarity)

    return (
        attach(assignments, lane_counts, ["block"], "inner")
        .withColumn(
            "lane", explode(when(col("is_query"), query_lane).otherwise(all_lanes))
        )
        .join(classes.drop("block"), "class_id")
        .repartition(shuffle_partitions(classes.sparkSession), "block", "lane")
        .groupBy("block", "lane")
        .applyInArrow(search_tile, "class_id long, root long, n_linked long")
    )


def _route_to_candidate_blocks(
    classes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``class_id, n_shingles, block, n_entries`` for blocks that may hold an earlier match.

    Classes are ordered by size and id, and the later class of a matching pair finds the earlier.
    ``n_entries`` estimates the length of the short posting lists the class merges in that block.
    """
    size = col("n_shingles")
    postings = classes.select(
        "class_id", size, "block", explode("shingles").alias("shingle")
    )
    frequencies = (
        postings.groupBy("shingle").agg(count("*").alias("length")).filter("length > 1")
    )

    # Unique shingles (dropped above) are the rarest, so select the n - T + 1 rarest by skipping the
    # T - 1 most frequent.
    frequency_window = Window.partitionBy("class_id").orderBy(desc("length"), "shingle")
    prefixes = materialise(
        attach(postings, frequencies, ["shingle"], "inner")
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= similarity.min_overlap(size))
        .select("shingle", "block", struct(size, "class_id").alias("member"))
    )
    block_index = prefixes.groupBy("shingle", "block").agg(
        F.min("member").alias("earliest"), count("*").alias("n_entries")
    )
    return (
        prefixes.drop("block")
        .join(block_index, "shingle")
        .filter(col("earliest") < col("member"))
        .groupBy("member.class_id", "member.n_shingles", "block")
        .agg(*sum_columns("n_entries"))
    )


def _search_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    sort_order = [
        (name, "ascending") for name in ("is_query", "n_shingles", "class_id")
    ]
    tile = tile.sort_by(sort_order)
    ids, sizes, n_copies = (
        tile[name].to_numpy() for name in ("class_id", "n_shingles", "n_copies")
    )
    shingles = tile["shingles"].combine_chunks().flatten().to_numpy()
    offsets = lengths_to_offsets(sizes)
    n_indexed = tile["is_query"].combine_chunks().false_count
    index = InvertedIndex(shingles[: offsets[n_indexed]], offsets[: n_indexed + 1])
    keys = list(zip(sizes.tolist(), ids.tolist()))

    nodes, row_to_node = np.unique(ids, return_inverse=True)
    roots = nodes.copy()
    n_linked = np.zeros(len(nodes), np.int64)
    for query in range(n_indexed, len(tile)):
        min_overlap = similarity.min_overlap(keys[query][0])
        start, end = (
            bisect_left(keys, key, 0, n_indexed)
            for key in ((min_overlap,), keys[query])
        )
        if start == end:
            continue
        query_shingles = shingles[offsets[query] : offsets[query + 1]]
        candidates, overlaps = index.search(query_shingles, min_overlap, start, end)
        matches = candidates[
            overlaps
            >= similarity.min_overlap(
                len(query_shingles) + sizes[candidates] - overlaps
            )
        ]
        if len(matches):
            n_linked[row_to_node[query]] += n_copies[matches].sum()
            n_linked[row_to_node[matches]] += n_copies[query]
            roots_to_merge = roots[row_to_node[[query, *matches]]]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"class_id": nodes, "root": roots, "n_linked": n_linked}).filter(
        n_linked > 0
    )
