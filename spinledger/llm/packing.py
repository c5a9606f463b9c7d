"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Pieces are hash-partitioned into groups of bounded size, so duplicates and hot sources do not cause
skew. ``bin_completion`` packs each group using only the piece lengths. The pieces in each group's
least-filled sequence are then pooled and repacked, until a single group remains.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from spinledger.llm import bin_completion
from spinledger.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_row_chunks,
)
from spinledger.llm.tokens import ids_to_binary, get_encoder, broadcast_tokenizer
from spinledger.llm.workers import prepare_workers
from spinledger.session import shuffle_partitions
from spinledger.sources.scratch import materialise

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENT_SCHEMA = (
    "row long, length long, sequence_id long, offset long, is_emptiest boolean"
)
_MIN_STEPS = 200_000


def split_into_pieces(
    docs: DataFrame,
    end_id: int,
    capacity: int = 2048,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, token_ids``. Each document is its token ids followed by
    ``end_id``; a null or empty text yields only ``end_id``. Documents longer than ``capacity`` are
    split into full pieces and a remainder. ``token_ids`` holds little-endian unsigned 32-bit
    integers. Each row is processed independently, including duplicates and rows with a null id.
    Extra columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_row_chunks(batches):
            ids, offsets = get_encoder(tokenizer.value).encode(texts, end_id)
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            doc_indices = offsets_to_segment_ids(piece_offsets)
            piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            bounds = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "token_ids": ids_to_binary(ids, bounds),
                }
            )

    rows = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return rows.mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    group_size: int = 16_384,
    steps_per_piece: float = 25,
) -> DataFrame:
    """Bin-pack pieces by their ``length`` column, adding ``sequence_id`` and ``offset``.

    The pieces in a sequence are contiguous from offset 0 and total at most ``capacity`` tokens.
    Sequence ids are arbitrary numbers. ``steps_per_piece`` only limits the search for a better
    packing than best fit; every piece is always placed. With ``math.inf`` each group is packed
    optimally, which may take exponential time.

    Duplicate rows are placed separately, and pieces of equal length are taken in input order. Other
    columns are preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    Empty input gives empty output. A null length or one outside 1 to ``capacity`` raises an error.
    """
    prepare_workers(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    validated_length = when(
        col("length").between(1, capacity), col("length")
    ).otherwise(raise_error(f"a piece's length must be from 1 to {capacity}"))
    # The generated row ids are non-deterministic, so materialise them before they are used.
    indexed = materialise(
        pieces.select(
            monotonically_increasing_id().alias("row"),
            validated_length.cast("long").alias("length"),
            struct("*").alias("content"),
        )
    )
    is_full = col("length") == capacity
    partial_pieces = indexed.filter(~is_full)
    placements = _place(
        partial_pieces.drop("content"), capacity, group_size, steps_per_piece
    )
    packed_full = indexed.filter(is_full).select(
        "content.*",
        col("row").alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
    )
    packed_partial = partial_pieces.join(placements, "row").select(
        "content.*", "sequence_id", "offset"
    )
    return packed_full.union(packed_partial)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``token_ids`` and ``pieces`` metadata."""
    piece_struct = struct("offset", "length", "doc_id", "piece", "token_ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(piece_struct)).alias("parts"),
    )
    token_ids = aggregate(
        "parts", lit(b""), lambda acc, part: concat(acc, part["token_ids"])
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        token_ids.alias("token_ids"),
        transform("parts", lambda part: part.dropFields("token_ids")).alias("pieces"),
    )


def _place(
    pieces: DataFrame, capacity: int, group_size: int, steps_per_piece: float
) -> DataFrame:
    """Return the ``row, sequence_id, offset`` placement of every piece."""

    def pack_group(table: pa.Table) -> pa.Table:
        return _pack_group(table, capacity, steps_per_piece)

    n_tasks = shuffle_partitions(pieces.sparkSession)
    completed_rounds = []
    n_pieces = pieces.count()
    prev_n_pieces = float("inf")
    while True:
        n_groups = max(1, -(-n_pieces // group_size))
        group = pmod(xxhash64("row", lit(len(completed_rounds))), lit(n_groups))
        partitioned = pieces.withColumn("group", group).repartition(
            min(4 * n_groups, n_tasks), "group"
        )
        placements = materialise(
            partitioned.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
        )
        if n_groups == 1 or 2 * n_pieces > prev_n_pieces:
            return reduce(DataFrame.union, completed_rounds, placements).drop(
                "length", "is_emptiest"
            )
        completed_rounds.append(placements.filter(~col("is_emptiest")))
        pieces = placements.filter("is_emptiest").select("row", "length")
        n_pieces, prev_n_pieces = pieces.count(), n_pieces


def _pack_group(pieces: pa.Table, capacity: int, steps_per_piece: float) -> pa.Table:
    pieces = pieces.sort_by("row")
    lengths = pieces["length"].to_numpy()
    max_steps = max(_MIN_STEPS, steps_per_piece * len(lengths))
    bins = bin_completion.pack_bins(lengths.tolist(), capacity, max_steps)

    order = np.fromiter(chain.from_iterable(bins), np.int64, len(lengths))
    bin_offsets = lengths_to_offsets(np.array([len(members) for members in bins]))
    first_in_bin = bin_offsets[offsets_to_segment_ids(bin_offsets)]
    row_ids = pieces["row"].to_numpy()[order]
    token_offsets = lengths_to_offsets(lengths[order])
    return pa.table(
        {
            "row": row_ids,
            "length": lengths[order],
            "sequence_id": row_ids[first_in_bin],
            "offset": token_offsets[:-1] - token_offsets[first_in_bin],
            "is_emptiest": first_in_bin == bin_offsets[-2],
        }
    )
