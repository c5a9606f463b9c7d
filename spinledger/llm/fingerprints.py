"""Document fingerprints based on locally consistent parsing.

A text is parsed into a hierarchy of phrases. At each level, runs of the same symbol are collapsed,
deterministic coin tossing (Cole and Vishkin, 1986) reduces the symbols to six colours, and a phrase
starts at every local maximum of the colours. The hash of a phrase's symbols (its "name") becomes a
symbol of the next level (Mehlhorn, Sundar and Uhrig, 1997). A phrase boundary depends only on five
symbols to its left and one to its right, so identical substrings produce identical phrases at any
offset, except near their ends.

Texts are parsed within each partition, without a shuffle. Parsing is vectorised over all texts in a
chunk, one level at a time.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    length,
    lit,
    lower,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    unhex,
    when,
)

from spinledger.llm.batches import (
    splitmix64,
    concat_ranges,
    iter_row_chunks,
    run_start_mask,
    iter_text_chunks,
    utf8_bytes,
)
from spinledger.llm.workers import prepare_workers

# Four rounds reduce 64-bit symbols to 128, 14, 8 and finally 6 colours.
_COIN_TOSSING_ROUNDS = 4
# With six colours, a phrase has at most 12 symbols.
_POSITION_WEIGHTS = splitmix64(np.arange(1, 17, dtype=np.uint64)) | np.uint64(1)
_RUN_SALT = np.uint64(0xD6E8FEB86659FD93)
_ROOT_BYTES = 8
_BIN_BYTES = 2
_EMPTY_BIN = np.uint64(np.iinfo(np.uint64).max)
# Small chunks keep the parser's arrays in the CPU cache.
_CHUNK_BYTES = 128 << 10


class _ParseLevel(NamedTuple):
    """The phrases at one parse level, for all texts not yet reduced to a single root phrase."""

    number: int
    names: np.ndarray
    starts: np.ndarray
    texts: np.ndarray
    sizes: np.ndarray


def fingerprint(text: Column | str, n_bins: int = 128, min_level: int = 2) -> Column:
    """Return a fixed-length hex fingerprint of a text, for use with ``estimate_similarity``.

    The fingerprint consists of the parse tree's root hash, which changes with any edit, and a
    one-permutation MinHash with ``n_bins`` bins over the hashes of the root and all phrases at
    ``min_level`` or above. Phrases are about three bytes long at level 1 and roughly triple with
    each level. Null is treated as empty text, whose fingerprint is all zeros. Identical texts have
    identical fingerprints, regardless of the other rows in the batch.
    """
    prepare_workers(SparkSession.active())

    @arrow_udf("binary")
    def sketch(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, _CHUNK_BYTES)
        sketches = [
            row.tobytes()
            for chunk in chunks
            for row in _compute_sketches(chunk, n_bins, min_level)
        ]
        return pa.array(sketches, pa.binary())

    return lower(F.hex(sketch(text)))


def estimate_similarity(a: Column | str, b: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrases from their fingerprints.

    Returns 1 for identical texts, including two empty ones, and null if either fingerprint is null.
    """

    def compare(pair: Column) -> Column:
        def count_bins(predicate) -> Column:
            def bin_matches(position: Column) -> Column:
                return predicate(
                    *[pair[side].substr(position, lit(_BIN_BYTES)) for side in "ab"]
                )

            return size(F.filter(bin_positions, bin_matches))

        empty_bin = lit(bytes(_BIN_BYTES))
        bin_positions = sequence(
            lit(_ROOT_BYTES + 1), length(pair["a"]), lit(_BIN_BYTES)
        )
        n_matching = count_bins(lambda x, y: (x == y) & (x != empty_bin))
        n_non_empty = count_bins(lambda x, y: (x != empty_bin) | (y != empty_bin))
        is_equal = pair["a"] == pair["b"]
        return when(is_equal, 1.0).when(~is_equal, try_divide(n_matching, n_non_empty))

    # Passing the pair through a lambda decodes each fingerprint once rather than once per bin.
    decoded = array(struct(unhex(a).alias("a"), unhex(b).alias("b")))
    return transform(decoded, compare)[0]


def extract_phrases(docs_df: DataFrame, min_level: int = 3) -> DataFrame:
    """Return ``doc_id, level, start, length, name`` for every phrase at ``min_level`` or above.

    ``start`` (zero-based) and ``length`` are in UTF-8 bytes. ``name`` is the phrase hash, so passages
    shared between documents produce phrases with the same ``name``. Rows are parsed independently
    and are not deduplicated. Null and empty texts produce no phrases, and other columns are ignored.
    """
    prepare_workers(docs_df.sparkSession)

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_row_chunks(batches, _CHUNK_BYTES):
            content, offsets = utf8_bytes(texts)
            for level in _parse_levels(content, offsets):
                if level.number < min_level:
                    continue
                text_indices = np.repeat(level.texts, level.sizes)
                ends = np.minimum(
                    np.append(level.starts[1:], len(content)), offsets[text_indices + 1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(text_indices),
                        "level": np.full(len(text_indices), level.number, np.int32),
                        "start": level.starts - offsets[text_indices],
                        "length": ends - level.starts,
                        "name": level.names.view(np.int64),
                    }
                )

    input_df = docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))
    return input_df.mapInArrow(
        parse_partition, "doc_id long, level int, start long, length long, name long"
    )


def _compute_sketches(texts: pa.StringArray, n_bins: int, min_level: int) -> np.ndarray:
    """Return one row of bytes per text: the root hash, then the MinHash bins (0 if empty)."""
    root_hashes = np.zeros(len(texts), np.uint64)
    min_hashes = np.full(len(texts) * n_bins, _EMPTY_BIN)

    def update_bins(text_indices: np.ndarray, hashes: np.ndarray) -> None:
        bins = hashes.astype(np.uint32).astype(np.int64) * n_bins >> 32
        np.minimum.at(min_hashes, text_indices * n_bins + bins, hashes)

    content, offsets = utf8_bytes(texts)
    for level in _parse_levels(content, offsets):
        root_hashes[level.texts] = level.names[np.cumsum(level.sizes) - 1]
        if level.number >= min_level:
            update_bins(np.repeat(level.texts, level.sizes), level.names)
    non_empty_indices = np.flatnonzero(np.diff(offsets))
    update_bins(non_empty_indices, root_hashes[non_empty_indices])

    bin_values = np.where(
        min_hashes == _EMPTY_BIN, 0, np.maximum(min_hashes.astype(np.uint16), 1)
    )
    parts = [root_hashes.astype(">u8"), bin_values.astype(">u2")]
    return np.hstack([part.view(np.uint8).reshape(len(texts), -1) for part in parts])


def _parse_levels(content: np.ndarray, offsets: np.ndarray) -> Iterator[_ParseLevel]:
    """Yield parse levels starting from level 1. A text's last level is its single root phrase."""
    text_indices = np.flatnonzero(np.diff(offsets))
    symbols = content
    byte_starts = np.arange(len(content))
    text_starts = offsets[text_indices]
    level_number = 0
    while len(text_indices):
        run_starts, symbols = _collapse_runs(symbols, text_starts)
        text_starts = np.searchsorted(run_starts, text_starts)
        boundaries = _find_landmarks(symbols, text_starts)
        symbols = _hash_phrases(symbols, boundaries)
        byte_starts = byte_starts[run_starts[boundaries]]
        phrase_counts = np.diff(
            np.searchsorted(boundaries, text_starts), append=len(boundaries)
        )
        level_number += 1
        yield _ParseLevel(
            level_number, symbols, byte_starts, text_indices, phrase_counts
        )

        is_active = phrase_counts > 1
        if not is_active.all():
            keep_mask = np.repeat(is_active, phrase_counts)
            symbols = symbols[keep_mask]
            byte_starts = byte_starts[keep_mask]
            text_indices = text_indices[is_active]
            phrase_counts = phrase_counts[is_active]
        text_starts = np.cumsum(phrase_counts) - phrase_counts


def _collapse_runs(
    symbols: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and a single symbol for each run of equal symbols within a text."""
    is_start = run_start_mask(symbols)
    is_start[text_starts] = True
    run_starts = np.flatnonzero(is_start)
    collapsed = symbols[run_starts].astype(np.uint64, copy=False)
    repeat_indices = np.flatnonzero(~is_start)
    np.add.at(
        collapsed, repeat_indices - np.arange(1, len(repeat_indices) + 1), _RUN_SALT
    )
    return run_starts, collapsed


def _find_landmarks(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return phrase start indices: each text's first symbol and its interior local colour maxima."""
    colours = symbols
    for _ in range(_COIN_TOSSING_ROUNDS):
        diff_bits = np.empty_like(colours)
        np.bitwise_xor(colours[1:], colours[:-1], out=diff_bits[1:])
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        bit_index = np.bitwise_count(lowest_bit - 1)
        colours = bit_index + bit_index + ((colours & lowest_bit) != 0)

    is_boundary = np.zeros(len(symbols) + 1, bool)
    is_boundary[1:-2] = (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:])
    # Disallow single-symbol phrases (except in single-symbol texts) so each level at least halves.
    is_boundary[text_starts - 1] = is_boundary[text_starts + 1] = False
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary)


def _hash_phrases(symbols: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Hash each phrase by applying SplitMix64 to the position-weighted sum of its symbols."""
    terms = _POSITION_WEIGHTS[
        concat_ranges(
            np.zeros_like(boundaries), np.diff(boundaries, append=len(symbols))
        )
    ]
    terms *= symbols + np.uint64(1)
    return splitmix64(np.add.reduceat(terms, boundaries))
