"""Detect and collapse periodic word repetitions in text.

A *run* is a maximal periodic span of words: its smallest period extends to neither adjacent word.
Under one of two opposite word orderings, a rotation of its period is the longest Lyndon word at its
position (Bannai et al., "The runs theorem", 2017). The two Lyndon arrays therefore give two
candidate roots per word, and longest common extension (LCE) queries on both sides of a root give
its run. All comparisons are exact. Texts are processed within their partition, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    call_function,
    col,
    get,
    size,
    when,
)

from spinledger.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
    iter_text_chunks,
)
from spinledger.llm.lyndon import lyndon_arrays
from spinledger.llm.workers import prepare_workers

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "runs array<struct<start long, length long, period long>>, collapsed string"
)
# Grouping holds several Python objects per word, so use small chunks to limit memory.
_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class RepetitionThresholds:
    """Minimum size of a reported run, in words (``min_words``) and periods (``min_periods``)."""

    min_words: int = 6
    min_periods: float = 4

    def __post_init__(self):
        if self.min_periods < 2:
            raise ValueError("a run holds its period at least twice")


def periodic_runs(
    text: Column | str, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> Column:
    """Return a struct column with all ``runs`` in the text and the ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run has a
    ``start``, ``length`` and ``period`` in words. Runs are sorted by start, then period, and may
    overlap or nest. Collapsing drops every word after the first period of a run and joins the rest
    with single spaces. Null and empty texts have no runs and collapse to an empty string. Long
    texts are never split and need about 300 bytes of memory per word.
    """
    prepare_workers(SparkSession.active())

    @arrow_udf(_RESULT_SCHEMA)
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [_find_runs_in_texts(chunk, thresholds) for chunk in chunks]
        )

    return find_runs_udf(text)


def summarise_runs(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return ``n_runs``, the longest run and the ``periodic_runs`` fields per ``doc_id, text`` row.

    The longest run (the first, on ties) is reported as ``start``, ``length``, ``period`` and
    ``exponent_milli``, its number of periods times 1000. These are null if there is no run. Rows
    are processed independently, including duplicates and rows with a null id. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """

    def pick_longer(acc: Column, run: Column) -> Column:
        return when(run["length"] > acc["length"], run).otherwise(acc)

    runs_df = docs.select("doc_id", periodic_runs("text", thresholds).alias("found"))
    longest = aggregate("found.runs", get("found.runs", 0), pick_longer)
    exponent = call_function("div", 1000 * col("longest.length"), col("longest.period"))
    return runs_df.withColumn("longest", longest).select(
        "doc_id",
        size("found.runs").cast("long").alias("n_runs"),
        "longest.*",
        exponent.alias("exponent_milli"),
        "found.*",
    )


def find_runs(symbols: np.ndarray, thresholds: RepetitionThresholds) -> np.ndarray:
    """Return the runs of a sequence as an array with three rows: starts, lengths and periods."""
    n, lce_index = len(symbols), _LceIndex(symbols)
    roots = np.tile(np.arange(n), 2)
    periods = np.concatenate(lyndon_arrays(symbols))
    # A run is detected from its first root, so the next period must start with the same symbol.
    repeats = (roots + periods < n) & (
        symbols[roots] == symbols.take(roots + periods, mode="clip")
    )
    roots, periods = roots[repeats], periods[repeats]

    left_lce = lce_index.leftward(roots, roots + periods)
    lengths = left_lce + periods + lce_index.rightward(roots, roots + periods)
    min_lengths = np.maximum(thresholds.min_words, thresholds.min_periods * periods)
    is_valid = (left_lce < periods) & (lengths >= min_lengths)
    runs = np.stack([roots - left_lce, lengths, periods])[:, is_valid]
    # Deduplicate, since a run at the end of the sequence has a root under both orderings.
    return runs[:, np.unique(runs[0] * n + runs[2], return_index=True)[1]]


class _LceIndex:
    """Longest common extension index, built by prefix doubling over lengths 1, 2, 4, ...

    A substring that is unique or runs past the end gets rank 0 and is skipped at later levels.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[tuple[int, np.ndarray]] = []
        keys = symbols
        positions = np.arange(len(symbols))
        width = 1
        while len(positions):
            _, codes, counts = np.unique(keys, return_inverse=True, return_counts=True)
            ranks = np.zeros(len(symbols) + 1, np.int32)
            ranks[positions] = (codes + 1) * (counts[codes] > 1)
            self._levels.insert(0, (width, ranks))
            positions = positions[
                (ranks[positions] > 0) & (ranks[positions + width] > 0)
            ]
            keys = ranks[positions].astype(np.int64) << 32 | ranks[positions + width]
            width *= 2

    def rightward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the common prefix lengths of the suffixes starting at ``a`` and ``b``."""
        lce = np.zeros_like(a)
        for width, ranks in self._levels:
            rank_a = ranks[a + lce]
            lce += width * ((rank_a > 0) & (rank_a == ranks[b + lce]))
        return lce

    def leftward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the common suffix lengths of the prefixes ending just before ``a`` and ``b``."""
        lce = np.zeros_like(a)
        for width, ranks in self._levels:
            rank_a, rank_b = (
                ranks[np.maximum(end - lce - width, -1)] for end in (a, b)
            )
            lce += width * ((rank_a > 0) & (rank_a == rank_b))
        return lce


def _find_runs_in_texts(
    texts: pa.StringArray, thresholds: RepetitionThresholds
) -> pa.StructArray:
    words = split_words(texts)
    # Prefix each word code with its text's index so that runs cannot cross text boundaries.
    symbols = offsets_to_segment_ids(words.offsets) << 32 | words.codes
    starts, lengths, periods = find_runs(symbols, thresholds)
    run_offsets = np.searchsorted(starts, words.offsets)
    local_starts = starts - words.offsets[offsets_to_segment_ids(run_offsets)]
    runs = pa.StructArray.from_arrays([local_starts, lengths, periods], _RUN_FIELDS)

    drop_starts = np.bincount(starts + periods, minlength=len(symbols) + 1)
    drop_ends = np.bincount(starts + lengths, minlength=len(symbols) + 1)
    keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
    kept_words = to_list_array(
        words.distinct.take(words.codes[keep_mask]),
        lengths_to_offsets(keep_mask)[words.offsets],
    )
    fields = [to_list_array(runs, run_offsets), pc.binary_join(kept_words, " ")]
    return pa.StructArray.from_arrays(fields, ["runs", "collapsed"])
