"""Lookup tables of counts by 64-bit key for tasks: in memory if small, else in shared files."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, shiftright

from spinledger.llm import shards
from spinledger.llm.batches import run_start_mask
from spinledger.sources.scratch import materialise, new_scratch_path

MAX_IN_MEMORY_ENTRIES = 1 << 21

_ENTRIES_PER_PAGE = 1 << 12
_PAGES_PER_FILE = 1 << 10


@dataclass(frozen=True)
class InMemoryCountTable:
    """A count table that is sent to executors in full, at 12 bytes per entry."""

    keys: np.ndarray
    counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if the key is missing."""
        sorted_keys, counts, bucket_starts, shift = self._index
        keys = keys.view(np.uint64)
        positions = bucket_starts.take((keys >> shift).view(np.int64)).astype(np.intp)
        pending = np.flatnonzero(sorted_keys.take(positions) < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[sorted_keys[positions[pending]] < keys[pending]]
        return counts.take(positions) * (sorted_keys.take(positions) == keys)

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Sort the entries, bucket them by leading key bits and index each bucket's start."""
        keys = np.append(self.keys, -1).view(np.uint64)
        order = np.argsort(keys, kind="stable")
        bits = len(keys).bit_length() + 1
        bucket_starts = np.searchsorted(
            keys[order] >> 64 - bits, np.arange(1 << bits, dtype=np.uint64)
        )
        counts = np.append(self.counts, np.float32(0))
        return keys[order], counts[order], bucket_starts.astype(np.int32), 64 - bits


@dataclass(frozen=True)
class PagedCountTable:
    """A count table hash-partitioned into sorted pages. Only file paths are sent to executors."""

    files: tuple[str, ...]
    n_pages: int

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if missing, reading only the pages the keys map to."""
        counts = np.zeros(len(keys), np.float32)
        pages = (keys >> 32) % self.n_pages
        for file_number, in_file in _group_indices_by_value(pages // _PAGES_PER_FILE):
            with shards.open_file(self.files[file_number]) as source:
                reader = pa.ipc.open_file(source)
                for page, in_page in _group_indices_by_value(
                    pages[in_file] % _PAGES_PER_FILE
                ):
                    page_keys, page_counts = (
                        column.to_numpy() for column in reader.get_batch(page).columns
                    )
                    key_indices = in_file[in_page]
                    positions = np.searchsorted(page_keys, keys[key_indices])
                    is_match = positions < np.searchsorted(
                        page_keys, keys[key_indices], side="right"
                    )
                    counts[key_indices[is_match]] = page_counts[positions[is_match]]
        return counts


def build_count_table(
    counts: DataFrame, max_in_memory: int = MAX_IN_MEMORY_ENTRIES
) -> InMemoryCountTable | PagedCountTable:
    """Build a lookup table from ``key, n`` rows, whose keys must be distinct hashes.

    A table with more than ``max_in_memory`` entries is written to the scratch directory and is
    valid only while that directory exists. Both table types return the same results.
    """
    counts = materialise(counts.select("key", col("n").cast("float")))
    n_entries = counts.count()
    if n_entries <= max_in_memory:
        return InMemoryCountTable(
            *(column.to_numpy() for column in counts.toArrow().columns)
        )

    spark = counts.sparkSession
    n_pages = n_entries // _ENTRIES_PER_PAGE + 1
    output_dir = shards.prepare_output_folder(spark, new_scratch_path(spark, "counts"))

    def write_file(group_key: tuple, entries: pa.Table) -> pa.Table:
        entries = entries.sort_by(
            [("page", "ascending"), ("key", "ascending")]
        ).combine_chunks()
        pages = entries["page"].to_numpy() % _PAGES_PER_FILE
        page_offsets = np.searchsorted(pages, np.arange(_PAGES_PER_FILE + 1))
        file_name = shards.attempt_file_name(0, ".arrow")
        batch = entries.select(["key", "n"]).to_batches()[0]
        with shards.create(output_dir, file_name) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            for start, end in zip(page_offsets, page_offsets[1:]):
                writer.write(batch[start:end])
        return pa.table(
            {"number": [group_key[0].as_py()], "file": [f"{output_dir}/{file_name}"]}
        )

    manifest = (
        counts.withColumn("page", pmod(shiftright("key", 32), lit(n_pages)))
        .withColumn("number", floor(col("page") / _PAGES_PER_FILE))
        .groupBy("number")
        .applyInArrow(write_file, "number long, file string")
    )
    return PagedCountTable(
        tuple(file for _, file in sorted(manifest.collect())), n_pages
    )


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values)
    group_starts = np.flatnonzero(run_start_mask(values[order]))
    return zip(values[order[group_starts]].tolist(), np.split(order, group_starts[1:]))
