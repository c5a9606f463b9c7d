"""Vectorised helpers for the texts in an Arrow batch, avoiding per-word Python loops."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.StringArray]:
    """Yield consecutive chunks of whole texts, about ``max_bytes`` each, with nulls as ``""``."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    chunk_ids = offsets[:-1] * round(offsets[-1] / max_bytes) // (offsets[-1] + 1)
    boundaries = [*np.flatnonzero(run_start_mask(chunk_ids)), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end].fill_null("").cast(pa.string())


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Yield ``(rows, texts)`` for each ``iter_text_chunks`` chunk of the ``text`` column."""
    for batch in batches:
        start = 0
        for texts in iter_text_chunks(batch["text"], max_bytes):
            yield batch.slice(start, len(texts)), texts
            start += len(texts)


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes and the offsets that delimit each text."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return content, (offsets - offsets[0]).astype(np.int64)


def split_words(texts: pa.StringArray) -> EncodedWords:
    """Split texts on ASCII whitespace into non-empty, dictionary-encoded words."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Drop the empty words produced by leading or trailing whitespace and by empty texts.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    offsets -= np.searchsorted(empty_indices, offsets)
    return EncodedWords(encoded.dictionary, np.delete(codes, empty_indices), offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the segments of ``values`` as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective finaliser of the SplitMix64 generator."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class MemoCache:
    """Memoises an expensive function of string arrays, using at most ``max_bytes``.

    When full, it evicts the newer half of its entries, since the older half holds the common
    strings. Results never depend on the cache contents.
    """

    def __init__(
        self, compute: Callable[[pa.StringArray], pa.Array], max_bytes: int = 24 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = pa.array([], pa.string())
        self._values = compute(self._keys)

    def __call__(self, strings: pa.StringArray) -> pa.Array:
        encoded = strings.dictionary_encode()
        lookup_keys = encoded.dictionary
        lookup_indices = (
            pc.index_in(self._keys, value_set=lookup_keys).fill_null(-1).to_numpy()
        )
        hit_slots = np.flatnonzero(lookup_indices >= 0)
        slots = np.full(len(lookup_keys), -1)
        slots[lookup_indices[hit_slots]] = hit_slots

        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._keys) + np.arange(len(misses))
        new_keys = lookup_keys.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(new_keys)])
        self._keys = pa.concat_arrays([self._keys, new_keys])
        results = self._values.take(slots[encoded.indices.to_numpy()])

        while self._keys.nbytes + self._values.nbytes > self._max_bytes and len(
            self._keys
        ):
            half = len(self._keys) // 2
            self._keys, self._values = self._keys[:half], self._values[:half]
        return results
