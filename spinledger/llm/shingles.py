"""Compute the word shingles of texts as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from spinledger.llm.batches import (
    splitmix64,
    lengths_to_offsets,
    run_start_mask,
    split_words,
)

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.StringArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes, and per-text offsets.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words yields a single shingle of all its words, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))

    # Append zeros to each text to pad short texts and stop windows from crossing text boundaries.
    padded = np.insert(hashes[words.codes], np.repeat(words.offsets[1:], width), 0)
    windows = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        windows *= _HASH_BASE
        windows += padded[shift : shift + len(windows)]
    windows = splitmix64(windows).view(np.int64)

    n_words = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    ends = starts + np.maximum(n_words - width + 1, n_words > 0)
    ordered = [
        np.sort(windows[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    sets = [shingles[run_start_mask(shingles)] for shingles in ordered]
    return np.concatenate(sets), lengths_to_offsets(
        np.array([len(shingles) for shingles in sets])
    )
