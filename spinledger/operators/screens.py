"""Shuffle-free pre-filtering of rows against a key set that is too large to broadcast."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from spinledger.sources.scratch import materialise

# Above this many keys per word, the false positive rate reaches about 50%.
MAX_KEYS_PER_WORD = 32


class BloomFilter:
    """A blocked Bloom filter over the rows of ``keys``. Each key sets three bits in one word."""

    def __init__(self, keys: DataFrame, n_words: int):
        self._n_words = n_words
        word_index, bitmask = self._place(keys.columns)
        words_df = keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        self._words = broadcast(materialise(words_df))

    def sift(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return all rows whose key is in the filter, plus some false positives.

        ``key_cols`` must have the same types as the keys the filter was built from.
        """
        word_index, bitmask = self._place(key_cols)
        is_set = col("_bits").bitwiseAND(bitmask) == bitmask
        return df.join(self._words, (col("_word") == word_index) & is_set, "left_semi")

    def _place(self, key_cols: Sequence[str]) -> tuple[Column, Column]:
        key_hash = xxhash64(*key_cols)
        one = lit(1).cast("long")
        offsets = [
            (shiftrightunsigned(key_hash, shift) % 64).cast("int")
            for shift in (46, 52, 58)
        ]
        bits = [call_function("shiftleft", one, offset) for offset in offsets]
        return pmod(key_hash, lit(self._n_words)), reduce(
            lambda x, y: x.bitwiseOR(y), bits
        )
