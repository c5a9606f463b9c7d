"""Bitsets of small integers, stored as arrays of 64-bit words for constant-memory aggregation."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    floor,
    getbit,
    lit,
    when,
)

from spinledger.functions.numbers import or_zero

_WORD_BITS = 64


def collect_bitset(index: Column, size: int) -> Column:
    """Aggregate indices in ``[0, size)`` into a bitset, returned as an array of words."""
    mask = call_function(
        "shiftleft", lit(1).cast("long"), (index % _WORD_BITS).cast("int")
    )
    word_index = floor(index / _WORD_BITS)
    return array(*[or_zero(bit_or(when(word_index == i, mask))) for i in _words(size)])


def has_bit(bitset_col: str, index: int) -> Column:
    """Return 1 if the bit at ``index`` is set, otherwise 0."""
    return getbit(col(bitset_col)[index // _WORD_BITS], lit(index % _WORD_BITS))


def intersect_bitsets(bitset_cols: list[str], size: int) -> Column:
    """Return the intersection (bitwise AND) of the bitsets."""
    return array(*[_intersect_word(bitset_cols, i) for i in _words(size)])


def count_bitset_intersection(bitset_cols: list[str], size: int) -> Column:
    """Count the bits that are set in all of the bitsets."""
    return sum(bit_count(_intersect_word(bitset_cols, i)) for i in _words(size))


def _intersect_word(bitset_cols: list[str], word_index: int) -> Column:
    return reduce(
        lambda acc, x: acc.bitwiseAND(x), [col(c)[word_index] for c in bitset_cols]
    )


def _words(size: int) -> range:
    return range(size // _WORD_BITS + 1)
