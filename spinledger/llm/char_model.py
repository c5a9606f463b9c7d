"""Character n-gram language model of the words in a corpus, fitted on all of its documents."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spinledger.llm.batches import iter_row_chunks, split_words, utf8_bytes
from spinledger.llm.count_tables import (
    MAX_IN_MEMORY_ENTRIES,
    InMemoryCountTable,
    PagedCountTable,
    build_count_table,
)
from spinledger.llm.workers import prepare_workers

ORDER = 5
WORD_END = 0
MAX_COST = 69.0

_SYMBOL_BITS = 12
CONTEXT_BITS = (ORDER - 1) * _SYMBOL_BITS
_N_LETTERS = (1 << _SYMBOL_BITS) - 1
# Multiplying by an odd number spreads keys over a hash table and keeps them distinct.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_GRAMS_PER_LOOKUP = 1 << 15
_CACHE_BITS = 20
_CHUNKS_PER_COUNT = 4
# Pseudo-count given to the estimate from the next shorter context.
_SMOOTHING = 4.0
_PUNCTUATION = ".,;:!?\"'()"


@dataclass(frozen=True)
class CharModel:
    """Language model backed by counts of character n-grams within words.

    A context is the last symbols of the current word packed into one integer, 0 at a word's start.
    """

    counts: InMemoryCountTable | PagedCountTable

    def cost(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the negative log probability of each symbol given its context."""
        ngrams = _append_symbols(contexts, symbols)
        slots = ((ngrams * _HASH_MULTIPLIER) >> (64 - _CACHE_BITS)).view(np.int64)
        cached = self._recent.take(slots)
        costs = cached["cost"]
        misses = np.flatnonzero(cached["gram"] != ngrams)
        for start in range(0, len(misses), _GRAMS_PER_LOOKUP):
            chunk = misses[start : start + _GRAMS_PER_LOOKUP]
            costs[chunk] = self._learn(ngrams[chunk], slots[chunk])
        return costs

    def end_costs(self, contexts: np.ndarray) -> np.ndarray:
        """Return the negative log probability that the word ends after each context."""
        return self.cost(contexts, np.zeros_like(contexts))

    @cached_property
    def _recent(self) -> np.ndarray:
        """Direct-mapped cache of recent n-gram costs. Results never depend on its contents."""
        return np.zeros(1 << _CACHE_BITS, [("gram", np.uint64), ("cost", np.float64)])

    def _learn(self, ngrams: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Compute and cache costs. Duplicates of the n-gram that owns a slot reuse its cost."""
        indices = np.arange(len(ngrams))
        self._recent["gram"][slots] = indices
        owners = self._recent["gram"][slots].view(np.int64)
        owners = np.where(ngrams[owners] == ngrams, owners, indices)
        to_compute = np.flatnonzero(owners == indices)
        entries = np.empty(len(ngrams), self._recent.dtype)
        entries["gram"], entries["cost"][to_compute] = ngrams, self._gram_costs(
            ngrams[to_compute]
        )
        self._recent[slots[to_compute]] = entries[to_compute]
        return entries["cost"][owners]

    def _gram_costs(self, ngrams: np.ndarray) -> np.ndarray:
        orders = np.array([[[n], [n + 1]] for n in range(ORDER)], np.uint64)
        keys = _keys(np.stack([ngrams >> _SYMBOL_BITS, ngrams]), orders)
        probability = np.float32(2.0**-_SYMBOL_BITS)
        for context_count, ngram_count in self.counts.look_up(keys.ravel()).reshape(
            keys.shape
        ):
            probability = (ngram_count + _SMOOTHING * probability) / (
                context_count + _SMOOTHING
            )
        costs = -np.log(np.maximum(probability, np.exp(-MAX_COST)))
        return np.where(ngrams == 0, 0, quantise_costs(costs))


def quantise_costs(costs: np.ndarray) -> np.ndarray:
    """Round costs to a fixed-point grid so that their sums are exact and order-independent."""
    return np.rint(costs * 2**16) / 2**16


def encode_letter(letter: str) -> int:
    """Return the model's symbol for a letter. Distant Unicode scripts share symbols."""
    return ord(letter) % _N_LETTERS + 1


def advance_contexts(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Advance each context by one symbol, resetting it at the end of a word."""
    return _ngram_suffix(_append_symbols(contexts, symbols), ORDER - 1) * (
        symbols != WORD_END
    )


def is_full_context(contexts: np.ndarray) -> np.ndarray:
    """Return a mask of the contexts that hold the maximum number of symbols."""
    return contexts >= 1 << (CONTEXT_BITS - _SYMBOL_BITS)


def unpack_contexts(contexts: np.ndarray) -> np.ndarray:
    """Unpack contexts into one row of symbols per position, right-padded with ``WORD_END``."""
    for _ in range(ORDER - 2):
        contexts = np.where(
            is_full_context(contexts), contexts, contexts << _SYMBOL_BITS
        )
    return np.stack(
        [
            _ngram_suffix(contexts >> (n * _SYMBOL_BITS), 1)
            for n in reversed(range(ORDER - 1))
        ]
    )


def fit_char_model(docs: DataFrame, max_held: int = MAX_IN_MEMORY_ENTRIES) -> CharModel:
    """Fit the model on every alphabetic word in the ``text`` column, ignoring nulls.

    Only counts are shuffled. The model has one entry per distinct n-gram, without pruning. Up to
    ``max_held`` entries are held in memory; a larger table stays in shared storage.
    """
    prepare_workers(docs.sparkSession)
    ngram_counts = (
        docs.select(col("text").cast("string"))
        .mapInArrow(_count_partition, "key long, n double")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    return CharModel(build_count_table(ngram_counts, max_held))


def _count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams, summing the highest order over several chunks before deriving lower orders."""
    chunk_counts = (
        _count_longest_ngrams(texts) for _, texts in iter_row_chunks(batches)
    )
    while group := list(islice(chunk_counts, _CHUNKS_PER_COUNT)):
        ngrams, counts = map(np.concatenate, zip(*group))
        if len(ngrams):
            yield from _expand_ngram_orders(ngrams, counts)


def _count_longest_ngrams(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    normalised = pc.utf8_lower(pc.ascii_trim(words.distinct, _PUNCTUATION))
    is_alpha = pc.utf8_is_alpha(normalised)
    alpha_words = pc.binary_join_element_wise(normalised.filter(is_alpha), " ", "")
    word_counts = np.bincount(words.codes, minlength=len(normalised))[
        is_alpha.to_numpy(zero_copy_only=False)
    ]

    ngrams = symbols = _text_to_symbols(utf8_bytes(alpha_words)[0].tobytes().decode())
    continues_word = np.roll(symbols != WORD_END, 1)
    for _ in range(ORDER - 1):
        ngrams = _append_symbols(np.roll(ngrams, 1) * continues_word, symbols)
    codes, ngrams = _dictionary_encode(ngrams)
    return ngrams, np.bincount(
        codes, np.repeat(word_counts, pc.utf8_length(alpha_words).to_numpy())
    )


def _expand_ngram_orders(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    n_words = counts[_ngram_suffix(ngrams, 1) == WORD_END].sum()
    for order in range(ORDER, 0, -1):
        codes, ngrams = _dictionary_encode(_ngram_suffix(ngrams, order))
        counts = np.bincount(codes, counts)
        yield pa.record_batch({"key": _keys(ngrams, order), "n": counts})
    # The empty context occurs once per symbol; a word-start context of any order, once per word.
    start_counts = {0: counts.sum()} | dict.fromkeys(range(2, ORDER), n_words)
    keys = np.concatenate(
        [_keys(np.zeros(1, np.uint64), order) for order in start_counts]
    )
    yield pa.record_batch({"key": keys, "n": list(start_counts.values())})


def _dictionary_encode(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(ngrams).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()


def _text_to_symbols(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return np.where(code_points == ord(" "), WORD_END, code_points % _N_LETTERS + 1)


def _append_symbols(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return contexts << _SYMBOL_BITS | symbols


def _ngram_suffix(ngrams: np.ndarray, order: int | np.ndarray) -> np.ndarray:
    return ngrams & ((1 << (order * _SYMBOL_BITS)) - 1)


def _keys(ngrams: np.ndarray, order: int | np.ndarray) -> np.ndarray:
    """Return a unique key for each n-gram of the given order."""
    tagged = _ngram_suffix(ngrams, order) | order << (ORDER * _SYMBOL_BITS)
    return (tagged * _HASH_MULTIPLIER).view(np.int64)
