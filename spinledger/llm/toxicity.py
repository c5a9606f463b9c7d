"""Score texts for toxicity after deobfuscating them.

The character model used for deobfuscation is fitted on all documents. The classifier is a logistic
regression on the deobfuscated words and their stems, fitted on a bounded sample of labelled
documents. Its weights are non-negative, so padding a text with harmless words cannot hide abuse.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    char_length,
    col,
    concat,
    count,
    desc,
    explode,
    left,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from spinledger.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_row_chunks,
    run_start_mask,
    split_words,
    iter_text_chunks,
)
from spinledger.llm.char_model import CharModel, fit_char_model
from spinledger.llm.deobfuscation import Restorer
from spinledger.llm.samples import sample_labelled_rows
from spinledger.llm.workers import prepare_workers, release_memory
from spinledger.sources.scratch import materialise

_STEM_LENGTHS = range(3, 9)
# The term selection threshold is set so that only about this many words would pass it by chance.
_EXPECTED_FALSE_POSITIVES = 10
_L1, _L2 = 0.1, 0.1
_DESCENT_ITERATIONS = 30


@dataclass(frozen=True)
class TermClassifier:
    """A logistic regression over selected terms, each a word or a stem followed by "-"."""

    terms: tuple[str, ...]
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.StringArray) -> pa.DoubleArray:
        """Return the probability that each deobfuscated text is toxic."""
        row_ids, term_ids, values = _extract_features(texts, self.terms)
        weighted_sums = np.bincount(
            row_ids, values * self.weights[term_ids], len(texts)
        )
        return pa.array(_sigmoid(self.intercept + weighted_sums))


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscating text and a classifier for scoring the result."""

    characters: CharModel
    classifier: TermClassifier


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> ToxicityModel:
    """Fit a model on ``doc_id, text`` and at most ``max_examples`` ``doc_id, toxic`` labels.

    The text is the model's only input. Null labels and labels with no matching document are
    ignored. Texts are deduplicated and labelled toxic if any duplicate is. Without labels, every
    text scores 0.25. All terms significantly overrepresented in toxic examples become features.
    """
    char_model = fit_char_model(docs)
    labelled = sample_labelled_rows(
        docs.select("doc_id", "text"),
        labels.select("doc_id", "toxic"),
        "doc_id",
        max_examples,
    )
    examples = materialise(
        labelled.groupBy("text")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .withColumn("text", deobfuscate_text("text", char_model))
    )
    terms = _select_terms(examples)

    def featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_row_chunks(batches):
            row_ids, term_ids, values = _extract_features(texts, terms)
            offsets = lengths_to_offsets(np.bincount(row_ids, minlength=len(texts)))
            yield pa.record_batch(
                {
                    "toxic": batch["toxic"],
                    "terms": to_list_array(term_ids.astype(np.int32), offsets),
                    "values": to_list_array(values.astype(np.float32), offsets),
                }
            )

    schema = "toxic boolean, terms array<int>, values array<float>"
    weights, intercept = _fit_elastic_net(
        examples.mapInArrow(featurise, schema).toArrow(), len(terms)
    )
    nonzero = np.flatnonzero(weights)
    classifier = TermClassifier(
        tuple(terms[i] for i in nonzero), weights[nonzero], intercept
    )
    return ToxicityModel(char_model, classifier)


def deobfuscate_text(text: Column | str, char_model: CharModel) -> Column:
    """Return the most likely deobfuscation of ``text``, lowercased. Null yields an empty string."""
    return _apply_to_deobfuscated(text, char_model, "string", lambda texts: texts)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that ``text`` as a whole is toxic.

    Null and empty texts get the minimum score. Scores are deterministic and depend on no other
    column. Very long texts, and long runs without whitespace, are decoded exactly like short ones.
    """
    return _apply_to_deobfuscated(
        text, model.characters, "double", model.classifier.scores
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose ``text`` scores below ``threshold``, preserving duplicates and columns."""
    return docs.filter(toxicity_score("text", model) < threshold)


def _apply_to_deobfuscated(
    text: Column | str,
    char_model: CharModel,
    return_type: str,
    func: Callable[[pa.StringArray], pa.Array],
) -> Column:
    spark = SparkSession.active()
    prepare_workers(spark)
    # Safe to broadcast: this holds either counts known to be small or only their file names.
    counts = spark.sparkContext.broadcast(char_model.counts)

    def process_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        restorer = Restorer(CharModel(counts.value))
        for texts in batches:
            yield pa.concat_arrays(
                [func(restorer.restore(chunk)) for chunk in iter_text_chunks(texts)]
            )

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from process_batches(batches)
        release_memory()

    return apply(text)


def _extract_features(
    texts: pa.StringArray, terms: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as row ids, term ids and ``log2(1 + count)``, by row and then term."""

    def get_prefixes(words: pa.StringArray, length: int) -> pa.StringArray:
        return pc.utf8_slice_codeunits(words, 0, length)

    word_lists = pc.ascii_split_whitespace(texts)
    vocabulary = pa.array(terms, pa.string())
    words = word_lists.flatten()
    prefix_length = _STEM_LENGTHS[0]
    is_match = pc.is_in(
        get_prefixes(words, prefix_length), get_prefixes(vocabulary, prefix_length)
    )
    idx = np.flatnonzero(is_match.to_numpy(zero_copy_only=False))
    row_ids = np.searchsorted(word_lists.offsets, idx, side="right") - 1
    matches = words.take(idx)

    stems = [
        pc.binary_join_element_wise(get_prefixes(matches, n), "-", "")
        for n in _STEM_LENGTHS
    ]
    lengths = pc.utf8_length(matches).to_numpy()
    packed_keys = []
    for candidates, min_length in zip([matches, *stems], [0, *_STEM_LENGTHS]):
        term_ids = pc.index_in(candidates, vocabulary).fill_null(-1).to_numpy()
        packed_keys.append(
            (row_ids << 32 | term_ids)[(term_ids >= 0) & (lengths >= min_length)]
        )
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return packed_keys >> 32, packed_keys & 0xFFFFFFFF, np.log2(1 + counts)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency per chunk, over all texts and over toxic texts."""
    for batch, texts in iter_row_chunks(batches):
        words = split_words(texts)
        packed_keys = np.sort(offsets_to_segment_ids(words.offsets) << 32 | words.codes)
        packed_keys = packed_keys[run_start_mask(packed_keys)]
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[packed_keys >> 32]
        word_ids = packed_keys & 0xFFFFFFFF
        n_words = len(words.distinct)
        yield pa.record_batch(
            {
                "word": words.distinct,
                "n": np.bincount(word_ids, minlength=n_words),
                "n_toxic": np.bincount(word_ids[is_toxic], minlength=n_words),
            }
        )


def _select_terms(examples: DataFrame) -> tuple[str, ...]:
    """Select terms overrepresented in toxic texts by a G-test, most significant first.

    A stem is counted once per distinct matching word in a text, so repeated words have no effect.
    """
    n, n_toxic = col("n"), col("n_toxic")
    sums = F.sum(n).alias("n"), F.sum(n_toxic).alias("n_toxic")
    partial_counts = examples.mapInArrow(
        _count_words, "word string, n long, n_toxic long"
    )
    word_counts = materialise(partial_counts.groupBy("word").agg(*sums))
    base_rate, n_words = word_counts.agg(
        try_divide(F.sum(n_toxic), F.sum(n)), count("*")
    ).first()
    expected = n * lit(base_rate)
    min_g_statistic = 2 * math.log1p(n_words / _EXPECTED_FALSE_POSITIVES)

    def g_term(observed: Column, expected: Column) -> Column:
        return zeroifnull(2 * observed * log(try_divide(observed, expected)))

    def get_stem(length: int) -> Column:
        stem = concat(left("word", lit(length)), lit("-"))
        return when(char_length("word") >= length, stem)

    terms = array_compact(array("word", *map(get_stem, _STEM_LENGTHS)))
    ranked_terms = (
        word_counts.withColumn("term", explode(terms))
        .groupBy("term")
        .agg(*sums)
        .withColumn(
            "evidence", g_term(n_toxic, expected) + g_term(n - n_toxic, n - expected)
        )
        .filter((n_toxic > expected) & (col("evidence") >= min_g_statistic))
        .orderBy(desc("evidence"), "term")
    )
    return tuple(row.term for row in ranked_terms.collect())


def _fit_elastic_net(examples: pa.Table, n_terms: int) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with non-negative weights by coordinate descent."""
    labels = examples["toxic"].to_numpy().astype(float)
    row_ids = pc.list_parent_indices(examples["terms"].combine_chunks()).to_numpy()
    term_ids, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "values")
    )
    offsets = lengths_to_offsets(np.bincount(term_ids, minlength=n_terms))
    indices_by_term = np.split(np.argsort(term_ids, kind="stable"), offsets[1:])[
        :n_terms
    ]
    columns = [
        (row_ids[indices], values[indices].astype(float)) for indices in indices_by_term
    ]

    # Pseudocounts of 0.5 toxic and 1.5 non-toxic examples keep the intercept finite.
    intercept = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1.5))
    weights = np.zeros(n_terms)
    weighted_sums = np.zeros(len(labels))
    for _ in range(_DESCENT_ITERATIONS):
        for term_id, (term_rows, term_values) in enumerate(columns):
            probs = _sigmoid(intercept + weighted_sums[term_rows])
            gradient = (
                term_values @ (probs - labels[term_rows]) + _L1 + _L2 * weights[term_id]
            )
            hessian = term_values**2 @ (probs * (1 - probs)) + _L2
            step = max(min(-gradient / hessian, 1), -1, -weights[term_id])
            weights[term_id] += step
            weighted_sums[term_rows] += step * term_values
        probs = _sigmoid(intercept + weighted_sums)
        baseline = _sigmoid(intercept)
        gradient = (probs - labels).sum() + 2 * baseline - 0.5
        intercept -= np.clip(
            gradient / (probs @ (1 - probs) + 2 * baseline * (1 - baseline)), -1, 1
        )
    return weights, float(intercept)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
