"""A text classifier that predicts a probability for each domain in a labelled dataset."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spinledger.llm.batches import iter_row_chunks, iter_text_chunks, utf8_bytes
from spinledger.llm.samples import sample_labelled_rows
from spinledger.llm.workers import prepare_workers

UNKNOWN_DOMAIN = "unknown"

_FEATURE_BITS = 9
_N_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROFILE_CHUNK_BYTES = 256 << 10
_L2_PENALTY = 1e-5
_ITERATIONS = 200


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on the frequencies of a text's hashed byte trigrams."""

    domains: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    def posteriors(self, texts: pa.StringArray) -> np.ndarray:
        """Return class probabilities, with one row per text and one column per domain."""
        return _softmax(
            _compute_trigram_profiles(texts).astype(float) @ self.weights
            + self.intercepts
        )


def fit_domain_classifier(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = 10_000
) -> DomainClassifier:
    """Train on documents (``doc_id, text``) and up to ``max_examples`` labels (``doc_id, domain``).

    Null labels are ignored and null texts are treated as empty. If there are no labelled examples,
    the classifier has the single domain "unknown".
    """
    prepare_workers(docs_df.sparkSession)

    def featurise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_row_chunks(batches):
            profiles = pa.array(
                [profile.tobytes() for profile in _compute_trigram_profiles(texts)],
                pa.binary(),
            )
            yield chunk.select(["doc_id", "domain"]).append_column("profile", profiles)

    sample_df = sample_labelled_rows(
        docs_df.select(col("doc_id").cast("long"), col("text").cast("string")),
        labels_df.select("doc_id", col("domain").cast("string")),
        "doc_id",
        max_examples,
    )
    examples = sample_df.mapInArrow(
        featurise, "doc_id long, domain string, profile binary"
    ).toArrow()
    if not len(examples):
        return DomainClassifier(
            (UNKNOWN_DOMAIN,), np.zeros((_N_FEATURES, 1)), np.zeros(1)
        )
    examples = examples.sort_by("doc_id")
    domains, class_ids = np.unique(examples["domain"].to_numpy(), return_inverse=True)
    profiles = np.frombuffer(b"".join(examples["profile"].to_numpy()), np.float32)
    return DomainClassifier(
        tuple(domains),
        *_fit_softmax_regression(profiles.reshape(len(class_ids), -1), class_ids),
    )


def _compute_trigram_profiles(texts: pa.StringArray) -> np.ndarray:
    """Return square roots of trigram frequencies, which have unit norm regardless of text length."""
    counts = []
    for chunk in iter_text_chunks(texts, _PROFILE_CHUNK_BYTES):
        content, offsets = utf8_bytes(chunk)
        content_u32 = content.astype(np.uint32)
        trigrams = content_u32[:-2] << 16 | content_u32[1:-1] << 8 | content_u32[2:]
        feature_ids = (trigrams * _HASH_MULTIPLIER) >> (32 - _FEATURE_BITS)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            counts.append(
                np.bincount(
                    feature_ids[start : max(start, end - 2)], minlength=_N_FEATURES
                )
            )
    counts = np.array(counts, np.float32)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _fit_softmax_regression(
    profiles: np.ndarray, class_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and intercepts using Nesterov accelerated gradient descent on centred profiles."""
    mean = profiles.mean(axis=0)
    total_variance = max(float(profiles.var(axis=0).sum()), 1e-3)
    bias_column = np.full((len(profiles), 1), np.sqrt(total_variance), np.float32)
    inputs = np.hstack([profiles - mean, bias_column])
    weights = prev_weights = np.zeros(
        (inputs.shape[1], class_ids.max() + 1), np.float32
    )
    for iteration in range(_ITERATIONS):
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
        errors = _softmax(inputs @ lookahead)
        errors[np.arange(len(class_ids)), class_ids] -= 1
        gradient = inputs.T @ errors / len(class_ids) + _L2_PENALTY * lookahead
        weights, prev_weights = (
            lookahead - gradient / (total_variance / 2 + _L2_PENALTY),
            weights,
        )
    weights = weights.astype(float)
    return weights[:-1], bias_column[0] * weights[-1] - mean @ weights[:-1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
