"""Resample a corpus to target mixture weights using soft domain memberships.

Each document gets a sampling rate, its expected number of copies in the mix. A document with ``t``
tokens and rate ``r`` contributes ``r * t * p`` tokens to each domain with classifier probability
``p``, and ``r * t`` tokens to its source. The rates minimise the squared errors between those
totals and their targets, each normalised by group size. They are fitted by accelerated projected
gradient descent, starting from a uniform rate; see ``rate_descent``.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    element_at,
    floor,
    inline,
    lit,
    pmod,
    posexplode,
    raise_error,
    struct,
    when,
    xxhash64,
)

from spinledger.functions.numbers import is_finite
from spinledger.llm.batches import to_list_array, iter_row_chunks
from spinledger.llm.domains import DomainClassifier
from spinledger.llm.rate_descent import (
    TokenTargets,
    JoinedSources,
    ListedSources,
    optimize_rates,
)
from spinledger.llm.tokens import get_encoder, broadcast_tokenizer
from spinledger.llm.workers import prepare_workers
from spinledger.operators.skew import attach
from spinledger.sources.scratch import cleans_up, materialise

MAX_LISTED_SOURCES = 4096

_SAMPLING_RESOLUTION = 1 << 40
_INVALID_TARGETS_MESSAGE = "targets must be finite and not negative"


@dataclass(frozen=True)
class DomainMemberships:
    """Rows of ``doc_id, source, n_tokens, posteriors``, with posteriors in ``domains`` order."""

    rows: DataFrame
    domains: tuple[str, ...]


@dataclass(frozen=True)
class MixTargets:
    """The total token budget and the relative weights of domains and, optionally, sources.

    Unlisted domains have weight zero. Unlisted sources, including null, share the weight of the key
    None, which defaults to zero. Pass high-cardinality sources, such as hosts, as a DataFrame of
    ``source, weight``. In that form null is an ordinary source and unlisted ones have weight zero.
    """

    n_tokens: float
    domain_weights: Mapping[str, float]
    source_weights: Mapping[str | None, float] | DataFrame | None = None

    def __post_init__(self):
        listed_sources = (
            self.source_weights if isinstance(self.source_weights, Mapping) else {}
        )
        weights = [*self.domain_weights.values(), *listed_sources.values()]
        if not all(0 <= value < np.inf for value in [self.n_tokens, *weights]):
            raise ValueError(_INVALID_TARGETS_MESSAGE)


def compute_memberships(
    docs: DataFrame, classifier: DomainClassifier, tokenizer_path: str | None = None
) -> DomainMemberships:
    """Count tokens and classify each ``doc_id, source, text`` row, materialising to shared storage.

    ``n_tokens`` includes one end token, so it is 1 for a null or empty text. Long texts are not
    truncated. Duplicate rows are counted separately, null ids and sources are preserved, and extra
    columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_and_classify(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_row_chunks(batches):
            posteriors = classifier.posteriors(texts)
            offsets = np.arange(len(texts) + 1) * len(classifier.domains)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "source": rows["source"],
                    "n_tokens": get_encoder(tokenizer.value).count(texts) + 1,
                    "posteriors": to_list_array(posteriors.ravel(), offsets),
                }
            )

    string_cols = [col(name).cast("string") for name in ("source", "text")]
    classified = docs.select(col("doc_id").cast("long"), *string_cols).mapInArrow(
        count_and_classify,
        "doc_id long, source string, n_tokens long, posteriors array<double>",
    )
    return DomainMemberships(materialise(classified), classifier.domains)


def compute_tempered_targets(
    memberships: DomainMemberships,
    exponent: float = 0.7,
    size: float = 1.0,
    boosts: Mapping[str, float] | None = None,
    min_source_share: float = 0.0,
) -> MixTargets:
    """Build temperature-scaled targets, raising each group's token count to the power ``exponent``.

    The token budget is ``size`` times the corpus total, and ``boosts`` holds per-domain weight
    multipliers. Each source, including null, gets its own target. If ``min_source_share`` is set,
    sources with a smaller share of the tokens are pooled with the null source and their weights are
    summed. Source weights stay in a DataFrame if there are more than ``MAX_LISTED_SOURCES``.
    """
    if 0 < min_source_share <= 1 / MAX_LISTED_SOURCES:
        raise ValueError(f"pooling must leave under {MAX_LISTED_SOURCES} sources")
    rows = memberships.rows
    posteriors = rows.select("n_tokens", posexplode("posteriors"))
    per_domain = (
        posteriors.groupBy("pos").agg(F.sum(col("n_tokens") * col("col"))).collect()
    )
    domain_tokens = {
        memberships.domains[index]: tokens for index, tokens in sorted(per_domain)
    }
    total_tokens = round(sum(domain_tokens.values()))

    per_source = (
        rows.groupBy("source").agg(F.sum("n_tokens").alias("n")).filter("n > 0")
    )
    pooled_source = when(col("n") >= min_source_share * total_tokens, col("source"))
    weight = F.sum(col("n") ** exponent).alias("weight")
    source_weights = materialise(
        per_source.groupBy(pooled_source.alias("source")).agg(weight)
    )
    if (
        len(collected := source_weights.take(MAX_LISTED_SOURCES + 1))
        <= MAX_LISTED_SOURCES
    ):
        source_weights = dict(
            sorted(collected, key=lambda row: (row.source is None, row.source))
        )
    return MixTargets(
        size * total_tokens,
        {
            name: (boosts or {}).get(name, 1) * n**exponent
            for name, n in domain_tokens.items()
            if n
        },
        source_weights,
    )


@cleans_up
def fit_rates(
    memberships: DomainMemberships,
    targets: MixTargets,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Return the membership rows with their most likely ``domain``, ``rate`` and ``n_copies``.

    Rates range from 0 to ``max_rate``. Gradient descent runs until every total is within
    ``tolerance`` of its target, relative to the group size. Provably infeasible targets yield the
    closest feasible mix, and empty groups are ignored. ``n_copies`` is the rate stochastically
    rounded using a hash of ``doc_id`` and ``seed``, so it is deterministic across runs. Rows with
    equal memberships get equal rates, ties for ``domain`` resolve to the first domain, and empty
    input gives empty output.
    """
    prepare_workers(memberships.rows.sparkSession)
    # A document belongs to at most two group types (domain and source), which bounds the curvature
    # of the loss.
    step_size = 1.0 if targets.source_weights is None else 0.5
    rates = optimize_rates(
        _init_sources(memberships, targets, max_rate), step_size, tolerance
    )

    top_domain_pos = array_position("posteriors", array_max("posteriors")).cast("int")
    uniform_draw = (
        pmod(xxhash64("doc_id", lit(seed)), lit(_SAMPLING_RESOLUTION))
        / _SAMPLING_RESOLUTION
    )
    domain = element_at(lit(list(memberships.domains)), top_domain_pos)
    n_copies = floor(col("rate") + uniform_draw).cast("int").alias("n_copies")
    return rates.select(
        *memberships.rows.columns, domain.alias("domain"), "rate", n_copies
    )


def sample_mix(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` ``n_copies`` times, preserving all columns.

    Rows with the same id, including a null id, all use the maximum ``n_copies`` for that id.
    """
    copy_counts = (
        rates.groupBy("doc_id")
        .agg(F.max("n_copies").alias("n_copies"))
        .filter("n_copies > 0")
    )
    joined = attach(
        docs.select("doc_id", struct("*").alias("row")),
        copy_counts,
        ["doc_id"],
        "inner",
    )
    return joined.select(inline(array_repeat("row", "n_copies")))


def _init_sources(
    memberships: DomainMemberships, targets: MixTargets, max_rate: float
) -> ListedSources | JoinedSources:
    rows = memberships.rows
    weights = targets.source_weights
    n_tokens = targets.n_tokens
    token_targets = TokenTargets(
        n_tokens,
        n_tokens * _normalize_weights(targets.domain_weights, memberships.domains),
        max_rate,
    )
    if weights is None:
        return ListedSources.start(rows, token_targets)
    if isinstance(weights, DataFrame):
        valid_weight = when(is_finite("weight") & (col("weight") >= 0), col("weight"))
        total_weight = weights.agg(
            F.sum(coalesce(valid_weight, raise_error(_INVALID_TARGETS_MESSAGE)))
        ).first()[0]
        source_target = (F.sum("weight") * n_tokens / (total_weight or 1)).alias(
            "wanted"
        )
        return JoinedSources.start(
            rows, token_targets, weights.groupBy("source").agg(source_target)
        )
    names = [name for name in weights if name is not None]
    return ListedSources.start(
        rows,
        token_targets,
        names,
        n_tokens * _normalize_weights(weights, [*names, None]),
    )


def _normalize_weights(
    weights: Mapping[str | None, float] | None, names: Sequence[str | None]
) -> np.ndarray:
    weights = weights or {}
    return np.array([weights.get(name, 0) for name in names]) / (
        sum(weights.values()) or 1
    )
