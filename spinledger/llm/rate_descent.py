"""Accelerated projected gradient descent on the sampling rates of documents in overlapping groups.

The loss sums each group's squared residual (expected minus target tokens) divided by its size. A
step needs only the group totals, so it is one partial aggregation over a narrow materialised table.
Rates are not persisted between steps: each task replays the update history, so any executor can
recompute them.

The number of domains is small. A short list of sources is sent to every task; otherwise sources are
kept in a DataFrame and joined to the rows. Both strategies take the same steps.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, arrow_udf, col, try_divide

from spinledger.functions.numbers import or_zero
from spinledger.operators.skew import attach
from spinledger.sources.scratch import materialise

# A step size large enough to push every rate to its lower or upper bound.
_SATURATING_STEP = 1e15

_log = logging.getLogger(__name__)


class TokenTargets(NamedTuple):
    """Total and per-domain token targets, and the maximum sampling rate."""

    n_tokens: float
    domain_tokens: np.ndarray
    max_rate: float


class _Fit(NamedTuple):
    """Convergence metrics: loss, and the largest residual and last change relative to group size."""

    loss: float
    gap: float
    change: float
    # Inner product of the residuals before and after the last step, weighted by inverse group size.
    agreement: float

    def joined_with(self, other: "_Fit") -> "_Fit":
        maxima = max(self.gap, other.gap), max(self.change, other.change)
        return _Fit(self.loss + other.loss, *maxima, self.agreement + other.agreement)


class _Tally(NamedTuple):
    """Available, current, previous and target token counts for a small set of groups."""

    sizes: np.ndarray
    totals: np.ndarray
    previous: np.ndarray
    wanted: np.ndarray

    def moves(self, momentum: float, step_size: float) -> np.ndarray:
        lookahead = self.totals + momentum * (self.totals - self.previous)
        return step_size * self._relative(lookahead - self.wanted)

    def at(self, totals: np.ndarray) -> "_Tally":
        return self._replace(totals=totals, previous=self.totals)

    def fit(self) -> _Fit:
        residuals = self._relative(self.totals - self.wanted)
        change = np.abs(self._relative(self.totals - self.previous)).max()
        loss, agreement = (
            residuals @ (totals - self.wanted)
            for totals in (self.totals, self.previous)
        )
        return _Fit(loss, np.abs(residuals).max(), change, agreement)

    def _relative(self, tokens: np.ndarray) -> np.ndarray:
        return (self.sizes > 0) * tokens / np.maximum(self.sizes, 1)


class _Path(NamedTuple):
    """The update history, with the momentum and per-domain updates of each step."""

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def after(self, momentum: float, updates: np.ndarray) -> "_Path":
        return self._replace(steps=(*self.steps, (momentum, updates)))

    def rates(
        self, memberships: np.ndarray, source_updates: Iterable[np.ndarray]
    ) -> np.ndarray:
        rates = previous = np.full(len(memberships), float(self.start))
        for (momentum, domain_update), source_update in zip(self.steps, source_updates):
            unclipped = (
                rates
                + momentum * (rates - previous)
                - memberships @ domain_update
                - source_update
            )
            rates, previous = np.clip(unclipped, 0, self.max_rate), rates
        return rates


@dataclass(frozen=True)
class ListedSources:
    """Optimiser state for the sources in ``names``, plus one catch-all group for the rest."""

    rows: DataFrame
    names: Sequence[str]
    path: _Path
    domains: _Tally
    sources: _Tally
    source_moves: tuple[np.ndarray, ...] = ()

    @staticmethod
    def start(
        df: DataFrame,
        targets: TokenTargets,
        names: Sequence[str] = (),
        source_targets: np.ndarray | None = None,
    ) -> "ListedSources":
        """Initialise with a uniform rate. Sources are ignored if ``source_targets`` is None."""
        sizes = _expected_token_totals(
            df, names, _Path(1.0, 1.0), (), len(targets.domain_tokens)
        )
        initial_rate = min(targets.n_tokens / max(sizes[0].sum(), 1), targets.max_rate)
        if source_targets is None:
            sizes[1] = source_targets = np.zeros_like(sizes[1])
        pairs = zip(sizes, (targets.domain_tokens, source_targets))
        tallies = [
            _Tally(size, initial_rate * size, initial_rate * size, target)
            for size, target in pairs
        ]
        return ListedSources(df, names, _Path(initial_rate, targets.max_rate), *tallies)

    def after(self, momentum: float, step_size: float) -> "ListedSources":
        """Return the state after one gradient step."""
        path = self.path.after(momentum, self.domains.moves(momentum, step_size))
        updates = (*self.source_moves, self.sources.moves(momentum, step_size))
        totals = _expected_token_totals(
            self.rows, self.names, path, updates, len(self.domains.sizes)
        )
        domains = self.domains.at(totals[0])
        sources = self.sources.at(totals[1])
        return replace(
            self, path=path, domains=domains, sources=sources, source_moves=updates
        )

    def fit(self) -> _Fit:
        """Return convergence metrics across domains and sources."""
        return self.domains.fit().joined_with(self.sources.fit())

    def with_rates(self) -> DataFrame:
        """Return the rows with a ``rate`` column added."""
        names = self.names
        path = self.path
        source_updates = self.source_moves

        @arrow_udf("double")
        def rate_udf(source: pa.Array, posteriors: pa.Array) -> pa.Array:
            source_ids = _encode_sources(source, names)
            return pa.array(
                path.rates(
                    _to_matrix(posteriors),
                    (update[source_ids] for update in source_updates),
                )
            )

        return self.rows.withColumn("rate", rate_udf("source", "posteriors"))


@dataclass(frozen=True)
class JoinedSources:
    """Optimiser state with a DataFrame of ``source, size, total, previous, wanted, moves``."""

    rows: DataFrame
    path: _Path
    domains: _Tally
    sources: DataFrame

    @staticmethod
    def start(
        df: DataFrame, targets: TokenTargets, source_targets: DataFrame
    ) -> "JoinedSources":
        """Initialise with a uniform rate and additional token targets from ``source, wanted`` rows."""
        base_state = ListedSources.start(df, targets)
        sizes = df.groupBy("source").agg(F.sum("n_tokens").alias("size"))
        total = col("size") * base_state.path.start
        empty_updates = array().cast("array<double>")
        sources = attach(sizes, source_targets, ["source"]).withColumns(
            {
                "total": total,
                "previous": total,
                "wanted": or_zero("wanted"),
                "moves": empty_updates,
            }
        )
        return JoinedSources(
            df, base_state.path, base_state.domains, materialise(sources)
        )

    def after(self, momentum: float, step_size: float) -> "JoinedSources":
        """Return the state after one gradient step."""
        total = col("total")
        lookahead = total + momentum * (total - col("previous"))
        updates = array_append(
            "moves", step_size * _relative(lookahead - col("wanted"))
        )
        path = self.path.after(momentum, self.domains.moves(momentum, step_size))
        sources = self.sources.withColumns({"previous": total, "moves": updates})
        sources = sources.drop("total", "shares")

        tokens = col("n_tokens") * col("rate")
        domain_ids = range(len(self.domains.sizes))
        domain_tokens = array(
            *[F.sum(tokens * col("posteriors")[i]) for i in domain_ids]
        )
        rates_df = replace(self, path=path, sources=sources).with_rates()
        totals = rates_df.groupBy("source").agg(
            F.sum(tokens).alias("total"), domain_tokens.alias("shares")
        )
        sources = materialise(attach(sources, totals, ["source"]))
        domain_totals = sources.agg(
            *[or_zero(F.sum(col("shares")[i])) for i in domain_ids]
        ).first()
        return JoinedSources(
            self.rows, path, self.domains.at(np.array(domain_totals)), sources
        )

    def fit(self) -> _Fit:
        """Return convergence metrics across domains and sources."""
        total, previous, target = map(col, ("total", "previous", "wanted"))
        residual = _relative(total - target)
        change = _relative(total - previous)
        loss, agreement = (
            F.sum(residual * (tokens - target)) for tokens in (total, previous)
        )
        metrics = map(
            or_zero, (loss, F.max(F.abs(residual)), F.max(F.abs(change)), agreement)
        )
        return self.domains.fit().joined_with(_Fit(*self.sources.agg(*metrics).first()))

    def with_rates(self) -> DataFrame:
        """Return the rows with a ``rate`` column added."""
        path = self.path

        @arrow_udf("double")
        def rate_udf(source_updates: pa.Array, posteriors: pa.Array) -> pa.Array:
            return pa.array(
                path.rates(_to_matrix(posteriors), _to_matrix(source_updates).T)
            )

        joined = attach(self.rows, self.sources.select("source", "moves"), ["source"])
        return joined.withColumn("rate", rate_udf("moves", "posteriors")).drop("moves")


def optimize_rates(
    state: ListedSources | JoinedSources, step_size: float, tolerance: float
) -> DataFrame:
    """Iterate until all relative residuals are within ``tolerance``; return the rows with ``rate``.

    Stops early only if the totals have stalled and the targets are provably infeasible: even with
    every rate at its most favourable bound, the residuals still point in the same direction.
    """
    metrics, steps_since_restart = state.fit(), 0
    while metrics.gap > tolerance:
        state = state.after(steps_since_restart / (steps_since_restart + 3), step_size)
        metrics, prev_metrics = state.fit(), metrics
        steps_since_restart = (
            steps_since_restart + 1 if metrics.loss <= prev_metrics.loss else 0
        )
        if (
            metrics.change < tolerance / 100
            and state.after(0, _SATURATING_STEP).fit().agreement > 0
        ):
            _log.warning(
                "the nearest mix misses a target by %.2f%% of its group",
                100 * metrics.gap,
            )
            break
    return state.with_rates()


def _expected_token_totals(
    df: DataFrame,
    names: Sequence[str],
    path: _Path,
    source_updates: Sequence[np.ndarray],
    n_domains: int,
) -> list[np.ndarray]:
    """Return the expected token totals per domain and per source after replaying ``path``."""
    n_sources = len(names) + 1

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_domains + n_sources)
        for batch in batches:
            memberships, source_ids = _to_matrix(batch["posteriors"]), _encode_sources(
                batch["source"], names
            )
            rates = path.rates(
                memberships, (update[source_ids] for update in source_updates)
            )
            tokens = batch["n_tokens"].to_numpy() * rates
            sums += np.append(
                tokens @ memberships, np.bincount(source_ids, tokens, n_sources)
            )
        yield pa.record_batch(
            {"number": np.flatnonzero(sums), "tokens": sums[sums != 0]}
        )

    partial_sums = df.mapInArrow(sum_partition, "number long, tokens double")
    tokens_by_group = dict(partial_sums.groupBy("number").sum("tokens").collect())
    totals = np.array(
        [
            tokens_by_group.get(group_id, 0.0)
            for group_id in range(n_domains + n_sources)
        ]
    )
    return np.split(totals, [n_domains])


def _relative(tokens: Column) -> Column:
    return or_zero(try_divide(tokens, "size"))


def _encode_sources(source: pa.Array, names: Sequence[str]) -> np.ndarray:
    return (
        pc.index_in(source, pa.array(names, source.type))
        .fill_null(len(names))
        .to_numpy()
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
