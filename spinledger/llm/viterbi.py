"""Exact, batched Viterbi decoding of a character lattice under a ``CharModel``.

A *hypothesis* is the lowest-cost path up to a position that ends in a given context. All hypotheses
converge at an unambiguous word boundary or after a full context of unambiguous characters. The
lattice therefore splits into independent segments, which are decoded together, position by position.

A long segment, such as a table of digits, is split into chunks that are also decoded together, each
speculatively from a predicted entry frontier. A chunk's result depends little on its entry frontier,
so it is a good prediction for the next iteration. Only correctly predicted chunks are used.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from spinledger.llm.batches import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from spinledger.llm.char_model import (
    CONTEXT_BITS,
    MAX_COST,
    ORDER,
    WORD_END,
    CharModel,
    advance_contexts,
)

_CHUNK_LENGTH = 60
_SEGMENTS_PER_PASS = 1 << 14
_HYPOTHESES_PER_STEP = 1 << 17
# A context affects only the next ORDER - 1 symbols, so a hypothesis further behind cannot catch up.
_PRUNING_MARGIN = (ORDER - 1) * MAX_COST

# Hypothesis contexts and their costs relative to the minimum, as two arrays serialised to bytes.
_Frontier = tuple[bytes, bytes]
_INITIAL_FRONTIER = (bytes(8), bytes(8))


class Lattice(NamedTuple):
    """A character lattice where position ``i`` has ``counts[i]`` candidates from index ``firsts[i]``.

    Each candidate has a code point (0 if it emits nothing), a symbol and a cost. The last position
    is a word boundary.
    """

    firsts: np.ndarray
    counts: np.ndarray
    points: np.ndarray
    symbols: np.ndarray
    costs: np.ndarray


class Hypotheses(NamedTuple):
    """Parallel arrays holding the segment, context and cost of each hypothesis."""

    segments: np.ndarray
    contexts: np.ndarray
    costs: np.ndarray


class _ChunkResult(NamedTuple):
    """A chunk's exit frontier, with the entry context and chosen candidates of each hypothesis."""

    exits: _Frontier
    entries: np.ndarray
    choices: np.ndarray


def best_path(model: CharModel, lattice: Lattice) -> np.ndarray:
    """Return the candidate index at each position on the lowest-cost path through the lattice."""
    choices = np.zeros(len(lattice.firsts), np.uint8)
    _decode_segments(
        model, lattice, *_find_segments(lattice, lattice.counts > 1), choices
    )
    return lattice.firsts + choices


def hypotheses_after(
    model: CharModel, lattice: Lattice, positions: np.ndarray
) -> Hypotheses:
    """Return the hypotheses after each position. Positions must ascend, separated by word boundaries."""
    is_ambiguous = lattice.counts > 1
    is_ambiguous[positions] = True
    starts = _find_segments(lattice, is_ambiguous)[0]
    starts = starts[np.searchsorted(starts, positions, side="right") - 1]
    return _decode_segments(
        model,
        lattice,
        starts,
        positions + 1 - starts,
        np.zeros(len(is_ambiguous), np.uint8),
    )


def _find_segments(
    lattice: Lattice, is_ambiguous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each span from an ambiguous position until hypotheses converge."""
    ambiguous = np.flatnonzero(is_ambiguous)
    boundaries = np.flatnonzero(
        ~is_ambiguous & (lattice.symbols == WORD_END)[lattice.firsts]
    )
    ends = (
        np.minimum(
            ambiguous + ORDER - 1, boundaries[np.searchsorted(boundaries, ambiguous)]
        )
        + 1
    )
    is_first = ambiguous >= np.append(0, ends)[:-1]
    return ambiguous[is_first], ends[np.roll(is_first, -1)] - ambiguous[is_first]


def _decode_segments(
    model: CharModel,
    lattice: Lattice,
    starts: np.ndarray,
    lengths: np.ndarray,
    choices: np.ndarray,
) -> Hypotheses:
    """Return each segment's final hypotheses, and write the path of one of them to ``choices``."""
    contexts = np.zeros(len(starts), np.uint64)
    for lag in range(ORDER - 1, 0, -1):
        contexts = advance_contexts(
            contexts, lattice.symbols[lattice.firsts[np.maximum(starts - lag, -1)]]
        )
    initial = Hypotheses(np.arange(len(starts)), contexts, np.zeros(len(starts)))

    results = [_select_hypotheses(initial, slice(0))]
    short_ids = np.argsort(lengths, kind="stable")[: np.sum(lengths <= _CHUNK_LENGTH)]
    for offset in range(0, len(short_ids), _SEGMENTS_PER_PASS):
        batch = _select_hypotheses(
            initial, short_ids[offset : offset + _SEGMENTS_PER_PASS]
        )
        for final, _, paths in _viterbi(model, lattice, starts, lengths, batch):
            choices[starts[final.segments, None] + np.arange(paths.shape[1])] = paths
            results.append(final)

    long_ids = np.flatnonzero(lengths > _CHUNK_LENGTH)
    chains = _decode_long_segments(
        model, lattice, starts[long_ids], lengths[long_ids], contexts[long_ids]
    )
    for segment, chain in zip(long_ids, chains):
        final = _unpack_frontier(chain[-1].exits)
        results.append(Hypotheses(np.full(len(final[0]), segment), *final))
        context = final[0][0]
        end = starts[segment] + lengths[segment]
        for exits, entries, paths in reversed(chain):
            index = np.searchsorted(_unpack_frontier(exits)[0], context)
            choices[end - paths.shape[1] : end] = paths[index]
            context = entries[index]
            end = end - paths.shape[1]
    return Hypotheses(*map(np.concatenate, zip(*results)))


def _decode_long_segments(
    model: CharModel,
    lattice: Lattice,
    starts: np.ndarray,
    lengths: np.ndarray,
    contexts: np.ndarray,
) -> list[list[_ChunkResult]]:
    """Return each long segment's chunk results, each decoded from the previous chunk's exit frontier.

    Results are cached by content and entry frontier, so repeated text is decoded only once.
    """
    cache: dict[tuple[bytes, _Frontier], _ChunkResult] = {}
    predicted_exits: dict[bytes, _Frontier] = {}
    chains: list[list[_ChunkResult]] = [[] for _ in starts]
    while True:
        pending: dict[tuple[bytes, _Frontier], tuple[int, int]] = {}
        for chain, start, end, context in zip(
            chains, starts, starts + lengths, contexts
        ):
            entry = chain[-1].exits if chain else _pack_frontier(context, np.zeros(1))
            is_confirmed = True
            for offset in range(start + len(chain) * _CHUNK_LENGTH, end, _CHUNK_LENGTH):
                chunk = lattice.firsts[offset : min(offset + _CHUNK_LENGTH, end)]
                content = chunk.tobytes()
                if result := cache.get((content, entry)):
                    chain += [result] * is_confirmed
                    entry = predicted_exits[content] = result.exits
                elif len(pending) < _SEGMENTS_PER_PASS:
                    pending[content, entry] = offset, len(chunk)
                    entry = predicted_exits.get(content, _INITIAL_FRONTIER)
                    is_confirmed = False
                else:
                    break
        if not pending:
            return chains
        keys = list(pending)
        for chunk_id, result in _decode_chunks(model, lattice, pending):
            cache[keys[chunk_id]], predicted_exits[keys[chunk_id][0]] = (
                result,
                result.exits,
            )


def _decode_chunks(
    model: CharModel,
    lattice: Lattice,
    chunks: dict[tuple[bytes, _Frontier], tuple[int, int]],
) -> Iterator[tuple[int, _ChunkResult]]:
    contexts, costs = zip(*(_unpack_frontier(entry) for _, entry in chunks))
    chunk_ids = offsets_to_segment_ids(
        lengths_to_offsets(np.array([len(chunk_costs) for chunk_costs in costs]))
    )
    initial = Hypotheses(chunk_ids, np.concatenate(contexts), np.concatenate(costs))
    starts, lengths = np.array(list(chunks.values())).T
    for final, entries, paths in _viterbi(model, lattice, starts, lengths, initial):
        bounds = [*np.flatnonzero(run_start_mask(final.segments)), len(entries)]
        for start, end in zip(bounds, bounds[1:]):
            relative_costs = final.costs[start:end] - final.costs[start:end].min()
            survivors = start + np.flatnonzero(relative_costs <= _PRUNING_MARGIN)
            exits = _pack_frontier(
                final.contexts[survivors], relative_costs[survivors - start]
            )
            yield final.segments[start], _ChunkResult(
                exits, entries[survivors], paths[survivors]
            )


def _viterbi(
    model: CharModel,
    lattice: Lattice,
    starts: np.ndarray,
    lengths: np.ndarray,
    initial: Hypotheses,
) -> Iterator[tuple[Hypotheses, np.ndarray, np.ndarray]]:
    """Yield the final hypotheses, their entry contexts and their paths, grouped by segment length.

    Hypotheses are ordered by segment and context. Nothing is pruned: a batch of segments with too
    many hypotheses is split in half and decoded recursively.
    """
    is_segment_start = run_start_mask(initial.segments)
    segments = initial.segments[is_segment_start]
    lanes = np.cumsum(is_segment_start) - 1
    is_first_half = lanes < len(segments) // 2
    lane_starts = starts[segments]
    n_steps = lengths[segments]
    contexts, costs = initial.contexts, initial.costs
    backpointers = []
    finals = []
    active = np.arange(len(lanes))
    for step in range(n_steps.max()):
        positions = lane_starts[lanes[active]] + step
        counts = lattice.counts[positions]
        parents = np.repeat(active, counts)
        choices = concat_ranges(np.zeros_like(active), counts)
        if len(parents) > _HYPOTHESES_PER_STEP and len(segments) > 1:
            backpointers.clear()
            for half in (is_first_half, ~is_first_half):
                yield from _viterbi(
                    model, lattice, starts, lengths, _select_hypotheses(initial, half)
                )
            return
        chosen = np.repeat(lattice.firsts[positions], counts) + choices
        lanes = lanes[parents]
        contexts = contexts[parents]
        symbols = lattice.symbols[chosen]

        is_emitting = lattice.points[chosen] > 0
        costs = (
            costs[parents]
            + lattice.costs[chosen]
            + is_emitting * model.cost(contexts, symbols)
        )
        contexts = np.where(is_emitting, advance_contexts(contexts, symbols), contexts)
        best = _argmin_per_state(
            lanes.astype(np.uint64) << CONTEXT_BITS | contexts, costs
        )
        lanes = lanes[best]
        contexts = contexts[best]
        costs = costs[best]
        backpointers.append(
            (parents[best].astype(np.int32), choices[best].astype(np.uint8))
        )

        is_final = n_steps[lanes] == step + 1
        finished, active = np.flatnonzero(is_final), np.flatnonzero(~is_final)
        finals.append(
            (
                finished,
                Hypotheses(
                    segments[lanes[finished]], contexts[finished], costs[finished]
                ),
            )
        )

    traced = active
    chosen = np.zeros(
        (sum(len(finished) for finished, _ in finals), len(backpointers)), np.uint8
    )
    for step, (parents, choices) in reversed(list(enumerate(backpointers))):
        traced = np.append(traced, finals[step][0])
        chosen[: len(traced), step], traced = choices[traced], parents[traced]
    end = len(traced)
    for length, (finished, final) in enumerate(finals, 1):
        if len(finished):
            rows = slice(end - len(finished), end)
            end = end - len(finished)
            yield final, initial.contexts[traced[rows]], chosen[rows, :length]


def _argmin_per_state(states: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of each state's minimum cost, ordered by state. Ties go to the first index."""
    order = np.argsort(states, kind="stable")
    is_first = run_start_mask(states[order])
    costs = costs[order]
    if is_first.all():
        return order
    min_costs = np.minimum.reduceat(costs, np.flatnonzero(is_first))
    order = order[costs == min_costs[np.cumsum(is_first) - 1]]
    return order[run_start_mask(states[order])]


def _select_hypotheses(
    hypotheses: Hypotheses, selector: np.ndarray | slice
) -> Hypotheses:
    return Hypotheses(*(field[selector] for field in hypotheses))


def _pack_frontier(contexts: np.ndarray, costs: np.ndarray) -> _Frontier:
    return contexts.tobytes(), costs.tobytes()


def _unpack_frontier(frontier: _Frontier) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(frontier[0], np.uint64), np.frombuffer(frontier[1])
