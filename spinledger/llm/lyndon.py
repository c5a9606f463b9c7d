"""Lyndon array construction using the first phase of Baier's suffix sorting algorithm.

(Baier, "Linear-time suffix sorting: a new approach for suffix array construction", 2016.)

Positions are grouped by their *context*, a Lyndon word starting at that position, initially one
symbol long. Groups are processed in descending order. A group's context is final by the time it is
processed, and each member appends it to the context of its parent, the nearest unprocessed position
to its left. Positions whose contexts were extended identically are split off into a new group just
above their old one. Suffixes are never compared directly.
"""

from collections import defaultdict

import numpy as np

from spinledger.llm.batches import run_start_mask


def lyndon_arrays(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of the longest Lyndon word at each position, under both alphabet orders."""
    order = np.argsort(symbols, kind="stable")
    bounds = [*np.flatnonzero(run_start_mask(symbols[order])).tolist(), len(symbols)]
    order = order.tolist()
    groups = [
        order[a] if b - a == 1 else order[a:b] for a, b in zip(bounds, bounds[1:])
    ]
    return _compute_context_lengths(groups[::-1], len(order)), _compute_context_lengths(
        groups, len(order)
    )


def _compute_context_lengths(
    descending_groups: list[int | list[int]], n: int
) -> np.ndarray:
    """Return the final context length at each position.

    A singleton group is stored as its position, and a larger one as ``(members, subgroups)``.
    Subgroups rank above the group they split from, earliest highest, so they are processed first.
    """
    # The extra slot is a sentinel parent for positions with nothing unprocessed to their left.
    ends = list(range(1, n + 2))
    prev_unprocessed = list(range(-1, n))
    subgroups_by_pos: list[list | None] = [None] * (n + 1)

    def create_group(members: list[int]) -> tuple[list[int], list]:
        subgroups = []
        for member in members:
            subgroups_by_pos[member] = subgroups
        return members, subgroups

    def process_group(members: list[int], current_subgroups: list) -> None:
        extended_ends = {}
        for member in members:
            if subgroups_by_pos[member] is current_subgroups:
                parent = prev_unprocessed[member]
                end = ends[member]
                ends[parent], prev_unprocessed[end] = end, parent
                if subgroups_by_pos[parent] is not None:
                    extended_ends[parent] = end
        parents_by_context = defaultdict(list)
        for parent, end in extended_ends.items():
            parents_by_context[parent - end, id(subgroups_by_pos[parent])].append(
                parent
            )
        # Positions extended by more copies of the context rank higher.
        for _, parents in sorted(parents_by_context.items()):
            subgroups, subgroups_by_pos[parents[0]] = subgroups_by_pos[parents[0]], None
            subgroups.append(create_group(parents) if len(parents) > 1 else parents[0])

    groups = [
        group if type(group) is int else create_group(group)
        for group in descending_groups
    ]
    stack = [(iter(groups), [], groups)]
    while stack:
        for group in stack[-1][0]:
            if type(group) is not int:
                stack.append((iter(group[1]), *group))
                break
            # Fast path: ``process_group`` inlined for singleton groups, the common case.
            parent, end = prev_unprocessed[group], ends[group]
            ends[parent], prev_unprocessed[end] = end, parent
            if (subgroups := subgroups_by_pos[parent]) is not None:
                subgroups.append(parent)
                subgroups_by_pos[parent] = None
        else:
            process_group(*stack.pop()[1:])
    return np.array(ends[:n], np.int64) - np.arange(n)
