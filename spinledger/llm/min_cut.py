"""Binary node labelling for small graphs using a minimum s-t cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes on the source side of a minimum cut, the smallest side on ties.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an
    edge from the node to the sink. Each ``a, b, capacity`` edge is undirected. Flow is pushed along
    shortest augmenting paths. Once a search fails to reach the sink, the visited nodes can never
    reach it, so they are assigned to the source side and skipped in later searches.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    is_source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> tuple[int | None, dict[int, int]]:
        predecessors = {start: start}
        queue = deque([start])
        while queue:
            node = queue.popleft()
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in predecessors
                    and not is_source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    if excess[neighbour] < 0:
                        return neighbour, predecessors
                    queue.append(neighbour)
        return None, predecessors

    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            end, predecessors = find_augmenting_path(start)
            if end is None:
                for node in predecessors:
                    is_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return is_source_side
