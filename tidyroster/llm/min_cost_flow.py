"""Minimum-cost maximum flow for small networks, using the primal-dual method."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A directed edge from ``tail`` to ``head`` with a capacity and a non-negative unit cost."""

    tail: Hashable
    head: Hashable
    capacity: int
    cost: int = 0


def min_cost_flow(arcs: Sequence[Arc], source: Hashable, sink: Hashable) -> list[int]:
    """Compute a minimum-cost maximum flow and return the flow on each arc.

    Each phase saturates all minimum-cost augmenting paths that have the fewest edges. The number
    of phases therefore depends on the distinct path costs and lengths, not on the number of nodes.
    """
    # In the residual graph, edge 2i is the forward edge of arc i and edge 2i + 1 is its reverse.
    heads = [endpoint for arc in arcs for endpoint in (arc.head, arc.tail)]
    residual = [capacity for arc in arcs for capacity in (arc.capacity, 0)]
    cost_scale = 2 * len(arcs) + 1
    weights = [sign * arc.cost * cost_scale + 1 for arc in arcs for sign in (1, -1)]
    out_edges = defaultdict(list)
    for edge in range(len(heads)):
        out_edges[heads[edge ^ 1]].append(edge)

    def compute_distances() -> dict[Hashable, int]:
        distances = {source: 0}
        queue = deque([(source, 0)])
        while queue:
            node, distance = queue.popleft()
            for edge in out_edges[node] if distance == distances[node] else ():
                if residual[edge] and distance + weights[edge] < distances.get(
                    heads[edge], math.inf
                ):
                    distances[heads[edge]] = distance + weights[edge]
                    queue.append((heads[edge], distances[heads[edge]]))
        return distances

    while sink in (distances := compute_distances()):
        admissible_edges = {
            node: [
                edge
                for edge in reversed(out_edges[node])
                if residual[edge] and distance + weights[edge] == distances[heads[edge]]
            ]
            for node, distance in distances.items()
        }
        path: list[int] = []
        while admissible_edges[source]:
            node = heads[path[-1]] if path else source
            if node == sink:
                bottleneck = min(residual[edge] for edge in path)
                for edge in path:
                    residual[edge] -= bottleneck
                    residual[edge ^ 1] += bottleneck
                path.clear()
            elif not admissible_edges[node]:
                admissible_edges[heads[path.pop() ^ 1]].pop()
            elif residual[admissible_edges[node][-1]]:
                path.append(admissible_edges[node][-1])
            else:
                admissible_edges[node].pop()
    return residual[1::2]
