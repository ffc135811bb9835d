"""Compute the minimum cut of a small graph using maximum flow."""

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes on the minimum cut's source side, the smallest such side if tied.

    A positive terminal capacity runs from the source to the node, and a negative one from the node
    to the sink. An edge ``(a, b, capacity)`` adds to the cost if the cut separates its endpoints.
    """
    terminal_residual = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_residual]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    while True:
        predecessors, sink_nodes = _find_augmenting_paths(terminal_residual, residual)
        if not sink_nodes:
            return [node in predecessors for node in range(len(terminal_residual))]
        for sink_node in sink_nodes:
            path, origin = [], sink_node
            while predecessors[origin] is not None:
                path.append((predecessors[origin], origin))
                origin = predecessors[origin]
            flow = min(
                terminal_residual[origin],
                -terminal_residual[sink_node],
                *(residual[a][b] for a, b in path)
            )
            terminal_residual[origin] -= flow
            terminal_residual[sink_node] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow


def _find_augmenting_paths(
    terminal_residual: list[int], residual: list[dict[int, int]]
) -> tuple[dict[int, int | None], list[int]]:
    """Run BFS from the source; return predecessors and reached nodes with sink capacity left."""
    queue = [node for node, capacity in enumerate(terminal_residual) if capacity > 0]
    predecessors = dict.fromkeys(queue)
    sink_nodes = []
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in predecessors:
                predecessors[neighbour] = node
                (sink_nodes if terminal_residual[neighbour] < 0 else queue).append(
                    neighbour
                )
    return predecessors, sink_nodes
