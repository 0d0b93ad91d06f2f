"""Find the minimum-cost edits that make a sequence of turns well formed, using bidirectional Dijkstra search.

A well-formed sequence is either empty or an optional system turn followed by one or more user-assistant exchanges.
A lattice node pairs a position between two rows with a state of that grammar. An *edit script* encodes each edit as two
characters: the initial of the operation (Keep, Rerole, Delete or Insert), then that of the resulting role or ``-``.
"""

import heapq
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import product
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
_OPEN_STATES = (START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT)
# The role expected in each state, and the next state after each role.
_EXPECTED_ROLE = {START: "u", AFTER_SYSTEM: "u", AFTER_USER: "a", AFTER_ASSISTANT: "u"}
_STATE_AFTER_ROLE = {"s": AFTER_SYSTEM, "u": AFTER_USER, "a": AFTER_ASSISTANT}

# Single-character fault codes for a row. SOUND means no fault.
SOUND, BLANK, DUPLICATE, TRUNCATED = ".bdt"

# A (position, state) pair.
Node = tuple[int, int]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keep is free; retaining a truncated row adds the ``truncated`` penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )


class Transition(NamedTuple):
    """An edge between states at consecutive positions. Ties between paths go to the smallest label sequence."""

    label: str | int
    cost: int
    source: int
    target: int


def find_shortest_path(
    layers: Sequence[Sequence[Transition]], source: int, target: int
) -> list[Transition] | None:
    """Return the shortest path from state ``source`` to ``target``, one edge per layer, or None if unreachable.

    Ties are broken lexicographically by label. Both searches continue until the sum of their heap minimums *exceeds*
    the best known path cost, so all equal-cost meeting nodes, and therefore all shortest paths, are found.
    """

    def get_successors(position: int, state: int) -> Iterator[tuple[Node, Transition]]:
        edges = layers[position] if position < len(layers) else ()
        return (
            ((position + 1, edge.target), edge)
            for edge in edges
            if edge.source == state
        )

    def get_predecessors(
        position: int, state: int
    ) -> Iterator[tuple[Node, Transition]]:
        edges = layers[position - 1] if position else ()
        return (
            ((position - 1, edge.source), edge)
            for edge in edges
            if edge.target == state
        )

    forward = _DijkstraSearch((0, source), get_successors)
    reverse = _DijkstraSearch((len(layers), target), get_predecessors)
    best_cost = 0 if not layers and source == target else math.inf
    while (
        forward.heap and reverse.heap and forward.radius + reverse.radius <= best_cost
    ):
        active, opposite = (
            (forward, reverse)
            if len(forward.costs) <= len(reverse.costs)
            else (reverse, forward)
        )
        for node in active.advance():
            best_cost = min(
                best_cost, active.costs[node] + opposite.costs.get(node, math.inf)
            )
    if best_cost == math.inf:
        return None

    # Propagate the cost to the target back from all meeting nodes, along the forward search's shortest-path edges.
    cost_to_target = reverse.costs
    visited = {
        node
        for node, cost in forward.costs.items()
        if cost + cost_to_target.get(node, math.inf) == best_cost
    }
    stack = list(visited)
    while stack:
        node = stack.pop()
        for prev_node, edge in get_predecessors(*node):
            if (
                prev_node not in visited
                and forward.costs.get(prev_node, math.inf) + edge.cost
                == forward.costs[node]
            ):
                cost_to_target[prev_node] = best_cost - forward.costs[prev_node]
                visited.add(prev_node)
                stack.append(prev_node)

    # Labels within a layer are prefix-free, so greedily taking the smallest label gives the smallest concatenation.
    node, path = (0, source), []
    for _ in layers:
        remaining = cost_to_target[node]
        edge, node = min(
            (edge, dest)
            for dest, edge in get_successors(*node)
            if edge.cost + cost_to_target.get(dest, math.inf) == remaining
        )
        path.append(edge)
    return path


def passages(
    initials: str, faults: str, is_first: bool, is_last: bool, costs: EditCosts
) -> list[Transition]:
    """Return a segment's optimal edit script for each pair of entry and exit states, as transitions sorted by script.

    A segment that spans its entire conversation has exactly one.
    """
    layers = [
        _row_transitions(initial, fault, costs)
        for initial, fault in zip(initials, faults, strict=True)
    ]
    if is_last:
        layers.append(_final_transitions(costs))
    state_pairs = product(
        [START] if is_first else _OPEN_STATES, [END] if is_last else _OPEN_STATES
    )
    return sorted(
        Transition(
            "".join(edge.label for edge in path),
            sum(edge.cost for edge in path),
            source,
            target,
        )
        for source, target in state_pairs
        if (path := find_shortest_path(layers, source, target)) is not None
    )


class _DijkstraSearch:
    """Dijkstra's search from one end of the lattice."""

    def __init__(
        self,
        origin: Node,
        neighbours: Callable[[int, int], Iterator[tuple[Node, Transition]]],
    ):
        self.costs = {origin: 0}
        self.heap = [(0, origin)]
        self._neighbours = neighbours

    @property
    def radius(self) -> int:
        """The minimum cost in the heap. All nodes with a lower cost are settled."""
        return self.heap[0][0]

    def advance(self) -> Iterator[Node]:
        """Settle the nearest node, relax its edges and yield the neighbours whose cost decreased."""
        cost, node = heapq.heappop(self.heap)
        if cost > self.costs[node]:
            return
        for neighbour, edge in self._neighbours(*node):
            if cost + edge.cost < self.costs.get(neighbour, math.inf):
                self.costs[neighbour] = cost + edge.cost
                heapq.heappush(self.heap, (cost + edge.cost, neighbour))
                yield neighbour


def _insertion_transitions(costs: EditCosts) -> Iterator[Transition]:
    """Yield transitions that insert up to two turns from each state. A third insertion would only revisit a state."""
    for source in _OPEN_STATES:
        script, state = "", source
        for count in range(3):
            yield Transition(script, count * costs.insert, source, state)
            script = f"{script}I{_EXPECTED_ROLE[state]}"
            state = _STATE_AFTER_ROLE[_EXPECTED_ROLE[state]]


@cache
def _row_transitions(
    initial: str, fault: str, costs: EditCosts
) -> tuple[Transition, ...]:
    """Return the minimum-cost transition per state pair: optional insertions followed by an edit of the row."""
    penalty = costs.truncated * (fault == TRUNCATED)
    best_edits = {}
    for insert_script, insert_cost, source, state in _insertion_transitions(costs):
        edits = [("D-", costs.delete, state)]
        if fault not in (BLANK, DUPLICATE):
            edits.append(
                (
                    f"R{_EXPECTED_ROLE[state]}",
                    costs.rerole + penalty,
                    _STATE_AFTER_ROLE[_EXPECTED_ROLE[state]],
                )
            )
            if initial == _EXPECTED_ROLE[state] or (initial, state) == ("s", START):
                edits.append((f"K{initial}", penalty, _STATE_AFTER_ROLE[initial]))
        for edit, cost, target in edits:
            candidate = (insert_cost + cost, insert_script + edit)
            best_edits[source, target] = min(
                candidate, best_edits.get((source, target), candidate)
            )
    return tuple(
        Transition(script, cost, *states)
        for states, (cost, script) in best_edits.items()
    )


@cache
def _final_transitions(costs: EditCosts) -> tuple[Transition, ...]:
    return tuple(
        edge._replace(target=END)
        for edge in _insertion_transitions(costs)
        if edge.target in (START, AFTER_ASSISTANT)
    )
