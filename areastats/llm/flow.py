"""Minimum-cost flow on small networks."""

from __future__ import annotations

from collections import deque


class Network:
    """Directed network of whole-number capacities and costs."""

    def __init__(self):
        self._edges: list[list] = []  # target, free capacity, cost; the reverse edge follows
        self._leaving: dict[object, list[int]] = {}

    def connect(self, source, target, capacity: int, cost: int = 0) -> int:
        """Add an edge and return its number."""
        for a, b, free, price in ((source, target, capacity, cost), (target, source, 0, -cost)):
            self._leaving.setdefault(a, []).append(len(self._edges))
            self._edges.append([b, free, price])
        return len(self._edges) - 2

    def flow(self, edge: int) -> int:
        return self._edges[edge + 1][1]

    def _cheapest_path(self, start, end) -> list[int]:
        cost, through, waiting = {start: 0}, {}, deque([start])
        queued = {start}
        while waiting:
            at = waiting.popleft()
            queued.discard(at)
            for k in self._leaving.get(at, ()):
                target, free, price = self._edges[k]
                if free and cost[at] + price < cost.get(target, float("inf")):
                    cost[target], through[target] = cost[at] + price, k
                    if target not in queued:
                        queued.add(target)
                        waiting.append(target)
        path = []
        while end != start:
            if end not in through:
                return []
            path.append(through[end])
            end = self._edges[through[end] ^ 1][0]
        return path

    def send(self, start, end) -> None:
        """Send as much as the network carries, as cheaply as possible."""
        while path := self._cheapest_path(start, end):
            amount = min(self._edges[k][1] for k in path)
            for k in path:
                self._edges[k][1] -= amount
                self._edges[k ^ 1][1] += amount
