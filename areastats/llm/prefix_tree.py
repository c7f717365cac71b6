"""Sets with a large overlap, found in a prefix tree."""

from __future__ import annotations

import numpy as np


class PrefixTree:
    """Sets as paths of a tree, their elements in one order, so that equal beginnings are
    stored and compared once.  A stretch without a branch is one node.

    ``sets`` are rising arrays of numbers below ``width``; ``sizes`` may exceed their
    lengths by elements that no other set has.  Two sets are partners if they have
    ``percent`` of their union in common.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, width: int, percent: int):
        order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">u4").tobytes())
        self._sets, self._sizes, self._percent = [sets[k] for k in order], sizes[order], percent
        self.members = np.array(order)
        self._marks = np.zeros(width, bool)
        self._nodes: list[tuple] = []
        self._grow()

    def _grow(self) -> None:
        common = np.array([0] + [self._shared(a, b) for a, b in zip(self._sets, self._sets[1:])])
        lengths = np.array([len(x) for x in self._sets])
        waiting = [(0, len(self._sets), 0, None)]
        while waiting:
            first, stop, depth, above = waiting.pop()
            end = int(common[first + 1:stop].min()) if stop - first > 1 else int(lengths[first])
            path, below = self._sets[first], []
            last = int(path[end - 1]) if end else -1
            if above is not None:
                self._nodes[above][-1].append(len(self._nodes))
            self._nodes.append((first, stop, path[depth:end], last, int(lengths[first:stop].max()) - end,
                                int(self._sizes[first:stop].min()), below))
            if stop - first > 1:
                cuts = [first, *(np.flatnonzero(common[first + 1:stop] == end) + first + 1).tolist(), stop]
                waiting.extend((a, b, end, len(self._nodes) - 1) for a, b in zip(cuts, cuts[1:]))

    @staticmethod
    def _shared(a: np.ndarray, b: np.ndarray) -> int:
        size = min(len(a), len(b))
        differ = a[:size] != b[:size]
        return int(differ.argmax()) if differ.any() else size

    def partners(self, place: int, among: np.ndarray) -> list[int]:
        """Places of the partners of the set at ``place``, of those marked in ``among``.

        A branch is left as soon as the elements still to come, on the path or in the set,
        could not make up a large enough overlap."""
        own, size = self._sets[place], int(self._sizes[place])
        self._marks[own] = True
        found, waiting = [], [(0, 0)]
        while waiting:
            node, overlap = waiting.pop()
            first, stop, run, last, deepest, smallest, below = self._nodes[node]
            if not among[first:stop].any():
                continue
            overlap += int(np.count_nonzero(self._marks[run]))
            to_come = min(deepest, len(own) - int(np.searchsorted(own, last, "right")))
            if (100 + self._percent) * (overlap + to_come) < self._percent * (size + smallest):
                continue
            if below:
                waiting.extend((k, overlap) for k in below)
            else:
                found.append(first)
        self._marks[own] = False
        return found


def linked_groups(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of another one in its group (or its own), the same for the
    whole group: sets are in one group if a chain of partners connects them.

    Each group is searched from a central set outwards, and only for sets that no group
    has yet, so many sets with a common centre take few searches.
    """
    lengths = np.array([len(x) for x in sets])
    values, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(-times, kind="stable")] = np.arange(len(values))
    owner = np.repeat(np.arange(len(sets)), lengths)
    central = np.bincount(owner, times[at], len(sets))
    several = times[at] > 1
    paths = [np.sort(x) for x in np.split(rank[at[several]], np.cumsum(np.bincount(owner[several], minlength=len(sets)))[:-1])]
    tree = PrefixTree(paths, sizes, len(values), percent)
    free, group = np.ones(len(sets), bool), np.arange(len(sets))
    for start in np.argsort(-central[tree.members], kind="stable"):
        if not free[start]:
            continue
        free[start] = False
        border = [start]
        while border and free.any():
            found = tree.partners(border.pop(), free)
            free[found] = False
            group[tree.members[found]] = tree.members[start]
            border.extend(found)
        if not free.any():
            break
    return group
