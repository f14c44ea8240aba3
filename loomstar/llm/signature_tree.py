"""A tree over sets of tokens that finds the similar ones without comparing all pairs.

Each set becomes a bitmap of its hashed tokens. A node holds the OR of the bitmaps below it and the
range of their set sizes. Two nodes are walked down together; a pair of nodes is left as soon as
their common bits or sizes rule out that any set of one is similar to any set of the other. What
remains at the leaves is compared exactly.

Only groups of linked sets are asked for. So before two nodes are opened, one set of each is
compared, and pairs within one group are left as well: thousands of near copies take about as many
comparisons as there are copies.
"""

from __future__ import annotations

import numpy as np

FANOUT = 4
_PAIR_WORDS = 1 << 21


class SignatureTree:
    """`sets` are sorted arrays of distinct hashes (uint64), `groups` what is known of their groups.

    Sets link when 100 * intersection >= percent * union.
    """

    def __init__(self, sets: list[np.ndarray], groups: list[int], percent: int = 80):
        # Sets of like size together, so that sizes part nodes early; near copies side by side.
        order = sorted(range(len(sets)), key=lambda k: (int(4 * np.log(len(sets[k]))), sets[k][:3].tolist()))
        self.sets, self.places, self.percent = [sets[k] for k in order], order, percent
        first = {}
        self.above = [first.setdefault(groups[k], place) for place, k in enumerate(order)]
        sizes = np.array([len(s) for s in self.sets])
        width = 64 << max(0, int(4 * sizes.mean() / 64).bit_length())
        cells = np.zeros((len(sets), width), bool)
        cells[np.repeat(np.arange(len(sets)), sizes), np.concatenate(self.sets) & np.uint64(width - 1)] = True
        bits = np.packbits(cells, axis=1).view(np.uint64)
        # Tokens that share a bit with another one of their set: they may match unseen.
        levels = [(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))]
        while len(levels[-1][0]) > 1:
            cuts = np.arange(0, len(levels[-1][0]), FANOUT)
            merge = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
            levels.append(tuple(how.reduceat(part, cuts, axis=0) for how, part in zip(merge, levels[-1])))
        self.levels = levels

    def _group(self, k: int) -> int:
        while self.above[k] != k:
            self.above[k] = k = self.above[self.above[k]]
        return k

    def _compare(self, one: int, two: int) -> list[tuple[int, int]]:
        """The link of two sets, in the caller's numbering, if it joins two groups."""
        x, y = self._group(one), self._group(two)
        if x == y:
            return []
        a, b = self.sets[one], self.sets[two]
        common = len(np.intersect1d(a, b, assume_unique=True))
        if 100 * common < self.percent * (len(a) + len(b) - common):
            return []
        self.above[max(x, y)] = min(x, y)
        return [(self.places[one], self.places[two])]

    def _possible(self, level: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Which pairs of nodes can hold similar sets in different groups."""
        bits, low, high, hidden = self.levels[level]
        fits = (100 * high[one] >= self.percent * low[two]) & (100 * high[two] >= self.percent * low[one])
        groups = np.array([self._group(k) for k in range(len(self.sets))])
        cuts = np.arange(0, len(groups), FANOUT ** level)
        least, most = np.minimum.reduceat(groups, cuts), np.maximum.reduceat(groups, cuts)
        fits &= (np.minimum(least[one], least[two]) != np.maximum(most[one], most[two]))
        one, two, places = one[fits], two[fits], np.flatnonzero(fits)
        step = max(1, _PAIR_WORDS // bits.shape[1])
        for at in range(0, len(one), step):
            a, b = one[at:at + step], two[at:at + step]
            common = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[a], hidden[b])
            fits[places[at:at + step]] = (a == b) | ((100 + self.percent) * common >= self.percent * (low[a] + low[b]))
        return fits

    def links(self) -> list[tuple[int, int]]:
        """Links that join all similar sets into groups, none between sets already joined."""
        found = [link for k in range(1, len(self.sets)) for link in self._compare(k - 1, k)]
        one = two = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 2, -1, -1):
            count = len(self.levels[level][0])
            child = np.arange(FANOUT)
            one, two = (np.broadcast_to(c, (len(one), FANOUT, FANOUT)).ravel() for c in
                        (FANOUT * one[:, None, None] + child[:, None], FANOUT * two[:, None, None] + child))
            real = (one <= two) & (two < count) if level else (one < two) & (two < count)
            one, two = one[real], two[real]
            possible = self._possible(level, one, two)
            one, two = one[possible], two[possible]
            a, b = one * FANOUT ** level, two * FANOUT ** level
            near = self._possible(0, a, b) if level else slice(None)
            for pair in zip(a[near].tolist(), b[near].tolist()):
                found += self._compare(*pair)
        return found
