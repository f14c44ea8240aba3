"""Merging sorted runs of suffixes without comparing known prefixes again.

A run is front-coded: each suffix is stored as the length of the prefix that it shares with the
one before it, and the rest. Runs are merged by a tree of losers. Each loser remembers how long
a prefix it shares with the suffix that beat it, and so does each newcomer with the suffix that
its run gave last. The one that shares more comes first; bytes are compared only when both share
equally much, and then only from there on.
"""

from __future__ import annotations

import numpy as np


def shared_prefixes(rows: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row of a byte matrix shares with the row before; 0 at first."""
    out = np.zeros(len(rows), np.int64)
    differ = rows[1:] != rows[:-1]
    out[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return out


def front_code(suffixes: np.ndarray) -> tuple[bytes, bytes]:
    """Shared lengths and remaining bytes of sorted suffixes of equal length (a byte matrix)."""
    shared = shared_prefixes(suffixes)
    rest = suffixes[np.arange(suffixes.shape[1]) >= shared[:, None]]
    return shared.astype(np.uint8).tobytes(), rest.tobytes()


def decode(shared: bytes, rest: bytes, width: int) -> list[bytes]:
    """The suffixes of a front-coded run."""
    out, last, at = [], b"", 0
    for n in shared:
        last = last[:n] + rest[at:at + width - n]
        at += width - n
        out.append(last)
    return out


def merge_runs(runs: list[tuple[bytes, bytes]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge front-coded runs of suffixes of `width` bytes, at most 255.

    Returns, in sorted order, each suffix's run, its place in the run and the length of the
    prefix that it shares with the suffix before it.
    """
    texts = [decode(shared, rest, width) for shared, rest in runs]
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    heads: list[bytes | None] = [t[0] if t else None for t in texts] + [None] * (leaves - len(runs))
    known = [0] * leaves  # prefix shared with the last winner met
    place = [0] * leaves

    def first(one: int, two: int) -> tuple[int, int]:
        """(winner, loser) of two runs' heads that share equally much with the last winner."""
        a, b = heads[one], heads[two]
        if a is None or b is None:
            return (two, one) if a is None else (one, two)
        at = known[one]
        x, y = int.from_bytes(a[at:]), int.from_bytes(b[at:])
        winner, loser = (one, two) if x <= y else (two, one)
        known[loser] = width - (((x ^ y).bit_length() + 7) >> 3)
        return winner, loser

    losers, winners = [0] * leaves, [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = first(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if leaves > 1 else 0
    order_run, order_place, order_shared = [], [], []
    while heads[best] is not None:
        order_run.append(best)
        order_place.append(place[best])
        order_shared.append(known[best])
        place[best] += 1
        if place[best] < len(texts[best]):
            heads[best] = texts[best][place[best]]
            known[best] = runs[best][0][place[best]]
        else:
            heads[best], known[best] = None, -1
        node = (best + leaves) >> 1
        while node:
            rival = losers[node]
            if heads[rival] is not None:
                if known[rival] > known[best]:
                    best, losers[node] = rival, best
                elif known[rival] == known[best]:
                    best, losers[node] = first(best, rival)
            node >>= 1
    return np.array(order_run, np.int64), np.array(order_place, np.int64), np.array(order_shared, np.int64)
