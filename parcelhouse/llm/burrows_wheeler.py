"""Repeated substrings of a block of texts, from its Burrows-Wheeler transform."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of at least their first `depth` symbols; symbols must be below 2**15."""
    n = len(symbols)
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(3, np.int64)])
    key = padded[:n] << 45 | padded[1:n + 1] << 30 | padded[2:n + 2] << 15 | padded[3:n + 3]
    known = 4
    while True:
        order = np.argsort(key)
        ranked = key[order]
        new = np.empty(n, np.int64)
        new[0], new[1:] = 0, ranked[1:] != ranked[:-1]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        if known >= depth or new[1:].all():
            return order
        key = rank * (n + 1)
        key[:n - known] += rank[known:] + 1
        known *= 2


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the intervals [start, end), and the number of each position's interval."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[owner], owner


def long_common_prefixes(symbols: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """Whether each suffix shares `least` symbols or more with the one before it in order.

    Breadth-first backward extension: the interval of suffixes that start with some string is
    extended by every symbol that precedes them. Level by level this finds the borders between
    suffixes that share 0, 1, 2, ... symbols. It stops at `least`; borders not found by then
    lie between suffixes that share at least as much.
    """
    n = len(symbols)
    before = symbols[order - 1]  # the transform; the first suffix is preceded by the last symbol
    back = np.empty(n, np.int64)
    back[np.argsort(before, kind="stable")] = np.arange(n)
    first = symbols[order]
    found = np.zeros(n + 1, bool)
    interval = np.zeros(n, np.int64)
    starts, ends = np.array([0]), np.array([n])
    for _ in range(least):
        positions, owner = spread(starts, ends)
        reached = back[positions]
        interval[reached] = owner
        reached.sort()
        breaks = np.flatnonzero((np.diff(reached) != 1) | (np.diff(interval[reached]) != 0) | (np.diff(first[reached]) != 0))
        starts = reached[np.concatenate([[0], breaks + 1])]
        ends = reached[np.concatenate([breaks, [len(reached) - 1]])] + 1
        new = ~found[ends]
        starts, ends = starts[new], ends[new]
        found[ends] = True
        if not len(starts):
            break
    shared = ~found[:n]
    shared[0] = False
    return shared


def repeated_starts(texts: Sequence[bytes], length: int) -> list[np.ndarray]:
    """For each text, where strings of `length` bytes start that also start elsewhere in the block."""
    sizes = np.array([len(t) for t in texts]) + 1
    ends = np.cumsum(sizes)
    symbols = np.zeros(ends[-1], np.int32)
    inside = np.ones(ends[-1], bool)
    inside[ends - 1] = False
    symbols[inside] = np.frombuffer(b"".join(texts), np.uint8)
    symbols[ends - 1] = 256 + np.arange(len(texts))  # every text ends with a symbol of its own
    order = suffix_order(symbols, length)
    shared = long_common_prefixes(symbols, order, length)
    repeated = np.zeros(len(symbols), bool)
    repeated[order[shared]] = True
    repeated[order[np.flatnonzero(shared) - 1]] = True
    return [np.flatnonzero(x[:-1]) for x in np.split(repeated, ends[:-1])]
