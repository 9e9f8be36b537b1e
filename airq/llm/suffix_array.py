"""Suffix arrays by grouping suffixes by their Lyndon prefixes, in time linear but for small sorts.

A suffix's Lyndon prefix ends where the next smaller suffix begins.  Suffixes
start in groups of one symbol.  Groups are settled from the highest to the
lowest: each suffix of a settled group lengthens the prefix of its nearest
smaller one to the left, which thereby moves up within its own group.  Once all
groups are settled, one pass in rising order puts the suffixes of each group
into order.  Nothing is renamed and no smaller problem is solved in between.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def _lift(suffixes: list[int], ranked: list[int], place: list[int], group: list[int], size: list[int]) -> None:
    """Move ``suffixes`` into new groups at the top of those that they are in."""
    left = set()
    for i in suffixes:
        g = group[i]
        size[g] -= 1
        last, at = g + size[g], place[i]
        other = ranked[last]
        ranked[at], ranked[last] = other, i
        place[other], place[i] = at, last
        left.add(g)
    above = {g: g + size[g] for g in left}
    for i in suffixes:
        group[i] = above[group[i]]
        size[group[i]] += 1


def _settle(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """For each suffix, its group (named by its first rank) and the nearest suffix to the left of a lower one."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    first = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    counts = np.diff(first, append=n)
    places, groups, sizes = np.empty(n, int), np.empty(n, int), np.zeros(n, int)
    places[order], groups[order], sizes[first] = np.arange(n), np.repeat(first, counts), counts
    ranked, place, group, size = order.tolist(), places.tolist(), groups.tolist(), sizes.tolist()

    before = [-1] * n
    end = n
    while end:
        low = group[ranked[end - 1]]
        pointed: dict[int, int] = defaultdict(int)
        for i in sorted(ranked[low:end]) if end - low > 1 else ranked[low:end]:
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] += 1
        # A prefix that is lengthened more often ends up higher.
        repeats = defaultdict(list)
        for j, times in pointed.items():
            repeats[times].append(j)
        for times in sorted(repeats, reverse=True):
            _lift(repeats[times], ranked, place, group, size)
        end = low
    return group, before


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` (integers from 0 up) in lexicographic order."""
    n = len(symbols)
    # A last symbol below all others makes every suffix differ from the prefixes of others.
    group, before = _settle(np.append(np.asarray(symbols, np.int64) + 1, 0))
    free = list(range(n + 1))
    sorted_, placed = [n] * (n + 1), bytearray(n + 1)
    placed[n] = 1
    for rank in range(n + 1):
        j = sorted_[rank] - 1
        while j >= 0 and not placed[j]:
            sorted_[free[group[j]]] = j
            free[group[j]] += 1
            placed[j] = 1
            j = before[j]
    return np.array(sorted_[1:], np.int64)
