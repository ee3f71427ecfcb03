"""Linear-time suffix sorting by grouping, without recursion or renaming.

First, suffixes are grouped by their Lyndon prefix (the text up to the next
smaller suffix).  Groups are handled in descending order: each member looks up
the nearest earlier suffix of a lower group, and that suffix moves up within
its group by the number of members that point to it.  Second, the groups are
filled in ascending order, following the same pointers.
"""

from __future__ import annotations

from collections import Counter

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of non-negative ``symbols`` in lexicographic order."""
    text = np.append(np.asarray(symbols, np.int64) + 1, 0)  # a unique smallest symbol at the end
    size = len(text)
    order = np.argsort(text, kind="stable")
    ranked = text[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    starts = np.repeat(first, np.diff(np.append(first, size)))
    group_of, place = np.empty(size, np.int64), np.empty(size, np.int64)
    group_of[order], place[order] = starts, np.arange(size)
    last = np.zeros(size, np.int64)
    last[first] = np.append(first[1:], size)
    group, lower = _group_by_lyndon_prefix(order.tolist(), place.tolist(), group_of.tolist(), last.tolist())
    return np.array(_fill_groups(group, lower)[1:], np.int64)


def _group_by_lyndon_prefix(order: list[int], place: list[int], group: list[int],
                            ends: list[int]) -> tuple[list[int], list[int]]:
    """Final group (its first place) of every suffix, and its nearest earlier suffix of a lower group (-1: none)."""
    lower = list(range(-1, len(order) - 1))
    end = len(order)
    while end:
        start = group[order[end - 1]]
        members = order[start:end]
        if len(members) > 1:
            members.sort()  # earlier members first, so that pointers within the group are ready
        pointed = []
        for suffix in members:
            at = lower[suffix]
            while at >= 0 and group[at] >= start:
                at = lower[at]
            lower[suffix] = at
            if at >= 0:
                pointed.append(at)
        end = start
        if len(pointed) == 1:
            moves = {1: pointed}
        else:
            moves = {}
            for at, times in Counter(pointed).items():
                moves.setdefault(times, []).append(at)
        for times in sorted(moves, reverse=True):
            moved = moves[times]
            old = [group[at] for at in moved]
            for at, source in zip(moved, old):  # to the back of the old group
                back = ends[source] - 1
                other, spot = order[back], place[at]
                order[back], order[spot], place[at], place[other] = at, other, back, spot
                ends[source] = back
            sizes = Counter(old) if len(old) > 1 else {old[0]: 1}
            fresh = {source: ends[source] for source in sizes}
            for at, source in zip(moved, old):
                group[at] = fresh[source]
            for source, count in sizes.items():
                ends[fresh[source]] = fresh[source] + count
    return group, lower


def _fill_groups(group: list[int], lower: list[int]) -> list[int]:
    """The suffixes in order: each placed suffix places the one before it and those that it points to."""
    size = len(group)
    result, free = [-1] * size, list(range(size))
    placed = bytearray(size)
    result[0], placed[size - 1] = size - 1, 1
    for rank in range(size):
        at = result[rank] - 1
        while at >= 0 and not placed[at]:
            start = group[at]
            result[free[start]] = at
            free[start] += 1
            placed[at] = 1
            at = lower[at]
    return result
