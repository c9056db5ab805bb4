"""Suffix arrays by linear grouping.

Every suffix belongs to the group of its longest Lyndon prefix. Groups are
refined from the largest to the smallest: each member points at the nearest
suffix before it in a smaller group, and that one's prefix grows by the
members that point at it. With the groups in place, one pass from the smallest
suffix up puts the members of each group in order. No ranks are renamed and
nothing is sorted again.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def suffix_array(data: bytes) -> np.ndarray:
    """The starts of all suffixes of ``data`` in ascending order."""
    symbols = np.append(np.frombuffer(data, np.uint8).astype(np.int16) + 1, 0)  # 0 ends the text
    group, before = _lyndon_groups(symbols)
    return np.array(_order(group, before)[1:], np.int64)


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """For each suffix, where its group starts in the suffix array, and the
    nearest suffix before it in a smaller group (-1: none)."""
    n = len(symbols)
    by_group = np.argsort(symbols, kind="stable")
    first = np.searchsorted(symbols[by_group], symbols)
    place = np.empty(n, np.int64)
    place[by_group] = np.arange(n)
    members, group, place = by_group.tolist(), first.tolist(), place.tolist()
    size = np.bincount(first, minlength=n + 1).tolist()
    before = [-1] * n
    end = n
    while end > 0:
        start = group[members[end - 1]]
        pointed: dict[int, int] = {}
        for suffix in sorted(members[start:end]) if end - start > 1 else members[start:end]:
            other = suffix - 1
            while other >= 0 and group[other] >= start:
                other = before[other]
            before[suffix] = other
            if other >= 0:
                pointed[other] = pointed.get(other, 0) + 1
        end = start
        if len(pointed) == 1:  # the same as below, for a single one
            (other,) = pointed
            old = group[other]
            size[old] -= 1
            here, last = place[other], old + size[old]
            swapped = members[last]
            members[here], members[last] = swapped, other
            place[swapped], place[other] = here, last
            group[other] = last
            size[last] += 1
            continue
        by_count = defaultdict(list)
        for other, count in pointed.items():
            by_count[count].append(other)
        for count in sorted(by_count, reverse=True):
            left = set()
            for other in by_count[count]:  # to the end of its old group
                old = group[other]
                size[old] -= 1
                here, last = place[other], old + size[old]
                swapped = members[last]
                members[here], members[last] = swapped, other
                place[swapped], place[other] = here, last
                left.add(old)
            starts = {old: old + size[old] for old in left}
            for other in by_count[count]:
                group[other] = starts[group[other]]
                size[group[other]] += 1
    return group, before


def _order(group: list[int], before: list[int]) -> list[int]:
    """All suffixes in ascending order, given their groups."""
    n = len(group)
    order, free, placed = [n - 1] * n, list(range(n)), [False] * n
    placed[n - 1] = True
    for i in range(n):
        suffix = order[i] - 1
        while suffix >= 0 and not placed[suffix]:
            at = free[group[suffix]]
            free[group[suffix]] = at + 1
            order[at] = suffix
            placed[suffix] = True
            suffix = before[suffix]
    return order
