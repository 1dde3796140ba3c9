"""Linear-time suffix sorting by grouping (Baier, 2016).

First every suffix joins a group of suffixes that begin with the same Lyndon word.  Groups are final from the highest
down: each member of the current group lengthens the Lyndon word of the nearest earlier suffix that is smaller, which
moves up within its own group.  Then the suffixes are emitted from the smallest up; each one settles, at the front of
their groups, those whose Lyndon words end where it begins.  No names are assigned and nothing recurs.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of an integer array in ascending order."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    sorted_text = text[order]
    begin = np.maximum.accumulate(np.where(np.append(True, sorted_text[1:] != sorted_text[:-1])[:n], np.arange(n), 0))
    group_of = np.empty(n, np.int64)
    group_of[order] = begin
    place_of = np.empty(n, np.int64)
    place_of[order] = np.arange(n)
    row, group, place = order.tolist(), group_of.tolist(), place_of.tolist()  # a group is named by where it begins in row
    size = np.bincount(begin, minlength=n).tolist()
    smaller = [-1] * n  # nearest earlier suffix in a lower group

    end = n
    while end:
        start = group[row[end - 1]]
        grown: dict[int, int] = {}
        for i in sorted(row[start:end]):
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                grown[j] = grown.get(j, 0) + 1
        by_growth = defaultdict(list)
        for j, times in grown.items():
            by_growth[times].append(j)
        for times in sorted(by_growth, reverse=True):
            moved = by_growth[times]
            touched = {}
            for j in moved:  # to the end of what is left of its group
                old = group[j]
                size[old] -= 1
                last = old + size[old]
                other, at = row[last], place[j]
                row[at], row[last] = other, j
                place[other], place[j] = at, last
                touched[old] = last
            for j in moved:
                group[j] = touched[group[j]]
            for old, new in touched.items():
                size[new] = 0
            for j in moved:
                size[group[j]] += 1
        end = start

    out, free, settled = [-1] * n, list(range(n)), [False] * n
    for at in range(-1, n):
        j = (n if at < 0 else out[at]) - 1
        while j >= 0 and not settled[j]:
            settled[j] = True
            out[free[group[j]]] = j
            free[group[j]] += 1
            j = smaller[j]
    return np.array(out, np.int64)
