"""Simple-8b coding of small integers: as many as fit go into each 64-bit word.

The top four bits of a word name its layout, the other 60 hold the values.  Numbers are coded in blocks of
``BLOCK`` values that begin with a new word, so all blocks are packed, and all words unpacked, at once.
A value wider than 30 bits stands alone in its word, which is the escape for large ids.
"""

from __future__ import annotations

import numpy as np

#: Values in a word, and bits for each, by layout number.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK = 512


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words (uint64) and, for each block, the number of its first word (one more entry than blocks)."""
    n = len(values)
    blocks = -(-n // BLOCK)
    padded = np.zeros(blocks * BLOCK + COUNTS[0], np.uint64)  # blocks end with zeros, which fit into any layout
    padded[:n] = values
    layout = np.full(blocks * BLOCK, len(COUNTS) - 1, np.int8)
    for k in range(len(COUNTS) - 2, -1, -1):
        wide = np.append(0, np.cumsum(padded >> np.uint64(WIDTHS[k]) != 0, dtype=np.int32))
        layout[(wide[COUNTS[k] : COUNTS[k] + len(layout)] == wide[: len(layout)])] = k
    at = np.arange(blocks) * BLOCK
    stop, live, heads, owners = at + BLOCK, np.arange(blocks), [], []
    while len(live):  # the next word of every block that has values left
        heads.append(at[live].copy())
        owners.append(live)
        at[live] += COUNTS[layout[at[live]]]
        live = live[at[live] < stop[live]]
    head = np.concatenate(heads) if heads else np.zeros(0, np.int64)
    owner = np.concatenate(owners) if owners else np.zeros(0, np.int64)
    head, owner = head[order := np.argsort(head)], owner[order]
    kind = layout[head]
    words = kind.astype(np.uint64) << np.uint64(60)
    for k in range(len(COUNTS)):
        mine = np.flatnonzero(kind == k)
        for j in range(COUNTS[k]):
            place = head[mine] + j
            inside = place < stop[owner[mine]]  # what follows belongs to the next block
            words[mine] |= np.where(inside, padded[place], 0).astype(np.uint64) << np.uint64(j * WIDTHS[k])
    return words, np.append(0, np.cumsum(np.bincount(owner, minlength=blocks))).astype(np.int64)


def unpack(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values that ``pack`` put into ``words``."""
    kind = (words >> np.uint64(60)).astype(np.int64)
    count = COUNTS[kind]
    ends = np.cumsum(count)
    inner = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count, count)
    width = np.repeat(WIDTHS[kind], count)
    value = np.repeat(words, count) >> (inner * width).astype(np.uint64)
    value &= (np.uint64(1) << width.astype(np.uint64)) - np.uint64(1)
    block_of_word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    begin = np.append(0, ends)[offsets[:-1]]  # first unpacked value of every block
    inside = np.arange(len(value)) - np.repeat(begin[block_of_word], count) < BLOCK
    return value[inside][:n]
