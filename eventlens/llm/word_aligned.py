"""Token ids packed into 64-bit words: the Simple-8b code, for whole blocks at once.

A word holds a selector in its top four bits and, below it, as many ids as fit
in equal shares of the other 60.  Selector 0 is an escape: the next word holds
one id of more than 60 bits whole.  Ids are cut into blocks of ``BLOCK``; each
starts a new word, so blocks are coded and decoded side by side, and their
word offsets allow reading any of them alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
#: Ids in a word, by selector.
COUNTS = (0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
_SHIFT = np.uint64(60)


def _largest_from(ids: np.ndarray) -> dict[int, np.ndarray]:
    """For each count, the largest of that many ids from each position on."""
    largest = {1: ids}

    def over(n: int) -> np.ndarray:
        if n not in largest:
            half = over((n + 1) // 2)
            out, rest = half.copy(), max(len(ids) - n // 2, 0)
            np.maximum(half[:rest], half[n // 2 :], out=out[:rest])
            largest[n] = out
        return largest[n]

    for count in COUNTS[1:]:
        over(count)
    return largest


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of all blocks, and each block's first word (one entry more than blocks)."""
    ids = np.ascontiguousarray(ids, np.uint64)
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    narrow = ids.astype(np.uint32) if ids.max() < 1 << 32 else ids
    largest = _largest_from(narrow)
    selectors = np.zeros(n, np.int64)
    for selector in range(len(COUNTS) - 1, 0, -1):
        count = COUNTS[selector]
        if narrow.dtype == np.uint64 or 60 // count < 32:
            fits = largest[count] < narrow.dtype.type(1 << 60 // count)
        else:
            fits = np.ones(n, bool)
        selectors[fits] = selector
    at = np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    blocks, order, made = np.arange(len(at)), [], []
    padded = np.concatenate([ids, np.zeros(max(COUNTS), np.uint64)])
    counts = np.array(COUNTS)
    while len(at):
        selector = selectors[at]
        # Near a block's end a smaller count takes what is left; the rest of the word stays empty.
        words = selector.astype(np.uint64) << _SHIFT
        for kind in np.unique(selector):
            own = np.flatnonzero(selector == kind)
            if kind == 0:
                continue
            width = 60 // COUNTS[kind]
            for k in range(COUNTS[kind]):
                value = padded[at[own] + k]
                if k:
                    value = np.where(at[own] + k < ends[own], value, np.uint64(0))
                words[own] |= value << np.uint64(k * width)
        order.append(blocks)
        made.append(words)
        escaped = selector == 0
        if escaped.any():
            order.append(blocks[escaped])
            made.append(ids[at[escaped]])
        at = at + np.maximum(counts[selector], 1)
        going = at < ends
        at, ends, blocks = at[going], ends[going], blocks[going]
    owner = np.concatenate(order)
    by_block = np.argsort(owner, kind="stable")
    return np.concatenate(made)[by_block], np.concatenate([[0], np.cumsum(np.bincount(owner))])


def decode(words: np.ndarray, first: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of all blocks."""
    selectors = (words >> _SHIFT).astype(np.int64)
    if (selectors == 0).any() or (len(words) and words.max() >> _SHIFT == 15):
        selectors = _without_raw(words, selectors, first)
    counts = np.array([1, *COUNTS[1:], 0])[selectors]
    before = np.concatenate([[0], np.cumsum(counts)])
    # Ids of a block start at a multiple of BLOCK, whatever the last word before it has left empty.
    block = np.repeat(np.arange(len(first) - 1), np.diff(first))
    target = before[:-1] - before[first[:-1]][block] + block * BLOCK
    ends = np.minimum((block + 1) * BLOCK, n)
    out = np.zeros(n + max(COUNTS), np.uint64)
    for kind in np.unique(selectors):
        own = np.flatnonzero(selectors == kind)
        if kind == 0:
            out[target[own]] = words[own + 1]
        elif kind < len(COUNTS):
            width = 60 // COUNTS[kind]
            mask = np.uint64((1 << width) - 1)
            for k in range(COUNTS[kind]):
                inside = own if k == 0 else own[target[own] + k < ends[own]]
                out[target[inside] + k] = (words[inside] >> np.uint64(k * width)) & mask
    return out[:n]


def _without_raw(words: np.ndarray, selectors: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Selectors in which the whole ids behind escapes have the mark 15."""
    selectors = selectors.copy()
    at = 0
    while at < len(words):
        if selectors[at] == 0:
            selectors[at + 1] = 15
            at += 1
        at += 1
    return selectors
