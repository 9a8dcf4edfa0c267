"""Hashes of words and word shingles for whole batches of texts at once.

Words are the runs between ASCII white space, with A to Z lower-cased.  A
shingle is five successive words; a text with fewer words has its whole word
sequence as its only shingle, and a text without words has none.  Hashes are
64 bits wide and the same in every process, so they can be joined across
tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SHINGLE_WORDS = 5
BATCH_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; each seed gives another order of all values."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    if "up" not in _powers or len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(max(n, 2 * BATCH_BYTES), base)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def batches(texts: Iterable[str | None], limit: int = BATCH_BYTES) -> Iterator[list[bytes]]:
    """Texts as lower-cased UTF-8 in lists of about ``limit`` bytes; null is empty."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace").lower()
        if held and size + len(data) > limit:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data)
    if held:
        yield held


class Runs:
    """Runs of word bytes in a batch of texts, with rolling sums that give the hash of any part of a run."""

    def __init__(self, texts: list[bytes], breaks: np.ndarray = _IS_SPACE):
        """``breaks`` tells for each of the 256 bytes whether it ends a run; the space must."""
        data = np.frombuffer(b" ".join([*texts, b""]) or b" ", np.uint8)
        edges = np.flatnonzero(np.diff(breaks[data], prepend=True, append=True))
        self.starts, self.ends = edges[::2], edges[1::2]
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        self.first = np.concatenate([[0], np.searchsorted(self.starts, text_ends)])
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=self._sums[1:])

    def hashes(self, length: int | None = None) -> np.ndarray:
        """Hashes of all runs, or of at most their first ``length`` bytes."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._down[self.starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start (one entry more than texts)."""
    runs = Runs(texts)
    return runs.hashes(), runs.first


def shingle_hashes(texts: list[bytes], n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in text order, repeats included, and where each text's shingles start."""
    words, first = word_hashes(texts)
    counts = np.diff(first)
    if len(words) >= n:
        rolled = np.full(len(words) - n + 1, np.uint64(n))
        for k in range(n):
            rolled = rolled * _BASE + words[k : len(words) - n + 1 + k]
        rolled = mix(rolled)
    else:
        rolled = np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(texts)), counts)
    inside = (owner[: len(rolled)] == owner[n - 1 :]) if len(rolled) else np.zeros(0, bool)
    hashes, owners = rolled[inside], owner[: len(rolled)][inside]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = np.array([_sequence_hash(words[first[i] : first[i + 1]]) for i in short], np.uint64)
        order = np.argsort(np.concatenate([owners, short]), kind="stable")
        hashes, owners = np.concatenate([hashes, whole])[order], np.concatenate([owners, short])[order]
    return hashes, np.searchsorted(owners, np.arange(len(texts) + 1))


def _sequence_hash(words: np.ndarray) -> int:
    value = len(words)
    for word in words.tolist():
        value = (value * int(_BASE) + word) % (1 << 64)
    return int(mix(np.array([value], np.uint64))[0])


def shingle_sets(texts: list[bytes], n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's set starts."""
    hashes, first = shingle_hashes(texts, n)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.searchsorted(owner[fresh], np.arange(len(texts) + 1))
