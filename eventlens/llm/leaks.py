"""Benchmark decontamination: find short test items inside documents of any length.

An item leaks into a document when at least 75 % of the item's distinct
five-word shingles occur in the document, close enough together to be one
passage.  The search is a MinHash containment search partitioned by size:

* items are put in classes by their number of shingles, each twice as wide as
  the one before, so an item is compared only with windows of about its own
  length, however long the document is;
* a window takes the smallest value of its shingles under each of
  ``PERMUTATIONS`` orders; it is a candidate for the items of its class that
  have the same smallest value under any of them;
* candidates are verified by counting the item's shingles in the document.

Only the items travel: they are broadcast in blocks of at most
``ITEMS_AT_ONCE`` rows, and documents are read in place without a shuffle.

Items with a single shingle, such as those of up to five words, need no
search: the hash of their words is looked up among the runs of as many words
in the documents.

Null and empty texts neither leak nor are leaked into.
Repeated items are reported each under its own ``item_id``, repeated
documents once per row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .shingles import SHINGLE_WORDS, batches, mix, shingle_hashes, shingle_sets
from .staging import documents, map_batches

PERCENT = 75
PERMUTATIONS = 32
#: Items broadcast together; about 0.5 KB each.
ITEMS_AT_ONCE = 100_000
#: Shingles in the smallest class; a window is five quarters of its class.
SMALLEST_CLASS = 8
_FACTORS = mix(np.arange(PERMUTATIONS, dtype=np.uint64), 9) | np.uint64(1)


class ItemIndex(NamedTuple):
    """Items with their shingle sets, and per size class and order the smallest values with their items.

    ``single`` holds the items with one shingle by its number of words, as sorted hashes and the items beside them.
    """

    ids: list
    sets: list[np.ndarray]
    classes: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]
    single: dict[int, tuple[np.ndarray, np.ndarray]]


def index_items(ids: list, texts: list[str | None]) -> ItemIndex:
    """Index items by size class."""
    sets: list[np.ndarray] = []
    n_words: list[int] = []
    for batch in batches(texts):
        hashes, first = shingle_sets(batch)
        sets += [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
        n_words += [min(len(text.split()), SHINGLE_WORDS) for text in batch]
    by_class: dict[int, list[int]] = {}
    by_words: dict[int, list[int]] = {}
    for item, own in enumerate(sets):
        if len(own) == 1:
            by_words.setdefault(n_words[item], []).append(item)
        elif len(own):
            by_class.setdefault(max(SMALLEST_CLASS, 1 << (len(own) - 1).bit_length()), []).append(item)
    classes = {}
    for width, items in sorted(by_class.items()):
        classes[width] = []
        for factor in _FACTORS:
            lowest = np.array([(sets[i] * factor).min() for i in items], np.uint64)
            order = np.argsort(lowest, kind="stable")
            seen = np.zeros(1 << max(16, (8 * len(items)).bit_length()), bool)
            seen[lowest & np.uint64(len(seen) - 1)] = True
            classes[width].append((lowest[order], np.array(items)[order], seen))
    single = {}
    for words, items in by_words.items():
        items.sort(key=lambda item: sets[item][0])
        single[words] = np.array([sets[item][0] for item in items], np.uint64), np.array(items)
    return ItemIndex(ids, sets, classes, single)


def _candidates(hashes: np.ndarray, index: ItemIndex) -> set[tuple[int, int, int]]:
    """``(first shingle, end, item)`` of every window that may hold an item."""
    found: set[tuple[int, int, int]] = set()
    if not index.classes:
        return found
    narrowest, widest = min(index.classes), max(index.classes)
    padded = np.full(-(-len(hashes) // widest) * widest + widest, np.iinfo(np.uint64).max, np.uint64)
    for k, factor in enumerate(_FACTORS):
        np.multiply(hashes, factor, out=padded[: len(hashes)])
        low, block = padded, 1
        while 4 * block < widest:
            low = np.minimum(low[::2], low[1::2])
            block *= 2
            width = 4 * block
            if width < narrowest or width not in index.classes:
                continue
            values, items, seen = index.classes[width][k]
            pairs = np.minimum(low[:-1], low[1:])
            window = np.minimum(np.minimum(pairs[:-3], pairs[2:-1]), low[4:])
            hits = np.flatnonzero(seen[window & np.uint64(len(seen) - 1)])
            left, right = np.searchsorted(values, window[hits], "left"), np.searchsorted(values, window[hits], "right")
            for at, a, b in zip((hits * block).tolist(), left.tolist(), right.tolist()):
                found.update((at, at + 5 * block, item) for item in items[a:b].tolist())
    return found


def _single_shingles(batch: list[bytes], index: ItemIndex) -> set[tuple[int, int]]:
    """``(text, item)`` of all items with one shingle, which is looked up among the texts' runs of as many words."""
    found = set()
    for words, (values, items) in index.single.items():
        hashes, first = shingle_hashes(batch, words)
        hits = np.flatnonzero(np.isin(hashes, values))
        texts = np.searchsorted(first, hits, "right") - 1
        left, right = np.searchsorted(values, hashes[hits], "left"), np.searchsorted(values, hashes[hits], "right")
        for text, a, b in zip(texts.tolist(), left.tolist(), right.tolist()):
            found.update((text, item) for item in items[a:b].tolist())
    return found


def find_leaks(texts: list[str | None], index: ItemIndex) -> list[tuple[int, int, int]]:
    """``(text, item, shared shingles)`` by position for every leak in ``texts``."""
    leaks, base = [], 0
    for batch in batches(texts):
        hashes, first = shingle_hashes(batch)
        pairs = set()
        for start, end, item in _candidates(hashes, index):
            a, b = np.searchsorted(first, [start, min(end, len(hashes)) - 1], "right") - 1
            pairs.update((text, item) for text in range(int(a), int(b) + 1))
        for text, item in sorted(pairs):
            own = index.sets[item]
            shared = int(np.isin(own, hashes[first[text] : first[text + 1]]).sum())
            if 100 * shared >= PERCENT * len(own):
                leaks.append((base + text, item, shared))
        leaks += [(base + text, item, 1) for text, item in sorted(_single_shingles(batch, index))]
        base += len(batch)
    return leaks


def _item_blocks(items: DataFrame):
    """Broadcast indexes that together hold all items; null ids are kept."""
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        table = own.select("item_id", "text").toArrow()
        yield items.sparkSession.sparkContext.broadcast(index_items(*(c.to_pylist() for c in table.columns)))


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per leaked item and document: ``doc_id, item_id, item_shingles, shared_shingles``."""
    schema = "doc_id long, item_id long, item_shingles long, shared_shingles long"
    out = docs.sparkSession.createDataFrame([], schema)
    for held in _item_blocks(items):
        def search(rows: pa.RecordBatch, held=held) -> pa.RecordBatch:
            index, ids = held.value, rows.column("doc_id").to_pylist()
            found = find_leaks(rows.column("text").to_pylist(), index)
            columns = [[ids[t] for t, _, _ in found], [index.ids[i] for _, i, _ in found],
                       [len(index.sets[i]) for _, i, _ in found], [n for _, _, n in found]]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                              ["doc_id", "item_id", "item_shingles", "shared_shingles"])
        out = out.unionByName(map_batches(docs.select("doc_id", "text"), search, schema))
    return out


def drop_leaking(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` into which no item leaks."""
    for held in _item_blocks(items):
        def keep(rows: pa.RecordBatch, held=held) -> pa.RecordBatch:
            clean = np.ones(rows.num_rows, bool)
            clean[[t for t, _, _ in find_leaks(rows.column("text").to_pylist(), held.value)]] = False
            return rows.filter(pa.array(clean))
        docs = map_batches(docs, keep, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that occur in the documents."""
    return leaks(documents(spark, tables), read_table(spark, tables, "benchmark"))
