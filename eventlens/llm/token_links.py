"""Links between the tokens of two tokenizers that read the same text.

Each tokenizer's tokens are the rows of a sparse 0/1 matrix with the text's
bytes as columns (``incidence``).  The product of one matrix with the other's
transpose links tokens that overlap; its values count the shared bytes.  Of
these, pairs that end at the same byte cut both token rows into groups, and
the product of the token-group matrices links tokens of the same group.

``document_links`` rates the links that end together by how often their pair
of ids is linked in all documents.  Pairs are counted once per block of
documents before they are shuffled, and come back to a block once, however
often it holds them.  A block is a run of rows, one for each document, and one
block at a time is rated, so that no row or batch grows with the input.

Texts that are null or empty, and texts that the second tokenizer doesn't
give back byte for byte, have no tokens and count as zeros.  Repeated rows
are counted each.  Other columns than ``doc_id`` and ``text`` are left out.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import documents, map_batches, stage
from .tokens import ByteLevelEncoder, PieceEncoder, token_lengths, tokenizer_path

#: Characters of text per block; a longer text is a block of its own.
BLOCK_CHARS = 3_000_000
#: A pair of ids is one number: the first id times this, plus the second.
ID_LIMIT = 1 << 32

BLOCK_SCHEMA = """block long, doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, n_shared long, groups_sha256 string,
    links binary, pairs array<long>, times array<long>"""
DOCUMENT_SCHEMA = """doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string,
    n_overlaps long, n_shared long"""


class Sparse(NamedTuple):
    """A matrix in compressed rows: row i has ``columns[first[i]:first[i + 1]]`` with the values beside them."""

    first: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def incidence(lengths: np.ndarray) -> Sparse:
    """Tokens by bytes, for tokens that follow each other without a gap."""
    first = np.concatenate([[0], np.cumsum(lengths)])
    return Sparse(first, np.arange(first[-1]), np.ones(first[-1], np.int64))


def membership(groups: np.ndarray) -> Sparse:
    """Tokens by groups, for tokens that each belong to one group."""
    return Sparse(np.arange(len(groups) + 1), groups, np.ones(len(groups), np.int64))


def transposed(matrix: Sparse, n_columns: int) -> Sparse:
    order = np.argsort(matrix.columns, kind="stable")
    first = np.concatenate([[0], np.cumsum(np.bincount(matrix.columns, minlength=n_columns))])
    return Sparse(first, matrix.rows[order], matrix.values[order])


def product(left: Sparse, right: Sparse) -> Sparse:
    """``left`` times ``right``: each row adds up the rows of ``right`` that the entries of the left row name."""
    sizes = np.diff(right.first)[left.columns]
    begins = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(right.first[left.columns] - begins, sizes)
    rows, columns, values = np.repeat(left.rows, sizes), right.columns[at], np.repeat(left.values, sizes) * right.values[at]
    if len(rows) and not np.all((np.diff(rows) > 0) | (np.diff(columns) >= 0)):
        order = np.lexsort((columns, rows))
        rows, columns, values = rows[order], columns[order], values[order]
    new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(columns, prepend=-1) != 0))
    values = np.add.reduceat(values, new) if len(new) else values
    return Sparse(np.searchsorted(rows[new], np.arange(len(left.first))), columns[new], values)


class Links(NamedTuple):
    """Token rows of one text, as places in each tokenizer's row."""

    overlaps: Sparse
    ends_a: np.ndarray
    ends_b: np.ndarray
    groups_a: np.ndarray
    groups_b: np.ndarray

    def shared(self) -> Sparse:
        """Tokens of the first by tokens of the second in the same group."""
        n = len(self.ends_a)
        return product(membership(self.groups_a), transposed(membership(self.groups_b), n))


def link(lengths_a: np.ndarray, lengths_b: np.ndarray) -> Links:
    """Link two token rows over the same bytes, given each token's number of bytes."""
    a, b = incidence(lengths_a), incidence(lengths_b)
    overlaps = product(a, transposed(b, int(b.first[-1])))
    rows = overlaps.rows
    together = a.first[rows + 1] == b.first[overlaps.columns + 1]
    ends_a, ends_b = rows[together], overlaps.columns[together]
    return Links(overlaps, ends_a, ends_b, np.searchsorted(ends_a, np.arange(len(lengths_a))),
                 np.searchsorted(ends_b, np.arange(len(lengths_b))))


class Linker:
    """Both tokenizers with what is needed to link their tokens; built from the contents of their files."""

    def __init__(self, ranks: bytes, pieces: bytes):
        self.a, self.b = ByteLevelEncoder(ranks), PieceEncoder(pieces)
        self.lengths_a, self.lengths_b = token_lengths(ranks), self.b.lengths

    def __reduce__(self):
        return Linker, (self.a.ranks, self.b.model)

    def ids(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text with a space before it; none where the second tokenizer changes the text."""
        pieces = self.b.encode(texts)
        spaced = [" " + text if ids else None for text, ids in zip(texts, pieces)]
        return [[np.frombuffer(ids, "<u4") for ids in found] for found in (self.a.encode(spaced), pieces)]

    def texts(self, a: np.ndarray, b: np.ndarray, links: Links) -> str:
        """Groups as ``a1,a2|b1;a3|b2``."""
        order = np.argsort(np.concatenate([links.groups_a * 2, links.groups_b * 2 + 1]), kind="stable")
        marks = np.zeros(len(order), np.int64)
        marks[links.ends_a], marks[len(a) + links.ends_b] = 1, 2
        texts = self._written
        return "".join([texts[code] for code in (np.concatenate([a, b]) * np.int64(3) + marks)[order].tolist()])[:-1]

    @property
    def _written(self) -> list[str]:
        if "_texts" not in self.__dict__:
            self._texts = [f"{i}{mark}" for i in range(max(len(self.lengths_a), len(self.lengths_b))) for mark in ",|;"]
        return self._texts


def token_groups(docs: DataFrame, linker: Linker) -> DataFrame:
    """``doc_id, groups`` of each document, groups as ``a1,a2|b1;a3|b2`` with the ids of both tokenizers."""
    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        groups = [linker.texts(a, b, link(linker.lengths_a[a], linker.lengths_b[b])) if len(a) else ""
                  for a, b in zip(*linker.ids(rows.column("text").to_pylist()))]
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(groups, pa.string())], ["doc_id", "groups"])
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, groups string")


def _blocks(rows: pa.RecordBatch) -> Iterator[tuple[list[int | None], list[str | None]]]:
    """Runs of documents of about ``BLOCK_CHARS``."""
    doc_ids, texts, size = [], [], 0
    for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
        if texts and size + len(text or "") > BLOCK_CHARS:
            yield doc_ids, texts
            doc_ids, texts, size = [], [], 0
        doc_ids.append(doc_id)
        texts.append(text)
        size += len(text or "")
    yield doc_ids, texts


def link_blocks(docs: DataFrame, linker: Linker) -> DataFrame:
    """Documents with their links, in blocks.

    A block's first row also has the pairs of ids linked in the block, in
    order, and how often; ``links`` are places among them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for rows in batches:
            for doc_ids, texts in _blocks(rows):
                numbers, hashes, found = [], [], [np.zeros(0, np.int64)]
                for a, b in zip(*linker.ids(texts)):
                    links = link(linker.lengths_a[a], linker.lengths_b[b])
                    found.append(a[links.ends_a].astype(np.int64) * ID_LIMIT + b[links.ends_b])
                    hashes.append(sha256(linker.texts(a, b, links).encode()).hexdigest() if len(a) else "")
                    in_groups = np.bincount(links.groups_a) @ np.bincount(links.groups_b) if len(a) else 0
                    numbers.append((len(a), len(b), len(links.ends_a), len(links.overlaps.columns), in_groups))
                pairs, places, times = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
                own = np.split(places.astype("<u4"), np.cumsum([len(f) for f in found[1:-1]], dtype=np.int64))
                others = [None] * (len(texts) - 1)
                columns = [[block] * len(texts), doc_ids, *np.array(numbers).reshape(-1, 5).T, hashes, [o.tobytes() for o in own],
                           [pairs, *others], [times, *others]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, BLOCK_TYPES)], BLOCK_COLUMNS)
                block += 1
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCK_SCHEMA)


_LONGS = pa.list_(pa.int64())
BLOCK_TYPES = [*[pa.int64()] * 7, pa.string(), pa.binary(), _LONGS, _LONGS]
BLOCK_COLUMNS = ["block", "doc_id", "n_a", "n_b", "n_groups", "n_overlaps", "n_shared", "groups_sha256", "links", "pairs", "times"]


def pair_counts(blocks: DataFrame) -> DataFrame:
    """``pair, times, best``: links of each pair of ids in all blocks, and whether no pair with the same second id has more."""
    pairs = blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    counts = pairs.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("times"))
    second = F.col("pair") % ID_LIMIT
    highest = counts.groupBy(second.alias("b")).agg(F.max("times").alias("highest"))
    return counts.withColumn("b", second).join(highest, "b").select("pair", "times", (F.col("times") == F.col("highest")).alias("best"))


def rate_links(blocks: DataFrame) -> DataFrame:
    """One row for each document of ``blocks`` with the sums over its links."""
    held = blocks.select("block", F.explode("pairs").alias("pair"))
    rated = held.join(stage(pair_counts(blocks), "pair-counts"), "pair").select(F.col("block").alias("in_block"), "pair", "times", "best")

    def run(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("pair")
        links = docs.column("links").to_pylist()
        places = np.frombuffer(b"".join(links), "<u4")
        n_links = np.array([len(own) // 4 for own in links], np.int64)
        first = np.concatenate([[0], np.cumsum(n_links)])
        count_sum, n_best = (np.diff(np.concatenate([[0], np.cumsum(pairs.column(name).to_numpy()[places], dtype=np.int64)])[first])
                             for name in ("times", "best"))
        found = {"n_links": pa.array(n_links), "n_best": pa.array(n_best), "count_sum": pa.array(count_sum)}
        names = [field.split()[0] for field in DOCUMENT_SCHEMA.split(",")]
        return pa.table({name: found[name] if name in found else docs.column(name) for name in names})
    return blocks.drop("pairs", "times").groupBy("block").cogroup(rated.groupBy("in_block")).applyInArrow(run, DOCUMENT_SCHEMA)


def document_links(spark: SparkSession, tables: str, ranks: str | None = None, pieces: str | None = None) -> DataFrame:
    """Links of all documents between a byte-level and a word-piece vocabulary, rated by all documents."""
    with open(ranks or tokenizer_path("byte_bpe_50k.tiktoken"), "rb") as a, open(pieces or tokenizer_path("piece_bpe_32k.model"), "rb") as b:
        linker = Linker(a.read(), b.read())
    return rate_links(stage(link_blocks(documents(spark, tables), linker), "token-links"))
