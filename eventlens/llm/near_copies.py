"""Exact Jaccard join of word-shingle sets: a grouped prefix join.

Two documents are linked when at least 75 % of the distinct shingles that
either has are in both.  Under any fixed order of all shingles, such a pair
must share some of the first shingles of its sets, their *prefixes*: at least
as many as the prefixes are longer than the shortest useful ones, plus one.
The join

1. orders shingles by hash, with widely shared ones last, so that passages
   that many documents quote rarely reach a prefix (the order affects only
   speed, never the result);
2. collapses documents with equal sets into classes, and classes with the
   same prefix and set size into groups;
3. lists the groups of each prefix shingle, leaves out those that share too
   few shingles with any others, and ties the rest to the smallest group of
   the list, so that a list of any length gives as many rows, not all pairs;
4. expands groups to their classes and compares whole texts around each
   such centre.  Large centres are cut into blocks, and each pair of blocks
   is one bounded unit of work, so no group lands in one task;
5. takes connected components of the links found.

A text without words has an empty set and no links.  Rows with a null
``doc_id`` are returned without links; rows that repeat a ``doc_id`` count as
one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import components
from .shingles import batches, mix, shingle_sets
from .staging import documents, map_batches, stage

#: A shingle counts as widely shared from this many documents on; the list keeps the most frequent ones.
SHARED_BY = 20
SHARED_LIST = 1 << 20
COUNT_CHUNK = 4_000_000
#: Documents compared with each other at once.
BLOCK = 128
PERCENT = 75


def shared_shingles(docs: DataFrame) -> np.ndarray:
    """Hashes of widely shared shingles in ascending order, at most ``SHARED_LIST`` of them.

    Each task counts its shingles in chunks and passes on those that it met
    at least three times.
    """
    def count(chunk: list[np.ndarray]) -> pa.RecordBatch:
        values, times = np.unique(np.concatenate(chunk), return_counts=True)
        often = times > 2
        return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(times[often])],
                                          ["shingle", "times"])

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for row_batch in rows:
            for texts in batches(row_batch.column(0).to_pylist()):
                chunk.append(shingle_sets(texts)[0])
                size += len(chunk[-1])
                if size >= COUNT_CHUNK:
                    yield count(chunk)
                    chunk, size = [], 0
        if chunk:
            yield count(chunk)

    counted = docs.select("text").mapInArrow(run, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    top = counted.where(F.col("times") >= SHARED_BY).orderBy(F.desc("times"), "shingle").limit(SHARED_LIST).select("shingle")
    return np.sort(top.toArrow().column(0).to_numpy().view(np.uint64))


def least_shared(n: int) -> int:
    """How many prefix shingles a set of ``n`` shares with every set similar enough of its size or more."""
    return 1 + n // 16


def prefix_length(n: int) -> int:
    """How many first shingles of a set of ``n`` hold ``least_shared(n)`` of every set similar enough."""
    return n - -(-PERCENT * n // 100) + least_shared(n)


def signatures(docs: DataFrame, shared: np.ndarray) -> DataFrame:
    """Per document: set size, two keys of the whole set, and the prefix with its key."""
    held = docs.sparkSession.sparkContext.broadcast(shared)

    def sign(rows: pa.RecordBatch) -> pa.RecordBatch:
        common = held.value
        sizes, keys, prefix_keys, prefixes = [], [], [], []
        for texts in batches(rows.column("text").to_pylist()):
            hashes, first = shingle_sets(texts)
            late = np.zeros(len(hashes), bool)
            if len(common):
                late = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes
            one, two = mix(hashes, 1), mix(hashes, 2)
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                own, last = hashes[a:b], late[a:b]
                prefix = np.concatenate([own[~last], own[last]])[: prefix_length(b - a) if b > a else 0]
                sizes.append(b - a)
                keys.append((int(one[a:b].sum().view(np.int64)), int(two[a:b].sum().view(np.int64))))
                prefix_keys.append(int(mix(prefix, 3).sum().view(np.int64)))
                prefixes.append(prefix.view(np.int64))
        ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes)))
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([k[0] for k in keys], pa.int64()),
             pa.array([k[1] for k in keys], pa.int64()), pa.array(prefix_keys, pa.int64()), lists],
            ["doc_id", "n_shingles", "key1", "key2", "prefix_key", "prefix"])

    return map_batches(docs.select("doc_id", "text"), sign,
                       "doc_id long, n_shingles long, key1 long, key2 long, prefix_key long, prefix array<long>")


def _classes(signed: DataFrame) -> DataFrame:
    """One row per distinct set, named by its smallest document, with the group that shares its prefix and size."""
    classes = signed.groupBy("n_shingles", "key1", "key2", "prefix_key").agg(F.min("doc_id").alias("class_id"))
    groups = classes.groupBy("n_shingles", "prefix_key").agg(F.min("class_id").alias("group_id"), F.count("*").alias("classes"))
    return classes.join(groups, ["n_shingles", "prefix_key"])


def _centres(signed: DataFrame, classes: DataFrame) -> DataFrame:
    """``centre, class_id``: the classes to compare around each centre; every similar pair shares one."""
    groups = signed.groupBy("n_shingles", "prefix_key").agg(F.min("doc_id").alias("group_id"),
                                                            F.any_value("prefix").alias("prefix"))
    listed = groups.select("group_id", F.explode("prefix").alias("shingle"))
    lists = listed.groupBy("shingle").agg(F.min("group_id").alias("centre"), F.max("group_id").alias("last"))
    found = (listed.join(lists.where("centre < last").select("shingle", "centre"), "shingle")
             .groupBy("centre", "group_id").agg(F.count("*").alias("shared")))
    sizes = classes.where("class_id = group_id").select("group_id", "n_shingles")
    smallest = F.ceil(F.col("n_shingles") * PERCENT / 100)
    near = (found.join(sizes, "group_id").withColumn("shared", F.sum("shared").over(Window.partitionBy("group_id")))
            .where(F.col("shared") >= 1 + F.floor(smallest / 16)).select("centre", "group_id"))
    inner = classes.where("classes > 1").select(F.col("group_id").alias("centre"), "class_id")
    return near.join(classes.select("group_id", "class_id"), "group_id").select("centre", "class_id").unionByName(inner).distinct()


def _blocks(centres: DataFrame) -> DataFrame:
    """Cut the classes round a centre into blocks and send each class to every pair of blocks that holds its own."""
    sizes = centres.groupBy("centre").agg(F.count("*").alias("size")).where("size > 1").select(
        "centre", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    return (centres.join(sizes, "centre").withColumn("own", own)
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .select("centre", F.least("own", "other").alias("block1"), F.greatest("own", "other").alias("block2"), "class_id"))


def similar(texts: list[str | None], percent: int = PERCENT) -> np.ndarray:
    """Which pairs of the given texts are linked, as a symmetric matrix of booleans."""
    parts = [shingle_sets(batch) for batch in batches(texts)]
    hashes = np.concatenate([p[0] for p in parts])
    sizes = np.concatenate([np.diff(p[1]) for p in parts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    fresh = np.diff(hashes, prepend=~hashes[:1]) != 0
    column = np.cumsum(fresh) - 1
    kept = np.bincount(column)[column] > 1
    column, owner = np.cumsum(fresh & kept)[kept] - 1, owner[kept]
    both = np.zeros((len(texts), len(texts)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(texts), width), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        both += held @ held.T
    shared = both.astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - shared
    return (100 * shared >= percent * union) & (shared > 0)


def _links(group: pa.Table) -> pa.Table:
    """Edges from each linked document of a unit to the smallest one that its links reach."""
    ids = group.column("doc_id").to_numpy()
    linked = similar(group.column("text").to_pylist()) | np.eye(len(ids), dtype=bool)
    reach = ids
    while True:
        lowest = np.where(linked, reach[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (lowest == reach).all():
            break
        reach = lowest
    moved = reach != ids
    return pa.table({"a": ids[moved], "b": reach[moved]})


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``docs`` (columns ``doc_id`` and ``text``).

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own included.
    """
    signed = stage(signatures(docs, shared_shingles(docs)), "signatures")
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stage(_classes(usable), "classes")
    units = _blocks(stage(_centres(usable, classes), "centres"))
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    # A merge join at every size: the documents to compare grow with the table.
    edges = (units.hint("merge").join(texts, units.class_id == texts.doc_id).select("centre", "block1", "block2", "doc_id", "text")
             .groupBy("centre", "block1", "block2").applyInArrow(_links, "a long, b long"))
    found = components(edges)
    labels = (classes.join(found, classes.class_id == found.vertex, "left")
              .select("n_shingles", "key1", "key2", F.coalesce("component", "class_id").alias("label")))
    return (signed.drop("prefix", "prefix_key").join(labels, ["n_shingles", "key1", "key2"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id")).alias("component_id")))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component its smallest ``doc_id`` stays."""
    found = similar_documents(docs)
    dropped = found.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, tables: str) -> DataFrame:
    """Near-copy components of all documents."""
    return similar_documents(documents(spark, tables).select("doc_id", "text"))
