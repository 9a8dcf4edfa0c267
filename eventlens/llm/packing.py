"""Packing tokenized documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into pieces, of which only the first
may be short; whole pieces fill sequences of their own.  The others are packed
by a grouping genetic algorithm.  Its solutions are sets of bins: crossover
takes whole well-filled bins from one parent, removes the bins of the other
that hold the same pieces, and puts the displaced pieces back by best fit.

The search runs on islands of about ``ISLAND`` pieces, one task each.  After
every epoch well-filled bins are final; the pieces of the others meet those of
other islands on new ones, and the length patterns of the commonest full bins
migrate to every island as a starting solution.  Only lengths are searched,
so an island needs little memory whatever the texts' sizes.

A null text is empty.  Every document ends with an end token, so an empty one
has one piece of one token.  Repeated rows are packed each.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import documents, map_batches, stage
from .tokens import ByteLevelEncoder, tokenizer_path

CAPACITY = 2048
END_TOKEN = 0
ISLAND = 2048
EPOCHS = 3
POPULATION = 4
GENERATIONS = 12
MIGRANTS = 256
#: Unused tokens in a bin that counts as well filled before the last epoch.
SLACK = 4

Bins = list[list[int]]
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class Packer:
    """Best fit and the genetic search over the lengths of one island."""

    def __init__(self, lengths: list[int], capacity: int, seed: int = 0):
        self.lengths, self.capacity = lengths, capacity
        self.draw = np.random.default_rng(seed)
        self.bound = -(-sum(lengths) // capacity)

    def best_fit(self, items: list[int], bins: Bins) -> Bins:
        """Put each item, in the given order, where it leaves the least room."""
        bins = [*map(list, bins)]
        by_room: dict[int, list[int]] = defaultdict(list)
        rooms = 0
        for at, own in enumerate(bins):
            room = self.capacity - sum(self.lengths[i] for i in own)
            by_room[room].append(at)
            rooms |= 1 << room
        for item in items:
            length = self.lengths[item]
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                at = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
                bins[at].append(item)
            else:
                room, at = self.capacity, len(bins)
                bins.append([item])
            by_room[room - length].append(at)
            rooms |= 1 << (room - length)
        return bins

    def longest_first(self, items: list[int], noise: float = 0.0) -> list[int]:
        weight = np.array([self.lengths[i] for i in items]) * (1 + noise * self.draw.random(len(items)))
        return [items[i] for i in np.argsort(-weight, kind="stable")]

    def fitness(self, bins: Bins) -> tuple[int, float]:
        """Fewer bins are better, then fuller ones."""
        return -len(bins), float(sum((sum(self.lengths[i] for i in own) / self.capacity) ** 2 for own in bins))

    def from_patterns(self, patterns: list[list[int]]) -> Bins:
        """A solution that repeats known full bins as far as the lengths allow."""
        free: dict[int, list[int]] = defaultdict(list)
        for item, length in enumerate(self.lengths):
            free[length].append(item)
        bins: Bins = []
        for pattern in patterns:
            while all(len(free.get(length, ())) >= pattern.count(length) for length in pattern):
                bins.append([free[length].pop() for length in pattern])
        return self.best_fit(self.longest_first([i for own in free.values() for i in own]), bins)

    def cross(self, one: Bins, other: Bins) -> Bins:
        """Inject well-filled bins of ``other`` into ``one``."""
        full = [own for own in other if self.capacity - sum(self.lengths[i] for i in own) <= SLACK]
        chosen = [full[i] for i in np.flatnonzero(self.draw.random(len(full)) < 0.5)]
        moved = {item for own in chosen for item in own}
        kept = [own for own in one if moved.isdisjoint(own)]
        displaced = [i for own in one if not moved.isdisjoint(own) for i in own if i not in moved]
        return self.best_fit(self.longest_first(displaced, 0.1), kept + chosen)

    def search(self, patterns: list[list[int]]) -> Bins:
        """The best solution found; the search ends early at the fewest bins that could hold all items."""
        everything = list(range(len(self.lengths)))
        solutions = [self.best_fit(self.longest_first(everything), [])]
        if len(solutions[0]) > self.bound:
            solutions += [self.from_patterns(patterns)] if patterns else []
            while len(solutions) < POPULATION:
                solutions.append(self.best_fit(self.longest_first(everything, 0.1), []))
            solutions.sort(key=self.fitness, reverse=True)
            for _ in range(GENERATIONS):
                if len(solutions[0]) <= self.bound:
                    break
                a, b = self.draw.choice(POPULATION, 2, replace=False)
                solutions = sorted([*solutions, self.cross(solutions[a], solutions[b])], key=self.fitness, reverse=True)[:POPULATION]
        return solutions[0]


def pieces(docs: DataFrame, encoder: ByteLevelEncoder, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Pieces of all documents: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.

    ``ids`` holds little-endian unsigned 32-bit token ids.
    """
    end = np.array([END_TOKEN], "<u4").tobytes()

    def cut(rows: pa.RecordBatch) -> pa.RecordBatch:
        out: list[list] = [[], [], [], [], [], []]
        for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(rows.column("text").to_pylist())):
            data = memoryview(ids + end)
            total = len(data) // 4
            cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
            for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                part = data[4 * a : 4 * b]
                for column, value in zip(out, (doc_id, piece, a, b - a, zlib.crc32(part), bytes(part) if keep_ids else None)):
                    column.append(value)
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        columns = [pa.array(c, t) for c, t in zip(out, types)]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
        return pa.RecordBatch.from_arrays(columns[: 5 + keep_ids], names[: 5 + keep_ids])

    return map_batches(docs.select("doc_id", "text"), cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
                       + ", ids binary" * keep_ids)


def _epoch(items: DataFrame, epoch: int, patterns: list[list[int]], capacity: int) -> DataFrame:
    """Pack ``items`` on islands; adds ``sequence_id``, ``offset`` and the bin's unused ``room``."""
    islands = max(1, -(-items.count() // ISLAND))

    def pack(group: pa.Table) -> pa.Table:
        island = group.column("island")[0].as_py()
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        lengths = group.column("length").to_pylist()
        sequence, offset, room = ([0] * len(lengths) for _ in range(3))
        for number, own in enumerate(Packer(lengths, capacity, island).search(patterns)):
            used = 0
            for item in own:
                sequence[item], offset[item] = (epoch << 56) + (island << 20) + number, used
                used += lengths[item]
            for item in own:
                room[item] = capacity - used
        columns = [pa.array(c, pa.int64()) for c in (sequence, offset, room)]
        return pa.table([*group.drop_columns(["island"]).columns, *columns],
                        [*(n for n in group.column_names if n != "island"), "sequence_id", "offset", "room"])

    island = F.pmod(F.xxhash64("doc_id", "piece", F.lit(epoch)), F.lit(islands))
    return stage(items.withColumn("island", island).groupBy("island").applyInArrow(pack, PLACED + ", room long"), "packed")


def _full_patterns(packed: DataFrame) -> list[list[int]]:
    """Lengths in the commonest full bins, at most ``MIGRANTS`` of them."""
    bins = packed.where("room = 0").groupBy("sequence_id").agg(F.sort_array(F.collect_list("length")).alias("pattern"))
    top = bins.groupBy("pattern").count().orderBy(F.desc("count"), "pattern").limit(MIGRANTS).collect()
    return [row["pattern"] for row in top]


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; sequences are filled without gaps."""
    items = stage(items, "pieces")
    alone = items.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left, patterns, done = items.where(F.col("length") < capacity), [], [alone]
    for epoch in range(EPOCHS):
        packed = _epoch(left, epoch, patterns, capacity)
        columns = [c for c in packed.columns if c != "room"]
        if epoch == EPOCHS - 1:
            done.append(packed.select(columns))
            break
        done.append(packed.where(F.col("room") <= SLACK).select(columns))
        left = packed.where(F.col("room") > SLACK).select(items.columns)
        patterns = _full_patterns(packed)
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def packed_ids(placed: DataFrame, cut: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of each sequence, from placed pieces and pieces that keep their ids."""
    joined = placed.select("doc_id", "piece", "sequence_id", "offset").join(cut.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return joined.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``; ``tokenizer`` is the rank file of a byte-level vocabulary."""
    with open(tokenizer or tokenizer_path("byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = ByteLevelEncoder(file.read())
    return pack(pieces(docs, encoder))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return pack_documents(documents(spark, tables))
