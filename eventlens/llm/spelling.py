"""Groups of spelling variants: words that one letter more, less or other ties to a more frequent word.

Words are the runs of Latin letters in all texts, with A to Z lower-cased.
The search looks words up in a ``PositionIndex``, which holds a bit set over
the vocabulary for each letter at each position.  A pass over the letters of
a word narrows four bit sets at once: the words without an error so far, and
those with one letter changed, added or left out, whose positions are shifted
from there on.

Two words that are one error apart share their first or their last half, so
the vocabulary is dealt out by halves and each half's words are looked up
among each other only.  Halves that very many words share are cut into
slices, and all their words are looked up in each slice.

A null text has no words.  A repeated row counts again.  An empty table, or
one without words, gives an empty result.  Only the column ``text`` is read.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import stage

WORD = re.compile("[a-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
#: A form must be at least this many times as frequent as the word it replaces.
FORM_FACTOR = 2
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
#: Words in one index.
SLICE = 2048


def words_of(text: str | None) -> list[str]:
    """The words of a text in order; only A to Z are lower-cased."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower().decode())


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of all words that are long and frequent enough; tasks add up before the shuffle."""
    def passed_on(counts: Counter) -> pa.RecordBatch:
        kept = [(word, n) for word, n in counts.items() if len(word) >= min_letters]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for rows in batches:
            for text in rows.column("text").to_pylist():
                counts.update(words_of(text))
            if len(counts) > COUNTED_WORDS:
                yield passed_on(counts)
                counts = Counter()
        yield passed_on(counts)

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class PositionIndex:
    """Bit sets over a list of words, for each letter at each position and for each length."""

    def __init__(self, words: list[str]):
        self.letters: defaultdict[tuple[int, str], int] = defaultdict(int)
        self.lengths: defaultdict[int, int] = defaultdict(int)
        for i, word in enumerate(words):
            bit = 1 << i
            self.lengths[len(word)] |= bit
            for place in enumerate(word):
                self.letters[place] |= bit

    def one_error_from(self, word: str, among: int = -1) -> int:
        """The words of the bit set ``among`` that differ from ``word`` by exactly one letter added, left out or changed."""
        at = self.letters.get
        exact, changed, added, left_out = among, 0, 0, 0
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            changed = changed & here | exact & ~here
            added = (added | exact) & at((i + 1, letter), 0)
            left_out = left_out & at((i - 1, letter), 0) | exact
            exact &= here
        size = self.lengths.get
        return changed & size(len(word), 0) | (added | exact) & size(len(word) + 1, 0) | left_out & size(len(word) - 1, 0)


def members(bits: int) -> Iterator[int]:
    while bits:
        lowest = bits & -bits
        yield lowest.bit_length() - 1
        bits ^= lowest


def _halves(words: DataFrame) -> DataFrame:
    """Each word under the halves that it can share with a near word whose shorter length is ``size``."""
    size = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    first = F.floor(F.col("size") / 2).cast("int")
    halves = F.array(F.concat(F.lit("<"), F.substring("word", F.lit(1), first)),
                     F.concat(F.lit(">"), F.substring("word", F.length("word") - F.col("size") + first + 1, F.length("word"))))
    return words.select("word", "n", size).select("word", "n", "size", F.explode(halves).alias("half"))


def _sliced(halves: DataFrame, limit: int) -> DataFrame:
    """Halves with more than ``limit`` words in slices; ``member`` tells in which slice a word is indexed."""
    large = halves.groupBy("size", "half").count().where(F.col("count") > limit).select(
        "size", "half", F.ceil(F.col("count") / limit).cast("int").alias("slices"))
    slices: Column = F.coalesce("slices", F.lit(1))
    return (halves.join(large, ["size", "half"], "left").select("*", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"))
            .withColumn("member", F.pmod(F.xxhash64("word"), slices) == F.col("slice")).drop("slices"))


Row = tuple[int, str, int, str, int, bool]


def _look_up(asking: list[Row], indexed: list[Row]) -> pa.RecordBatch:
    """Look up the words of ``asking`` among those of ``indexed`` in the same slice of the same half."""
    index = PositionIndex([row[3] for row in indexed])
    units: defaultdict[tuple[int, str, int], int] = defaultdict(int)
    for i, row in enumerate(indexed):
        units[row[:3]] |= 1 << i
    out = []
    for size, half, part, word, _, _ in asking:
        found = index.one_error_from(word, units[size, half, part])
        if len(word) > size:
            found &= index.lengths.get(size, 0)  # two words of the greater length meet under that length
        near = [(-indexed[i][4], indexed[i][3]) for i in members(found)]
        if half[0] == ">":  # words that share the first half too have met there
            near = [pair for pair in near if pair[1][: size // 2] != word[: size // 2]]
        if near:
            out.append((word, len(near), *min(near)))
    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    columns = [*zip(*out)] or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n_near", "less_n", "form"])


def near_words(words: DataFrame, limit: int = SLICE) -> DataFrame:
    """``word, n_near, best`` for each word with near ones; ``best`` has the most frequent one as ``less_n, form``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking: list[Row] = []
        indexed: list[Row] = []
        for rows in batches:
            for row in zip(*(column.to_pylist() for column in rows.columns)):
                if len(asking) >= limit and row[:3] != asking[-1][:3]:
                    yield _look_up(asking, indexed)
                    asking, indexed = [], []
                elif len(asking) >= 4 * limit and not row[5]:  # a slice's own words come first, so all are here
                    yield _look_up(asking, indexed)
                    asking = []
                asking.append(row)
                if row[5]:
                    indexed.append(row)
        yield _look_up(asking, indexed)

    dealt = _sliced(_halves(words), limit).select("size", "half", "slice", "word", "n", "member")
    ordered = dealt.repartition("size", "half", "slice").sortWithinPartitions("size", "half", "slice", F.desc("member"))
    found = ordered.mapInArrow(run, "word string, n_near long, less_n long, form string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less_n", "form")).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for a table of ``word, form``: the last word when forms are followed.

    Each round doubles how far a word looks ahead.  Forms get more frequent
    from word to word, so chains are short and have no loops.
    """
    ahead = stage(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while not ahead.where("moved").isEmpty():
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stage(ahead.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "word-roots")
    return ahead.select("word", "root")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of all words.

    ``form`` is the most frequent near word (the first in code-point order
    among equals) if it is at least ``FORM_FACTOR`` times as frequent, and
    ``root`` is where forms lead in the end.
    """
    words = stage(word_counts(docs), "word-counts")
    form_n = -F.col("best.less_n")
    better = form_n >= FORM_FACTOR * F.col("n")
    formed = stage(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("best.form")).alias("form"),
        F.when(better, form_n).alias("form_n")), "word-forms")
    return (formed.join(roots(formed.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
