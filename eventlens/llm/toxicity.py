"""Toxicity scores on text whose disguised words are restored first.

Insults are often written with digits for letters, spaces or dots between
letters, or letters drawn out.  Each such word is a noisy reading of a hidden
one: its characters span a lattice of letters they may stand for, and a
Viterbi search takes the path that a character language model finds likeliest.
The model holds the counts of all letter triples in all documents.

Restored words are scored beside the text's own words.  Words and beginnings
of words that toxic documents of the labelled sample use far more often than
others form a lexicon; a logistic model turns the strongest hit and the number
of hits into a chance.

Null and empty texts have no hits and get the model's base chance.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .learning import fit_logistic, labelled_sample, sigmoid
from .quality import score_rows
from .shingles import Runs, batches, mix
from .staging import documents, map_batches

CUT = 0.5
#: Letters that a character may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Characters that may be put between letters.
SEPARATORS = " .-_*"
#: Log-chances of the channel: a look-alike, a separator, a letter typed once more.
COST = {"lookalike": -0.5, "separator": -0.1, "repeat": -2.5}
#: Words remembered by a task: the first ones met, mostly the frequent ones; of spaced letters the last ones.
REMEMBERED = 100_000
#: Lexicon entries need this share of the toxic sample, this log-ratio, and this share of toxic documents among
#: those that hold them; at most LEXICON entries are kept.
LEAST_SHARE, LEAST_WEIGHT, LEAST_PRECISION, LEXICON = 0.01, 3.0, 0.9, 100_000
BEGINNINGS = (4, 5)

_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[ord("a") : ord("z") + 1] = np.arange(1, 27)
_SYMBOLS[128:] = 27
_N = 28
_NOT_LETTER = _SYMBOLS == 0
_SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|+])(?:[ .\-_*]+(?:[^\W_]|[@$!|+])){2,}(?!\S)")
#: A letter beside a look-alike, separators between letters, or a letter typed again.
_DISGUISED = re.compile(r"[^\W\d_][0-9@$!|+]|[0-9@$!|+][^\W\d_]|[^\W\d_][*.\-_]{1,3}[^\W\d_]|([^\W\d_])\1", re.I)
_TWICE = re.compile(r"([0-9@$!|+])\1")


def letter_triples(docs: DataFrame) -> np.ndarray:
    """Log-chance of each letter after the two before it, from the counts over all documents."""
    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_N**3, np.int64)
        for batch in rows:
            for texts in batches(batch.column(0).to_pylist()):
                s = _SYMBOLS[np.frombuffer(b"  ".join([b"", *texts, b""]), np.uint8)]
                total += np.bincount((s[:-2] * _N + s[1:-1]) * _N + s[2:], minlength=_N**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "times"])

    counted = docs.select("text").mapInArrow(count, "triple long, times long").groupBy("triple").agg(F.sum("times").alias("times"))
    table = counted.toArrow()
    total = np.full(_N**3, 0.1)
    total[table.column("triple").to_numpy()] += table.column("times").to_numpy()
    total = total.reshape(_N, _N, _N)
    return np.log(total / total.sum(axis=2, keepdims=True))


class _Readings(dict):
    """Hidden words by written word, worked out when a word is first met."""

    def __init__(self, read: Callable[[str], tuple[str, ...]]):
        super().__init__()
        self.read = read

    def __missing__(self, word: str) -> tuple[str, ...]:
        found = self.read(word)
        if len(self) < REMEMBERED:
            self[word] = found
        return found


class Restorer:
    """Finds disguised words and decodes them under a table of letter triples."""

    def __init__(self, chances: np.ndarray):
        self.chances = chances.tolist()
        self.known: dict[str, str] = {}
        self.readings = _Readings(self._read)

    def decode(self, word: str) -> str:
        """The likeliest hidden word."""
        if word not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = self._search(word)
        return self.known[word]

    def _search(self, word: str, drawn_out: bool = True) -> str:
        # each path holds its last letter and the path before it, so that long words are never copied
        paths = {(0, 0): (0.0, None)}
        before = ""
        for char in word.lower():
            readings = LOOKALIKES.get(char, char if char.isalpha() else "")
            price = COST["lookalike"] if char in LOOKALIKES else 0.0
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            skip = COST["separator"] if char in SEPARATORS or not readings else COST["repeat"] if drawn_out and char == before else None
            for (a, b), (score, path) in paths.items():
                if skip is not None:
                    self._offer(following, (a, b), score + skip, path)
                for letter in readings:
                    c = ord(letter) - 96 if "a" <= letter <= "z" else 27
                    self._offer(following, (b, c), score + price + self.chances[a][b][c], (path, letter))
            paths, before = following, char
        _, path = max(((score + self.chances[a][b][0], path) for (a, b), (score, path) in paths.items()), key=itemgetter(0), default=(0.0, None))
        letters = []
        while path:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))

    @staticmethod
    def _offer(paths: dict, state: tuple[int, int], score: float, path: tuple | None) -> None:
        if state not in paths or score > paths[state][0]:
            paths[state] = (score, path)

    def _read(self, written: str) -> tuple[str, ...]:
        """Hidden words of one written word, if it is disguised.

        Exclamation marks at its end may be letters or not, and a look-alike typed twice may stand for one letter or two.
        """
        if not _DISGUISED.search(written):
            return ()
        word = written.strip(".,;:?\"'()")
        found: dict[str, None] = {}
        for part in dict.fromkeys((word, word.rstrip("!"))):
            if _DISGUISED.search(part):
                found[self._search(part)] = None
                if _TWICE.search(part):
                    found[self._search(part, drawn_out=False)] = None
        found.pop(word.lower(), None)
        return tuple(found)

    def restored(self, text: str) -> list[str]:
        """Hidden words of every disguised stretch of ``text``.

        The first of some single letters may be a word of its own, so they are also read without it.
        """
        found = [self.decode(part) for m in _SPACED.finditer(text) for part in (m[0], m[0][1:].lstrip(SEPARATORS))]
        found += chain.from_iterable(map(self.readings.__getitem__, text.split()))
        return found


def _word_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and of their beginnings, with the text each belongs to."""
    runs = Runs(texts, _NOT_LETTER)
    owner = np.repeat(np.arange(len(texts)), np.diff(runs.first))
    parts = [runs.hashes(), *(mix(runs.hashes(n), n) for n in BEGINNINGS)]
    return np.concatenate(parts), np.tile(owner, len(parts))


class ToxicityModel(NamedTuple):
    restorer: Restorer
    lexicon: np.ndarray
    strength: np.ndarray
    weights: np.ndarray

    def revealed(self, texts: list[str | None]) -> Iterator[list[bytes]]:
        """Batches of texts, each followed by its restored words."""
        return batches(f"{t} {' '.join(self.restorer.restored(t))}" if t else "" for t in texts)

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Per text: 1, the strongest hit, and the logarithm of one plus the number of hits."""
        rows = []
        for batch in self.revealed(texts):
            top, hits = np.zeros(len(batch)), np.zeros(len(batch))
            if len(self.lexicon):
                hashes, owner = _word_features(batch)
                at = np.minimum(np.searchsorted(self.lexicon, hashes), len(self.lexicon) - 1)
                hit = self.lexicon[at] == hashes
                np.maximum.at(top, owner[hit], self.strength[at[hit]])
                hits = np.bincount(owner[hit], minlength=len(batch))
            rows.append(np.column_stack([np.ones(len(batch)), top, np.log1p(hits)]))
        return np.concatenate(rows) if rows else np.zeros((0, 3))

    def score(self, texts: list[str | None]) -> np.ndarray:
        return sigmoid(self.evidence(texts) @ self.weights)


def _lexicon(sample: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Words and beginnings typical of toxic documents, sorted by hash, with their log-ratios."""
    def count(rows: pa.RecordBatch) -> pa.RecordBatch:
        labels, base, found = rows.column("label").to_numpy(), 0, []
        for batch in model.revealed(rows.column("text").to_pylist()):
            hashes, owner = _word_features(batch)
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
            found.append((hashes[new], labels[base + owner[new]]))
            base += len(batch)
        words, where = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
        toxic = np.bincount(where, np.concatenate([f[1] for f in found]), minlength=len(words)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(toxic),
                                           pa.array(np.bincount(where, minlength=len(words)) - toxic)], ["word", "toxic", "clean"])

    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    table = (map_batches(sample, count, "word long, toxic long, clean long").groupBy("word")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((F.col("toxic") >= max(3, LEAST_SHARE * toxic))
                    & (F.col("toxic") >= LEAST_PRECISION * (F.col("toxic") + F.col("clean")))).select("word", weight.alias("weight"))
             .where(F.col("weight") >= LEAST_WEIGHT).orderBy(F.desc("weight"), "word").limit(LEXICON).toArrow())
    words = table.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], table.column("weight").to_numpy()[order]


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Count letter triples over all of ``docs`` and fit the rest to the labelled sample."""
    sample = labelled_sample(docs, labels, "toxic")
    model = ToxicityModel(Restorer(letter_triples(docs)), np.zeros(0, np.uint64), np.zeros(0), np.zeros(3))
    lexicon, strength = _lexicon(sample, model)
    model = model._replace(lexicon=lexicon, strength=strength)

    def weigh(rows: pa.RecordBatch) -> pa.RecordBatch:
        evidence = model.evidence(rows.column("text").to_pylist()).tolist()
        return pa.RecordBatch.from_arrays([pa.array(evidence), rows.column("label")], ["evidence", "label"])

    table = map_batches(sample, weigh, "evidence array<double>, label int").toArrow()
    values = np.array(table.column("evidence").to_pylist()).reshape(table.num_rows, 3)
    return model._replace(weights=fit_logistic(values, table.column("label").to_numpy(), penalty=0.1))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = documents(spark, tables)
    return score_rows(docs, train(docs, read_table(spark, tables, "labels")).score, CUT)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below ``CUT``."""
    model = train(docs, labels)

    def keep(rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows.filter(pa.array(model.score(rows.column("text").to_pylist()) < CUT))

    return map_batches(docs, keep, docs.schema)
