"""Quality scores learned from preference pairs.

A Bradley-Terry model gives every document a strength; the chance that one is
preferred to another depends on the difference of their strengths.  Every
labelled document that is not held out takes part in a pair of a good and a bad
one, and the weights minimise the logistic loss on the differences of their
features.  Strengths have no zero of their own: the threshold is the quantile of
these documents' strengths that leaves out the share of bad ones.

Null and empty texts have all features 0 and get the score that follows from
them.  Equal texts get equal scores.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .learning import fit_logistic, fit_logistic_rows, held_out, is_held_out, sigmoid
from .shingles import Runs
from .staging import documents, map_batches, stage

PAIRS = 60_000
#: Labelled documents among which pairs are formed, on average.
GROUP_ROWS = 2000
#: Score of a document exactly at the threshold.
CUT = 0.3

_MARKS = b"!|#$%&*.,;:?-_()/\"'<>=+@"
_CLASSES = np.zeros(256, np.int64)
_CLASSES[np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)] = 1
_CLASSES[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)] = 2
_CLASSES[np.frombuffer(b"0123456789", np.uint8)] = 3
_CLASSES[128:] = 4
_CLASSES[np.frombuffer(b" \t\r\n\x0b\x0c", np.uint8)] = 5
_CLASSES[np.frombuffer(_MARKS, np.uint8)] = 6 + np.arange(len(_MARKS))
N_CLASSES = 6 + len(_MARKS)
BATCH_BYTES = 1 << 20


def features(texts: list[str | None]) -> np.ndarray:
    """One row per text: shares of character classes, word lengths and repetition."""
    rows, held, size = [], [], 0
    for text in [*texts, None]:
        data = (text or "").encode("utf-8", "replace")
        held.append(data)
        size += len(data)
        if size > BATCH_BYTES:
            rows.append(_features(held))
            held, size = [], 0
    rows.append(_features(held) if held else np.zeros((0, N_CLASSES + 4)))
    return np.concatenate(rows)[: len(texts)]


def _features(texts: list[bytes]) -> np.ndarray:
    n = len(texts)
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(n), sizes)
    kinds = _CLASSES[np.frombuffer(b"".join(texts), np.uint8)]
    counts = np.bincount(owner * N_CLASSES + kinds, minlength=n * N_CLASSES).reshape(n, N_CLASSES)
    runs = Runs([t.lower() for t in texts])
    words = np.diff(runs.first)
    word_owner = np.repeat(np.arange(n), words)
    pairs = runs.hashes() * np.uint64(31) + np.uint64(1)
    following = np.append(pairs[1:], np.uint64(0)) * np.uint64(0x9E3779B97F4A7C15)
    order = np.lexsort((pairs + following, word_owner))
    seen = (pairs + following)[order]
    repeated = np.bincount(word_owner[1:], (seen[1:] == seen[:-1]) & (word_owner[1:] == word_owner[:-1]), minlength=n)
    letters = np.maximum(counts[:, 1] + counts[:, 2] + counts[:, 4], 1)
    some = np.maximum(words, 1)
    return np.column_stack([
        np.sqrt(counts / np.maximum(sizes, 1)[:, None]), counts[:, 2] / letters, (sizes - counts[:, 5]) / some / 10,
        repeated / some, np.log1p(words) / 10])


class QualityModel(NamedTuple):
    weights: np.ndarray
    threshold: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Between 0 and 1; ``CUT`` at the threshold."""
        return sigmoid(features(texts) @ self.weights - self.threshold + np.log(CUT / (1 - CUT)))


def fit_preferences(values: np.ndarray, labels: np.ndarray, pairs: int = PAIRS) -> QualityModel:
    """Fit the model to feature rows and their 0 or 1 labels; without both labels every score is at the threshold."""
    good, bad = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    if not len(good) or not len(bad):
        return QualityModel(np.zeros(values.shape[1]), 0.0)
    draw = np.random.default_rng(7)
    gap = values[draw.choice(good, pairs)] - values[draw.choice(bad, pairs)]
    weights = fit_logistic(gap, np.ones(pairs))
    return QualityModel(weights, float(np.quantile(values @ weights, len(bad) / len(labels))))


def pair_gaps(group: pa.Table) -> pa.Table:
    """Differences of features between good and bad documents; each document is in a pair if both kinds are there."""
    values = np.array(group.column("features").to_pylist()).reshape(group.num_rows, N_CLASSES + 4)
    labels = group.column("label").to_numpy()
    order = np.lexsort((*values.T, group.column("place").to_numpy()))
    good, bad = order[labels[order] == 1], order[labels[order] == 0]
    pairs = max(len(good), len(bad)) if len(good) and len(bad) else 0
    gaps = values[np.resize(good, pairs)] - values[np.resize(bad, pairs)]
    return pa.table({"gap": pa.array(gaps.tolist(), pa.list_(pa.float64()))})


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the model to all labelled documents that are not held out; their features, not their texts, are joined with the labels."""
    def describe(rows: pa.RecordBatch) -> pa.RecordBatch:
        values = features(rows.column("text").to_pylist())
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(values.tolist(), pa.list_(pa.float64()))], ["doc_id", "features"])

    chosen = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").cast("int").alias("label"))
    rows = docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "text")
    described = map_batches(rows, describe, "doc_id long, features array<double>")
    known = stage(described.join(chosen, "doc_id").select(F.xxhash64("doc_id").alias("place"), "features", "label"), "labelled-features")
    n, n_good = known.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < n_good < n:
        return QualityModel(np.zeros(N_CLASSES + 4), 0.0)
    groups = known.groupBy(F.pmod("place", F.lit(-(-n // GROUP_ROWS))).alias("part"))
    gaps = stage(groups.applyInArrow(pair_gaps, "gap array<double>"), "preference-gaps")
    weights = fit_logistic_rows(gaps, "gap", N_CLASSES + 4, n / PAIRS)  # few documents are not held back more than many

    def strengths(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.array(batch.column("features").to_pylist()) @ weights)], ["strength"])

    found = map_batches(known.select("features"), strengths, "strength double")
    below = found.agg(F.percentile_approx("strength", (n - n_good - 0.5) / n, 100_000)).first()[0]
    above = found.where(F.col("strength") > below).agg(F.min("strength")).first()[0]
    return QualityModel(weights, below if above is None else (below + above) / 2)


def score_rows(docs: DataFrame, score, cut: float) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per row, with ``score`` a function of a list of texts."""
    def run(rows: pa.RecordBatch) -> pa.RecordBatch:
        values = score(rows.column("text").to_pylist())
        ids = rows.column("doc_id")
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([is_held_out(i) for i in ids.to_pylist()]), pa.array(values), pa.array(values >= cut).cast(pa.int32())],
            ["doc_id", "held_out", "score", "predicted"])
    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document."""
    docs = documents(spark, tables)
    model = train(docs, read_table(spark, tables, "labels"))
    return score_rows(docs, model.score, CUT)
