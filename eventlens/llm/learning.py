"""Labelled samples and logistic regression for the text classifiers.

``fit_logistic_rows`` fits to all rows of a table.  A labelled sample has at most
``SAMPLE_ROWS`` documents, drawn by a hash of the document id, so it is the same
in every run.  Documents
whose ``crc32(doc_id) % 5`` is 0 are held out and never used for fitting.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import stage

SAMPLE_ROWS = 20_000
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of fitting; a null id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def is_held_out(doc_id: int | None) -> bool:
    """The same rule for a single id."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % FOLDS == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text, label`` of up to ``rows`` labelled documents that are not held out."""
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return stage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"), "labelled-sample")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _loss_terms(features: np.ndarray, target: np.ndarray | float, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the logistic loss, summed over the rows."""
    chance = sigmoid(features @ weights)
    return features.T @ (chance - target), (features * (chance * (1 - chance))[:, None]).T @ features


def _newton(terms: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], size: int, penalty: float, steps: int) -> np.ndarray:
    weights = np.zeros(size)
    for _ in range(steps):
        slope, bend = terms(weights)
        move = np.linalg.solve(bend + penalty * np.eye(size), slope + penalty * weights)
        weights -= move
        if np.abs(move).max() < 1e-6:
            break
    return weights


def fit_logistic(features: np.ndarray, target: np.ndarray, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights that minimise the logistic loss with a squared penalty, by Newton's method."""
    return _newton(lambda weights: _loss_terms(features, target, weights), features.shape[1], penalty, steps)


def fit_logistic_rows(rows: DataFrame, column: str, size: int, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """The same for a table whose rows all have the target 1; each step adds up the terms of all rows where they are."""
    def terms(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size + 1, size))
            for batch in batches:
                values = batch.column(0).flatten().to_numpy().reshape(-1, size)
                slope, bend = _loss_terms(values, 1.0, weights)
                total += np.vstack([slope, bend])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["place", "value"])

        found = rows.select(column).mapInArrow(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        total = np.zeros((size + 1) * size)
        total[found.column("place").to_numpy()] = found.column("value").to_numpy()
        total = total.reshape(size + 1, size)
        return total[0], total[1:]

    return _newton(terms, size, penalty, steps)
