"""Token-id files: documents in ascending id order, coded in 64-bit words.

A folder of id files is a Parquet table, so Spark commits it whole or not at
all on any store.  Each row is a run of documents: ``part`` and ``run`` give
its place, ``doc_ids`` and ``lengths`` its documents (64-bit integers), and
``words`` and ``first`` the ids of all of them in the word-aligned code with
the offsets of its blocks.

A null text is empty and has the end token alone.  A null ``doc_id`` comes
first.  Repeated rows are written each.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .staging import documents, map_batches
from .tokens import WordEncoder, tokenizer_path
from .word_aligned import decode, encode

END_TOKEN = 1
NO_ID = np.iinfo(np.int64).min
FILE_SCHEMA = "part int, run int, n_tokens long, doc_ids binary, lengths binary, words binary, first binary"


def write_ids(docs: DataFrame, path: str, encoder: WordEncoder) -> None:
    """Write the ids of all texts of ``docs`` to a new folder."""
    end = np.array([END_TOKEN], "<u4").tobytes()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for run, rows in enumerate(batches):
            texts = [ids + end for ids in encoder.encode(rows.column("text").to_pylist())]
            ids = np.frombuffer(b"".join(texts), "<u4")
            words, first = encode(ids)
            doc_ids = np.array([NO_ID if i is None else i for i in rows.column("doc_id").to_pylist()], "<i8")
            lengths = np.array([len(t) // 4 for t in texts], "<i8")
            parts = [doc_ids, lengths, words.astype("<u8"), first.astype("<i8")]
            columns = [pa.array([part], pa.int32()), pa.array([run], pa.int32()), pa.array([len(ids)], pa.int64()),
                       *(pa.array([x.tobytes()], pa.binary()) for x in parts)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "run", "n_tokens", "doc_ids", "lengths", "words", "first"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(code, FILE_SCHEMA).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Runs of documents with ``start``, the number of ids in all runs before."""
    runs = spark.read.schema(FILE_SCHEMA).parquet(path)
    parts = runs.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # one row for each writing task
    before = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    places = (runs.select("part", "run", "n_tokens").join(before, "part")
              .withColumn("start", F.col("before") + F.sum("n_tokens").over(Window.partitionBy("part").orderBy("run")) - F.col("n_tokens")))
    return runs.join(places.select("part", "run", "start"), ["part", "run"])


def decoded(run: dict) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """``(doc_id, start, ids)`` of each document of a run, given as a row of ``read_ids``."""
    ids = decode(np.frombuffer(run["words"], "<u8"), np.frombuffer(run["first"], "<i8"), run["n_tokens"])
    at = 0
    for doc_id, length in zip(np.frombuffer(run["doc_ids"], "<i8").tolist(), np.frombuffer(run["lengths"], "<i8").tolist()):
        yield None if doc_id == NO_ID else doc_id, run["start"] + at, ids[at : at + length]
        at += length


def check_sums(runs: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in ``runs``."""
    def summed(rows: pa.RecordBatch) -> pa.RecordBatch:
        found = [(doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                 for run in rows.to_pylist() for doc_id, start, ids in decoded(run)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                          ["doc_id", "start", "n_tokens", "ids_crc32"])
    return map_batches(runs, summed, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_ids(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents to the shared folder and read them back."""
    with open(tokenizer or tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    path = scratch_path(spark, f"token-ids-{uuid.uuid4().hex}")
    write_ids(documents(spark, tables), path, encoder)
    return check_sums(read_ids(spark, path))
