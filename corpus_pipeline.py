"""Turn a raw document table into packed training sequences.

Each stage takes the documents that the one before kept and returns those it
keeps with the same columns; the last returns the places of all their tokens
in training sequences.  Between stages the documents are written to the
shared folder, so a lost executor never repeats an earlier stage.  A stage
over an empty table returns an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import exact_dedup, leaks, near_copies, packing, toxicity
from eventlens.llm.staging import documents, stage, text_batches
from eventlens.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that do not read as toxic; the classifier learns from the table ``labels``."""
    text_batches(spark)
    return toxicity.drop_toxic(docs, read_table(spark, tables, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that differs in white space only."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group tied by near copies."""
    text_batches(spark)
    return near_copies.keep_one_each(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    text_batches(spark)
    return leaks.drop_leaking(docs, read_table(spark, tables, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Places of all pieces of the documents in sequences of 2048 tokens."""
    text_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near copies", remove_near_copies),
    ("decontamination", remove_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = documents(spark, tables)
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables), name.replace(" ", "-"))
    return docs
