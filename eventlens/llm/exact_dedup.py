"""Exact de-duplication of texts, with very frequent texts removed before the shuffle.

Two texts are equal when they are identical after all ASCII white space is
deleted; a null text counts as empty.  Of equal texts the row with the most
characters stays, then the one with the smallest ``doc_id`` (null last).  Rows
that repeat both are copies too: one of them stays.

Frequent digests are found by a Misra-Gries summary (``freqItems``), whose
size depends on ``support`` alone.  Their exact counts and winners are then
computed and broadcast, so that their other rows never reach a shuffle.  All
remaining digests are rarer than ``support`` and are grouped by an ordinary
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import documents, stage

#: A digest with at least this share of all rows is treated as frequent; at most 1 / SUPPORT digests are.
SUPPORT = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its ASCII white space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256))


def with_digest(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``_digest``, ``_rank`` and the whole ``row``; the smallest rank among equal texts stays."""
    chars = F.length(F.coalesce(F.col(text), F.lit("")))
    rank = F.struct((-chars).alias("less_chars"), F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("doc_id"))
    return docs.select(text_digest(F.col(text)).alias("_digest"), rank.alias("_rank"), F.struct("*").alias("row"))


def frequent_digests(keys: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Frequent digests with their exact row count and winning rank, at most ``1 / support`` rows."""
    short = F.xxhash64("_digest")
    found = keys.select(short.alias("short")).freqItems(["short"], support).first()
    candidates = list(found[0] or []) if found else []
    return (keys.where(short.isin(candidates)).groupBy("_digest")
            .agg(F.count("*").alias("_copies"), F.min("_rank").alias("_winner")).where("_copies > 1"))


def _marked(rows: DataFrame, frequent: DataFrame) -> DataFrame:
    """Rows with the frequent digests' counts beside them, and ``_beaten``: a copy that its winner replaces."""
    beaten = F.col("_winner").isNotNull() & ~F.col("_rank").eqNullSafe(F.col("_winner"))
    return rows.join(F.broadcast(frequent), "_digest", "left").withColumn("_beaten", beaten)


def find_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", support: float = SUPPORT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    keys = stage(with_digest(docs, text, doc_id).select("_digest", "_rank"), "text-digests")
    marked = _marked(keys, stage(frequent_digests(keys, support), "frequent-digests"))
    same = Window.partitionBy("_digest")
    first = F.row_number().over(same.orderBy("_rank"))
    shuffled = marked.where(~F.col("_beaten")).select(
        "_digest", "_rank", F.min("_rank").over(same).alias("_winner"),
        F.coalesce("_copies", F.count("*").over(same)).alias("_copies"), (first == 1).alias("kept"))
    removed = marked.where("_beaten").select("_digest", "_rank", "_winner", "_copies", F.lit(False).alias("kept"))
    return shuffled.unionByName(removed).select(
        F.col("_rank.doc_id").alias("doc_id"), F.col("_winner.doc_id").alias("keep_id"),
        F.col("_copies").alias("group_size"), "kept", F.lower(F.hex("_digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", support: float = SUPPORT) -> DataFrame:
    """The rows of ``docs`` that stay, with their own columns of any name; each text is shuffled at most once."""
    rows = with_digest(docs, text, doc_id)
    keys = stage(rows.select("_digest", "_rank"), "text-digests")
    marked = _marked(rows, stage(frequent_digests(keys, support), "frequent-digests"))
    first = F.row_number().over(Window.partitionBy("_digest").orderBy("_rank"))
    return marked.where(~F.col("_beaten")).withColumn("_first", first).where("_first = 1").select("row.*")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of equal texts among all documents, with the document that stays in each."""
    return find_copies(documents(spark, tables).select("doc_id", "text"))
