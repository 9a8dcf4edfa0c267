"""Loading the event tables.

Every job reads Parquet tables by name from a base folder
(``<base>/<name>.parquet``).  Only the columns a job selects are read, and its
filters reach the Parquet scan, because the loader returns the lazy
DataFrame and never materialises it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``."""
    configure(spark)
    return spark.read.parquet(table_path(base, name))


def keyed_events(spark: SparkSession, base: str) -> DataFrame:
    """Generic keyed records: seq, id, name, time (epoch seconds), clock."""
    return read_table(spark, base, "keyed_events")


def member_records(spark: SparkSession, base: str) -> DataFrame:
    """Member records: seq, feed, class_id, name, age, clock."""
    return read_table(spark, base, "member_records")


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Text files as one row per line: ``path, line``.

    Files are split across tasks, so line numbers are not available; jobs
    that need line order read landed line tables (``path, line_no, line``).
    """
    configure(spark)
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
