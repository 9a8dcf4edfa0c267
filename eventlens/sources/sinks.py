"""File sinks for results, side outputs and quarantines.

All writes are idempotent: a rerun overwrites the same target, so a job that
is retried after losing an executor (or restarted by hand) leaves the same
files.  Labelled results (on-time, late, too-late, timeout, match ...) go to
one table partitioned by the label, which is how several logical outputs of
one job are delivered without scanning the input once per output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet to ``path`` (optionally partitioned)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_labelled(df: DataFrame, path: str, label: str = "label") -> str:
    """Write a result with several logical outputs, one partition per label."""
    return write_table(df, path, [label])


def write_valid_and_rejects(valid: DataFrame, rejects: DataFrame, path: str) -> tuple[str, str]:
    """Write a parsed table and its quarantine side by side under ``path``."""
    return (write_table(valid, f"{path}/clean"), write_table(rejects, f"{path}/quarantine"))


def write_bucketed(df: DataFrame, path: str, bucket: str, n: int) -> str:
    """Write ``df`` split into ``n`` parts by the integer column ``bucket``.

    The data is shuffled once on the bucket.  Each bucket value has one folder
    (``bucket=k``); adaptive execution writes a large one from several tasks.
    """
    df.hint("rebalance", n, bucket).write.mode("overwrite").partitionBy(bucket).parquet(path)
    return path
