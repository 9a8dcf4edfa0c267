"""External sources and sinks: message topics, search indexes, key-value hashes, upserts.

Each connector separates the *payload* (a DataFrame built with ordinary
column functions, testable anywhere) from the *transport* (how the payload
leaves Spark).  Transports:

* Message topics use Spark's Kafka source and sink (``format("kafka")``)
  when the connector package is on the classpath.
* Search-index and key-value sinks send one bulk request per partition from
  ``foreachPartition``; the request bodies are built on the executors.  A
  ``FileTransport`` writes the same bodies to a folder instead, which is how
  payloads are checked without a live service.
* Upserts go through JDBC (stage, then one ``MERGE``) or into a Parquet
  table keyed by a column.  Both are idempotent: rerunning on the same input
  leaves the same table.

Document ids and hash fields are derived from the data, so a retried task
replaces what it wrote instead of adding duplicates.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ------------------------------------------------------------------ message topics


def read_topic(spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "latest",
               options: dict | None = None) -> DataFrame:
    """Stream a topic's records with string ``value`` plus topic, partition, offset, timestamp."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select("topic", F.col("partition").alias("partition_id"), F.col("offset").alias("message_offset"),
                      F.col("value").cast("string").alias("value"), F.col("timestamp").alias("received_at"))


def topic_messages(df: DataFrame, value: Column) -> DataFrame:
    """Unkeyed string messages: a single ``value`` column (UTF-8 text)."""
    return df.select(value.cast("string").alias("value"))


def publish_to_topic(messages: DataFrame, brokers: str, topic: str, options: dict | None = None) -> None:
    """Publish ``value`` rows to ``topic`` (batch).  Delivery is at-least-once:
    a retried task may send a message again."""
    writer = messages.write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


# ------------------------------------------------------------------ bulk transports


class FileTransport:
    """Writes each partition's request body to ``<folder>/<name>-<uuid>.txt``."""

    def __init__(self, folder: str):
        self.folder = folder

    def send(self, name: str, body: str) -> None:
        os.makedirs(self.folder, exist_ok=True)
        path = os.path.join(self.folder, f"{name}-{uuid.uuid4().hex}.txt")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(body)


class HttpTransport:
    """POSTs each partition's request body to ``url`` (NDJSON)."""

    def __init__(self, url: str, timeout: float = 30.0):
        self.url = url
        self.timeout = timeout

    def send(self, name: str, body: str) -> None:
        import urllib.request
        req = urllib.request.Request(self.url, data=body.encode("utf-8"), method="POST",
                                     headers={"Content-Type": "application/x-ndjson"})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            if resp.status >= 300:
                raise RuntimeError(f"bulk request failed with HTTP {resp.status}")


def _send_lines(df: DataFrame, line_col: str, transport, name: str, batch_rows: int) -> None:
    def run(rows):
        buf = []
        for r in rows:
            buf.append(r[line_col])
            if len(buf) >= batch_rows:
                transport.send(name, "".join(buf))
                buf = []
        if buf:
            transport.send(name, "".join(buf))

    df.select(line_col).foreachPartition(run)


# ------------------------------------------------------------------ search index


def index_documents(df: DataFrame, id_cols: list[str], field: Column, value: Column) -> DataFrame:
    """One JSON document per row with a single field named by ``field``.

    ``doc_id`` is a hash of ``id_cols`` only, so re-sending a row replaces the
    same document.  Adds ``doc_id`` and ``document``.
    """
    doc_id = F.sha2(F.to_json(F.struct(*[F.col(c) for c in id_cols])), 256)
    return df.select("*", doc_id.alias("doc_id"), F.to_json(F.create_map(field, value)).alias("document"))


def bulk_index_lines(docs: DataFrame, index: str) -> DataFrame:
    """Bulk-API request lines (action line + source line) per document."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    return docs.select(F.concat(action, F.lit("\n"), F.col("document"), F.lit("\n")).alias("_bulk"))


def send_to_index(docs: DataFrame, index: str, transport, batch_rows: int = 1000) -> None:
    """Send documents to ``index`` in bulk requests, one stream per partition."""
    _send_lines(bulk_index_lines(docs, index), "_bulk", transport, f"bulk-{index}", batch_rows)


# ------------------------------------------------------------------ key-value hash


def hash_last_writes(df: DataFrame, field: Column, value: Column, order: list[str]) -> DataFrame:
    """Final content of a hash after writing ``field -> value`` in ``order``:
    the last write per field wins.  Returns ``field, value``."""
    return df.groupBy(field.alias("field")).agg(F.max_by(value, F.struct(*order)).alias("value"))


def _resp(*parts: Column) -> Column:
    """One protocol command (array of bulk strings) built from string columns."""
    out = [F.lit(f"*{len(parts)}\r\n")]
    for p in parts:
        out += [F.lit("$"), F.octet_length(p).cast("string"), F.lit("\r\n"), p, F.lit("\r\n")]
    return F.concat(*out)


def send_to_hash(fields: DataFrame, key: str, transport, batch_rows: int = 1000) -> None:
    """``HSET key field value`` for every row, as pipelined protocol commands.

    Send the output of :func:`hash_last_writes`, so each field is written
    once and a retry writes the same value again.  Commands are built with
    column functions on the executors.
    """
    cmd = _resp(F.lit("HSET"), F.lit(key), F.col("field").cast("string"),
                F.coalesce(F.col("value").cast("string"), F.lit("")))
    _send_lines(fields.select(cmd.alias("_cmd")), "_cmd", transport, f"hset-{key}", batch_rows)


# ------------------------------------------------------------------ upserts


def upsert_table(updates: DataFrame, path: str, key: str) -> DataFrame:
    """Update-or-insert ``updates``, one row for each ``key``, into the Parquet table at ``path``.

    The table consists of parts, and the newest part that holds a key counts.
    Each call writes its rows as a new part.  Once the newest parts hold as
    many rows as the one before them, they are folded together with it.  So a
    small batch leaves the bulk of a large table alone, a row is written again
    a logarithmic number of times at most, and there are as few parts.

    A version lists its parts and is written last, so readers never see a
    half-written table.  Everything goes through Spark's writers, so ``path``
    may be on any file system the cluster uses.  A rerun with the same input
    leaves the same content.
    """
    spark = updates.sparkSession
    version, parts = _newest_version(spark, path)

    def write(rows: DataFrame) -> tuple[str, int]:
        location = f"{path.rstrip('/')}/part-{uuid.uuid4().hex}"
        rows.write.parquet(location)
        return location, spark.read.parquet(location).count()  # from the files' footers

    parts = [*parts, write(updates)]
    sizes = [rows for _, rows in parts]
    small = next((i for i, rows in enumerate(sizes[:-1]) if rows <= sum(sizes[i + 1 :])), None)
    if small is not None:
        parts[small:] = [write(_merged_parts(spark, parts[small:], key))]
    listed = spark.createDataFrame([(key, i, *part) for i, part in enumerate(parts)], "key string, position int, location string, n_rows long")
    listed.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/_versions/version={version + 1}")
    return _merged_parts(spark, parts, key)


def _newest_version(spark: SparkSession, path: str) -> tuple[int, list[tuple[str, int]]]:
    """Number of the newest version and its parts, oldest first; 0 and none where nothing was written yet."""
    try:
        log = spark.read.parquet(f"{path.rstrip('/')}/_versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, []
    newest = log.agg(F.max("version")).first()[0]
    rows = log.where(F.col("version") == newest).orderBy("position").collect()
    return newest, [(row["location"], row["n_rows"]) for row in rows]


def _merged_parts(spark: SparkSession, parts: list[tuple[str, int]], key: str) -> DataFrame:
    """The newest row of each key."""
    if len(parts) == 1:
        return spark.read.parquet(parts[0][0])
    rows = [spark.read.parquet(location).select(F.col(key), F.struct("*").alias("_row"), F.lit(i).alias("_age")) for i, (location, _) in enumerate(parts)]
    return reduce(DataFrame.unionByName, rows).groupBy(key).agg(F.max_by("_row", "_age").alias("_row")).select("_row.*")


def read_upsert_table(spark: SparkSession, path: str) -> DataFrame:
    """Current content of an upsert table."""
    version, parts = _newest_version(spark, path)
    if not version:
        raise FileNotFoundError(f"no committed version under {path}")
    key = spark.read.parquet(f"{path.rstrip('/')}/_versions/version={version}").first()["key"]
    return _merged_parts(spark, parts, key)


def upsert_jdbc(updates: DataFrame, url: str, table: str, key: str, columns: list[str],
                properties: dict | None = None, key_type: str = "VARCHAR(512)") -> None:
    """Update-or-insert ``updates`` into a JDBC table by ``key``.

    The rows are written to a staging table with Spark's JDBC writer (one
    connection per partition); a single ``MERGE`` then applies them, issued
    as the session-init statement of a one-row JDBC read.  Rerunning with the
    same rows leaves the same table.
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    (updates.select(*columns).write.mode("overwrite")
     .option("createTableColumnTypes", f"{key} {key_type}")
     .jdbc(url, staging, properties=props))
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c != key)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    merge = (f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{key} "
             f"WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")
    (updates.sparkSession.read.format("jdbc").option("url", url)
     .option("query", f"SELECT COUNT(*) AS n FROM {table}")
     .option("sessionInitStatement", merge).options(**props).load().collect())
