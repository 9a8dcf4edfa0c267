"""Text and log jobs: word counts, per-line documents, topic publishing, JSON logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import split_on_space, tokens_on_space
from ..operators import scan
from ..sources import connectors
from ..sources.parsing import parse_app_logs
from ..sources.tables import read_table

LINE_ORDER = ["path", "line_no"]


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")


def word_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    """Lower-cased words longer than two characters, split on single spaces, counted.

    Counting is an ordinary aggregation, so each task pre-aggregates its words
    before the shuffle and frequent words cost one partial row per task.
    Each output partition is sorted by count, descending.
    """
    words = lines.select(F.explode(split_on_space(F.lower(F.col(text)))).alias("word")) \
        .where(F.length("word") > 2)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count")) \
        .sortWithinPartitions(F.col("count").desc())


def word_count_batch(spark: SparkSession, base: str) -> DataFrame:
    """Counts of lower-cased words longer than two characters over all text lines."""
    return word_counts(_lines(spark, base))


WORD_COUNTS_SQL = """
WITH t AS (SELECT unnest(string_split(lower(line), ' ')) AS word FROM text_lines)
SELECT word, count(*) AS count FROM t WHERE length(word) > 2 GROUP BY word
"""


def token_occurrences(lines: DataFrame, order: list[str], text: str = "line") -> DataFrame:
    """One row per non-empty space-separated token with its 0-based ``position``."""
    return lines.select(*order, F.posexplode(tokens_on_space(F.col(text))).alias("position", "word"))


def word_count_running(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """For every word occurrence (case kept), the running count of that word in line order."""
    occ = token_occurrences(_lines(spark, base), LINE_ORDER)
    order = [*LINE_ORDER, "position"]
    out = scan.running(occ, ["word"], order, [scan.count("running_count")], buckets=buckets)
    return out.select("path", "line_no", "position", "word", "running_count")


RUNNING_WORD_COUNTS_SQL = """
WITH t AS (
  SELECT path, line_no, unnest(list_filter(string_split(line, ' '), lambda w: w <> '')) AS word,
         unnest(range(0, len(list_filter(string_split(line, ' '), lambda w: w <> '')))) AS position
  FROM text_lines
)
SELECT path, line_no, position::INTEGER AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY path, line_no, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM t
"""


def long_a_word_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    """Counts of tokens longer than five characters containing a lowercase 'a' (case kept)."""
    words = lines.select(F.explode(split_on_space(F.col(text))).alias("words")) \
        .where((F.length("words") > 5) & F.col("words").contains("a"))
    return words.groupBy("words").agg(F.count(F.lit(1)).cast("int").alias("count"))


def word_count_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Counts of long words containing 'a': the content of the upserted target table."""
    return long_a_word_counts(_lines(spark, base))


def run_word_count_upsert(spark: SparkSession, base: str, table_path: str) -> DataFrame:
    """Update-or-insert the long-word counts into a table keyed by word; returns the table."""
    return connectors.upsert_table(word_count_upsert(spark, base), table_path, "words")


LONG_A_WORD_COUNTS_SQL = """
WITH t AS (SELECT unnest(string_split(line, ' ')) AS words FROM text_lines)
SELECT words, count(*)::INTEGER AS count FROM t WHERE length(words) > 5 AND contains(words, 'a') GROUP BY words
"""

SEARCH_INDEX = "data_length"


def line_length_index(spark: SparkSession, base: str) -> DataFrame:
    """One search document per line: ``{"<length>": line}`` with an id stable per (path, line_no)."""
    lines = _lines(spark, base)
    docs = connectors.index_documents(lines, ["path", "line_no"], F.length("line").cast("string"), F.col("line"))
    return docs.select("path", "line_no", "doc_id", "document")


def send_line_length_index(spark: SparkSession, base: str, transport) -> None:
    """Send the per-line documents to the search index in bulk requests."""
    connectors.send_to_index(line_length_index(spark, base), SEARCH_INDEX, transport)


def line_length_latest(spark: SparkSession, base: str) -> DataFrame:
    """Per line length, the last line of that length in (path, line_no) order."""
    lines = _lines(spark, base)
    out = connectors.hash_last_writes(lines, F.length("line").cast("bigint"), F.col("line"), LINE_ORDER)
    return out.select(F.col("field").alias("length"), F.col("value").alias("line"))


def send_line_length_latest(spark: SparkSession, base: str, transport) -> None:
    """Write the per-length fields into the key-value hash ``data_length``."""
    fields = line_length_latest(spark, base).select(F.col("length").alias("field"), F.col("line").alias("value"))
    connectors.send_to_hash(fields, SEARCH_INDEX, transport)


LAST_LINE_PER_LENGTH_SQL = """
SELECT length(line)::BIGINT AS length, arg_max(line, (path, line_no)) AS line FROM text_lines GROUP BY 1
"""


def text_topic_publish(spark: SparkSession, base: str) -> DataFrame:
    """Every text line as an unkeyed string message (the rows that are published)."""
    return _lines(spark, base).select("path", "line_no", F.col("line").alias("value"))


def publish_text_lines(spark: SparkSession, base: str, brokers: str, topic: str) -> None:
    """Publish every line to ``topic``; broker addresses and topic are options."""
    connectors.publish_to_topic(connectors.topic_messages(text_topic_publish(spark, base), F.col("value")),
                                brokers, topic)


LINES_AS_MESSAGES_SQL = """
SELECT path, line_no, line AS value FROM text_lines
"""


def app_log_channel_filter(spark: SparkSession, base: str, channel: str = "appstore") -> DataFrame:
    """Device id and channel of JSON log lines from the 'appstore' channel (exact match)."""
    logs = parse_app_logs(read_table(spark, base, "app_logs"))
    return logs.where(F.col("ch") == F.lit(channel)).select("mid", "ch")


APPSTORE_LOG_ROWS_SQL = """
SELECT json_extract_string(line, '$.mid') AS mid, json_extract_string(line, '$.ch') AS ch
FROM app_logs WHERE json_valid(line) AND json_type(line) = 'OBJECT'
  AND json_type(line, '$.ch') = 'VARCHAR' AND json_extract_string(line, '$.ch') = 'appstore'
"""
