"""Intermediate tables in the shared folder, and Arrow batches sized for texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..session import stage as stage
from ..sources.tables import read_table

TEXT_BATCH_ROWS = 1000


def documents(spark: SparkSession, tables: str, name: str = "documents") -> DataFrame:
    """A text table, with Arrow batches kept small because single texts can be long."""
    text_batches(spark)
    return read_table(spark, tables, name)


def text_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_BATCH_ROWS))


def map_batches(frame: DataFrame, function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch] | pa.RecordBatch],
                schema: str) -> DataFrame:
    """Apply ``function`` to every Arrow batch; tables keep their order within a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = function(batch)
                yield from [out] if isinstance(out, pa.RecordBatch) else out
    return frame.mapInArrow(run, schema)
