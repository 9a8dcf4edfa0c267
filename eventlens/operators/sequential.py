"""Sequential per-group logic, many groups per task.

Some operators are genuinely sequential: each decision depends on the one
before (a delta trigger's anchor, a pane that fills or times out, a timer that
a rise arms and a fall cancels, a pattern automaton).  Spark has no built-in
for these, and ``applyInPandas`` pays a fixed cost per group, which dominates
when there are millions of small ``(key, window)`` groups.

``ordered_groups`` instead hash-partitions rows by the group columns, sorts
within each partition by group and order, and walks the sorted rows in one
``mapInPandas`` pass per task.  A group may straddle Arrow batches; its rows
are carried into the next batch, so at most one group (plus one batch) is in
memory at a time.  The per-group ``step`` sees NumPy views, never pandas
objects, so the per-group cost is a few microseconds.

``ordered_groups`` hands each step a whole group, so groups should be bounded
(a key and a window, or a key cut into time chunks).  ``ordered_chunks``
hands a step consecutive pieces of a group together with the state it
carried from the previous piece, so memory stays at one Arrow batch however
large a group grows; a single huge group is still walked by one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Step = Callable[[dict[str, np.ndarray]], Iterable[tuple]]


def _to_micros(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Replace timestamp columns by epoch microseconds (bigint)."""
    ts_cols = [f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
    cols = [F.unix_micros(F.col(c).cast("timestamp")).alias(c) if c in ts_cols else F.col(c)
            for c in df.columns]
    return df.select(*cols), ts_cols


def _boundaries(pdf: pd.DataFrame, group_cols: list[str]) -> np.ndarray:
    """Start index of every group in a frame sorted by ``group_cols``."""
    n = len(pdf)
    change = np.zeros(n, dtype=bool)
    change[0] = True
    for c in group_cols:
        a = pdf[c].to_numpy()
        if a.dtype == object:
            a = np.array(["\x00<null>" if v is None else v for v in a], dtype=object)
        change[1:] |= a[1:] != a[:-1]
    return np.flatnonzero(change)


def _key_at(arrays: dict[str, np.ndarray], group_cols: list[str], i: int) -> tuple:
    return tuple(("\x00<null>" if arrays[c][i] is None else arrays[c][i]) for c in group_cols)


def ordered_chunks(df: DataFrame, group_cols: list[str], order_cols: list[str], step,
                   out_schema: str, partitions: int | None = None) -> DataFrame:
    """Like :func:`ordered_groups`, for steps that carry their own state.

    ``step(chunk, state, last)`` receives consecutive pieces of one group in
    order (NumPy arrays, possibly empty at the very end), the state it
    returned for the previous piece (``None`` for a group's first piece) and
    whether the group ends with this piece; it returns ``(rows, state)``.
    Memory stays at one Arrow batch however large a group is.
    """
    src, _ = _to_micros(df)
    names = src.columns
    out_names = [part.strip().split()[0].strip("`") for part in _split_ddl(out_schema)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, open_key, empty = None, None, None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            arrays = {c: pdf[c].to_numpy() for c in names}
            if empty is None:
                empty = {c: a[:0] for c, a in arrays.items()}
            starts = _boundaries(pdf, group_cols)
            ends = np.append(starts[1:], len(pdf))
            rows: list[tuple] = []
            for gi, (s, e) in enumerate(zip(starts, ends)):
                key = _key_at(arrays, group_cols, s)
                prior = None
                if gi == 0 and open_key is not None:
                    if key == open_key:
                        prior = state
                    else:
                        out, _ = step(empty, state, True)
                        rows.extend(out)
                open_key = None
                chunk = {c: a[s:e] for c, a in arrays.items()}
                if gi == len(starts) - 1:
                    out, state = step(chunk, prior, False)     # the group may go on in the next batch
                    open_key = key
                else:
                    out, _ = step(chunk, prior, True)
                rows.extend(out)
            yield pd.DataFrame.from_records(rows, columns=out_names)
        if open_key is not None:
            out, _ = step(empty, state, True)
            yield pd.DataFrame.from_records(out, columns=out_names)

    parted = src.repartition(partitions, *group_cols) if partitions else src.repartition(*group_cols)
    return parted.sortWithinPartitions(*group_cols, *order_cols).mapInPandas(run, out_schema)


def ordered_groups(df: DataFrame, group_cols: list[str], order_cols: list[str], step: Step,
                   out_schema: str, partitions: int | None = None) -> DataFrame:
    """Run ``step`` over each group's rows in ``order_cols`` order.

    ``step`` receives a dict of NumPy arrays (one per input column; timestamp
    columns as epoch microseconds) holding one group's rows in order, and
    yields output tuples matching ``out_schema`` (a DDL string; declare
    timestamps there as ``bigint`` microseconds and convert afterwards).
    """
    src, _ = _to_micros(df)
    names = src.columns
    out_names = [part.strip().split()[0].strip("`") for part in _split_ddl(out_schema)]

    def process(pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) == 0:
            return pd.DataFrame({c: [] for c in out_names})
        arrays = {c: pdf[c].to_numpy() for c in names}
        starts = _boundaries(pdf, group_cols)
        ends = np.append(starts[1:], len(pdf))
        rows: list[tuple] = []
        for s, e in zip(starts, ends):
            rows.extend(step({c: a[s:e] for c, a in arrays.items()}))
        return pd.DataFrame.from_records(rows, columns=out_names)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for pdf in batches:
            if pending is not None and len(pending):
                pdf = pd.concat([pending, pdf], ignore_index=True)
            if len(pdf) == 0:
                continue
            last = _boundaries(pdf, group_cols)[-1]
            pending = pdf.iloc[last:].reset_index(drop=True)
            if last > 0:
                yield process(pdf.iloc[:last].reset_index(drop=True))
        if pending is not None and len(pending):
            yield process(pending)

    parted = src.repartition(partitions, *group_cols) if partitions else src.repartition(*group_cols)
    return parted.sortWithinPartitions(*group_cols, *order_cols).mapInPandas(run, out_schema)


def _split_ddl(ddl: str) -> list[str]:
    """Split a flat DDL field list on top-level commas."""
    parts, depth, cur = [], 0, []
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if "".join(cur).strip():
        parts.append("".join(cur))
    return parts
