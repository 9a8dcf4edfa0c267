"""User functions: row maps with set-up, per-window functions, reduce and accumulate.

User code runs in Python on the executors, batched through Arrow:

* ``RichMap`` is a map function with ``open`` / ``map`` / ``close`` steps;
  ``rich_map`` calls ``open`` once per task before its first batch and
  ``close`` after the last, also when a batch fails.
* ``window_function`` runs ``fn(key, start, end, rows)`` once per key and
  window, emitting zero or more rows.
* ``reduce_windows`` folds each key and window with ``(a, b) -> a`` in
  arrival order.
* ``accumulate_windows`` uses an ``Accumulator`` (create, add, merge, result):
  each task folds its own rows into partial accumulators per group before
  the shuffle, and the partials are merged after it, so a hot group costs one
  partial per task instead of all of its rows in one place.

All of them group many small groups per task (see
:mod:`eventlens.operators.sequential`) rather than paying a fixed cost per
group.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import sequential


class RichMap:
    """A map function with per-task set-up and clean-up.

    Subclasses override ``open`` (called once per task before any row),
    ``map`` (a pandas batch in, a pandas batch out) and ``close`` (called
    after the last batch, even on failure).
    """

    def open(self) -> None:
        pass

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def close(self) -> None:
        pass


def rich_map(df: DataFrame, fn: RichMap, schema: str) -> DataFrame:
    """Apply ``fn`` to every row batch with ``open`` and ``close`` around each task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn.open()
        try:
            for b in batches:
                yield fn.map(b)
        finally:
            fn.close()

    return df.mapInPandas(run, schema)


def window_function(df: DataFrame, keys: list[str], window_col: str, window_seconds: int,
                    order: list[str], fn: Callable[[tuple, int, int, dict[str, np.ndarray]], Iterable[tuple]],
                    out_schema: str) -> DataFrame:
    """Run ``fn(key, window_start_us, window_end_us, rows)`` per key and window.

    ``rows`` maps each column name to a NumPy array of the window's rows in
    ``order`` (times as epoch microseconds); ``fn`` yields output tuples
    matching ``out_schema``.
    """
    group = [*keys, window_col]
    win_us = window_seconds * 1_000_000

    def step(g: dict[str, np.ndarray]) -> Iterable[tuple]:
        start = int(g[window_col][0])
        key = tuple(g[k][0] for k in keys)
        return fn(key, start, start + win_us, g)

    return sequential.ordered_groups(df, group, order, step, out_schema)


def reduce_windows(df: DataFrame, keys: list[str], window_col: str, order: list[str],
                   value_cols: list[str], reduce_fn: Callable[[tuple, tuple], tuple],
                   out_schema: str) -> DataFrame:
    """Fold each key and window's rows (as tuples of ``value_cols``) in ``order``.

    Output rows are ``(*keys, window_start_us, *folded_tuple)``.
    """
    group = [*keys, window_col]

    def step(g: dict[str, np.ndarray], st, last):
        for r in zip(*[g[c] for c in value_cols]):
            if st is None:
                st = {"key": tuple(g[k][0] for k in group), "acc": r}
            else:
                st["acc"] = reduce_fn(st["acc"], r)
        return ([(*st["key"], *st["acc"])] if last and st is not None else []), st

    return sequential.ordered_chunks(df, group, order, step, out_schema)


class Accumulator:
    """Incremental aggregate with mergeable partial state."""

    def create(self):
        raise NotImplementedError

    def add(self, acc, row: tuple):
        raise NotImplementedError

    def merge(self, a, b):
        raise NotImplementedError

    def result(self, acc) -> tuple:
        raise NotImplementedError


def accumulate_windows(df: DataFrame, keys: list[str], window_col: str, value_cols: list[str],
                       agg: Accumulator, out_schema: str, max_partials: int = 100_000) -> DataFrame:
    """Aggregate each key and window with ``agg``: partial accumulators per
    task before the shuffle, merged per group after it.

    Output rows are ``(*keys, window_start, *agg.result(acc))``.  A task holds
    at most ``max_partials`` partial accumulators before it hands them on.
    """
    group = [*keys, window_col]
    src, _ = sequential._to_micros(df.select(*dict.fromkeys([*group, *value_cols])))
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in src.schema.fields if f.name in group)

    def flush(accs: dict) -> pd.DataFrame:
        ks = list(accs)
        out = {c: [k[j] for k in ks] for j, c in enumerate(group)}
        out["_state"] = [pickle.dumps(accs[k]) for k in ks]
        return pd.DataFrame(out)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, object] = {}
        for b in batches:
            kcols = [b[c].to_numpy() for c in group]
            vcols = [b[c].to_numpy() for c in value_cols]
            for i in range(len(b)):
                k = tuple(kc[i] for kc in kcols)
                a = accs.get(k)
                if a is None:
                    a = agg.create()
                accs[k] = agg.add(a, tuple(vc[i] for vc in vcols))
            if len(accs) >= max_partials:
                # partial states merge later in any grouping, so flushing early is exact
                yield flush(accs)
                accs = {}
        if accs:
            yield flush(accs)

    parts = src.mapInPandas(partial, f"{key_schema}, _state binary")

    def merge(g: dict[str, np.ndarray], st, last):
        for blob in g["_state"]:
            part = pickle.loads(blob)
            if st is None:
                st = {"key": tuple(g[k][0] for k in group), "acc": part}
            else:
                st["acc"] = agg.merge(st["acc"], part)
        return ([(*st["key"], *agg.result(st["acc"]))] if last and st is not None else []), st

    return sequential.ordered_chunks(parts, group, [], merge, out_schema)


def udf_filter(df: DataFrame, fn: Callable[[pd.DataFrame], pd.Series], columns: list[str]) -> DataFrame:
    """Keep rows for which a vectorised user predicate is true.

    ``fn`` receives a pandas DataFrame of ``columns`` (one Arrow batch) and
    returns a boolean Series; prefer a ``Column`` predicate when one exists.
    """
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("boolean")
    def keep(*cols: pd.Series) -> pd.Series:
        return fn(pd.concat(cols, axis=1, keys=columns)).fillna(False).astype(bool)

    return df.where(keep(*[F.col(c) for c in columns]))


def flat_map_udtf(df: DataFrame, udtf_class, return_type: str, columns: list[str]) -> DataFrame:
    """Apply a Python table function (zero or more output rows per input row)
    to every row in a lateral join; output rows carry the input columns.

    ``udtf_class`` has an ``eval(*columns)`` method yielding tuples of
    ``return_type`` (a DDL string).
    """
    from pyspark.sql.functions import udtf
    fn = udtf(udtf_class, returnType=return_type)
    name = f"eventlens_udtf_{abs(hash(udtf_class)) % 10**8}"
    df.sparkSession.udtf.register(name, fn)
    view = f"eventlens_rows_{abs(hash(name)) % 10**8}"
    df.createOrReplaceTempView(view)
    args = ", ".join(f"`{c}`" for c in columns)
    return df.sparkSession.sql(f"SELECT * FROM {view}, LATERAL {name}({args})")


def keyed_process(df: DataFrame, keys: list[str], order: list[str],
                  fn: Callable[[tuple, dict[str, np.ndarray]], Iterable[tuple]], out_schema: str) -> DataFrame:
    """Run a user function over each key's rows in ``order`` (keyed process).

    ``fn(key, rows)`` sees the key and the rows as NumPy arrays (times as
    epoch microseconds, so it can read the clock) and yields output tuples.
    Many keys share a task; a key's rows stream through in Arrow batches.
    """
    def step(g: dict[str, np.ndarray]) -> Iterable[tuple]:
        return fn(tuple(g[k][0] for k in keys), g)

    return sequential.ordered_groups(df, keys, order, step, out_schema)
