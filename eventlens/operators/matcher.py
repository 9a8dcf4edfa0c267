"""General sequence patterns: a pattern builder and an incremental matcher.

The common pattern shapes have native plans in :mod:`eventlens.operators.patterns`.
Any other composition of steps, quantifiers, contiguity, negation and a time
bound runs here:

1. every step's condition is evaluated by Spark as a boolean column (so
   conditions stay JVM-side and are pushed into the scan where possible);
2. rows are hash-partitioned by key and sorted within partitions, and one
   incremental automaton per key walks them in order
   (:func:`eventlens.operators.sequential.ordered_chunks`), keeping only live
   partial matches in memory, never the key's rows.  With a time bound
   (``within``) each key is further cut into time chunks that overlap by the
   bound, so a key with a third of all rows is spread over many tasks.

Semantics (all matches are emitted; no skip strategy):

* ``next`` = strict contiguity (the very next row), ``followed_by`` = relaxed
  (skip rows until the first match), ``followed_by_any`` = every later match;
* loops (``times``, ``one_or_more``, ``times_or_more``) skip non-matching rows
  between iterations; a row that satisfies the loop and the next step is
  taken both ways unless the loop is ``greedy``;
* ``optional`` lets a step match zero times; ``until`` stops a loop;
* ``not_next(X)`` forbids X as the very next row, ``not_followed_by(X)``
  forbids X anywhere before the next positive step.  As the last step it
  needs ``within``: the match is out once that time has passed without X;
* ``where_iterative(fn, columns)`` adds a condition that may read the rows
  matched so far (evaluated on the executors, in Python);
* ``within(d)`` requires ``last.time - first.time < d``; a partial match whose
  time runs out (or is still open at the end of input) is emitted as a
  ``timeout`` stamped ``first.time + d``.  A partial match killed by a
  mismatch is not a timeout.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import sequential

# Time chunks for patterns with a time bound: at least this long, and this
# many times the bound (so the duplicated overlap stays a small fraction).
CHUNK_FACTOR = 10
MIN_CHUNK_US = 60 * 1_000_000


@dataclass(frozen=True)
class Step:
    name: str
    cond: Column = field(compare=False)
    contiguity: str = "strict"         # relation to the previous step: strict | relaxed | any
    lo: int = 1
    hi: int | None = 1
    greedy: bool = False
    stop: Column | None = field(default=None, compare=False)
    negated: bool = False
    optional: bool = False
    iterative: object = field(default=None, compare=False)
    iter_cols: tuple[str, ...] = ()


@dataclass(frozen=True)
class Pattern:
    steps: tuple[Step, ...]
    within_seconds: float | None = None

    @staticmethod
    def begin(name: str, cond: Column) -> "Pattern":
        return Pattern((Step(name, cond, "relaxed"),))

    def _add(self, step: Step) -> "Pattern":
        if any(s.name == step.name for s in self.steps):
            raise ValueError(f"duplicate step name {step.name!r}")
        return replace(self, steps=self.steps + (step,))

    def _last(self, **kw) -> "Pattern":
        return replace(self, steps=self.steps[:-1] + (replace(self.steps[-1], **kw),))

    def next(self, name: str, cond: Column) -> "Pattern":
        return self._add(Step(name, cond, "strict"))

    def followed_by(self, name: str, cond: Column) -> "Pattern":
        return self._add(Step(name, cond, "relaxed"))

    def followed_by_any(self, name: str, cond: Column) -> "Pattern":
        return self._add(Step(name, cond, "any"))

    def not_next(self, name: str, cond: Column) -> "Pattern":
        return self._add(Step(name, cond, "strict", negated=True))

    def not_followed_by(self, name: str, cond: Column) -> "Pattern":
        return self._add(Step(name, cond, "relaxed", negated=True))

    def times(self, lo: int, hi: int | None = None) -> "Pattern":
        return self._last(lo=lo, hi=lo if hi is None else hi)

    def one_or_more(self) -> "Pattern":
        return self._last(lo=1, hi=None)

    def times_or_more(self, n: int) -> "Pattern":
        return self._last(lo=n, hi=None)

    def optional(self) -> "Pattern":
        return self._last(optional=True)

    def greedy(self) -> "Pattern":
        return self._last(greedy=True)

    def until(self, cond: Column) -> "Pattern":
        return self._last(stop=cond)

    def where_iterative(self, fn, columns: list[str]) -> "Pattern":
        """Add a condition to the last step that may read rows matched so far:
        ``fn(row, matched)`` gets the row's ``columns`` as a dict and a dict
        from earlier step names to lists of such dicts."""
        return self._last(iterative=fn, iter_cols=tuple(columns))

    def within(self, seconds: float) -> "Pattern":
        return replace(self, within_seconds=seconds)


@dataclass(frozen=True)
class _Meta:
    contiguity: str
    lo: int
    hi: int | None
    greedy: bool
    skippable: bool
    iterative: object = None


def _compile(p: Pattern):
    """Positive steps with the negations that guard their entry."""
    pos, guards, trailing = [], [], None
    pending: list[tuple[int, str]] = []       # (flag index, 'strict' | 'relaxed')
    for i, s in enumerate(p.steps):
        if s.negated:
            pending.append((i, s.contiguity))
            continue
        pos.append((i, s))
        guards.append(list(pending))
        pending = []
    if pending:
        trailing = pending
    if pos and pos[0][1].negated:
        raise ValueError("a pattern cannot begin with a negation")
    if trailing and any(kind == "relaxed" for _, kind in trailing) and p.within_seconds is None:
        raise ValueError("not_followed_by as the last step needs within, which tells how long to wait")
    return pos, guards, trailing


def match(df: DataFrame, key: str, order: list[str], time_col: str, pattern: Pattern,
          seq: str = "seq") -> DataFrame:
    """All matches (and timeouts, with ``within``) of ``pattern`` per ``key``.

    Returns ``key, status ('match' | 'timeout'), start_seq, end_seq, n_rows,
    steps (map step name -> seqs in order), timeout_at``.
    """
    pos, guards, trailing = _compile(pattern)
    names = [s.name for _, s in pos]
    flags = []
    for i, s in enumerate(pattern.steps):
        flags.append(F.coalesce(s.cond, F.lit(False)).alias(f"_f{i}"))
        if s.stop is not None:
            flags.append(F.coalesce(s.stop, F.lit(False)).alias(f"_s{i}"))
    iter_cols = sorted({c for s in pattern.steps for c in s.iter_cols})
    x = df.select(key, *order, F.col(seq).alias("_seq"), F.unix_micros(F.col(time_col)).alias("_t"), *flags,
                  *[F.col(c).alias(f"_v_{c}") for c in iter_cols if c not in (key, *order)])
    within_us = None if pattern.within_seconds is None else int(round(pattern.within_seconds * 1e6))
    n_pos = len(pos)
    awaits_absence = trailing is not None and any(kind == "relaxed" for _, kind in trailing)
    n_steps = len(pattern.steps)
    # time chunks are only valid when the order starts with the time column
    chunked = within_us is not None and order and order[0] == time_col
    # plain step data for the executors (Columns stay on the driver)
    pos = [(i, _Meta(s.contiguity, s.lo, s.hi, s.greedy, s.optional or s.lo == 0, s.iterative)) for i, s in pos]

    def step_fn(g, st, last):
        # State carried across pieces of one group: the key, the number of rows
        # seen so far and the live partial matches.  A partial match is
        # (k = current positive step, cnt = rows taken by it, taken), and each
        # taken row is (step, row number in the group, seq, time, values).
        seqs, ts = g["_seq"], g["_t"]
        f = {i: g[f"_f{i}"] for i in range(n_steps)}
        stops = {i: g[f"_s{i}"] for i in range(n_steps) if f"_s{i}" in g}
        own = g.get("_own")
        if st is None:
            st = {"key": g[key][0] if len(seqs) else None, "base": 0, "partials": []}
        out = []

        def emit(taken, status, due=None):
            steps_map: dict[str, list[int]] = {}
            for e in taken:
                steps_map.setdefault(names[e[0]], []).append(int(e[2]))
            out.append((st["key"], status, int(taken[0][2]), int(taken[-1][2]), len(taken), steps_map, due))

        def row_values(r):
            return {c: (g[c][r] if c in (key, *order) else g[f"_v_{c}"][r]) for c in iter_cols} if iter_cols else None

        def sat(k, r, taken):
            # the row satisfies positive step k, given the rows matched so far
            if not f[pos[k][0]][r]:
                return False
            fn = pos[k][1].iterative
            if fn is None:
                return True
            matched: dict[str, list[dict]] = {}
            for e in taken:
                matched.setdefault(names[e[0]], []).append(e[4])
            return bool(fn(row_values(r), matched))

        def finishes(k, cnt):
            # step k has enough rows and every later positive step may match zero times
            return cnt >= pos[k][1].lo and all(pos[j][1].skippable for j in range(k + 1, n_pos))

        def guarded(k_next, r, adj):
            # a negation before positive step k_next forbids row r
            return any(f[gi][r] and (kind == "relaxed" or adj) for gi, kind in guards[k_next])

        def expire(p):
            # a match that only waited for an absence is complete when its time is up
            first_t = int(p[2][0][3])
            emit(p[2], *(("match",) if p[0] == n_pos else ("timeout", first_t + within_us)))

        partials = st["partials"]
        for r in range(len(seqs)):
            t = ts[r]
            rg = st["base"] + r
            entry = None

            def take(k):
                nonlocal entry
                if entry is None:
                    entry = (rg, int(seqs[r]), int(t), row_values(r))
                return (k, *entry)

            if within_us is not None:
                live = []
                for p in partials:
                    first_t = p[2][0][3]
                    if t - first_t >= within_us:
                        expire(p)
                    else:
                        live.append(p)
                partials = live
            nxt: list[tuple] = []

            def advance(k, cnt, taken):
                # go on from cnt rows of step k: report what is complete, and keep what can still grow
                if finishes(k, cnt):
                    if trailing is None:
                        emit(taken, "match")
                    elif awaits_absence:
                        nxt.append((n_pos, 0, taken))
                    if k + 1 >= n_pos and pos[k][1].hi == cnt and (trailing is None or awaits_absence):
                        return
                nxt.append((k, cnt, taken))

            for k, cnt, taken in partials:
                if k == n_pos:
                    if not any(f[gi][r] and (kind == "relaxed" or rg == taken[-1][1] + 1) for gi, kind in trailing):
                        nxt.append((k, cnt, taken))
                    continue
                step_i, step = pos[k]
                adj = rg == taken[-1][1] + 1
                loop_open = step.hi is None or cnt < step.hi
                if step_i in stops and stops[step_i][r]:
                    loop_open = False
                # (a) the loop takes the row (rows it does not match are skipped)
                took = loop_open and sat(k, r, taken)
                if took:
                    advance(k, cnt + 1, taken + (take(k),))
                # (b) the row starts the next positive step (optional steps may be passed over)
                proceeded, blocked = False, False
                if cnt >= step.lo and not (took and step.greedy):
                    j = k + 1
                    while j < n_pos:
                        if guarded(j, r, adj):
                            blocked = True
                            break
                        nstep = pos[j][1]
                        if (nstep.contiguity != "strict" or adj) and sat(j, r, taken):
                            proceeded = True
                            advance(j, 1, taken + (take(j),))
                            break
                        if nstep.skippable:
                            j += 1
                            continue
                        break
                # a pattern that ends with not_next completes on the next row if it is allowed
                if trailing is not None and not awaits_absence and k == n_pos - 1 and cnt >= step.lo and adj:
                    if not any(f[gi][r] and (kind == "relaxed" or adj) for gi, kind in trailing):
                        emit(taken, "match")
                    continue
                # (c) keep waiting with the row ignored
                if took or blocked:
                    continue
                if loop_open:
                    nxt.append((k, cnt, taken))           # the loop may take a later row
                    continue
                if k + 1 >= n_pos:
                    continue                              # nothing left to wait for
                kind = pos[k + 1][1].contiguity
                if kind == "any" or (kind == "relaxed" and not proceeded):
                    nxt.append((k, cnt, taken))
            # a row starts a partial match at every step it satisfies that can
            # come first (leading steps that may match zero times are passed over)
            for j in range(n_pos if own is None or own[r] else 0):
                if sat(j, r, ()):
                    advance(j, 1, (take(j),))
                if not pos[j][1].skippable:
                    break
            partials = nxt
        st["partials"] = partials
        st["base"] += len(seqs)
        if last and within_us is not None:
            for p in partials:
                expire(p)
        return out, st

    kt = x.schema[key].dataType.simpleString()
    schema = (f"`{key}` {kt}, status string, start_seq bigint, end_seq bigint, n_rows bigint, "
              "steps map<string, array<bigint>>, timeout_us bigint")
    group = [key]
    if chunked:
        # Matches span less than `within`, so each key is cut into time chunks;
        # a chunk also receives the first `within` of the next chunk, and
        # matches are only started on the chunk's own rows.
        chunk_us = max(CHUNK_FACTOR * within_us, MIN_CHUNK_US)
        own = F.floor(F.col("_t") / chunk_us)
        into_prev = (F.col("_t") - own * chunk_us) < within_us
        x = x.withColumn("_chunk", F.explode(F.when(into_prev, F.array(own, own - 1)).otherwise(F.array(own))))
        x = x.withColumn("_own", F.col("_chunk") == own)
        group = [key, "_chunk"]
    out = sequential.ordered_chunks(x, group, order, step_fn, schema)
    return out.select(key, "status", "start_seq", "end_seq", "n_rows", "steps",
                      F.timestamp_micros("timeout_us").alias("timeout_at"))
