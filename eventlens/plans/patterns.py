"""Sequence-pattern jobs over member records, per feed in arrival order.

In these jobs A is a record with age 20 and B a record of class '2' (exact
text); nulls satisfy neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import patterns
from ..sources.sinks import write_labelled
from ..sources.tables import member_records

KEY = "feed"
ARRIVAL = ["clock", "seq"]
# Default person name tested by the name conditions p4 and p5.
DEFAULT_NAME = "小明"


def _a() -> Column:
    return F.col("age") == 20


def _b() -> Column:
    return F.col("class_id") == F.lit("2")


def pattern_condition_variants(spark: SparkSession, base: str, name: str = DEFAULT_NAME) -> DataFrame:
    """Which records satisfy each of five single-step conditions (p1 .. p5)."""
    mr = member_records(spark, base)
    age_20_or_18 = (F.col("age") == 20) | (F.col("age") == 18)
    class_1 = F.col("class_id") == F.lit("1")
    p3 = age_20_or_18 & class_1
    variants = {
        "p1": F.col("age") == 20,
        "p2": age_20_or_18,
        "p3": p3,
        "p4": F.coalesce(p3, F.lit(False)) | F.coalesce(F.col("name") == F.lit(name), F.lit(False)),
        "p5": age_20_or_18 & (F.col("name") != F.lit(name)) & class_1,
    }
    return patterns.where_variants(mr, variants, ["seq", "feed"])


CONDITION_VARIANTS_SQL = """
SELECT seq, feed, v AS variant FROM (
  SELECT seq, feed, 'p1' AS v, coalesce(age = 20, false) AS ok FROM member_records
  UNION ALL SELECT seq, feed, 'p2', coalesce(age = 20 OR age = 18, false) FROM member_records
  UNION ALL SELECT seq, feed, 'p3', coalesce((age = 20 OR age = 18) AND class_id = '1', false) FROM member_records
  UNION ALL SELECT seq, feed, 'p4', coalesce((age = 20 OR age = 18) AND class_id = '1', false)
                                   OR coalesce(name = '小明', false) FROM member_records
  UNION ALL SELECT seq, feed, 'p5', coalesce((age = 20 OR age = 18) AND name <> '小明' AND class_id = '1', false)
  FROM member_records
) WHERE ok
"""

_ORDERED = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY clock, seq) AS rn,
         coalesce(age = 20, false) AS ia, coalesce(class_id = '2', false) AS ib
  FROM member_records
)"""


def pattern_next(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Each A directly followed by a B."""
    return patterns.next_pairs(member_records(spark, base), KEY, ARRIVAL, _a(), _b(), buckets=buckets)


NEXT_PAIRS_SQL = _ORDERED + """
SELECT a.feed, a.seq AS a_seq, b.seq AS b_seq FROM o a JOIN o b ON a.feed = b.feed AND b.rn = a.rn + 1
WHERE a.ia AND b.ib
"""


def pattern_followed_by(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Each A with the first later B."""
    return patterns.followed_by(member_records(spark, base), KEY, ARRIVAL, _a(), _b(), buckets=buckets)


FOLLOWED_BY_SQL = _ORDERED + """
SELECT a.feed, a.seq AS a_seq, arg_min(b.seq, b.rn) AS b_seq
FROM o a JOIN o b ON a.feed = b.feed AND b.rn > a.rn AND b.ib
WHERE a.ia GROUP BY a.feed, a.seq
"""


def pattern_followed_by_any(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Each A with every later B."""
    return patterns.followed_by_any(member_records(spark, base), KEY, ARRIVAL, _a(), _b(), buckets=buckets)


FOLLOWED_BY_ANY_SQL = _ORDERED + """
SELECT a.feed, a.seq AS a_seq, b.seq AS b_seq FROM o a JOIN o b ON a.feed = b.feed AND b.rn > a.rn
WHERE a.ia AND b.ib
"""


def pattern_not_next(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Each A whose next record exists and is not of class '3'."""
    return patterns.not_next(member_records(spark, base), KEY, ARRIVAL, _a(), F.col("class_id") == F.lit("3"),
                             buckets=buckets)


NOT_NEXT_SQL = _ORDERED + """
SELECT a.feed, a.seq AS a_seq FROM o a JOIN o n ON a.feed = n.feed AND n.rn = a.rn + 1
WHERE a.ia AND NOT coalesce(n.class_id = '3', false)
"""


def pattern_not_followed_by(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """A (age 20) strictly followed by age 15 then age 18, with no age-11 record between."""
    mr = member_records(spark, base)
    out = patterns.strict_chain(mr, KEY, ARRIVAL, [F.col("age") == 20, F.col("age") == 15, F.col("age") == 18],
                                buckets=buckets)
    return out.select(KEY, F.col("s1_seq").alias("a_seq"), F.col("s2_seq").alias("c_seq"),
                      F.col("s3_seq").alias("d_seq"))


STRICT_TRIPLE_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY clock, seq) AS rn FROM member_records)
SELECT a.feed, a.seq AS a_seq, c.seq AS c_seq, d.seq AS d_seq
FROM o a JOIN o c ON c.feed = a.feed AND c.rn = a.rn + 1 JOIN o d ON d.feed = a.feed AND d.rn = a.rn + 2
WHERE a.age = 20 AND c.age = 15 AND d.age = 18
"""


def pattern_within_timeout(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """A directly followed by B within 2 s of clock; expired partial matches time out."""
    return patterns.next_within(member_records(spark, base), KEY, ARRIVAL, _a(), _b(), "clock", 2.0,
                                buckets=buckets)


NEXT_WITHIN_TIMEOUT_SQL = _ORDERED + """
SELECT a.feed,
       CASE WHEN n.seq IS NULL OR epoch_us(n.clock) >= epoch_us(a.clock) + 2000000 THEN 'timeout' ELSE 'match' END AS status,
       a.seq AS a_seq,
       CASE WHEN n.seq IS NULL OR epoch_us(n.clock) >= epoch_us(a.clock) + 2000000 THEN NULL ELSE n.seq END AS b_seq,
       CASE WHEN n.seq IS NULL OR epoch_us(n.clock) >= epoch_us(a.clock) + 2000000
            THEN make_timestamptz(epoch_us(a.clock) + 2000000) END AS timeout_at
FROM o a LEFT JOIN o n ON n.feed = a.feed AND n.rn = a.rn + 1
WHERE a.ia AND (n.seq IS NULL OR epoch_us(n.clock) >= epoch_us(a.clock) + 2000000 OR n.ib)
"""


def pattern_within_outputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Matches and timeouts of :func:`pattern_within_timeout` as separate outputs."""
    res = pattern_within_timeout(spark, base)
    return {s: res.where(F.col("status") == s) for s in ("match", "timeout")}


def pattern_flat_select_timeout(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """One row per record of each 2 s next-match, and per timed-out partial match."""
    res = pattern_within_timeout(spark, base, buckets=buckets)
    steps = F.when(F.col("status") == "match",
                   F.array(F.struct(F.lit("start").alias("step"), F.col("a_seq").alias("seq")),
                           F.struct(F.lit("next").alias("step"), F.col("b_seq").alias("seq")))) \
        .otherwise(F.array(F.struct(F.lit("start").alias("step"), F.col("a_seq").alias("seq"))))
    return res.select(KEY, "status", "a_seq", F.inline(steps))


def write_flat_select_timeout(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write the records of matches and those of timeouts as separate outputs."""
    write_labelled(pattern_flat_select_timeout(spark, base), out_dir, "status")


FLAT_NEXT_WITHIN_TIMEOUT_SQL = """
WITH r AS (""" + NEXT_WITHIN_TIMEOUT_SQL + """)
SELECT feed, status, a_seq, 'start' AS step, a_seq AS seq FROM r
UNION ALL
SELECT feed, status, a_seq, 'next', b_seq FROM r WHERE status = 'match'
"""


def _loop_sql(lo: int, hi: int | None, b_cond: str = "ib") -> str:
    top = "r::BIGINT" if hi is None else f"least(r, {hi})::BIGINT"
    return f"""
WITH o AS (
  SELECT *, coalesce(age = 20, false) AS ia, coalesce(class_id = '2', false) AS ib,
         row_number() OVER (PARTITION BY feed ORDER BY clock, seq) AS rn
  FROM member_records
), n AS (
  SELECT *, sum(CASE WHEN ia THEN 1 ELSE 0 END) OVER (PARTITION BY feed ORDER BY rn) AS ra FROM o
), e AS (
  SELECT b.feed, b.seq AS b_seq, p.ra::BIGINT AS r FROM n b JOIN n p ON p.feed = b.feed AND p.rn = b.rn - 1
  WHERE b.{b_cond} AND p.ia AND p.ra >= {lo}
), m AS (SELECT feed, b_seq, r, unnest(range({lo}::BIGINT, {top} + 1)) AS n_a FROM e)
SELECT m.feed, m.b_seq, m.n_a, list(a.seq ORDER BY a.ra) AS a_seqs
FROM m JOIN n a ON a.feed = m.feed AND a.ia AND a.ra BETWEEN m.r - m.n_a + 1 AND m.r
GROUP BY m.feed, m.b_seq, m.n_a
"""


def pattern_times(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Exactly two successive As, the second directly before a B."""
    return patterns.loop_next(member_records(spark, base), KEY, ARRIVAL, _a(), _b(), 2, 2, buckets=buckets)


TIMES_TWO_NEXT_SQL = _loop_sql(2, 2)


def pattern_times_range(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Two to four successive As, the last directly before a B; one match per length."""
    return patterns.loop_next(member_records(spark, base), KEY, ARRIVAL, _a(), _b(), 2, 4, buckets=buckets)


TIMES_TWO_TO_FOUR_NEXT_SQL = _loop_sql(2, 4)


def pattern_one_or_more(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """One or more successive As, the last directly before a B; one match per start."""
    return patterns.loop_next(member_records(spark, base), KEY, ARRIVAL, _a(), _b(), 1, None, buckets=buckets)


ONE_OR_MORE_NEXT_SQL = _loop_sql(1, None)


def pattern_times_or_more(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Two or more successive As, the last directly before a B; one match per start."""
    return patterns.loop_next(member_records(spark, base), KEY, ARRIVAL, _a(), _b(), 2, None, buckets=buckets)


TWO_OR_MORE_NEXT_SQL = _loop_sql(2, None)


def pattern_greedy(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Two to seven As taken greedily before a B (a row that is both counts as an A)."""
    b_only = _b() & ~F.coalesce(_a(), F.lit(False))
    return patterns.loop_next(member_records(spark, base), KEY, ARRIVAL, _a(), b_only, 2, 7, buckets=buckets)


GREEDY_TWO_TO_SEVEN_NEXT_SQL = _loop_sql(2, 7, "ib AND NOT b.ia")


def pattern_optional(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Every B alone, and also with the two As directly before it."""
    return patterns.loop_next(member_records(spark, base), KEY, ARRIVAL, _a(), _b(), 2, 2, optional=True,
                              buckets=buckets)


OPTIONAL_PAIR_NEXT_SQL = _loop_sql(2, 2) + """
UNION ALL
SELECT feed, seq, 0, []::BIGINT[] FROM member_records WHERE coalesce(class_id = '2', false)
"""


def pattern_until(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Every stretch of As that crosses no B (stop); stops are excluded."""
    return patterns.until_spans(member_records(spark, base), KEY, ARRIVAL, _a(), _b(), buckets=buckets)


UNTIL_SPANS_SQL = """
WITH o AS (
  SELECT *, coalesce(class_id = '2', false) AS st,
         NOT coalesce(class_id = '2', false) AND coalesce(age = 20, false) AS ia
  FROM member_records
), n AS (
  SELECT *, sum(CASE WHEN st THEN 1 ELSE 0 END) OVER w AS seg, sum(CASE WHEN ia THEN 1 ELSE 0 END) OVER w AS ra
  FROM o WINDOW w AS (PARTITION BY feed ORDER BY clock, seq)
), a AS (SELECT * FROM n WHERE ia)
SELECT i.feed, list(x.seq ORDER BY x.ra) AS a_seqs, count(*) AS n_a
FROM a i JOIN a j ON j.feed = i.feed AND j.seg = i.seg AND j.ra >= i.ra
JOIN a x ON x.feed = i.feed AND x.ra BETWEEN i.ra AND j.ra
GROUP BY i.feed, i.ra, j.ra
"""


def general_pattern():
    """A composed pattern: one or more age-20 records, strictly followed by a
    class-2 record, then (relaxed) an age-18 record, all within 60 seconds."""
    from ..operators.matcher import Pattern
    return (Pattern.begin("start", F.col("age") == 20).one_or_more()
            .next("middle", F.col("class_id") == F.lit("2"))
            .followed_by("end", F.col("age") == 18)
            .within(60))


def pattern_general(spark: SparkSession, base: str) -> DataFrame:
    """Matches and timeouts of a user-composed pattern per feed (see :func:`general_pattern`)."""
    from ..operators.matcher import match
    return match(member_records(spark, base), KEY, ARRIVAL, "clock", general_pattern())
