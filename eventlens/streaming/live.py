"""Monitors on live streams whose results don't depend on how the stream is cut into batches.

All of them take rows in the order of an arrival column, the *clock*, and
give the same results for one batch, for many, and after a restart:

* ``watch_orders`` puts a watermark on every row, from all rows that arrived
  before it.  What later batches need is the highest time so far and the last
  quarter of an hour of rows, which each batch saves beside its results.
* ``rising_stream`` and ``overheat_stream`` keep each sensor's state and
  timers in the state store.
* ``page_traffic_stream`` counts with two chained window aggregations, so
  that a page's requests are spread over its users.

Spark's watermark on the clock moves the timers and closes the windows.  It
stays a millisecond behind, because rows may share their time of arrival.
It needs rows to move; where all sources can fall silent, add the rows of
``with_ticks``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor, StatefulProcessorHandle

from ..functions.columns import parse_datetime, parse_whole_number
from ..operators import lateness, monitors
from ..sources.parsing import parse_order_events, read_sensor_lines

CLOCK_DELAY = "1 millisecond"


def with_ticks(rows: DataFrame, clock: str, ticks: DataFrame) -> DataFrame:
    """Add rows that hold a time only, such as those of Spark's ``rate`` source, so that the clock never stops."""
    return rows.unionByName(ticks.select(F.col(ticks.columns[0]).alias(clock)), allowMissingColumns=True)


# ------------------------------------------------------------------ unpaid orders

_ORDER_COLUMNS = ["order_id", "status", "event_time", "price", "received_at"]
_FOREVER = (1 << 63) - 1


def _decided(rows: DataFrame, timeout_seconds: int, after_us: int | None, until_us: int) -> DataFrame:
    """Creations of ``rows`` whose outcome became final when the watermark moved from ``after_us`` to ``until_us``."""
    found = monitors.order_timeouts(rows, "order_id", "event_time", F.col("status") == "1", F.col("status") == "2",
                                    timeout_seconds, ["received_at", "price"], ["status", "price"])
    final_at = F.unix_micros(F.coalesce("timeout_at", "event_time"))
    return found.where((final_at <= until_us) & (F.lit(True) if after_us is None else final_at > after_us)) \
        .select("order_id", "created_at", "outcome", "status", "event_time", "price", "timeout_at")


def _on_time(valid: DataFrame, top_us: int | None, delay_us: int) -> DataFrame:
    """Rows ahead of the watermark that the rows received strictly earlier had set."""
    ticks = valid.groupBy("received_at").agg(F.max(F.unix_micros("event_time")).alias("_top"))
    marks = lateness.max_prior(ticks, ["received_at"], F.col("_top"), name="_prior").select("received_at", "_prior")
    mark = F.greatest("_prior", F.lit(top_us).cast("bigint")) - delay_us
    return valid.join(marks, "received_at").where(mark.isNull() | (F.unix_micros("event_time") > mark)).select(_ORDER_COLUMNS)


def _save_orders(out_dir: str, batch_id: int, results: DataFrame) -> None:
    results = results.persist()  # both outputs come from one matching
    for outcome, name in (("paid", "paid"), ("timeout", "timeouts")):
        results.where(F.col("outcome") == outcome).write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
    results.unpersist()


def _order_step(spark: SparkSession, batch: DataFrame | None, out_dir: str, batch_id: int, timeout_seconds: int,
                delay_seconds: int) -> None:
    """Handle one batch, or with no batch the end of the input."""
    top = clock = None
    recent = waiting = None
    if batch_id:
        top, clock = spark.read.parquet(f"{out_dir}/_marks/batch_id={batch_id - 1}").first()
        recent = spark.read.parquet(f"{out_dir}/_recent/batch_id={batch_id - 1}")
        waiting = spark.read.parquet(f"{out_dir}/_waiting/batch_id={batch_id - 1}")
    if batch is None:
        rows, new_clock = waiting, _FOREVER
    else:
        rows = batch if waiting is None else waiting.unionByName(batch)
        newest = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        new_clock = max((c for c in (clock, newest) if c is not None), default=None)
    # rows of the newest arrival time wait, since more of them may come
    arrived = F.unix_micros("received_at") < F.lit(new_clock).cast("bigint")
    valid = parse_order_events(rows.where(arrived))[0].persist()
    delay_us, timeout_us = delay_seconds * 1_000_000, timeout_seconds * 1_000_000
    highest = valid.agg(F.max(F.unix_micros("event_time"))).first()[0]
    new_top = max((t for t in (top, highest) if t is not None), default=None)
    fresh = _on_time(valid, top, delay_us).where(F.col("status").isin("1", "2"))
    rows_now = (fresh if recent is None else recent.unionByName(fresh)).persist()
    before = None if top is None else top - delay_us
    if batch is None:
        _save_orders(out_dir, batch_id, _decided(rows_now, timeout_seconds, before, _FOREVER))
        rows_now.unpersist()
        valid.unpersist()
        return
    mark = -_FOREVER if new_top is None else new_top - delay_us
    _save_orders(out_dir, batch_id, _decided(rows_now, timeout_seconds, before, mark))
    rows_now.where(F.unix_micros("event_time") > mark - timeout_us if new_top is not None else F.lit(True)) \
        .write.mode("overwrite").parquet(f"{out_dir}/_recent/batch_id={batch_id}")
    rows_now.unpersist()
    valid.unpersist()
    rows.where(~arrived).write.mode("overwrite").parquet(f"{out_dir}/_waiting/batch_id={batch_id}")
    spark.createDataFrame([(new_top, new_clock)], "top_us long, clock_us long").coalesce(1) \
        .write.mode("overwrite").parquet(f"{out_dir}/_marks/batch_id={batch_id}")


def watch_orders(orders: DataFrame, out_dir: str, checkpoint: str, timeout_seconds: int = 900,
                 delay_seconds: int = 5) -> DataStreamWriter:
    """Write each created order's first payment, or its timeout, once the watermark makes it final.

    ``orders`` streams raw order rows by ``received_at``.  A row is late when
    its time is at or before the watermark: the highest time of all rows
    received strictly earlier, less ``delay_seconds``.  Late rows take no
    part, so what has been reported never changes.  Results go to
    ``<out_dir>/paid`` and ``<out_dir>/timeouts``; a batch that is run again
    replaces its own.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        _order_step(batch.sparkSession, batch, out_dir, batch_id, timeout_seconds, delay_seconds)

    return orders.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)


def close_orders(spark: SparkSession, out_dir: str, timeout_seconds: int = 900, delay_seconds: int = 5) -> None:
    """At the end of the input, report all creations that are still pending.

    If the stream goes on after all, its next batch takes the place of this report.
    """
    last = spark.read.parquet(f"{out_dir}/_marks").agg(F.max("batch_id")).first()[0]
    _order_step(spark, None, out_dir, last + 1, timeout_seconds, delay_seconds)


# ------------------------------------------------------------------ rising temperatures

def _frame(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    return pd.concat(list(rows), ignore_index=True).sort_values(order, kind="stable")


class RisingAlerts(StatefulProcessor):
    """Per sensor: the last temperature and the time of the armed timer."""

    def __init__(self, delay_us: int):
        self.delay_us = delay_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "temperature double, armed_us long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if key[0] is None:  # rows that only move the clock
            return
        before, armed = self.last.get() if self.last.exists() else (None, None)
        due = []
        frame = _frame(rows, ["clock_us", "partition_id", "message_offset"])
        for now, temperature in zip(frame["clock_us"].tolist(), frame["temperature"].tolist()):
            if armed is not None and armed <= now:
                due.append(armed)
                armed = None
            if before is None or temperature < before:
                armed = None
            elif temperature > before and armed is None:
                armed = now + self.delay_us
            before = temperature
        self.last.update((before, armed))
        if armed is not None:
            self.handle.registerTimer(math.ceil(armed / 1000))
        yield self._alerts(key, due)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        before, armed = self.last.get()
        if armed is not None and armed <= expiredTimerInfo.getExpiryTimeInMs() * 1000:  # else it was disarmed since
            self.last.update((before, None))
            yield self._alerts(key, [armed])

    @staticmethod
    def _alerts(key, due: list[int]) -> pd.DataFrame:
        return pd.DataFrame({"sensor_id": pd.Series([key[0]] * len(due), dtype=object), "alert_us": pd.Series(due, dtype="int64")})

    def close(self) -> None:
        pass


def rising_stream(messages: DataFrame, delay_seconds: float = 10) -> DataFrame:
    """``sensor_id, alert_at`` when a temperature has kept rising for ``delay_seconds``, on a stream of raw topic messages.

    A rise arms a timer unless one is armed; a fall disarms it.  Every
    message moves the clock, also one that doesn't parse.
    """
    lines = read_sensor_lines(messages.withWatermark("received_at", CLOCK_DELAY))
    rows = lines.select(F.when(F.col("reason").isNull(), F.col("sensor_id")).alias("sensor_id"), "temperature", "received_at",
                        F.unix_micros("received_at").alias("clock_us"), "partition_id", "message_offset")
    alerts = rows.groupBy("sensor_id").transformWithStateInPandas(
        statefulProcessor=RisingAlerts(round(delay_seconds * 1e6)), outputStructType="sensor_id string, alert_us long",
        outputMode="Append", timeMode="EventTime")
    return alerts.select("sensor_id", F.timestamp_micros("alert_us").alias("alert_at"))


# ------------------------------------------------------------------ overheating sensors

_READING = "time_us long, clock_us long, device_mac string, temperature string, reading_time string, dampness string, pressure string"
_READING_COLUMNS = [field.split()[0] for field in _READING.split(", ")]


def _without_nan(row: tuple) -> tuple:
    """``row`` with None for what pandas shows as NaN."""
    return tuple(None if value != value else value for value in row)


class OverheatRuns(StatefulProcessor):
    """Per sensor: its own watermark, the readings of its newest arrival time, and its last hot readings.

    Cool readings only move the watermark.  No run waits for them, so they
    set no timer and stay until the sensor's next reading.
    """

    def __init__(self, threshold: int, span_us: int, min_count: int):
        self.threshold, self.span_us, self.min_count = threshold, span_us, min_count

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.top = handle.getValueState("top", "time_us long")
        self.waiting = handle.getListState("waiting", _READING)
        self.hot = handle.getListState("hot", _READING)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        frame = _frame(rows, ["clock_us"])
        yield from self._handle(key, list(zip(*(frame[c].tolist() for c in _READING_COLUMNS))), None)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._handle(key, [], expiredTimerInfo.getExpiryTimeInMs() * 1000)

    def _is_hot(self, row: tuple) -> bool:
        return isinstance(row[3], str) and int(row[3]) >= self.threshold

    def _handle(self, key, new: list[tuple], clock_us: int | None) -> Iterator[pd.DataFrame]:
        """Readings that arrived together are handled once the clock has passed them, since more may come."""
        before = self.top.get()
        top = before[0] if before else None
        waiting = list(self.waiting.get())
        out: list[tuple] = []
        for row in new:
            if waiting and row[1] > waiting[0][1]:
                top = self._arrived(key, waiting, top, out)
                waiting = []
            waiting.append(row)
        if waiting and clock_us is not None and waiting[0][1] < clock_us:
            top = self._arrived(key, waiting, top, out)
            waiting = []
        if top is not None:
            self.top.update((top,))
        self.waiting.put([_without_nan(row) for row in waiting]) if waiting else self.waiting.clear()
        if new and any(map(self._is_hot, waiting)):
            self.handle.registerTimer(waiting[0][1] // 1000 + 1)
        if out:
            yield pd.DataFrame(out, columns=["sensor_mac", "first_us", "last_us", "n_readings", "device_mac", "readings"])

    def _arrived(self, key, together: list[tuple], top: int | None, out: list[tuple]) -> int:
        """Add the hot ones of the readings that arrived together, with one run for each start that a new one can end; returns the new watermark."""
        on_time = {_without_nan(row) for row in together if self._is_hot(row) and (top is None or row[0] >= top)}
        if on_time:
            hot = list(self.hot.get())
            for row in sorted(on_time, key=lambda r: (r[0], r[2] is not None, r[2] or "", r[3].strip(" "), r[5] or "", r[6] or "")):
                hot = [r for r in hot if row[0] - r[0] < self.span_us] + [row]
                for start in range(len(hot) - self.min_count + 1):
                    run = hot[start:]
                    out.append((key[0], run[0][0], row[0], len(run), row[2], {r[4]: r[3].strip(" ") for r in run}))
            self.hot.put(hot)
        latest = max(row[0] for row in together)
        return latest if top is None else max(top, latest)

    def close(self) -> None:
        pass


def overheat_stream(raw: DataFrame, threshold: int = 40, span_seconds: int = 180, min_count: int = 3) -> DataFrame:
    """Runs of hot readings per sensor, on a stream of raw device rows by ``received_at``.

    Each sensor has a watermark of its own: a reading that is older than one
    received strictly earlier takes no part.  Exact repeats count once.
    """
    whole = parse_whole_number("temperature").try_cast("int")
    valid: Column = parse_datetime("reading_time").isNotNull() & whole.isNotNull()
    texts = ["device_mac", "temperature", "reading_time", "dampness", "pressure"]  # only those of hot readings are ever reported
    # a null here would turn the times of other rows in its batch into floats, which the state doesn't take
    time_us = F.coalesce(F.unix_micros(parse_datetime("reading_time")), F.lit(0)).alias("time_us")
    rows = raw.withWatermark("received_at", CLOCK_DELAY).select(
        F.when(valid, F.col("sensor_mac")).alias("sensor_mac"), "received_at", time_us,
        F.unix_micros("received_at").alias("clock_us"), *[F.when(whole >= threshold, F.col(c)).alias(c) for c in texts])
    runs = rows.groupBy("sensor_mac").transformWithStateInPandas(
        statefulProcessor=OverheatRuns(threshold, span_seconds * 1_000_000, min_count),
        outputStructType="sensor_mac string, first_us long, last_us long, n_readings long, device_mac string, readings map<string, string>",
        outputMode="Append", timeMode="EventTime")
    return runs.select("sensor_mac", F.timestamp_micros("first_us").alias("first_time"), F.timestamp_micros("last_us").alias("last_time"),
                       "n_readings", "device_mac", "readings")


# ------------------------------------------------------------------ page traffic

def page_traffic_stream(logins: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Requests and distinct users per page and window of arrival time, once the clock has passed the window's end.

    A page is the address up to its first question mark.  Exact repeats count
    once, and a missing name is no user.
    """
    rows = logins.withWatermark("received_at", CLOCK_DELAY).dropDuplicates(logins.columns)
    page = F.substring_index("operate_url", "?", 1).alias("page")
    by_user = rows.groupBy(F.window("received_at", size).alias("w"), page, "username").agg(F.count("operate_url").alias("n"))
    by_page = by_user.groupBy(F.window("w", size).alias("w"), "page").agg(F.sum("n").alias("n_requests"), F.count("username").alias("n_users"))
    # a test on the sum isn't pushed below the watermark, which rows without an address must reach
    return by_page.where("n_requests > 0").select("page", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                                  "n_requests", "n_users")
