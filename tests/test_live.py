"""Live monitors give the same rows for one batch, for many, and after a restart."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from eventlens.operators.timers import rising_alerts
from eventlens.streaming import live

from .conftest import at

ORDERS = "order_id string, status string, order_create_time string, price double, received_at timestamp"
READINGS = ("sensor_mac string, device_mac string, temperature string, dampness string, pressure string, "
            "reading_time string, received_at timestamp")
MESSAGES = "topic string, partition_id int, message_offset long, value string, received_at timestamp"
LOGINS = "ip string, username string, operate_url string, login_time string, received_at timestamp"


def text(seconds):
    return f"{at(seconds):%Y-%m-%d %H:%M:%S}"


def cut(rows, parts):
    """Rows in order of arrival, cut anywhere, also between rows that arrived together."""
    return [rows[i * len(rows) // parts : (i + 1) * len(rows) // parts] for i in range(parts)]


def orders_by_hand(rows):
    rows = sorted(set(rows), key=lambda r: r[4])
    times = {text(s): s for s in range(-100, 5000)}
    on_time = []
    for row in rows:
        top = max((times[r[2]] for r in rows if r[4] < row[4] and r[2] in times), default=None)
        if row[2] in times and (top is None or times[row[2]] > top - 5):
            on_time.append(row)
    out = []
    for order, status, time, price, _ in on_time:
        if status == "1":
            paid = [(times[r[2]], r[4], r[3] is not None, r[3] or 0) for r in on_time
                    if r[0] == order and r[1] == "2" and times[time] <= times[r[2]] < times[time] + 900]
            out.append((order, at(times[time]), "paid", at(min(paid)[0]), min(paid)[3]) if paid
                       else (order, at(times[time]), "timeout", at(times[time]), price))
    return sorted(out)


def overheat_by_hand(rows):
    by_sensor = {}
    for row in sorted({r for r in rows if r[5] != "bad"}, key=lambda r: r[6]):
        by_sensor.setdefault(row[0], []).append(row)
    out = []
    for sensor, own in by_sensor.items():
        hot = sorted((r[5], r[6], r[1] is not None, r[1] or "", r[2].strip()) for r in own if r[2].strip().isdigit() and int(r[2]) >= 40
                     and all(o[5] <= r[5] for o in own if o[6] < r[6] and o[2].strip().isdigit()))
        seconds = {text(s): s for s in range(-500, 5000)}
        for i in range(len(hot)):
            for j in range(i + 2, len(hot)):
                if seconds[hot[j][0]] - seconds[hot[i][0]] < 180:
                    run = hot[i : j + 1]
                    out.append((sensor, hot[i][0], hot[j][0], len(run), hot[j][3] or None, str(sorted({r[0]: r[4] for r in run}.items()))))
    return sorted(out, key=str)


class Kept:
    """State of one sensor, in memory."""

    def __init__(self):
        self.value = ()

    def get(self):
        return self.value

    def put(self, value):
        self.value = value

    update = put

    def clear(self):
        self.value = ()


def test_only_hot_readings_set_timers():
    job, timers = live.OverheatRuns(40, 180_000_000, 2), []
    job.handle = SimpleNamespace(registerTimer=timers.append)
    job.top, job.waiting, job.hot = Kept(), Kept(), Kept()

    def alerts(*readings):
        rows = [(1_000_000 * time, 1_000_000 * clock, None, heat, heat and str(time), None, None) for time, clock, heat in readings]
        return [tuple(r[1:4]) for frame in job.handleInputRows(("s",), iter([pd.DataFrame(rows, columns=live._READING_COLUMNS)]), None)
                for r in frame.itertuples(index=False)]

    assert alerts((1, 1, None), (5, 2, None), (4, 3, None)) == timers == []
    assert alerts((4, 3, "50"), (5, 4, "50"), (6, 5, "50"), (7, 6, None)) == [(5_000_000, 6_000_000, 2)]  # the first is late
    assert timers == []
    assert alerts((8, 7, "50")) == [] and timers == [7001]


def test_cool_readings_come_without_texts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(GroupedData, "transformWithStateInPandas", lambda grouped, **_: seen.append(grouped._df) or spark.createDataFrame(
        [], "sensor_mac string, first_us long, last_us long, n_readings long, device_mac string, readings map<string, string>"))
    rows = [("s", "d", heat, "1", "2", text(0), at(0)) for heat in (" 40", "39", "x", None)]
    live.overheat_stream(spark.createDataFrame(rows, READINGS))
    assert [tuple(r) for r in seen[0].select("sensor_mac", *live._READING_COLUMNS[2:]).collect()] == [
        ("s", "d", " 40", text(0), "1", "2"), ("s", *[None] * 5), *[(None,) * 6] * 2]



def test_results_of_a_batch_are_worked_out_once_for_both_outputs(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def outcome(number):
        calls.add(1)
        return "paid" if number % 2 else "timeout"

    live._save_orders(str(tmp_path), 0, spark.range(10).select("id", outcome("id").alias("outcome")))
    assert calls.value == 10
    assert spark.read.parquet(f"{tmp_path}/paid").count() == spark.read.parquet(f"{tmp_path}/timeouts").count() == 5
