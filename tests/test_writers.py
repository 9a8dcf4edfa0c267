"""Jobs that deliver several outputs write them where and how they promise."""

from __future__ import annotations

import os
import tempfile

from eventlens.plans import lateness, monitors, patterns, routing, text
from eventlens.sources import connectors


def _dirs(path):
    return sorted(d for d in os.listdir(path) if not d.startswith((".", "_")))


def test_labelled_and_quarantine_outputs(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="writers-")
    lateness.write_allowed_lateness(spark, base, f"{out}/lateness")
    assert set(_dirs(f"{out}/lateness")) <= {"label=on_time", "label=late", "label=too_late"}
    assert "label=on_time" in _dirs(f"{out}/lateness")
    routing.write_member_age_routing(spark, base, f"{out}/ages")
    assert _dirs(f"{out}/ages") == ["branch=even", "branch=odd"]
    monitors.write_order_payment_timeout(spark, base, f"{out}/orders")
    assert set(_dirs(f"{out}/orders/results")) <= {"outcome=paid", "outcome=timeout"}
    assert spark.read.parquet(f"{out}/orders/quarantine").columns[-1] == "reason"
    monitors.write_device_readings_clean(spark, base, f"{out}/devices")
    clean = spark.read.parquet(f"{out}/devices/clean")
    assert clean.count() == monitors.device_readings_clean(spark, base).count()
    assert spark.read.parquet(f"{out}/devices/quarantine").where("reason IS NULL").count() == 0
    monitors.write_sensor_message_ingest(spark, base, f"{out}/sensors")
    q = spark.read.parquet(f"{out}/sensors/quarantine")
    assert q.columns == ["topic", "partition_id", "message_offset", "value", "reason"]
    outs = patterns.pattern_within_outputs(spark, base)
    assert set(outs) == {"match", "timeout"}


def test_layout_writes_buckets(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="layout-")
    routing.write_layout(routing.layout_by_key(spark, base), f"{out}/by_key")
    parts = _dirs(f"{out}/by_key")
    assert parts and all(p.startswith("bucket=") for p in parts)
    routing.write_layout(routing.layout_custom_parity(spark, base), f"{out}/parity", 2)
    assert _dirs(f"{out}/parity") == ["bucket=0", "bucket=1"]


def test_upsert_job_is_idempotent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "counts")
    text.run_word_count_upsert(spark, base, path)
    first = sorted(tuple(r) for r in connectors.read_upsert_table(spark, path).collect())
    text.run_word_count_upsert(spark, base, path)
    again = sorted(tuple(r) for r in connectors.read_upsert_table(spark, path).collect())
    assert first == again == sorted(tuple(r) for r in text.word_count_upsert(spark, base).collect())


def test_index_and_hash_delivery(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="deliver-")
    text.send_line_length_index(spark, base, connectors.FileTransport(f"{folder}/index"))
    text.send_line_length_latest(spark, base, connectors.FileTransport(f"{folder}/hash"))
    bulk = "".join(open(os.path.join(f"{folder}/index", f)).read() for f in os.listdir(f"{folder}/index"))
    n_lines = spark.read.parquet(os.path.join(base, "text_lines.parquet")).count()
    assert bulk.count('"_index":"data_length"') == n_lines
    cmds = "".join(open(os.path.join(f"{folder}/hash", f), newline="").read() for f in os.listdir(f"{folder}/hash"))
    assert cmds.count("HSET") == text.line_length_latest(spark, base).count()


def test_small_upserts_leave_the_bulk_of_a_table_alone(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="upsert-"), "table")
    content, bulk = {}, None
    for i in range(8):
        rows = {k: i for k in (range(200) if i == 0 else range(i * 9, i * 9 + 12))}
        content |= rows
        connectors.upsert_table(spark.createDataFrame([*rows.items()], "k long, v long"), path, "k")
        parts = set(os.listdir(path)) - {"_versions"}
        bulk = bulk or parts
        assert bulk <= parts
        assert {r.k: r.v for r in connectors.read_upsert_table(spark, path).collect()} == content
    version, parts = connectors._newest_version(spark, path)
    assert version == 8 and len(parts) <= 5 and parts[0][1] == 200
