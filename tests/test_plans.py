"""Plan shape: native jobs stay in the JVM and never pair all rows."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from eventlens.plans import firing, joins, lateness, monitors, patterns, state, text, windows

NATIVE = [windows.tumbling_event_latest, windows.sliding_clock_members, windows.session_event_count,
          windows.count_sliding_min, state.state_latest_value, state.state_ttl_history,
          lateness.watermark_bounded, lateness.allowed_lateness_windows, firing.fire_periodic_event,
          firing.evict_delta, joins.interval_join_by_name, joins.student_class_asof,
          patterns.pattern_followed_by_any, patterns.pattern_one_or_more, patterns.pattern_until,
          monitors.order_payment_timeout, monitors.device_overheat_alert, monitors.login_ip_change_pattern,
          text.word_count_running]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", NATIVE, ids=[j.__name__ for j in NATIVE])
def test_native_plans(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(n in plan for n in PYTHON_NODES), plan
    assert not any(n in plan for n in PAIRING_NODES), plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(lateness.watermark_bounded(spark, os.path.join(data_dir, "sf0.001")))
    read = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema")]
    assert read and all("name" not in ln for ln in read)


def test_filters_reach_the_scan(spark, data_dir):
    from eventlens.plans import routing
    plan = _plan(routing.process_stamp_filter(spark, os.path.join(data_dir, "sf0.001")))
    pushed = [ln for ln in plan.splitlines() if ln.startswith("PushedFilters")]
    assert pushed and "GreaterThan(id,10)" in pushed[0]
