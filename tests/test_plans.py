"""Physical plans: built-in jobs stay in the JVM and never funnel raw rows into one task."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from eventide.plans import sensors, text, topics

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

BUILT_IN = [
    sensors.parse_readings,
    sensors.reading_status,
    sensors.allowed_lateness,
    sensors.window_min_by,
    sensors.rolling_sum,
    sensors.lateness_report,
    text.word_count,
    text.count_window,
    text.keyed_running_count,
    text.partition_running_count,
    text.tumbling_sum,
    text.keep_last,
    topics.topic_resume,
]


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def single_partition_inputs(plan: str) -> list[str]:
    """Input column lists of every exchange into a single partition."""
    inputs = []
    for section in re.split(r"\n\(\d+\) ", plan):
        if section.startswith("Exchange") and "SinglePartition" in section:
            match = re.search(r"Input \[\d+\]: \[([^\]]*)\]", section)
            inputs.append(match.group(1) if match else "")
    return inputs


@pytest.mark.parametrize("query", BUILT_IN, ids=[q.__name__ for q in BUILT_IN])
def test_no_python_and_no_single_task_over_rows(spark, odd, query):
    plan = formatted_plan(query(spark, odd))
    assert not any(node in plan for node in PYTHON_NODES), plan
    for columns in single_partition_inputs(plan):
        names = {c.split("#")[0].strip() for c in columns.split(",")}
        # Only the per-block totals (at most one row per block) may meet in one task.
        assert names <= {"_seq_block", "_block_total"}, columns


def test_scan_prunes_columns_and_pushes_filters(spark, odd):
    plan = formatted_plan(topics.topic_sensor_window_min(spark, odd))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,sensor-readings)]" in plan
    assert "ReadSchema: struct<topic:string,part_no:int,log_offset:bigint,msg_value:binary>" in plan


def test_first_and_late_firings_share_the_on_time_minima(spark, odd):
    fired = sensors.allowed_lateness(spark, odd)
    fired.collect()
    assert "ReusedExchange" in formatted_plan(fired).split("Initial Plan")[0]


def test_arrival_order_is_cut_once_for_statuses_and_firings(spark, odd, monkeypatch):
    cuts, plan_blocks = [], sensors.plan_blocks
    monkeypatch.setattr(sensors, "plan_blocks", lambda *args, **kwargs: cuts.append(args) or plan_blocks(*args, **kwargs))
    sensors.allowed_lateness(spark, odd)
    assert len(cuts) == 1
