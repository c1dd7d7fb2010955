"""Physical plans: everything stays in the JVM, scans read only what they
need, and day ranges prune partitions."""

from __future__ import annotations

import contextlib
import io

import pytest

from promptmeter.jobs import refresh, reports, usage
from promptmeter.operators import reports as report_ops
from promptmeter.plans.refresh import refresh_tables
from promptmeter.sources.landed import read_model_daily

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    usage.team_daily_cost, usage.top_users_by_cost, usage.hourly_requests,
    usage.safety_flag_rates, usage.repeated_prompts, usage.arrival_lag, usage.estimate_tokens,
    
    reports.dashboard_report, reports.latest_model_daily,
])
def test_no_python_evaluation(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_join_scans_skip_prompt_text_and_flags(spark, data_dir):
    plan = _plan(refresh.sessions_of(spark, f"{data_dir}/sf0.001"))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    # Each table is scanned once; the hot ids come from a stored checkpoint.
    assert len(schemas) == 2
    assert all("prompt:" not in s and "flags" not in s and "extra" not in s for s in schemas)
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan


def test_day_range_prunes_partitions_and_model_is_pushed(spark, data_dir, run_dir):
    prompts_root = f"{data_dir}/sf0.001"
    refresh_tables(spark, usage.read_prompt_log(spark, prompts_root),
                   usage.read_response_log(spark, prompts_root), run_dir)
    selected = report_ops.select_rows(read_model_daily(spark, run_dir), ["m.1"],
                                      "2026-02-03", "2026-02-05")
    plan = _plan(report_ops.dashboard_report(selected))
    assert "PartitionFilters: [isnotnull(day" in plan
    assert "PushedFilters: [IsNotNull(model), EqualTo(model,m.1)]" in plan or \
        "In(model, [m.1])" in plan


def test_top_k_reports_do_not_sort_everything(spark, data_dir):
    plan = _plan(usage.top_users_by_cost(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
