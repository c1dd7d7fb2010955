"""Dashboard selection semantics on hand-made daily model rows."""

from __future__ import annotations

import datetime as dt

from promptmeter.operators import reports
from promptmeter.sources.tables import type_model_daily

ROWS = [
    ("2026-02-03", "gpt.x-1", 10, 100, 0.5, 0.1),
    ("2026-02-03 00:00:00", "gpt.x-1", 12, None, 0.25, 0.2),
    ("2026-02-04", "ft:gpt.x-1:team", 5, 300, 1.0, 0.0),
    ("2026-02-05", "Model ", 1, 50, 0.0, 1.0),
    ("garbage", "gpt.x-1", 2, 10, 0.125, 0.5),
]
SCHEMA = ("day string, model string, requests bigint, p95_latency_ms bigint, "
          "total_cost_usd double, error_rate double")


def _gold(spark):
    return type_model_daily(spark.createDataFrame(ROWS, SCHEMA))


def test_day_is_typed_from_first_ten_characters(spark):
    days = [r.day for r in _gold(spark).collect()]
    assert days == [dt.date(2026, 2, 3), dt.date(2026, 2, 3), dt.date(2026, 2, 4),
                    dt.date(2026, 2, 5), None]


def test_model_selection(spark):
    gold = _gold(spark)
    assert reports.filter_models(gold).count() == 5
    assert reports.filter_models(gold, []).count() == 0
    assert reports.filter_models(gold, ["gpt.x-1"]).count() == 3
    assert reports.filter_models(gold, ["Model"]).count() == 0


def test_day_range_is_inclusive_and_drops_null_days(spark):
    gold = _gold(spark)
    assert reports.filter_days(gold).count() == 5
    assert reports.filter_days(gold, "2026-02-03", "2026-02-04").count() == 3
    assert reports.filter_days(gold, start=dt.date(2026, 2, 4)).count() == 2
    assert reports.filter_days(gold, end="2026-02-03").count() == 2


def test_kpis_on_empty_selection(spark):
    empty = reports.select_rows(_gold(spark), [])
    row = reports.dashboard_report(empty).collect()[0]
    assert (row.total_requests, row.total_cost_usd) == (0, 0.0)
    assert row.mean_p95_latency_ms is None and row.mean_error_rate_pct is None
    labels = reports.format_kpis(reports.dashboard_report(_gold(spark))).collect()[0]
    assert labels.total_cost_usd == "1.8750" and labels.mean_error_rate_pct == "36.00%"


def test_series_count_stale_rows(spark):
    gold = reports.select_rows(_gold(spark), ["gpt.x-1"], "2026-02-03", "2026-02-03")
    cost = reports.cost_series(gold).collect()
    latency = reports.latency_series(gold).collect()
    assert [(r.model, r.total_cost_usd) for r in cost] == [("gpt.x-1", 0.75)]
    assert [r.p95_latency_ms for r in latency] == [100.0]


def test_pivots_keep_gaps_null(spark):
    gold = reports.filter_days(_gold(spark), "2026-02-01", "2026-02-28")
    pivot = reports.cost_pivot(gold, ["gpt.x-1", "Model ", "ft:gpt.x-1:team"])
    assert pivot.columns == ["day", "Model ", "ft:gpt.x-1:team", "gpt.x-1"]
    first = pivot.collect()[0]
    assert first["gpt.x-1"] == 0.75 and first["Model "] is None


def test_latest_rows_and_stale_pairs(spark):
    latest = reports.latest_model_daily(_gold(spark), 3).collect()
    assert [(r.rank, r.day, r.model) for r in latest] == [
        (1, dt.date(2026, 2, 5), "Model "), (2, dt.date(2026, 2, 4), "ft:gpt.x-1:team"),
        (3, dt.date(2026, 2, 3), "gpt.x-1")]
    stale = reports.stale_rollup_rows(_gold(spark)).collect()
    assert [(r.day, r.model, r.copies, r.differ) for r in stale] == [
        (dt.date(2026, 2, 3), "gpt.x-1", 2, True)]
    assert [r.model for r in reports.list_models(_gold(spark)).collect()] == [
        "Model ", "ft:gpt.x-1:team", "gpt.x-1"]


def test_latency_pivot_values(spark):
    from promptmeter.operators.reports import latency_pivot
    gold = spark.createDataFrame(
        [("2024-01-01", "a", 1, 10, 0.1, 0.0), ("2024-01-01", "b", 1, 20, 0.1, 0.0),
         ("2024-01-02", "a", 1, 30, 0.1, 0.0), ("2024-01-02", "c", 1, 40, 0.1, 0.0)],
        "day string, model string, requests bigint, p95_latency_ms bigint, total_cost_usd double, "
        "error_rate double").selectExpr("to_date(day) day", "* except (day)")
    rows = latency_pivot(gold, ["a", "b"]).orderBy("day").collect()
    assert [(str(r["day"]), r["a"], r["b"]) for r in rows] == [
        ("2024-01-01", 10, 20), ("2024-01-02", 30, None)]
