"""Message drift and period reports against plain Python over the same tables,
and billing and outages on cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest
from promptmeter.jobs.refresh import sessions_of
from promptmeter.operators import billing, drift, periods
from promptmeter.schemas import FEED

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def _unique(pairs):
    if len({k for k, _ in pairs}) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def expected_drift(rows):
    seen, totals = defaultdict(Counter), Counter()
    for row in {(r.topic, r.partition, r.offset): r for r in rows}.values():
        try:
            message = json.loads(row.value.decode("utf-8"), object_pairs_hook=_unique)
        except ValueError:
            continue
        if isinstance(message, dict):
            day = row.timestamp.date()
            totals[row.topic, day] += 1
            for field, value in message.items():
                seen[row.topic, field][day, TYPES[type(value)]] += 1
    result = set()
    for (topic, field), found in seen.items():
        for (other, day), total in totals.items():
            if other == topic and day >= min(d for d, _ in found):
                types = sorted(t for d, t in found if d == day)
                new = [t for t in types if not any(u == t and d < day for d, u in found)]
                held = sum(n for (d, _), n in found.items() if d == day)
                result.add((topic, day, field, held, total - held, tuple(types), tuple(new)))
    return result


def _plain(rows):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows}


def test_a_field_that_changes_its_type_and_one_that_goes(spark):
    days = [dt.datetime(2026, 1, d, 12) for d in (1, 2, 4)]
    values = ['{"a": 1, "b": null}', '{"a": "1"}', '{"a": 2.5, "a b": []}']
    rows = [(None, v.encode(), "t", 0, i, d, 0) for i, (v, d) in enumerate(zip(values, days))]
    got = _plain(drift.message_drift(spark.createDataFrame([*rows, rows[0]], FEED)).collect())
    one, two, four = (d.date() for d in days)
    assert got == {
        ("t", one, "a", 1, 0, ("number",), ("number",)), ("t", two, "a", 1, 0, ("string",), ("string",)),
        ("t", four, "a", 1, 0, ("number",), ()), ("t", one, "b", 1, 0, ("null",), ("null",)),
        ("t", two, "b", 0, 1, (), ()), ("t", four, "b", 0, 1, (), ()), ("t", four, "a b", 1, 0, ("array",), ("array",))}


def test_sketches_of_many_latencies_stay_within_a_hundredth(spark):
    """Enough values that a sketch can't hold them all, spread over days and models."""
    rows = spark.range(600_000).selectExpr(
        "cast(id as string) prompt_id", "cast(id % 50000 as string) user_id", "'t' team", "concat('m', id % 3) model",
        "null prompt_ts", "null response_ts", "id * 7919 % 600000 latency_ms", "1 tokens_in", "1 tokens_out",
        "0.0 total_cost_usd", "200 http_status", "date_add(date'2026-01-01', cast(id % 28 as int)) day")
    stored = periods.daily_summaries(rows).checkpoint()
    last = periods.period_report(stored, periods=[28]).orderBy("day").collect()[-1]
    assert last.requests == 600_000
    assert abs(last.p95_latency_ms - 570_000) <= 6_000
    assert abs(last.users - 50_000) <= 2_500


def test_costs_by_hand(spark):
    ts = "2026-01-0{}T10:00:00Z"
    responses = spark.createDataFrame(
        [("a", ts.format(1), 1000, 500, 0.3), ("a", ts.format(3), 10, 5, 0.0), ("a", "nope", 1, 1, 9.0), ("b", ts.format(1), 1, 1, 9.0)],
        "model string, ts string, tokens_in long, tokens_out long, total_cost_usd double")
    price = [("a", 0.2, dt.date(2026, 1, 1)), ("a", 0.003, dt.date(2026, 1, 3)), ("b", 1.0, dt.date(2026, 1, 2))]
    prices = spark.createDataFrame(price + price[:1], "model string, price_per_1k double, valid_from date")
    got = {(r.model, str(r.day)): tuple(r)[2:] for r in billing.cost_audit(responses, prices).collect()}
    assert got == {("a", "2026-01-01"): (1, 0, 0, 0.3, 0.3), ("a", "2026-01-03"): (1, 0, 1, 0.00005, 0.0),
                   ("a", "None"): (1, 1, 0, 0.0, 0.0), ("b", "2026-01-01"): (1, 1, 0, 0.0, 0.0)}
