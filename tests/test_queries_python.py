"""Jobs without reference SQL, checked against plain Python over whole
tables: exact round trips, brute-force counts and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from brute_force import classify, decode
from promptmeter.jobs import refresh, text, usage

FOLDERS = ["sf0.01", "odd"]


def _table(data_dir, folder, name, columns=None):
    return pq.read_table(f"{data_dir}/{folder}/{name}.parquet", columns=columns).to_pylist()


def _utc(ts):
    return ts.astimezone(dt.timezone.utc)


@pytest.mark.parametrize("folder", FOLDERS)
def test_redaction_of_documents(spark, data_dir, folder):
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
    digits = re.compile(r"\d{5,}")
    docs = {r["doc_id"]: r["text"] for r in _table(data_dir, folder, "documents", ["doc_id", "text"])}
    root = f"{data_dir}/{folder}"
    numbers = {r.doc_id: r.text for r in text.redact_numbers(spark, root).collect()}
    both = {r.doc_id: (r.text, r.changed) for r in text.redact_text(spark, root).collect()}
    for doc_id, original in docs.items():
        if original is None:
            assert numbers[doc_id] is None and both[doc_id] == (None, None)
            continue
        want = digits.sub("[REDACTED_NUMBER]", email.sub("[REDACTED_EMAIL]", original))
        assert both[doc_id] == (want, want != original)
        assert numbers[doc_id] == digits.sub("[REDACTED_NUMBER]", original)


@pytest.mark.parametrize("folder", FOLDERS)
def test_estimate_tokens(spark, data_dir, folder):
    prompts = _table(data_dir, folder, "prompt_log", ["prompt_id", "prompt"])
    want = Counter((r["prompt_id"], None if r["prompt"] is None else len(r["prompt"].split()),
                    None if r["prompt"] is None else len(r["prompt"].split()) * 13 // 10)
                   for r in prompts)
    got = Counter(tuple(r) for r in usage.estimate_tokens(spark, f"{data_dir}/{folder}").collect())
    assert got == want


def test_request_cost(spark, data_dir):
    from decimal import ROUND_HALF_UP, Decimal
    rows = _table(data_dir, "sf0.01", "response_log", ["prompt_id", "tokens_in", "tokens_out"])
    price = Decimal("0.003")
    want = Counter()
    for r in rows:
        cost = ((Decimal(r["tokens_in"] + r["tokens_out"]) / 1000 * price)
                .quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP))
        want[(r["prompt_id"], r["tokens_in"], r["tokens_out"], float(cost))] += 1
    got = usage.request_cost(spark, f"{data_dir}/sf0.01", price_per_1k="0.003").collect()
    assert Counter(tuple(r) for r in got) == want


def _exact_sessions(data_dir, folder):
    from promptmeter.jobs.sql import SESSIONS_SQL
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["prompt_log", "response_log"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{t}.parquet')")
    return con.execute(SESSIONS_SQL).fetchall()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximations_stay_within_their_bounds(spark, data_dir, folder):
    rows = _exact_sessions(data_dir, folder)
    users, latencies, requests = defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        key = (r[11], r[3])
        requests[key] += 1
        if r[1] is not None:
            users[key].add(r[1])
        if r[6] is not None:
            latencies[key].append(r[6])
    root = f"{data_dir}/{folder}"
    for r in usage.approx_distinct_users(spark, root).collect():
        exact = len(users[(r.day, r.model)])
        assert r.requests == requests[(r.day, r.model)]
        assert abs(r.users - exact) <= 0.05 * exact
    for r in usage.approx_p95_latency(spark, root).collect():
        values = sorted(latencies[(r.day, r.model)])
        assert r.requests == requests[(r.day, r.model)]
        if not values:
            assert r.p95_latency_ms is None
            continue
        target = math.ceil(0.95 * len(values) - 1e-9)
        slack = max(1, int(0.01 * len(values)))
        ranks = [i + 1 for i, v in enumerate(values) if v == r.p95_latency_ms]
        assert ranks and any(abs(rank - target) <= slack for rank in ranks)


def test_feed_to_gold_counts_every_accepted_row(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    gold = refresh.feed_to_gold(spark, root).collect()
    feed = _table(data_dir, "sf0.01", "telemetry_feed", ["topic", "value"])
    new_prompts = Counter()
    for r in feed:
        kind, fields = classify(r["topic"], r["value"])
        if kind == "prompt":
            new_prompts[fields["prompt_id"]] += 1
    assert sum(r.requests for r in gold) >= sum(new_prompts.values()) + len(
        _table(data_dir, "sf0.01", "prompt_log", ["prompt_id"]))


def test_approximations_on_a_large_group(spark):
    from pyspark.sql import functions as F
    from promptmeter.operators.metrics import approx_distinct_users, approx_p95_latency
    # One made-up group of 300,000 requests from 120,000 users; latency = id.
    rows = spark.range(300_000).select(
        F.lit(dt.date(2026, 2, 1)).alias("day"), F.lit("m").alias("model"),
        (F.col("id") % 120_000).cast("string").alias("user_id"),
        (F.col("id") + 1).alias("latency_ms"))
    users = approx_distinct_users(rows).collect()[0]
    assert users.requests == 300_000 and abs(users.users - 120_000) <= 0.05 * 120_000
    p95 = approx_p95_latency(rows).collect()[0]
    assert abs(p95.p95_latency_ms - 285_000) <= 3_000
