"""Ingest contracts: hand-made cases and a record-by-record check of whole
feed tables against a plain-Python statement of the rules."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from brute_force import classify
from promptmeter.operators.contracts import classify_feed, ingest_counts
from promptmeter.schemas import FEED
from promptmeter.sources.tables import read_feed

PROMPT = {"event_type": "prompt", "ts": "2024-01-01T10:00:00.123456+00:00", "prompt_id": "p1",
          "user_id": "u1", "team": "growth", "model": "a.1", "prompt": "hi a@b.co 123456",
          "prompt_hash": "0123456789abcdef"}
RESPONSE = {"event_type": "response", "ts": "2024-01-01T10:00:01.000000+00:00", "prompt_id": "p1",
            "user_id": "u1", "team": "growth", "model": "a.1", "latency_ms": 100, "tokens_in": 7,
            "tokens_out": 20, "total_cost_usd": 0.001, "http_status": 200,
            "flags": {"toxicity": False, "prompt_injection": False, "pii_leak": False}}


def _changed(base: dict, **changes) -> bytes:
    event = dict(base)
    for key, value in changes.items():
        if value is _DROP:
            event.pop(key, None)
        else:
            event[key] = value
    return json.dumps(event).encode()


_DROP = object()

# Each case changes one thing in a valid event: (topic, value, expected kind).
# All events, including the deliberately broken ones, are made up for the test.
CASES = [
    ("llm.prompts", _changed(PROMPT), "prompt"),
    ("llm.prompts", _changed(PROMPT, prompt=_DROP), "prompt"),
    ("llm.prompts", _changed(PROMPT, prompt=None), "reject"),
    ("llm.prompts", _changed(PROMPT, prompt=5), "reject"),
    ("llm.prompts", _changed(PROMPT, team=_DROP), "reject"),
    ("llm.prompts", _changed(PROMPT, team=None), "reject"),
    ("llm.prompts", _changed(PROMPT, event_type="prompt_v2"), "prompt"),
    ("llm.prompts", _changed(PROMPT, event_type="Prompt"), "reject"),
    ("llm.prompts", _changed(PROMPT, user_id=42), "reject"),
    ("llm.prompts", _changed(RESPONSE), "reject"),
    ("llm.prompts", _changed(PROMPT, region="eu"), "prompt"),
    ("llm.prompts", _changed(PROMPT, ts="nope"), "prompt"),
    ("llm.responses", _changed(RESPONSE), "response"),
    ("llm.responses", _changed(RESPONSE, latency_ms="7"), "response"),
    ("llm.responses", _changed(RESPONSE, latency_ms=7.0), "response"),
    ("llm.responses", _changed(RESPONSE, latency_ms=True), "response"),
    ("llm.responses", _changed(RESPONSE, latency_ms=7.5), "reject"),
    ("llm.responses", _changed(RESPONSE, latency_ms="slow"), "reject"),
    ("llm.responses", _changed(RESPONSE, latency_ms=-1), "response"),
    ("llm.responses", _changed(RESPONSE, flags={}), "response"),
    ("llm.responses", _changed(RESPONSE, flags={"scores": {"toxicity": 0.12, "pii": 0.0}}), "response"),
    ("llm.responses", _changed(RESPONSE, flags=[]), "reject"),
    ("llm.responses", _changed(RESPONSE, total_cost_usd="0.1"), "reject"),
    ("llm.responses", _changed(RESPONSE, http_status=None), "reject"),
    ("llm.other", _changed(RESPONSE), "response"),
    ("llm.prompts", b'{"event_type": "prompt", "team": "a", "team": "b"}', "reject"),
    ("llm.prompts", _changed(PROMPT)[:-5], "reject"),
    ("llm.prompts", b"\xff\xfe" + _changed(PROMPT), "reject"),
    ("llm.prompts", b"[1]", "reject"),
    ("llm.prompts", _changed(PROMPT) + b" trailing", "reject"),
    ("llm.responses", b"", "reject"),
]


def _feed(spark, records):
    rows = [(None, value, topic, 0, offset, None, 0) for offset, (topic, value) in enumerate(records)]
    return spark.createDataFrame(rows, FEED)


def test_contract_cases(spark):
    feed = _feed(spark, [(t, v) for t, v, _ in CASES])
    got = classify_feed(feed).orderBy("offset").collect()
    assert [r.kind for r in got] == [kind for _, _, kind in CASES]
    for row in got:
        if row.kind == "reject":
            assert row.reasons and row.payload is not None
        else:
            assert row.reasons is None


def test_values_are_coerced_and_rendered(spark):
    feed = _feed(spark, [(t, v) for t, v, _ in CASES])
    rows = {r.offset: r for r in classify_feed(feed).collect()}
    assert rows[0].prompt == "hi [REDACTED_EMAIL] [REDACTED_NUMBER]"
    assert rows[0].raw_prompt == "hi a@b.co 123456"
    assert rows[1].prompt == "" and rows[1].extra is None
    assert rows[10].extra == {"region": "eu"}
    assert [rows[i].latency_ms for i in (13, 14, 15, 18)] == [7, 7, 1, -1]
    assert rows[12].flags == {"toxicity": "false", "prompt_injection": "false", "pii_leak": "false"}
    assert rows[19].flags == {}
    assert rows[20].flags == {"scores": '{"toxicity":0.12,"pii":0.0}'}
    assert rows[11].ts == "nope"


def test_a_missing_value_is_rejected(spark):
    row = classify_feed(_feed(spark, [("llm.prompts", None), ("llm.responses", None)])).collect()
    assert [r.kind for r in row] == ["reject", "reject"]
    assert all(r.reasons == ["value is missing"] for r in row)


def test_reject_payload_is_redacted_text(spark):
    # Made-up address and number, for the test only.
    value = b'\xff{"prompt": "call me at jo@example.org or 5551234567"'
    row = classify_feed(_feed(spark, [("llm.prompts", value)])).collect()[0]
    assert row.kind == "reject"
    assert row.payload == '�{"prompt": "call me at [REDACTED_EMAIL] or [REDACTED_NUMBER]"'
    assert "value is not valid UTF-8" in row.reasons


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_feed_matches_plain_python_rules(spark, data_dir, folder):
    feed = read_feed(spark, f"{data_dir}/{folder}")
    records = feed.select("topic", "partition", "offset", "value").collect()
    expected = Counter()
    expected_rows = Counter()
    for r in records:
        kind, fields = classify(r.topic, bytes(r.value))
        expected[(r.topic, r.partition, r.offset, kind)] += 1
        if kind == "prompt":
            expected_rows[(kind, r.offset, fields["prompt_id"], fields["prompt"],
                           fields["prompt_hash"], json.dumps(fields["extra"], sort_keys=True))] += 1
        elif kind == "response":
            expected_rows[(kind, r.offset, fields["prompt_id"], fields["latency_ms"],
                           fields["http_status"], fields["total_cost_usd"],
                           json.dumps(fields["flags"], sort_keys=True),
                           json.dumps(fields["extra"], sort_keys=True))] += 1
    got_rows = classify_feed(feed).collect()
    got = Counter((r.topic, r.partition, r.offset, r.kind) for r in got_rows)
    assert got == expected
    actual_rows = Counter()
    for r in got_rows:
        if r.kind == "prompt":
            actual_rows[(r.kind, r.offset, r.prompt_id, r.prompt, r.prompt_hash,
                         json.dumps(r.extra, sort_keys=True))] += 1
        elif r.kind == "response":
            actual_rows[(r.kind, r.offset, r.prompt_id, r.latency_ms, r.http_status,
                         r.total_cost_usd, json.dumps(r.flags, sort_keys=True),
                         json.dumps(r.extra, sort_keys=True))] += 1
    assert actual_rows == expected_rows


def test_accepted_plus_rejected_equals_received(spark, data_dir):
    counts = ingest_counts(classify_feed(read_feed(spark, f"{data_dir}/sf0.01"))).collect()
    assert counts and all(r.received == r.accepted + r.rejected for r in counts)
    total = read_feed(spark, f"{data_dir}/sf0.01").count()
    assert sum(r.received for r in counts) == total
