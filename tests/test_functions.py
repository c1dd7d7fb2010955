"""Scalar functions on hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from promptmeter.functions import (
    count_words, estimate_tokens, format_event_time, parse_event_time, prompt_fingerprint,
    redact_emails, redact_numbers, redact_text, request_cost, truncate_to_utc_hour, utc_date,
    utc_hour_of_day)
from promptmeter.operators.metrics import p95_latency

# Addresses and numbers below are made up for the test.
REDACTION_CASES = [
    ("mail a.b+c@x-y.example.org.", "mail [REDACTED_EMAIL]."),
    ("user123456@example.com", "[REDACTED_EMAIL]"),
    ("pin 1234 id 12345", "pin 1234 id [REDACTED_NUMBER]"),
    ("ab123456cd", "ab[REDACTED_NUMBER]cd"),
    ("3.141592", "3.[REDACTED_NUMBER]"),
    ("n ١٢٣٤٥", "n [REDACTED_NUMBER]"),
    ("555-123-4567", "555-123-4567"),
    ("root@localhost", "root@localhost"),
    ("é@example.com", "é@example.com"),
    ("", ""),
    (None, None),
]


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_redact_text_cases(spark):
    df = _one_column(spark, [c[0] for c in REDACTION_CASES])
    got = [r[0] for r in df.select(redact_text("v")).collect()]
    assert got == [c[1] for c in REDACTION_CASES]


def test_redaction_is_idempotent_and_ordered(spark):
    df = _one_column(spark, ["x user123456@example.com 98765 a@b.cc", "plain"])
    once = df.select(redact_text("v").alias("v"))
    twice = once.select(redact_text("v").alias("v"))
    assert once.collect() == twice.collect()
    emails_only = [r[0] for r in df.select(redact_emails("v")).collect()]
    numbers_only = [r[0] for r in df.select(redact_numbers("v")).collect()]
    assert emails_only[0] == "x [REDACTED_EMAIL] 98765 [REDACTED_EMAIL]"
    assert numbers_only[0] == "x user[REDACTED_NUMBER]@example.com [REDACTED_NUMBER] a@b.cc"


def test_fingerprint_matches_sha256(spark):
    texts = ["abc", "", "é", "tab\tand nbsp", None]
    got = [r[0] for r in _one_column(spark, texts).select(prompt_fingerprint("v")).collect()]
    want = [None if t is None else hashlib.sha256(t.encode()).hexdigest()[:16] for t in texts]
    assert got == want
    assert got[:2] == ["ba7816bf8f01cfea", "e3b0c44298fc1c14"]


def test_word_count_follows_python_whitespace(spark):
    texts = ["", "one", "a b c d", "  lead and trail  ", "tab\tsep nbsp em",
             "x\x1cy\x85z", "a  b" * 5, None]
    rows = _one_column(spark, texts).select(count_words("v"), estimate_tokens("v")).collect()
    for text, (words, tokens) in zip(texts, rows):
        if text is None:
            assert words is None and tokens is None
        else:
            assert words == len(text.split())
            assert tokens == math.floor(len(text.split()) * 13 / 10)
    assert [r[1] for r in rows[:3]] == [0, 1, 5]


def test_request_cost_rounds_half_up(spark):
    df = spark.createDataFrame([(10, 5, "0.003"), (60, 40, "0.01"), (200, 43, "0.02"),
                                (None, 5, "0.01")], "a bigint, b bigint, p string")
    got = [r[0] for r in df.select(request_cost("a", "b", F.col("p"))).collect()]
    assert got == [0.00005, 0.001, 0.00486, None]
    fixed = [r[0] for r in df.select(request_cost("a", "b", "0.003")).collect()]
    assert fixed[0] == 0.00005


def test_parse_event_time_variants(spark):
    texts = ["2024-01-01T01:30:00.123456+02:00", "2024-01-01T01:30:00Z", "2024-01-01T01:30:00+00:00",
             "2024-01-01T01:30:00.5-01:00", "nope", "2024-02-30T00:00:00Z",
             " 2024-01-01T01:30:00Z", "2024-01-01 01:30:00Z", "2024-01-01T01:30:00", None]
    got = [r[0] for r in _one_column(spark, texts).select(parse_event_time("v")).collect()]
    assert got[:4] == [dt.datetime(2023, 12, 31, 23, 30, 0, 123456), dt.datetime(2024, 1, 1, 1, 30),
                       dt.datetime(2024, 1, 1, 1, 30), dt.datetime(2024, 1, 1, 2, 30, 0, 500000)]
    assert got[4:] == [None] * 6


def test_utc_calendar_does_not_depend_on_session_zone(spark):
    df = _one_column(spark, ["2024-01-01T23:59:59.999999Z", "2024-01-02T00:00:00Z",
                             "1969-12-31T23:30:00Z"]).select(parse_event_time("v").alias("t"))
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select(utc_date("t"), utc_hour_of_day("t"), format_event_time("t"),
                         format_event_time(truncate_to_utc_hour("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert [r[0] for r in rows] == [dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(1969, 12, 31)]
    assert [r[1] for r in rows] == ["23", "00", "23"]
    assert rows[0][2] == "2024-01-01T23:59:59.999999+00:00"
    assert rows[1][2] == "2024-01-02T00:00:00.000000+00:00"
    assert rows[0][3] == "2024-01-01T23:00:00.000000+00:00"


def test_format_round_trips(spark):
    df = spark.sql("SELECT timestamp'2024-01-01 07:00:00' AS t")
    text = df.select(format_event_time("t").alias("s")).collect()[0][0]
    assert text == "2024-01-01T07:00:00.000000+00:00"
    back = spark.createDataFrame([(text,)], "s string").select(parse_event_time("s")).collect()[0][0]
    assert back == dt.datetime(2024, 1, 1, 7, 0)


@pytest.mark.parametrize("size", [1, 2, 10, 19, 20, 21, 37, 100, 101, 999])
def test_p95_is_the_value_at_rank_ceil(spark, size):
    # Latencies 1..size shuffled, with nulls that must be ignored.
    values = [(i,) for i in range(size, 0, -1)] + [(None,)] * 3
    df = spark.createDataFrame(values, "latency_ms bigint")
    got = df.agg(p95_latency()).collect()[0][0]
    assert got == (95 * size + 99) // 100


def test_p95_of_no_latency_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "latency_ms bigint")
    assert df.agg(p95_latency()).collect()[0][0] is None


def test_object_store_settings():
    from promptmeter.runtime import object_store_conf
    # Endpoint and keys are made up for the test.
    conf = object_store_conf("http://store:9000", "key", "secret")
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert conf["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"


def test_line_breaks_small_prices_and_clock_changes(spark):
    from promptmeter.functions import format_event_time, parse_event_time, request_cost

    row = spark.sql("SELECT '2024-01-01T01:30:00Z\n' AS t, 1 AS i, 2 AS o, "
                    "timestamp_seconds(1762063200) AS early, timestamp_seconds(1762066800) AS late")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = row.select(parse_event_time("t"), request_cost("i", "o", 0.0015),
                         format_event_time("early"), format_event_time("late")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == (None, 0.0, "2025-11-02T06:00:00.000000+00:00", "2025-11-02T07:00:00.000000+00:00")


def test_long_tokens_are_redacted_in_linear_time(spark):
    from promptmeter.functions import redact_emails

    text = "a" * 1_000_000
    assert spark.createDataFrame([(text,)], "t string").select(redact_emails("t")).first()[0] == text
