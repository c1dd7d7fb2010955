"""Redaction invariants on generated text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from promptmeter.functions.redaction import redact_text

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
DIGITS = re.compile(r"\d{5,}")

# Pieces that make up generated text: words, digit runs in several scripts,
# addresses, separators and non-ASCII letters.
PIECES = st.sampled_from([
    "a", "Zb", "é", "x.y", "-", "+", "%", "_", "@", " ", "\t", "\xa0", ".", "com", "org",
    "1", "12", "1234", "98765", "١٢٣٤٥٦", "０１２３４", "user", "@example.com", "mail.",
])
TEXTS = st.lists(PIECES, max_size=30).map("".join)


@settings(max_examples=40, deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_redaction_matches_python_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = [r[0] for r in df.select(redact_text("t")).collect()]
    for text, got in zip(texts, once):
        assert got == DIGITS.sub("[REDACTED_NUMBER]", EMAIL.sub("[REDACTED_EMAIL]", text))
        assert not DIGITS.search(got) and not EMAIL.search(got)
    again = spark.createDataFrame([(t,) for t in once], "t string").select(redact_text("t"))
    assert [r[0] for r in again.collect()] == once
