"""Secret scans, on credentials made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from promptmeter.llm import secrets

PASSWORD = 'password: "correct-horse_42"'  # made up
ACCESS_KEY = "AKIA" + "Q7XW3NB5T2LD9KRM"  # made up
DIGEST = "9f86d081884c7d65"


def found(text):
    return [(secrets.KINDS[kind], text[start:end]) for start, kind, end in secrets.secrets(text)]


def brute_force(text):
    """The fixed rules, each as one plain expression over the whole text."""
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
                        r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(spans + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_fixed_rules():
    assert found(f"é {PASSWORD}, {ACCESS_KEY} and {DIGEST}.") == [
        ("assign", PASSWORD[:-1]), ("access", ACCESS_KEY), ("hex", DIGEST)]
    assert found("token=short password = 'eleven_char") == []
    assert found("AKIA0123456789ABC deadbeefdeadbee") == []


def test_rules_equal_brute_force_on_random_text():
    draw = random.Random(3)
    parts = ["password", "PASSWD", "Secret", "tokentoken", "api_key", "apiKEY", "toKen", "AKIA", "AKIAAKIA", "=", ": ", "'",
             '"', "  ", "deadbeef", "0123", "Zz9+/", "x", "\n", "é", "_.-="]
    for _ in range(2000):
        text = "".join(draw.choices(parts, k=draw.randrange(30)))
        assert sorted(secrets.base_secrets(text)) == brute_force(text)


@pytest.mark.parametrize("width, least", [(4, 1.5), (8, 2.5), (20, 3.0)])
def test_sliding_entropy_equals_counting_anew(width, least):
    draw = random.Random(width)
    for _ in range(100):
        text = "".join(draw.choices("abcdefgh0123", [5, 4, 3, 2, 1, 1, 1, 1, 1, 1, 1, 1], k=draw.randrange(60)))
        covered = set()
        for start in range(len(text) - width + 1):
            counts = Counter(text[start:start + width]).values()
            if -sum(n / width * math.log2(n / width) for n in counts) >= least - 1e-9:
                covered |= {*range(start, start + width)}
        spans = secrets.random_stretches(text, width, least)
        assert {i for s, e in spans for i in range(s, e)} == covered
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_random_strings_and_allowed_ones():
    key = "q7Rt2LmX9vBz4KpW8sNd3HfY"  # made up
    assert found(f"use {key} here") == [("entropy", key)]
    assert found(f"token={key}") == [("assign", f"token={key}")]
    draw = random.Random(1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(draw.choices(letters, k=40)) for _ in range(300)]
    assert sum(bool(found(k)) for k in keys) >= 297
    for harmless in ["internationalization-of-long-names", "usr/local/share2/applications/list", "6ba7b810-9dad-11d1-80b4-00c04fd430c8".upper(),
                     "z" * 50, "-" * 40, "Antidisestablishmentarianism", "2024-01-31_17-45-00_2024-02-01"]:
        assert found(harmless) == []


def test_odd_rows(spark):
    long = "word " * 200_000 + DIGEST + "Zq" * 50_000
    rows = [(1, None, "x"), (1, "", "x"), (2, PASSWORD, "x"), (2, PASSWORD, "x"), (None, DIGEST, None), (3, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = [(r.doc_id, [tuple(s) for s in r.spans]) for r in secrets.find_secrets(docs).collect()]
    password = [("assign", 0, len(PASSWORD) - 1)]
    want = [(1, []), (1, []), (2, password), (2, password), (None, [("hex", 0, 16)]), (3, [("hex", 1_000_000, 1_000_016)])]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert secrets.find_secrets(docs.limit(0)).count() == 0
