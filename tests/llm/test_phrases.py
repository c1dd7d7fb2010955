"""Collocations against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from promptmeter.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + 6, len(words) + 1)))
    frequent = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= least}
    held = defaultdict(int)
    for (lang, words), n in frequent.items():
        for length in range(2, len(words)):
            for at in range(len(words) - length + 1):
                held[lang, words[at:at + length]] = max(n, held[lang, words[at:at + length]])
    ranked = defaultdict(list)
    for (lang, words), a in frequent.items():
        if held[lang, words] >= a:
            continue
        parts = [(k, counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, l, r in parts)
        ranked[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for lang, found in ranked.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1))


def test_collocations_equal_brute_force(spark):
    draw = random.Random(4)
    words = ["a", "B", "c\x01", "d-e", "É", "\x00", "new", "york", "new york city hall now", "New York"]
    marks = [" ", " ", "  ", "\t", ". ", ",", "\n", " \x1c"]
    rows = [(draw.choice(["en", "fr", None, "und", ""]), "".join(draw.choice(words) + draw.choice(marks) for _ in range(
        draw.randrange(40)))) for _ in range(400)]
    # A third of all words are one phrase, and some rows are odd.
    rows += [("en", "hot words go on and on " * 150), ("en", None), ("fr", ""), (None, ". ,"), ("en", "x" * 100_000)]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n long")
    for least, top in [(3, 2000), (20, 7)]:
        got = sorted(map(tuple, phrases.collocations(docs, least=least, top=top).collect()))
        assert got == brute_force(rows, least, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_phrases_that_go_on_in_another_task_are_added_up():
    """However a sorted range of suffixes is cut in two, the counts stay the same."""
    draw = random.Random(2)
    own = phrases.Suffixes([" ".join(draw.choices("abcd", [6, 3, 2, 1], k=400)).encode()], "en")
    codes, n = phrases.distinct(own.codes, np.ones(own.codes.shape[1], np.int64))
    routes = own.routes(codes)
    rows = pa.Table.from_batches([phrases._rows("en", routes, phrases._joined(own.known, codes), n)]).sort_by("route")

    def counted(*tables):
        total = Counter()
        for table in tables:
            for _, found, count in phrases.prefix_counts(table, 10):
                total.update(dict(zip(found.to_pylist(), map(int, count))))
        return {phrase: count for phrase, count in total.items() if count >= 10}

    whole, route = counted(rows), rows["route"].to_numpy()
    assert len(whole) > 30
    for cut in np.flatnonzero(np.diff(route)) + 1:
        assert counted(rows.slice(0, cut), rows.slice(cut)) == whole


def test_scores_are_exact_beyond_64_bits(spark):
    big = 10 ** 13
    got = spark.sql(f"select {big}L a, {7 * big}L n, {big + 1}L l, {big + 3}L r").selectExpr(phrases.SCORE).first()[0]
    assert got == 1000 * big * 7 * big // ((big + 1) * (big + 3))
