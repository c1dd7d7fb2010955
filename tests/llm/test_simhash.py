"""SimHash groups against a brute-force comparison of all pairs."""

import random

import pytest
import xxhash

from promptmeter.llm.common import components
from promptmeter.llm.simhash import linked_fingerprints, near_duplicates, text_fingerprint


def slow_fingerprint(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, bits=2):
    group = {i: i for i in prints}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: top(i) for i in ids}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "ß", "x y"]
    texts = ["", None, " \t\n", "One", "one", "ONE two", "a b c", "A\x0bb\x0cC d"]
    for _ in range(30):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(60, 400))]
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 6)):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("  ".join(words))
    rows = [(i + 5, t, "x") for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string"))
    prints = {i: slow_fingerprint(t) for i, t, _ in rows}
    groups = slow_groups(prints)
    assert len(set(groups.values())) < len(groups) - 5
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got.collect()} == {
        (i, f"{p:016x}", groups[i]) for i, p in prints.items()}


@pytest.mark.parametrize("list_pairs", [2, 64])
def test_long_index_lists_lose_no_link(spark, list_pairs):
    rng = random.Random(5)
    prints = {rng.getrandbits(64)}
    while len(prints) < 250:
        base = rng.choice(sorted(prints))
        prints.add(base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
        if rng.random() < .2:
            prints.add(base ^ rng.getrandbits(64) & rng.getrandbits(64) & rng.getrandbits(64))
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    links = linked_fingerprints(
        spark.createDataFrame([(p,) for p in signed], "fp long"), list_pairs=list_pairs)
    assert all((signed[r.a] ^ signed[r.b]).bit_count() <= 2 for r in links.collect())
    want = slow_groups({s: p for s, p in signed.items()})
    got = {r.node: r.component for r in components(links).collect()}
    assert {s: got.get(s, s) for s in signed} == want


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (7000, 1001), (5, 5)]
    got = {r.node: r.component for r in components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000, 7000: 1000}


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = near_duplicates(spark.createDataFrame(
        [(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, None)], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows) == [(0, 1), (1, 1), (1, 1), (2, 2)]


def test_very_long_text():
    text = " ".join(f"word{i * i % 1009}" for i in range(70_000))
    assert text_fingerprint(text) % (1 << 64) == slow_fingerprint(text)
