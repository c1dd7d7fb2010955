"""Find secrets in texts: keys, tokens and passwords.

Some follow fixed rules: values assigned to a telling name, access key ids, and
long hexadecimal strings. Others only look random. A window slides over each long
unbroken string and keeps counts of the characters in it, so moving by one
character costs one step, not a new count. Where the Shannon entropy within a
class of characters is that of random text, the string is reported, unless it is
of a kind that is known to be harmless.
"""

from __future__ import annotations

import re
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptmeter.llm.common import read_table
from promptmeter.sources.tables import spread

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "entropy")

_ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: One of these stands in every assignment; looking for them first is quicker.
_ASSIGN_NEEDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_SECRET_LENGTH, _ACCESS_LENGTH = 12, 18

#: Characters of each class, the window's width, and the bits a character must carry. A window of 20
#: random hexadecimal digits has 3.4 bits on average, one of 24 random letters and digits 4.3.
CLASSES = {
    "hexadecimal": (re.compile(r"[0-9A-Fa-f]{20,}"), 20, 3.0),
    "any": (re.compile(r"[A-Za-z0-9+/_=-]{24,}"), 24, 4.0),
}
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Harmless strings: those without a digit or without a letter, identifiers in the form of a UUID, paths and
#: names put together from words, checksums that name their method, and made-up examples.
ALLOWED = re.compile(
    r"[^0-9]+|[^A-Za-z]+"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|/?(?:[A-Za-z]+[0-9]{0,4}|[0-9]{1,4})(?:[/_=-]+(?:[A-Za-z]+[0-9]{0,4}|[0-9]{1,4}))+[/_=-]*"
    r"|(?:md5|sha[0-9]{1,3})[-_=].*"
    r"|.*(?:EXAMPLE|example|abcdefgh|ABCDEFGH|01234567|12345678).*")


def random_stretches(text: str, width: int, least: float) -> list[tuple[int, int]]:
    """Where windows of ``width`` characters hold at least ``least`` bits a character.

    The entropy is log2(width) minus the mean of log2(count) over the window's
    characters; only the counts of the character that leaves and the one that
    enters change.
    """
    if len(text) < width:
        return []
    weight = [0.0, *[n * log2(n) for n in range(1, width + 1)]]
    counts: dict[str, int] = {}
    held = 0.0
    most = (log2(width) - least) * width + 1e-9
    found: list[tuple[int, int]] = []
    for end, character in enumerate(text, 1):
        if end > width:
            gone = text[end - width - 1]
            n = counts[gone]
            held += weight[n - 1] - weight[n]
            counts[gone] = n - 1
        n = counts.get(character, 0)
        held += weight[n + 1] - weight[n]
        counts[character] = n + 1
        if end >= width and held <= most:
            start = end - width
            if found and start <= found[-1][1]:
                start = found.pop()[0]
            found.append((start, end))
    return found


def base_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of every span that follows a fixed rule."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_NEEDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= _SECRET_LENGTH]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= _ACCESS_LENGTH]
    return found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]


def random_strings(text: str) -> list[tuple[int, int]]:
    """Spans that look random in one of the classes and aren't allowed."""
    found = []
    for candidate in _CANDIDATE.finditer(text):
        if ALLOWED.fullmatch(candidate[0]):
            continue
        for characters, width, least in CLASSES.values():
            spans = [(candidate.start() + run.start() + start, candidate.start() + run.start() + end)
                     for run in characters.finditer(candidate[0])
                     for start, end in random_stretches(run[0], width, least)]
            if spans:
                found += spans
                break
    return found


def secrets(text: str | None) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of every secret, in order. A random string
    counts where it doesn't overlap a span that follows a rule."""
    if not text:
        return []
    found = base_secrets(text)
    known, at = sorted((start, end) for start, _, end in found), 0
    for start, end in random_strings(text):
        while at < len(known) and known[at][1] <= start:
            at += 1
        if at == len(known) or known[at][0] >= end:
            found.append((start, len(BASE_KINDS), end))
    return sorted(found)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans``, an array of kind, start and end, of every row.

    Spans are in the order of their starts, then of ``KINDS``; offsets count code
    points, and ``end`` is exclusive. Null and empty texts have none, texts are
    searched whole, and rows are judged each by itself, whatever they share.
    """
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches):
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in secrets(t)]
                     for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], names=["id", "spans"])

    rows = spread(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")))
    kind = T.DataType.fromDDL("array<struct<kind:string,start:bigint,end:bigint>>")
    found = rows.mapInArrow(search, rows.select("id").schema.add("spans", kind))
    return found.withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the spans that follow fixed
    rules, and all spans as text."""
    found = find_secrets(read_table(spark, root, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(text(of(*BASE_KINDS)), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
