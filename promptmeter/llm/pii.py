"""Find and redact personal data in texts.

Email addresses, IP addresses, payment cards and phone numbers follow fixed
rules. Further candidates, long strings that mix letters and digits, may be
credentials of a person or harmless codes. Labelers vote on every candidate by
its shape, by lists of known prefixes and by the words before it;
expectation-maximisation estimates from their agreement how reliable each
labeler is, and the resulting likelihoods train a small classifier that
decides on the span. Everything runs as built-in SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptmeter.llm.common import checkpointed, let, read_table, unused_name
from promptmeter.sources.tables import spread

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
#: Rounds of expectation-maximisation.
ROUNDS = 8
#: Likelihood from which a candidate counts as personal data.
ACCEPT = 0.7

# A match can only begin where a run of its first characters begins, and runs
# are possessive: long unbroken strings are then read once, not once for every
# character in them.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9+/_@.-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
              r"[A-Za-z0-9+/_-]{16,}+(?![@.])",
}
#: What a text must contain to be searched for each kind.
_NEEDS = {"email": "@", "phone": "+"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Characters before a span that the labelers see.
_BEFORE = 24


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid() -> Column:
    """Whether a match of a base kind keeps the kind's further rules."""
    value, kind, digits = F.col("value"), F.col("kind"), _digits(F.col("value"))
    size = F.length(digits)
    return (F.when(kind == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
            .when(kind == "card", size.between(13, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", size.between(9, 15)).otherwise(True))


def candidates(docs: DataFrame, text_col: str, keys: list[str]) -> DataFrame:
    """``keys``, ``kind``, ``start``, ``end``, ``value``, ``before`` of every span that
    may be personal data. Offsets count code points; ``end`` is exclusive."""
    text = F.col("_text")
    found = []
    for kind, pattern in _PATTERNS.items():
        needed = F.contains(text, F.lit(_NEEDS[kind])) if kind in _NEEDS else text.rlike("[0-9]")
        # The texts between matches give the places of the matches.
        spans = let(F.split(text, pattern, -1), lambda gaps: F.transform(
            F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)),
            lambda value, i: F.struct(
                F.lit(kind).alias("kind"), i.alias("nth"), value.alias("value"),
                F.length(F.get(gaps, i)).alias("gap"), F.right(F.get(gaps, i), F.lit(_BEFORE)).alias("before"))))
        found.append(F.when(needed, spans))
    empty = F.array().cast("array<struct<kind:string,nth:int,value:string,gap:int,before:string>>")
    rows = docs.select(*keys, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    rows = rows.select(*keys, F.inline(F.concat(*[F.coalesce(x, empty) for x in found])))
    # Equal rows have the same spans, which must add up only once.
    rows = rows.dropDuplicates([*keys, "kind", "nth"])
    so_far = Window.partitionBy(*keys, "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    return (rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
            .where(_valid()).drop("nth", "gap"))


def votes() -> dict[str, Column]:
    """Labelers: 1 for personal data, -1 against it, 0 for no opinion."""
    value, kind, before = F.col("value"), F.col("kind"), F.lower("before")
    secret = kind == "secret"
    switches = F.length(F.regexp_replace(value, r"[0-9]+|[^0-9]+", "x"))
    known = F.when(secret, value.rlike(r"^(?:AKIA|ASIA|gh[pousr]_|sk[-_]|xox[abp]-|AIza|eyJ)")) \
        .when(kind == "email", F.lower(value).rlike(r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$")) \
        .when(kind == "card", value.rlike("^[3-6]")).when(kind == "phone", value.rlike(r"^\+[1-9]"))
    return {
        "shape": F.when(~secret | value.rlike(r"^(?:[0-9a-f]{16,}|[0-9A-Z]{20}|[A-Za-z0-9+/_-]{32,})$"), 1)
                 .otherwise(-1),
        "gazetteer": F.when(known, 1).otherwise(0),
        "context": F.when(before.rlike(
            r"pass|pwd|secret|token|key|login|mail|phone|tel|call|card|contact|account"), 1)
            .when(before.rlike(r"version|release|isbn|doi|build|commit|file|http|www"), -1).otherwise(0),
        "mixture": F.when(~secret, 0).when(switches >= 4, 1).otherwise(-1),
    }


def _log_odds(p: float) -> float:
    return math.log(p / (1 - p))


def _likelihood(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def reliabilities(spans: DataFrame, names: list[str], rounds: int = ROUNDS) -> dict[str, float]:
    """How often each labeler is right, estimated from votes alone.

    The votes are counted by pattern first, of which there are at most three
    to the power of the number of labelers, so a round reads a tiny table.
    """
    patterns = checkpointed(spans.groupBy(*names).agg(F.count("*").alias("n")))
    right = dict.fromkeys(names, 0.7)
    for _ in range(rounds):
        p = _likelihood(sum(F.col(x) * _log_odds(right[x]) for x in names))
        agreed = patterns.withColumn("p", p).agg(*[F.struct(
            F.sum(F.when(F.col(x) == 1, F.col("p")).when(F.col(x) == -1, 1 - F.col("p")) * F.col("n")),
            F.sum(F.when(F.col(x) != 0, F.col("n")))).alias(x) for x in names]).first()
        # Two imagined votes keep a labeler who seldom speaks near its start.
        right = {x: min(.95, max(.51, ((agreed[x][0] or 0) + 1.4) / ((agreed[x][1] or 0) + 2)))
                 for x in names}
    return right


def _traits() -> Column:
    """What the classifier knows of a span; each trait has few values."""
    value = F.col("value")
    share = F.length(_digits(value)) * 4 / F.length(value)
    return F.array(
        F.concat(F.lit("kind "), "kind"),
        F.concat_ws(" ", F.lit("size"), F.col("kind") == "secret", F.least(F.length(value) / 8, F.lit(6)).cast("int")),
        F.concat_ws(" ", F.lit("digits"), F.col("kind") == "secret", share.cast("int")),
        F.concat(F.lit("votes "), F.col("shape") + F.col("gazetteer") + F.col("context") + F.col("mixture")))


def personal_spans(docs: DataFrame, text_col: str, keys: list[str]) -> DataFrame:
    """The spans of :func:`candidates` that are personal data: all of a base
    kind, and the others that the classifier accepts."""
    names = list(votes())
    spans = checkpointed(candidates(docs, text_col, keys).withColumns(votes())
                         .withColumn("traits", _traits()))
    right = reliabilities(spans, names)
    p = _likelihood(sum(F.col(x) * _log_odds(right[x]) for x in names))
    weights = spans.select(p.alias("p"), F.explode("traits").alias("trait")).groupBy("trait").agg(
        F.log((F.sum("p") + 1) / (F.sum(1 - F.col("p")) + 1)).alias("w")).collect()
    # Traits have a few dozen values, whatever the number of spans.
    known = F.create_map(*[F.lit(x) for r in weights for x in (r.trait, r.w)]) if weights else None
    sure = F.lit(0.0) if known is None else F.aggregate(
        "traits", F.lit(0.0), lambda a, t: a + known[t]) / 4
    return spans.where((F.col("kind") != "secret") | (_likelihood(sure) >= ACCEPT)).select(
        *keys, "kind", "start", "end")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, list[str]]:
    """``docs`` with two key columns, and their names. Rows that repeat an id are
    told apart by their texts."""
    keys = [unused_name(docs, "_key"), unused_name(docs, "_key2")]
    return docs.withColumns(dict(zip(keys, [F.xxhash64(id_col, text_col), F.hash(text_col)]))), keys


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``spans``, an array of kind, start and end, of every row.

    Spans are ordered by kind as in ``KINDS``, then by start. Null and empty
    texts have none. Rows equal in id and text get equal spans.
    """
    rows, keys = _keyed(docs.select(id_col, text_col), id_col, text_col)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order")
    found = personal_spans(spread(rows), text_col, keys).groupBy(*keys).agg(
        F.array_sort(F.collect_set(F.struct(order, "start", "end", "kind"))).alias("spans"))
    listed = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                     s["end"].alias("end")))
    return rows.select(id_col, *keys).join(found, keys, "left").select(id_col, F.coalesce(
        listed, F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")).alias("spans"))


def redact_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every personal span of ``text_col`` replaced by its kind in
    square brackets; overlapping spans are replaced together. All other columns
    stay as they are, whatever their names."""
    rows, keys = _keyed(docs, id_col, text_col)
    listed = unused_name(docs, "_spans")
    earlier = Window.partitionBy(*keys).orderBy("start", "end", "kind").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = (personal_spans(spread(rows), text_col, keys).distinct()
             .withColumn("kept", F.coalesce(F.max("end").over(earlier), F.lit(0)))
             .where(F.col("end") > F.col("kept")).groupBy(*keys)
             .agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind", "kept"))).alias(listed)))
    text = F.col(text_col)
    pieces = F.transform(listed, lambda s: F.concat(
        F.substr(text, s["kept"].cast("int") + 1, F.greatest(s["start"] - s["kept"], F.lit(0)).cast("int")),
        F.lit("["), F.upper(s["kind"]), F.lit("]")))
    rest = F.substr(text, F.element_at(listed, -1)["end"].cast("int") + 1)
    redacted = F.when(F.col(listed).isNull(), text).otherwise(
        F.concat(F.array_join(pieces, ""), rest))
    return rows.join(spans, keys, "left").withColumn(text_col, redacted).select(*docs.columns)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the spans that
    follow fixed rules, and all spans as text."""
    found = find_personal_data(read_table(spark, root, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(text(of(*BASE_KINDS)), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
