"""Find passages of benchmark items inside training documents by winnowing.

Two texts that share ``span`` consecutive words share all word k-grams in
them. Of every ``span`` words only the k-gram with the smallest hash is kept,
so a shared passage always leaves the same fingerprint at the same place in
both texts, while most k-grams are never stored or shuffled. Fingerprints that
documents and items have in common are extended to both sides, word by word,
to the full shared passage.

Everything runs as built-in SQL functions; words are compared by their 64-bit
hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmeter.llm.common import UPPER, checkpointed, let, read_table
from promptmeter.sources.tables import spread

#: Consecutive words that count as a leak.
SPAN_WORDS = 10
#: Words in a fingerprinted k-gram.
GRAM_WORDS = 5
#: Fingerprints of items that are sent to every executor, 24 bytes each; more
#: of them are joined by a shuffle.
BROADCAST_FINGERPRINTS = 200_000

#: ASCII characters other than letters and digits end a word.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A fingerprint holds 33 bits of hash above 30 bits of position.
_POSITION_BITS = 30
_HASH_MASK = (1 << 33) - 1


def word_hashes(text: Column) -> Column:
    """64-bit hashes of a text's words, ASCII letters in lower case."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, UPPER.lower())
    return F.transform(F.array_remove(F.split(lowered, _BREAKS), ""), lambda w: F.xxhash64(w))


def _packed(words: Column, first: Column, at: Column, length: int, kind: int) -> Column:
    gram = F.xxhash64(F.lit(kind), first, *[F.get(words, at + j) for j in range(1, length)])
    return F.shiftleft(gram.bitwiseAND(F.lit(_HASH_MASK)), _POSITION_BITS).bitwiseOR(
        at.cast("long"))


def _starts(words: Column, length: int) -> Column:
    """The words at which a run of ``length`` words can begin."""
    return F.slice(words, 1, F.greatest(F.size(words) - (length - 1), F.lit(0)))


def _every_gram(words: Column, length: int) -> Column:
    return F.transform(_starts(words, length), lambda x, i: _packed(words, x, i, length, length))


def winnowed(words: Column, span: int = SPAN_WORDS, gram: int = GRAM_WORDS) -> Column:
    """The k-gram with the smallest hash of every ``span`` words, leftmost if tied."""
    grams = F.transform(words, lambda x, i: _packed(words, x, i, gram, 0))
    return let(grams, lambda g: F.array_distinct(F.transform(
        _starts(g, span),
        lambda x, i: F.least(x, *[F.get(g, i + j) for j in range(1, span - gram + 1)]))))


def _with_fingerprints(df: DataFrame) -> DataFrame:
    packed = F.col("packed")
    return df.withColumns({
        "print": F.shiftright(packed, _POSITION_BITS),
        "at": packed.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")}).drop("packed")


def item_passages(items: DataFrame, id_col: str, text_col: str, span: int,
                  gram: int) -> tuple[DataFrame, DataFrame]:
    """The items' distinct texts as ``text_key``, ``words``, and the ids of each."""
    rows = checkpointed(items.select(
        F.col(id_col).cast("string").alias("item_id"), word_hashes(F.col(text_col)).alias("words"))
        .where(F.size("words") > 0).withColumn("text_key", F.xxhash64("words")))
    return rows.select("text_key", "words").distinct(), rows.select("text_key", "item_id").distinct()


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", span: int = SPAN_WORDS,
                  gram: int = GRAM_WORDS) -> DataFrame:
    """How much of every document occurs in benchmark items.

    A window is ``span`` consecutive words of an item; an item with fewer
    words is one window as a whole. Returns, for every row of ``docs``, the id,
    ``n_words``, ``n_hit`` (words inside an occurring window), ``n_items`` and
    ``item_ids`` (items with an occurring window, as sorted strings) and
    ``contaminated``. A null or empty text has no words; items without words
    or without an id are never reported. Rows that repeat an id are judged
    each by its own text.
    """
    if not 0 < gram <= span:
        raise ValueError("gram must be from 1 to span")
    texts, members = item_passages(items, item_id_col, item_text_col, span, gram)
    # Items shorter than a window are looked up whole, at every position.
    short = sorted(r.n for r in texts.select(F.size("words").alias("n")).where(
        F.col("n") < span).distinct().collect())

    # An item fingerprint carries the words around it that a window can reach.
    reach = span - gram
    size = F.size("words")
    whole = F.when(size >= span, winnowed(F.col("words"), span, gram))
    for n in short:
        whole = whole.when(size == n, _every_gram(F.col("words"), n))
    lead = F.least("at", F.lit(reach))
    anchors = checkpointed(_with_fingerprints(
        texts.select("text_key", "words", F.explode(whole).alias("packed"))).select(
            "text_key", "print", lead.alias("lead"), F.least(size, F.lit(span)).alias("least"),
            F.slice("words", F.col("at") - lead + 1, lead + span).alias("around")))

    key = [F.xxhash64(id_col, text_col).alias("key"), F.hash(text_col).alias("key2")]
    words = word_hashes(F.col(text_col))
    # The words are hashed once and looked at once for each kind of window.
    prints = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.array_distinct(F.concat(winnowed(w, span, gram), *[_every_gram(w, n) for n in short]))
        .alias("packed")))
    rows = checkpointed(spread(docs).select(F.col(id_col), *key, prints.alias("p"))
                        .select(id_col, "key", "key2", "p.*"))
    posted = _with_fingerprints(rows.select("key", "key2", F.explode("packed").alias("packed")))
    known = anchors.select("print", "text_key", "lead", "least", "around")
    if anchors.count() <= BROADCAST_FINGERPRINTS:
        known = F.broadcast(known)
    hits = checkpointed(posted.join(known, "print").drop("print"))

    # Extend: equal words to the left and to the right of each fingerprint.
    suspects = docs.select(*key, F.col(text_col).alias("text")).join(
        hits.select("key", "key2").distinct(), ["key", "key2"], "left_semi")
    suspects = suspects.select("key", "key2", word_hashes(F.col("text")).alias("words")).distinct()
    start = F.col("at") - F.col("lead")
    same = F.transform(F.col("around"), lambda x, i: F.coalesce(
        F.when(start + i >= 0, F.get("words", start + i)) == x, F.lit(False)))
    extended = hits.join(suspects, ["key", "key2"]).select(
        "key", "key2", "text_key", "at", "lead", "least", same.alias("same"))
    left = F.array_position(F.reverse(F.slice("same", 1, F.col("lead"))), False)
    right = F.array_position(F.slice("same", F.col("lead") + 1, F.size("same")), False)
    extended = extended.select(
        "key", "key2", "text_key", "least",
        (F.col("at") - F.when(left > 0, left - 1).otherwise(F.col("lead"))).alias("from"),
        (F.col("at") + F.when(right > 0, right - 1).otherwise(F.size("same") - F.col("lead")))
        .alias("to")).where(F.col("to") - F.col("from") >= F.col("least"))

    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("from", "to"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0), x["to"] - F.greatest(x["from"], a["end"]))).alias("n"),
            F.greatest(a["end"], x["to"]).alias("end")))["n"]
    extended = checkpointed(extended)
    n_hit = extended.groupBy("key", "key2").agg(covered.alias("n_hit"))
    found = (extended.select("key", "key2", "text_key").distinct().join(members, "text_key")
             .groupBy("key", "key2").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    leaks = n_hit.join(found, ["key", "key2"])
    return rows.drop("packed").join(leaks, ["key", "key2"], "left").select(
        id_col, F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in every document, with a digest of the items."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")
