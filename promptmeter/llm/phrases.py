"""Mine phrases whose words occur together more often than chance.

Every word starts a suffix of up to five words. Suffixes are routed by their
leading words, so all that begin alike meet in one task or in neighbouring ones,
and each task sorts pointers to its suffixes by multikey three-way quicksort: the
pivot's word splits them in three, and those that share it are sorted by the next
word. The size of that equal part is the phrase's count, and parts too small to
hold a frequent phrase are left alone.

Suffixes whose leading pair of words is rare can't help, and most are of that
kind. So pairs are counted first, by hashes, and a filter of fixed size keeps rare
ones from being routed. It lets some through, which costs time but changes nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptmeter.llm.common import checkpointed, read_table
from promptmeter.llm.words import byte_table, split_words, text_slices
from promptmeter.runtime import default_parallelism
from promptmeter.sources.tables import spread

MAX_WORDS, MIN_COUNT, TOP = 5, 100, 2000
#: A phrase goes if a longer one that holds it is at least so frequent, in percent.
CONTAINED_PERCENT = 100
#: In decimals of 38 digits, as the products may pass 64 bits.
SCORE = "cast(a as decimal(18, 0)) * cast(n as decimal(16, 0)) * 1000BD div (cast(l as decimal(19, 0)) * r)"
#: Bits of the filter of frequent pairs: 16 MB, whatever the corpus.
FILTER_BITS = 27
#: Text whose suffixes one task sorts, on average.
TASK_BYTES = 24 << 20
#: Text whose suffixes are counted at once before they are routed.
SLICE_BYTES = 4 << 20
#: Bits of a route taken from the hash of each leading word.
_ROUTE_BITS = (23, 14, 11, 9, 6)
_SHIFTS = [sum(_ROUTE_BITS[d:]) for d in range(1, MAX_WORDS + 1)]
_TABLE = byte_table(b"\t", b".,;:!?\n\x0b\x0c\r")
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Suffixes:
    """The suffixes of some texts in one language."""

    def __init__(self, texts: list[bytes | None], lang: str):
        words, piece = split_words(texts, _TABLE)
        coded = words.dictionary_encode()
        self.known = coded.dictionary
        seed = xxhash.xxh32_intdigest(lang.encode())
        hashes = [0, *[xxhash.xxh64_intdigest(w, seed) for w in self.known.to_pylist()]]
        self.hashes = np.array(hashes, np.uint64)
        #: A row for each word of a suffix, 0 after the end of its piece.
        self.codes = np.zeros((MAX_WORDS, len(words)), np.int32)
        self.codes[0] = coded.indices.to_numpy() + 1
        for ahead in range(1, MAX_WORDS):
            same = piece[ahead:] == piece[:-ahead]
            self.codes[ahead, :-ahead] = np.where(same, self.codes[0, ahead:], 0)

    def pairs(self) -> np.ndarray:
        """A number for the leading two words of each suffix; 0 if it has only one."""
        first, second = self.hashes[self.codes[0]], self.hashes[self.codes[1]]
        mixed = (first * _MIX + second) * _MIX
        return np.where(self.codes[1] > 0, (mixed ^ mixed >> np.uint64(32)) | np.uint64(1), 0).astype(np.int64)

    def frequent(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different suffixes, cut after their last frequent pair, and how often each occurs."""
        going = np.append(in_filter(self.pairs(), bits), np.zeros(MAX_WORDS, bool))
        codes, size = self.codes.copy(), self.codes.shape[1]
        on = np.ones(size, bool)
        for ahead in range(1, MAX_WORDS):
            on &= going[ahead - 1:ahead - 1 + size]
            codes[ahead][~on] = 0
        return distinct(codes, np.ones(size, np.int64))

    def routes(self, codes: np.ndarray) -> np.ndarray:
        """Numbers in whose order suffixes with the same leading words stand together."""
        total = np.zeros(codes.shape[1], np.int64)
        for words, bits, shift in zip(codes, _ROUTE_BITS, _SHIFTS):
            total |= (self.hashes[words] >> np.uint64(64 - bits)).astype(np.int64) << shift
        return total


def distinct(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of ``codes``, with the sum of ``n`` for each."""
    if not codes.shape[1]:
        return codes, n
    size = int(codes.max()) + 1
    key, span = codes[0].astype(np.int64), size
    for row in codes[1:]:
        if span * size >= 1 << 63:
            values, key = np.unique(key, return_inverse=True)
            span = len(values)
        key, span = key * size + row, span * size
    _, first, place = np.unique(key, return_index=True, return_inverse=True)
    return codes[:, first], np.bincount(place, n).astype(np.int64)


def in_filter(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each pair may be frequent; a pair that is never gets left out."""
    place = keys.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (keys != 0) & (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def frequent_prefixes(codes: np.ndarray, n: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multikey three-way quicksort of pointers to suffixes (columns of ``codes``, the
    ``i``-th of which occurs ``n[i]`` times). Returns a pointer, the number of words
    and the count of every prefix that occurs at least ``least`` times."""
    found = []
    todo = [(np.arange(len(n)), 0)]
    while todo:
        pointers, depth = todo.pop()
        if not len(pointers) or n[pointers].sum() < least:
            continue
        word = codes[depth][pointers]
        pivot = word[len(word) // 2]
        todo.append((pointers[word < pivot], depth))
        todo.append((pointers[word > pivot], depth))
        if pivot:
            same = pointers[word == pivot]
            count = int(n[same].sum())
            if count >= least:
                found.append((same[0], depth + 1, count))
                if depth + 1 < len(codes):
                    todo.append((same, depth + 1))
    return tuple(np.array(found, np.int64).reshape(-1, 3).T)


def _joined(known: pa.Array, codes: np.ndarray) -> pa.Array:
    """The words of each column of ``codes`` with spaces between them."""
    words = [known.take(pa.array(row - 1, mask=row == 0)) for row in codes]
    return pc.binary_join_element_wise(*words, pa.scalar(b" ", words[0].type), null_handling="skip")


def _rows(lang: str, route, phrase, n) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(n), pa.string()), pa.array(route, pa.int64()), phrase.cast(pa.string()), pa.array(n, pa.int64())],
        names=["lang", "route", "phrase", "n"])


def prefix_counts(table: pa.Table, least: int):
    """The phrases (lang, phrase, n) in one task's suffixes that may be frequent.

    Suffixes are dealt out by ranges of their routes, so only phrases that begin
    like the first or the last suffix may go on in another task. Those are
    returned whatever their count here; no other phrase needs adding up.
    """
    route = table["route"].to_numpy()
    ends = np.array([route.min(), route.max()])
    for lang in pc.unique(table["lang"]).to_pylist():
        rows = table.filter(pc.equal(table["lang"], lang))
        total = pc.is_null(rows["phrase"])
        n = pc.sum(rows.filter(total)["n"]).as_py()
        if n:
            yield lang, pa.nulls(1, pa.binary()), [n]
        rows = rows.filter(pc.invert(total)).combine_chunks()
        if not rows.num_rows:
            continue
        words = pc.split_pattern(rows["phrase"].combine_chunks().cast(pa.binary()), b" ")
        coded = words.flatten().dictionary_encode()
        size = pc.list_value_length(words).to_numpy()
        column = np.repeat(np.arange(len(size)), size)
        codes = np.zeros((MAX_WORDS, len(size)), np.int32)
        codes[np.arange(len(column)) - np.repeat(np.cumsum(size) - size, size), column] = coded.indices.to_numpy() + 1
        route, n = rows["route"].to_numpy(), rows["n"].to_numpy()
        at_end = [np.isin(route >> shift, ends >> shift) for shift in _SHIFTS]
        pointer, depth, count = frequent_prefixes(codes, n, least)
        inside = ~np.array(at_end)[depth - 1, pointer]
        found = [(pointer[inside], depth[inside], count[inside])]
        for words_, held in enumerate(at_end, 1):
            held = np.flatnonzero(held & (codes[words_ - 1] > 0))
            pointer, depth, count = frequent_prefixes(codes[:words_, held], n[held], 1)
            whole = depth == words_
            found.append((held[pointer[whole]], depth[whole], count[whole]))
        pointer, depth, count = map(np.concatenate, zip(*found))
        kept = np.where(np.arange(MAX_WORDS)[:, None] < depth, codes[:, pointer], 0)
        yield lang, _joined(coded.dictionary, kept), count


def _by_language(batches):
    """The texts of each language, slice by slice."""
    for part in text_slices(batches, 1, SLICE_BYTES):
        langs = part.column(0)
        for lang in pc.unique(langs).to_pylist():
            yield lang, part.column(1).filter(pc.equal(langs, lang)).to_pylist()


def pair_filter(texts: DataFrame, least: int) -> np.ndarray:
    """The filter of pairs that occur at least ``least`` times."""

    def count(batches):
        for lang, part in _by_language(batches):
            pairs, n = np.unique(Suffixes(part, lang).pairs(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    frequent = texts.mapInArrow(count, "pair long, n long").where("pair <> 0").groupBy("pair").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least)
    place = frequent.select(F.shiftrightunsigned("pair", 64 - FILTER_BITS).alias("place"))
    # Each row holds 64 bits of the filter, so its size bounds what reaches the driver.
    found = place.groupBy((F.col("place") / 64).cast("long").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def phrase_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = MIN_COUNT
                  ) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase of one to five words that occurs at
    least ``least`` times in its language; a null phrase stands for all words.

    Repeats and overlaps count. Words are separated by spaces and tabs, pieces that
    no phrase crosses by ``.,;:!?`` and line ends; A-Z are lower-cased. A null
    language counts as ``und``, a null text as empty.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).cast("string").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = spread(texts)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(pair_filter(texts, least))

    def suffixes(batches):
        for lang, part in _by_language(batches):
            own = Suffixes(part, lang)
            codes, n = own.frequent(shared.value)
            if len(n):
                yield _rows(lang, own.routes(codes), _joined(own.known, codes), n)
                yield _rows(lang, [0], pa.nulls(1, pa.binary()), [int(n.sum())])

    def count(batches):
        table = pa.Table.from_batches(batches, _rows("", [], pa.nulls(0, pa.binary()), []).schema)
        if table.num_rows:
            for lang, phrase, n in prefix_counts(table, least):
                yield _rows(lang, [0] * len(n), phrase, n)

    schema = "lang string, route long, phrase string, n long"
    tasks = max(default_parallelism(spark), size // TASK_BYTES + 1)
    found = texts.mapInArrow(suffixes, schema).repartitionByRange(tasks, "route").mapInArrow(count, schema)
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= least) | F.col("phrase").isNull())


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = MIN_COUNT,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to five words in each language, by how much more often
    their words stand together than if they were independent.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. A phrase is cut in two
    where that gives the lowest score, the integer part of 1000 * a * n / (l * r): ``a``
    counts the phrase, ``l`` and ``r`` its parts and ``n`` all words. A phrase inside a longer
    one that is as frequent is left out. See :func:`phrase_counts` for what counts.
    """
    counts = checkpointed(phrase_counts(docs, lang_col, text_col, least))
    single = counts.where("phrase is not null")
    words = F.split("phrase", " ")
    phrases = single.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    size = F.size("words")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, size - F.col("k")).alias("right"))
    side = lambda name, count: single.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    total = counts.where("phrase is null").select("lang", "n")
    scored = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(
        total, "lang").withColumn("score", F.expr(SCORE))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "n", "cut.*")

    shorter = F.sequence(F.lit(2), size - 1)
    inner = phrases.where(size > 2).select("lang", "a", F.explode(F.flatten(F.transform(
        shorter, lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda at: F.array_join(
            F.slice("words", at, length), " "))))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * CONTAINED_PERCENT))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The most telling phrases of each language in the documents."""
    return collocations(read_table(spark, root, "documents"))
