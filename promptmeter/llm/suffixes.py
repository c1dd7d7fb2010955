"""Find word-for-word repeated passages with a sparse suffix array.

Only suffixes that begin at minimisers are kept: positions whose k-gram has the
smallest hash of a short window, so equal passages keep equal positions.
Sorting brings suffixes with a common beginning together; neighbours are
compared and their match is extended to the left and to the right. Where
neighbours agree in their beginnings but not around them, the passages that
they don't share are sorted once more, so none that repeats is missed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmeter.llm.common import checkpointed, read_table
from promptmeter.llm.passages import (
    LINK_SCHEMA, PASSAGE_WORDS, gram_numbers, shared_passages, span_numbers, text_numbers, window_minimum)
from promptmeter.llm.words import text_slices
from promptmeter.sources.tables import spread

GRAM_WORDS = 5
#: A minimiser is the smallest of so many k-grams; words compared on each side.
WINDOW, SIDE = 9, 8
#: Words by which suffixes are sorted.
PREFIX_WORDS = PASSAGE_WORDS - SIDE
#: ``after`` and ``before`` hold 16 bits of each of eight words; ``place`` packs
#: the suffix's position and the text's number of words.
_SUFFIX = "prefix long, after long, after2 long, before long, before2 long, id long, place long"


def suffixes(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Prefix number, words after it and before it (16 bits each), and position
    of every kept suffix; then the number of words."""
    size = len(words)
    if size < PASSAGE_WORDS:
        return (*[np.zeros((0, 2), np.int64)] * 4, size)
    grams = gram_numbers(words, GRAM_WORDS)
    least = window_minimum(grams, WINDOW)
    # A gram is a minimiser if it equals the minimum of some window around it.
    padded = np.pad(least, WINDOW - 1)
    kept = grams == ~window_minimum(~padded, WINDOW)
    kept = np.flatnonzero(kept[: size - PREFIX_WORDS + 1])
    short = np.pad((words >> np.uint64(48)).astype(np.uint16), SIDE)
    around = np.lib.stride_tricks.sliding_window_view(short, SIDE)
    side = lambda at: np.ascontiguousarray(around[at]).view("<i8")
    prefix = gram_numbers(words, PREFIX_WORDS)[kept].astype(np.int64)
    return prefix, side(kept + PREFIX_WORDS + SIDE), side(kept), kept, size


def _equal_words(a: dict, b: dict, side: str, backward: bool) -> np.ndarray:
    same = np.stack([a[c] ^ b[c] for c in (side, side + "2")], axis=1).view(np.uint16)
    same = (same[:, ::-1] if backward else same) == 0
    return np.logical_and.accumulate(same, axis=1).sum(axis=1)


def _reach(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Words of the text before the suffix and after its prefix."""
    at = row["place"] >> 32
    return at, (row["place"] & 0xFFFFFFFF) - at - PREFIX_WORDS


def neighbour_links(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Compare each of the sorted suffixes with the one before it.

    Returns their links, and for every suffix which of its passages are open: a
    passage of the shortest length has 0 to ``SIDE`` of its words before the
    suffix, and is open if a neighbour with the same prefix doesn't share it,
    as a suffix further away may.
    """
    now = np.flatnonzero(rows["prefix"][1:] == rows["prefix"][:-1]) + 1
    a, b = ({k: v[i] for k, v in rows.items()} for i in (now - 1, now))
    (a_before, a_after), (b_before, b_after) = _reach(a), _reach(b)
    left = np.minimum(_equal_words(a, b, "before", True), np.minimum(a_before, b_before))
    right = np.minimum(_equal_words(a, b, "after", False), np.minimum(a_after, b_after))
    long = (left + right >= SIDE) & (a["id"] != b["id"])
    links = np.stack([a["id"], b["id"], a_before - left, a_before + PREFIX_WORDS + right,
                      b_before - left, b_before + PREFIX_WORDS + right])[:, long]
    lead = np.arange(SIDE + 1)
    alone = (lead > left[:, None]) | (SIDE - lead > right[:, None])
    open_ = np.zeros((len(rows["id"]), SIDE + 1), bool)
    open_[now - 1] |= alone
    open_[now] |= alone
    return links, open_


def open_passages(rows: dict[str, np.ndarray], open_: np.ndarray) -> np.ndarray:
    """A number for the words of every open passage, the text's id and the start."""
    before, after = _reach(rows)
    words = np.stack([rows[c] for c in ("before", "before2", "after", "after2")], axis=1).view(np.uint16)
    found = []
    for lead in range(SIDE + 1):
        at = np.flatnonzero(open_[:, lead] & (before >= lead) & (after >= SIDE - lead))
        around = np.ascontiguousarray(words[at, SIDE - lead:2 * SIDE - lead]).view("<u8")
        parts = [rows["prefix"][at].astype(np.uint64), *around.T, np.full(len(at), lead, np.uint64)]
        found.append(np.stack([gram_numbers(np.stack(parts), 4)[0].astype(np.int64), rows["id"][at],
                               before[at] - lead]))
    return np.concatenate(found, axis=1)


def equal_passages(links: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``links`` (LINK_SCHEMA) whose two passages have the same words.

    Neighbours are compared by a few bits of each word, so their links are checked
    by full hashes. Each text moves once, to all places asked of it, which its own
    length bounds; only a number for each place goes back to its link.
    """
    link = F.struct(*[c.split()[0] for c in LINK_SCHEMA.split(", ")]).alias("link")
    side = lambda x: F.struct(F.col(x).alias("id"), F.struct(
        F.col(f"{x}_from").alias("start"), F.col(f"{x}_to").alias("end"), link).alias("place"))
    places = links.select(F.inline(F.array(side("a"), side("b")))).groupBy("id").agg(F.collect_list("place").alias("places"))
    asked = texts.groupBy("id").agg(F.max("text").alias("text")).join(places, "id").select("text", "places")

    def number(batches):
        for batch in text_slices(batches, 0):
            for words, found in zip(text_numbers(batch.column(0).to_pylist()), batch.column(1)):
                found = found.values
                numbers = span_numbers(words, *(found.field(i).to_numpy() for i in range(2))).astype(np.int64)
                yield pa.RecordBatch.from_arrays([found.field(2), pa.array(numbers)], names=["link", "number"])

    schema = links.select(link).schema.add("number", "long")
    return asked.mapInArrow(number, schema).groupBy("link").agg(
        F.min("number").alias("one"), F.max("number").alias("two")).where("one = two").select("link.*")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that share at least 50 words in a row with another document.

    Returns one row per such document: ``id_col``, ``class_id``, ``n_links``
    (neighbours in the suffix order, not all partners) and ``passages``, spans
    of repeated words. Null, empty and short texts, and rows without an id,
    share nothing; rows with the same id count as one document. Equal suffixes
    pass a task as a sorted stream, whatever their number, and are linked to
    their neighbours, never all with each other. Every repeated passage links
    its documents, directly or over others.
    """
    names, link_names = ([c.split()[0] for c in s.split(", ")] for s in (_SUFFIX, LINK_SCHEMA))

    def keep(batches):
        for batch in text_slices(batches, 1):
            for doc, words in zip(batch.column(0).to_pylist(), text_numbers(batch.column(1).to_pylist())):
                prefix, after, before, at, size = suffixes(words)
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (prefix, *after.T, *before.T, np.full(len(at), doc), at << 32 | size)],
                        names=names)

    def result(links, passages):
        kinds = [pa.int64()] * 2 + [pa.int32()] * 4
        linked = [pa.array(x).cast(k) for x, k in zip(links, kinds)]
        number, doc, start = map(pa.array, passages)
        others = [doc, pa.nulls(len(doc), pa.int64()), start.cast(pa.int32()), *[pa.nulls(len(doc), pa.int32())] * 3]
        columns = [pa.concat_arrays(x) for x in zip(linked, others)]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.concat_arrays([pa.nulls(links.shape[1], pa.int64()), number])], names=[*link_names, "passage"])

    def compare(batches):
        last = last_open = None
        for batch in batches:
            rows = {c: batch.column(i).to_numpy() for i, c in enumerate(names)}
            if last:
                rows = {c: np.concatenate([last[c], rows[c]]) for c in names}
            if not len(rows["id"]):
                continue
            links, open_ = neighbour_links(rows)
            if last:
                open_[0] |= last_open
            # The last suffix waits for the one after it.
            yield result(links, open_passages({c: v[:-1] for c, v in rows.items()}, open_[:-1]))
            last, last_open = {c: v[-1:] for c, v in rows.items()}, open_[-1]
        if last:
            yield result(np.zeros((6, 0), np.int64), open_passages(last, last_open[None]))

    def meet(batches):
        last = None
        for batch in batches:
            rows = [batch.column(i).to_numpy() for i in range(3)]
            rows = [np.concatenate(x) for x in zip(last, rows)] if last else rows
            last = [x[-1:] for x in rows]
            passage, doc, start = rows
            hit = np.flatnonzero((passage[1:] == passage[:-1]) & (doc[1:] != doc[:-1]))
            a, b = start[hit], start[hit + 1]
            columns = [doc[hit], doc[hit + 1], a, a + PASSAGE_WORDS, b, b + PASSAGE_WORDS]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=link_names)

    texts = spread(docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")))
    order = texts.mapInArrow(keep, _SUFFIX).repartition("prefix").sortWithinPartitions(
        *names)
    found = checkpointed(order.mapInArrow(compare, f"{LINK_SCHEMA}, passage long"), free=True)
    left_open = found.where("passage is not null").select("passage", "a", "a_from")
    further = left_open.repartition("passage").sortWithinPartitions("passage", "a", "a_from").mapInArrow(
        meet, LINK_SCHEMA)
    links = found.where("passage is null").drop("passage").union(further)
    return shared_passages(equal_passages(links, texts), id_col)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents with passages that other documents repeat word for word."""
    return repeated_passages(read_table(spark, root, "documents"))
