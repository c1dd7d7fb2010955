"""Rank documents for queries with hashed max-sketches.

A term's impact is what it adds to a document's score before its weight. Each
document's impacts are folded into a short vector that keeps the largest one at
every hashed coordinate, so looking up a query's terms there never gives too
little: one matrix product bounds the scores of many documents for all queries.
Documents are then scored exactly in the order of their bounds, until no bound
reaches the lowest score kept.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptmeter.llm.common import UPPER, read_table
from promptmeter.llm.words import byte_table, split_words, text_slices
from promptmeter.sources.tables import spread

TOP = 50
#: Coordinates of a sketch, documents sketched at once, and those scored between two looks at the bounds.
SKETCH, SKETCHED, SCORED = 2048, 2048, 64
#: Queries answered in one pass over the documents, and their terms at most (one query at least).
BLOCK_ITEMS, BLOCK_TERMS = 256, 200_000
#: ASCII characters other than letters and digits end a term.
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TABLE = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))
#: Numbers that stand for totals among the counts of terms.
_DOCUMENTS, _LENGTH = -1, -2


class Queries:
    """The terms of a block of queries, numbered in the order of their coordinates."""

    def __init__(self, items: list[set[str]], coordinates: int):
        self.coordinates = coordinates
        place = {t: zlib.crc32(t.encode()) % coordinates for terms in items for t in terms}
        self.terms = sorted(place, key=lambda t: (place[t], t))
        number = {t: i for i, t in enumerate(self.terms)}
        self.known = pa.array([t.encode() for t in self.terms], pa.binary())
        self.place = np.array([place[t] for t in self.terms], np.int64)
        self.items = [np.array(sorted(number[t] for t in terms), np.int64) for terms in items]

    def weigh(self, counts: dict[int, int]) -> None:
        """Weigh the terms by the number of documents that hold them."""
        self.documents, self.length = counts.get(_DOCUMENTS, 0), counts.get(_LENGTH, 0)
        self.weights = np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * counts.get(i, 0) + 1)))
                                 for i in range(len(self.terms))], np.int64)
        self.lookup = np.zeros((self.coordinates, len(self.items)))
        for item, terms in enumerate(self.items):
            np.add.at(self.lookup[:, item], self.place[terms], self.weights[terms])

    def occurrences(self, texts: list[bytes | None]) -> tuple[np.ndarray, ...]:
        """Text, term and frequency of all query terms in ``texts``, and the texts' lengths in terms."""
        words, text = split_words(texts, _TABLE)
        term = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy().astype(np.int64)
        hit = term >= 0
        pair, frequency = np.unique(text[hit] * len(self.terms) + term[hit], return_counts=True)
        return *divmod(pair, max(1, len(self.terms))), frequency, np.bincount(text, minlength=len(texts))


class Best:
    """The highest-scoring documents of one query so far."""

    def __init__(self, top: int):
        self.top, self.least = top, 1
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        hit = scores >= self.least
        ids, scores = np.append(self.ids, ids[hit]), np.append(self.scores, scores[hit])
        order = np.lexsort((ids, -scores))[:self.top]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.top:
            self.least = int(self.scores[-1])


def score_texts(queries: Queries, ids: np.ndarray, texts: list[bytes | None], best: list[Best]) -> None:
    """Add those of ``texts`` to ``best`` that belong there."""
    text, term, frequency, length = queries.occurrences(texts)
    if not len(text):
        return
    norm = 100 - 50 + 50 * length * queries.documents // queries.length
    impact = 1_000_000_000 * frequency // (1000 * frequency + 20 * norm[text])
    # Terms are ordered by coordinate, so those folded together stand together.
    cell = text * queries.coordinates + queries.place[term]
    first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
    sketch = np.zeros(len(texts) * queries.coordinates)
    sketch[cell[first]] = np.maximum.reduceat(impact, first)
    # The sums are whole numbers; the slack covers those too large to be exact.
    bounds = sketch.reshape(len(texts), queries.coordinates) @ queries.lookup * (1 + 1e-9)
    start = np.searchsorted(text, np.arange(len(texts) + 1))
    weight = np.zeros(len(queries.terms), np.int64)
    for item, terms in enumerate(queries.items):
        bound, found = bounds[:, item], best[item]
        order = np.flatnonzero(bound >= found.least)
        order = order[np.argsort(-bound[order], kind="stable")]
        weight[terms] = queries.weights[terms]
        for at in range(0, len(order), SCORED):
            if bound[order[at]] < found.least:
                break
            rows = order[at:at + SCORED]
            size = start[rows + 1] - start[rows]
            before = np.cumsum(size) - size
            entry = np.arange(size.sum()) + np.repeat(start[rows] - before, size)
            found.add(ids[rows], np.add.reduceat(impact[entry] * weight[term[entry]], before))
        weight[terms] = 0


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[set[str]]]]:
    """The items' ids and terms, in blocks that fit in a task; ``items`` has a row for
    each item and term, in order, and passes through the driver a part at a time."""
    names, terms, size = [], [], 0
    for name, term in items.toLocalIterator():
        if not names or names[-1] != name:
            if len(names) == BLOCK_ITEMS or size >= BLOCK_TERMS:
                yield names, terms
                names, terms, size = [], [], 0
            names.append(name)
            terms.append(set())
        terms[-1].add(term)
        size += 1
    if names:
        yield names, terms


def _best_of_block(docs: DataFrame, items: list[set[str]], top: int, coordinates: int) -> DataFrame:
    """Each task's best documents (item, id, score) for a block of items."""
    queries = Queries(items, coordinates)

    def count(batches):
        for batch in text_slices(batches, 1):
            _, term, _, length = queries.occurrences(batch.column(1).to_pylist())
            held = np.bincount(term, minlength=len(queries.terms))
            found = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found, [_DOCUMENTS, _LENGTH])),
                 pa.array(np.append(held[found], [np.count_nonzero(length), length.sum()]))], names=["term", "n"])

    def rank(batches):
        best = [Best(top) for _ in items]
        for batch in text_slices(batches, 1):
            for at in range(0, batch.num_rows, SKETCHED):
                part = batch.slice(at, SKETCHED)
                score_texts(queries, part.column(0).to_numpy(), part.column(1).to_pylist(), best)
        for item, found in enumerate(best):
            if len(found.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found.ids), item)), pa.array(found.ids), pa.array(found.scores)],
                    names=["item", "id", "score"])

    # One row for each term of the block, however many documents there are.
    counts = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    queries.weigh(dict(map(tuple, counts)))
    return docs.mapInArrow(rank, "item long, id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id",
                     text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                     coordinates: int = SKETCH) -> DataFrame:
    """The ``top`` documents for each item: ``item_col``, ``rank``, ``id_col``, ``score``.

    All documents are ranked; rarer terms weigh more, and long documents gain less
    from a term. The number of ``coordinates`` in a sketch changes the time it takes, not
    the result. Equal scores go by the smaller id, and documents that share no term
    with an item are not returned. Null and empty texts hold no terms. Documents
    and items without an id are left out; documents that share one are ranked each
    by itself, and items that share one are one item with the terms of all.
    """
    spark = docs.sparkSession
    texts = spread(docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text")))
    terms = F.array_distinct(F.split(F.translate(F.col(item_text_col).cast("string"), UPPER, UPPER.lower()), _BREAKS))
    listed = items.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).alias("name"), F.explode(terms).alias("term")).where("term <> ''").distinct().orderBy(
        "name", "term")
    schema = T.StructType([T.StructField("item", T.LongType()), listed.schema["name"]])
    best = spark.createDataFrame([], T.StructType([schema["name"], *(
        T.StructField(c, T.LongType()) for c in ("id", "score"))]))
    for names, block in _blocks(listed):
        numbered = spark.createDataFrame([*enumerate(names)], schema)
        best = best.union(_best_of_block(texts, block, top, coordinates).join(F.broadcast(numbered), "item").select(*best.columns))
    order = Window.partitionBy("name").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
