"""Score documents for toxicity with a sparse linear model.

The model is a logistic regression over hashed word features: words, word
stems, pairs of neighbouring words and pairs that skip a word. It is fitted by
FTRL-proximal, which gives every feature its own learning rate and keeps
features without enough evidence at exactly zero, so the fitted model is a
short list of weights that every task can hold.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmeter.llm.common import read_table
from promptmeter.sources.tables import spread

#: Hashed features; bounds the model at 2**20 weights.
FEATURE_BITS = 20
#: Labelled documents the model is fitted on, at most.
TRAINING_DOCS = 20_000
#: Score from which a document counts as toxic.
THRESHOLD = 0.7
_STEM = 4
#: ASCII characters other than letters and digits end a word.
_TO_SPACE = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
#: Odd multipliers that tell the kinds of features apart.
_WORD, _STEMS, _LEFT, _RIGHT, _SKIP = (np.uint32(x) for x in (
    0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1))


def features(text: str | None) -> np.ndarray:
    """Hashed features of a text, repeats included; none for a text without words."""
    words = (text or "").lower().encode("utf-8", "replace").translate(_TO_SPACE).split()
    crc = zlib.crc32
    word = np.array([crc(w) for w in words], np.uint32)
    stem = np.array([crc(w[:_STEM]) for w in words], np.uint32)
    mixed = np.concatenate([
        word * _WORD, stem * _STEMS, word[:-1] * _LEFT ^ word[1:] * _RIGHT,
        word[:-2] * _SKIP ^ word[2:] * _RIGHT])
    mixed ^= mixed >> np.uint32(15)
    return (mixed * _WORD >> np.uint32(32 - FEATURE_BITS)).astype(np.int32)


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 5, alpha: float = 1.0,
             beta: float = 1.0, l1: float = 6.0, l2: float = 1.0, toxic_weight: float = 3.0,
             min_rows: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Fit on rows of distinct feature numbers; returns the features whose
    weight isn't zero, and their weights. The last feature number is the
    intercept, which has no penalty. Toxic rows, the rare class, count
    ``toxic_weight`` times; features in fewer than ``min_rows`` rows are left
    out."""
    size = (1 << FEATURE_BITS) + 1
    seen = np.zeros(size, np.int32)
    for at in rows:
        seen[at] += 1
    rows = [at[seen[at] >= min_rows] for at in rows]
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        zs = z[at]
        w = -(zs - np.sign(zs) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        w[np.abs(zs) <= l1] = 0
        return w

    bias_z = bias_n = 0.0
    for _ in range(epochs):
        for at, y in zip(rows, labels):
            w = weights(at)
            bias = -bias_z / ((beta + bias_n ** .5) / alpha)
            g = (float(sigmoid(w.sum() + bias)) - y) * (toxic_weight if y else 1)
            root = np.sqrt(n[at])
            z[at] += g - (np.sqrt(n[at] + g * g) - root) / alpha * w
            n[at] += g * g
            bias_z += g - ((bias_n + g * g) ** .5 - bias_n ** .5) / alpha * bias
            bias_n += g * g
    all_at = np.flatnonzero(np.abs(z) > l1)
    return (np.append(all_at, size - 1).astype(np.int32),
            np.append(weights(all_at), -bias_z / ((beta + bias_n ** .5) / alpha)))


def is_held_out(id_col: str = "doc_id"):
    """Whether a document's label is kept back for testing: a third of all ids."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_docs: int = TRAINING_DOCS) -> dict[int, float]:
    """Fit the model on labelled documents that aren't held out.

    Returns the weight of each feature that has one. With more than
    ``max_docs`` labelled documents, those with the smallest hashed ids are
    taken. Features are computed where the documents lie; one task then fits
    the model, as each step of the method builds on the one before. Null
    labels and ids are left out, and without any label the model is empty.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & ~is_held_out(id_col))
              .groupBy(F.col(id_col).cast("long").alias("id"))
              .agg(F.max((F.col(label_col) > 0).cast("int")).alias("y"))
              .orderBy(F.xxhash64("id"), "id").limit(max_docs))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def extract(batches):
        for batch in batches:
            rows = [np.unique(features(t)) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(rows, pa.list_(pa.int32()))],
                names=["id", "y", "at"])

    def fit(batches):
        rows = []
        for batch in batches:
            at = batch.column(2)
            rows += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                        (at[i].values.to_numpy() for i in range(len(at))))
        if rows:
            # The fitted weights don't depend on the order in which rows arrive.
            rows.sort(key=lambda r: (zlib.crc32(str(r[0]).encode()), r[0], len(r[2])))
            at, weights = fit_ftrl([r[2] for r in rows], np.array([r[1] for r in rows]))
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights)], names=["at", "w"])

    rows = chosen.join(texts, "id").select("id", "y", "text").mapInArrow(
        extract, "id long, y int, at array<int>")
    return {r.at: r.w for r in rows.repartition(1).mapInArrow(fit, "at int, w double").collect()}


def score(docs: DataFrame, model: dict[int, float], text_col: str = "text",
          score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the likelihood from 0 to 1 that a text is toxic.

    A null or empty text gets the score of a text without any known feature.
    """
    known = np.array(sorted(model), np.int64)
    values = np.array([model[at] for at in sorted(model)])

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.zeros((1 << FEATURE_BITS) + 1)
        weights[known] = values
        for batch in texts:
            sums = []
            for text in batch:
                at = features(text)
                sums.append(weights[np.unique(at[weights[at] != 0])].sum() + weights[-1])
            yield pd.Series(sigmoid(np.array(sums, float)))

    return docs.withColumn(score_col, F.pandas_udf("double")(run)(F.col(text_col).cast("string")))


def toxic_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1: toxic), by a model fitted
    on those of them that have a label in ``labels``."""
    scored = score(spread(docs), train(docs, labels, id_col, text_col), text_col)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return toxic_documents(docs, read_table(spark, root, "labels")).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted")
