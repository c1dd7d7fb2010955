"""Exact search for the vectors with the highest inner products.

Components are quantised to integers and stored as a bit-sliced index: one
bitmap per component and binary digit, with a bit for every vector of a block.
A query adds the slices up with bitmap arithmetic, which gives the bit slices
of all scores at once, and selects the top rows from the most significant
slice downward. Rows tied at the boundary are resolved by their ids.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptmeter.llm.common import checkpointed, read_table

SCALE = 64
TOP = 20
QUERY_EVERY = 20
#: Vectors in a block of the index, and queries answered together.
BLOCK, QUERIES = 65_536, 128


def slice_bits(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps (component, digit, words) of ``values - lowest``, and ``lowest``.

    Bit i of a bitmap belongs to row i; bits beyond the last row are zero.
    """
    lowest = int(values.min())
    above = (values - lowest).T
    digits = max(1, int(above.max()).bit_length())
    bits = np.zeros((above.shape[0], digits, -(-len(values) // 64) * 64), np.uint8)
    for b in range(digits):
        bits[:, b, : len(values)] = above >> b & 1
    return np.packbits(bits, axis=2, bitorder="little").view("<u8"), lowest


def add_slices(by_weight: list[np.ndarray]) -> list[np.ndarray]:
    """Sum bitmaps whose bits count 2**weight; returns one bitmap per digit."""
    sums, carries, weight = [], [], 0
    while weight < len(by_weight) or carries:
        own = [by_weight[weight]] if weight < len(by_weight) else []
        rows, carries = np.concatenate(own + carries), []
        while len(rows) > 1:
            third = len(rows) // 3
            if third:
                a, b, c = rows[:third], rows[third:2 * third], rows[2 * third:3 * third]
                odd = a ^ b
                carries.append(a & b | c & odd)
                rows = np.concatenate([odd ^ c, rows[3 * third:]])
            else:
                carries.append(rows[:1] & rows[1:])
                rows = rows[:1] ^ rows[1:]
        sums.append(rows[0] if len(rows) else None)
        weight += 1
    return sums


def top_rows(sums: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """The k allowed rows with the highest sums, lower rows first among equals."""
    sure, open_ = np.zeros_like(allowed), allowed
    for digit in reversed(sums):
        ones = open_ & digit
        n = int(np.bitwise_count(sure | ones).sum())
        if n > k:
            open_ = ones
        else:
            sure, open_ = sure | ones, open_ & ~digit
            if n == k:
                break
    rows = lambda bits: np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
    certain = rows(sure)
    return np.concatenate([certain, rows(open_)[: k - len(certain)]])


def search_block(ids: np.ndarray, planes: np.ndarray, lowest: int, query_id: int, query: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the block's k best rows, without the query's own."""
    components, digits, words = planes.shape
    top = (1 << digits) - 1
    # A negative factor adds the complement, which differs by a constant.
    both = np.concatenate([planes, ~planes]).reshape(-1, words)
    size = np.abs(query)
    factor_bits = max(1, int(size.max()).bit_length())
    at, shift = np.nonzero(size[:, None] >> np.arange(factor_bits) & 1)
    row = (((query[at] < 0) * components + at) * digits)[:, None] + np.arange(digits)
    weight = shift[:, None] + np.arange(digits)
    sums = add_slices([both[row[weight == w]] for w in range(factor_bits + digits - 1)])
    sums = [s if s is not None else np.zeros(words, "<u8") for s in sums]
    allowed = np.zeros(words * 64, np.uint8)
    allowed[: len(ids)] = ids != query_id
    rows = top_rows(sums, np.packbits(allowed, bitorder="little").view("<u8"), k)
    score = np.full(len(rows), lowest * int(query.sum()) - top * int(size[query < 0].sum()), np.int64)
    for digit, bits in enumerate(sums):
        score += (bits[rows // 64] >> (rows % 64).astype("u8") & np.uint64(1)).astype(np.int64) << digit
    return ids[rows], score


def exact_top_k(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = TOP,
                query_every: int = QUERY_EVERY, scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank``, id and ``score`` of the k best rows for each query.

    Components become floor(scale * x). Queries are the rows whose id is
    divisible by ``query_every``; they are compared with all other rows, block
    by block. Ties go to the smaller id. Rows whose id is null, or whose
    vector is null, empty or holds a null or non-finite component, take no
    part; shorter vectors count as filled up with zeros. Scaled components
    must fit 24 bits.
    """
    value = F.col(vector_col)
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = checkpointed(vectors.where(F.col(id_col).isNotNull() & (F.size(value) > 0) & usable).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")))
    queries = rows.where(F.col("id") % query_every == 0)
    total, width, asked = *rows.agg(F.count("*"), F.max(F.size("v"))).first(), queries.count()
    width, blocks, chunks = width or 1, total // BLOCK + 1, asked // QUERIES + 1

    def matrix(values) -> np.ndarray:
        out = np.zeros((len(values), width), np.int64)
        for i, v in enumerate(values):
            out[i, : len(v)] = v
        return out

    def index(group: pd.DataFrame) -> pd.DataFrame:
        group, found = group.sort_values("id"), []
        for at in range(0, len(group), BLOCK):
            part = group.iloc[at:at + BLOCK]
            planes, lowest = slice_bits(matrix(part.v))
            found.append((part.id.to_numpy("<i8").tobytes(), planes.tobytes(), planes.shape[1], lowest))
        return pd.DataFrame(found, columns=["ids", "planes", "digits", "lowest"])

    def search(frames):
        for frame in frames:
            for r in frame.itertuples():
                ids = np.frombuffer(r.ids, "<i8")
                planes = np.frombuffer(r.planes, "<u8").reshape(width, r.digits, -1)
                for query in r.queries:
                    found, score = search_block(ids, planes, r.lowest, query["id"], matrix([query["v"]])[0], k)
                    yield pd.DataFrame({"query_id": query["id"], "found": found, "score": score})

    part = F.pmod(F.xxhash64("id"), F.lit(blocks))
    indexed = rows.groupBy(part.alias("block")).applyInPandas(
        index, "ids binary, planes binary, digits int, lowest long")
    asked_together = queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk")).agg(
        F.collect_list(F.struct("id", "v")).alias("queries"))
    work = (indexed.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
            .join(asked_together, "chunk").repartition(min(blocks * chunks, 2000)))
    best = work.select("ids", "planes", "digits", "lowest", "queries").mapInPandas(
        search, "query_id long, found long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("found").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the highest quantised inner product, per query."""
    return exact_top_k(read_table(spark, root, "embeddings"))
