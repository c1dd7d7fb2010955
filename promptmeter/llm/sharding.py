"""Put documents into shards of equal size that keep linked documents together.

Balanced label propagation: documents start spread evenly; in every round,
those that share a text move to the shard where most of their copies are, as
far as capacity allows. A last step evens out the counts exactly and moves
documents without links first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promptmeter.llm.common import checkpointed, read_table
from promptmeter.sources.tables import spread

SHARDS = 24
ROUNDS = 4
#: Rows that one task numbers at a time.
NUMBERED_ROWS = 50_000


def number_rows(df: DataFrame, by: str, order: list[str], total: int, first: str = "_bucket") -> DataFrame:
    """``df`` with ``number``, gapless from 0 within each value of ``by``.

    Rows are numbered in many small buckets, each starting where the one
    before it ends, so no task sorts all rows of a value. Rows with a small
    ``first`` get the lower numbers, if ``df`` has that column.
    """
    buckets = total // NUMBERED_ROWS + 1
    rank = F.col(first) if first in df.columns else F.lit(0)
    df = df.withColumn("_b", rank * buckets + F.pmod(F.xxhash64(*order), F.lit(buckets)))
    starts = df.groupBy(by, "_b").agg(F.count("*").alias("_n")).select(
        by, "_b", (F.sum("_n").over(Window.partitionBy(by).orderBy("_b")) - F.col("_n")).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(by, "_b").orderBy(*order))
    return (df.withColumn("_inside", inside).join(starts, [by, "_b"])
            .withColumn("number", F.col("_start") + F.col("_inside") - 1)
            .drop("_b", "_start", "_inside"))


def _counts(state: DataFrame, column: str, shards: int) -> list[int]:
    found = {r[0]: r[1] for r in state.groupBy(column).count().collect()}
    return [found.get(s, 0) for s in range(shards)]


def propagate(state: DataFrame, capacity: int, shards: int, turn: int = 0) -> DataFrame:
    """One round: rows (``link``, ``shard``, ...) move to the shard that holds
    most rows of their link, any of these if tied. Links with more rows than a
    shard can hold stay as they are."""
    there = state.groupBy("link", "shard").agg(F.count("*").alias("n"))
    best = there.groupBy("link").agg(
        F.max(F.struct("n", F.xxhash64("link", "shard").alias("draw"), "shard"))["shard"].alias("target"),
        F.sum("n").alias("linked"))
    wish = checkpointed(state.join(best.where("linked > 1"), "link", "left").withColumn(
        "target", F.when(F.col("linked") <= capacity, F.col("target")).otherwise(F.col("shard"))))
    stay, come = [0] * shards, [0] * shards
    for at, to, rows, linked in wish.groupBy("shard", "target").agg(F.count("*"), F.count("linked")).collect():
        if at == to:
            stay[at] = linked
        else:
            come[to] += rows
    # Rows without links make room later, so only linked ones that stay take it up.
    # A shard takes the share of arrivals that it has room for, link by link.
    share = F.array(*[F.lit(min(1.0, max(0, capacity - stay[s]) / max(1, come[s]))) for s in range(shards)])
    lot = F.pmod(F.xxhash64(F.col("link"), F.lit("lot"), F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
    return wish.withColumn("shard", F.when(lot < F.get(share, F.col("target")), F.col("target"))
                           .otherwise(F.col("shard"))).drop("target", "linked")


def balanced_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``id_col``, ``size``, ``text_crc32``, ``shard``, ``slot`` of every row.

    The numbers of rows in any two shards differ by one at most. Equal texts
    share a shard where that allows it. ``size`` is the text's UTF-8 length
    plus 8 bytes; null texts count as empty. Slots number a shard's rows from
    0 without gaps. Repeated rows are placed one by one.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    state = spread(docs).select(
        F.col(id_col), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("link"))
    order = ["link", id_col, "size"]
    state = checkpointed(state.withColumn("shard", F.pmod(F.xxhash64(*order, F.lit(1)), F.lit(shards)).cast("int")))
    total = state.count()
    capacity = -(-total // shards)
    for turn in range(rounds):
        state = checkpointed(propagate(state, capacity, shards, turn))

    # Larger shards get the larger quotas; what is over moves to where room is.
    now = _counts(state, "shard", shards)
    larger = set(sorted(range(shards), key=lambda s: (-now[s], s))[: total % shards])
    quota = [total // shards + (s in larger) for s in range(shards)]
    linked = state.groupBy("link").agg(F.count("*").alias("_linked"))
    # Rows without links move first, then those of links that no shard can hold.
    state = state.join(linked, "link").withColumn("_bucket", F.when(F.col("_linked") == 1, 2).when(
        F.col("_linked") > capacity, 1).otherwise(0)).drop("_linked")
    placed = checkpointed(number_rows(state, "shard", order, total)
                          .withColumn("over", F.col("number") >= F.get(F.array(*map(F.lit, quota)), F.col("shard")))
                          .drop("number", "_bucket"))
    room, free = [], 0
    for s in range(shards):
        if quota[s] > now[s]:
            free += quota[s] - now[s]
            room.append(F.struct(F.lit(free).cast("long").alias("upto"), F.lit(s).alias("shard")))
    stay = placed.where(~F.col("over"))
    if room:
        moved = number_rows(placed.where("over").withColumn("_all", F.lit(0)), "_all", order, total)
        moved = moved.withColumn("shard", F.filter(
            F.array(*room), lambda r: r["upto"] > F.col("number"))[0]["shard"])
        stay = stay.unionByName(moved.select(*stay.columns))
    return number_rows(checkpointed(stay), "shard", order, total).select(
        id_col, "size", "text_crc32", "shard", F.col("number").alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, with equal numbers of rows per shard."""
    placed = balanced_shards(read_table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
