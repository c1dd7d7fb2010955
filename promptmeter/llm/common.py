"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmeter.runtime import shared_dir, table_path

#: Translation that lower-cases the ASCII letters and nothing else.
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def unused_name(df: DataFrame, name: str) -> str:
    """``name`` for a working column, with underscores added while ``df`` has one so called."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: Whether Spark deletes a query's shuffle files as soon as it ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(df: DataFrame, free: bool = False) -> DataFrame:
    """``df`` stored in the cluster's shared checkpoint folder.

    Later steps read the stored rows, so nothing is computed twice and a lost
    executor costs a reread, not the whole lineage. With ``free``, the shuffle files
    behind it go at once, not when Spark's driver next collects garbage; take it where
    a large shuffle leaves few rows.
    """
    spark = df.sparkSession
    shared_dir(spark)
    if not free:
        return df.checkpoint()
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        # The setting holds for queries planned from here on.
        return df.select("*").checkpoint()
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used several times inside a higher-order function is
    otherwise computed again for every element.
    """
    return F.transform(F.array(value), body)[0]


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected graph in ``edges`` (a, b: long).

    Returns ``node``, ``component`` for every node that has a link, where
    ``component`` is the smallest node reachable. Rounds of linking each
    node's larger neighbours, then its smaller ones, to the smallest node
    around it turn every component into a star. A round needs one minimum per
    node and one join, so a node with very many links is never gathered in
    one place, and the number of rounds grows with the logarithm of the
    graph's width.
    """
    edges = checkpointed(edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    previous = None
    while True:
        edges = _to_smallest(edges, larger_only=True)
        edges = checkpointed(_to_smallest(edges, larger_only=False))
        # The edge set no longer changes exactly when all are stars.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == previous:
            break
        previous = state
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One half round: ``u > v`` holds for the edges taken and returned.

    With ``larger_only`` every node links its larger neighbours to the smallest
    node among itself and all neighbours; otherwise its smaller neighbours and
    itself.
    """
    if larger_only:
        both = edges.union(edges.select("v", "u")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("m"))
        least = least.select("node", F.least("node", "m").alias("m"))
        linked = both.join(least, "node").where("near > node").select("near", "m")
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "node")
        linked = edges.withColumnRenamed("u", "node").join(least, "node").select("v", "m")
        linked = linked.union(least.select("node", "m"))
    return linked.toDF("u", "v").where("u <> v").distinct()
