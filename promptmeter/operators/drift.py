"""Notice when producers change their messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promptmeter.functions.time import utc_date
from promptmeter.operators.decode import parse_once


def _json_type():
    """The JSON type of ``value``, a variant, which tells numbers apart further."""
    kind = F.schema_of_variant("value")
    return (F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
            .otherwise("number"))


def message_drift(feed: DataFrame) -> DataFrame:
    """The fields of each topic's messages by day: how many hold them, with which
    types, and which of these are new.

    All messages count that hold one JSON object, also those that ingest rejects,
    and redeliveries once. A field keeps its row on every later day, so one that
    producers dropped shows with no messages. Messages are folded to counts by
    field and type at once; what follows reads that small table.
    """
    messages = parse_once(feed.dropDuplicates(["topic", "partition", "offset"]).select("topic", "timestamp", "value"),
                          fields=None).where(F.col("_doc").isNotNull())
    held = messages.select("topic", utc_date(F.col("timestamp")).alias("day"),
                           F.explode_outer(F.col("_doc").cast("map<string,variant>")).alias("field", "value"))
    # A message without fields still makes its day one that has messages.
    counts = held.groupBy("topic", "day", "field", _json_type().alias("type")).agg(F.count(F.lit(1)).alias("n"))
    totals = messages.groupBy("topic", utc_date(F.col("timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("total"))
    first = F.min("day").over(Window.partitionBy("topic", "field", "type"))
    fields = counts.where("field is not null").withColumn("is_new", first == F.col("day")).groupBy("topic", "day", "field").agg(
        F.sum("n").alias("n"), F.array_sort(F.collect_set("type")).alias("types"),
        F.array_sort(F.collect_set(F.when(F.col("is_new"), F.col("type")))).alias("new_types"))
    known = fields.groupBy("topic", "field").agg(F.min("day").alias("since"))
    none = F.array().cast("array<string>")
    return totals.join(known, "topic").where("day >= since").join(fields, ["topic", "day", "field"], "left").select(
        "topic", "day", "field", F.coalesce("n", F.lit(0)).alias("messages"),
        (F.col("total") - F.coalesce("n", F.lit(0))).alias("absent"),
        F.coalesce("types", none).alias("types"), F.coalesce("new_types", none).alias("new_types"))
