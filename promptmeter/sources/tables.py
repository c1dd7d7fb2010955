"""Readers for the feed, the landed tables and the daily rollup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmeter.runtime import spark_context, table_path
from promptmeter.schemas import MODEL_DAILY_COLUMNS

FEED_TABLE = "telemetry_feed"
PROMPT_TABLE = "prompt_log"
RESPONSE_TABLE = "response_log"
ROLLUP_TABLE = "daily_rollup"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work (JSON parsing, regular expressions,
    hashing) at least one partition per core.

    A large table is read in many splits and passes through unchanged. A
    small one that Spark reads as a few splits (one file with one row group)
    would leave all the work to a few tasks, so it is spread round-robin.
    """
    context = spark_context(df.sparkSession)
    if context is None:
        return df
    cores = context.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """Raw feed records: key, value, topic, partition, offset, timestamp."""
    return read_table(spark, root, FEED_TABLE)


def read_prompt_log(spark: SparkSession, root: str) -> DataFrame:
    """Landed prompt events."""
    return read_table(spark, root, PROMPT_TABLE)


def read_response_log(spark: SparkSession, root: str) -> DataFrame:
    """Landed response events."""
    return read_table(spark, root, RESPONSE_TABLE)


def day_from_text(day: Column) -> Column:
    """A date from the first ten characters (yyyy-mm-dd) of a day's text.

    Snapshots store the day either as ``2026-02-03`` or as
    ``2026-02-03 00:00:00``; text that is not a valid date gives null.
    """
    head = F.substring(day.cast("string"), 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), head.try_cast("date"))


def type_model_daily(df: DataFrame) -> DataFrame:
    """The six daily model columns, with ``day`` typed as a date."""
    day_type = dict(df.dtypes).get("day")
    day = F.col("day") if day_type == "date" else day_from_text(F.col("day"))
    return df.select(
        day.alias("day"),
        F.col("model").cast("string").alias("model"),
        F.col("requests").cast("bigint").alias("requests"),
        F.col("p95_latency_ms").cast("bigint").alias("p95_latency_ms"),
        F.col("total_cost_usd").cast("double").alias("total_cost_usd"),
        F.col("error_rate").cast("double").alias("error_rate"),
    )


def read_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The daily model rollup snapshot, day typed as a date; every row kept."""
    return type_model_daily(read_table(spark, root, ROLLUP_TABLE))


__all__ = [
    "FEED_TABLE", "MODEL_DAILY_COLUMNS", "PROMPT_TABLE", "RESPONSE_TABLE", "ROLLUP_TABLE",
    "day_from_text", "read_daily_rollup", "read_feed", "read_prompt_log",
    "read_response_log", "read_table", "spread", "type_model_daily",
]
