"""Storage layout of the landed (bronze), sessions (silver) and daily model
(gold) tables.

Landed tables are appended to and partitioned by arrival ``date`` and
two-digit ``hour``. Sessions and the daily model table are partitioned by
activity ``day``, and their days are replaced in one step (see ``days``). Paths may use any Hadoop file system scheme (``s3a://``,
``hdfs://``, local).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from promptmeter.schemas import (
    LANDED_PROMPT, LANDED_REJECT, LANDED_RESPONSE, MODEL_DAILY, SESSIONS)
from promptmeter.sources.copies import read_current
from promptmeter.sources.days import DayWriter, read_days
from promptmeter.sources.tables import type_model_daily

PROMPTS = "prompts"
RESPONSES = "responses"
REJECTS = "rejects"
SESSIONS_TABLE = "silver/sessions"
MODEL_DAILY_TABLE = "gold/model_daily"
LANDED_SCHEMAS = {PROMPTS: LANDED_PROMPT, RESPONSES: LANDED_RESPONSE, REJECTS: LANDED_REJECT}

# Files larger than this are split while writing; small enough to be spill
# friendly, large enough that readers are not dominated by per-file cost.
DEFAULT_RECORDS_PER_FILE = 5_000_000


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (a read of it resolves)."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException:
        return False
    return True


def landed_path(root: str, kind: str) -> str:
    """Folder of the landed table ``kind`` (prompts, responses or rejects)."""
    return f"{root.rstrip('/')}/bronze/{kind}"


def copies_path(root: str, kind: str) -> str:
    """Folder of the rewritten files of the landed table ``kind``."""
    return f"{root.rstrip('/')}/copies/{kind}"


def write_landed(df: DataFrame, root: str, kind: str,
                 records_per_file: int = DEFAULT_RECORDS_PER_FILE) -> None:
    """Append rows to a landed table, partitioned by arrival date and hour.

    Each task writes its own files into the arrival partitions it holds; rows
    are not shuffled by partition, because one ingest run lands nearly all its
    rows in the same hour and a shuffle by hour would funnel them into a
    single task. An empty DataFrame writes no data files.
    """
    (df.write.mode("append")
       .option("maxRecordsPerFile", records_per_file)
       .partitionBy("date", "hour")
       .parquet(landed_path(root, kind)))


def read_landed(spark: SparkSession, root: str, kind: str, schema: T.StructType | None = None
                ) -> DataFrame:
    """All rows of a landed table, with ``date`` and ``hour`` recovered from paths.

    The table's declared schema is used unless another is given, so the read
    skips inference and keeps ``hour`` as two-digit text. Files that compaction
    or erasure replaced aren't opened.
    """
    return read_current(spark, landed_path(root, kind), copies_path(root, kind), schema or LANDED_SCHEMAS[kind])


def by_partition(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Group rows by their output partition (default: ``day``) before a partitioned write.

    Without it every task of a join writes a small file into every day it
    holds. A ``rebalance`` hint lets AQE cut the data into output tasks of
    about ``spark.sql.adaptive.advisoryPartitionSizeInBytes``, merging small
    days into one task and splitting a busy day over several, so files come
    out large and no task writes an unbounded day.
    """
    return df.hint("rebalance", *(partition_cols or ("day",)))


def write_sessions(df: DataFrame, root: str) -> None:
    """Replace the whole sessions table, partitioned by day."""
    _write_whole(df, root, SESSIONS_TABLE, SESSIONS)


def write_model_daily(df: DataFrame, root: str) -> None:
    """Replace the whole daily model table, partitioned by day."""
    _write_whole(df, root, MODEL_DAILY_TABLE, MODEL_DAILY)


def _write_whole(df: DataFrame, root: str, table: str, schema: T.StructType) -> None:
    writer = DayWriter(df.sparkSession, root)
    writer.write(table, df.select(*schema.names))
    writer.publish()


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions table, with ``day`` recovered from the partition folders."""
    return read_days(spark, root, SESSIONS_TABLE, SESSIONS)


def read_model_daily(spark: SparkSession, root: str, snapshot: str | None = None) -> DataFrame:
    """Load the daily model table for reporting, with ``day`` typed as a date.

    ``snapshot`` names a single-file snapshot to read instead of the
    partitioned table, as a dashboard does when a sample file is shipped.
    """
    if snapshot is not None:
        return type_model_daily(spark.read.parquet(snapshot))
    return read_days(spark, root, MODEL_DAILY_TABLE, MODEL_DAILY)


__all__ = [
    "LANDED_SCHEMAS", "MODEL_DAILY_TABLE", "PROMPTS", "REJECTS", "RESPONSES", "SESSIONS_TABLE", "by_partition",
    "copies_path", "landed_path", "path_exists", "read_landed", "read_model_daily", "read_sessions", "write_landed",
    "write_model_daily", "write_sessions",
]
