"""Compaction of a landed table: many small files to few large ones.

Ingest writes small files often. Compaction copies the rows of closed arrival
hours into few large files beside the table, which stand for the small ones from
then on (see ``sources.copies``). The table itself is never touched, so it may be
one that a streaming file sink writes, and rows that land meanwhile are never lost.
:func:`promptmeter.sources.landed.read_landed` reads the large files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptmeter.sources.copies import current_files, read_current, read_files, replace_files
from promptmeter.sources.landed import by_partition


def closed_partitions(closed_before: dt.datetime) -> Column:
    """Arrival partitions (date, hour) that end before ``closed_before``."""
    cutoff = closed_before.astimezone(dt.timezone.utc)
    day, hour = cutoff.date(), f"{cutoff.hour:02d}"
    return (F.col("date") < F.lit(day)) | ((F.col("date") == F.lit(day)) & (F.col("hour") < hour))


def partition_counts(df: DataFrame) -> DataFrame:
    """Rows per arrival partition, to compare a table before and after."""
    return df.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("rows"))


def compact_landed(spark: SparkSession, path: str, compacted: str, schema: T.StructType,
                   closed_before: dt.datetime | None = None, again: bool = False) -> DataFrame:
    """Copy the closed arrival hours of the landed table at ``path`` into few
    large files under ``compacted``, leaving out files copied before.

    With ``again``, files copied before are merged too, for hours that rows kept
    landing in. ``schema`` is the table's schema including ``date`` and ``hour``;
    ``closed_before`` defaults to the start of the current UTC hour. Returns
    the rows copied by this run.
    """
    if closed_before is None:
        closed_before = dt.datetime.now(dt.timezone.utc).replace(minute=0, second=0, microsecond=0)
    files = current_files(spark, path, compacted, schema)
    # Names and rows come from this one listing, so the names recorded are the files copied.
    closed = read_files(spark, files if again else {path: files[path]}, schema).where(closed_partitions(closed_before))
    names = [r["file"] for r in closed.select("file").distinct().collect()]
    folder = replace_files(spark, compacted, names, by_partition(closed.drop("file"), "date", "hour"))
    return spark.read.schema(schema).parquet(folder)


#: The landed table seen through its copies.
read_compacted = read_current
