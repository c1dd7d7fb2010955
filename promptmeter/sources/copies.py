"""Landed tables whose files can be replaced without touching them.

Ingest only ever adds files. Jobs that rewrite rows (compaction, erasure) put new
files beside the table, with the names of the files they stand for, and a one-row
mark that makes both count:

    <root>/bronze/<kind>/date=/hour=/*.parquet             as landed
    <root>/copies/<kind>/rows/run=<run>/date=/hour=/*.parquet    rewritten
    <root>/copies/<kind>/replaced/run=<run>/*.parquet      names of the files replaced
    <root>/copies/<kind>/done/*.parquet                    finished runs

Readers take all files but those replaced, so they see each row once before, during
and after a run, also while rows land, and a run that fails changes nothing. A
rewritten file can be replaced again. One job at a time may rewrite a table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def file_name() -> F.Column:
    """Date, hour and file of a row read from a landed table, which name the file."""
    return F.substring_index("_metadata.file_path", "/", -3)


def _name(path: str) -> str:
    return "/".join(path.split("/")[-3:])


def finished_runs(spark: SparkSession, copies: str) -> list[str]:
    """The runs that count, one row for each."""
    try:
        return [r["run"] for r in spark.read.schema("run string").parquet(f"{copies}/done").collect()]
    except AnalysisException:
        return []


def current_files(spark: SparkSession, path: str, copies: str, schema: T.StructType) -> dict[str, list[str]]:
    """The files that count: the landed ones under ``path``, the rewritten ones under
    ``copies``. Only names reach Spark's driver, whose listing holds them anyway."""
    # Marks are read before the table is listed: of a run that finishes in between, neither
    # the new files nor the names of the old ones are used.
    runs = finished_runs(spark, copies)
    found = {path: _listed(spark, path, [path], schema)}
    if runs:
        found[f"{copies}/rows"] = _listed(spark, f"{copies}/rows", [f"{copies}/rows/{r}" for r in runs], schema)
        names = spark.read.schema("file string").parquet(*[f"{copies}/replaced/{r}" for r in runs]).collect()
        replaced = {r["file"] for r in names}
        found = {base: [f for f in files if _name(f) not in replaced] for base, files in found.items()}
    return found


def _listed(spark: SparkSession, base: str, folders: list[str], schema: T.StructType) -> list[str]:
    return [*map(unquote, spark.read.schema(schema).option("basePath", base).parquet(*folders).inputFiles())]


def read_files(spark: SparkSession, files: dict[str, list[str]], schema: T.StructType, names: Iterable[str] | None = None
               ) -> DataFrame:
    """The rows of :func:`current_files`, or of those named, with a column ``file`` for
    the name of each row's file. No other file is opened."""
    rows = spark.createDataFrame([], schema).withColumn("file", F.lit(None).cast("string"))
    wanted = None if names is None else {*names}
    for base, listed in files.items():
        listed = [f for f in listed if wanted is None or _name(f) in wanted]
        if listed:
            rows = rows.unionByName(spark.read.schema(schema).option("basePath", base).parquet(*listed).select(
                *schema.names, file_name().alias("file")))
    return rows


def read_current(spark: SparkSession, path: str, copies: str, schema: T.StructType) -> DataFrame:
    """All rows of the table at ``path``, from the files that count."""
    if not finished_runs(spark, copies):
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    return read_files(spark, current_files(spark, path, copies, schema), schema).drop("file")


def replace_files(spark: SparkSession, copies: str, files: Iterable[str], rows: DataFrame) -> str:
    """Let ``rows`` stand for the ``files`` of these names from now on; returns the
    folder that holds them."""
    run = f"run={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(f,) for f in files], "file string").write.parquet(f"{copies}/replaced/{run}")
    rows.write.partitionBy("date", "hour").parquet(f"{copies}/rows/{run}")
    # One file, which appears whole.
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{copies}/done")
    return f"{copies}/rows/{run}"


def replaced_files(spark: SparkSession, path: str, copies: str, schema: T.StructType) -> list[str]:
    """Files that no longer count. Whoever runs the table may delete them once no reader
    that began earlier is left; erased data is gone only then."""
    kept = {f for files in current_files(spark, path, copies, schema).values() for f in files}
    runs = [f"{copies}/rows/{r}" for r in finished_runs(spark, copies)]
    every = _listed(spark, path, [path], schema) + (_listed(spark, f"{copies}/rows", runs, schema) if runs else [])
    return sorted({*every} - kept)


__all__ = ["current_files", "file_name", "finished_runs", "read_current", "read_files", "replace_files", "replaced_files"]
