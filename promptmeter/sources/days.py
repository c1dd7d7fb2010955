"""Tables by day whose days are replaced all at once.

A write never touches the files that readers may have open. It puts its days in a
new folder for each table and then writes one small file, the next version of the
list that says which folder holds which day. Readers follow the newest list, so
they see every day of all tables as it was before the write, or as it is after it,
and never a day that is half written or missing. A write that fails leaves only a
folder that no list names.

    <root>/<table>/run=<run>/day=<day>/*.parquet    rows
    <root>/days/version=<number>/*.parquet          table, day, run, and the run's number of days

One job at a time may write under a root; any number may read. Nothing is deleted:
:func:`replaced_folders` names what no reader of the newest version needs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_LIST = "table string, day date, run string, run_days int"
_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"


def days_of(df: DataFrame) -> list:
    """Distinct values of ``day``; a calendar-bounded list, nulls last."""
    values = {r["day"] for r in df.select("day").distinct().collect()}
    return sorted(values, key=lambda d: (d is None, d or dt.date.min))


def _versions(spark: SparkSession, root: str) -> list[str]:
    """The finished lists, oldest first. A list is one file, which appears whole."""
    try:
        files = spark.read.schema(_LIST).parquet(f"{root.rstrip('/')}/days").inputFiles()
    except AnalysisException:
        return []
    return sorted(files, key=lambda f: f.split("version=")[1])


def _current(spark: SparkSession, root: str) -> tuple[int, list[tuple]]:
    """Number and rows of the newest list: a row for each table and day."""
    versions = _versions(spark, root)
    if not versions:
        return 0, []
    number = int(versions[-1].split("version=")[1].split("/")[0])
    return number, [tuple(r) for r in spark.read.schema(_LIST).parquet(versions[-1]).collect()]


def _folder(root: str, table: str, run: str, day=...) -> str:
    path = f"{root.rstrip('/')}/{table}/run={run}"
    return path if day is ... else f"{path}/day={_NULL_DAY if day is None else day.isoformat()}"


class DayWriter:
    """One write: days of one or more tables that become visible together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.run = spark, root, uuid.uuid4().hex[:12]
        self._written: dict[str, tuple[list, list | None]] = {}

    def write(self, table: str, rows: DataFrame, days: list | None = None) -> DataFrame:
        """Store ``rows`` as the new state of ``days``, or of the whole table, and return
        them as stored. A day of ``days`` without rows will be gone."""
        path = _folder(self.root, table, self.run)
        # Spark cuts and merges days into tasks of a useful size, so files come out large.
        rows.hint("rebalance", "day").write.partitionBy("day").parquet(path)
        body = [f for f in rows.schema.fields if f.name != "day"]
        stored = self.spark.read.schema(T.StructType([*body, rows.schema["day"]])).parquet(path).select(*rows.columns)
        self._written[table] = days_of(stored), days
        return stored

    def publish(self) -> None:
        """Make everything written so far visible in one step."""
        version, rows = _current(self.spark, self.root)
        for table, (present, days) in self._written.items():
            rows = [r for r in rows if r[0] != table or (days is not None and r[1] not in days)]
            rows += [(table, day, self.run, len(present)) for day in present]
        (self.spark.createDataFrame(rows, _LIST).coalesce(1).write
         .parquet(f"{self.root.rstrip('/')}/days/version={version + 1:012d}"))


def read_days(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """The rows of ``table`` in its newest version; none if it was never written."""
    listed = [r for r in _current(spark, root)[1] if r[0] == table]
    if not listed:
        return spark.createDataFrame([], schema)
    runs: dict[str, list] = {}
    for _, day, run, size in listed:
        runs.setdefault(run, []).append((day, size))
    # A run of which every day counts is read as one folder.
    paths = [path for run, days in runs.items() for path in (
        [_folder(root, table, run)] if len(days) == days[0][1] else [_folder(root, table, run, day) for day, _ in days])]
    by_day = T.StructType([*(f for f in schema.fields if f.name != "day"), schema["day"]])
    return (spark.read.schema(by_day).option("basePath", f"{root.rstrip('/')}/{table}")
            .parquet(*paths).select(*schema.names))


def replaced_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of days that an earlier version had and the newest doesn't. Whoever runs
    the tables may delete them once no reader uses the earlier versions."""
    versions = _versions(spark, root)
    if not versions:
        return []
    current = {r[:3] for r in _current(spark, root)[1]}
    earlier = spark.read.schema(_LIST).parquet(*versions).select("table", "day", "run").distinct()
    return sorted(_folder(root, table, run, day) for table, day, run in map(tuple, earlier.collect())
                  if (table, day, run) not in current)


__all__ = ["DayWriter", "days_of", "read_days", "replaced_folders"]
