"""Clean landed tables: erase users, redact late, drop replayed copies.

:func:`erase_in_place` changes tables that ingest keeps landing in, and rewrites only
the files and days that hold erased rows. The other jobs take any landed tables,
write new ones under ``out_root`` and leave their input alone; point readers at the
new tables, then delete the old ones. Either way nothing is deleted here: erased
data is gone when the replaced files are, which ``sources.copies.replaced_files``
and ``sources.days.replaced_folders`` name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptmeter.functions.redaction import redact_text
from promptmeter.plans.refresh import refresh_tables
from promptmeter.plans.upsert import replace_sessions, sessions_of_ids
from promptmeter.runtime import shared_dir
from promptmeter.sources.copies import current_files, read_files, replace_files
from promptmeter.sources.landed import (
    LANDED_SCHEMAS, PROMPTS, RESPONSES, by_partition, copies_path, landed_path, read_landed, write_landed)

ARRIVAL = ["date", "hour"]


def rewrite_landed(spark: SparkSession, rows: DataFrame, out_root: str, kind: str) -> DataFrame:
    """Write ``rows`` as the landed table ``kind`` in few files per arrival hour;
    returns the table as read back, with all columns of ``rows``."""
    write_landed(by_partition(rows, *ARRIVAL), out_root, kind)
    fields = [f for f in rows.schema.fields if f.name not in ARRIVAL]
    schema = T.StructType([*fields, *[rows.schema[name] for name in ARRIVAL]])
    return read_landed(spark, out_root, kind, schema)


def without_users(prompts: DataFrame, responses: DataFrame, user_ids: Sequence[str]
                  ) -> tuple[DataFrame, DataFrame]:
    """The prompts and responses that stay when ``user_ids`` are erased.

    A response goes with its own user or with an erased prompt of its id.
    Ids compare exactly; rows without a user stay.
    """
    if not user_ids:
        return prompts, responses
    listed = F.coalesce(F.col("user_id").isin(list(user_ids)), F.lit(False))
    erased = prompts.where(listed).select("prompt_id").distinct()
    return prompts.where(~listed), responses.where(~listed).join(erased, "prompt_id", "left_anti").select(
        *responses.columns)


def erase_users(spark: SparkSession, prompts: DataFrame, responses: DataFrame, user_ids: Sequence[str],
                out_root: str) -> tuple[DataFrame, DataFrame]:
    """Write the landed tables without the given users, then rebuild sessions
    and the daily model table from what stays. Returns both landed tables."""
    kept = without_users(prompts, responses, user_ids)
    landed = tuple(rewrite_landed(spark, rows, out_root, kind) for rows, kind in zip(kept, (PROMPTS, RESPONSES)))
    refresh_tables(spark, *landed, out_root)
    return landed


def erase_in_place(spark: SparkSession, root: str, user_ids: Sequence[str]) -> tuple:
    """Erase users from the landed tables under ``root`` and from the sessions and the
    daily model table there; returns the days that changed.

    Every step finds its rows by those still landed, prompts last, so a run that
    failed can be repeated. A second run changes nothing.
    """
    kinds = (PROMPTS, RESPONSES)
    place = {kind: (landed_path(root, kind), copies_path(root, kind), LANDED_SCHEMAS[kind]) for kind in kinds}
    files = {kind: current_files(spark, *place[kind]) for kind in kinds}
    prompts, responses = (read_files(spark, files[kind], place[kind][2]).select("prompt_id", "user_id", "file") for kind in kinds)
    shared_dir(spark)
    listed = F.col("user_id").isin(list(user_ids))
    erased = prompts.where(listed).checkpoint()
    answers = responses.join(erased.select("prompt_id", F.lit(True).alias("_erased")).distinct(), "prompt_id", "left")
    gone = dict(zip(kinds, (erased, answers.where(listed | F.col("_erased")).checkpoint())))
    touched = gone[PROMPTS].select("prompt_id").union(gone[RESPONSES].select("prompt_id")).where(
        "prompt_id is not null").distinct().checkpoint()
    if all(rows.isEmpty() for rows in gone.values()):
        return ()
    kept = without_users(*(read_landed(spark, root, kind) for kind in kinds), user_ids)
    days = replace_sessions(spark, root, touched, sessions_of_ids(*kept, touched).checkpoint())
    for kind in reversed(kinds):
        names = [r["file"] for r in gone[kind].select("file").distinct().collect()]
        if names:
            rows = read_files(spark, files[kind], place[kind][2], names).drop("file").where(
                ~F.coalesce(listed, F.lit(False)))
            if kind == RESPONSES:
                rows = rows.join(erased.select("prompt_id").distinct(), "prompt_id", "left_anti").select(*rows.columns)
            replace_files(spark, place[kind][1], names, by_partition(rows, *ARRIVAL))
    return days


def first_copies(rows: DataFrame) -> DataFrame:
    """One row per event: rows that differ only in when they landed are copies,
    and the one that landed first stays. ``copies`` counts the rows it stands for.

    Copies are folded before the shuffle, so an event replayed very often costs
    a row per task. Maps are equal if they hold the same entries in any order.
    """
    event = [c for c in rows.columns if c not in ARRIVAL]
    folded = rows.groupBy(*event).agg(F.min(F.struct(*ARRIVAL)).alias("_landed"), F.count(F.lit(1)).alias("copies"))
    return folded.select(*event, "_landed.*", "copies")


def repair_landed(spark: SparkSession, prompts: DataFrame, responses: DataFrame, out_root: str
                  ) -> tuple[DataFrame, DataFrame]:
    """Redact every prompt, drop replayed copies, and write both landed tables.

    Returns the kept rows of each with their number of ``copies``, which the
    written tables don't have.
    """
    shared_dir(spark)
    redacted = prompts.withColumn("prompt", redact_text("prompt"))
    kept = tuple(first_copies(rows).checkpoint() for rows in (redacted, responses))
    for rows, kind in zip(kept, (PROMPTS, RESPONSES)):
        rewrite_landed(spark, rows.drop("copies"), out_root, kind)
    return kept
