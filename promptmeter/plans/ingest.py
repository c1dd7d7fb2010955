"""Batch ingest: feed records to the landed prompt, response and reject tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from promptmeter.operators.contracts import (
    accepted_prompts, accepted_responses, classify_feed, rejected_events)
from promptmeter.runtime import shared_dir
from promptmeter.schemas import PROMPTS_TOPIC
from promptmeter.sources.landed import (
    DEFAULT_RECORDS_PER_FILE, PROMPTS, REJECTS, RESPONSES, write_landed)


SINKS = ((PROMPTS, accepted_prompts), (RESPONSES, accepted_responses), (REJECTS, rejected_events))


@dataclass(frozen=True)
class IngestReport:
    """Rows written by one ingest run, per landed table."""
    prompts: int
    responses: int
    rejects: int

    @property
    def total(self) -> int:
        return self.prompts + self.responses + self.rejects


def _run_folder(landing_root: str, run_id: str) -> str:
    return f"{landing_root.rstrip('/')}/_ingest_runs/run={run_id}"


def _read_marker(spark, path: str):
    """The single row of a marker table, or None when it was never written."""
    try:
        return spark.read.parquet(path).first()
    except AnalysisException:
        return None


def run_ingest(feed: DataFrame, landing_root: str, prompts_topic: str = PROMPTS_TOPIC,
               landed_at: dt.datetime | None = None,
               records_per_file: int = DEFAULT_RECORDS_PER_FILE,
               run_id: str | None = None) -> IngestReport:
    """Decode, route, redact and validate feed records and append them to the
    landed tables under ``landing_root``; rejects go to the quarantine table.

    Every record lands exactly once per delivery: nothing is deduplicated and
    no record can fail the job. All rows of a run land in the arrival
    partition of ``landed_at`` (default: the start of the run), fixed once on
    the driver so a recomputed task lands its rows in the same partition.
    The feed is read and parsed once: the decoded records are stored in the
    shared checkpoint folder, and the three tables are written from there.

    With a ``run_id`` the run can be repeated after a failure: the landing
    time of the first attempt is kept, and each landed table records a marker
    once its append has committed, so a repeat skips the tables already
    landed and lands only the rest.
    """
    spark = feed.sparkSession
    run = _run_folder(landing_root, run_id) if run_id is not None else None
    if run is not None:
        # The landing time is kept as epoch microseconds, exact in any zone.
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        started = _read_marker(spark, f"{run}/started")
        if started is not None:
            landed_at = epoch + dt.timedelta(microseconds=started["landed_at_us"])
        else:
            landed_at = landed_at or dt.datetime.now(dt.timezone.utc)
            micros = (landed_at.astimezone(dt.timezone.utc) - epoch) // dt.timedelta(microseconds=1)
            spark.createDataFrame([(micros,)], "landed_at_us bigint").write \
                .mode("overwrite").parquet(f"{run}/started")
    landed_at = landed_at or dt.datetime.now(dt.timezone.utc)
    written = {}
    for kind, _ in SINKS:
        done = _read_marker(spark, f"{run}/landed={kind}") if run is not None else None
        if done is not None:
            written[kind] = int(done["rows"])
    pending = [(kind, select) for kind, select in SINKS if kind not in written]
    if pending:
        shared_dir(spark)
        # Only the hash audit needs the unredacted prompt text; it is not stored.
        classified = (classify_feed(feed, prompts_topic, F.lit(landed_at).cast("timestamp"))
                      .drop("raw_prompt").checkpoint())
    for kind, select in pending:
        observation = Observation(f"ingest_{kind}")
        rows = select(classified).observe(observation, F.count(F.lit(1)).alias("rows"))
        write_landed(rows, landing_root, kind, records_per_file)
        written[kind] = int(observation.get["rows"])
        if run is not None:
            spark.createDataFrame([(written[kind],)], "rows bigint").write \
                .mode("overwrite").parquet(f"{run}/landed={kind}")
    return IngestReport(written[PROMPTS], written[RESPONSES], written[REJECTS])
