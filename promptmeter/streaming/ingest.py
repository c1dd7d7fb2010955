"""Continuous ingest: the feed stream to the landed tables.

Three streaming queries read the same source, each feeding one native
Parquet file sink (prompts, responses, rejects) with its own checkpoint.
The prompt and response queries route by topic before decoding, so each
record is parsed by its own kind's query and by the reject query only.
The file sink commits each micro-batch atomically through its
``_spark_metadata`` log, and the checkpoint records the source position
before a batch runs, so a restarted query replays an interrupted batch and
lands every record exactly once per delivery. Readers of the landed tables
follow the sink's log, so they never see files of an uncommitted batch.

Rows land in the arrival partition of the micro-batch (its UTC date and
hour), whatever their event time: late events are never dropped.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from promptmeter.operators.contracts import classify_feed
from promptmeter.plans.ingest import SINKS
from promptmeter.schemas import FEED, PROMPTS_TOPIC
from promptmeter.sources.feed import read_envelope_stream
from promptmeter.sources.landed import DEFAULT_RECORDS_PER_FILE, PROMPTS, REJECTS, RESPONSES, landed_path


@dataclass
class IngestStreams:
    """The three running sink queries of one ingest."""
    queries: dict[str, StreamingQuery]

    def await_termination(self) -> None:
        for query in self.queries.values():
            query.awaitTermination()

    def stop(self, poll_secs: float = 0.2) -> None:
        """Stop every sink after its running trigger, if any, has finished,
        so rows already read are landed before the stop."""
        for query in self.queries.values():
            stop_gracefully(query, poll_secs)

    def rows_per_trigger(self) -> dict[str, list[tuple[int, int]]]:
        """(batch id, rows landed) for each recent trigger, per table."""
        report = {}
        for kind, query in self.queries.items():
            report[kind] = [(p.batchId, int(p.observedMetrics[f"landed_{kind}"]["rows"]))
                            for p in query.recentProgress
                            if f"landed_{kind}" in p.observedMetrics]
        return report

    def rows_written(self) -> dict[str, int]:
        """Rows landed per table by the micro-batches of this run."""
        return {kind: sum(rows for _, rows in triggers)
                for kind, triggers in self.rows_per_trigger().items()}


def stop_gracefully(query: StreamingQuery, poll_secs: float = 0.2) -> None:
    """Wait for the running trigger, if any, to commit, then stop."""
    while query.isActive and query.status.get("isTriggerActive"):
        time.sleep(poll_secs)
    query.stop()


def records_for(kind: str, feed: DataFrame, prompts_topic: str = PROMPTS_TOPIC) -> DataFrame:
    """The feed records that can land in the table ``kind``, picked by topic
    before any parsing: only rejects can come from every topic."""
    on_prompt_topic = F.col("topic").eqNullSafe(prompts_topic)
    return feed if kind == REJECTS else feed.where(
        on_prompt_topic if kind == PROMPTS else ~on_prompt_topic)


def start_ingest(feed_stream: DataFrame, landing_root: str, checkpoint_root: str,
                 prompts_topic: str = PROMPTS_TOPIC, available_now: bool = False,
                 kinds: Sequence[str] = (PROMPTS, RESPONSES, REJECTS)) -> IngestStreams:
    """Start landing a feed stream in the tables ``kinds`` under ``landing_root``.

    The source decides when a micro-batch starts: Kafka once enough records
    wait or the oldest has waited long enough (see
    :func:`promptmeter.sources.feed.read_kafka_stream`), a folder once it has
    new files (:func:`land_when_due` lets small files wait). To have Kafka count
    each kind by itself, start each table with a subscription of its own. Each micro-batch lands everything it read before it commits, so
    no row waits in a buffer when the feed goes quiet, and a busy feed lands in
    large files. With ``available_now`` the queries land everything available
    and stop. Progress is kept under ``checkpoint_root``, one folder per sink.
    Each trigger reports the rows it wrote as the observed metric
    ``landed_<table>``.
    """
    queries = {}
    for kind, select in SINKS:
        if kind not in kinds:
            continue
        classified = classify_feed(records_for(kind, feed_stream, prompts_topic), prompts_topic)
        rows = select(classified).observe(f"landed_{kind}", F.count(F.lit(1)).alias("rows"))
        writer = (rows.writeStream.format("parquet")
                  .outputMode("append")
                  .option("path", landed_path(landing_root, kind))
                  .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{kind}")
                  .option("maxRecordsPerFile", DEFAULT_RECORDS_PER_FILE)
                  .partitionBy("date", "hour"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries[kind] = writer.start()
    return IngestStreams(queries)


def resume_ingest(feed_stream: DataFrame, landing_root: str, checkpoint_root: str,
                  prompts_topic: str = PROMPTS_TOPIC) -> dict[str, int]:
    """Continue a stopped ingest from its checkpoint, land everything that is
    available and stop; returns the rows landed per table.

    The first run starts at the earliest record. A run with no new input
    lands nothing; a run after new input lands only the new records.
    """
    streams = start_ingest(feed_stream, landing_root, checkpoint_root, prompts_topic,
                           available_now=True)
    streams.await_termination()
    return streams.rows_written()


@dataclass(frozen=True)
class Flush:
    """One landing of waiting records: the kind that was due, why (``rows`` or
    ``time``), and the rows landed per table."""
    kind: str
    reason: str
    written: dict[str, int]


def _waiting(spark: SparkSession, folder: str, since: dict[str, dt.datetime],
             prompts_topic: str) -> tuple[dict[str, int], dt.datetime | None]:
    """Records per kind in files newer than ``since``, and the newest file's time.
    Only the topics of new files are read."""
    written = F.col("_metadata.file_modification_time")
    files = spark.read.schema(FEED).parquet(folder).where(written > F.lit(min(since.values())))
    counts = [F.count_if((written > F.lit(since[kind])) & records).alias(kind) for kind, records in (
        (PROMPTS, F.col("topic").eqNullSafe(prompts_topic)), (RESPONSES, ~F.col("topic").eqNullSafe(prompts_topic)))]
    row = files.agg(*counts, F.max(written).alias("newest")).first()
    return {kind: row[kind] for kind in since}, row["newest"]


def land_when_due(spark: SparkSession, folder: str, landing_root: str, checkpoint_root: str,
                  prompts_topic: str = PROMPTS_TOPIC, max_rows: int = 50, max_secs: float = 15.0,
                  poll_secs: float = 1.0) -> Iterator[Flush]:
    """Land the feed files of ``folder`` as they come, but not each one by itself.

    Prompts and responses are counted apart. A kind lands once ``max_rows`` of its
    records wait, and at the latest ``max_secs`` after it last landed, also when no
    new file comes; rejects land with either. Runs until the caller stops taking
    flushes, each of which is reported, those without rows too.

    The counts only decide when a flush starts. What it lands is decided by the
    checkpoint, as in :func:`resume_ingest`, so every record lands exactly once.
    """
    since = dict.fromkeys((PROMPTS, RESPONSES), dt.datetime(1970, 1, 2, tzinfo=dt.timezone.utc))
    landed_at = dict.fromkeys(since, time.monotonic())
    while True:
        waiting, newest = _waiting(spark, folder, since, prompts_topic)
        for kind in since:
            full = waiting[kind] >= max_rows
            if not full and time.monotonic() - landed_at[kind] < max_secs:
                continue
            streams = start_ingest(read_envelope_stream(spark, folder), landing_root, checkpoint_root,
                                   prompts_topic, available_now=True, kinds=(kind, REJECTS))
            streams.await_termination()
            landed_at[kind] = time.monotonic()
            since[kind] = newest.astimezone(dt.timezone.utc) if newest else since[kind]
            yield Flush(kind, "rows" if full else "time", streams.rows_written())
        time.sleep(poll_secs)
