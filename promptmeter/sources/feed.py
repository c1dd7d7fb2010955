"""The event feed as a stream source and as a sink.

In production the feed is Kafka: both topics are subscribed from the
earliest offset on first use and progress is kept in the streaming
checkpoint. Without a broker the same ``(key, value, topic, partition,
offset, timestamp, timestampType)`` records are read from envelope files,
which is how the jobs are tested.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmeter.schemas import FEED, PROMPT_FIELDS, PROMPTS_TOPIC, RESPONSES_TOPIC


def read_kafka_stream(spark: SparkSession, brokers: str,
                      topics: Sequence[str] = (PROMPTS_TOPIC, RESPONSES_TOPIC),
                      batch_size: int = 50, flush_secs: int = 15) -> DataFrame:
    """Subscribe to the topics, starting at the earliest offset.

    A micro-batch starts once ``batch_size`` new records are waiting, or
    after ``flush_secs`` seconds when fewer are, so a quiet feed still lands.
    Needs the Spark Kafka connector on the classpath.
    """
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", "earliest")
            .option("minOffsetsPerTrigger", str(batch_size))
            .option("maxTriggerDelay", f"{flush_secs}s")
            .load())


def read_envelope_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                         files_per_trigger: int | None = None,
                         partitions: int | None = None) -> DataFrame:
    """Feed records from Parquet envelope files appearing in ``folder``.

    Every file is read once, in arrival order; the checkpoint of the query
    that consumes the stream records which files were done. A file is read
    by one task per row group, so when producers write few large files,
    ``partitions`` spreads each micro-batch round-robin over that many tasks
    before the records are decoded (with Kafka, use ``minPartitions``).
    """
    reader = spark.readStream.schema(FEED).option("pathGlobFilter", file_glob)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    stream = reader.parquet(folder)
    return stream if partitions is None else stream.repartition(partitions)


def read_event_stream(spark: SparkSession, source: str, topics: Sequence[str] = (
        PROMPTS_TOPIC, RESPONSES_TOPIC), file_glob: str = "*.parquet", **options) -> DataFrame:
    """The feed as a streaming DataFrame: ``source`` is either Kafka brokers
    (``kafka://host:port,...``) or a folder of envelope files."""
    if source.startswith("kafka://"):
        return read_kafka_stream(spark, source[len("kafka://"):], topics, **options)
    stream = read_envelope_stream(spark, source, file_glob, options.get("files_per_trigger"))
    return stream.where(F.col("topic").isin(list(topics)))


def to_envelope(events: DataFrame, topic: str = PROMPTS_TOPIC,
                fields: Sequence[str] = PROMPT_FIELDS) -> DataFrame:
    """One unkeyed message per row: ``value`` is UTF-8 JSON holding exactly
    ``fields`` as an object; null fields are written as JSON null and
    non-ASCII text is written as itself, not escaped."""
    body = F.to_json(F.struct(*[F.col(f).cast("string").alias(f) for f in fields]),
                     {"ignoreNullFields": "false"})
    return events.select(F.lit(topic).alias("topic"),
                         F.lit(None).cast("binary").alias("key"),
                         F.encode(body, "UTF-8").alias("value"))


def publish_events(events: DataFrame, topic: str = PROMPTS_TOPIC, *,
                   brokers: str | None = None, folder: str | None = None,
                   fields: Sequence[str] = PROMPT_FIELDS) -> None:
    """Send each row as one message to ``topic``: to Kafka brokers with
    acknowledgement from all in-sync replicas, or as envelope files."""
    envelope = to_envelope(events, topic, fields)
    if brokers is not None:
        (envelope.write.format("kafka")
         .option("kafka.bootstrap.servers", brokers)
         .option("kafka.acks", "all")
         .option("topic", topic)
         .save())
    elif folder is not None:
        envelope.write.mode("append").parquet(folder)
    else:
        raise ValueError("publish_events needs brokers or a folder")


__all__ = ["FEED", "publish_events", "read_envelope_stream", "read_event_stream",
           "read_kafka_stream", "to_envelope"]
