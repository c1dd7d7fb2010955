"""Streaming ingest and the stream-driven rollup against their batch forms,
including restarts."""

from __future__ import annotations

from collections import Counter
from promptmeter.sources.landed import read_model_daily
from promptmeter.sources.tables import read_feed, read_prompt_log, read_response_log


def _metrics(df):
    return sorted((str(r.day), r.model, r.requests, r.p95_latency_ms, round(r.total_cost_usd, 6),
                   round(r.error_rate, 9)) for r in df.collect())


def test_a_batch_lands_in_one_file_whatever_its_rows(spark, run_dir):
    import glob
    import json as js

    import pyarrow.parquet as pq

    from promptmeter.schemas import FEED
    from promptmeter.sources.feed import read_envelope_stream
    from promptmeter.streaming.ingest import resume_ingest
    # 120 made-up prompts, written as one file so one task lands them.
    rows = []
    for i in range(120):
        event = {"event_type": "prompt", "ts": "2024-01-01T10:00:00+00:00", "prompt_id": f"p{i}",
                 "user_id": "u", "team": "t", "model": "m", "prompt": "hi", "prompt_hash": "h"}
        rows.append((None, js.dumps(event).encode(), "llm.prompts", 0, i, None, 0))
    spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{run_dir}/feed")
    written = resume_ingest(read_envelope_stream(spark, f"{run_dir}/feed"), f"{run_dir}/landing",
                            f"{run_dir}/ckpt")
    assert written["prompts"] == 120
    files = glob.glob(f"{run_dir}/landing/bronze/prompts/date=*/hour=*/*.parquet")
    assert sorted(pq.ParquetFile(f).metadata.num_rows for f in files) == [120]


def test_an_event_stream_keeps_only_the_topics_asked_for(spark, data_dir, run_dir):
    from promptmeter.sources.feed import read_event_stream
    feed = read_feed(spark, f"{data_dir}/sf0.001")
    feed.coalesce(1).write.parquet(f"{run_dir}/feed")
    stream = read_event_stream(spark, f"{run_dir}/feed", topics=["llm.prompts"])
    query = (stream.select("topic", "partition", "offset").writeStream.format("parquet")
             .option("checkpointLocation", f"{run_dir}/ckpt").trigger(availableNow=True)
             .start(f"{run_dir}/out"))
    query.awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(f"{run_dir}/out").collect())
    expected = feed.where("topic = 'llm.prompts'").select("topic", "partition", "offset")
    assert got and got == Counter(tuple(r) for r in expected.collect())
