"""Landed, sessions and daily model tables: round trips, full refresh and
the day-partition merge."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from promptmeter.schemas import LANDED_PROMPT, LANDED_REJECT, LANDED_RESPONSE
from promptmeter.operators.contracts import classify_feed
from promptmeter.plans.end_to_end import feed_to_gold, ingest_and_merge
from promptmeter.plans.ingest import run_ingest
from promptmeter.plans.refresh import refresh_tables
from promptmeter.sources.copies import replaced_files
from promptmeter.sources.landed import (
    LANDED_SCHEMAS, PROMPTS, REJECTS, RESPONSES, copies_path, landed_path, read_landed, read_model_daily, read_sessions)
from promptmeter.sources.tables import read_feed, read_prompt_log, read_response_log

P_SCHEMA = "prompt_id string, user_id string, team string, model string, ts string"
R_SCHEMA = ("prompt_id string, ts string, latency_ms bigint, tokens_in bigint, tokens_out bigint, "
            "total_cost_usd double, http_status bigint")


def _metrics(df):
    return sorted((str(r.day), r.model, r.requests, r.p95_latency_ms, round(r.total_cost_usd, 6),
                   round(r.error_rate, 9)) for r in df.collect())


def test_ingest_round_trip_and_counts(spark, data_dir, run_dir):
    feed = read_feed(spark, f"{data_dir}/sf0.001")
    landed_at = dt.datetime(2026, 3, 1, 7, 30, tzinfo=dt.timezone.utc)
    report = run_ingest(feed, run_dir, landed_at=landed_at)
    assert report.total == feed.count()
    prompts = read_landed(spark, run_dir, PROMPTS, LANDED_PROMPT)
    responses = read_landed(spark, run_dir, RESPONSES, LANDED_RESPONSE)
    rejects = read_landed(spark, run_dir, REJECTS, LANDED_REJECT)
    assert (prompts.count(), responses.count(), rejects.count()) == (
        report.prompts, report.responses, report.rejects)
    assert {(r.date, r.hour) for r in prompts.select("date", "hour").distinct().collect()} == {
        (dt.date(2026, 3, 1), "07")}
    assert os.path.isdir(f"{run_dir}/bronze/prompts/date=2026-03-01/hour=07")
    kinds = classify_feed(feed).groupBy("kind").count().collect()
    assert {r.kind: r["count"] for r in kinds}["reject"] == report.rejects


def test_refresh_is_repeatable_and_leaves_no_stale_day(spark, run_dir):
    prompts = spark.createDataFrame([("a", "u", "t", "m", "2024-01-01T23:00:00Z")], P_SCHEMA)
    unanswered = spark.createDataFrame([], R_SCHEMA)
    first = refresh_tables(spark, prompts, unanswered, run_dir).collect()
    assert [r.day for r in first] == [dt.date(2024, 1, 1)]
    answered = spark.createDataFrame([("a", "2024-01-02T00:00:01Z", 10, 1, 1, 0.1, 200)], R_SCHEMA)
    refresh_tables(spark, prompts, answered, run_dir)
    again = refresh_tables(spark, prompts, answered, run_dir).collect()
    assert [(r.day, r.requests, r.error_rate) for r in again] == [(dt.date(2024, 1, 2), 1, 0.0)]
    assert [r.day for r in read_sessions(spark, run_dir).collect()] == [dt.date(2024, 1, 2)]


def _day_files(table, day):
    """The files that hold a day of a table."""
    return sorted(f for f in table.inputFiles() if f"day={day}" in f)


def test_merge_of_the_feed_equals_a_full_rebuild(spark, data_dir, run_dir):
    root = f"{data_dir}/odd"
    prompts, responses = read_prompt_log(spark, root), read_response_log(spark, root)
    _, scratch = feed_to_gold(spark, read_feed(spark, root), f"{run_dir}/a/landing",
                              f"{run_dir}/a/tables", prompts, responses)
    tables = f"{run_dir}/b/tables"
    refresh_tables(spark, prompts, responses, tables)
    ingest_and_merge(spark, read_feed(spark, root), f"{run_dir}/b/landing", tables,
                     prompts, responses)
    merged = read_model_daily(spark, tables)
    assert _metrics(merged) == _metrics(scratch)
    sessions = read_sessions(spark, tables).count()
    assert merged.agg(F.sum("requests")).collect()[0][0] == sessions


def test_read_model_daily_from_table_or_snapshot(spark, data_dir, run_dir):
    root = f"{data_dir}/sf0.001"
    gold = refresh_tables(spark, read_prompt_log(spark, root), read_response_log(spark, root),
                          run_dir)
    # A single-file snapshot with the day kept as text, as a dashboard ships it.
    snapshot = f"{run_dir}/snapshot.parquet"
    gold.withColumn("day", F.date_format("day", "yyyy-MM-dd HH:mm:ss")).coalesce(1) \
        .write.parquet(snapshot)
    from_snapshot = read_model_daily(spark, run_dir, snapshot=snapshot)
    assert dict(from_snapshot.dtypes)["day"] == "date"
    assert _metrics(from_snapshot) == _metrics(read_model_daily(spark, run_dir))


def test_reports_read_stored_sessions(spark, data_dir, run_dir):
    from promptmeter.jobs import usage
    root = f"{data_dir}/sf0.001"
    refresh_tables(spark, read_prompt_log(spark, root), read_response_log(spark, root), run_dir)
    for job in (usage.team_daily_cost, usage.hourly_requests, usage.overall_p95_latency,
                usage.error_breakdown):
        stored = sorted(tuple(str(v) for v in r) for r in job(spark, root, sessions_root=run_dir)
                        .collect())
        fresh = sorted(tuple(str(v) for v in r) for r in job(spark, root).collect())
        assert stored == fresh


def test_compaction_loses_no_row_that_lands_meanwhile(spark, run_dir, monkeypatch):
    import glob
    from promptmeter.plans import compaction
    schema = spark.createDataFrame([], "prompt_id string, date date, hour string").schema
    path, copy = f"{run_dir}/bronze/prompts", f"{run_dir}/compacted/prompts"
    old, new = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    closed_before = dt.datetime(2024, 1, 2, 5, tzinfo=dt.timezone.utc)

    def land(ids, day, hour):
        spark.createDataFrame([(i, day, hour) for i in ids], schema).repartition(3) \
            .write.mode("append").partitionBy("date", "hour").parquet(path)

    def seen():
        return sorted(r.prompt_id for r in
                      compaction.read_compacted(spark, path, copy, schema).collect())

    land("abcdef", old, "07")
    land("gh", new, "05")
    assert seen() == list("abcdefgh")
    real = compaction.by_partition

    def land_meanwhile(df, *columns):
        # The job has listed the table and not written its copy yet.
        land("ij", old, "07")
        assert seen() == list("abcdefghij")
        return real(df, *columns)

    monkeypatch.setattr(compaction, "by_partition", land_meanwhile)
    assert compaction.compact_landed(spark, path, copy, schema, closed_before).count() == 6
    monkeypatch.setattr(compaction, "by_partition", real)
    assert len(glob.glob(f"{copy}/rows/run=*/date=*/hour=*/*.parquet")) == 1
    assert seen() == list("abcdefghij")
    land("k", old, "07")
    assert seen() == list("abcdefghijk")
    assert compaction.compact_landed(spark, path, copy, schema, closed_before).count() == 3
    assert compaction.compact_landed(spark, path, copy, schema, closed_before).count() == 0
    assert seen() == list("abcdefghijk")


def test_a_repeated_ingest_run_lands_each_table_once(spark, data_dir, run_dir, monkeypatch):
    import promptmeter.plans.ingest as ingest_plan
    feed = read_feed(spark, f"{data_dir}/sf0.001")
    once = run_ingest(feed, f"{run_dir}/single")
    real_write = ingest_plan.write_landed

    def failing_write(df, root, kind, records_per_file):
        if kind == RESPONSES:
            raise RuntimeError("simulated failure after the prompts landed")
        real_write(df, root, kind, records_per_file)

    monkeypatch.setattr(ingest_plan, "write_landed", failing_write)
    with pytest.raises(RuntimeError):
        run_ingest(feed, f"{run_dir}/repeated", run_id="r1")
    monkeypatch.setattr(ingest_plan, "write_landed", real_write)
    again = run_ingest(feed, f"{run_dir}/repeated", run_id="r1")
    third = run_ingest(feed, f"{run_dir}/repeated", run_id="r1")
    assert again == once == third
    for kind in (PROMPTS, RESPONSES, REJECTS):
        assert read_landed(spark, f"{run_dir}/repeated", kind).count() == \
            read_landed(spark, f"{run_dir}/single", kind).count()
    hours = read_landed(spark, f"{run_dir}/repeated", PROMPTS).select("date", "hour").distinct()
    assert hours.count() == 1


def test_refresh_reads_compacted_tables_by_their_large_files(spark, data_dir, run_dir):
    from promptmeter.plans.compaction import compact_landed
    for hour in (1, 1, 2):
        run_ingest(read_feed(spark, f"{data_dir}/sf0.001"), run_dir,
                   landed_at=dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc))
    tables = lambda: [read_landed(spark, run_dir, kind) for kind in (PROMPTS, RESPONSES)]
    before = _metrics(refresh_tables(spark, *tables(), run_dir))
    small = [len(t.inputFiles()) for t in tables()]
    place = lambda kind: (landed_path(run_dir, kind), copies_path(run_dir, kind), LANDED_SCHEMAS[kind])
    for again in (False, True):
        for kind in (PROMPTS, RESPONSES):
            compact_landed(spark, *place(kind), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), again)
        assert [len(t.inputFiles()) for t in tables()] == [2, 2] and min(small) > 2
        assert _metrics(refresh_tables(spark, *tables(), run_dir)) == before
    assert len(replaced_files(spark, *place(PROMPTS))) == small[0] + 2


def test_erasing_a_user_rewrites_only_the_files_and_days_that_hold_them(spark, data_dir, run_dir):
    from promptmeter.plans.cleanup import erase_in_place, without_users
    feed = read_feed(spark, f"{data_dir}/sf0.001")
    for day in range(1, 6):
        part = feed.where(F.pmod(F.xxhash64("offset"), F.lit(5)) == day - 1)
        run_ingest(part.coalesce(2), run_dir, landed_at=dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc))
    tables = lambda: [read_landed(spark, run_dir, kind) for kind in (PROMPTS, RESPONSES)]
    refresh_tables(spark, *tables(), run_dir)
    user = tables()[0].groupBy("user_id").count().orderBy("count", "user_id").first()["user_id"]
    want = [sorted(map(str, t.collect())) for t in without_users(*tables(), [user])]
    files = [{*t.inputFiles()} for t in tables()]
    days = {f for read in (read_sessions, read_model_daily) for f in read(spark, run_dir).inputFiles()}

    changed = erase_in_place(spark, run_dir, [user])
    assert [sorted(map(str, t.collect())) for t in tables()] == want
    for before, now in zip(files, tables()):
        assert 1 <= len(before - {*now.inputFiles()}) <= 2 < len(before)
    # Days without an erased request keep their files.
    kept = days & {f for read in (read_sessions, read_model_daily) for f in read(spark, run_dir).inputFiles()}
    assert changed and {f for f in days if not any(f"day={d}/" in f for d in changed)} == kept
    scratch = refresh_tables(spark, *tables(), f"{run_dir}/scratch")
    assert _metrics(read_model_daily(spark, run_dir)) == _metrics(scratch)
    assert erase_in_place(spark, run_dir, [user]) == () == erase_in_place(spark, run_dir, [])
