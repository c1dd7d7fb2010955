"""Refresh jobs over the landed tables stored under a root folder.

Each job takes ``(spark, root)``, where ``root`` holds the Parquet tables
``prompt_log``, ``response_log`` (and ``telemetry_feed`` for the jobs that
ingest). Output tables are written to a fresh folder under the session's
shared ``spark.checkpoint.dir`` and returned as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptmeter.operators.sessions import join_sessions
from promptmeter.plans import end_to_end
from promptmeter.plans.refresh import join_columns, refresh_tables
from promptmeter.runtime import new_run_dir, use_utc
from promptmeter.sources.history import read_history, write_history
from promptmeter.sources.landed import PROMPTS, RESPONSES, read_model_daily, read_sessions, write_sessions
from promptmeter.sources.tables import read_feed, read_prompt_log, read_response_log, spread


def sessions_of(spark: SparkSession, root: str, sessions_root: str | None = None) -> DataFrame:
    """Session rows: read from the sessions table written under
    ``sessions_root`` by a refresh, or computed on the fly from the landed
    tables under ``root`` when none is given."""
    use_utc(spark)
    if sessions_root is not None:
        return read_sessions(spark, sessions_root)
    p, r = join_columns(read_prompt_log(spark, root), read_response_log(spark, root))
    return join_sessions(p, r)


def refresh_model_daily(spark: SparkSession, root: str) -> DataFrame:
    """Requests, exact p95 latency, cost and error rate per activity day and
    model over all landed prompts and responses; writes sessions and the daily
    model table (full refresh) and returns the latter."""
    use_utc(spark)
    out = new_run_dir(spark, "refresh")
    return refresh_tables(spark, read_prompt_log(spark, root), read_response_log(spark, root), out)


def refresh_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the sessions table (full refresh) and return it."""
    use_utc(spark)
    out = new_run_dir(spark, "sessions")
    write_sessions(sessions_of(spark, root), out)
    return read_sessions(spark, out)


def feed_to_gold(spark: SparkSession, root: str) -> DataFrame:
    """End to end: land the feed next to the landed tables, then rebuild
    sessions and the daily model table over all of them."""
    use_utc(spark)
    run = new_run_dir(spark, "feed-to-gold")
    _, gold = end_to_end.feed_to_gold(
        spark, spread(read_feed(spark, root)), f"{run}/landing", f"{run}/tables",
        read_prompt_log(spark, root), read_response_log(spark, root))
    return gold


def upsert_model_daily(spark: SparkSession, root: str) -> DataFrame:
    """Build sessions and the daily model table from the landed tables, then
    land the feed and merge its rows in, rewriting only the changed days."""
    use_utc(spark)
    run = new_run_dir(spark, "upsert")
    tables = f"{run}/tables"
    prompts, responses = read_prompt_log(spark, root), read_response_log(spark, root)
    refresh_tables(spark, prompts, responses, tables)
    history = []
    for rows, kind in zip(join_columns(prompts, responses), (PROMPTS, RESPONSES)):
        write_history(rows, f"{run}/history/{kind}")
        history.append(read_history(spark, f"{run}/history/{kind}", rows.schema))
    end_to_end.ingest_and_merge(spark, spread(read_feed(spark, root)), f"{run}/landing", tables, *history)
    return read_model_daily(spark, tables)
