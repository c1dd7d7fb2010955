"""Full refresh: landed prompts and responses to sessions and the daily model
table, recomputed over all history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptmeter.operators.metrics import model_daily
from promptmeter.operators.sessions import join_sessions
from promptmeter.schemas import MODEL_DAILY_COLUMNS
from promptmeter.sources.days import DayWriter
from promptmeter.sources.landed import MODEL_DAILY_TABLE, SESSIONS_TABLE, read_model_daily

PROMPT_JOIN_COLUMNS = ["prompt_id", "user_id", "team", "model", "ts"]
RESPONSE_JOIN_COLUMNS = ["prompt_id", "ts", "latency_ms", "tokens_in", "tokens_out",
                         "total_cost_usd", "http_status"]


def join_columns(prompts: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Only the columns the sessions join reads, so scans prune the rest
    (prompt text, flags, extra keys)."""
    return prompts.select(*PROMPT_JOIN_COLUMNS), responses.select(*RESPONSE_JOIN_COLUMNS)


def refresh_tables(spark: SparkSession, prompts: DataFrame, responses: DataFrame,
                   out_root: str) -> DataFrame:
    """Rebuild ``silver/sessions`` and ``gold/model_daily`` under ``out_root``.

    Both tables are replaced whole and at once: a day whose last request moved
    to another day does not survive, a reader gets both tables as they were or
    as they are, and a rerun on the same input gives the same tables. The daily
    model table is aggregated from the sessions as written, which cuts the
    join's lineage: a lost executor during the aggregation re-reads sessions
    instead of redoing the join. Returns the daily model table as read back.
    """
    p, r = join_columns(prompts, responses)
    writer = DayWriter(spark, out_root)
    sessions = writer.write(SESSIONS_TABLE, join_sessions(p, r))
    writer.write(MODEL_DAILY_TABLE, model_daily(sessions).select(*MODEL_DAILY_COLUMNS))
    writer.publish()
    return read_model_daily(spark, out_root)
