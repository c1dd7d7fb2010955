"""Feed to daily model table in one run: ingest, then refresh or merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promptmeter.plans.ingest import IngestReport, run_ingest
from promptmeter.plans.refresh import (
    PROMPT_JOIN_COLUMNS, RESPONSE_JOIN_COLUMNS, refresh_tables)
from promptmeter.plans.upsert import MergeReport, merge_increment
from promptmeter.schemas import PROMPTS_TOPIC
from promptmeter.sources.landed import PROMPTS, RESPONSES, read_landed


def landed_rows(spark: SparkSession, landing_root: str, kind: str, columns: list[str]
                ) -> DataFrame:
    """The join columns of a landed table written by :func:`run_ingest`."""
    return read_landed(spark, landing_root, kind).select(*columns)


def feed_to_gold(spark: SparkSession, feed: DataFrame, landing_root: str, out_root: str,
                 earlier_prompts: DataFrame | None = None,
                 earlier_responses: DataFrame | None = None,
                 prompts_topic: str = PROMPTS_TOPIC) -> tuple[IngestReport, DataFrame]:
    """Append the feed's accepted rows to the landed tables (rejects to the
    quarantine table), then rebuild sessions and the daily model table over
    all history: the rows landed earlier plus the rows landed now.

    Returns the ingest report and the daily model table as read back.
    """
    report = run_ingest(feed, landing_root, prompts_topic)
    prompts = landed_rows(spark, landing_root, PROMPTS, PROMPT_JOIN_COLUMNS)
    responses = landed_rows(spark, landing_root, RESPONSES, RESPONSE_JOIN_COLUMNS)
    if earlier_prompts is not None:
        prompts = earlier_prompts.select(*PROMPT_JOIN_COLUMNS).unionByName(prompts)
    if earlier_responses is not None:
        responses = earlier_responses.select(*RESPONSE_JOIN_COLUMNS).unionByName(responses)
    return report, refresh_tables(spark, prompts, responses, out_root)


def ingest_and_merge(spark: SparkSession, feed: DataFrame, landing_root: str, out_root: str,
                     earlier_prompts: DataFrame, earlier_responses: DataFrame,
                     prompts_topic: str = PROMPTS_TOPIC) -> tuple[IngestReport, MergeReport]:
    """Land the feed into a fresh landing folder and merge the new rows into
    the sessions and daily model tables under ``out_root``, which already
    hold the result of ``earlier_prompts`` and ``earlier_responses``."""
    report = run_ingest(feed, landing_root, prompts_topic)
    new_prompts = landed_rows(spark, landing_root, PROMPTS, PROMPT_JOIN_COLUMNS)
    new_responses = landed_rows(spark, landing_root, RESPONSES, RESPONSE_JOIN_COLUMNS)
    merged = merge_increment(spark, earlier_prompts, earlier_responses,
                             new_prompts, new_responses, out_root)
    return report, merged
