"""Usage, latency and audit jobs over the landed tables under a root folder.

Jobs that need sessions build them on the fly from ``prompt_log`` and
``response_log``, or, given ``sessions_root``, read the sessions table a
refresh wrote there, which is how they run on a large installation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptmeter.functions.cost import request_cost as cost_of
from promptmeter.functions.text import count_words
from promptmeter.functions.text import estimate_tokens as tokens_of
from promptmeter.jobs.refresh import sessions_of
from promptmeter.operators import audits, metrics, sessions, usage
from promptmeter.runtime import use_utc
from promptmeter.sources.tables import read_prompt_log, read_response_log


def team_daily_cost(spark: SparkSession, root: str,
                    sessions_root: str | None = None) -> DataFrame:
    """Chargeback: requests, tokens and cost per activity day and team."""
    return usage.team_daily_cost(sessions_of(spark, root, sessions_root))


def top_users_by_cost(spark: SparkSession, root: str, k: int = 10,
                      sessions_root: str | None = None) -> DataFrame:
    """The k users with the highest total cost over all history."""
    return usage.top_users_by_cost(sessions_of(spark, root, sessions_root), k)


def user_daily_usage(spark: SparkSession, root: str,
                     sessions_root: str | None = None) -> DataFrame:
    """Requests, failures and cost per user and activity day."""
    return usage.user_daily_usage(sessions_of(spark, root, sessions_root))


def safety_flag_rates(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of flagged responses per model."""
    use_utc(spark)
    return usage.safety_flag_rates(read_response_log(spark, root))


def http_status_counts(spark: SparkSession, root: str,
                       sessions_root: str | None = None) -> DataFrame:
    """Requests per day, model and outcome; unanswered is its own outcome."""
    return usage.http_status_counts(sessions_of(spark, root, sessions_root))


def token_usage_daily(spark: SparkSession, root: str,
                      sessions_root: str | None = None) -> DataFrame:
    """Answered rows and token volume per day and model."""
    return usage.token_usage_daily(sessions_of(spark, root, sessions_root))


def repeated_prompts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The most repeated prompt fingerprints: candidates for caching."""
    return usage.repeated_prompts(read_prompt_log(spark, root), k)


def approx_distinct_users(spark: SparkSession, root: str,
                          sessions_root: str | None = None) -> DataFrame:
    """Approximate distinct users per activity day and model."""
    return metrics.approx_distinct_users(sessions_of(spark, root, sessions_root))


def hourly_requests(spark: SparkSession, root: str,
                    sessions_root: str | None = None) -> DataFrame:
    """Requests and errors per UTC hour of activity and model."""
    return usage.hourly_requests(sessions_of(spark, root, sessions_root))


def overall_p95_latency(spark: SparkSession, root: str,
                        sessions_root: str | None = None) -> DataFrame:
    """True p95 latency, requests and error rate per model over all history."""
    return metrics.overall_p95_latency(sessions_of(spark, root, sessions_root))


def approx_p95_latency(spark: SparkSession, root: str,
                       sessions_root: str | None = None) -> DataFrame:
    """Approximate p95 latency per activity day and model."""
    return metrics.approx_p95_latency(sessions_of(spark, root, sessions_root))


def activity_day(spark: SparkSession, root: str,
                 sessions_root: str | None = None) -> DataFrame:
    """Each session row with its parsed times and the day it counts on."""
    sessions = sessions_of(spark, root, sessions_root)
    return sessions.select("prompt_id", "prompt_ts", "response_ts", "day")


def orphan_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed responses whose prompt never landed."""
    found = sessions.orphan_responses(read_prompt_log(spark, root), read_response_log(spark, root))
    return found.select("prompt_id", "ts", "model", "http_status", "total_cost_usd", "date", "hour")


def unanswered_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Landed prompts that no landed response answers."""
    found = sessions.unanswered_prompts(read_prompt_log(spark, root),
                                        read_response_log(spark, root))
    return found.select("prompt_id", "user_id", "team", "model", "ts", "date", "hour")


def arrival_volume(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed per arrival date, hour and kind."""
    return audits.arrival_volume(read_prompt_log(spark, root), read_response_log(spark, root))


def arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Rows per kind and whole days between event date and arrival date."""
    use_utc(spark)
    return audits.arrival_lag(read_prompt_log(spark, root), read_response_log(spark, root))


def redaction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Landed prompts that still hold an email or a long digit run."""
    return audits.redaction_audit(read_prompt_log(spark, root))


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row with its event time parsed to a UTC timestamp."""
    use_utc(spark)
    return audits.event_times(read_prompt_log(spark, root), read_response_log(spark, root))


def estimate_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Word count and estimated input tokens of every landed prompt."""
    prompt = F.col("prompt")
    return read_prompt_log(spark, root).select(
        "prompt_id", count_words(prompt).alias("words"), tokens_of(prompt).alias("est_tokens"))


def request_cost(spark: SparkSession, root: str, price_per_1k: Decimal | str = "0.01"
                 ) -> DataFrame:
    """Cost of every landed response at a price per 1,000 tokens."""
    return read_response_log(spark, root).select(
        "prompt_id", "tokens_in", "tokens_out",
        cost_of(F.col("tokens_in"), F.col("tokens_out"), price_per_1k).alias("cost_usd"))


def error_breakdown(spark: SparkSession, root: str,
                    sessions_root: str | None = None) -> DataFrame:
    """Failures per activity day and model by outcome."""
    return usage.error_breakdown(sessions_of(spark, root, sessions_root))


def moved_requests(spark: SparkSession, root: str,
                   sessions_root: str | None = None) -> DataFrame:
    """Requests counted on another day than their prompt's."""
    return usage.moved_requests(sessions_of(spark, root, sessions_root))
