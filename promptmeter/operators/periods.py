"""Headline figures over any days and models, from small stored daily summaries.

Requests, errors and costs of days can be added up; percentiles and distinct users
can't. A summary therefore keeps a sketch of each: quantiles of the latency, and
distinct users. Sketches of any days and models merge into one of the same size, so
a report reads a few kilobytes for each day and model and no session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from promptmeter.operators.metrics import is_error, request_count, total_cost
from promptmeter.operators.reports import filter_models
from promptmeter.schemas import DOUBLE, LONG, STR

PERIODS = (1, 7, 28)
#: Sizes of the sketches: a rank error of about 0.2 %, and one of about 0.8 % in the number of users.
LATENCY_K, USERS_LG_K = 1600, 14

DAILY_SUMMARY = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("model", STR), T.StructField("requests", LONG),
    T.StructField("errors", LONG), T.StructField("total_cost_usd", DOUBLE),
    T.StructField("latency", T.BinaryType()), T.StructField("users", T.BinaryType()),
])


def daily_summaries(sessions: DataFrame) -> DataFrame:
    """One row per activity day and model (DAILY_SUMMARY); sessions without a day are left out."""
    return sessions.where(F.col("day").isNotNull()).groupBy("day", "model").agg(
        request_count(), F.count_if(is_error()).alias("errors"), total_cost(),
        F.kll_sketch_agg_bigint("latency_ms", LATENCY_K).alias("latency"),
        F.hll_sketch_agg("user_id", USERS_LG_K).alias("users")).select(*DAILY_SUMMARY.names)


def period_report(summaries: DataFrame, models: Sequence[str] | None = None, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Requests, distinct users, p95 latency, cost and error rate over the last
    ``periods`` days, for every date from the first to the last day of the chosen models.

    Models are pooled for each day before days are pooled for each period, so the
    number of models doesn't multiply with that of the dates a day counts for.
    """
    totals = [F.sum(c).alias(c) for c in ("requests", "errors", "total_cost_usd")]
    sketches = [F.kll_merge_agg_bigint("latency").alias("latency"), F.hll_union_agg("users").alias("users")]
    days = filter_models(summaries, models).groupBy("day").agg(*totals, *sketches)
    dates = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"), F.col("last"))
    period = F.explode(F.array(*[F.lit(int(p)) for p in sorted({*periods})])).alias("period_days")
    reached = days.select("*", period).withColumn(
        "day", F.explode(F.sequence("day", F.date_add("day", F.col("period_days") - 1))))
    pooled = reached.groupBy("day", "period_days").agg(*totals, *sketches)
    seen = F.kll_sketch_get_n_bigint("latency") > 0
    return dates.select("day", period).join(pooled, ["day", "period_days"], "left").select(
        "day", "period_days", F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce(F.hll_sketch_estimate("users"), F.lit(0)).alias("users"),
        F.when(seen, F.kll_sketch_get_quantile_bigint("latency", F.lit(0.95))).alias("p95_latency_ms"),
        F.coalesce("total_cost_usd", F.lit(0.0)).alias("total_cost_usd"),
        (F.col("errors") / F.col("requests")).alias("error_rate"))
