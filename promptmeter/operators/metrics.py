"""Per-day, per-model request metrics.

All aggregates have a partial (map-side) phase, so a day or model that holds
a large share of the traffic is pre-aggregated in every task before the
shuffle. The exact p95 keeps one counter per distinct latency value in each
group, which stays small for whole milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def request_count() -> Column:
    """Session rows, including unanswered and repeated ones."""
    return F.count(F.lit(1)).alias("requests")


def p95_latency(column: str = "latency_ms") -> Column:
    """Exact discrete p95: the value at rank ceil(0.95 k) of the k non-null
    latencies in ascending order; null when k = 0."""
    return F.expr(f"percentile_disc(0.95) WITHIN GROUP (ORDER BY {column})") \
        .cast("bigint").alias("p95_latency_ms")


def approx_p95(column: str = "latency_ms", accuracy: int = 1_000) -> Column:
    """Approximate p95 from a bounded-size quantile summary; one of the
    latencies, with a rank error of at most k / accuracy (0.1% by default).
    The summary holds O(accuracy) entries per group whatever its size."""
    return F.percentile_approx(F.col(column), 0.95, accuracy).cast("bigint").alias("p95_latency_ms")


def total_cost() -> Column:
    """Sum of cost with null counted as 0; failed calls cost too."""
    return F.sum(F.coalesce(F.col("total_cost_usd"), F.lit(0.0))).alias("total_cost_usd")


def is_error() -> Column:
    """True unless the status is exactly 200; no response counts as an error."""
    return F.coalesce(F.col("http_status") != 200, F.lit(True))


def error_rate() -> Column:
    """Share of rows whose status is not exactly 200 (null and 201 included)."""
    return F.avg(F.when(is_error(), 1.0).otherwise(0.0)).alias("error_rate")


def model_daily(sessions: DataFrame) -> DataFrame:
    """Requests, p95 latency, cost and error rate per activity day and model.

    A null day (no usable time on either side) forms its own group.
    """
    return sessions.groupBy("day", "model").agg(
        request_count(), p95_latency(), total_cost(), error_rate())


def overall_p95_latency(sessions: DataFrame) -> DataFrame:
    """True p95, requests and error rate per model over all history, taken
    from session rows rather than by averaging daily values."""
    return sessions.groupBy("model").agg(request_count(), p95_latency(), error_rate())


def approx_p95_latency(sessions: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Exact requests and approximate p95 latency per activity day and model."""
    return sessions.groupBy("day", "model").agg(request_count(), approx_p95(accuracy=accuracy))


def approx_distinct_users(sessions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact requests and an estimate of distinct users per day and model.

    Uses a DataSketches HLL sketch: while a group holds few users the sketch
    keeps their hashes, so small counts come out exact; beyond that it holds
    2^lg_config_k registers (relative standard error 1.04 / 2^(k/2), 0.8%
    for k = 14) whatever the group size, and partial sketches merge across
    tasks before the shuffle.
    """
    sketch = F.hll_sketch_agg(F.col("user_id"), lg_config_k)
    return sessions.groupBy("day", "model").agg(
        request_count(), F.hll_sketch_estimate(sketch).cast("bigint").alias("users"))


def latency_histogram(sessions: DataFrame, sign: int = 1) -> DataFrame:
    """Sessions folded to (day, model, latency_ms) with their request count,
    cost and error count, each multiplied by ``sign``.

    Counts per distinct latency are the mergeable form of an exact
    percentile: histograms of disjoint row sets add up, and with ``sign=-1``
    a histogram takes rows away again.
    """
    weight = F.lit(sign)
    return sessions.groupBy("day", "model", "latency_ms").agg(
        F.sum(weight).cast("bigint").alias("requests"),
        F.sum(weight * F.coalesce(F.col("total_cost_usd"), F.lit(0.0))).alias("total_cost_usd"),
        F.sum(F.when(is_error(), weight).otherwise(F.lit(0))).cast("bigint").alias("errors"))


def model_daily_from_histogram(histogram: DataFrame) -> DataFrame:
    """Daily model rows from latency histograms (several may cover one key).

    The p95 is the first latency whose running count reaches ceil(0.95 k) of
    the k requests that have a latency, which is the discrete p95 of the
    rows the histogram counts. A group's histogram holds one row per distinct
    latency, so the window over it stays small however many requests the
    group has. Groups left with no request disappear.
    """
    summed = histogram.groupBy("day", "model", "latency_ms").agg(
        F.sum("requests").alias("requests"), F.sum("total_cost_usd").alias("total_cost_usd"),
        F.sum("errors").alias("errors"))
    group = Window.partitionBy("day", "model")
    timed = F.when(F.col("latency_ms").isNotNull(), F.col("requests")).otherwise(F.lit(0))
    running = F.sum(timed).over(group.orderBy(F.col("latency_ms").asc_nulls_first())
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    k = F.sum(timed).over(group)
    rank = F.floor((k * 95 + 99) / 100)
    with_rank = summed.select("*", running.alias("_running"), rank.alias("_rank"))
    is_p95 = (F.col("latency_ms").isNotNull() & (F.col("_rank") > 0)
              & (F.col("_running") >= F.col("_rank"))
              & (F.col("_running") - F.col("requests") < F.col("_rank")))
    rolled = with_rank.groupBy("day", "model").agg(
        F.sum("requests").cast("bigint").alias("requests"),
        F.max(F.when(is_p95, F.col("latency_ms"))).cast("bigint").alias("p95_latency_ms"),
        F.sum("total_cost_usd").alias("total_cost_usd"),
        F.sum("errors").alias("_errors"))
    return (rolled.where(F.col("requests") > 0)
            .withColumn("error_rate", F.col("_errors") / F.col("requests"))
            .select("day", "model", "requests", "p95_latency_ms", "total_cost_usd", "error_rate"))
