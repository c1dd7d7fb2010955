"""Dashboard reports over the daily model table.

Every report takes the typed daily model rows (see
:func:`promptmeter.sources.tables.type_model_daily`) and an optional
selection: ``models`` (None keeps all, an empty list keeps none, names
compare exactly) and an inclusive ``start``/``end`` day range (None is
unbounded). Every row counts, including stale second rows of a (day, model).

Filters are plain column predicates, so on a table partitioned by ``day``
the day range prunes partitions and the model list is pushed into the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmeter.operators.usage import ranked
from promptmeter.schemas import MODEL_DAILY_COLUMNS

DateLike = dt.date | str | None


def _date(value: DateLike) -> Column | None:
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def filter_models(gold: DataFrame, models: Sequence[str] | None = None) -> DataFrame:
    """Rows of the chosen models; None keeps all, an empty list keeps none."""
    if models is None:
        return gold
    if len(models) == 0:
        return gold.where(F.lit(False))
    return gold.where(F.col("model").isin(list(models)))


def filter_days(gold: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Rows whose day lies in [start, end]; a missing bound is unbounded.
    Rows with a null day drop out as soon as any bound is given."""
    lo, hi = _date(start), _date(end)
    if lo is not None:
        gold = gold.where(F.col("day") >= lo)
    if hi is not None:
        gold = gold.where(F.col("day") <= hi)
    return gold


def select_rows(gold: DataFrame, models: Sequence[str] | None = None,
                start: DateLike = None, end: DateLike = None) -> DataFrame:
    """The dashboard selection: models, then day range."""
    return filter_days(filter_models(gold, models), start, end)


def list_models(gold: DataFrame) -> DataFrame:
    """Distinct model names of all rows, ascending by code point."""
    return gold.select("model").distinct().orderBy(F.col("model").asc_nulls_last())


def kpi_total_requests(gold: DataFrame) -> DataFrame:
    """Sum of requests over the rows; 0 when there are none."""
    return gold.agg(F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint").alias("total_requests"))


def kpi_total_cost(gold: DataFrame) -> DataFrame:
    """Sum of cost over the rows; 0.0 when there are none."""
    return gold.agg(F.coalesce(F.sum("total_cost_usd"), F.lit(0.0)).cast("double")
                    .alias("total_cost_usd"))


def kpi_mean_p95(gold: DataFrame) -> DataFrame:
    """Unweighted mean of the non-null daily p95 values, truncated toward zero.

    Each row weighs the same whatever its requests, so this is not a
    percentile of the requests; it is what the dashboard labels "global p95".
    """
    return gold.agg(F.avg("p95_latency_ms").cast("bigint").alias("mean_p95_latency_ms"))


def kpi_mean_error_rate(gold: DataFrame) -> DataFrame:
    """100 times the unweighted mean of the rows' error rates."""
    return gold.agg((F.avg("error_rate") * 100).alias("mean_error_rate_pct"))


def dashboard_report(gold: DataFrame) -> DataFrame:
    """The headline row: total requests, total cost, mean p95, mean error rate."""
    return gold.agg(
        F.coalesce(F.sum("requests"), F.lit(0)).cast("bigint").alias("total_requests"),
        F.coalesce(F.sum("total_cost_usd"), F.lit(0.0)).cast("double").alias("total_cost_usd"),
        F.avg("p95_latency_ms").cast("bigint").alias("mean_p95_latency_ms"),
        (F.avg("error_rate") * 100).alias("mean_error_rate_pct"))


def format_kpis(report: DataFrame) -> DataFrame:
    """Dashboard labels: cost to four decimals, error rate as a percentage."""
    return report.select(
        F.col("total_requests").cast("string").alias("total_requests"),
        F.format_string("%.4f", "total_cost_usd").alias("total_cost_usd"),
        F.col("mean_p95_latency_ms").cast("string").alias("mean_p95_latency_ms"),
        F.format_string("%.2f%%", "mean_error_rate_pct").alias("mean_error_rate_pct"))


def cost_series(gold: DataFrame) -> DataFrame:
    """Total cost per day and model; stale second rows add to the first."""
    return (gold.groupBy("day", "model").agg(F.sum("total_cost_usd").alias("total_cost_usd"))
            .orderBy(F.col("day").asc_nulls_last(), F.col("model").asc_nulls_last()))


def latency_series(gold: DataFrame) -> DataFrame:
    """Mean of the non-null daily p95 values per day and model, as a double."""
    return (gold.groupBy("day", "model")
            .agg(F.avg("p95_latency_ms").cast("double").alias("p95_latency_ms"))
            .orderBy(F.col("day").asc_nulls_last(), F.col("model").asc_nulls_last()))


def _pivot(series: DataFrame, value: str, models: Sequence[str]) -> DataFrame:
    # Passing the model list avoids a separate job that discovers the values.
    pivoted = series.groupBy("day").pivot("model", list(models)).agg(F.first(value))
    return pivoted.orderBy(F.col("day").asc_nulls_last())


def latency_pivot(gold: DataFrame, models: Sequence[str]) -> DataFrame:
    """The latency series as one row per day and one column per model;
    gaps stay null."""
    return _pivot(latency_series(gold), "p95_latency_ms", sorted(models))


def cost_pivot(gold: DataFrame, models: Sequence[str]) -> DataFrame:
    """The cost series as one row per day and one column per model; gaps
    stay null, not 0."""
    return _pivot(cost_series(gold), "total_cost_usd", sorted(models))


def latest_model_daily(gold: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows by day descending (null days last), then model
    ascending, numbered 1..n. Plans as a top-n, never a full sort."""
    order = [F.col("day").desc_nulls_last(), F.col("model").asc_nulls_last()]
    return ranked(gold, order, n).select("rank", *MODEL_DAILY_COLUMNS)


def model_daily_details(gold: DataFrame) -> DataFrame:
    """The details grid: the six columns ordered by day, then model."""
    return gold.select(*MODEL_DAILY_COLUMNS).orderBy(
        F.col("day").asc_nulls_last(), F.col("model").asc_nulls_last())


def stale_rollup_rows(gold: DataFrame) -> DataFrame:
    """(day, model) pairs holding more than one row, and whether the copies
    disagree in any metric (nulls equal to each other)."""
    metrics = F.struct("requests", "p95_latency_ms", "total_cost_usd", "error_rate")
    return (gold.groupBy("day", "model")
            .agg(F.count(F.lit(1)).alias("copies"),
                 (F.countDistinct(metrics) > 1).alias("differ"))
            .where(F.col("copies") > 1))
