"""Dashboard jobs over the daily model rollup stored under a root folder.

Each job reads ``daily_rollup`` (day typed from its first ten characters,
every row kept) and applies the selection ``models``, ``start``, ``end``:
None keeps every model and leaves the range unbounded; an empty model list
selects nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from promptmeter.operators import reports
from promptmeter.operators.reports import DateLike
from promptmeter.sources.tables import read_daily_rollup


def _selection(spark: SparkSession, root: str, models: Sequence[str] | None,
               start: DateLike, end: DateLike) -> DataFrame:
    return reports.select_rows(read_daily_rollup(spark, root), models, start, end)


def read_model_daily(spark: SparkSession, root: str) -> DataFrame:
    """The daily model rows with day typed as a date."""
    return read_daily_rollup(spark, root)


def filter_models(spark: SparkSession, root: str, models: Sequence[str] | None = None
                  ) -> DataFrame:
    """Rows of the chosen models."""
    return reports.filter_models(read_daily_rollup(spark, root), models)


def filter_days(spark: SparkSession, root: str, start: DateLike = None, end: DateLike = None
                ) -> DataFrame:
    """Rows within an inclusive day range."""
    return reports.filter_days(read_daily_rollup(spark, root), start, end)


def list_models(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct model names, before any filter."""
    return reports.list_models(read_daily_rollup(spark, root))


def kpi_total_requests(spark: SparkSession, root: str, models: Sequence[str] | None = None,
                       start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Headline total requests over the selection."""
    return reports.kpi_total_requests(_selection(spark, root, models, start, end))


def kpi_total_cost(spark: SparkSession, root: str, models: Sequence[str] | None = None,
                   start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Headline total cost over the selection."""
    return reports.kpi_total_cost(_selection(spark, root, models, start, end))


def kpi_mean_p95(spark: SparkSession, root: str, models: Sequence[str] | None = None,
                 start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Headline "global p95": unweighted mean of daily p95 values, truncated."""
    return reports.kpi_mean_p95(_selection(spark, root, models, start, end))


def kpi_mean_error_rate(spark: SparkSession, root: str, models: Sequence[str] | None = None,
                        start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Headline error rate: unweighted mean of daily rates, in percent."""
    return reports.kpi_mean_error_rate(_selection(spark, root, models, start, end))


def dashboard_report(spark: SparkSession, root: str, models: Sequence[str] | None = None,
                     start: DateLike = None, end: DateLike = None) -> DataFrame:
    """The dashboard's headline row for one selection."""
    return reports.dashboard_report(_selection(spark, root, models, start, end))


def cost_series(spark: SparkSession, root: str, models: Sequence[str] | None = None,
                start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Total cost per day and model over the selection."""
    return reports.cost_series(_selection(spark, root, models, start, end))


def latency_series(spark: SparkSession, root: str, models: Sequence[str] | None = None,
                   start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Mean daily p95 per day and model over the selection."""
    return reports.latency_series(_selection(spark, root, models, start, end))


def _models_of(gold: DataFrame) -> list[str]:
    # The pivot needs its column list up front; model names are few (one
    # per deployed model), unlike the rows, so collecting them is bounded.
    return [row["model"] for row in reports.list_models(gold).collect()]


def latency_pivot(spark: SparkSession, root: str, models: Sequence[str] | None = None,
                  start: DateLike = None, end: DateLike = None) -> DataFrame:
    """The latency series with one column per model, for a line chart."""
    selected = _selection(spark, root, models, start, end)
    return reports.latency_pivot(selected, models if models is not None else _models_of(selected))


def cost_pivot(spark: SparkSession, root: str, models: Sequence[str] | None = None,
               start: DateLike = None, end: DateLike = None) -> DataFrame:
    """The cost series with one column per model, for a bar chart."""
    selected = _selection(spark, root, models, start, end)
    return reports.cost_pivot(selected, models if models is not None else _models_of(selected))


def latest_model_daily(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Preview: the first n rows by day descending, then model ascending."""
    return reports.latest_model_daily(read_daily_rollup(spark, root), n)


def model_daily_details(spark: SparkSession, root: str, models: Sequence[str] | None = None,
                        start: DateLike = None, end: DateLike = None) -> DataFrame:
    """The details grid of the selection, ordered by day then model."""
    return reports.model_daily_details(_selection(spark, root, models, start, end))


def stale_rollup_rows(spark: SparkSession, root: str) -> DataFrame:
    """(day, model) pairs with more than one row, and whether they differ."""
    return reports.stale_rollup_rows(read_daily_rollup(spark, root))
