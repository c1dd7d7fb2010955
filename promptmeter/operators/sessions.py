"""Sessions: each prompt joined to its responses over all history.

A session row is one request: a prompt row paired with one response row of
the same ``prompt_id``, or the prompt alone when nothing answered it.
Nothing is deduplicated, so m prompt rows and n response rows with one id
give m x n sessions, and responses without a prompt drop out.

Both sides grow with traffic, so the join is a shuffle (sort-merge) join on
``prompt_id``, and each side is shuffled once. With AQE on, Spark still
broadcasts a side that turns out small at run time and splits a skewed
``prompt_id`` partition of the prompt side. A left outer join cannot have its
right side split, so ids answered by very many response rows (``hot_key_rows``
or more) are salted: their responses are spread over random buckets of about
``hot_key_rows`` rows each, their prompt rows are copied into every bucket of
their id, and the join key becomes (``prompt_id``, bucket). A hot id always has
responses, so a copy that finds nothing in its bucket is dropped; the result is
exactly the plain left join, whatever the number of buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmeter.functions.time import activity_day, parse_event_time
from promptmeter.runtime import shared_dir
from promptmeter.schemas import SESSION_COLUMNS

RESPONSE_METRICS = ["latency_ms", "tokens_in", "tokens_out", "total_cost_usd", "http_status"]

# An id answered by this many response rows is split over several tasks,
# in buckets of about this many rows.
HOT_KEY_ROWS = 10_000
# Hot ids up to this size are broadcast; a larger set is joined by a shuffle.
BROADCAST_BYTES = 8 << 20


def prompt_side(prompts: DataFrame, *more: Column) -> DataFrame:
    """Columns the join takes from prompts: id, user, team, model, prompt time and ``more``."""
    return prompts.select(
        "prompt_id", "user_id", "team", "model",
        parse_event_time(F.col("ts")).alias("prompt_ts"), *more)


def response_side(responses: DataFrame, *more: Column) -> DataFrame:
    """Columns the join takes from responses: id, response time, metrics and ``more``."""
    return responses.select(
        "prompt_id", parse_event_time(F.col("ts")).alias("response_ts"),
        *[F.col(c) for c in RESPONSE_METRICS], *more)


def hot_ids(responses: DataFrame, hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame | None:
    """Ids answered by at least ``hot_key_rows`` response rows, with the
    number of buckets their rows are spread over; None when there are none.

    The set is stored once in the shared checkpoint folder. Its size is
    measured there, and a small set is marked for broadcast, so looking ids up
    in it shuffles neither side of the sessions join.
    """
    shared_dir(responses.sparkSession)
    hot = (responses.where(F.col("prompt_id").isNotNull())
           .groupBy("prompt_id").agg(F.count(F.lit(1)).alias("rows"))
           .where(F.col("rows") >= hot_key_rows)
           .select("prompt_id", F.ceil(F.col("rows") / hot_key_rows).cast("int").alias("_buckets"))
           .checkpoint())
    size = hot.agg(F.sum(F.octet_length("prompt_id") + 16)).first()[0]
    if size is None:
        return None
    return F.broadcast(hot) if size <= BROADCAST_BYTES else hot


def join_sessions(prompts: DataFrame, responses: DataFrame,
                  hot_key_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """Left outer equi-join of prompts to responses on exact ``prompt_id``.

    Id, user, team and model come from the prompt; latency, tokens, cost and
    status from the response (null when unanswered). ``day`` is the UTC date
    of the response time, else of the prompt time. ``hot_key_rows=None``
    turns the salting of hot ids off.
    """
    joined = join_by_id(prompt_side(prompts), response_side(responses), hot_key_rows)
    return project_sessions(
        joined.withColumn("day", activity_day(F.col("response_ts"), F.col("prompt_ts"))))


def join_by_id(p: DataFrame, r: DataFrame, hot_key_rows: int | None = HOT_KEY_ROWS) -> DataFrame:
    """The left join of two sides (see :func:`prompt_side`, :func:`response_side`)
    with the salting of :func:`join_sessions`."""
    hot = None if hot_key_rows is None else hot_ids(r, hot_key_rows)
    if hot is None:
        return p.join(r, "prompt_id", "left")
    is_hot = F.col("_buckets").isNotNull()
    # Drawn on the rows as they are read, before any shuffle, so a retried
    # task draws the same numbers again.
    drawn = r.withColumn("_draw", F.rand(17)).join(hot, "prompt_id", "left")
    bucket = F.floor(F.col("_draw") * F.col("_buckets")).cast("int")
    r = drawn.select(*r.columns, F.when(is_hot, bucket).otherwise(F.lit(0)).alias("_salt"),
                     F.lit(True).alias("_answered"))
    every_bucket = F.sequence(F.lit(0), F.col("_buckets") - 1)
    p = (p.join(hot, "prompt_id", "left")
         .select(*p.columns, is_hot.alias("_hot"),
                 F.explode(F.when(is_hot, every_bucket).otherwise(F.array(F.lit(0))))
                 .alias("_salt")))
    return (p.join(r, ["prompt_id", "_salt"], "left")
            .where(~(F.col("_hot") & F.col("_answered").isNull()))
            .drop("_salt", "_hot", "_answered"))


def project_sessions(joined: DataFrame) -> DataFrame:
    """The eleven session columns plus ``day``, in table order: id, user, team
    and model of the prompt; times of both sides; the response's metrics."""
    return joined.select(*SESSION_COLUMNS)


def unanswered_prompts(prompts: DataFrame, responses: DataFrame) -> DataFrame:
    """Prompt rows whose ``prompt_id`` no response row carries (anti-join).

    The ids on the lookup side are deduplicated first, map-side, so an id
    with very many rows costs one row in the shuffle.
    """
    return prompts.join(responses.select("prompt_id").distinct(), "prompt_id", "left_anti")


def orphan_responses(prompts: DataFrame, responses: DataFrame) -> DataFrame:
    """Response rows whose ``prompt_id`` no prompt row carries (anti-join)."""
    return responses.join(prompts.select("prompt_id").distinct(), "prompt_id", "left_anti")
