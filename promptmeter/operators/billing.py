"""Checks before a bill goes out: costs by the price list, and days that still change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptmeter.functions.cost import request_cost
from promptmeter.functions.time import parse_event_time, utc_date
from promptmeter.operators.metrics import is_error
from promptmeter.operators.sessions import join_by_id, prompt_side, response_side

#: Clients may round the last of five decimals differently.
COST_DEVIATION = 0.000015
#: Whole days after which a day's figures are looked at.
SETTLEMENT_LAGS = (0, 1, 3, 7, 14)


def cost_audit(responses: DataFrame, prices: DataFrame) -> DataFrame:
    """What responses should have cost, per day and model, beside what clients recorded.

    A response has the latest price of its model that took effect by its day; without
    one, or without a day, it counts as unpriced and in neither sum. The price is
    looked up once for each day and model, then joined to the responses, whose
    busiest model Spark can split over tasks as a price has one row.
    """
    rows = responses.select(
        utc_date(parse_event_time(F.col("ts"))).alias("day"), "model",
        F.struct("tokens_in", "tokens_out").alias("tokens"), F.col("total_cost_usd").alias("recorded"))
    priced = rows.select("day", "model").distinct().join(prices.select("model", "valid_from", "price_per_1k"), "model").where(
        F.col("valid_from") <= F.col("day")).groupBy("day", "model").agg(F.max_by("price_per_1k", "valid_from").alias("price"))
    found = rows.join(priced, ["day", "model"], "left").withColumn(
        "listed", request_cost("tokens.tokens_in", "tokens.tokens_out", F.col("price")))
    has_price = F.col("listed").isNotNull()
    total = lambda column: F.coalesce(F.sum(F.when(has_price, F.col(column))), F.lit(0.0))
    return found.groupBy("day", "model").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(~has_price).alias("unpriced"),
        F.count_if(has_price & (F.abs(F.col("listed") - F.col("recorded")) > COST_DEVIATION)).alias("deviating"),
        total("listed").alias("list_cost_usd"), total("recorded").alias("recorded_cost_usd"))


def day_settlement(prompts: DataFrame, responses: DataFrame, lags: Sequence[int] = SETTLEMENT_LAGS) -> DataFrame:
    """Each day's requests, errors and cost as a refresh would have given them ``lags``
    days later, beside the final ones.

    A session counts from the date on which the later of its two rows landed. Until
    the first response to its id lands, a prompt counts as a failed request on its own
    day; from then on that is taken back. So every session is one or two changes, which
    are added up by day and delay before any lag is looked at.
    """
    p = prompt_side(prompts, F.col("date").alias("prompt_date"))
    r = response_side(responses, F.col("date").alias("response_date"))
    answered = join_by_id(p, r).where(F.col("response_date").isNotNull())
    first = responses.groupBy("prompt_id").agg(F.min("date").alias("first_date"))
    waiting = p.join(first, "prompt_id", "left")

    def change(df: DataFrame, time: str, date, sign: int, errors, cost) -> DataFrame:
        day = utc_date(F.col(time)) if time != "both" else utc_date(F.coalesce("response_ts", "prompt_ts"))
        return df.select(day.alias("day"), date.alias("landed"), F.lit(sign).alias("requests"),
                         (errors * sign).alias("errors"), (cost * F.lit(float(sign))).alias("cost"))

    one, nothing = F.lit(1), F.lit(0.0)
    changes = (
        change(answered, "both", F.greatest("prompt_date", "response_date"), 1, is_error().cast("int"),
               F.coalesce("total_cost_usd", nothing))
        .union(change(waiting.where("first_date is null or prompt_date < first_date"), "prompt_ts", F.col("prompt_date"), 1,
                      one, nothing))
        .union(change(waiting.where("prompt_date < first_date"), "prompt_ts", F.col("first_date"), -1, one, nothing)))
    delays = changes.where("day is not null").groupBy("day", F.datediff("landed", "day").alias("delay")).agg(
        *[F.sum(c).alias(c) for c in ("requests", "errors", "cost")])
    every = delays.withColumn("lag_days", F.explode(F.array(*[F.lit(int(lag)) for lag in sorted({*lags})])))
    so_far = F.col("delay") <= F.col("lag_days")
    until = lambda c, kind: F.coalesce(F.sum(F.when(so_far, F.col(c))), F.lit(0)).cast(kind)
    return every.groupBy("day", "lag_days").agg(
        until("requests", "bigint").alias("requests"), until("errors", "bigint").alias("errors"),
        until("cost", "double").alias("total_cost_usd"), F.sum("requests").alias("final_requests"),
        F.sum("cost").alias("final_cost_usd")).where("final_requests > 0")
