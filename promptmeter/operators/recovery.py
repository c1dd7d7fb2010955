"""Recovery of rejected messages that need no guessing.

A message may have come without its user, team or model, or on the topic of the
other kind. The missing values are known if every other event of the same prompt
names the same ones, and the right kind is known if the message meets that kind's
rules. What neither mends stays rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmeter.functions.time import arrival_date, arrival_hour
from promptmeter.operators.contracts import (
    PROMPT, REJECT, RESPONSE, classify_feed, event_fields, prompt_reasons, response_reasons)
from promptmeter.operators.decode import parse_once
from promptmeter.runtime import shared_dir
from promptmeter.schemas import PROMPTS_TOPIC

#: Fields that other events of the same prompt can supply, in order of name.
FILLABLE = ("model", "team", "user_id")


def repairable_rejects(feed: DataFrame, prompts_topic: str = PROMPTS_TOPIC,
                       landed_at: Column | None = None) -> DataFrame:
    """Rejected records that meet the rules of a kind, apart from ``FILLABLE``.

    Returns the columns of :func:`classify_feed` but reasons and payload. ``kind``
    is that of the record's topic if both fit. Fillable fields that aren't strings
    are null.
    """
    rows = parse_once(feed.select(
        "topic", "partition", "offset", "value",
        arrival_date(landed_at).alias("date"), arrival_hour(landed_at).alias("hour")))
    value, doc = F.col("value"), F.col("_doc")
    on_prompts = F.col("topic").eqNullSafe(prompts_topic)
    broken = F.when(on_prompts, prompt_reasons(value, doc)).otherwise(response_reasons(value, doc))
    fits_prompt = F.size(prompt_reasons(value, doc, FILLABLE)) == 0
    fits_response = F.size(response_reasons(value, doc, FILLABLE)) == 0
    kind = (F.when(fits_prompt & (on_prompts | ~fits_response), PROMPT)
            .when(fits_response, RESPONSE))
    rows = rows.where(doc.isNotNull()).withColumn("kind", F.when(F.size(broken) > 0, kind)).where("kind is not null")
    return rows.select(
        "topic", "partition", "offset", "kind",
        *event_fields(doc, F.col("_fields"), F.lit(True), F.col("kind") == PROMPT, F.col("kind") == RESPONSE),
        "date", "hour").drop("raw_prompt")


def agreed_values(events: DataFrame) -> DataFrame:
    """Per ``prompt_id``, each fillable field's value if all ``events`` of the id
    share it, else null. An event without a value shares none."""
    def shared(field: str) -> Column:
        return F.when((F.min(field) == F.max(field)) & (F.count(field) == F.count(F.lit(1))),
                      F.min(field)).alias(f"known_{field}")

    return events.groupBy("prompt_id").agg(*map(shared, FILLABLE))


def recover_rejects(feed: DataFrame, prompts: DataFrame, responses: DataFrame,
                    prompts_topic: str = PROMPTS_TOPIC, landed_at: Column | None = None) -> DataFrame:
    """The rejected records of ``feed`` that can be repaired, as landed events.

    ``prompts`` and ``responses`` are landed events; they and the accepted records
    of ``feed`` supply missing values. ``repaired`` lists the fields filled in and
    is empty if only the topic was wrong. There is one row per record, so one
    delivered twice is recovered twice.

    Rejects are few, so they are stored first, and only events of their prompts
    are grouped.
    """
    shared_dir(feed.sparkSession)
    rejects = repairable_rejects(feed, prompts_topic, landed_at).checkpoint()
    lacking = " or ".join(f"{field} is null" for field in FILLABLE)
    wanted = rejects.where(lacking).select("prompt_id").distinct()
    columns = ["prompt_id", *FILLABLE]
    accepted = classify_feed(feed, prompts_topic).where(F.col("kind") != REJECT)
    events = prompts.select(columns).unionByName(responses.select(columns)).unionByName(accepted.select(columns))
    known = agreed_values(events.join(wanted, "prompt_id", "left_semi"))
    filled = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in FILLABLE]))
    rows = rejects.withColumn("repaired", filled).join(known, "prompt_id", "left")
    rows = rows.withColumns({f: F.coalesce(f, f"known_{f}") for f in FILLABLE})
    return rows.dropna(subset=list(FILLABLE)).select(*rejects.columns, "repaired")


__all__ = ["FILLABLE", "agreed_values", "recover_rejects", "repairable_rejects"]
