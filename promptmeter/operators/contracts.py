"""Routing and validation of feed messages against the event contracts.

A message is routed by its topic: the prompt topic carries prompts, every
other topic responses. :func:`classify_feed` decides, per record, whether it
is an accepted prompt, an accepted response or a reject, and lists every rule
a reject breaks. Accepted prompts are redacted; responses are not.

Prompt rules: the value is valid UTF-8 holding one JSON object with no
repeated key; ``event_type``, ``ts``, ``prompt_id``, ``user_id``, ``team``,
``model`` and ``prompt_hash`` are JSON strings; ``event_type`` contains
``prompt`` (case-sensitive, anywhere); ``prompt`` is absent (taken as "") or
a string.

Response rules: the same object rules and six strings (``event_type``
containing ``response``); ``latency_ms``, ``tokens_in``, ``tokens_out`` and
``http_status`` are integral (a JSON integer, a number with zero fraction, a
string holding an integer, or a boolean as 1/0); ``total_cost_usd`` is a JSON
number; ``flags`` is a JSON object.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptmeter.functions.redaction import redact_text
from promptmeter.functions.time import arrival_date, arrival_hour
from promptmeter.operators.decode import (
    TEXT_MAP, is_utf8, parse_once, render_json_nulls, value_text, variant_string, variant_type)
from promptmeter.schemas import (
    PROMPT_FIELDS, PROMPTS_TOPIC, RESPONSE_FIELDS, RESPONSE_INTEGRAL_FIELDS)

PROMPT = "prompt"
RESPONSE = "response"
REJECT = "reject"

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_INTEGRAL_DECIMAL = r"^DECIMAL\(\d+,0\)$"
_NUMBER_TYPES = _INTEGER_TYPES + ["FLOAT", "DOUBLE"]
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Internal working columns, dropped before anything is returned.
_DOC, _FIELDS = "_doc", "_fields"

PROMPT_COLUMNS = PROMPT_FIELDS + ["extra"]
RESPONSE_COLUMNS = RESPONSE_FIELDS + ["extra"]


def _integral(doc: Column, field: str) -> Column:
    """The field as a bigint when it is integral under the rules above."""
    t = variant_type(doc, field)
    as_double = F.try_variant_get(doc, f"$.{field}", "double")
    as_text = F.try_variant_get(doc, f"$.{field}", "string")
    return (
        F.when(t.isin(*_INTEGER_TYPES) | t.rlike(_INTEGRAL_DECIMAL),
               F.try_variant_get(doc, f"$.{field}", "bigint"))
        .when(t.isin("FLOAT", "DOUBLE") & ((as_double % 1) == 0), as_double.try_cast("bigint"))
        .when(t == "BOOLEAN",
              F.when(F.variant_get(doc, f"$.{field}", "boolean"), F.lit(1)).otherwise(F.lit(0))
              .cast("bigint"))
        .when((t == "STRING") & as_text.rlike(_INTEGER_TEXT), as_text.try_cast("bigint"))
    )


def _number(doc: Column, field: str) -> Column:
    """The field as a double when it is a JSON number."""
    t = variant_type(doc, field)
    return F.when(t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL"),
                  F.try_variant_get(doc, f"$.{field}", "double"))


def _presence_reason(doc: Column, field: str, wanted: str) -> Column:
    t = variant_type(doc, field)
    return (F.when(t.isNull(), F.lit(f"{field} is missing"))
            .when(t == "VOID", F.lit(f"{field} is null"))
            .otherwise(F.lit(f"{field} is not {wanted}")))


def _string_reason(doc: Column, field: str) -> Column:
    return F.when(variant_string(doc, field).isNull(), _presence_reason(doc, field, "a string"))


def _decode_reasons(value: Column, doc: Column) -> list[Column]:
    return [
        F.when(value.isNull(), F.lit("value is missing")),
        F.when(value.isNotNull() & ~is_utf8(value), F.lit("value is not valid UTF-8")),
        F.when(is_utf8(value) & doc.isNull(),
               F.lit("value is not one JSON object without repeated keys")),
    ]


def prompt_reasons(value: Column, doc: Column, given: Sequence[str] = ()) -> Column:
    """Every prompt rule the message breaks; empty when it is a valid prompt.
    Required strings named in ``given`` come from elsewhere and aren't checked."""
    checks = _decode_reasons(value, doc)
    required = [f for f in PROMPT_FIELDS if f != "prompt" and f not in given]
    checks += [F.when(doc.isNotNull(), _string_reason(doc, f)) for f in required]
    checks.append(F.when(~variant_string(doc, "event_type").contains("prompt"),
                         F.lit("event_type does not contain 'prompt'")))
    prompt_type = variant_type(doc, "prompt")
    checks.append(F.when(prompt_type.isNotNull() & (prompt_type != "STRING"),
                         F.when(prompt_type == "VOID", F.lit("prompt is null"))
                         .otherwise(F.lit("prompt is not a string"))))
    return F.array_compact(F.array(*checks))


def response_reasons(value: Column, doc: Column, given: Sequence[str] = ()) -> Column:
    """Every response rule the message breaks; empty when it is valid.
    Required strings named in ``given`` come from elsewhere and aren't checked."""
    checks = _decode_reasons(value, doc)
    checks += [F.when(doc.isNotNull(), _string_reason(doc, f)) for f in RESPONSE_FIELDS[:6] if f not in given]
    checks.append(F.when(~variant_string(doc, "event_type").contains("response"),
                         F.lit("event_type does not contain 'response'")))
    for field in RESPONSE_INTEGRAL_FIELDS:
        checks.append(F.when(doc.isNotNull() & _integral(doc, field).isNull(),
                             _presence_reason(doc, field, "an integer")))
    checks.append(F.when(doc.isNotNull() & _number(doc, "total_cost_usd").isNull(),
                         _presence_reason(doc, "total_cost_usd", "a number")))
    checks.append(F.when(doc.isNotNull() & ~F.coalesce(
        variant_type(doc, "flags").startswith("OBJECT"), F.lit(False)),
        _presence_reason(doc, "flags", "an object")))
    return F.array_compact(F.array(*checks))


def _extra(fields: Column, declared: list[str]) -> Column:
    """Undeclared keys with their rendered values; null when there are none."""
    known = F.array(*[F.lit(name) for name in declared])
    undeclared = render_json_nulls(F.map_filter(fields, lambda k, _v: ~F.array_contains(known, k)))
    return F.when(F.cardinality(undeclared) > 0, undeclared)


def event_fields(doc: Column, fields: Column, valid: Column, as_prompt: Column,
                 as_response: Column) -> list[Column]:
    """The typed fields of both event kinds, null where they don't apply.
    Prompt texts are redacted; ``raw_prompt`` keeps the text as sent."""
    raw_prompt = F.coalesce(variant_string(doc, "prompt"), F.lit(""))
    flags = render_json_nulls(F.from_json(fields.getItem("flags"), TEXT_MAP))
    return [
        *[F.when(valid, variant_string(doc, name)).alias(name) for name in RESPONSE_FIELDS[:6]],
        F.when(as_prompt, redact_text(raw_prompt)).alias("prompt"),
        F.when(as_prompt, raw_prompt).alias("raw_prompt"),
        F.when(as_prompt, variant_string(doc, "prompt_hash")).alias("prompt_hash"),
        *[F.when(as_response, _integral(doc, name)).alias(name) for name in RESPONSE_INTEGRAL_FIELDS],
        F.when(as_response, _number(doc, "total_cost_usd")).alias("total_cost_usd"),
        F.when(as_response, flags).alias("flags"),
        F.when(as_prompt, _extra(fields, PROMPT_FIELDS))
        .when(as_response, _extra(fields, RESPONSE_FIELDS)).alias("extra"),
    ]


def classify_feed(feed: DataFrame, prompts_topic: str = PROMPTS_TOPIC,
                  landed_at: Column | None = None) -> DataFrame:
    """Decide the fate of every feed record.

    Returns the record position (``topic``, ``partition``, ``offset``), its
    ``kind`` (prompt, response or reject), the broken rules in ``reasons``,
    the typed fields of both event kinds (null where they do not apply), the
    redacted ``payload`` of rejects, and the arrival ``date`` and ``hour``.
    ``landed_at`` is the landing time; by default the time of the run.
    """
    value = F.col("value")
    staged = parse_once(feed.select(
        "topic", "partition", "offset", "value",
        arrival_date(landed_at).alias("date"),
        arrival_hour(landed_at).alias("hour"),
    ), "value", _DOC, _FIELDS)
    doc, fields = F.col(_DOC), F.col(_FIELDS)
    is_prompt_topic = F.col("topic") == F.lit(prompts_topic)
    reasons = F.when(is_prompt_topic, prompt_reasons(value, doc)).otherwise(
        response_reasons(value, doc))
    staged = staged.withColumn("reasons", reasons)
    accepted = F.size("reasons") == 0
    kind = (F.when(~accepted, F.lit(REJECT))
            .when(is_prompt_topic, F.lit(PROMPT)).otherwise(F.lit(RESPONSE)))
    as_prompt = accepted & is_prompt_topic
    as_response = accepted & ~is_prompt_topic

    return staged.select(
        "topic", "partition", "offset", kind.alias("kind"),
        F.when(~accepted, F.col("reasons")).alias("reasons"),
        *event_fields(doc, fields, accepted, as_prompt, as_response),
        F.when(~accepted, redact_text(F.make_valid_utf8(value_text(value)))).alias("payload"),
        "date", "hour",
    )


def accepted_prompts(classified: DataFrame) -> DataFrame:
    """Landed form of accepted prompts: event fields, extra, position, arrival."""
    return classified.where(F.col("kind") == PROMPT).select(
        *PROMPT_COLUMNS, "topic", "partition", "offset", "date", "hour")


def accepted_responses(classified: DataFrame) -> DataFrame:
    """Landed form of accepted responses: event fields, extra, position, arrival."""
    return classified.where(F.col("kind") == RESPONSE).select(
        *RESPONSE_COLUMNS, "topic", "partition", "offset", "date", "hour")


def rejected_events(classified: DataFrame) -> DataFrame:
    """Quarantine form of rejects: position, reasons, redacted payload, arrival."""
    return classified.where(F.col("kind") == REJECT).select(
        "topic", "partition", "offset", "reasons", "payload", "date", "hour")


def ingest_counts(classified: DataFrame) -> DataFrame:
    """Per topic: records received, accepted and rejected."""
    return classified.groupBy("topic").agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(F.col("kind") != REJECT, True)).alias("accepted"),
        F.count(F.when(F.col("kind") == REJECT, True)).alias("rejected"),
    )


__all__ = [
    "PROMPT", "PROMPT_COLUMNS", "REJECT", "RESPONSE", "RESPONSE_COLUMNS", "accepted_prompts",
    "accepted_responses", "classify_feed", "event_fields", "ingest_counts", "prompt_reasons", "rejected_events",
    "response_reasons", "value_text",
]
