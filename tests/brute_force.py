"""A plain-Python statement of the ingest contracts, used to check the
Spark implementation record by record on whole test tables."""

from __future__ import annotations

import hashlib
import json
import re

PROMPT_FIELDS = ["event_type", "ts", "prompt_id", "user_id", "team", "model", "prompt", "prompt_hash"]
RESPONSE_FIELDS = ["event_type", "ts", "prompt_id", "user_id", "team", "model", "latency_ms",
                   "tokens_in", "tokens_out", "total_cost_usd", "http_status", "flags"]
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}")
LONG_NUMBER = re.compile(r"\d{5,}")


class Duplicate(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Duplicate()
    return dict(pairs)


def _constant(name):
    raise ValueError(name)


def decode(value: bytes, allow_duplicates: bool = False):
    """The JSON object in the value, or None."""
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    try:
        obj = json.loads(text, object_pairs_hook=None if allow_duplicates else _pairs,
                         parse_constant=_constant)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def redact(text: str) -> str:
    return LONG_NUMBER.sub("[REDACTED_NUMBER]", EMAIL.sub("[REDACTED_EMAIL]", text))


def render(value) -> str:
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def integral(value):
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value if -2**63 <= value < 2**63 else None
    if isinstance(value, float):
        return int(value) if value.is_integer() and abs(value) < 2**63 else None
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value):
        number = int(value)
        return number if -2**63 <= number < 2**63 else None
    return None


def classify(topic: str, value: bytes, prompts_topic: str = "llm.prompts"):
    """('prompt' | 'response', fields) for an accepted record, ('reject', None) otherwise."""
    obj = decode(value)
    if obj is None:
        return "reject", None
    strings = PROMPT_FIELDS[:6]
    if any(not isinstance(obj.get(f), str) for f in strings):
        return "reject", None
    if topic == prompts_topic:
        if not isinstance(obj.get("prompt_hash"), str) or "prompt" not in obj["event_type"]:
            return "reject", None
        if "prompt" in obj and not isinstance(obj["prompt"], str):
            return "reject", None
        raw = obj.get("prompt", "")
        extra = {k: render(v) for k, v in obj.items() if k not in PROMPT_FIELDS} or None
        fields = {f: obj[f] for f in strings}
        fields.update(prompt=redact(raw), prompt_hash=obj["prompt_hash"], extra=extra,
                      expected_hash=hashlib.sha256(raw.encode()).hexdigest()[:16])
        return "prompt", fields
    if "response" not in obj["event_type"]:
        return "reject", None
    ints = {f: integral(obj.get(f)) for f in ["latency_ms", "tokens_in", "tokens_out", "http_status"]}
    cost = obj.get("total_cost_usd")
    if any(v is None for v in ints.values()) or isinstance(cost, bool) \
            or not isinstance(cost, (int, float)) or not isinstance(obj.get("flags"), dict):
        return "reject", None
    extra = {k: render(v) for k, v in obj.items() if k not in RESPONSE_FIELDS} or None
    fields = {f: obj[f] for f in strings}
    fields.update(ints, total_cost_usd=float(cost), extra=extra,
                  flags={k: render(v) for k, v in obj["flags"].items()})
    return "response", fields
