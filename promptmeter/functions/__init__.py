"""Column -> Column functions; each works on batch and streaming DataFrames."""

from promptmeter.functions.cost import request_cost
from promptmeter.functions.redaction import (
    EMAIL_PATTERN, LONG_NUMBER_PATTERN, has_email, has_long_number, redact_emails,
    redact_numbers, redact_text)
from promptmeter.functions.text import count_words, estimate_tokens, prompt_fingerprint
from promptmeter.functions.time import (
    activity_day, arrival_date, arrival_hour, format_event_time, parse_event_time,
    truncate_to_utc_hour, utc_date, utc_hour_of_day)

__all__ = [
    "EMAIL_PATTERN", "LONG_NUMBER_PATTERN", "activity_day", "arrival_date", "arrival_hour",
    "count_words", "estimate_tokens", "has_email", "has_long_number",
    "parse_event_time", "prompt_fingerprint", "redact_emails", "redact_numbers", "redact_text",
    "request_cost", "truncate_to_utc_hour", "utc_date", "utc_hour_of_day",
]
