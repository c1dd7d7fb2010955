"""Declared schemas of the feed, the landed tables and the derived tables.

Reading with a declared schema skips inference and keeps partition columns
typed (``hour`` stays the two-digit text ``"07"``, not the number 7).
"""

from pyspark.sql import types as T

STR = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
STR_MAP = T.MapType(T.StringType(), T.StringType())

# Topic names the producers use.
PROMPTS_TOPIC = "llm.prompts"
RESPONSES_TOPIC = "llm.responses"

# Raw feed records, as a stream source (for example Kafka) delivers them.
FEED = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", STR),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", LONG),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Fields a prompt event must carry, in wire order.
PROMPT_FIELDS = ["event_type", "ts", "prompt_id", "user_id", "team", "model", "prompt", "prompt_hash"]
# Fields a response event must carry, in wire order.
RESPONSE_FIELDS = ["event_type", "ts", "prompt_id", "user_id", "team", "model", "latency_ms",
                   "tokens_in", "tokens_out", "total_cost_usd", "http_status", "flags"]
RESPONSE_INTEGRAL_FIELDS = ["latency_ms", "tokens_in", "tokens_out", "http_status"]

# Position of a landed row in the feed; kept so every landed row can be traced
# back to the record it came from.
SOURCE_COLUMNS = [
    T.StructField("topic", STR),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", LONG),
]
ARRIVAL_COLUMNS = [T.StructField("date", T.DateType()), T.StructField("hour", STR)]

PROMPT_EVENT = T.StructType(
    [T.StructField(name, STR) for name in PROMPT_FIELDS] + [T.StructField("extra", STR_MAP)])

RESPONSE_EVENT = T.StructType(
    [T.StructField(name, STR) for name in RESPONSE_FIELDS[:6]]
    + [T.StructField("latency_ms", LONG), T.StructField("tokens_in", LONG),
       T.StructField("tokens_out", LONG), T.StructField("total_cost_usd", DOUBLE),
       T.StructField("http_status", LONG), T.StructField("flags", STR_MAP),
       T.StructField("extra", STR_MAP)])

REJECT = T.StructType(SOURCE_COLUMNS + [
    T.StructField("reasons", T.ArrayType(STR)),
    T.StructField("payload", STR),
])

# Landed tables: event fields, feed position, arrival partition.
LANDED_PROMPT = T.StructType(PROMPT_EVENT.fields + SOURCE_COLUMNS + ARRIVAL_COLUMNS)
LANDED_RESPONSE = T.StructType(RESPONSE_EVENT.fields + SOURCE_COLUMNS + ARRIVAL_COLUMNS)
LANDED_REJECT = T.StructType(REJECT.fields + ARRIVAL_COLUMNS)

SESSIONS = T.StructType([
    T.StructField("prompt_id", STR), T.StructField("user_id", STR),
    T.StructField("team", STR), T.StructField("model", STR),
    T.StructField("prompt_ts", T.TimestampType()), T.StructField("response_ts", T.TimestampType()),
    T.StructField("latency_ms", LONG), T.StructField("tokens_in", LONG),
    T.StructField("tokens_out", LONG), T.StructField("total_cost_usd", DOUBLE),
    T.StructField("http_status", LONG), T.StructField("day", T.DateType()),
])

MODEL_DAILY = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("model", STR),
    T.StructField("requests", LONG), T.StructField("p95_latency_ms", LONG),
    T.StructField("total_cost_usd", DOUBLE), T.StructField("error_rate", DOUBLE),
])

MODEL_DAILY_COLUMNS = [f.name for f in MODEL_DAILY.fields]
SESSION_COLUMNS = [f.name for f in SESSIONS.fields]
