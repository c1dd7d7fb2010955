"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement reads the tables as views named after them (``prompt_log``,
``response_log``, ``daily_rollup``, ``documents``, ``telemetry_feed``) and
is used by the tests to check the Spark jobs on small data. They are
specifications, not an execution path.
"""

# ISO-8601 event time: date, 'T', time, up to six fraction digits, Z or +hh:mm.
_ISO = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})"


def event_time(column: str) -> str:
    """SQL for the UTC event time (naive timestamp) of an ISO text column."""
    return (f"CASE WHEN regexp_full_match({column}, '{_ISO}') "
            f"THEN timezone('UTC', TRY_CAST({column} AS TIMESTAMPTZ)) END")


SESSIONS_CTE = f"""
joined AS (
  SELECT p.prompt_id, p.user_id, p.team, p.model,
         {event_time('p.ts')} AS prompt_ts, {event_time('r.ts')} AS response_ts,
         r.prompt_id AS response_prompt_id,
         r.latency_ms, r.tokens_in, r.tokens_out, r.total_cost_usd, r.http_status
  FROM prompt_log p LEFT JOIN response_log r ON p.prompt_id = r.prompt_id
),
sessions AS (
  SELECT *, CAST(coalesce(response_ts, prompt_ts) AS DATE) AS day FROM joined
)"""

MODEL_DAILY_SQL = f"""
WITH {SESSIONS_CTE}
SELECT day, model, count(*) AS requests,
       CAST(quantile_disc(latency_ms, 0.95) AS BIGINT) AS p95_latency_ms,
       sum(coalesce(total_cost_usd, 0.0)) AS total_cost_usd,
       avg(CASE WHEN http_status = 200 THEN 0.0 ELSE 1.0 END) AS error_rate
FROM sessions GROUP BY day, model
"""

SESSIONS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT prompt_id, user_id, team, model, prompt_ts, response_ts, latency_ms, tokens_in,
       tokens_out, total_cost_usd, http_status, day
FROM sessions
"""

ACTIVITY_DAY_SQL = f"""
WITH {SESSIONS_CTE}
SELECT prompt_id, prompt_ts, response_ts, day FROM sessions
"""

TEAM_DAILY_COST_SQL = f"""
WITH {SESSIONS_CTE}
SELECT day, team, count(*) AS requests,
       CAST(sum(coalesce(tokens_in, 0)) AS BIGINT) AS tokens_in,
       CAST(sum(coalesce(tokens_out, 0)) AS BIGINT) AS tokens_out,
       sum(coalesce(total_cost_usd, 0.0)) AS total_cost_usd
FROM sessions GROUP BY day, team
"""

USER_DAILY_USAGE_SQL = f"""
WITH {SESSIONS_CTE}
SELECT day, user_id, count(*) AS requests,
       count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS errors,
       sum(coalesce(total_cost_usd, 0.0)) AS total_cost_usd
FROM sessions GROUP BY day, user_id
"""

TOP_USERS_BY_COST_SQL = f"""
WITH {SESSIONS_CTE},
per_user AS (
  SELECT user_id, count(*) AS requests, sum(coalesce(total_cost_usd, 0.0)) AS total_cost_usd
  FROM sessions GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY total_cost_usd DESC, user_id) AS INTEGER) AS rank,
       user_id, requests, total_cost_usd
FROM per_user ORDER BY total_cost_usd DESC, user_id LIMIT 10
"""

TOKEN_USAGE_DAILY_SQL = f"""
WITH {SESSIONS_CTE}
SELECT day, model, count(response_prompt_id) AS answered,
       CAST(sum(coalesce(tokens_in, 0)) AS BIGINT) AS tokens_in,
       CAST(sum(coalesce(tokens_out, 0)) AS BIGINT) AS tokens_out
FROM sessions GROUP BY day, model
"""

HTTP_STATUS_COUNTS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT day, model, http_status, count(*) AS requests FROM sessions GROUP BY day, model, http_status
"""

HOURLY_REQUESTS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT date_trunc('hour', coalesce(response_ts, prompt_ts)) AS hour, model,
       count(*) AS requests, count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS errors
FROM sessions WHERE coalesce(response_ts, prompt_ts) IS NOT NULL
GROUP BY 1, 2
"""

OVERALL_P95_LATENCY_SQL = f"""
WITH {SESSIONS_CTE}
SELECT model, count(*) AS requests,
       CAST(quantile_disc(latency_ms, 0.95) AS BIGINT) AS p95_latency_ms,
       avg(CASE WHEN http_status = 200 THEN 0.0 ELSE 1.0 END) AS error_rate
FROM sessions GROUP BY model
"""

SAFETY_FLAG_RATES_SQL = f"""
SELECT CAST({event_time('ts')} AS DATE) AS day, model, count(*) AS responses,
       count(*) FILTER (WHERE flags['toxicity'] = 'true') AS toxicity,
       count(*) FILTER (WHERE flags['prompt_injection'] = 'true') AS prompt_injection,
       count(*) FILTER (WHERE flags['pii_leak'] = 'true') AS pii_leak
FROM response_log GROUP BY 1, 2
"""

REPEATED_PROMPTS_SQL = """
WITH per_hash AS (
  SELECT prompt_hash, count(*) AS times, count(DISTINCT prompt_id) AS distinct_prompt_ids,
         count(DISTINCT user_id) AS users
  FROM prompt_log GROUP BY prompt_hash HAVING count(DISTINCT prompt_id) >= 2
)
SELECT CAST(row_number() OVER (ORDER BY distinct_prompt_ids DESC, prompt_hash) AS INTEGER) AS rank,
       prompt_hash, times, distinct_prompt_ids, users
FROM per_hash ORDER BY distinct_prompt_ids DESC, prompt_hash LIMIT 20
"""

ORPHAN_RESPONSES_SQL = """
SELECT prompt_id, ts, model, http_status, total_cost_usd, date, hour
FROM response_log r WHERE NOT EXISTS (SELECT 1 FROM prompt_log p WHERE p.prompt_id = r.prompt_id)
"""

UNANSWERED_PROMPTS_SQL = """
SELECT prompt_id, user_id, team, model, ts, date, hour
FROM prompt_log p WHERE NOT EXISTS (SELECT 1 FROM response_log r WHERE r.prompt_id = p.prompt_id)
"""

ARRIVAL_VOLUME_SQL = """
WITH both_kinds AS (
  SELECT 'prompt' AS kind, date, hour, prompt_id FROM prompt_log
  UNION ALL SELECT 'response', date, hour, prompt_id FROM response_log
)
SELECT kind, date, hour, count(*) AS rows, count(DISTINCT prompt_id) AS distinct_prompt_ids
FROM both_kinds GROUP BY kind, date, hour
"""

ARRIVAL_LAG_SQL = f"""
WITH both_kinds AS (
  SELECT 'prompt' AS kind, date, ts FROM prompt_log
  UNION ALL SELECT 'response', date, ts FROM response_log
)
SELECT kind, CAST(date - CAST({event_time('ts')} AS DATE) AS INTEGER) AS lag_days, count(*) AS rows
FROM both_kinds GROUP BY 1, 2
"""

PARSE_EVENT_TIME_SQL = f"""
SELECT 'prompt' AS kind, prompt_id, ts, {event_time('ts')} AS event_ts FROM prompt_log
UNION ALL
SELECT 'response', prompt_id, ts, {event_time('ts')} FROM response_log
"""

_ROLLUP = """
rollup AS (
  SELECT CASE WHEN regexp_full_match(substr(CAST(day AS VARCHAR), 1, 10), '\\d{4}-\\d{2}-\\d{2}')
              THEN TRY_CAST(substr(CAST(day AS VARCHAR), 1, 10) AS DATE) END AS day,
         model, requests, p95_latency_ms, total_cost_usd, error_rate
  FROM daily_rollup
)"""

READ_MODEL_DAILY_SQL = f"WITH {_ROLLUP} SELECT * FROM rollup"

LIST_MODELS_SQL = f"WITH {_ROLLUP} SELECT DISTINCT model FROM rollup ORDER BY model"

COST_SERIES_SQL = f"""
WITH {_ROLLUP}
SELECT day, model, sum(total_cost_usd) AS total_cost_usd FROM rollup GROUP BY day, model
"""

LATENCY_SERIES_SQL = f"""
WITH {_ROLLUP}
SELECT day, model, avg(p95_latency_ms) AS p95_latency_ms FROM rollup GROUP BY day, model
"""

MODEL_DAILY_DETAILS_SQL = f"WITH {_ROLLUP} SELECT * FROM rollup ORDER BY day, model"

DASHBOARD_REPORT_SQL = f"""
WITH {_ROLLUP}
SELECT CAST(coalesce(sum(requests), 0) AS BIGINT) AS total_requests,
       coalesce(sum(total_cost_usd), 0.0) AS total_cost_usd,
       CAST(trunc(avg(p95_latency_ms)) AS BIGINT) AS mean_p95_latency_ms,
       avg(error_rate) * 100 AS mean_error_rate_pct
FROM rollup
"""

KPI_TOTAL_REQUESTS_SQL = f"""
WITH {_ROLLUP} SELECT CAST(coalesce(sum(requests), 0) AS BIGINT) AS total_requests FROM rollup
"""

KPI_TOTAL_COST_SQL = f"""
WITH {_ROLLUP} SELECT coalesce(sum(total_cost_usd), 0.0) AS total_cost_usd FROM rollup
"""

KPI_MEAN_P95_SQL = f"""
WITH {_ROLLUP}
SELECT CAST(trunc(avg(p95_latency_ms)) AS BIGINT) AS mean_p95_latency_ms FROM rollup
"""

KPI_MEAN_ERROR_RATE_SQL = f"""
WITH {_ROLLUP} SELECT avg(error_rate) * 100 AS mean_error_rate_pct FROM rollup
"""

STALE_ROLLUP_ROWS_SQL = f"""
WITH {_ROLLUP}
SELECT day, model, count(*) AS copies,
       count(DISTINCT (requests, p95_latency_ms, total_cost_usd, error_rate)) > 1 AS differ
FROM rollup GROUP BY day, model HAVING count(*) > 1
"""

_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
_LONG_NUMBER = r"\p{Nd}{5,}"

REDACT_EMAILS_SQL = f"""
SELECT doc_id, regexp_replace(text, '{_EMAIL}', '[REDACTED_EMAIL]', 'g') AS text FROM documents
"""

PROMPT_FINGERPRINT_SQL = """
SELECT doc_id, substr(sha256(text), 1, 16) AS fingerprint FROM documents
"""

REDACTION_AUDIT_SQL = f"""
SELECT prompt_id, date, hour,
       regexp_matches(prompt, '{_EMAIL}') AS has_email,
       regexp_matches(prompt, '{_LONG_NUMBER}') AS has_number
FROM prompt_log
WHERE regexp_matches(prompt, '{_EMAIL}') OR regexp_matches(prompt, '{_LONG_NUMBER}')
"""

REDACT_NUMBERS_SQL = f"""
SELECT doc_id, regexp_replace(text, '{_LONG_NUMBER}', '[REDACTED_NUMBER]', 'g') AS text FROM documents
"""

REDACT_TEXT_SQL = f"""
WITH redacted AS (
  SELECT doc_id, text AS original,
         regexp_replace(regexp_replace(text, '{_EMAIL}', '[REDACTED_EMAIL]', 'g'),
                        '{_LONG_NUMBER}', '[REDACTED_NUMBER]', 'g') AS text
  FROM documents
)
SELECT doc_id, text, text <> original AS changed FROM redacted
"""

# A word is a run of characters other than Unicode separators, tab, line
# feed, vertical tab, form feed, carriage return, U+001C-U+001F and U+0085.
_WORD = r"[^\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]+"

ESTIMATE_TOKENS_SQL = f"""
SELECT prompt_id, CAST(len(regexp_extract_all(prompt, '{_WORD}')) AS BIGINT) AS words,
       CAST(len(regexp_extract_all(prompt, '{_WORD}')) * 13 // 10 AS BIGINT) AS est_tokens
FROM prompt_log
"""

REQUEST_COST_SQL = """
SELECT prompt_id, tokens_in, tokens_out,
       CAST(round(CAST(tokens_in + tokens_out AS DECIMAL(20, 0)) * 0.01 / 1000, 5) AS DOUBLE) AS cost_usd
FROM response_log
"""

ARRIVAL_PARTITION_SQL = """
SELECT topic, "partition", "offset", CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       strftime(timezone('UTC', "timestamp"), '%H') AS hour
FROM telemetry_feed
"""

FORMAT_EVENT_TIME_SQL = """
SELECT topic, "partition", "offset",
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS ts_text
FROM telemetry_feed
"""

ERROR_BREAKDOWN_SQL = f"""
WITH {SESSIONS_CTE}
SELECT day, model, count(*) AS requests,
       count(*) FILTER (WHERE response_prompt_id IS NULL) AS unanswered,
       count(*) FILTER (WHERE response_prompt_id IS NOT NULL AND http_status BETWEEN 400 AND 499)
         AS client_errors,
       count(*) FILTER (WHERE response_prompt_id IS NOT NULL AND http_status BETWEEN 500 AND 599)
         AS server_errors,
       count(*) FILTER (WHERE response_prompt_id IS NOT NULL AND http_status IS DISTINCT FROM 200
                        AND NOT coalesce(http_status BETWEEN 400 AND 599, false)) AS other_errors
FROM sessions GROUP BY day, model
"""

MOVED_REQUESTS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT CAST(prompt_ts AS DATE) AS prompt_day, day, count(*) AS requests
FROM sessions
WHERE prompt_ts IS NOT NULL AND day IS NOT NULL AND day <> CAST(prompt_ts AS DATE)
GROUP BY 1, 2
"""

# JSON functions sit inside CASE branches: only rows that passed the
# previous check reach them, so broken text never raises.
_DECODED = """
decoded AS (
  SELECT *, coalesce(CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END, false)
              AS is_object
  FROM (SELECT *, try(decode(value)) AS text FROM {source})
)"""


def _string_field(name: str) -> str:
    return (f"CASE WHEN is_object THEN CASE WHEN json_type(text, '$.{name}') = 'VARCHAR' "
            f"THEN json_extract_string(text, '$.{name}') END END")


DECODE_EVENTS_SQL = f"""
WITH {_DECODED.format(source="telemetry_feed")}
SELECT topic, "partition", "offset", is_object,
       {_string_field("event_type")} AS event_type,
       {_string_field("prompt_id")} AS prompt_id,
       CASE WHEN is_object THEN CAST(len(list_distinct(json_keys(text))) AS INTEGER) END AS n_keys
FROM decoded
"""

REPLAYED_MESSAGES_SQL = f"""
WITH repeated AS (
  SELECT topic, "partition", "offset", count(*) AS deliveries, min(value) AS value
  FROM telemetry_feed GROUP BY topic, "partition", "offset" HAVING count(*) > 1
),
{_DECODED.format(source="repeated").strip()}
SELECT topic, "partition", "offset", deliveries, {_string_field("prompt_id")} AS prompt_id
FROM decoded
"""

MODEL_REGRESSIONS_SQL = f"""
WITH {SESSIONS_CTE},
own AS (
  SELECT day, model, count(*) AS requests,
         CAST(quantile_disc(latency_ms, 0.95) AS BIGINT) AS p95_latency_ms,
         avg(CASE WHEN http_status = 200 THEN 0.0 ELSE 1.0 END) AS error_rate
  FROM sessions WHERE day IS NOT NULL GROUP BY day, model
)
SELECT o.day, o.model, any_value(o.requests) AS requests,
       any_value(o.p95_latency_ms) AS p95_latency_ms, any_value(o.error_rate) AS error_rate,
       count(s.prompt_id) AS base_requests,
       CAST(quantile_disc(s.latency_ms, 0.95) AS BIGINT) AS base_p95_latency_ms,
       avg(CASE WHEN s.prompt_id IS NULL THEN NULL WHEN s.http_status = 200 THEN 0.0 ELSE 1.0 END)
         AS base_error_rate
FROM own o LEFT JOIN sessions s
  ON s.model = o.model AND s.day >= o.day - 7 AND s.day < o.day
GROUP BY o.day, o.model
"""

PEAK_CONCURRENCY_SQL = f"""
WITH starts AS (
  SELECT prompt_id, model, min({event_time('ts')}) AS started FROM prompt_log GROUP BY prompt_id, model
),
ends AS (
  SELECT prompt_id, max({event_time('ts')}) AS ended FROM response_log GROUP BY prompt_id
),
flights AS (
  SELECT model, started, ended FROM starts JOIN ends USING (prompt_id) WHERE ended > started
),
counted AS (
  SELECT a.model, a.started, count(*) AS open
  FROM (SELECT DISTINCT model, started FROM flights) a
  JOIN flights b ON a.model = b.model AND b.started <= a.started AND b.ended > a.started
  GROUP BY a.model, a.started
)
SELECT CAST(f.started AS DATE) AS day, f.model, count(*) AS requests, max(c.open) AS peak,
       arg_min(f.started, (-c.open, f.started)) AS peak_at
FROM flights f JOIN counted c USING (model, started)
GROUP BY 1, 2
"""

SAFETY_REVIEW_QUEUE_SQL = f"""
WITH raised AS (
  SELECT prompt_id, {event_time('ts')} AS ts, reason
  FROM response_log, (VALUES ('toxicity'), ('prompt_injection'), ('pii_leak')) AS names(reason)
  WHERE flags[reason] = 'true'
),
asked AS (
  SELECT prompt_id, user_id,
         regexp_replace(regexp_replace(prompt, '{_EMAIL}', '[REDACTED_EMAIL]', 'g'),
                        '{_LONG_NUMBER}', '[REDACTED_NUMBER]', 'g') AS prompt
  FROM prompt_log
)
SELECT r.prompt_id, list_sort(list(DISTINCT r.reason)) AS reasons, min(r.ts) AS flagged_at,
       coalesce(list_sort(list(DISTINCT a.prompt) FILTER (a.prompt IS NOT NULL)), []) AS prompts,
       coalesce(list_sort(list(DISTINCT a.user_id) FILTER (a.user_id IS NOT NULL)), []) AS user_ids
FROM raised r LEFT JOIN asked a USING (prompt_id)
GROUP BY r.prompt_id
"""

RECONCILE_MODEL_DAILY_SQL = f"""
WITH {_ROLLUP},
fresh AS ({MODEL_DAILY_SQL}),
stored AS (
  SELECT day, model, count(*) AS n, sum(requests) AS requests, sum(total_cost_usd) AS cost,
         any_value(p95_latency_ms) AS p95, any_value(error_rate) AS error_rate
  FROM rollup GROUP BY day, model
)
SELECT coalesce(f.day, s.day) AS day, coalesce(f.model, s.model) AS model,
       CASE WHEN s.n IS NULL THEN 'missing' WHEN f.requests IS NULL THEN 'unfounded'
            WHEN s.n > 1 THEN 'duplicated'
            WHEN f.requests = s.requests AND f.p95_latency_ms IS NOT DISTINCT FROM s.p95
                 AND abs(f.total_cost_usd - s.cost) <= 0.00001
                 AND abs(f.error_rate - s.error_rate) <= 0.000001 THEN 'same'
            ELSE 'outdated' END AS status,
       coalesce(s.n, 0) AS stored_rows, f.requests, CAST(s.requests AS BIGINT) AS stored_requests,
       f.total_cost_usd, s.cost AS stored_cost_usd
FROM fresh f FULL JOIN stored s ON f.day IS NOT DISTINCT FROM s.day AND f.model = s.model
"""

ERASE_USERS_SQL = """
WITH erased AS (
  SELECT prompt_id FROM prompt_log WHERE user_id = '5f0c2a9e-0b1d-4c3e-9a7f-2d6b8e1c4a70'
)
SELECT 'prompt' AS kind, prompt_id, user_id, ts, date, hour FROM prompt_log
WHERE user_id IS DISTINCT FROM '5f0c2a9e-0b1d-4c3e-9a7f-2d6b8e1c4a70'
UNION ALL
SELECT 'response', prompt_id, user_id, ts, date, hour FROM response_log
WHERE user_id IS DISTINCT FROM '5f0c2a9e-0b1d-4c3e-9a7f-2d6b8e1c4a70'
  AND NOT EXISTS (SELECT 1 FROM erased e WHERE e.prompt_id = response_log.prompt_id)
"""

REPAIR_LANDED_SQL = f"""
WITH redacted AS (
  SELECT * REPLACE (regexp_replace(regexp_replace(prompt, '{_EMAIL}', '[REDACTED_EMAIL]', 'g'),
                                   '{_LONG_NUMBER}', '[REDACTED_NUMBER]', 'g') AS prompt,
                    list_sort(map_entries(extra)) AS extra)
  FROM prompt_log
),
answers AS (
  SELECT * REPLACE (list_sort(map_entries(extra)) AS extra, list_sort(map_entries(flags)) AS flags)
  FROM response_log
),
kept AS (
  SELECT 'prompt' AS kind, prompt_id, ts, prompt, min((date, hour)) AS landed, count(*) AS copies
  FROM redacted GROUP BY event_type, ts, prompt_id, user_id, team, model, prompt, prompt_hash, extra
  UNION ALL
  SELECT 'response', prompt_id, ts, NULL, min((date, hour)), count(*)
  FROM answers GROUP BY event_type, ts, prompt_id, user_id, team, model, latency_ms, tokens_in,
                        tokens_out, total_cost_usd, http_status, flags, extra
)
SELECT kind, prompt_id, ts, prompt, landed[1] AS date, landed[2] AS hour, copies FROM kept
"""

MODEL_OUTAGES_SQL = f"""
WITH {SESSIONS_CTE},
hours AS (
  SELECT model, date_trunc('hour', coalesce(response_ts, prompt_ts)) AS hour, count(*) AS requests,
         count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS errors
  FROM sessions WHERE coalesce(response_ts, prompt_ts) IS NOT NULL GROUP BY ALL
),
bad AS (SELECT * FROM hours WHERE requests >= 5 AND 2 * errors >= requests),
begun AS (
  SELECT *, NOT EXISTS (SELECT 1 FROM bad b WHERE b.model = a.model AND b.hour = a.hour - INTERVAL 1 HOUR) AS first
  FROM bad a
),
numbered AS (SELECT *, sum(first::INT) OVER (PARTITION BY model ORDER BY hour) AS outage FROM begun)
SELECT model, min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at,
       CAST(sum(requests) AS BIGINT) AS requests, CAST(sum(errors) AS BIGINT) AS errors
FROM numbered GROUP BY model, outage
"""

COST_AUDIT_SQL = f"""
WITH dated AS (SELECT *, CAST({event_time('ts')} AS DATE) AS day FROM response_log),
priced AS (
  SELECT day, model, total_cost_usd AS recorded,
         round(CAST(tokens_in + tokens_out AS DECIMAL(18, 0)) * (
           SELECT CAST(max_by(price_per_1k, valid_from) AS DECIMAL(12, 5)) FROM price_list p
           WHERE p.model = d.model AND p.valid_from <= d.day) * CAST(0.001 AS DECIMAL(4, 3)), 5) AS listed
  FROM dated d
)
SELECT day, model, count(*) AS responses, count(*) - count(listed) AS unpriced,
       count(*) FILTER (WHERE abs(CAST(listed AS DOUBLE) - recorded) > 0.000015) AS deviating,
       CAST(coalesce(sum(listed), 0) AS DOUBLE) AS list_cost_usd,
       coalesce(sum(recorded) FILTER (WHERE listed IS NOT NULL), 0.0) AS recorded_cost_usd
FROM priced GROUP BY day, model
"""

# Every cutoff is refreshed from scratch with what had landed by then.
DAY_SETTLEMENT_SQL = f"""
WITH {SESSIONS_CTE},
final AS (
  SELECT day, count(*) AS final_requests, sum(coalesce(total_cost_usd, 0.0)) AS final_cost_usd
  FROM sessions WHERE day IS NOT NULL GROUP BY day
),
lags AS (SELECT day, lag_days, day + lag_days AS cutoff FROM final, (SELECT unnest([0, 1, 3, 7, 14]) AS lag_days)),
then_joined AS (
  SELECT c.cutoff, CAST(coalesce({event_time('r.ts')}, {event_time('p.ts')}) AS DATE) AS day, r.http_status, r.total_cost_usd
  FROM (SELECT DISTINCT cutoff FROM lags) c JOIN prompt_log p ON p.date <= c.cutoff
  LEFT JOIN response_log r ON p.prompt_id = r.prompt_id AND r.date <= c.cutoff
),
then_daily AS (
  SELECT cutoff, day, count(*) AS requests, count(*) FILTER (WHERE http_status IS DISTINCT FROM 200) AS errors,
         sum(coalesce(total_cost_usd, 0.0)) AS total_cost_usd
  FROM then_joined GROUP BY cutoff, day
)
SELECT day, lag_days, coalesce(requests, 0) AS requests, coalesce(errors, 0) AS errors,
       coalesce(total_cost_usd, 0.0) AS total_cost_usd, final_requests, final_cost_usd
FROM lags JOIN final USING (day) LEFT JOIN then_daily USING (cutoff, day)
"""
