"""DuckDB SQL versions of the detection queries, used as reference implementations in tests."""

from trunkwatch.plans.sql_parts import (
    PARSED_RAW_CALLS,
    WITH_HIGH_WATERMARK,
    bucket,
    first_reply_per_key,
    json_integer,
    json_text,
    count_calls_by_prefix,
    to_utc_timestamp,
)

_LAST_TWELVE_FRAME = "ROWS BETWEEN 11 PRECEDING AND CURRENT ROW"


def _score_windows(
    counts: str,
    frame: str = _LAST_TWELVE_FRAME,
    sample_size: str = "count(*) OVER history",
    sigmas: int = 3,
) -> str:
    return f"""(
        SELECT *, window_start + INTERVAL 5 MINUTE AS window_end, n * q - s * s AS spread,
            s / n AS rolling_average, sqrt(spread) / n AS rolling_deviation,
            {sigmas} * rolling_deviation AS threshold, rolling_average + threshold AS upper_bound,
            calls > 10 AND n * calls > s AND (n * calls - s) * (n * calls - s) > {sigmas**2} * spread AS is_anomaly,
            CASE WHEN n * calls > 2 * s AND (n * calls - 2 * s) * (n * calls - 2 * s) > {4 * sigmas**2} * spread
                THEN 'CRITICAL' ELSE 'WARNING' END AS severity
        FROM (
            SELECT *, {sample_size} AS n, sum(calls) OVER history AS s, sum(calls * calls) OVER history AS q,
                lag(calls, 1, 0) OVER (PARTITION BY country_prefix ORDER BY window_start) AS prev_calls
            FROM {counts} WINDOW history AS (PARTITION BY country_prefix ORDER BY window_start {frame})))"""


def _format_two_decimals(value: str) -> str:
    return f"round(({value})::VARCHAR::DECIMAL(38, 20), 2)::DECIMAL(20, 2)::VARCHAR"


_RAW_ADDRESSES = f"(SELECT arrived_at, json_extract_string(doc, '$.from_address') AS from_address FROM {PARSED_RAW_CALLS})"
_ON_TIME_CALLS = f"""(
    SELECT * FROM {WITH_HIGH_WATERMARK}
    WHERE high_mark IS NULL OR high_mark < epoch_us({bucket("record_ts")} + INTERVAL 330 SECOND))"""
_INBOUND_VOLTE = "(SELECT * FROM call_events WHERE direction = 'Terminating' AND service_provider LIKE 'volte%')"
_OUTBOUND_REVERSED = """(
    SELECT to_address AS from_address, from_address AS caller, record_ts
    FROM call_events WHERE direction = 'Originating')"""
_ALERTS = f"(SELECT * FROM {_score_windows(count_calls_by_prefix())} WHERE is_anomaly)"
_CALLS_IN_ALERTS = f"""(
    SELECT * FROM call_events JOIN {_ALERTS}
        ON left(from_address, 4) = country_prefix AND {bucket("record_ts")} = window_start)"""
_ASSESSED_ALERTS = f"""(
    SELECT *, CASE WHEN timed_out THEN 'UNKNOWN' WHEN regexp_matches(lower(analysis), 'critical|severe') THEN 'CRITICAL'
        WHEN regexp_matches(lower(analysis), 'high risk|suspicious') THEN 'HIGH'
        WHEN contains(lower(analysis), 'moderate') THEN 'MEDIUM' ELSE 'LOW' END AS threat_level
    FROM (
        SELECT *, status IS NULL OR elapsed_ms > 30000 AS timed_out,
            CASE WHEN timed_out THEN 'TIMEOUT' WHEN json_type(doc, '$.choices[0]') IS NULL THEN 'Error parsing response'
                ELSE coalesce({json_text("json_extract(doc, '$.choices[0].message.content')")}, '') END AS analysis
        FROM alert_feed LEFT JOIN {first_reply_per_key("analyst_replies", "alert_id")} USING (alert_id)))"""

CALL_ANOMALY_JOB = f"""
SELECT country_prefix, window_end, calls, prev_calls, rolling_average, rolling_deviation, threshold, upper_bound,
    severity
FROM {_score_windows(count_calls_by_prefix("arrived_at", _RAW_ADDRESSES))} WHERE is_anomaly"""

CALL_ANOMALY_EVENT_TIME_JOB = f"""
SELECT country_prefix, window_end, calls, prev_calls, rolling_average, rolling_deviation, upper_bound, is_anomaly
FROM {_score_windows(count_calls_by_prefix(calls=_ON_TIME_CALLS))}"""

ANOMALY_HISTORY_BACKFILL = f"""
SELECT country_prefix, window_start, calls, prev_calls, rolling_average, rolling_deviation, threshold, upper_bound,
    is_anomaly
FROM {_score_windows(count_calls_by_prefix())}"""

DETECTOR_STATE_SNAPSHOT = f"""
SELECT country_prefix, list(calls ORDER BY window_start) AS history,
    max(window_start) + INTERVAL 5 MINUTE AS last_window_end,
    sum(calls)::BIGINT AS total, sum(calls * calls)::BIGINT AS sum_of_squares
FROM (SELECT * FROM {count_calls_by_prefix("arrived_at")}
    QUALIFY row_number() OVER (PARTITION BY country_prefix ORDER BY window_start DESC) <= 12)
GROUP BY 1"""

VOLTE_ANOMALY_ALERTS = f"""
SELECT country_prefix, window_end, calls, rolling_average, rolling_deviation, upper_bound
FROM {_score_windows(count_calls_by_prefix(calls=_INBOUND_VOLTE))} WHERE is_anomaly"""

DEVIATION_SPIKE_ALERTS = f"""
WITH means AS (
    SELECT *, avg(calls) OVER (PARTITION BY country_prefix ORDER BY window_start {_LAST_TWELVE_FRAME}) AS rolling_average,
        calls - rolling_average AS deviation
    FROM {count_calls_by_prefix()})
SELECT country_prefix, window_start + INTERVAL 5 MINUTE AS window_end, calls, rolling_average, deviation,
    stddev_samp(deviation) OVER (PARTITION BY country_prefix ORDER BY window_start {_LAST_TWELVE_FRAME}) AS rolling_deviation,
    rolling_average + 3 * rolling_deviation AS upper_bound
FROM means QUALIFY calls > 10 AND calls > upper_bound + 1e-9"""

ZERO_FILLED_ANOMALY_ALERTS = f"""
WITH counts AS {count_calls_by_prefix()}
SELECT this.country_prefix, window_end, this.calls, coalesce(earlier.calls, 0) AS prev_calls,
    rolling_average, rolling_deviation, upper_bound
FROM {_score_windows("counts", "RANGE BETWEEN INTERVAL 55 MINUTE PRECEDING AND CURRENT ROW", "12")} this
LEFT JOIN counts earlier
    ON earlier.country_prefix = this.country_prefix AND earlier.window_start = this.window_start - INTERVAL 5 MINUTE
WHERE is_anomaly"""

TRAILING_BASELINE_ALERTS = f"""
SELECT country_prefix, window_end, calls, rolling_average, rolling_deviation, upper_bound, severity
FROM {_score_windows(count_calls_by_prefix(), "ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING")} WHERE n = 12 AND is_anomaly"""

SEASONAL_BASELINE_ALERTS = f"""
WITH hours AS {count_calls_by_prefix(minutes=60)}
SELECT country_prefix, window_start AS hour_start, calls, earlier_calls / 3 AS baseline
FROM (
    SELECT *, (SELECT coalesce(sum(calls), 0) FROM hours earlier WHERE earlier.country_prefix = this.country_prefix
        AND date_diff('hour', earlier.window_start, this.window_start) IN (24, 48, 72)) AS earlier_calls
    FROM hours this)
WHERE calls > 10 AND calls > earlier_calls
    AND window_start >= (SELECT min(window_start) + INTERVAL 72 HOUR FROM hours)"""

ANOMALY_THRESHOLD_SWEEP = " UNION ALL ".join(
    f"""
    SELECT {minutes} AS window_minutes, {sigmas} AS sigmas, count(*) AS windows, count(*) FILTER (is_anomaly) AS alerts,
        count(DISTINCT country_prefix) FILTER (is_anomaly) AS prefixes,
        coalesce(sum(calls) FILTER (is_anomaly), 0)::BIGINT AS alert_calls
    FROM {_score_windows(count_calls_by_prefix(minutes=minutes), sigmas=sigmas)}"""
    for minutes in (5, 15, 60)
    for sigmas in (1, 2, 3)
)

TIME_MODE_ALERT_COMPARISON = f"""
SELECT country_prefix, window_end, coalesce(by_event.calls, 0) AS event_calls,
    coalesce(by_arrival.calls, 0) AS arrival_calls,
    CASE WHEN by_event.is_anomaly AND by_arrival.is_anomaly THEN 'both'
        WHEN by_event.is_anomaly THEN 'event_only' ELSE 'arrival_only' END AS found_by
FROM {_score_windows(count_calls_by_prefix())} by_event
FULL JOIN {_score_windows(count_calls_by_prefix("arrived_at"))} by_arrival USING (country_prefix, window_end)
WHERE by_event.is_anomaly OR by_arrival.is_anomaly"""

ANOMALY_EPISODES = f"""
WITH marked AS (
    SELECT *, window_start - lag(window_start) OVER (PARTITION BY country_prefix ORDER BY window_start) AS gap
    FROM {_ALERTS}),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 MINUTE) OVER (PARTITION BY country_prefix ORDER BY window_start) AS nth
    FROM marked)
SELECT country_prefix, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS alerts,
    sum(calls)::BIGINT AS alert_calls, max(calls) AS peak_calls
FROM numbered GROUP BY country_prefix, nth"""

ALERT_TOP_CALLERS = f"""
SELECT country_prefix, window_end,
    row_number() OVER (PARTITION BY country_prefix, window_end ORDER BY count(*) DESC, from_address)::INTEGER
        AS position,
    from_address, count(*) AS calls, count(*) / any_value(alerted.calls) AS share, count(DISTINCT to_address) AS callees
FROM {_CALLS_IN_ALERTS} alerted GROUP BY country_prefix, window_end, from_address QUALIFY position <= 5"""

TOLL_FRAUD_DESTINATION_ALERTS = f"""
WITH callers AS (
    SELECT left(from_address, 4) AS country_prefix, {bucket("record_ts")} AS window_start, caller, count(*) AS placed
    FROM {_OUTBOUND_REVERSED} GROUP BY 1, 2, 3)
SELECT country_prefix AS destination_prefix, window_end, calls, upper_bound, count(caller) AS callers,
    first(caller ORDER BY caller IS NULL, placed DESC, caller) AS top_caller
FROM {_score_windows(count_calls_by_prefix(calls=_OUTBOUND_REVERSED))} JOIN callers USING (country_prefix, window_start)
WHERE is_anomaly GROUP BY 1, 2, 3, 4"""

ALERT_REVIEW_OUTCOMES = f"""
SELECT country_prefix, window_end, calls, count(*) FILTER (verdict = 'fraud') AS fraud_calls,
    count(*) FILTER (verdict = 'clean') AS clean_calls, count(*) FILTER (verdict IS NULL) AS unreviewed_calls
FROM {_CALLS_IN_ALERTS} LEFT JOIN (
    SELECT address, arg_max(verdict, review_id) AS verdict FROM caller_reviews
    WHERE verdict IN ('fraud', 'clean') GROUP BY 1) ON address = from_address
GROUP BY 1, 2, 3"""

ALERT_JSON_MESSAGES = f"""
SELECT alert_id, is_anomaly, severity,
    json_object('country_prefix', country_prefix, 'calls', calls, 'prev_calls', prev_calls,
        'rolling_average', {_format_two_decimals("rolling_average")},
        'rolling_deviation', {_format_two_decimals("rolling_deviation")},
        'threshold', {_format_two_decimals("threshold")}, 'upper_bound', {_format_two_decimals("upper_bound")},
        'is_anomaly', is_anomaly, 'timestamp', epoch_ms(window_end), 'severity', severity)::VARCHAR AS message
FROM (
    SELECT *, 3 * rolling_deviation AS threshold, rolling_average + threshold AS upper_bound,
        calls > 10 AND calls > upper_bound AS is_anomaly,
        CASE WHEN calls > 2 * upper_bound THEN 'CRITICAL' ELSE 'WARNING' END AS severity
    FROM alert_feed)"""

ALERT_CHAT_REQUESTS = f"""
SELECT alert_id,
    concat_ws(chr(10), 'Analyze this SIP call anomaly:', 'Country Prefix: ' || country_prefix,
        'Current Calls: ' || calls, 'Average Calls: ' || {_format_two_decimals("rolling_average")},
        'Standard Deviation: ' || {_format_two_decimals("rolling_deviation")},
        'Is this a threat? Provide brief analysis.') AS prompt,
    json_object('messages', json_array(
            json_object('role', 'system', 'content', 'You are a telecom security analyst.'),
            json_object('role', 'user', 'content', prompt)),
        'max_tokens', 150, 'temperature', 0.3)::VARCHAR AS request_body
FROM alert_feed"""

ALERT_THREAT_JOB = f"SELECT alert_id, country_prefix, window_end, calls, analysis, threat_level FROM {_ASSESSED_ALERTS}"

THREAT_DAILY_SUMMARY = f"""
SELECT {to_utc_timestamp("window_end")}::DATE AS alert_date, threat_level, count(*) AS alerts,
    count(DISTINCT country_prefix) AS prefixes, sum(calls)::BIGINT AS calls,
    sum(CASE WHEN timed_out THEN 0 ELSE coalesce({json_integer("doc", "$.usage.prompt_tokens")}, 0)
        + coalesce({json_integer("doc", "$.usage.completion_tokens")}, 0) END)::BIGINT AS tokens
FROM {_ASSESSED_ALERTS} GROUP BY 1, 2"""

ALERT_DETECTION_DELAY = f"""
WITH growing AS (
    SELECT *, row_number() OVER (PARTITION BY country_prefix, window_start ORDER BY record_ts) AS so_far,
        s - calls + so_far AS total, q - calls * calls + so_far * so_far AS squares, n * so_far - total AS excess
    FROM {_CALLS_IN_ALERTS})
SELECT country_prefix, window_end, calls, min(record_ts) AS certain_at, calls - min(so_far) AS calls_after,
    (epoch_us(window_end) - epoch_us(certain_at)) // 1000 AS delay_ms
FROM growing WHERE so_far > 10 AND excess > 0 AND excess * excess > 9 * (n * squares - total * total)
GROUP BY 1, 2, 3"""

CALL_CLOCK_SCORING_JOB = f"""
SELECT country_prefix, window_end, calls, rolling_average, upper_bound, is_anomaly,
    strftime(window_end - INTERVAL 6 HOUR, '%Y-%m-%d %H:%M:%S CST') AS local_end
FROM {_score_windows(count_calls_by_prefix("arrived_at", _RAW_ADDRESSES))}
WHERE window_end <= (SELECT {to_utc_timestamp("max(arrived_at)")} + INTERVAL 60 SECOND FROM sip_raw)"""
