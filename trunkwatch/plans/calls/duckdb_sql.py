"""DuckDB SQL reference implementations of the call queries, used for expected results in tests."""

from trunkwatch.operators.call_records import CALL_FIELDS
from trunkwatch.plans.sql_parts import (
    PARSED_RAW_CALLS,
    WITH_HIGH_WATERMARK,
    bucket,
    is_international,
    json_text,
    count_calls_by_prefix,
    to_utc_timestamp,
    try_parse_json,
)


def _local_time(timestamp: str) -> str:
    return f"strftime({timestamp} - INTERVAL 6 HOUR, '%Y-%m-%d %H:%M:%S.%g')"


def _summary_field(name: str, default: str) -> str:
    value = f"json_extract(doc, '$.{name}')"
    return f"coalesce({json_text(value, 'NULL')}, '{default}')"


def _call_field(name: str) -> str:
    text = f"json_extract_string(doc, '$.{name}')"
    if not name.endswith("dialing_code"):
        return f"{text} AS {name}"
    is_integer = f"json_type(doc, '$.{name}') IN ('BIGINT', 'UBIGINT') OR regexp_full_match({text}, '[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast({text} AS INTEGER) END AS {name}"


RAW_MESSAGE_COPY_JOB = (
    "SELECT record_id, topic_partition, record_ts, arrived_at, payload FROM sip_raw"
)

MESSAGE_CLASSIFY_JOB = f"""
SELECT record_id, doc IS NOT NULL AS is_json,
    CASE WHEN doc IS NULL THEN 'String Message: ' || payload ELSE 'JSON Message: ' || json(doc)::VARCHAR END AS line
FROM {PARSED_RAW_CALLS} WHERE payload IS NOT NULL"""

CALL_SUMMARY_JOB = rf"""
SELECT record_id, CASE WHEN doc IS NULL THEN 'NON-JSON' ELSE 'CALL' END AS kind,
    CASE WHEN doc IS NULL THEN 'NON-JSON: ' || payload ELSE printf('CALL: %s (%s) -> %s (%s) [Zone: %s]',
        {_summary_field("from_address", "Unknown")}, {_summary_field("from_location", "Unknown Location")},
        {_summary_field("to_address", "Unknown")}, {_summary_field("to_location", "Unknown Location")},
        {_summary_field("capture_zone", "Unknown Zone")}) END AS summary
FROM {PARSED_RAW_CALLS} WHERE doc IS NOT NULL OR NOT regexp_matches(payload, '^[ \t\r\n]*[{{]')"""

DEAD_LETTER_STREAM = rf"""
WITH records AS (
    SELECT 'sip_raw' AS topic, record_id, payload FROM sip_raw
    UNION ALL SELECT 'note_messages', record_id, payload FROM note_messages)
SELECT topic, record_id,
    CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
        WHEN doc IS NULL AND regexp_matches(payload, '^[ \t\r\n]*[{{]') THEN 'broken_json'
        WHEN doc IS NULL THEN 'not_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN topic = 'note_messages' AND NOT list_has_all(json_keys(doc), ['can', 'note_type', 'text'])
            THEN 'missing_field' END AS reason,
    payload
FROM (SELECT *, {try_parse_json("payload")} AS doc FROM records) WHERE reason IS NOT NULL"""

CALL_JSON_INGEST = f"""
SELECT record_id, record_ts, {", ".join(map(_call_field, CALL_FIELDS))}
FROM {PARSED_RAW_CALLS} WHERE json_type(doc) = 'OBJECT'"""

CALL_DEDUP_STREAM = """
SELECT record_id, call_id, from_address, to_address, capture_zone, record_ts
FROM (SELECT *, lag(arrived_at) OVER (PARTITION BY call_id ORDER BY arrived_at, record_id) AS earlier FROM call_events)
WHERE coalesce(call_id, '') = '' OR earlier IS NULL OR epoch_us(arrived_at) - epoch_us(earlier) > 3600000000"""

INTERNATIONAL_CALL_LOG = f"""
SELECT record_id, left(from_address, 4) AS country_prefix, from_address, to_address, call_id,
    {_local_time(to_utc_timestamp("arrived_at"))} AS local_time, ({to_utc_timestamp("arrived_at")} - INTERVAL 6 HOUR)::DATE AS local_date
FROM call_events WHERE {is_international("from_address")}"""

CALL_PREFIX_COUNTER_JOB = f"""
SELECT *, 'Country Prefix: ' || country_prefix || ', Call Count: ' || calls AS line
FROM (
    SELECT left(coalesce(json_extract_string(doc, '$.from_address'), '+0000'), 4) AS country_prefix,
        {bucket("arrived_at")} AS window_start, count(*) AS calls
    FROM {PARSED_RAW_CALLS} WHERE json_type(doc) = 'OBJECT' GROUP BY ALL)"""

SLIDING_PREFIX_COUNTS_STREAM = f"""
SELECT country_prefix, window_start - to_minutes(back) AS window_start,
    window_start + to_minutes(15 - back) AS window_end, sum(calls)::BIGINT AS calls
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM {count_calls_by_prefix("arrived_at")}) GROUP BY 1, 2, 3"""

WINDOW_COUNTS_UPSERT_STREAM = f"""
SELECT left(from_address, 4) AS country_prefix, {bucket("record_ts")} AS window_start, count(*) AS calls,
    count(*) FILTER ({to_utc_timestamp("arrived_at")} >= {bucket("record_ts")} + INTERVAL 330 SECOND) AS late_calls,
    max(arrived_at) AS last_arrived_at
FROM call_events WHERE {is_international("from_address")} GROUP BY 1, 2"""

FOREIGN_COUNTRY_WINDOW_COUNTS = f"""
SELECT from_country_code, {bucket("record_ts")} AS window_start, count(*) AS calls,
    count(*) FILTER (NOT {is_international("from_address")}) AS missed_by_prefix_rule
FROM call_events WHERE from_address IS NOT NULL AND from_country_code NOT IN ('CA', 'US') GROUP BY 1, 2"""

WINDOW_COUNT_LABELS = f"""
SELECT country_prefix, window_start, window_start + INTERVAL 5 MINUTE AS window_end, calls,
    printf('Window[%s to %s] %s: %d calls',
        {_local_time("window_start")}, {_local_time("window_end")}, country_prefix, calls) AS label
FROM {count_calls_by_prefix("arrived_at")}"""

CALL_TRAFFIC_ROLLUP = f"""
SELECT (3 - grouping(call_date) - grouping(from_country_code) - grouping(capture_zone))::INTEGER AS level,
    call_date, from_country_code, capture_zone, count(*) AS calls,
    count(*) FILTER ({is_international("from_address")}) AS international, count(DISTINCT from_address) AS callers
FROM (SELECT *, ({to_utc_timestamp("record_ts")} - INTERVAL 6 HOUR)::DATE AS call_date FROM call_events)
GROUP BY ROLLUP (call_date, from_country_code, capture_zone) HAVING count(*) > 0"""

TOP_PREFIXES_HOURLY = f"""
WITH hours AS {count_calls_by_prefix(minutes=60)}
SELECT this.window_start AS hour_start,
    row_number() OVER (PARTITION BY this.window_start ORDER BY this.calls DESC, this.country_prefix)::INTEGER
        AS position,
    this.country_prefix, this.calls, this.calls / sum(this.calls) OVER (PARTITION BY this.window_start) AS share,
    coalesce(earlier.calls, 0) AS prev_hour_calls
FROM hours this LEFT JOIN hours earlier
    ON earlier.country_prefix = this.country_prefix AND earlier.window_start = this.window_start - INTERVAL 1 HOUR
QUALIFY position <= 10"""

HEAVY_CALLERS_APPROX = """
SELECT from_address, count(*) AS calls, (sum(count(*)) OVER ())::BIGINT AS total_calls
FROM call_events WHERE from_address IS NOT NULL GROUP BY 1 QUALIFY calls * 500 >= total_calls"""

TOPIC_THROUGHPUT_PROGRESS = f"""
WITH hours AS (
    SELECT topic, {bucket("arrived_at", 60)} AS hour_start, count(*) AS records,
        coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
    FROM (SELECT 'sip_raw' AS topic, arrived_at, payload FROM sip_raw
        UNION ALL SELECT 'note_messages', arrived_at, payload FROM note_messages)
    GROUP BY 1, 2)
SELECT *, records / 3600 AS records_per_second,
    (sum(records) OVER (PARTITION BY topic ORDER BY hour_start))::BIGINT AS total_records
FROM hours"""

CALL_FIELD_COMPLETENESS = f"""
SELECT arrival_date, field, count(*) FILTER (kind IS NULL) AS missing, count(*) FILTER (kind = 'NULL') AS json_null,
    count(*) FILTER (text = '') AS empty, count(*) FILTER (text <> '') AS filled
FROM (
    SELECT {to_utc_timestamp("arrived_at")}::DATE AS arrival_date, field,
        json_type(doc, '$.' || field) AS kind, json_extract_string(doc, '$.' || field) AS text
    FROM (SELECT *, unnest({list(CALL_FIELDS)}) AS field FROM {PARSED_RAW_CALLS} WHERE json_type(doc) = 'OBJECT'))
GROUP BY 1, 2"""

CAPTURE_ZONE_SILENCES = """
WITH gaps AS (
    SELECT capture_zone, lag(arrived_at) OVER (PARTITION BY capture_zone ORDER BY arrived_at) AS silent_from,
        arrived_at AS silent_until
    FROM call_events WHERE capture_zone IS NOT NULL)
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000 AS silent_ms,
    (SELECT count(*) FROM call_events calls WHERE calls.capture_zone = gaps.capture_zone
        AND record_ts > silent_from AND record_ts < silent_until AND arrived_at >= silent_until) AS delivered_later
FROM gaps WHERE epoch_us(silent_until) - epoch_us(silent_from) > 900000000"""

LATE_CALL_REPORT = f"""
SELECT *, late / records AS late_share
FROM (
    SELECT capture_zone, allowance_seconds, count(*) AS records,
        count(*) FILTER (high_mark >= epoch_us({bucket("record_ts")} + to_seconds(300 + allowance_seconds))) AS late
    FROM (SELECT *, unnest([30, 300, 3600]) AS allowance_seconds FROM {WITH_HIGH_WATERMARK}) GROUP BY 1, 2)"""

PROBE_CLOCK_DRIFT = f"""
SELECT capture_zone, {bucket("arrived_at", 60)} AS hour_start, count(*) AS records,
    count(*) FILTER (epoch_us(record_ts) - epoch_us(arrived_at) >= 1000) AS early,
    max(epoch_us(record_ts) - epoch_us(arrived_at)) // 1000 AS ahead_ms
FROM call_events GROUP BY 1, 2 HAVING early > 0"""
