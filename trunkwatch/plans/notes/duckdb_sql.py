"""The note queries as DuckDB SQL, for the tests to compare with."""

from trunkwatch.functions.entities import LIST_COLUMNS
from trunkwatch.plans.sql_parts import (
    VALIDATED_LINES,
    KEYWORD_PATTERNS,
    LABEL_LIST,
    NOTES,
    floor_div,
    json_integer,
    keyword_fallback_entities,
    to_utc_timestamp,
)

_MENTIONS = "(SELECT DISTINCT note_id, span_label AS label, lower(span_text) AS entity FROM entity_spans)"
_SPAN_LISTS = ", ".join(
    f"coalesce(list(span_text ORDER BY first_pos, span_text) FILTER (span_label = '{label}'), []) AS {name}"
    for label, name in LIST_COLUMNS.items()
)

NOTE_CSV_REJECTED_LINES = f"SELECT line_id, file_name, line_no, reason FROM {VALIDATED_LINES} WHERE reason IS NOT NULL"

# The published notes without their messages, which hold the time of publishing.
PUBLISHED_NOTES = (
    f"SELECT line_id, can, note_type, text FROM {VALIDATED_LINES} WHERE reason IS NULL"
)

NOTE_MESSAGE_INGEST = f"""
SELECT record_id, can, note_type, text,
    CASE WHEN json_type(doc, '$.timestamp') IS NULL THEN epoch_us(arrived_at) // 1000
        WHEN regexp_full_match(json_extract_string(doc, '$.timestamp'), '-?[0-9]+')
            THEN coalesce(try_cast(json_extract_string(doc, '$.timestamp') AS BIGINT), 0)
        ELSE 0 END AS event_ms,
    CASE WHEN json_type(doc, '$.metadata.source') = 'VARCHAR' THEN json_extract_string(doc, '$.metadata.source') END
        AS source,
    {json_integer("doc", "$.metadata.row_index")} AS row_index,
    {json_integer("doc", "$.metadata.generation_time")} AS generation_time
FROM {NOTES}"""

NOTE_EVERY_TENTH_SAMPLE = f"""
SELECT record_id, topic_partition, row_number() OVER (PARTITION BY topic_partition ORDER BY record_id) AS position,
    can, left(text, 50) || '...' AS preview
FROM {NOTES} QUALIFY position % 10 = 0"""

NOTE_REPLAY_DEDUP = f"""
SELECT first(record_id ORDER BY arrived_at, record_id) AS record_id, can, note_type, text, count(*) AS copies,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM {NOTES} GROUP BY can, note_type, text"""

NOTE_ENTITY_GROUPING_JOB = rf"""
SELECT note_id, {_SPAN_LISTS}
FROM care_notes LEFT JOIN (
    SELECT note_id, span_label, span_text, min(start_pos) AS first_pos FROM entity_spans GROUP BY ALL) USING (note_id)
WHERE regexp_matches(note_text, '[^\pZ\x09-\x0d\x85]') GROUP BY note_id"""

NOTE_KEYWORD_ENTITIES = f"""
SELECT note_id, {keyword_fallback_entities("note_text", "SERVICE")} AS services, {keyword_fallback_entities("note_text", "ISSUE")} AS issues,
    {keyword_fallback_entities("note_text", "AMOUNT")} AS amounts
FROM care_notes"""

KEYWORD_MODEL_AGREEMENT = " UNION ALL ".join(
    f"""
    SELECT '{label}' AS label, count(*) FILTER (by_rule AND by_model) AS both_found,
        count(*) FILTER (by_rule AND NOT by_model) AS rule_only,
        count(*) FILTER (by_model AND NOT by_rule) AS model_only,
        count(*) FILTER (NOT by_rule AND NOT by_model) AS neither,
        both_found / nullif(both_found + rule_only, 0) AS rule_precision,
        both_found / nullif(both_found + model_only, 0) AS rule_recall
    FROM (
        SELECT regexp_matches(lower(coalesce(any_value(note_text), '')), '{pattern}') AS by_rule,
            bool_or(span_label = '{label}') AS by_model
        FROM care_notes JOIN entity_spans USING (note_id) GROUP BY note_id)"""
    for label, pattern in KEYWORD_PATTERNS.items()
)

ACCOUNT_ENTITY_PROFILE = f"""
WITH accounts AS (
    SELECT can, count(*) AS notes, min(start_ts) AS first_note_at, max(start_ts) AS last_note_at
    FROM care_notes WHERE can <> '' GROUP BY can),
types AS (
    SELECT can, upper(trim(note_type, ' ')) AS top_note_type FROM care_notes WHERE top_note_type <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY can ORDER BY count(*) DESC, top_note_type) = 1),
mentioned AS (
    SELECT can, list_sort(list(DISTINCT entity) FILTER (label = 'SERVICE')) AS services,
        list_sort(list(DISTINCT entity) FILTER (label = 'ISSUE')) AS issues
    FROM care_notes JOIN {_MENTIONS} USING (note_id) GROUP BY can)
SELECT * REPLACE (coalesce(services, []) AS services, coalesce(issues, []) AS issues)
FROM accounts LEFT JOIN types USING (can) LEFT JOIN mentioned USING (can)"""

ACCOUNT_CREDIT_AMOUNTS = rf"""
WITH amounts AS (
    SELECT can, date_trunc('month', {to_utc_timestamp("start_ts")})::DATE AS month_start, replace(lower(span_text), ',', '') AS text,
        string_split(text, ' ') AS words,
        string_split('one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen '
            || 'sixteen seventeen eighteen nineteen', ' ') AS small,
        10 + 10 * list_position(string_split('twenty thirty forty fifty sixty seventy eighty ninety', ' '), words[1])
            AS tens
    FROM (SELECT DISTINCT * FROM entity_spans WHERE span_label = 'AMOUNT') JOIN care_notes USING (note_id)
    WHERE can <> '' AND start_ts IS NOT NULL),
valued AS (
    SELECT *, CASE
        WHEN regexp_full_match(text, '\$[0-9]{{1,9}}(\.[0-9][0-9])?|[0-9]{{1,9}}(\.[0-9][0-9])? dollars')
            THEN (try_cast(ltrim(words[1], '$') AS DECIMAL(18, 2)) * 100)::BIGINT
        WHEN words[2:] = ['dollars'] THEN 100 * coalesce(list_position(small, words[1]), tens)
        WHEN words[3:] = ['dollars'] THEN 100 * (tens + list_position(small[:9], words[2])) END AS cents
    FROM amounts)
SELECT can, month_start, count(*) AS mentions, count(*) FILTER (cents IS NULL) AS unreadable,
    coalesce(sum(cents), 0)::BIGINT AS total_cents, max(cents) AS max_cents
FROM valued GROUP BY 1, 2"""

REPEAT_ISSUE_CONTACTS = f"""
SELECT note_id, issue, can, prev_note_id, gap // 1000000 AS gap_seconds
FROM (
    SELECT note_id, entity AS issue, can, lag(note_id) OVER earlier AS prev_note_id,
        epoch_us(start_ts) - lag(epoch_us(start_ts)) OVER earlier AS gap
    FROM care_notes JOIN {_MENTIONS} USING (note_id) WHERE label = 'ISSUE' AND can <> '' AND start_ts IS NOT NULL
    WINDOW earlier AS (PARTITION BY can, entity ORDER BY start_ts, note_id))
WHERE gap <= 604800000000"""

ACCOUNT_LATEST_NOTE_UPSERT = """
SELECT can, note_id, note_type, note_text, start_ts, promo_end, count(*) OVER (PARTITION BY can) AS notes
FROM care_notes WHERE can <> ''
QUALIFY row_number() OVER (PARTITION BY can ORDER BY start_ts DESC NULLS LAST, note_id DESC) = 1"""

SERVICE_ISSUE_PAIRS = f"""
WITH pairs AS (
    SELECT note_id, one.entity AS service, other.entity AS issue
    FROM {_MENTIONS} one JOIN {_MENTIONS} other USING (note_id) WHERE one.label = 'SERVICE' AND other.label = 'ISSUE')
SELECT service, issue, notes, service_notes, issue_notes,
    notes * (SELECT count(DISTINCT note_id) FROM pairs) / (service_notes * issue_notes) AS lift
FROM (SELECT service, issue, count(*) AS notes FROM pairs GROUP BY ALL)
JOIN (SELECT service, count(DISTINCT note_id) AS service_notes FROM pairs GROUP BY ALL) USING (service)
JOIN (SELECT issue, count(DISTINCT note_id) AS issue_notes FROM pairs GROUP BY ALL) USING (issue)"""

TOP_ENTITIES_WEEKLY = f"""
SELECT week_start, label,
    row_number() OVER (PARTITION BY week_start, label ORDER BY notes DESC, entity)::INTEGER AS position,
    entity, notes, accounts
FROM (
    SELECT date_trunc('week', {to_utc_timestamp("start_ts")})::DATE AS week_start, label, entity, count(*) AS notes,
        count(DISTINCT nullif(can, '')) AS accounts
    FROM care_notes JOIN {_MENTIONS} USING (note_id)
    WHERE start_ts IS NOT NULL AND list_contains({LABEL_LIST}, label) GROUP BY 1, 2, 3)
QUALIFY position <= 5"""

ISSUE_SPIKE_ALERTS = f"""
WITH daily AS (
    SELECT entity AS issue, {to_utc_timestamp("start_ts")}::DATE AS note_date, count(*) AS notes
    FROM care_notes JOIN {_MENTIONS} USING (note_id) WHERE label = 'ISSUE' AND start_ts IS NOT NULL GROUP BY 1, 2),
sums AS (
    SELECT *, sum(notes) OVER history AS s, sum(notes * notes) OVER history AS q FROM daily
    WINDOW history AS (PARTITION BY issue ORDER BY note_date RANGE BETWEEN INTERVAL 11 DAY PRECEDING AND CURRENT ROW))
SELECT issue, note_date, notes, s / 12 AS rolling_average, s / 12 + 3 * sqrt(12 * q - s * s) / 12 AS upper_bound
FROM sums WHERE notes > 10 AND 12 * notes > s AND (12 * notes - s) * (12 * notes - s) > 9 * (12 * q - s * s)"""

_DAYS_AFTER_PROMOTION = (
    f"{to_utc_timestamp('start_ts')}::DATE - {to_utc_timestamp('promo_end')}::DATE"
)

PROMO_END_CONTACT_CURVE = f"""
SELECT {floor_div(_DAYS_AFTER_PROMOTION, 7)}::INTEGER AS week_offset, count(*) AS notes,
    count(DISTINCT nullif(can, '')) AS accounts, count(amounts.note_id) AS with_amount,
    with_amount / notes AS amount_share
FROM care_notes LEFT JOIN (SELECT DISTINCT note_id FROM entity_spans WHERE span_label = 'AMOUNT') amounts
    ON amounts.note_id = care_notes.note_id
WHERE start_ts IS NOT NULL AND promo_end IS NOT NULL GROUP BY 1"""
