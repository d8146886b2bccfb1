"""DuckDB reference SQL for the inference queries, used to compute expected results in tests."""

from trunkwatch.functions.entities import LIST_COLUMNS
from trunkwatch.plans.sql_parts import (
    VALIDATED_LINES,
    LABEL_LIST,
    LINE_FIELDS,
    NOTES,
    bucket,
    first_reply_per_key,
    floor_div,
    json_integer,
    json_text,
    keyword_fallback_entities,
    try_parse_json,
)


def _is_valid_reply(timeout_ms: int = 8000) -> str:
    return f"coalesce(status = 200 AND elapsed_ms <= {timeout_ms} AND json_valid(body), false)"


def _response_entity_list(label: str, fallback: str) -> str:
    elements = f"list_transform(json_extract(reply.doc, '$.{label}[*]'), lambda element: {json_text('element')})"
    return (
        f"CASE WHEN good THEN {elements} ELSE {fallback} END AS {LIST_COLUMNS[label]}"
    )


_ENTITY_LISTS_OR_EMPTY = ", ".join(
    _response_entity_list(label, "[]") for label in LIST_COLUMNS
)
_ENTITY_LISTS_OR_KEYWORDS = ", ".join(
    _response_entity_list(label, keyword_fallback_entities("original_text", label))
    for label in LIST_COLUMNS
)

NOTE_INFERENCE_JOB = f"""
SELECT record_id, can, note_type, left(text, 50) || '...' AS preview, {_ENTITY_LISTS_OR_EMPTY},
    CASE WHEN good OR (status <> 200 AND elapsed_ms <= 8000) THEN elapsed_ms ELSE 0 END AS inference_ms
FROM {NOTES}
LEFT JOIN (SELECT *, {_is_valid_reply()} AS good FROM {first_reply_per_key("model_replies", "record_id")}) reply USING (record_id)"""

NOTE_FOLDER_INFERENCE_JOB = f"""
SELECT line_id, can, note_type, original_text, good IS NOT TRUE AS used_fallback, {_ENTITY_LISTS_OR_KEYWORDS}
FROM (
    SELECT line_id, {LINE_FIELDS} AS fields, fields[1] AS can, coalesce(fields[2], 'UNKNOWN') AS note_type,
        coalesce(fields[3], '') AS original_text
    FROM note_csv_lines WHERE NOT starts_with(line_text, 'CAN'))
LEFT JOIN (SELECT *, {_is_valid_reply(5000)} AS good FROM {first_reply_per_key("model_replies", "line_id")}) reply USING (line_id)"""

MODEL_RELAY_JOB = f"""
SELECT record_id, status IS NULL AS failed, CASE WHEN NOT failed THEN coalesce(body, '') END AS response,
    CASE WHEN reply_id IS NULL THEN 'no reply' WHEN failed THEN coalesce(error_text, 'null') END AS error,
    coalesce(response, json_object('error', error, 'input', payload)::VARCHAR) AS output
FROM note_messages LEFT JOIN {first_reply_per_key("model_replies", "record_id")} USING (record_id)
WHERE payload IS NOT NULL"""

NOTE_PUBLISH_TO_INFERENCE_CHAIN = f"""
SELECT file_name, count(*) FILTER (line_no <> 1) AS lines, count(published.line_id) AS published,
    count(*) FILTER (good) AS answered,
    count(*) FILTER (good AND json_array_length(doc, '$.AMOUNT') > 0) AS with_amount
FROM note_csv_lines LEFT JOIN (
    SELECT line_id, doc, {_is_valid_reply()} AS good
    FROM {VALIDATED_LINES} LEFT JOIN {first_reply_per_key("model_replies", "line_id")} USING (line_id)
    WHERE reason IS NULL) published ON published.line_id = note_csv_lines.line_id
GROUP BY file_name"""

MODEL_REPLY_ENTITIES = f"""
WITH lists AS (
    SELECT *, json_extract(doc, '$.' || label) AS list
    FROM (SELECT *, {try_parse_json("body")} AS doc, unnest({LABEL_LIST}) AS label FROM model_replies WHERE status = 200)),
elements AS (
    SELECT *, json_extract(list, '$[' || place || ']') AS element
    FROM (SELECT *, unnest(range(json_array_length(list)::BIGINT)) AS place FROM lists))
SELECT reply_id, label, (place + 1)::INTEGER AS position, {json_text("element")} AS entity, record_id, line_id
FROM elements"""

INFERENCE_RESULT_UPSERT = f"""
SELECT record_id, reply_id, status, body, model_version, count(*) OVER (PARTITION BY record_id) AS attempts,
    NOT {_is_valid_reply()} AS needs_retry
FROM model_replies WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY needs_retry, sent_at DESC, reply_id DESC) = 1"""

NOTE_REPLY_TIMEOUTS_STREAM = """
SELECT message.record_id, topic_partition, arrived_at, count(reply_id) AS failed_in_time
FROM note_messages message LEFT JOIN model_replies reply ON reply.record_id = message.record_id
    AND epoch_us(sent_at) + elapsed_ms * 1000 - epoch_us(arrived_at) BETWEEN 0 AND 10000000
GROUP BY 1, 2, 3 HAVING count(*) FILTER (status = 200) = 0"""

INFERENCE_HEALTH_WINDOWS = f"""
SELECT {bucket("sent_at")} AS window_start, count(*) AS requests, count(*) FILTER (elapsed_ms > 8000) AS timeouts,
    count(*) FILTER (elapsed_ms <= 8000 AND status IS NULL) AS no_response,
    count(*) FILTER (elapsed_ms <= 8000 AND status <> 200) AS http_errors,
    count(*) FILTER (elapsed_ms <= 8000 AND status = 200 AND NOT good) AS bad_bodies,
    count(*) FILTER (good) AS ok, avg(elapsed_ms) FILTER (good) AS avg_ok_ms, max(elapsed_ms) AS max_ms
FROM (SELECT *, {_is_valid_reply()} AS good FROM model_replies) GROUP BY 1"""

INFERENCE_PEAK_IN_FLIGHT = f"""
WITH requests AS (SELECT *, epoch_us(sent_at) AS begins, begins + elapsed_ms * 1000 AS ends FROM model_replies),
loads AS (
    SELECT this.reply_id, this.sent_at, count(other.reply_id) AS in_flight
    FROM requests this LEFT JOIN requests other ON other.begins <= this.begins AND this.begins < other.ends
    GROUP BY 1, 2)
SELECT {bucket("sent_at", 60)} AS hour_start, count(*) AS requests, max(in_flight) AS peak_in_flight,
    first(sent_at ORDER BY in_flight DESC, sent_at) AS peak_at, peak_in_flight > 200 AS over_capacity
FROM loads GROUP BY 1"""

INFERENCE_RUNNING_LATENCY = f"""
WITH good AS (
    SELECT *, epoch_us(sent_at) + elapsed_ms * 1000 AS finished, {try_parse_json("payload")} AS doc
    FROM model_replies JOIN note_messages USING (record_id) WHERE {_is_valid_reply()})
SELECT topic_partition, row_number() OVER so_far AS processed, reply_id,
    {floor_div("sum(elapsed_ms) OVER so_far", "processed")} AS avg_ms, elapsed_ms AS last_ms,
    finished // 1000 - coalesce({json_integer("doc", "$.timestamp")}, epoch_us(arrived_at) // 1000) AS e2e_ms
FROM good WINDOW so_far AS (PARTITION BY topic_partition ORDER BY finished, reply_id)
QUALIFY processed % 100 = 0 OR processed = count(*) OVER (PARTITION BY topic_partition)"""

MODEL_VERSION_COMPARISON = f"""
SELECT model_version, label, count(*) AS requests, count(*) FILTER (is_good) AS good,
    avg(elapsed_ms) FILTER (is_good) AS avg_good_ms, coalesce(sum(found) FILTER (is_good), 0)::BIGINT AS entities,
    count(*) FILTER (is_good AND found > 0) AS with_entity
FROM (
    SELECT *, {_is_valid_reply()} AS is_good, json_array_length({try_parse_json("body")}, '$.' || label) AS found
    FROM (SELECT *, unnest({LABEL_LIST}) AS label FROM model_replies))
GROUP BY 1, 2"""

INFERENCE_TIMEOUT_SWEEP = """
SELECT timeout_ms, count(*) AS requests, count(*) FILTER (usable AND elapsed_ms <= timeout_ms) AS answered,
    count(*) FILTER (usable AND elapsed_ms > timeout_ms) AS lost, avg(least(elapsed_ms, timeout_ms)) AS avg_wait_ms
FROM (
    SELECT *, status = 200 AND json_valid(body) AS usable,
        unnest([500, 1000, 2000, 5000, 8000, 10000, 30000]) AS timeout_ms
    FROM model_replies)
GROUP BY 1"""

INFERENCE_RETRY_OUTCOMES = """
WITH attempts AS (
    SELECT *, CASE WHEN elapsed_ms > 8000 THEN 'timeouts' WHEN status IS NULL THEN 'no_response'
        WHEN status <> 200 THEN 'http_errors' WHEN json_valid(body) THEN 'ok' ELSE 'bad_bodies' END AS outcome
    FROM model_replies WHERE coalesce(record_id, line_id) IS NOT NULL),
retries AS (
    SELECT outcome, lag(outcome) OVER (PARTITION BY record_id, line_id ORDER BY sent_at, reply_id) AS previous_outcome
    FROM attempts)
SELECT previous_outcome, count(*) AS retries, count(*) FILTER (outcome = 'ok') AS succeeded,
    succeeded / count(*) AS success_rate
FROM retries WHERE previous_outcome IS NOT NULL GROUP BY 1"""
