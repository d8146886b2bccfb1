"""Pieces shared by the ``duckdb_sql`` modules.

Those modules state each query's result once more, as plain single-machine DuckDB SQL over the same
tables, and the tests compare the two. No job runs this SQL.
"""

from trunkwatch.functions.entities import LABELS

LABEL_LIST = "[" + ", ".join(f"'{label}'" for label in LABELS) + "]"


def is_international(address: str) -> str:
    """Whether the address is a foreign number."""
    return f"(starts_with({address}, '+') AND NOT starts_with({address}, '+1'))"


def bucket(time: str, minutes: int | str = 5) -> str:
    """The start of the time's window, as a UTC timestamp without zone."""
    return f"time_bucket(to_minutes({minutes}), {to_utc_timestamp(time)}, TIMESTAMP '1970-01-01')"


def to_utc_timestamp(time: str) -> str:
    """An instant as a UTC timestamp without zone."""
    return f"make_timestamp(epoch_us({time}))"


def floor_div(value: str, divisor: int | str) -> str:
    """Integer division toward minus infinity."""
    return f"floor(({value}) / ({divisor}))::BIGINT"


def try_parse_json(text: str) -> str:
    """The text as JSON, or null if it is not valid."""
    return f"CASE WHEN json_valid({text}) THEN {text}::JSON END"


def json_text(value: str, null: str = "'null'") -> str:
    """A JSON value as text: empty for arrays and objects, ``null`` for a JSON null, SQL null if missing."""
    return (
        f"CASE json_type({value}) WHEN 'NULL' THEN {null} WHEN 'ARRAY' THEN '' WHEN 'OBJECT' THEN '' "
        f"ELSE json_extract_string({value}, '$') END"
    )


def json_integer(document: str, path: str) -> str:
    """The JSON integer at the path, else null."""
    return (
        f"CASE WHEN json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(json_extract_string({document}, '{path}') AS BIGINT) END"
    )


def first_reply_per_key(table: str, key: str) -> str:
    """Each key's reply with the lowest id, and its body as ``doc`` if that is valid JSON."""
    return (
        f"(SELECT *, {try_parse_json('body')} AS doc FROM {table} "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY reply_id) = 1)"
    )


def count_calls_by_prefix(
    time: str = "record_ts", calls: str = "call_events", minutes: int = 5
) -> str:
    """International calls per prefix and window."""
    return f"""(
        SELECT left(from_address, 4) AS country_prefix, {bucket(time, minutes)} AS window_start, count(*) AS calls
        FROM {calls} WHERE {is_international("from_address")} GROUP BY ALL)"""


def trim_text(text: str) -> str:
    """The text without characters up to U+0020 at its ends."""
    return rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


PARSED_RAW_CALLS = f"(SELECT *, {try_parse_json('payload')} AS doc FROM sip_raw)"

WITH_HIGH_WATERMARK = """(
    SELECT *, max(epoch_us(record_ts)) OVER (
        PARTITION BY topic_partition ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM call_events)"""

NOTES = f"""(
    SELECT *, {json_text("json_extract(doc, '$.can')")} AS can,
        {json_text("json_extract(doc, '$.note_type')", "'UNKNOWN'")} AS note_type,
        {json_text("json_extract(doc, '$.text')")} AS text
    FROM (SELECT *, {try_parse_json("payload")} AS doc FROM note_messages)
    WHERE json_type(doc) = 'OBJECT' AND list_has_all(json_keys(doc), ['can', 'note_type', 'text']))"""

# Read from the right, a separating comma is one after an even number of quotes.
LINE_FIELDS = """list_reverse(list_transform(
    regexp_extract_all(',' || reverse(line_text), ',((?:[^",]|"[^"]*"?)*)', 1),
    lambda field: replace(reverse(field), '"', '')))"""

VALIDATED_LINES = f"""(
    WITH headers AS (
        SELECT file_name, list_transform(string_split(lower(line_text), ','), lambda name: {trim_text("name")}) AS names
        FROM note_csv_lines WHERE line_no = 1),
    split AS (
        SELECT *, list_transform({LINE_FIELDS}, lambda field: {trim_text("field")}) AS fields
        FROM note_csv_lines LEFT JOIN headers USING (file_name) WHERE line_no <> 1)
    SELECT line_id, file_name, line_no,
        fields[list_position(names, 'can')] AS can,
        coalesce(fields[list_position(names, 'x_note_type')], 'UNKNOWN') AS note_type,
        fields[list_position(names, 'cleaned_text_x')] AS text,
        CASE WHEN names IS NULL OR NOT list_has_all(names, ['can', 'cleaned_text_x']) THEN 'bad_header'
            WHEN {trim_text("line_text")} = '' THEN 'blank' WHEN can IS NULL OR text IS NULL THEN 'short'
            WHEN can = '' THEN 'empty_can' WHEN text = '' THEN 'empty_text' END AS reason
    FROM split)"""

KEYWORD_PATTERNS = {
    "SERVICE": "internet|phone",
    "ISSUE": "problem|complaint",
    "AMOUNT": r"\$|dollar",
}
KEYWORD_ENTITIES = {
    "SERVICE": "telecom_service",
    "ISSUE": "customer_issue",
    "AMOUNT": "payment_related",
}


def keyword_fallback_entities(text: str, label: str) -> str:
    """The keyword fallback's list for a label."""
    if label not in KEYWORD_PATTERNS:
        return "[]::VARCHAR[]"
    found = f"regexp_matches(lower({text}), '{KEYWORD_PATTERNS[label]}')"
    return f"CASE WHEN {found} THEN ['{KEYWORD_ENTITIES[label]}'] ELSE [] END"
