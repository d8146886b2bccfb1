"""DuckDB reference SQL for the fraud queries, used to compute expected results in tests."""

from trunkwatch.plans.sql_parts import bucket, is_international

_ON_TIME_CALLS = "(SELECT * FROM call_events WHERE epoch_us(arrived_at) - epoch_us(record_ts) <= 3600000000)"

CALLER_FANOUT_HOURLY = f"""
SELECT from_address, {bucket("record_ts", 60)} AS hour_start, count(*) AS calls, count(DISTINCT to_address) AS callees,
    count(DISTINCT capture_zone) AS zones, min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM call_events WHERE from_address LIKE '+%' GROUP BY 1, 2 HAVING callees > 10"""

SEQUENTIAL_DIALING_RUNS = r"""
WITH dialed AS (
    SELECT *, try_cast(substr(to_address, 2) AS BIGINT) AS number FROM call_events
    WHERE from_address LIKE '+%' AND regexp_full_match(to_address, '\+[0-9]{1,15}')),
steps AS (
    SELECT *, number - lag(number) OVER (PARTITION BY from_address ORDER BY record_ts, record_id) AS step FROM dialed),
runs AS (
    SELECT *, count(CASE WHEN step NOT IN (0, 1) THEN 1 END)
        OVER (PARTITION BY from_address ORDER BY record_ts, record_id) AS run
    FROM steps)
SELECT first(record_id ORDER BY record_ts, record_id) AS first_record_id, from_address, min(number) AS first_number,
    max(number) AS last_number, count(*) AS calls, min(record_ts) AS started_at, max(record_ts) AS ended_at
FROM runs GROUP BY from_address, run HAVING count(DISTINCT number) >= 5"""

CALLER_COUNTRY_MISMATCH = """
WITH claims AS (
    SELECT left(from_address, 4) AS country_prefix, from_country_dialing_code AS code,
        NOT starts_with(from_address, '+' || from_country_dialing_code) AS wrong, count(*) AS records
    FROM call_events WHERE from_address LIKE '+%' AND from_country_dialing_code IS NOT NULL GROUP BY 1, 2, 3)
SELECT country_prefix, sum(records)::BIGINT AS checked, coalesce(sum(records) FILTER (wrong), 0)::BIGINT AS mismatched,
    mismatched / checked AS mismatch_rate, first(code ORDER BY records DESC, code) FILTER (wrong) AS top_claimed_code
FROM claims GROUP BY 1"""

CALLER_BURST_SESSIONS_STREAM = f"""
WITH pauses AS (
    SELECT *,
        epoch_us(record_ts) - lag(epoch_us(record_ts)) OVER (PARTITION BY from_address ORDER BY record_ts) AS pause
    FROM {_ON_TIME_CALLS} WHERE {is_international("from_address")}),
sessions AS (
    SELECT *, count(CASE WHEN pause > 300000000 THEN 1 END) OVER (PARTITION BY from_address ORDER BY record_ts) AS nth
    FROM pauses)
SELECT from_address, min(record_ts) AS session_start, max(record_ts) AS session_end, count(*) AS calls
FROM sessions GROUP BY from_address, nth HAVING calls > 10"""

CALLBACK_MATCHES_STREAM = f"""
SELECT lure.record_id AS lure_id, back.record_id AS callback_id, lure.from_address AS foreign_address,
    lure.to_address AS home_address, (epoch_us(back.record_ts) - epoch_us(lure.record_ts)) // 1000 AS delay_ms
FROM {_ON_TIME_CALLS} lure JOIN {_ON_TIME_CALLS} back ON back.from_address = lure.to_address AND back.to_address = lure.from_address
WHERE lure.direction = 'Terminating' AND back.direction = 'Originating' AND {is_international("lure.from_address")}
    AND epoch_us(back.record_ts) - epoch_us(lure.record_ts) BETWEEN 1 AND 1800000000"""

COMPROMISED_LINE_ALERTS_STREAM = f"""
WITH abroad AS (
    SELECT from_address, left(to_address, 4) AS destination, {bucket("arrived_at", 60)} AS hour_start FROM call_events
    WHERE direction = 'Originating' AND from_address LIKE '+1%' AND {is_international("to_address")})
SELECT from_address, hour_start, count(*) AS calls, count(*) FILTER (is_new) AS new_calls,
    list_sort(list(DISTINCT destination) FILTER (is_new)) AS new_prefixes
FROM (SELECT *, hour_start = min(hour_start) OVER (PARTITION BY from_address, destination) AS is_new FROM abroad)
GROUP BY 1, 2 HAVING new_calls > 10"""

FRAUD_CONTACT_DISTANCE = """
WITH RECURSIVE pairs AS (
    SELECT from_address, to_address FROM call_events
    WHERE from_address LIKE '+%' AND to_address LIKE '+%' AND from_address <> to_address),
edges(address, neighbour) AS (SELECT * FROM pairs UNION SELECT to_address, from_address FROM pairs),
reached(address, hops, seed) AS (
    SELECT address, 0, address FROM caller_reviews WHERE address IS NOT NULL AND verdict IN ('fraud', 'clean')
    GROUP BY address HAVING arg_max(verdict, review_id) = 'fraud'
    UNION ALL
    SELECT neighbour, hops + 1, min(seed) FROM reached JOIN edges USING (address) WHERE hops < 3 GROUP BY 1, 2)
SELECT address, hops, seed AS nearest_seed FROM reached
QUALIFY row_number() OVER (PARTITION BY address ORDER BY hops, seed) = 1"""

LURE_CALLBACK_RATES = f"""
WITH lures AS (
    SELECT * FROM call_events WHERE direction = 'Terminating' AND {is_international("from_address")} AND to_address IS NOT NULL),
returned AS (
    SELECT to_address AS foreign_address, count(*) AS callbacks, count(DISTINCT from_address) AS people_returning
    FROM call_events back
    WHERE direction = 'Originating' AND EXISTS (
        SELECT 1 FROM lures WHERE lures.from_address = back.to_address AND lures.to_address = back.from_address
            AND epoch_us(back.record_ts) - epoch_us(lures.record_ts) BETWEEN 1 AND 1800000000)
    GROUP BY 1)
SELECT foreign_address, count(*) AS lures, callbacks, count(DISTINCT to_address) AS people_rung, people_returning,
    people_returning / people_rung AS return_rate
FROM returned JOIN lures ON from_address = foreign_address GROUP BY foreign_address, callbacks, people_returning"""

FRAUD_CALL_LEDGER_JOB = """
WITH deciding AS (
    SELECT * FROM caller_reviews WHERE verdict IN ('fraud', 'clean')
    QUALIFY review_id = max(review_id) OVER (PARTITION BY address)),
sides AS (
    SELECT record_id, 'caller' AS side, from_address AS address, to_address AS other_address, record_ts FROM call_events
    UNION ALL SELECT record_id, 'callee', to_address, from_address, record_ts FROM call_events)
SELECT record_id, side, address, review_id, other_address, record_ts
FROM sides JOIN deciding USING (address) WHERE verdict = 'fraud' """

SHARED_VICTIM_PAIRS = f"""
WITH lists AS (
    SELECT *, count(*) OVER (PARTITION BY from_address) AS callees
    FROM (
        SELECT DISTINCT from_address, to_address FROM call_events
        WHERE {is_international("from_address")} AND starts_with(to_address, '+1')))
SELECT a.from_address AS address_a, b.from_address AS address_b, a.callees AS callees_a, b.callees AS callees_b,
    count(*) AS shared, shared / (a.callees + b.callees - shared) AS similarity
FROM lists a JOIN lists b ON a.to_address = b.to_address AND a.from_address < b.from_address
GROUP BY 1, 2, 3, 4 HAVING shared >= 3 AND 5 * shared >= a.callees + b.callees - shared"""
