"""Reference SQL (DuckDB dialect) for the user-totals queries, over the raw tables.

Each constant states what a query of ``riverbed.plans.totals`` returns, written directly against
``value_messages`` and ``rule_messages``; the tests compare the Spark operators with it.
"""


def _strict_int(t: str, path: str) -> str:
    return f"""CASE json_type({t}, '{path}')
      WHEN 'BIGINT' THEN TRY_CAST(CAST(json_extract({t}, '{path}') AS VARCHAR) AS INTEGER)
      WHEN 'UBIGINT' THEN TRY_CAST(CAST(json_extract({t}, '{path}') AS VARCHAR) AS INTEGER)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(CAST(json_extract({t}, '{path}') AS VARCHAR) AS DOUBLE)) AS INTEGER)
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string({t}, '{path}') = 'true' THEN 1 ELSE 0 END
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string({t}, '{path}'), '\\s*[+-]?[0-9]+\\s*')
        THEN TRY_CAST(trim(json_extract_string({t}, '{path}')) AS INTEGER) END
    END"""


def _strict_double(t: str, path: str) -> str:
    return f"""CASE json_type({t}, '{path}')
      WHEN 'BIGINT' THEN CAST(CAST(json_extract({t}, '{path}') AS VARCHAR) AS DOUBLE)
      WHEN 'UBIGINT' THEN CAST(CAST(json_extract({t}, '{path}') AS VARCHAR) AS DOUBLE)
      WHEN 'DOUBLE' THEN CAST(CAST(json_extract({t}, '{path}') AS VARCHAR) AS DOUBLE)
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string({t}, '{path}') = 'true' THEN 1.0 ELSE 0.0 END
      WHEN 'VARCHAR' THEN TRY_CAST(trim(json_extract_string({t}, '{path}')) AS DOUBLE)
    END"""


def _strict_text(t: str, path: str) -> str:
    return f"""CASE json_type({t}, '{path}') WHEN 'VARCHAR' THEN json_extract_string({t}, '{path}')
      WHEN 'NULL' THEN 'None'
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string({t}, '{path}') = 'true' THEN 'True' ELSE 'False' END
      ELSE CAST(json_extract({t}, '{path}') AS VARCHAR) END"""


# Strictly decoded value events and rules (CTE body).
DECODED_CTE = f"""
vmsgs AS (
  SELECT "partition", "offset", CAST(floor(epoch_us("timestamp") / 1000) AS BIGINT) AS clock_ms,
         decode(value) AS t
  FROM value_messages
), vobj AS (
  SELECT * FROM vmsgs
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' AND json_exists(t, '$.userId')
    AND json_exists(t, '$.eventType') AND json_exists(t, '$.value') AND json_exists(t, '$.timestamp')
), vtyped AS (
  SELECT "partition", "offset", clock_ms, {_strict_int('t', '$.userId')} AS user_id,
         {_strict_text('t', '$.eventType')} AS event_type, {_strict_double('t', '$.value')} AS value,
         {_strict_text('t', '$.timestamp')} AS payload_time
  FROM vobj
), events AS (
  SELECT * FROM vtyped WHERE user_id IS NOT NULL AND value IS NOT NULL
), rmsgs AS (
  SELECT "partition", "offset", CAST(floor(epoch_us("timestamp") / 1000) AS BIGINT) AS clock_ms,
         decode(value) AS t
  FROM rule_messages
), rules AS (
  SELECT "partition", "offset", clock_ms, blocked_user FROM (
    SELECT "partition", "offset", clock_ms, {_strict_int('t', '$.blockedUser')} AS blocked_user FROM rmsgs
    WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' AND json_exists(t, '$.blockedUser'))
  WHERE blocked_user IS NOT NULL
), blocklist AS (
  SELECT blocked_user AS user_id, min(clock_ms) AS blocked_at_ms, count(*) AS rule_count
  FROM rules GROUP BY blocked_user
), flagged AS (
  SELECT e.*, b.blocked_at_ms,
         b.blocked_at_ms IS NOT NULL AND b.blocked_at_ms <= e.clock_ms AS is_ignored
  FROM events e LEFT JOIN blocklist b USING (user_id)
), accepted AS (
  SELECT "partition", "offset", clock_ms, user_id, event_type, value, payload_time FROM flagged WHERE NOT is_ignored
)"""

VALUE_EVENT_STRICT_DECODE_SQL = "WITH " + DECODED_CTE + """
SELECT "partition", "offset", clock_ms, user_id, event_type, value, payload_time FROM events"""

RULE_STRICT_DECODE_SQL = "WITH " + DECODED_CTE + """
SELECT "partition", "offset", clock_ms, blocked_user FROM rules"""

BLOCKLIST_SQL = "WITH " + DECODED_CTE + """
SELECT user_id, blocked_at_ms, rule_count FROM blocklist"""

RULE_ACKNOWLEDGEMENTS_SQL = "WITH " + DECODED_CTE + """
SELECT "partition", "offset", clock_ms, blocked_user,
       'rule blockedUser=' || CAST(blocked_user AS VARCHAR) || ' action=blocked_forever' AS line
FROM rules"""

ACCEPTED_VALUE_EVENTS_SQL = "WITH " + DECODED_CTE + """
SELECT * FROM accepted"""

IGNORED_VALUE_EVENTS_SQL = "WITH " + DECODED_CTE + """
SELECT "partition", "offset", clock_ms, user_id, event_type, value, payload_time, blocked_at_ms
FROM flagged WHERE is_ignored"""

# TTL 10 s: values written at w with t - w < 10,000 that come no later in
# (clock, partition, offset) order; sums as exact decimals.
TTL_RUNNING_TOTALS_SQL = "WITH " + DECODED_CTE + """
SELECT "partition", "offset", user_id, clock_ms, value,
  count(*) OVER (PARTITION BY user_id ORDER BY clock_ms RANGE BETWEEN 9999 PRECEDING AND 1 PRECEDING)
    + row_number() OVER (PARTITION BY user_id, clock_ms ORDER BY "partition", "offset") AS values_count,
  CAST(coalesce(sum(CAST(value AS DECIMAL(38, 9))) OVER (PARTITION BY user_id ORDER BY clock_ms
      RANGE BETWEEN 9999 PRECEDING AND 1 PRECEDING), 0)
    + sum(CAST(value AS DECIMAL(38, 9))) OVER (PARTITION BY user_id, clock_ms ORDER BY "partition", "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS current_sum
FROM accepted"""

# As of 2026-03-02T11:00:00Z.
USER_LIVE_TOTALS_ASOF_SQL = "WITH " + DECODED_CTE + """
SELECT a.user_id, count(*) AS values_count, CAST(sum(CAST(a.value AS DECIMAL(38, 9))) AS DOUBLE) AS current_sum
FROM accepted a
WHERE a.clock_ms > 1772449200000 - 10000 AND a.clock_ms <= 1772449200000
  AND a.user_id NOT IN (SELECT user_id FROM blocklist WHERE blocked_at_ms <= 1772449200000)
GROUP BY a.user_id"""

USER_EVENT_OUTCOMES_SQL = "WITH " + DECODED_CTE + """, per_user AS (
  SELECT user_id, count(*) FILTER (WHERE NOT is_ignored) AS accepted_events,
         count(*) FILTER (WHERE is_ignored) AS ignored_events,
         CAST(coalesce(sum(CAST(value AS DECIMAL(38, 9))) FILTER (WHERE NOT is_ignored), 0) AS DOUBLE) AS accepted_sum
  FROM flagged GROUP BY user_id
)
SELECT user_id, coalesce(p.accepted_events, 0) AS accepted_events, coalesce(p.ignored_events, 0) AS ignored_events,
       coalesce(p.accepted_sum, 0) AS accepted_sum, b.blocked_at_ms, coalesce(b.rule_count, 0) AS rule_count
FROM per_user p FULL JOIN blocklist b USING (user_id)"""

# Interval 5 s: clock plus interval floored to a second, one second on when not after the clock.
FIRST_SNAPSHOT_TIME_SQL = "WITH " + DECODED_CTE + """
SELECT "partition", "offset", clock_ms,
  CASE WHEN CAST(floor((clock_ms + 5000) / 1000) AS BIGINT) * 1000 <= clock_ms
       THEN CAST(floor((clock_ms + 5000) / 1000) AS BIGINT) * 1000 + 1000
       ELSE CAST(floor((clock_ms + 5000) / 1000) AS BIGINT) * 1000 END AS tick_ms
FROM accepted"""
