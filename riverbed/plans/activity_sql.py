"""Reference SQL (DuckDB dialect) for the activity-window queries, over the raw tables.

Each constant states what a query of ``riverbed.plans.activity`` returns, written directly
against ``activity_messages``; the tests compare the Spark operators with it.
"""

# Strictly decoded activity events (CTE body): one JSON object with the four keys, user_id
# converted to a 32-bit int, event_time parsed as ISO-8601 (no zone means UTC).
ACTIVITY_DECODED_CTE = r"""
msgs AS (
  SELECT "partition", "offset", epoch_us("timestamp") AS ts_us, decode(value) AS t
  FROM activity_messages
), objects AS (
  SELECT * FROM msgs
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
    AND json_exists(t, '$.event_id') AND json_exists(t, '$.user_id')
    AND json_exists(t, '$.event_type') AND json_exists(t, '$.event_time')
), typed AS (
  SELECT "partition", "offset", ts_us,
    CASE json_type(t, '$.event_id') WHEN 'VARCHAR' THEN json_extract_string(t, '$.event_id')
      WHEN 'NULL' THEN 'None'
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(t, '$.event_id') = 'true' THEN 'True' ELSE 'False' END
      ELSE CAST(json_extract(t, '$.event_id') AS VARCHAR) END AS event_id,
    CASE json_type(t, '$.user_id')
      WHEN 'BIGINT' THEN TRY_CAST(CAST(json_extract(t, '$.user_id') AS VARCHAR) AS INTEGER)
      WHEN 'UBIGINT' THEN TRY_CAST(CAST(json_extract(t, '$.user_id') AS VARCHAR) AS INTEGER)
      WHEN 'DOUBLE' THEN TRY_CAST(trunc(CAST(CAST(json_extract(t, '$.user_id') AS VARCHAR) AS DOUBLE)) AS INTEGER)
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(t, '$.user_id') = 'true' THEN 1 ELSE 0 END
      WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(t, '$.user_id'), '\s*[+-]?[0-9]+\s*')
        THEN TRY_CAST(trim(json_extract_string(t, '$.user_id')) AS INTEGER) END
    END AS user_id,
    CASE json_type(t, '$.event_type') WHEN 'VARCHAR' THEN json_extract_string(t, '$.event_type')
      WHEN 'NULL' THEN 'None'
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(t, '$.event_type') = 'true' THEN 'True' ELSE 'False' END
      ELSE CAST(json_extract(t, '$.event_type') AS VARCHAR) END AS event_type,
    CASE json_type(t, '$.event_time') WHEN 'VARCHAR' THEN json_extract_string(t, '$.event_time')
      WHEN 'NULL' THEN 'None'
      WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(t, '$.event_time') = 'true' THEN 'True' ELSE 'False' END
      ELSE CAST(json_extract(t, '$.event_time') AS VARCHAR) END AS event_time
  FROM objects
), timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(event_time,
        '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
      THEN CAST(floor(epoch_us(TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-][0-9]{2}:[0-9]{2})$')
        THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ)) / 1000) AS BIGINT) END AS event_ms
  FROM typed
), decoded AS (
  SELECT "partition", "offset", ts_us, CAST(floor(ts_us / 1000) AS BIGINT) AS arrival_ms,
         event_id, user_id, event_type, event_time, event_ms
  FROM timed WHERE user_id IS NOT NULL AND event_ms IS NOT NULL
)"""

# Watermark trace: B = 10 s; arrival order (timestamp, partition, offset).
TRACE_CTE = ACTIVITY_DECODED_CTE + r""", trace AS (
  SELECT *,
    row_number() OVER w AS arrival_rank,
    max(event_ms) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10001 AS watermark_before,
    max(event_ms) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 10001 AS watermark_after
  FROM decoded WINDOW w AS (ORDER BY ts_us, "partition", "offset")
), classes AS (
  SELECT *, event_ms - ((event_ms % 60000) + 60000) % 60000 AS start_ms,
    CASE WHEN watermark_before IS NULL OR watermark_before < event_ms - ((event_ms % 60000) + 60000) % 60000 + 59999
           THEN 'on_time'
         WHEN watermark_before < event_ms - ((event_ms % 60000) + 60000) % 60000 + 59999 + 120000 THEN 'late'
         ELSE 'dropped' END AS class
  FROM trace
)"""

ACTIVITY_STRICT_DECODE_SQL = "WITH " + ACTIVITY_DECODED_CTE + """
SELECT "partition", "offset", arrival_ms, event_id, user_id, event_type, event_time, event_ms FROM decoded"""

WATERMARK_TRACE_SQL = "WITH " + TRACE_CTE + """
SELECT "partition", "offset", arrival_rank, event_ms, watermark_before, watermark_after FROM trace"""

LATENESS_CLASSES_SQL = "WITH " + TRACE_CTE + """
SELECT "partition", "offset", event_ms, make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 60000) * 1000) AS window_end, watermark_before AS watermark_ms, class
FROM classes"""

_FIRINGS_CTE = TRACE_CTE + r""", on_time AS (
  SELECT start_ms, count(*) AS on_time_count FROM classes WHERE class = 'on_time' GROUP BY start_ms
), fired AS (
  SELECT o.start_ms, o.on_time_count,
         (SELECT min(watermark_after) FROM trace WHERE watermark_after >= o.start_ms + 59999) AS fire_wm
  FROM on_time o
), firings AS (
  SELECT start_ms, 0 AS firing_no, 'on_time' AS kind, on_time_count AS count, fire_wm AS watermark_ms
  FROM fired WHERE fire_wm IS NOT NULL
  UNION ALL
  SELECT c.start_ms, CAST(row_number() OVER (PARTITION BY c.start_ms ORDER BY c.ts_us, c."partition", c."offset") AS INTEGER),
         'late', coalesce(o.on_time_count, 0)
           + row_number() OVER (PARTITION BY c.start_ms ORDER BY c.ts_us, c."partition", c."offset"),
         c.watermark_after
  FROM classes c LEFT JOIN on_time o USING (start_ms) WHERE c.class = 'late'
)"""

WINDOW_FIRINGS_SQL = "WITH " + _FIRINGS_CTE + """
SELECT make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 60000) * 1000) AS window_end,
       CAST(firing_no AS INTEGER) AS firing_no, kind, CAST(count AS BIGINT) AS count, watermark_ms
FROM firings"""

WINDOW_FINAL_COUNTS_SQL = "WITH " + _FIRINGS_CTE + """, counts AS (
  SELECT start_ms, count(*) FILTER (WHERE class = 'on_time') AS on_time_events,
         count(*) FILTER (WHERE class = 'late') AS late_events,
         count(*) FILTER (WHERE class = 'dropped') AS dropped_events
  FROM classes GROUP BY start_ms
), last AS (
  SELECT start_ms, arg_max(count, firing_no) AS last_count FROM firings GROUP BY start_ms
)
SELECT make_timestamp(c.start_ms * 1000) AS window_start, make_timestamp((c.start_ms + 60000) * 1000) AS window_end,
       on_time_events, late_events, dropped_events, l.start_ms IS NOT NULL AS fired, l.last_count
FROM counts c LEFT JOIN last l USING (start_ms)"""

OPEN_WINDOWS_SQL = "WITH " + _FIRINGS_CTE + """
SELECT make_timestamp(o.start_ms * 1000) AS window_start, make_timestamp((o.start_ms + 60000) * 1000) AS window_end,
       o.on_time_count AS pending_count, (SELECT max(event_ms) - 10001 FROM decoded) AS final_watermark_ms
FROM on_time o WHERE o.start_ms NOT IN (SELECT start_ms FROM firings WHERE kind = 'on_time')"""

DROPPED_LATE_EVENTS_SQL = "WITH " + TRACE_CTE + """
SELECT "partition", "offset", event_id, user_id, event_type, event_ms, make_timestamp(start_ms * 1000) AS window_start,
       watermark_before AS watermark_ms
FROM classes WHERE class = 'dropped'"""

WINDOW_MESSAGE_COUNTS_SQL = "WITH " + ACTIVITY_DECODED_CTE + """, w AS (
  SELECT event_ms - ((event_ms % 60000) + 60000) % 60000 AS start_ms FROM decoded
)
SELECT make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 60000) * 1000) AS window_end,
       count(*) AS messages
FROM w GROUP BY start_ms"""

WINDOW_COUNTS_BY_USER_SQL = "WITH " + TRACE_CTE + """, counts AS (
  SELECT user_id, start_ms, count(*) FILTER (WHERE class = 'on_time') AS on_time_events,
         count(*) FILTER (WHERE class = 'late') AS late_events
  FROM classes GROUP BY user_id, start_ms
), fin AS (SELECT max(event_ms) - 10001 AS final_wm FROM decoded)
SELECT user_id, make_timestamp(start_ms * 1000) AS window_start, make_timestamp((start_ms + 60000) * 1000) AS window_end,
       on_time_events, late_events, (late_events > 0 OR final_wm >= start_ms + 59999) AS fired,
       CASE WHEN late_events > 0 OR final_wm >= start_ms + 59999 THEN on_time_events + late_events END AS final_count
FROM counts, fin WHERE on_time_events + late_events > 0"""


def _utc_text(ms: str) -> str:
    return (f"strftime(make_timestamp(({ms}) * 1000), '%Y-%m-%dT%H:%M:%S') || "
            f"CASE WHEN (({ms}) % 1000 + 1000) % 1000 = 0 THEN '' "
            f"ELSE '.' || lpad(CAST((({ms}) % 1000 + 1000) % 1000 AS VARCHAR), 3, '0') || '000' END || 'Z'")


EPOCH_MS_TO_ISO_SQL = "WITH " + ACTIVITY_DECODED_CTE + f"""
SELECT "partition", "offset", event_ms, {_utc_text('event_ms')} AS utc_text FROM decoded"""

WINDOW_REPORT_LINES_SQL = "WITH " + _FIRINGS_CTE + f"""
SELECT make_timestamp(start_ms * 1000) AS window_start, CAST(firing_no AS INTEGER) AS firing_no,
       'window_start=' || {_utc_text('start_ms')} || ' window_end=' || {_utc_text('start_ms + 60000')}
       || ' total_messages=' || CAST(count AS VARCHAR) || ' watermark='
       || CASE WHEN watermark_ms < 0 THEN 'MIN_WATERMARK' ELSE {_utc_text('watermark_ms')} END AS line
FROM firings"""

ACTIVITY_WINDOW_REPORT_SQL = WINDOW_REPORT_LINES_SQL

# event_time text of every object message whose event_time is a JSON string, with its epoch ms.
ISO_TO_EPOCH_MS_SQL = r"""
WITH m AS (
  SELECT "partition", "offset", decode(value) AS t FROM activity_messages
  WHERE value IS NOT NULL
), s AS (
  SELECT "partition", "offset", json_extract_string(t, '$.event_time') AS event_time FROM m
  WHERE json_valid(t) AND json_type(t) = 'OBJECT' AND json_type(t, '$.event_time') = 'VARCHAR'
)
SELECT "partition", "offset", event_time,
  CASE WHEN regexp_full_match(event_time,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
    THEN CAST(floor(epoch_us(TRY_CAST(CASE WHEN regexp_matches(event_time, '(Z|[+-][0-9]{2}:[0-9]{2})$')
      THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ)) / 1000) AS BIGINT) END AS event_ms
FROM s"""
