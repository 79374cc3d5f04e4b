"""Reference SQL (DuckDB dialect) for the message-text and landed-folder queries."""

MESSAGE_TEXT_DECODE_SQL = """
SELECT topic, "partition", "offset", CAST(floor(epoch_us("timestamp") / 1000) AS BIGINT) AS arrival_ms,
       decode(key) AS key_text, decode(value) AS value_text
FROM (SELECT * FROM retail_json_messages UNION ALL SELECT * FROM activity_messages
      UNION ALL SELECT * FROM value_messages UNION ALL SELECT * FROM rule_messages)"""

LANDED_PARQUET_VERIFY_SQL = "SELECT count(*) AS row_count FROM retail_landed"

LANDED_OFFSET_AUDIT_SQL = """
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS distinct_offsets,
       count(*) - count(DISTINCT "offset") AS duplicate_rows, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets
FROM retail_landed
GROUP BY topic, "partition"
"""
