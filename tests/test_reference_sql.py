"""Each query against its reference SQL, run by DuckDB over the same tables."""

import datetime
import os
from collections import Counter

import duckdb
import pytest

from riverbed.plans import activity, activity_sql, retail, retail_sql, totals, totals_sql

PAIRS = [
    (activity.activity_strict_decode, activity_sql.ACTIVITY_STRICT_DECODE_SQL),
    (activity.iso_to_epoch_ms, activity_sql.ISO_TO_EPOCH_MS_SQL),
    (activity.epoch_ms_to_iso, activity_sql.EPOCH_MS_TO_ISO_SQL),
    (activity.watermark_trace, activity_sql.WATERMARK_TRACE_SQL),
    (activity.lateness_classes, activity_sql.LATENESS_CLASSES_SQL),
    (activity.window_firings, activity_sql.WINDOW_FIRINGS_SQL),
    (activity.window_final_counts, activity_sql.WINDOW_FINAL_COUNTS_SQL),
    (activity.open_windows, activity_sql.OPEN_WINDOWS_SQL),
    (activity.dropped_late_events, activity_sql.DROPPED_LATE_EVENTS_SQL),
    (activity.window_message_counts, activity_sql.WINDOW_MESSAGE_COUNTS_SQL),
    (activity.window_counts_by_user, activity_sql.WINDOW_COUNTS_BY_USER_SQL),
    (activity.window_report_lines, activity_sql.WINDOW_REPORT_LINES_SQL),
    (totals.value_event_strict_decode, totals_sql.VALUE_EVENT_STRICT_DECODE_SQL),
    (totals.rule_strict_decode, totals_sql.RULE_STRICT_DECODE_SQL),
    (totals.blocklist, totals_sql.BLOCKLIST_SQL),
    (totals.rule_acknowledgements, totals_sql.RULE_ACKNOWLEDGEMENTS_SQL),
    (totals.accepted_value_events, totals_sql.ACCEPTED_VALUE_EVENTS_SQL),
    (totals.ignored_value_events, totals_sql.IGNORED_VALUE_EVENTS_SQL),
    (totals.ttl_running_totals, totals_sql.TTL_RUNNING_TOTALS_SQL),
    (totals.user_live_totals_asof, totals_sql.USER_LIVE_TOTALS_ASOF_SQL),
    (totals.user_event_outcomes, totals_sql.USER_EVENT_OUTCOMES_SQL),
    (totals.first_snapshot_time, totals_sql.FIRST_SNAPSHOT_TIME_SQL),
    (retail.message_text_decode, retail_sql.MESSAGE_TEXT_DECODE_SQL),
    (retail.landed_offset_audit, retail_sql.LANDED_OFFSET_AUDIT_SQL),
]
TABLES = ["activity_messages", "value_messages", "rule_messages", "retail_json_messages", "retail_landed"]


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return round(v.timestamp() * 1000)
    if isinstance(v, float):
        return round(v, 6)
    return v


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_root):
    directory = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{directory}/{t}.parquet')")
    yield directory, con
    con.close()


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_reference_sql(spark, tables, query, sql):
    directory, con = tables
    want = Counter(tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall())
    got = Counter(tuple(_norm(x) for x in row) for row in query(spark, directory).collect())
    assert got == want
