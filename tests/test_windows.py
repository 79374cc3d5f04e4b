"""Window counts with watermark and allowed lateness: small fixed case, table data against the
row-by-row model, random inputs, and the streaming form against the batch form."""

import json
import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import models as M
from builders import activity, envelopes
from riverbed.operators import windows as W
from riverbed.operators.decode import activity_strict_decode
from riverbed.session import scratch_path
from riverbed.sources import topics
from riverbed.streaming import windows as SW
from riverbed.streaming.ingest import run_to_end

BASE = 1_772_442_900_000  # a window boundary: 2026-03-02T09:15:00Z
SMALL = W.WindowRules(size_ms=10_000, bound_ms=2_000, lateness_ms=5_000, bucket_ms=1_000)
# Event times (s after BASE) in arrival order, and the class each one gets.
ARRIVALS = [1, 4, 12, 3, 16, 5, 17, 6, 18, 7, 31, 25, 42, 29]
CLASSES = ["on_time", "on_time", "on_time", "late", "on_time", "late", "on_time", "dropped", "on_time",
           "dropped", "on_time", "on_time", "on_time", "dropped"]
# (window start s, firing_no, count, watermark ms after BASE)
FIRINGS = {(0, 0, 2, 9999), (0, 1, 3, 9999), (0, 2, 4, 13999), (10, 0, 4, 28999), (20, 0, 1, 39999),
           (30, 0, 1, 39999)}


def _small_messages(spark):
    values = [activity(BASE + s * 1000, event_id=f"e{i}") for i, s in enumerate(ARRIVALS)]
    return envelopes(spark, values, topic="user-activity", clocks=[BASE + 100_000 + i for i in range(len(values))])


def _classes(msgs, rules):
    return W.lateness_classes(W.watermark_trace(activity_strict_decode(msgs, keep_timestamp=True), rules), rules)


def test_small_case_classes_and_firings(spark):
    classes = _classes(_small_messages(spark), SMALL)
    got = [r["class"] for r in classes.orderBy("arrival_rank").collect()]
    assert got == CLASSES
    firings = {(int((r.window_start.timestamp() * 1000 - BASE) // 1000), r.firing_no, r["count"],
                r.watermark_ms - BASE) for r in W.window_firings(classes, SMALL).collect()}
    assert firings == FIRINGS
    final = {int((r.window_start.timestamp() * 1000 - BASE) // 1000): (r.fired, r.last_count)
             for r in W.window_final_counts(classes, SMALL).collect()}
    assert final == {0: (True, 4), 10: (True, 4), 20: (True, 1), 30: (True, 1), 40: (False, None)}
    still_open = W.open_windows(classes, SMALL).collect()
    assert [(r.pending_count, r.final_watermark_ms - BASE) for r in still_open] == [(1, 39999)]


def test_report_line_format(spark):
    firings = spark.createDataFrame(
        [(1772442900000, 0, "on_time", 42, 1772442969999), (1772442900000, 1, "late", 43, -5)],
        "window_start_ms long, firing_no int, kind string, count long, watermark_ms long")
    lines = [r.line for r in W.window_report_lines(W.firing_log(firings)).orderBy("firing_no").collect()]
    assert lines == [
        "window_start=2026-03-02T09:15:00Z window_end=2026-03-02T09:16:00Z total_messages=42 "
        "watermark=2026-03-02T09:16:09.999000Z",
        "window_start=2026-03-02T09:15:00Z window_end=2026-03-02T09:16:00Z total_messages=43 "
        "watermark=MIN_WATERMARK"]


def _compare_with_model(spark, directory):
    rows = pq.read_table(os.path.join(directory, "activity_messages.parquet")).to_pylist()
    facts, firings = M.window_model(M.decode_activity(rows))
    msgs = spark.read.parquet(os.path.join(directory, "activity_messages.parquet"))
    classes = _classes(msgs, W.DEFAULT_RULES)
    got = {(r.partition, r.offset): (r.arrival_rank, r.watermark_before, r.watermark_after, r["class"])
           for r in classes.collect()}
    want = {(f["partition"], f["offset"]): (f["arrival_rank"], f["watermark_before"], f["watermark_after"], f["cls"])
            for f in facts}
    assert got == want
    log = W.window_firings(classes).collect()
    got_f = sorted((M.micros(r.window_start) // 1000, r.firing_no, r.kind, r["count"], r.watermark_ms) for r in log)
    assert got_f == sorted(firings)
    return classes, facts


def test_odd_table_against_model(spark, odd_dir):
    classes, facts = _compare_with_model(spark, odd_dir)
    by_user = W.window_counts_by_user(classes).collect()
    total = sum(r.on_time_events + r.late_events for r in by_user)
    assert total == sum(1 for f in facts if f["cls"] != "dropped")


def test_small_table_against_model(spark, small_dir):
    _compare_with_model(spark, small_dir)


def test_window_message_counts(spark, small_dir):
    rows = pq.read_table(os.path.join(small_dir, "activity_messages.parquet")).to_pylist()
    want = {}
    for e in M.decode_activity(rows):
        start = e["event_ms"] - e["event_ms"] % 60_000
        want[start] = want.get(start, 0) + 1
    msgs = spark.read.parquet(os.path.join(small_dir, "activity_messages.parquet"))
    got = {M.micros(r.window_start) // 1000: r.messages
           for r in W.window_message_counts(activity_strict_decode(msgs)).collect()}
    assert got == want


arrival_lists = st.lists(st.tuples(st.integers(0, 40), st.integers(0, 2)), min_size=1, max_size=30)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(arrival_lists)
def test_random_arrivals_against_model(spark, items):
    values = [activity(BASE + s * 1000, user=u, event_id=f"e{i}") for i, (s, u) in enumerate(items)]
    clocks = [BASE + 100_000 + (i // 2) for i in range(len(values))]  # ties in arrival time
    msgs = envelopes(spark, values, clocks=clocks)
    decoded = M.decode_activity([dict(partition=0, offset=i, timestamp=M.EPOCH_TS + timedelta(milliseconds=c),
                                      value=json.dumps(v).encode()) for i, (v, c) in enumerate(zip(values, clocks))])
    _, firings = M.window_model(decoded, size=10_000, bound=2_000, lateness=5_000)
    got = sorted((M.micros(r.window_start) // 1000, r.firing_no, r.kind, r["count"], r.watermark_ms)
                 for r in W.window_firings(_classes(msgs, SMALL), SMALL).collect())
    assert got == sorted(firings)


def test_stream_equals_batch_whatever_the_batches(spark, small_dir):
    msgs = spark.read.parquet(os.path.join(small_dir, "activity_messages.parquet"))
    expected = W.window_firings(_classes(msgs, W.DEFAULT_RULES))
    base = scratch_path(spark, "test-window-stream")
    topic = f"{base}/topic"
    ordered = msgs.orderBy("timestamp", "partition", "offset").collect()
    cut = [0, 37, 38, 200, len(ordered)]
    for a, b in zip(cut, cut[1:]):
        topics.publish(spark.createDataFrame(ordered[a:b], msgs.schema).coalesce(1), topic)
    query = SW.start_window_stream(spark, topics.stream_topic(spark, topic, 1), f"{base}/out", f"{base}/ckpt")
    run_to_end(query)
    got = SW.read_firings(spark, f"{base}/out")
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_stream_refuses_fresh_checkpoint_on_used_output(spark, small_dir):
    base = scratch_path(spark, "test-window-guard")
    msgs = spark.read.parquet(os.path.join(small_dir, "activity_messages.parquet")).limit(5)
    topics.publish(msgs, f"{base}/topic")
    run_to_end(SW.start_window_stream(spark, topics.stream_topic(spark, f"{base}/topic"), f"{base}/out",
                                      f"{base}/ckpt"))
    with pytest.raises(ValueError):
        SW.start_window_stream(spark, topics.stream_topic(spark, f"{base}/topic"), f"{base}/out",
                               f"{base}/other-ckpt")


def test_window_plans_run_no_python(spark, small_dir):
    msgs = spark.read.parquet(os.path.join(small_dir, "activity_messages.parquet"))
    classes = _classes(msgs, W.DEFAULT_RULES)
    for df in (classes, W.window_firings(classes), W.window_final_counts(classes)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan


def test_late_event_delay_profile(spark):
    classes = _classes(_small_messages(spark), SMALL)
    rows = {(r["class"], r.behind_from_ms): r.events
            for r in W.late_event_delay_profile(classes, bucket_ms=1000).collect()}
    # Late: arrivals 4 and 6 met watermarks 0 and 4 s past their window's end - 1.
    # Dropped: arrivals 8, 10 and 14 met watermarks 5, 6 and 10 s past it.
    assert rows == {("late", 0): 1, ("late", 4000): 1, ("dropped", 5000): 1, ("dropped", 6000): 1,
                    ("dropped", 10000): 1}


def test_far_future_event_time_fires_without_a_range_blowup(spark):
    # Made-up arrivals: one event claims the year 9999 and pushes the watermark past every window.
    values = [activity(BASE + 1000, event_id="a"), activity(BASE + 2000, event_id="b"),
              {"event_id": "z", "user_id": 1, "event_type": "search", "event_time": "9999-12-31T23:59:59Z"},
              activity(BASE + 3000, event_id="late")]
    msgs = envelopes(spark, values, clocks=[BASE + 100_000 + i for i in range(4)])
    rows = [dict(partition=0, offset=i, timestamp=M.EPOCH_TS + timedelta(milliseconds=BASE + 100_000 + i),
                 value=json.dumps(v).encode()) for i, v in enumerate(values)]
    _, want = M.window_model(M.decode_activity(rows), size=10_000, bound=2_000, lateness=5_000)
    got = sorted((M.micros(r.window_start) // 1000, r.firing_no, r.kind, r["count"], r.watermark_ms)
                 for r in W.window_firings(_classes(msgs, SMALL), SMALL).collect())
    assert got == sorted(want) and len(got) == 1


def test_hierarchical_watermark_scan_gives_the_same_trace(spark, small_dir):
    msgs = spark.read.parquet(os.path.join(small_dir, "activity_messages.parquet"))
    decoded = activity_strict_decode(msgs, keep_timestamp=True)
    cols = ["partition", "offset", "arrival_rank", "watermark_before", "watermark_after"]
    one = W.watermark_trace(decoded).select(*cols)
    two = W.watermark_trace(decoded, W.WindowRules(bucket_ms=100, scan_levels=3)).select(*cols)
    assert one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0
