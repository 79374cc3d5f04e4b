"""User totals: fixed cases, table data and random inputs against the row-by-row model, and the
streaming replay against the batch form."""

import json
import os
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import models as M
from builders import envelopes, value_event
from riverbed.operators import totals as U
from riverbed.operators.decode import rule_strict_decode, value_event_strict_decode
from riverbed.session import scratch_path
from riverbed.sources import topics
from riverbed.streaming import totals as ST
from riverbed.streaming.ingest import run_to_end


def _cents(x):
    return None if x is None else int((Decimal(repr(x)) * 100).to_integral_value())


def _log(spark, events, rules, cfg=U.DEFAULT_RULES):
    """events: [(clock, user, value)], rules: [(clock, user)] -> batch log rows."""
    ev = envelopes(spark, [value_event(u, v) for _, u, v in events], topic="user-values",
                   clocks=[c for c, _, _ in events])
    ru = envelopes(spark, [{"blockedUser": u} for _, u in rules], topic="user-rules",
                   clocks=[c for c, _ in rules])
    decoded = value_event_strict_decode(ev)
    rules_decoded = rule_strict_decode(ru)
    blocks = U.blocklist(rules_decoded)
    accepted = U.accepted_events(decoded, blocks)
    running = U.ttl_running_totals(accepted, cfg, keep=("event_type", "payload_time"))
    return U.user_log_union(running, U.ignored_events(decoded, blocks), rules_decoded,
                            U.user_snapshots(accepted, blocks, cfg))


def _rows(log, kind):
    return sorted((r.clock_ms, r.values_count, r.current_sum) for r in log.collect() if r.kind == kind)


def test_expiry_at_exactly_the_ttl_and_chain_restart(spark):
    log = _log(spark, [(500, 1, 10.0), (4200, 1, 5.5), (10500, 1, 1.0), (31700, 1, 2.0)], [])
    assert _rows(log, "event") == [(500, 1, 10.0), (4200, 2, 15.5), (10500, 2, 6.5), (31700, 1, 2.0)]
    assert _rows(log, "snapshot") == [(5000, 2, 15.5), (10000, 2, 15.5), (15000, 1, 1.0), (20000, 1, 1.0),
                                      (36000, 1, 2.0), (41000, 1, 2.0)]


def test_blocked_midway(spark):
    log = _log(spark, [(1000, 1, 7.0), (8000, 1, 3.0)], [(7000, 1)])
    assert _rows(log, "event") == [(1000, 1, 7.0)]
    assert [r.clock_ms for r in log.collect() if r.kind == "ignored"] == [8000]
    assert _rows(log, "snapshot") == [(6000, 1, 7.0)]


def test_tied_clock_and_chain_outliving_a_gap(spark):
    log = _log(spark, [(2000, 1, 1.0), (2000, 1, 2.0), (13000, 1, 4.0)], [], U.TotalsRules(10_000, 7_000))
    assert _rows(log, "event") == [(2000, 1, 1.0), (2000, 2, 3.0), (13000, 1, 4.0)]
    assert _rows(log, "snapshot") == [(9000, 2, 3.0), (16000, 1, 4.0)]


def test_unseen_user_and_repeated_rule(spark):
    log = _log(spark, [(1000, 1, 1.0)], [(500, 9), (600, 9), (2000, 1)])
    rules = [r for r in log.collect() if r.kind == "rule"]
    assert sorted((r.user_id, r.clock_ms) for r in rules) == [(1, 2000), (9, 500), (9, 600)]
    ru = envelopes(spark, [{"blockedUser": 9}, {"blockedUser": 9}], clocks=[500, 600])
    blocks = U.blocklist(rule_strict_decode(ru)).collect()
    assert [(b.user_id, b.blocked_at_ms, b.rule_count) for b in blocks] == [(9, 500, 2)]


def _model_rows(log):
    return sorted(log, key=lambda x: tuple((v is None, v) for v in x))


def _spark_rows(df):
    rows = [(r.kind, r.user_id, r.clock_ms, r.partition, r.offset, r.values_count, _cents(r.current_sum))
            for r in df.collect()]
    return _model_rows(rows)


def _table_case(spark, directory):
    vals = M.decode_values(pq.read_table(os.path.join(directory, "value_messages.parquet")).to_pylist())
    rules = M.decode_rules(pq.read_table(os.path.join(directory, "rule_messages.parquet")).to_pylist())
    ev = spark.read.parquet(os.path.join(directory, "value_messages.parquet"))
    ru = spark.read.parquet(os.path.join(directory, "rule_messages.parquet"))
    decoded, rules_decoded = value_event_strict_decode(ev), rule_strict_decode(ru)
    assert {(r.partition, r.offset) for r in decoded.collect()} == {(v["partition"], v["offset"]) for v in vals}
    blocks = U.blocklist(rules_decoded)
    accepted = U.accepted_events(decoded, blocks)
    running = U.ttl_running_totals(accepted, keep=("event_type", "payload_time"))
    log = U.user_log_union(running, U.ignored_events(decoded, blocks), rules_decoded,
                           U.user_snapshots(accepted, blocks))
    assert _spark_rows(log) == _model_rows(M.totals_model(vals, rules))


def test_odd_tables_against_model(spark, odd_dir):
    _table_case(spark, odd_dir)


def test_small_tables_against_model(spark, small_dir):
    _table_case(spark, small_dir)


event_lists = st.lists(st.tuples(st.integers(0, 60) .map(lambda s: s * 500), st.integers(1, 3),
                                 st.integers(-500, 5000).map(lambda c: c / 100)), min_size=1, max_size=25)
rule_lists = st.lists(st.tuples(st.integers(0, 60).map(lambda s: s * 500), st.integers(1, 4)), max_size=3)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(event_lists, rule_lists)
def test_random_inputs_against_model(spark, events, rules):
    log = _log(spark, events, rules)
    ev = [dict(partition=0, offset=i, timestamp=M.EPOCH_TS + timedelta(milliseconds=c),
               value=json.dumps(value_event(u, v)).encode()) for i, (c, u, v) in enumerate(events)]
    ru = [dict(partition=0, offset=i, timestamp=M.EPOCH_TS + timedelta(milliseconds=c),
               value=json.dumps({"blockedUser": u}).encode()) for i, (c, u) in enumerate(rules)]
    expected = M.totals_model(M.decode_values(ev), M.decode_rules(ru))
    assert _spark_rows(log) == _model_rows(expected)


def test_live_totals_asof(spark):
    ev = envelopes(spark, [value_event(1, 1.0), value_event(1, 2.0), value_event(2, 5.0), value_event(3, 7.0)],
                   clocks=[1000, 10_500, 10_999, 5_000])
    ru = envelopes(spark, [{"blockedUser": 3}], clocks=[9_000])
    decoded = value_event_strict_decode(ev)
    blocks = U.blocklist(rule_strict_decode(ru))
    got = {r.user_id: (r.values_count, r.current_sum)
           for r in U.live_totals_asof(U.accepted_events(decoded, blocks), blocks, 11_000).collect()}
    assert got == {1: (1, 2.0), 2: (1, 5.0)}


def test_report_lines(spark):
    log = spark.createDataFrame(
        [("event", 7, 1, 0, 1, " view", 2.5, "t z", 2, 10.125),
         ("ignored", 7, 2, 0, 2, "x", 3.0, "p", None, None),
         ("rule", 7, 3, 0, 3, None, None, None, None, None),
         ("snapshot", 7, 4, None, None, None, None, None, 3, -1.0)], U.LOG_SCHEMA)
    lines = [r.line for r in U.user_report_lines(log).orderBy("clock_ms").collect()]
    assert lines == [
        "event userId=7 eventType= view value=2.50 valuesCount=2 currentSum=10.13 timestamp=t z",
        "ignored_event userId=7 eventType=x value=3.00 reason=blocked timestamp=p",
        "rule blockedUser=7 action=blocked_forever",
        "userId=7 valuesCount=3 currentSum=-1.00"]


def test_replay_stream_equals_batch_with_rules_in_later_batches(spark, small_dir):
    ev = spark.read.parquet(os.path.join(small_dir, "value_messages.parquet"))
    ru = spark.read.parquet(os.path.join(small_dir, "rule_messages.parquet"))
    decoded, rules_decoded = value_event_strict_decode(ev), rule_strict_decode(ru)
    blocks = U.blocklist(rules_decoded)
    accepted = U.accepted_events(decoded, blocks)
    expected = U.user_log_union(U.ttl_running_totals(accepted, keep=("event_type", "payload_time")),
                                U.ignored_events(decoded, blocks), rules_decoded, U.user_snapshots(accepted, blocks))
    base = scratch_path(spark, "test-totals-stream")
    ordered = ev.orderBy("timestamp", "partition", "offset").collect()
    for a, b in [(0, 100), (100, 101), (101, 400), (400, len(ordered))]:
        topics.publish(spark.createDataFrame(ordered[a:b], ev.schema).coalesce(1), f"{base}/values")
    topics.publish(ru.coalesce(1), f"{base}/rules")
    query = ST.start_user_totals_replay(spark, topics.stream_topic(spark, f"{base}/values", 1),
                                        topics.stream_topic(spark, f"{base}/rules", 1),
                                        f"{base}/out", f"{base}/ckpt")
    run_to_end(query)
    ST.finish_user_totals(spark, f"{base}/out", f"{base}/ckpt")
    got = ST.read_log(spark, f"{base}/out")
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_snapshot_plan_keeps_python_to_segments(spark, small_dir):
    ev = spark.read.parquet(os.path.join(small_dir, "value_messages.parquet"))
    accepted = value_event_strict_decode(ev)
    plan = U.ttl_running_totals(accepted)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_totals_cost_the_same_however_many_values_are_live(spark):
    """Frames start at the bucket and only grow, so no value is added again for each later event."""
    events = spark.range(20).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"), (F.col("id") * 900).alias("clock_ms"), F.lit(7).alias("user_id"),
        F.when(F.col("id") == 2, float("inf")).otherwise(F.col("id") + 0.5).alias("value"))
    ranges = spark.createDataFrame([(7, 5_000, 15_000, None)], U._RANGES)
    for totals, clock in (U.ttl_running_totals(events), "clock_ms"), (U.totals_at_ticks(ranges, events), "tick_ms"):
        assert "RangeFrame" not in totals._jdf.queryExecution().optimizedPlan().toString()
        for r in totals.collect():
            live = [float("inf") if k == 2 else k + 0.5 for k in range(20)
                    if r[clock] - 10_000 < 900 * k and (900 * k < r[clock] or clock == "clock_ms" and 900 * k == r[clock])]
            assert (r.values_count, r.current_sum) == (len(live), sum(live))
