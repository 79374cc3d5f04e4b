"""Draining a stream either reads everything or fails."""

import itertools
import time

import pytest
from pyspark.sql import functions as F

from riverbed.operators import totals as U
from riverbed.plans import ingest, jobs, retail, totals
from riverbed.session import scratch_path
from riverbed.sources import topics
from riverbed.streaming import totals as ST
from riverbed.streaming.ingest import guard_checkpoint, run_to_end
from riverbed.streaming.state import write_once
from builders import envelopes, value_event


def test_a_drain_that_runs_out_of_time_fails(spark):
    base = scratch_path(spark, "short-drain")
    for k in range(20):
        envelopes(spark, [f"{k}"]).write.mode("append").parquet(f"{base}/topic")
    stream = topics.stream_topic(spark, f"{base}/topic", 1)
    start = lambda: (stream.writeStream.format("parquet").option("checkpointLocation", f"{base}/checkpoint")
                     .option("path", f"{base}/output").trigger(availableNow=True).start())
    with pytest.raises(TimeoutError):
        run_to_end(start(), timeout_s=0.01)
    guard_checkpoint(spark, f"{base}/checkpoint", f"{base}/output")
    run_to_end(start())
    assert spark.read.parquet(f"{base}/output").count() == 20


def test_live_totals_wait_for_the_whole_backlog(spark, small_dir, monkeypatch):
    with pytest.raises(TimeoutError):
        jobs.stream_user_totals_live(spark, small_dir, run_s=0.1, timeout_s=0.01)
    slow_clock = itertools.count(0, 400)
    with monkeypatch.context() as patched:
        patched.setattr(time, "time", lambda: float(next(slow_clock)))
        live = jobs.stream_user_totals_live(spark, small_dir, run_s=0.1)
    messages = totals.value_event_strict_decode(spark, small_dir).count() + totals.rule_strict_decode(spark, small_dir).count()
    assert live.where("kind <> 'snapshot'").count() == messages


def test_blocked_users_without_events_have_an_outcome(spark):
    events = spark.createDataFrame([], "user_id int, value double")
    blocks = spark.createDataFrame([(7, 1000, 2)], "user_id int, blocked_at_ms long, rule_count long")
    row = U.user_event_outcomes(events, events, blocks).first()
    assert (row.user_id, row.accepted_events, row.ignored_events, row.accepted_sum, row.rule_count) == (7, 0, 0, 0.0, 2)


def test_user_totals_resume_after_they_were_finished(spark):
    base = scratch_path(spark, "finish-and-resume")
    log = lambda: {(r.kind, r.clock_ms, r.values_count) for r in ST.read_log(spark, f"{base}/out").collect()}

    def run(clocks, first_offset):
        values = envelopes(spark, [value_event(1, 2.5) for _ in clocks], clocks=clocks)
        topics.publish(values.withColumn("offset", F.col("offset") + first_offset), f"{base}/values")
        query = ST.start_user_totals_replay(spark, topics.stream_topic(spark, f"{base}/values"),
                                            topics.stream_topic(spark, f"{base}/rules"), f"{base}/out", f"{base}/ckpt")
        run_to_end(query)
        ST.finish_user_totals(spark, f"{base}/out", f"{base}/ckpt")

    topics.publish(envelopes(spark, [{"blockedUser": 9}], clocks=[1_000]), f"{base}/rules")
    run([1_000, 2_000], 0)
    assert {("event", 1_000, 1), ("event", 2_000, 2), ("snapshot", 6_000, 2)} <= log()
    run([3_000, 4_000, 5_000], 2)
    assert {r for r in log() if r[0] == "event"} == {("event", 1_000 * k, k) for k in range(1, 6)}
    assert ("snapshot", 6_000, 5) in log() and ("snapshot", 6_000, 2) not in log()


def test_a_partly_written_batch_is_written_anew(spark):
    path = f"{scratch_path(spark, 'partial')}/batch=0"
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    assert write_once(spark, spark.range(5), path)
    assert not write_once(spark, spark.range(5), path)
    assert spark.read.parquet(path.rsplit("/", 1)[0]).count() == 5


def test_sql_insert_leaves_only_the_folder(spark, small_dir):
    tables = lambda: {t.name for t in spark.catalog.listTables()}
    before = tables()
    rows = ingest.retail_sql_insert_select(spark, small_dir)
    assert tables() == before
    expected = retail.retail_json_lenient_decode(spark, small_dir).drop("partition", "offset")
    assert rows.columns == expected.columns
    assert rows.exceptAll(expected).isEmpty() and expected.exceptAll(rows).isEmpty()
