"""Jobs that run on: live totals with real timers, idle topics, other streams and the command line."""

import os
import time

from pyspark import TaskContext
from pyspark.sql import functions as F

from builders import envelopes, value_event
from riverbed import __main__ as command_line
from riverbed.operators import totals as U
from riverbed.plans import ingest, jobs, retail
from riverbed.session import scratch_path
from riverbed.sources import topics
from riverbed.streaming import console
from riverbed.streaming import totals as ST
from riverbed.streaming.ingest import run_to_end


def test_live_totals_see_snapshots_expired_values_and_blocks(spark):
    base = scratch_path(spark, "live-feed")
    send = lambda topic, message: topics.publish(envelopes(spark, [message]).coalesce(1), f"{base}/{topic}")
    send("values", value_event(1, 2.5))
    send("values", value_event(2, 4.0))
    send("rules", {"blockedUser": 9})
    query = ST.start_user_totals_live(
        spark, topics.stream_topic(spark, f"{base}/values"), topics.stream_topic(spark, f"{base}/rules"), f"{base}/out",
        f"{base}/checkpoint", U.TotalsRules(ttl_ms=15_000, interval_ms=1_000))

    def wait_for(kind, user, condition="true"):
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline:
            assert query.isActive, query.exception()
            if query.recentProgress:
                found = spark.read.schema(ST.LIVE_SCHEMA).parquet(f"{base}/out").where(
                    (F.col("kind") == kind) & (F.col("user_id") == user)).where(condition).collect()
                if found:
                    return found
            time.sleep(0.5)
        raise AssertionError(f"no {kind} of user {user}")

    try:
        arrived = wait_for("event", 1)[0]
        seen = wait_for("snapshot", 1)[0]
        assert (seen.values_count, seen.current_sum) == (1, 2.5) and seen.clock_ms > arrived.clock_ms
        send("rules", {"blockedUser": 2})
        blocked_at = wait_for("rule", 2)[0].clock_ms
        send("values", value_event(2, 1.0))
        wait_for("ignored", 2)
        time.sleep(max(0.0, arrived.clock_ms / 1000 + 16 - time.time()))
        send("values", value_event(1, 3.0))
        again = wait_for("event", 1, "value = 3.0")[0]
        assert (again.values_count, again.current_sum) == (1, 3.0)
    finally:
        query.stop()
    log = spark.read.schema(ST.LIVE_SCHEMA).parquet(f"{base}/out")
    assert log.where(f"kind = 'snapshot' AND user_id = 2 AND clock_ms > {blocked_at}").isEmpty()


def test_an_idle_rule_topic_holds_nothing_back(spark):
    def released(idle_after_ms):
        base = scratch_path(spark, "idle-rules")
        topics.publish(envelopes(spark, [value_event(1, 1.0)] * 3, clocks=[1_000, 50_000, 100_000]), f"{base}/values")
        topics.publish(envelopes(spark, [{"blockedUser": 9}], clocks=[500]), f"{base}/rules")
        run_to_end(ST.start_user_totals_replay(spark, topics.stream_topic(spark, f"{base}/values"), topics.stream_topic(spark, f"{base}/rules"),
                                               f"{base}/out", f"{base}/checkpoint", idle_after_ms=idle_after_ms))
        return {r.clock_ms for r in ST.read_log(spark, f"{base}/out").where("kind = 'event'").collect()}

    assert released(None) == set()
    assert released(60_000) == {1_000, 50_000}


def test_jobs_take_streams_from_elsewhere(spark):
    """Messages that arrive as lines of text files instead of envelope files."""
    base = scratch_path(spark, "text-topic")
    spark.createDataFrame([('{"invoice_no": 1.50, "description": "  a b "}',), ("broken",)], "value string").coalesce(1).write.text(f"{base}/lines")
    lines = spark.readStream.text(f"{base}/lines")
    stream = topics.to_envelopes(lines, "lines", F.lit(None), F.col("value"), offset=F.lit(0))
    landed = ingest.ingest_json(spark, stream, f"{base}/out", f"{base}/checkpoint", description_fn=ingest.register_space_trim(spark))
    assert [(r.invoice_no, r.description) for r in landed.collect()] == [("1.50", "a b")]


def test_ingest_with_a_function_changes_only_spaces_at_the_ends(spark, odd_dir):
    landed = ingest.retail_json_ingest_with_function(spark, odd_dir)
    plain = retail.retail_json_lenient_decode(spark, odd_dir).drop("partition", "offset")
    want = plain.withColumn("description", F.regexp_replace("description", r"^\x20+|\x20+\z", ""))
    assert landed.exceptAll(want).isEmpty() and want.exceptAll(landed).isEmpty()


def test_kafka_options_name_the_consumer_group():
    options = topics.kafka_options("broker:9092", "lines", "ingest", 1000)
    assert options["kafka.group.id"] == "ingest" and options["startingOffsets"] == "earliest"
    assert "kafka.group.id" not in topics.kafka_options("broker:9092", "lines")


def test_command_line_runs_a_job(spark, small_dir):
    base = scratch_path(spark, "command-line")
    command_line.main(["window-counts", "--topic", ingest.table_as_topic(small_dir, "activity_messages"),
                       "--output", f"{base}/out", "--checkpoint", f"{base}/checkpoint"])
    assert spark.read.parquet(f"{base}/out").count() == jobs.activity_window_report(spark, small_dir).count()


def test_lines_are_printed_by_the_tasks(spark, tmp_path):
    def show(line):
        assert TaskContext.get() is not None
        with open(tmp_path / f"{os.getpid()}-{line[:6]}", "w") as printed:
            printed.write(line)

    console.print_lines(spark.range(3).select(F.format_string("line %d of the report", "id").alias("line")), show)
    assert {f.read_text() for f in tmp_path.iterdir()} == {f"line {k} of the report" for k in range(3)}
