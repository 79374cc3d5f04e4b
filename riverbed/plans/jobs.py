"""Whole streaming jobs, each run until its input is exhausted.

``run_window_job`` and ``run_user_totals_job`` take any streams of envelopes: Kafka topics
(``riverbed.sources.topics.stream_kafka``), topic folders (``stream_topic``) or others.

Each other function takes ``(spark, data_dir)``, runs the job on the envelope tables of ``data_dir``
read as topic streams from their earliest message, and returns what the job produced.  Outputs
and checkpoints live in fresh folders under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbed.operators import totals as U
from riverbed.operators import windows as W
from riverbed.plans.ingest import table_as_stream
from riverbed.session import scratch_path
from riverbed.streaming import totals as ST
from riverbed.streaming import windows as SW
from riverbed.streaming.ingest import run_to_end, wait_for_backlog


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def run_window_job(spark: SparkSession, activity: DataFrame, output: str, checkpoint: str, print_lines: bool = True,
                   rules: W.WindowRules = W.DEFAULT_RULES, timeout_s: float | None = None) -> DataFrame:
    """Window-count job: read the activity topic, decode strictly, stamp event time, count
    tumbling windows with watermark and allowed lateness, print each firing line; returns the
    firing log written so far."""
    query = SW.start_window_stream(spark, activity, output, checkpoint, rules, print_lines=print_lines,
                                   query_name=None)
    run_to_end(query, timeout_s)
    return SW.read_firings(spark, output)


def run_user_totals_job(spark: SparkSession, values: DataFrame, block_rules: DataFrame, output: str, checkpoint: str,
                        print_lines: bool = True,
                        rules: U.TotalsRules = U.DEFAULT_RULES, timeout_s: float | None = None) -> DataFrame:
    """User-totals job on the message clock: read both topics, block users live, keep expiring
    totals, emit snapshots, print every line; returns the merged log."""
    query = ST.start_user_totals_replay(spark, values, block_rules, output, checkpoint, rules,
                                        print_lines=print_lines)
    run_to_end(query, timeout_s)
    ST.finish_user_totals(spark, output, checkpoint, rules, print_lines=print_lines)
    return ST.read_log(spark, output)


def activity_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firing lines printed by the window-count job over the activity topic."""
    output, checkpoint = _dirs(spark, "window-job")
    firings = run_window_job(spark, table_as_stream(spark, data_dir, "activity_messages"), output, checkpoint)
    return W.window_report_lines(firings)


def user_totals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines printed by the user-totals job over the value and rule topics."""
    output, checkpoint = _dirs(spark, "totals-job")
    log = run_user_totals_job(spark, table_as_stream(spark, data_dir, "value_messages"),
                              table_as_stream(spark, data_dir, "rule_messages"), output, checkpoint)
    return U.user_report_lines(log)


def stream_window_counts_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute message counts under Spark's own watermark and late-row filter."""
    output, checkpoint = _dirs(spark, "native-windows")
    stream = table_as_stream(spark, data_dir, "activity_messages")
    query = (SW.native_window_counts(stream).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", output)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.parquet(output)


def stream_user_totals_live(spark: SparkSession, data_dir: str, run_s: float = 20.0,
                            timeout_s: float | None = None) -> DataFrame:
    """User totals on the wall clock for ``run_s`` seconds after the backlog is read: values
    expire 10 s after arrival and snapshots fire on real timers.  ``timeout_s`` limits the wait
    for the backlog; if it passes, ``TimeoutError`` is raised."""
    output, checkpoint = _dirs(spark, "live-totals")
    query = ST.start_user_totals_live(
        spark, table_as_stream(spark, data_dir, "value_messages"), table_as_stream(spark, data_dir, "rule_messages"),
        output, checkpoint)
    try:
        wait_for_backlog(query, timeout_s)
        query.awaitTermination(run_s)
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise error
    return spark.read.schema(ST.LIVE_SCHEMA).parquet(output)
