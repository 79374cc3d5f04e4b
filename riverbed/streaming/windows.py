"""Streaming window firing log with per-record watermarks and allowed lateness.

Spark's own event-time aggregation samples the watermark once per micro-batch and has no allowed
lateness, so its output depends on where batches are cut (``native_window_counts`` offers it
anyway).  This job reproduces the per-record rules of ``riverbed.operators.windows`` exactly,
whatever the batch boundaries: each micro-batch is a distributed batch step seeded with the
carried state, which is

* the largest event time seen so far (the watermark), and
* per window still able to change: on-time count, late count so far, and whether it fired.

A window leaves the state once the watermark passes ``end - 1 + L``; later events for it are
dropped.  Firings of batch ``n`` are written to ``<output>/batch=<n>`` and the state to the
checkpoint folder, each written once, so a batch re-run after a failure finds its files already
committed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.operators import windows as W
from riverbed.operators.decode import activity_strict_decode
from riverbed.operators.scan import Running, ordered_scan
from riverbed.sources.topics import spread
from riverbed.streaming import console
from riverbed.streaming.ingest import guard_checkpoint
from riverbed.streaming.state import VersionedTable, write_once

STATE_SCHEMA = ("kind string, window_start_ms bigint, on_time bigint, late bigint, fired boolean, "
                "max_event_ms bigint")
FIRINGS_SCHEMA = ("window_start timestamp, window_end timestamp, firing_no int, kind string, count bigint, "
                  "watermark_ms bigint")


def window_step(spark: SparkSession, messages: DataFrame, prev: DataFrame | None,
                rules: W.WindowRules = W.DEFAULT_RULES) -> tuple[DataFrame, DataFrame, tuple[DataFrame, ...]]:
    """One micro-batch: returns (firings of the batch, new state, the batch's decoded and classified events).

    These events are persisted, since several steps read them; unpersist them after the two writes."""
    if prev is None:
        prev = spark.createDataFrame([], STATE_SCHEMA)
    lag = rules.bound_ms + 1
    decoded = activity_strict_decode(messages, keep_timestamp=True).select(
        "timestamp", "partition", "offset", "event_ms").persist(StorageLevel.MEMORY_AND_DISK)
    carried = prev.filter(F.col("kind") == "clock").agg(F.max("max_event_ms").alias("__carried"))
    scanned = ordered_scan(
        decoded, keys=[], order=W.arrival_order(), bucket=W.arrival_bucket(F.col("timestamp"), rules.bucket_ms),
        aggs=[Running("__lb", "max", F.col("event_ms"), inclusive=False),
              Running("__la", "max", F.col("event_ms"))])
    traced = (scanned.crossJoin(F.broadcast(carried))
              .withColumn("watermark_before", (F.greatest("__carried", "__lb") - lag).cast("long"))
              .withColumn("watermark_after", (F.greatest("__carried", "__la") - lag).cast("long")))
    classes = W.lateness_classes(traced, rules).persist(StorageLevel.MEMORY_AND_DISK)

    batch_counts = classes.groupBy("window_start_ms").agg(
        F.count(F.when(F.col("class") == "on_time", 1)).alias("__b_on"),
        F.count(F.when(F.col("class") == "late", 1)).alias("__b_late"))
    prev_windows = prev.filter(F.col("kind") == "window").select(
        "window_start_ms", F.col("on_time").alias("__p_on"), F.col("late").alias("__p_late"),
        F.col("fired").alias("__p_fired"))
    merged = (prev_windows.join(batch_counts, "window_start_ms", "full_outer")
              .select("window_start_ms",
                      (F.coalesce("__p_on", F.lit(0)) + F.coalesce("__b_on", F.lit(0))).alias("on_time_count"),
                      F.coalesce("__p_late", F.lit(0)).alias("__p_late"),
                      F.coalesce("__b_late", F.lit(0)).alias("__b_late"),
                      F.coalesce("__p_fired", F.lit(False)).alias("__p_fired")))

    candidates = merged.filter((F.col("on_time_count") > 0) & ~F.col("__p_fired")).select(
        "window_start_ms", "on_time_count")
    fired_now = W.fire_on_time(candidates, classes, rules)

    late = W.number_late(
        classes.filter(F.col("class") == "late").select(
            "window_start_ms", "timestamp", "partition", "offset", "watermark_after"), rules)
    late = late.join(merged.select("window_start_ms", "on_time_count", "__p_late"), "window_start_ms")
    firings = W.firing_log(
        fired_now.select("window_start_ms", F.lit(0).alias("firing_no"), F.lit("on_time").alias("kind"),
                         F.col("on_time_count").alias("count"), F.col("fire_watermark_ms").alias("watermark_ms"))
        .unionByName(late.select(
            "window_start_ms", (F.col("firing_no") + F.col("__p_late")).alias("firing_no"),
            F.lit("late").alias("kind"),
            (F.col("on_time_count") + F.col("__p_late") + F.col("firing_no")).alias("count"),
            "watermark_ms")), rules)

    new_max = (classes.agg(F.max("event_ms").alias("__m")).crossJoin(carried)
               .select(F.greatest("__m", "__carried").alias("max_event_ms")))
    clock_row = new_max.select(F.lit("clock").alias("kind"), F.lit(None).cast("long").alias("window_start_ms"),
                               F.lit(None).cast("long").alias("on_time"), F.lit(None).cast("long").alias("late"),
                               F.lit(None).cast("boolean").alias("fired"), "max_event_ms")
    windows = (merged.join(fired_now.select("window_start_ms", F.lit(True).alias("__now")), "window_start_ms", "left")
               .crossJoin(F.broadcast(new_max))
               .filter(F.col("max_event_ms").isNull()
                       | (F.col("max_event_ms") - lag < F.col("window_start_ms") + rules.size_ms - 1 + rules.lateness_ms))
               .select(F.lit("window").alias("kind"), "window_start_ms", F.col("on_time_count").alias("on_time"),
                       (F.col("__p_late") + F.col("__b_late")).alias("late"),
                       (F.col("__p_fired") | F.coalesce("__now", F.lit(False))).alias("fired"),
                       F.lit(None).cast("long").alias("max_event_ms")))
    return firings, clock_row.unionByName(windows), (classes, decoded)


def read_firings(spark: SparkSession, output: str) -> DataFrame:
    """Every firing emitted so far into ``output``."""
    from riverbed.sources import fs
    if not fs.exists(spark, output):
        return spark.createDataFrame([], FIRINGS_SCHEMA)
    return spark.read.parquet(output).select(*[c.split()[0] for c in FIRINGS_SCHEMA.split(", ")])


def start_window_stream(spark: SparkSession, messages: DataFrame, output: str, checkpoint: str,
                        rules: W.WindowRules = W.DEFAULT_RULES, available_now: bool = True,
                        processing_time: str | None = None, print_lines: bool = False,
                        query_name: str | None = None) -> StreamingQuery:
    """Run the firing log over a stream of activity envelopes in arrival order.

    Firings are appended to ``output`` as they happen; ``print_lines`` also prints each firing's
    report line, untruncated, in the tasks that have them.
    """
    guard_checkpoint(spark, checkpoint, output)
    state = VersionedTable(spark, f"{checkpoint.rstrip('/')}/window-state")

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch)
        version = state.latest_before(batch_id)
        prev = state.read(version) if version is not None else None
        firings, new_state, shared = window_step(spark, batch, prev, rules)
        path = f"{output.rstrip('/')}/batch={batch_id}"
        write_once(spark, firings, path)
        state.write(new_state, batch_id)
        for part in shared:
            part.unpersist()
        if print_lines:
            console.print_lines(W.window_report_lines(spark.read.parquet(path)))

    writer = (messages.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def native_window_counts(messages: DataFrame, size: str = "1 minute", delay: str = "10 seconds") -> DataFrame:
    """Engine-native form: decoded events counted per tumbling window under Spark's own watermark
    (sampled per micro-batch) and late-row filter; no allowed lateness."""
    decoded = activity_strict_decode(messages)
    timed = decoded.withColumn("event_time_ts", F.call_function("timestamp_millis", F.col("event_ms")))
    return (timed.withWatermark("event_time_ts", delay)
            .groupBy(F.window("event_time_ts", size).alias("window"))
            .agg(F.count(F.lit(1)).alias("messages"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "messages"))
