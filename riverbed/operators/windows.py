"""Tumbling event-time window counts with a bounded-disorder watermark and allowed lateness.

Batch form of a streaming window count, exact per record.  With window size ``S``, disorder bound
``B`` and allowed lateness ``L`` (all in milliseconds):

* an event at ``t`` belongs to ``[start, end)`` with ``start = t - pmod(t, S)``;
* the watermark an event meets is ``max(event_ms of earlier arrivals) - B - 1`` (none for the
  first arrival); arrival order is ``(timestamp, partition, offset)``;
* the event is on time when ``wm < end - 1``, late when ``end - 1 <= wm < end - 1 + L`` and
  dropped otherwise;
* a window with on-time events fires once, at the first arrival whose watermark after it reaches
  ``end - 1``, with its on-time count; every late event fires its window again with the
  cumulative count; nothing is retracted, so the last firing is the answer.

The running maximum over the global arrival order is an ``ordered_scan`` over arrival-time
buckets.  On-time firings take, per window, the smallest watermark reaching its end, found by a
scan over watermark groups and windows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.timefmt import epoch_ms_to_iso, epoch_ms_to_timestamp, watermark_label
from riverbed.operators.scan import Running, ordered_scan


@dataclass(frozen=True)
class WindowRules:
    """Window size, disorder bound and allowed lateness in ms; ``bucket_ms`` sizes the arrival
    buckets of the running watermark (a bucket should fit in one task), and ``scan_levels`` > 1
    makes the prefix over those buckets hierarchical for inputs spanning very many buckets."""

    size_ms: int = 60_000
    bound_ms: int = 10_000
    lateness_ms: int = 120_000
    bucket_ms: int = 1_000
    scan_levels: int = 1


DEFAULT_RULES = WindowRules()


def window_start_ms(event_ms: Column, size_ms: int) -> Column:
    """Start of the tumbling window holding ``event_ms`` (also before 1970)."""
    return event_ms - F.pmod(event_ms, F.lit(size_ms))


def arrival_bucket(ts: Column, bucket_ms: int) -> Column:
    """Arrival-time bucket, monotone in arrival order."""
    return F.floor(F.call_function("unix_micros", ts.cast("timestamp")) / F.lit(bucket_ms * 1000)).cast("long")


def arrival_order() -> list[Column]:
    """Arrival order of messages: (timestamp, partition, offset)."""
    return [F.col("timestamp"), F.col("partition"), F.col("offset")]


def watermark_trace(decoded: DataFrame, rules: WindowRules = DEFAULT_RULES) -> DataFrame:
    """Add ``arrival_rank``, ``watermark_before`` and ``watermark_after`` to decoded events.

    ``decoded`` needs ``timestamp, partition, offset, event_ms`` (see
    ``activity_strict_decode(keep_timestamp=True)``); other columns are kept.
    """
    scanned = ordered_scan(
        decoded, keys=[], order=arrival_order(), bucket=arrival_bucket(F.col("timestamp"), rules.bucket_ms),
        aggs=[Running("arrival_rank", "count", F.lit(1)),
              Running("__max_before", "max", F.col("event_ms"), inclusive=False),
              Running("__max_after", "max", F.col("event_ms"))],
        levels=rules.scan_levels)
    lag = rules.bound_ms + 1
    return (scanned
            .withColumn("watermark_before", (F.col("__max_before") - lag).cast("long"))
            .withColumn("watermark_after", (F.col("__max_after") - lag).cast("long"))
            .drop("__max_before", "__max_after"))


def common_watermark_trace(decoded: DataFrame, rules: WindowRules = DEFAULT_RULES) -> DataFrame:
    """``watermark_trace`` for a topic whose partitions carry a watermark each: an event meets the
    smallest of them, and none until every partition has delivered an event.

    ``decoded`` also needs ``topic``.  ``partition`` becomes the partition's place in the order of
    topics and partitions.  There is one running maximum for each partition, whose number is set
    by the topic and not by the data; only their list goes to the driver.
    """
    sources = sorted((r.topic, r.partition) for r in decoded.select("topic", "partition").distinct().collect()) or [("", 0)]
    known = F.array(*[F.struct(F.lit(t).alias("topic"), F.lit(p).cast("int").alias("partition")) for t, p in sources])
    placed = decoded.withColumn("partition", F.array_position(known, F.struct("topic", "partition")).cast("int"))
    own = [F.when(F.col("partition") == k, F.col("event_ms")) for k in range(1, len(sources) + 1)]
    scanned = ordered_scan(
        placed, keys=[], order=arrival_order(), bucket=arrival_bucket(F.col("timestamp"), rules.bucket_ms),
        aggs=[Running("arrival_rank", "count", F.lit(1)),
              *[Running(f"__before{k}", "max", value, inclusive=False) for k, value in enumerate(own)],
              *[Running(f"__after{k}", "max", value) for k, value in enumerate(own)]],
        levels=rules.scan_levels)

    def smallest(name: str) -> Column:
        reached = F.array(*[F.col(f"{name}{k}") for k in range(len(own))])
        return F.when(F.forall(reached, lambda ms: ms.isNotNull()), F.array_min(reached) - (rules.bound_ms + 1)).cast("long")

    return scanned.select(*decoded.columns, "arrival_rank", smallest("__before").alias("watermark_before"),
                          smallest("__after").alias("watermark_after"))


def lateness_classes(trace: DataFrame, rules: WindowRules = DEFAULT_RULES) -> DataFrame:
    """Add ``window_start_ms``, ``window_end_ms``, ``watermark_ms`` and ``class``
    ('on_time', 'late', 'dropped') to a watermark trace."""
    start = window_start_ms(F.col("event_ms"), rules.size_ms)
    end = start + rules.size_ms
    wm = F.col("watermark_before")
    cls = (F.when(wm.isNull() | (wm < end - 1), F.lit("on_time"))
           .when(wm < end - 1 + rules.lateness_ms, F.lit("late"))
           .otherwise(F.lit("dropped")))
    return (trace.withColumn("window_start_ms", start.cast("long"))
            .withColumn("window_end_ms", end.cast("long"))
            .withColumn("watermark_ms", wm)
            .withColumn("class", cls))


def _window_index(start_ms: Column, size_ms: int) -> Column:
    return F.floor(start_ms / F.lit(size_ms)).cast("long")


def _last_reached_index(wm: Column, size_ms: int) -> Column:
    """Index of the latest window whose ``end - 1`` is at or below watermark ``wm``."""
    return F.floor((wm - F.lit(size_ms - 1)) / F.lit(size_ms)).cast("long")


def fire_on_time(candidates: DataFrame, arrivals: DataFrame, rules: WindowRules = DEFAULT_RULES) -> DataFrame:
    """On-time firings of ``candidates`` (``window_start_ms, on_time_count``) caused by
    ``arrivals`` (``watermark_after``).  Returns ``window_start_ms, on_time_count,
    fire_watermark_ms``; windows the watermark never reaches stay unfired.

    A window fires at the first watermark at or past its ``end - 1``; watermarks never fall, so
    that is the smallest watermark value reaching it.  Watermark values are grouped by the last
    window index they reach (a partial aggregate), and each candidate takes the smallest group at
    or after its own index by a descending scan over groups and candidates only.  The work is
    bounded by the number of windows and watermark groups, so an event time far in the future
    costs one group, not a range of windows.
    """
    size = rules.size_ms
    groups = (arrivals.where("watermark_after IS NOT NULL").groupBy(_last_reached_index(F.col("watermark_after"), size).alias("__idx"))
              .agg(F.min("watermark_after").alias("__wm"))
              .select("__idx", F.lit(0).alias("__kind"), "__wm",
                      F.lit(None).cast("long").alias("window_start_ms"),
                      F.lit(None).cast("long").alias("on_time_count")))
    cand = candidates.select(_window_index(F.col("window_start_ms"), size).alias("__idx"), F.lit(1).alias("__kind"),
                             F.lit(None).cast("long").alias("__wm"), "window_start_ms",
                             F.col("on_time_count").cast("long").alias("on_time_count"))
    merged = groups.unionByName(cand)
    scanned = ordered_scan(
        merged, keys=[], order=[F.col("__idx").desc(), F.col("__kind")],
        bucket=-F.floor(F.col("__idx") / F.lit(1440)).cast("long"),
        aggs=[Running("__neg_wm", "max", -F.col("__wm"))])
    return (scanned.filter((F.col("__kind") == 1) & F.col("__neg_wm").isNotNull())
            .select("window_start_ms", "on_time_count", (-F.col("__neg_wm")).alias("fire_watermark_ms")))


def on_time_counts(classes: DataFrame) -> DataFrame:
    """``window_start_ms, on_time_count`` of windows holding on-time events."""
    return (classes.filter(F.col("class") == "on_time")
            .groupBy("window_start_ms").agg(F.count(F.lit(1)).alias("on_time_count")))


def on_time_firings(classes: DataFrame, rules: WindowRules = DEFAULT_RULES) -> DataFrame:
    """One row per window with on-time events that fires on time:
    ``window_start_ms, on_time_count, fire_watermark_ms``."""
    return fire_on_time(on_time_counts(classes), classes, rules)


def late_firings(classes: DataFrame, rules: WindowRules = DEFAULT_RULES) -> DataFrame:
    """One row per late event: ``window_start_ms, firing_no, watermark_ms`` (its watermark after),
    numbered 1, 2, ... per window in arrival order."""
    late = classes.filter(F.col("class") == "late").select(
        "window_start_ms", "timestamp", "partition", "offset", "watermark_after")
    return number_late(late, rules)


def number_late(late: DataFrame, rules: WindowRules = DEFAULT_RULES) -> DataFrame:
    """Number late events 1, 2, ... per window in arrival order."""
    numbered = ordered_scan(
        late, keys=["window_start_ms"], order=arrival_order(),
        bucket=arrival_bucket(F.col("timestamp"), rules.bucket_ms),
        aggs=[Running("firing_no", "count", F.lit(1))])
    return numbered.select("window_start_ms", F.col("firing_no").cast("int").alias("firing_no"),
                           F.col("watermark_after").alias("watermark_ms"))


def window_firings(classes: DataFrame, rules: WindowRules = DEFAULT_RULES) -> DataFrame:
    """The firing log: ``window_start, window_end, firing_no, kind, count, watermark_ms``."""
    counts = on_time_counts(classes)
    on_time = fire_on_time(counts, classes, rules)
    late = late_firings(classes, rules).join(counts, "window_start_ms", "left")
    first = on_time.select(
        "window_start_ms", F.lit(0).alias("firing_no"), F.lit("on_time").alias("kind"),
        F.col("on_time_count").alias("count"), F.col("fire_watermark_ms").alias("watermark_ms"))
    again = late.select(
        "window_start_ms", "firing_no", F.lit("late").alias("kind"),
        (F.coalesce(F.col("on_time_count"), F.lit(0)) + F.col("firing_no")).alias("count"),
        "watermark_ms")
    return firing_log(first.unionByName(again), rules)


def firing_log(log: DataFrame, rules: WindowRules = DEFAULT_RULES) -> DataFrame:
    """Shape ``window_start_ms, firing_no, kind, count, watermark_ms`` rows as the firing log."""
    return log.select(
        epoch_ms_to_timestamp(F.col("window_start_ms")).alias("window_start"),
        epoch_ms_to_timestamp(F.col("window_start_ms") + rules.size_ms).alias("window_end"),
        F.col("firing_no").cast("int").alias("firing_no"), "kind",
        F.col("count").cast("long").alias("count"), F.col("watermark_ms").cast("long").alias("watermark_ms"))


def _class_counts(classes: DataFrame, keys: list[str]) -> DataFrame:
    return classes.groupBy(*keys).agg(
        F.count(F.when(F.col("class") == "on_time", 1)).alias("on_time_events"),
        F.count(F.when(F.col("class") == "late", 1)).alias("late_events"),
        F.count(F.when(F.col("class") == "dropped", 1)).alias("dropped_events"))


def final_watermark(classes: DataFrame, rules: WindowRules = DEFAULT_RULES) -> DataFrame:
    """One row: the watermark after the last decoded arrival (max event time - B - 1)."""
    return classes.agg((F.max("event_ms") - (rules.bound_ms + 1)).cast("long").alias("final_watermark_ms"))


def window_final_counts(classes: DataFrame, rules: WindowRules = DEFAULT_RULES) -> DataFrame:
    """Per window with any decoded event: class counts, whether it fired and its last count."""
    counts = _class_counts(classes, ["window_start_ms"])
    fired_on_time = on_time_firings(classes, rules).select("window_start_ms", F.lit(True).alias("__fired"))
    joined = counts.join(fired_on_time, "window_start_ms", "left")
    fired = (F.col("late_events") > 0) | F.coalesce(F.col("__fired"), F.lit(False))
    return joined.select(
        epoch_ms_to_timestamp(F.col("window_start_ms")).alias("window_start"),
        epoch_ms_to_timestamp(F.col("window_start_ms") + rules.size_ms).alias("window_end"),
        "on_time_events", "late_events", "dropped_events", fired.alias("fired"),
        F.when(fired, F.col("on_time_events") + F.col("late_events")).cast("long").alias("last_count"))


def open_windows(classes: DataFrame, rules: WindowRules = DEFAULT_RULES) -> DataFrame:
    """Windows holding on-time events that never fired on time when the input ends."""
    counts = (classes.filter(F.col("class") == "on_time")
              .groupBy("window_start_ms").agg(F.count(F.lit(1)).alias("pending_count")))
    final = final_watermark(classes, rules)
    return (counts.crossJoin(F.broadcast(final))
            .filter(F.col("window_start_ms") + rules.size_ms - 1 > F.col("final_watermark_ms"))
            .select(epoch_ms_to_timestamp(F.col("window_start_ms")).alias("window_start"),
                    epoch_ms_to_timestamp(F.col("window_start_ms") + rules.size_ms).alias("window_end"),
                    "pending_count", "final_watermark_ms"))


def dropped_late_events(classes: DataFrame) -> DataFrame:
    """Decoded events past the allowed lateness, which no window counts."""
    return classes.filter(F.col("class") == "dropped").select(
        "partition", "offset", "event_id", "user_id", "event_type", "event_ms",
        epoch_ms_to_timestamp(F.col("window_start_ms")).alias("window_start"), "watermark_ms")


def window_counts_by_user(classes: DataFrame, rules: WindowRules = DEFAULT_RULES) -> DataFrame:
    """Windows keyed by user under the global watermark: on-time and late counts, whether the
    window fired, and its final count."""
    counts = (_class_counts(classes, ["user_id", "window_start_ms"])
              .filter((F.col("on_time_events") + F.col("late_events")) > 0))
    final = final_watermark(classes, rules)
    fired = ((F.col("late_events") > 0)
             | (F.col("final_watermark_ms") >= F.col("window_start_ms") + rules.size_ms - 1))
    return counts.crossJoin(F.broadcast(final)).select(
        "user_id",
        epoch_ms_to_timestamp(F.col("window_start_ms")).alias("window_start"),
        epoch_ms_to_timestamp(F.col("window_start_ms") + rules.size_ms).alias("window_end"),
        "on_time_events", "late_events", F.coalesce(fired, F.lit(False)).alias("fired"),
        F.when(fired, F.col("on_time_events") + F.col("late_events")).cast("long").alias("final_count"))


def window_message_counts(decoded: DataFrame, size_ms: int = 60_000) -> DataFrame:
    """Decoded messages per tumbling event-time window, the table taken as complete."""
    start = window_start_ms(F.col("event_ms"), size_ms)
    return (decoded.groupBy(start.alias("window_start_ms")).agg(F.count(F.lit(1)).alias("messages"))
            .select(epoch_ms_to_timestamp(F.col("window_start_ms")).alias("window_start"),
                    epoch_ms_to_timestamp(F.col("window_start_ms") + size_ms).alias("window_end"),
                    "messages"))


def window_report_lines(firings: DataFrame) -> DataFrame:
    """Each firing as its report line: ``window_start, firing_no, line``."""
    start_ms = F.call_function("unix_millis", F.col("window_start"))
    end_ms = F.call_function("unix_millis", F.col("window_end"))
    line = F.concat(
        F.lit("window_start="), epoch_ms_to_iso(start_ms),
        F.lit(" window_end="), epoch_ms_to_iso(end_ms),
        F.lit(" total_messages="), F.col("count").cast("string"),
        F.lit(" watermark="), watermark_label(F.col("watermark_ms")))
    return firings.select("window_start", "firing_no", line.alias("line"))


def late_event_delay_profile(classes: DataFrame, bucket_ms: int = 10_000) -> DataFrame:
    """How far behind their window's end the late and dropped events arrived.

    ``behind_ms`` is the watermark the event met minus its window's ``end - 1``: 0 up to ``L`` is
    late, ``L`` and more is dropped.  One row per class and ``bucket_ms`` bucket of that delay:
    ``class, behind_from_ms, behind_to_ms, events``, to tune the disorder bound and the lateness.
    """
    behind = F.col("watermark_ms") - (F.col("window_end_ms") - 1)
    low = (F.floor(behind / F.lit(bucket_ms)) * bucket_ms).cast("long")
    return (classes.filter(F.col("class") != "on_time")
            .groupBy("class", low.alias("behind_from_ms")).agg(F.count(F.lit(1)).alias("events"))
            .select("class", "behind_from_ms", (F.col("behind_from_ms") + bucket_ms).alias("behind_to_ms"), "events"))
