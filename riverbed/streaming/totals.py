"""Streaming user totals: live blocklist, expiring per-user values and periodic snapshots.

Two modes:

* **replay** (``start_user_totals_replay``): driven by the message clock, so the union of all
  emitted rows equals the batch ``user_log_union`` whatever the micro-batch split.  Both topics
  are read as one stream; within each topic messages arrive in clock order, so every future
  message is at or after ``frontier = min(largest clock seen per topic partition)``.  A micro-batch therefore
  releases exactly the work strictly before the frontier and carries the rest (held messages,
  live values, blocked flags with no expiry, the pending snapshots) in a state table.
  ``finish_user_totals`` releases what is left once the inputs are exhausted.
* **live** (``start_user_totals_live``): the wall clock of the original job, with list state that
  expires 10 s after each write and processing-time timers for snapshots.

In replay, each micro-batch runs the operators of the batch form on new messages and carried
state, so a user with a large share of the events is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.exactsum import ExactSum
from riverbed.operators import totals as U
from riverbed.operators.decode import rule_strict_decode, value_event_strict_decode
from riverbed.sources.topics import spread
from riverbed.streaming import console
from riverbed.streaming.ingest import guard_checkpoint
from riverbed.streaming.state import VersionedTable, write_once

# What a run carries from one micro-batch to the next.  ``item`` is 'held_event' or 'held_rule' for a
# message that isn't due yet, 'value' for a live value, 'blocked' for a block and 'tick' for a
# snapshot that a user waits for.
EVENT_FIELDS = "partition int, offset long, clock_ms long, user_id int, event_type string, value double, payload_time string"
RULE_FIELDS = "partition int, offset long, clock_ms long, blocked_user int"
LOG_COLUMNS = ["kind", "user_id", "clock_ms", "partition", "offset", "event_type", "value", "payload_time",
               "values_count", "current_sum"]
EVENT_NAMES = [f.split()[0] for f in EVENT_FIELDS.split(", ")]
CLOCK_SCHEMA = "source string, partition int, max_clock bigint"
EVENTS, RULES = "events", "rules"


def _exact_sum(values) -> float:
    return float(sum((Decimal(repr(float(v))) for v in values), Decimal(0)))


@dataclass(frozen=True)
class Step:
    """What a micro-batch releases, ``log``, and what it hands on, ``state``.  ``close`` frees what
    both share once they are written."""

    log: DataFrame
    state: DataFrame
    shared: tuple[DataFrame, ...]

    def close(self) -> None:
        for part in self.shared:
            part.unpersist()


def totals_step(events: DataFrame, rules: DataFrame, state: DataFrame | None, frontier: int,
                rules_cfg: U.TotalsRules = U.DEFAULT_RULES) -> Step:
    """Release everything before ``frontier`` from new messages and carried state.

    These are the operators of the batch form.  New events stand beside the values that are still
    live, so their frames reach back into earlier micro-batches, and they are cut by time as there:
    a user with a large share of the events is spread over many tasks.
    """
    carried = lambda rows, item, *columns: rows if state is None else rows.unionByName(
        state.where(F.col("item") == item).select(*columns), allowMissingColumns=True)
    user, clock = F.col("user_id"), F.col("clock_ms")
    events = carried(events.select(*EVENT_NAMES), "held_event", *EVENT_NAMES)
    rules = carried(rules.select("partition", "offset", "clock_ms", "blocked_user"), "held_rule", "partition", "offset", "clock_ms",
                    user.alias("blocked_user"))
    due = clock < frontier
    blocks = carried(rules.where(due).select(F.col("blocked_user").alias("user_id"), "clock_ms"), "blocked", "user_id", "clock_ms")
    blocks = blocks.groupBy("user_id").agg(F.min("clock_ms").alias("blocked_at_ms"))
    flagged = U.flag_blocked(events.where(due), blocks)
    known = carried(flagged.withColumn("carried", F.lit(False)), "value", *EVENT_NAMES, F.lit(False).alias("ignored"),
                    F.lit(True).alias("carried")).persist(StorageLevel.MEMORY_AND_DISK)
    accepted = known.where("NOT ignored")
    exact = ExactSum.of(accepted, "value")
    pending = None if state is None else state.where("item = 'tick'").select("user_id", clock.alias("pending"))
    ranges = U.tick_ranges(accepted, blocks, rules_cfg, pending, frontier).persist(StorageLevel.MEMORY_AND_DISK)
    running = U.ttl_running_totals(accepted, rules_cfg, ("event_type", "payload_time", "carried"), exact).where("NOT carried")
    log = U.user_log_union(running, U.ignored_from(known), rules.where(due), U.totals_at_ticks(ranges, accepted, rules_cfg, exact))
    live = accepted.where(clock > frontier - rules_cfg.ttl_ms).join(blocks, "user_id", "left_anti").select(*EVENT_NAMES)
    kept = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (rows.withColumn("item", F.lit(item)) for item, rows in {
        "value": live, "held_event": events.where(~due), "held_rule": rules.where(~due).withColumnRenamed("blocked_user", "user_id"),
        "blocked": blocks.withColumnRenamed("blocked_at_ms", "clock_ms"),
        "tick": ranges.where("pending IS NOT NULL").select("user_id", F.col("pending").alias("clock_ms"))}.items()))
    return Step(log.select(*LOG_COLUMNS), kept, (known, ranges))


def tagged_stream(values: DataFrame, rules: DataFrame) -> DataFrame:
    """The two topic streams as one stream of envelopes tagged with their source."""
    return (values.withColumn("__source", F.lit(EVENTS))
            .unionByName(rules.withColumn("__source", F.lit(RULES))))


class _Run:
    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        self.spark = spark
        self.output = output.rstrip("/")
        self.items = VersionedTable(spark, f"{checkpoint.rstrip('/')}/user-state")
        self.clocks = VersionedTable(spark, f"{checkpoint.rstrip('/')}/source-clocks")

    def step(self, events: DataFrame, rules: DataFrame, batch_id: int, rules_cfg: U.TotalsRules,
             wait_for_all_sources: bool, idle_after_ms: int | None) -> None:
        spark = self.spark
        version = self.items.latest_before(batch_id)
        prev = self.items.read(version) if version is not None else None
        cv = self.clocks.latest_before(batch_id)
        prev_clocks = self.clocks.read(cv) if cv is not None else spark.createDataFrame([], CLOCK_SCHEMA)
        seen = (events.select(F.lit(EVENTS).alias("source"), "partition", F.col("clock_ms").alias("max_clock"))
                .unionByName(rules.select(F.lit(RULES).alias("source"), "partition", F.col("clock_ms").alias("max_clock"))))
        clocks = self.clocks.write(prev_clocks.unionByName(seen).groupBy("source", "partition")
                                   .agg(F.max("max_clock").alias("max_clock")), batch_id)
        found = clocks.where("max_clock IS NOT NULL").agg(
            F.count_distinct("source").alias("sources"), F.max("max_clock").alias("latest"))
        active = F.lit(True) if idle_after_ms is None else F.col("max_clock") >= F.col("latest") - idle_after_ms
        state = clocks.crossJoin(F.broadcast(found)).where(active).agg(
            F.max("sources").alias("sources"), F.min("max_clock").alias("frontier")).first()
        waiting = state.frontier is None or (wait_for_all_sources and state.sources < 2)
        done = totals_step(events, rules, prev, U.NEVER if waiting else int(state.frontier), rules_cfg)
        self.items.write(done.state, batch_id)
        write_once(spark, done.log, f"{self.output}/batch={batch_id}")
        done.close()


def start_user_totals_replay(spark: SparkSession, values: DataFrame, rules: DataFrame, output: str,
                             checkpoint: str, rules_cfg: U.TotalsRules = U.DEFAULT_RULES,
                             available_now: bool = True, processing_time: str | None = None,
                             wait_for_all_sources: bool = True, print_lines: bool = False,
                             idle_after_ms: int | None = None) -> StreamingQuery:
    """Run user totals over the value and rule topic streams on the message clock.

    Work is held back until every topic partition seen so far has passed it.  With
    ``idle_after_ms``, a partition that trails the latest one by more than that counts as idle and
    holds nothing back; what it still delivers takes effect when it arrives.

    Log rows are appended to ``output`` as they are released; ``print_lines`` also prints their
    report lines untruncated, in the tasks that have them.  Call ``finish_user_totals`` after the inputs are exhausted.
    """
    guard_checkpoint(spark, checkpoint, output)
    run = _Run(spark, output, checkpoint)

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch, ["__source", "partition", "offset"])
        events = value_event_strict_decode(batch.filter(F.col("__source") == EVENTS)).persist(
            StorageLevel.MEMORY_AND_DISK)
        rules_decoded = rule_strict_decode(batch.filter(F.col("__source") == RULES)).persist(
            StorageLevel.MEMORY_AND_DISK)
        try:
            run.step(events, rules_decoded, batch_id, rules_cfg, wait_for_all_sources, idle_after_ms)
        finally:
            events.unpersist()
            rules_decoded.unpersist()
        if print_lines:
            console.print_lines(U.user_report_lines(spark.read.parquet(f"{run.output}/batch={batch_id}")))

    writer = tagged_stream(values, rules).writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def finish_user_totals(spark: SparkSession, output: str, checkpoint: str,
                       rules_cfg: U.TotalsRules = U.DEFAULT_RULES, print_lines: bool = False) -> None:
    """Release everything still held, as if both inputs ended here.

    The rows stand beside the micro-batches and leave the carried state alone.  If messages follow
    after all, the job resumes from that state, and ``read_log`` takes what its new batches
    release in place of these rows.
    """
    run = _Run(spark, output, checkpoint)
    last = run.items.last()
    if last is None:
        return
    done = totals_step(spark.createDataFrame([], EVENT_FIELDS), spark.createDataFrame([], RULE_FIELDS), run.items.read(last),
                       U.FOREVER, rules_cfg)
    path = _ending(run.output, last)
    write_once(spark, done.log, path)
    done.close()
    if print_lines:
        console.print_lines(U.user_report_lines(spark.read.parquet(path)))


def _ending(output: str, batch_id: int) -> str:
    """Folder of the rows released if the input ends after a micro-batch, hidden from plain reads."""
    return f"{output.rstrip('/')}/_ending/after={batch_id}"


def read_log(spark: SparkSession, output: str) -> DataFrame:
    """Every log row released so far into ``output``, with those of ``finish_user_totals`` if no
    micro-batch followed it."""
    from riverbed.sources import fs
    if not fs.exists(spark, output):
        return spark.createDataFrame([], U.LOG_SCHEMA)
    log = spark.read.parquet(output).select(*LOG_COLUMNS)
    ending = _ending(output, max(int(n[6:]) for n in fs.children(spark, output) if n.startswith("batch=")))
    return log.unionByName(spark.read.parquet(ending).select(*LOG_COLUMNS)) if fs.exists(spark, ending) else log


# -- live mode ------------------------------------------------------------------------------------

LIVE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("clock_ms", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("payload_time", T.StringType()),
    T.StructField("values_count", T.LongType()),
    T.StructField("current_sum", T.DoubleType()),
])


def live_processor(ttl_ms: int, interval_ms: int):
    """A stateful processor keyed by user: values expire ``ttl_ms`` after they are written (wall
    clock), the blocked flag never expires, and a processing-time timer emits snapshots."""
    from pyspark.sql.streaming.stateful_processor import StatefulProcessor

    class LiveUserTotals(StatefulProcessor):
        def init(self, handle) -> None:
            self.handle = handle
            self.values = handle.getListState("values", "value double", ttl_ms)
            self.blocked = handle.getValueState("blocked", "blocked boolean")
            self.tick = handle.getValueState("tick", "tick_ms long")

        def _is_blocked(self) -> bool:
            return self.blocked.exists() and bool(self.blocked.get()[0])

        def _clear(self) -> None:
            self.values.clear()
            if self.tick.exists():
                self.handle.deleteTimer(int(self.tick.get()[0]))
                self.tick.clear()

        def _totals(self) -> tuple[int, float]:
            vals = [float(v[0]) for v in self.values.get()] if self.values.exists() else []
            return len(vals), _exact_sum(vals)

        def handleInputRows(self, key, rows, timerValues):
            user = int(key[0])
            now = int(timerValues.getCurrentProcessingTimeInMs())
            blocked = self._is_blocked()
            existing = [float(v[0]) for v in self.values.get()] if self.values.exists() else []
            total = Decimal(0)
            for v in existing:
                total += Decimal(repr(v))
            fresh: list[float] = []
            tick = int(self.tick.get()[0]) if self.tick.exists() else None
            newly_blocked = False
            out = []
            for pdf in rows:
                pdf = pdf.assign(source_rank=(pdf["source"] == EVENTS).astype(int)).sort_values(
                    ["source_rank", "partition", "offset"], kind="mergesort")
                for r in pdf.itertuples(index=False):
                    if r.source == RULES:
                        blocked = newly_blocked = True
                        existing, fresh, total = [], [], Decimal(0)
                        out.append(dict(kind="rule", user_id=user, clock_ms=now, partition=int(r.partition),
                                        offset=int(r.offset)))
                    elif blocked:
                        out.append(dict(kind="ignored", user_id=user, clock_ms=now, partition=int(r.partition),
                                        offset=int(r.offset), event_type=r.event_type, value=float(r.value),
                                        payload_time=r.payload_time))
                    else:
                        fresh.append(float(r.value))
                        total += Decimal(repr(float(r.value)))
                        out.append(dict(kind="event", user_id=user, clock_ms=now, partition=int(r.partition),
                                        offset=int(r.offset), event_type=r.event_type, value=float(r.value),
                                        payload_time=r.payload_time, values_count=len(existing) + len(fresh),
                                        current_sum=float(total)))
                        if tick is None:
                            t = ((now + interval_ms) // 1000) * 1000
                            tick = t + 1000 if t <= now else t
                            self.handle.registerTimer(tick)
                            self.tick.update((tick,))
            if newly_blocked:
                self.blocked.update((True,))
                self._clear()
            elif fresh:
                self.values.appendList([(v,) for v in fresh])
            yield _live_frame(out)

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            user = int(key[0])
            fired = int(expiredTimerInfo.getExpiryTimeInMs())
            out = []
            self.tick.clear()
            if self._is_blocked():
                self.values.clear()
            else:
                n, total = self._totals()
                if n:
                    out.append(dict(kind="snapshot", user_id=user, clock_ms=fired, values_count=n,
                                    current_sum=total))
                    self.handle.registerTimer(fired + interval_ms)
                    self.tick.update((fired + interval_ms,))
            yield _live_frame(out)

        def close(self) -> None:
            pass

    return LiveUserTotals()


_PANDAS_TYPES = {"user_id": "Int32", "clock_ms": "Int64", "partition": "Int32", "offset": "Int64",
                 "event_type": "string", "value": "Float64", "payload_time": "string", "kind": "string",
                 "values_count": "Int64", "current_sum": "Float64"}


def _live_frame(rows: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[f.name for f in LIVE_SCHEMA.fields])
    for name, dtype in _PANDAS_TYPES.items():
        if name in frame.columns:
            col = frame[name].astype(object).where(frame[name].notna(), None)
            frame[name] = pd.array(col.tolist(), dtype=dtype)
    return frame


def start_user_totals_live(spark: SparkSession, values: DataFrame, rules: DataFrame, output: str,
                           checkpoint: str, rules_cfg: U.TotalsRules = U.DEFAULT_RULES,
                           processing_time: str = "1 second") -> StreamingQuery:
    """Run user totals on the wall clock, as a long-running job, appending rows to ``output``."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    guard_checkpoint(spark, checkpoint, output)
    events = value_event_strict_decode(values).withColumn("source", F.lit(EVENTS))
    rule_rows = (rule_strict_decode(rules).withColumnRenamed("blocked_user", "user_id")
                 .withColumn("source", F.lit(RULES)))
    merged = events.unionByName(rule_rows, allowMissingColumns=True)
    result = merged.groupBy("user_id").transformWithStateInPandas(
        statefulProcessor=live_processor(rules_cfg.ttl_ms, rules_cfg.interval_ms),
        outputStructType=LIVE_SCHEMA, outputMode="Append", timeMode="ProcessingTime")
    return (result.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", output)
            .trigger(processingTime=processing_time).start())
