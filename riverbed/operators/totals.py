"""Per-user expiring totals with a permanent blocklist and periodic snapshots.

Batch form of a keyed stateful stream job replayed on the message clock (``clock_ms``):

* a rule blocks its user from its clock on, forever; at equal clock the rule comes first;
* an accepted event is appended to the user's values and reported with the count and sum of the
  values written less than ``ttl_ms`` earlier, itself included (later events of the same
  millisecond are not);
* an accepted event with no snapshot pending schedules one at ``first_tick_ms(clock)``; a snapshot
  at ``t`` emits the count and sum of values written in ``(t - ttl, t)`` and schedules
  ``t + interval``; it emits nothing and ends the chain when the user is blocked or has no live
  value.

Nothing here is a per-user window over all of a user's rows: frames are partitioned by
``(user, clock bucket)`` with each row copied into the next bucket, so a user holding a large share
of the events still spreads over many tasks.  The snapshot chain walks each user's *covered
segments* (maximal runs in which some value is live), whose number grows with the time span, not
with the number of events.  They are found from the first and last clock of each short bucket.

Every function also takes up where an earlier run left off: carried values can be put beside new
events, and a pending snapshot can be handed in and comes out again.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.exactsum import ExactSum
from riverbed.functions.timefmt import first_tick_ms
from riverbed.operators.scan import Running, ordered_scan

# Clocks before and after every message.
NEVER, FOREVER = -(1 << 62), 1 << 62


@dataclass(frozen=True)
class TotalsRules:
    """Value lifetime and snapshot interval in ms."""

    ttl_ms: int = 10_000
    interval_ms: int = 5_000


DEFAULT_RULES = TotalsRules()


def blocklist(rules: DataFrame) -> DataFrame:
    """One row per blocked user: ``user_id, blocked_at_ms`` (first rule) and ``rule_count``."""
    return rules.groupBy(F.col("blocked_user").alias("user_id")).agg(
        F.min("clock_ms").alias("blocked_at_ms"), F.count(F.lit(1)).alias("rule_count"))


def _with_block(events: DataFrame, blocks: DataFrame) -> DataFrame:
    b = blocks.select("user_id", "blocked_at_ms")
    return events.join(b, "user_id", "left")


def _is_blocked(clock: Column) -> Column:
    return F.col("blocked_at_ms").isNotNull() & (F.col("blocked_at_ms") <= clock)


EVENT_COLUMNS = ["partition", "offset", "clock_ms", "user_id", "event_type", "value", "payload_time"]


def flag_blocked(events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Events with their user's ``blocked_at_ms`` and ``ignored``: blocked at or before the
    event's clock (at equal clock the rule comes first)."""
    return _with_block(events, blocks).select(
        *EVENT_COLUMNS, "blocked_at_ms", F.coalesce(_is_blocked(F.col("clock_ms")), F.lit(False)).alias("ignored"))


def accepted_from(flagged: DataFrame) -> DataFrame:
    return flagged.filter(~F.col("ignored")).select(*EVENT_COLUMNS)


def ignored_from(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("ignored")).select(*EVENT_COLUMNS, "blocked_at_ms")


def accepted_events(events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Events whose user was not blocked at or before the event's clock."""
    return accepted_from(flag_blocked(events, blocks))


def ignored_events(events: DataFrame, blocks: DataFrame) -> DataFrame:
    """Events of users blocked at or before the event's clock, with ``blocked_at_ms``."""
    return ignored_from(flag_blocked(events, blocks))


def _bucket(clock: Column, width_ms: int) -> Column:
    return F.floor(clock / F.lit(width_ms)).cast("long")


def _live_totals(events: DataFrame, rules: TotalsRules, exact: ExactSum, ticks: DataFrame | None = None) -> DataFrame:
    """The rows with ``__asked``, of ``events`` or ``ticks``, with the count and sum of the values live then.

    A value is added at its clock and taken off again ``ttl_ms`` later, before anything else of that
    millisecond.  So the totals are running ones, and their cost does not depend on how many values are
    live at once.  They start anew in each bucket as long as the TTL, with the values of the bucket before.
    """
    ttl = rules.ttl_ms
    numbers = exact.split(events, "value").withColumn("__n", F.col("value").isNotNull().cast("long"))
    sums = ["__n", *exact.parts]
    if exact.bands is not None:  # infinities can't be taken off a sum, but counted
        odd = F.col(sums.pop())
        for name, found in {"__nan": F.isnan(odd), "__up": odd == float("inf"), "__down": odd == float("-inf")}.items():
            numbers = numbers.withColumn(name, F.coalesce(found, F.lit(False)).cast("long"))
            sums.append(name)
    bucket = _bucket(F.col("clock_ms"), ttl)
    numbers = numbers.withColumn("__b", bucket).withColumn("__step", F.lit(2))
    place = ["user_id", "partition", "offset", "clock_ms"] if "partition" in events.columns else ["user_id", "clock_ms"]
    before = numbers.select(*place, *sums, (F.col("__b") + 1).alias("__b"), "__step", F.lit(False).alias("__asked"))
    over = before.select(*place[:-1], (F.col("clock_ms") + ttl).alias("clock_ms"), *[(-F.col(c)).alias(c) for c in sums],
                         "__b", F.lit(0).alias("__step"), "__asked")
    rows = numbers.unionByName(before, allowMissingColumns=True).unionByName(over, allowMissingColumns=True)
    if ticks is not None:
        rows = rows.unionByName(ticks.withColumn("__b", bucket).withColumn("__step", F.lit(1)), allowMissingColumns=True)
    so_far = (Window.partitionBy("user_id", "__b").orderBy("clock_ms", "__step", *place[1:-1])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    kept = [c for c in rows.columns if c not in sums]
    live = rows.select(*kept, *[F.sum(c).over(so_far).alias(c) for c in sums]).where("__asked")
    parts = [F.when(F.col("__n") > 0, F.col(c)) for c in exact.parts]
    if exact.bands is not None:
        up, down = F.col("__up") > 0, F.col("__down") > 0
        parts[-1] = (F.when((F.col("__nan") > 0) | (up & down), float("nan")).when(up, float("inf")).when(down, float("-inf"))
                     .cast("double"))
    return live.withColumn("values_count", F.coalesce("__n", F.lit(0)).cast("long")).withColumn("current_sum", exact.total(parts))


def ttl_running_totals(accepted: DataFrame, rules: TotalsRules = DEFAULT_RULES,
                       keep: tuple[str, ...] = (), exact: ExactSum | None = None) -> DataFrame:
    """For each accepted event: ``values_count`` and ``current_sum`` over the user's accepted
    events written in ``(clock - ttl, clock]`` that come no later in (clock, partition, offset)
    order.  Output: ``partition, offset, user_id, clock_ms, value, values_count, current_sum``
    plus the ``keep`` columns of ``accepted``.  ``exact`` saves a look at the values if a caller
    knows how to sum them."""
    exact = exact or ExactSum.of(accepted, "value")
    events = accepted.select("partition", "offset", "user_id", "clock_ms", "value", *keep).withColumn("__asked", F.lit(True))
    return _live_totals(events, rules, exact).select(
        "partition", "offset", "user_id", "clock_ms", "value", *keep, "values_count", "current_sum")


def skew_profile(running: DataFrame, rules: TotalsRules = DEFAULT_RULES) -> DataFrame:
    """How hot each user is, from the rows of ``ttl_running_totals``.

    Per user: events, events per clock minute that has any, the busiest minute, the segment with
    most events, the longest segment and the largest frame.  A segment is an unbroken run of events
    less than the TTL apart, which is what a snapshot chain has to walk in one piece.
    """
    order = [F.col("clock_ms"), F.col("partition"), F.col("offset")]
    minute = _bucket(F.col("clock_ms"), 60_000)
    follows = ordered_scan(running, ["user_id"], order, minute,
                           [Running("earlier_ms", "max", F.col("clock_ms"), inclusive=False)])
    starts = F.col("earlier_ms").isNull() | (F.col("clock_ms") - F.col("earlier_ms") >= rules.ttl_ms)
    segments = ordered_scan(follows, ["user_id"], order, minute,
                            [Running("segment_ms", "max", F.when(starts, F.col("clock_ms")))])
    by_segment = segments.groupBy("user_id", "segment_ms").agg(
        F.count("*").alias("events"), (F.max("clock_ms") - F.col("segment_ms")).alias("length_ms"),
        F.max("values_count").alias("frame")).groupBy("user_id").agg(
        F.max("events").alias("largest_segment_events"), F.max("length_ms").alias("longest_segment_ms"),
        F.max("frame").alias("largest_frame_events"))
    by_minute = running.groupBy("user_id", minute.alias("minute")).agg(F.count("*").alias("n")).groupBy("user_id").agg(
        F.sum("n").alias("events"), (F.sum("n") / F.count("*")).alias("events_per_minute"),
        F.max("n").alias("busiest_minute_events"))
    return by_minute.join(by_segment, "user_id").select(
        "user_id", "events", "events_per_minute", "busiest_minute_events", "largest_segment_events",
        "longest_segment_ms", "largest_frame_events")


def live_totals_asof(accepted: DataFrame, blocks: DataFrame, at_ms: int,
                     rules: TotalsRules = DEFAULT_RULES) -> DataFrame:
    """Every user not blocked at ``at_ms`` with live values then: ``user_id, values_count,
    current_sum`` over accepted events with ``at - ttl < clock <= at``."""
    live = accepted.filter((F.col("clock_ms") > at_ms - rules.ttl_ms) & (F.col("clock_ms") <= at_ms))
    blocked = blocks.filter(F.col("blocked_at_ms") <= at_ms).select("user_id")
    return _summed(live.join(blocked, "user_id", "left_anti"), "values_count", "current_sum")


def _summed(events: DataFrame, count: str, total: str) -> DataFrame:
    """Number and exact sum of each user's values."""
    exact = ExactSum.of(events, "value")
    sums = exact.split(events, "value").groupBy("user_id").agg(
        F.count(F.lit(1)).alias(count), *[F.sum(p).alias(p) for p in exact.parts])
    return sums.select("user_id", count, exact.total([F.col(p) for p in exact.parts]).alias(total))


def user_event_outcomes(accepted: DataFrame, ignored: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per user: accepted and ignored counts, accepted sum, and block time and rule count.

    Blocked users who never sent an event have a row too.
    """
    acc = _summed(accepted, "accepted_events", "__sum")
    ign = ignored.groupBy("user_id").agg(F.count(F.lit(1)).alias("ignored_events"))
    users = acc.join(ign, "user_id", "full_outer")
    out = users.join(blocks, "user_id", "full_outer")
    return out.select(
        "user_id",
        F.coalesce(F.col("accepted_events"), F.lit(0)).cast("long").alias("accepted_events"),
        F.coalesce(F.col("ignored_events"), F.lit(0)).cast("long").alias("ignored_events"),
        F.coalesce(F.col("__sum"), F.lit(0.0)).alias("accepted_sum"),
        F.col("blocked_at_ms").cast("long").alias("blocked_at_ms"),
        F.coalesce(F.col("rule_count"), F.lit(0)).cast("long").alias("rule_count"))


def first_snapshot_times(accepted: DataFrame, rules: TotalsRules = DEFAULT_RULES) -> DataFrame:
    """Snapshot time each accepted event would schedule: ``partition, offset, clock_ms, tick_ms``."""
    return accepted.select("partition", "offset", "clock_ms",
                           first_tick_ms(F.col("clock_ms"), rules.interval_ms).alias("tick_ms"))


# -- snapshots -----------------------------------------------------------------------------------

_RANGES = "user_id int, first_tick long, last_tick long, pending long"


def covered_segments(accepted: DataFrame, rules: TotalsRules = DEFAULT_RULES) -> DataFrame:
    """Per user, maximal clock runs in which some accepted value is live.

    A value written at ``w`` is live in the open interval ``(w, w + ttl)``; an event starts a new
    segment when no earlier value is still live at its clock.  That can't happen twice in a bucket
    as long as the TTL, so the first and last clock of each bucket tell all segments, and only
    these are compared.  Output: ``user_id, seg_start, seg_end`` with the segment covering
    ``(seg_start, seg_end)``.
    """
    ttl = rules.ttl_ms
    bucket = _bucket(F.col("clock_ms"), ttl)
    spans = accepted.groupBy("user_id", bucket.alias("bucket")).agg(F.min("clock_ms").alias("first"), F.max("clock_ms").alias("last"))
    by_time = Window.partitionBy("user_id").orderBy("bucket")
    starts = (spans.withColumn("before", F.lag("last").over(by_time))
              .withColumn("end", F.max("last").over(Window.partitionBy("user_id")))
              .where("before IS NULL OR first >= before + " + str(ttl)))
    return starts.select("user_id", F.col("first").alias("seg_start"),
                         (F.coalesce(F.lead("before").over(by_time), F.col("end")) + ttl).alias("seg_end"))


def _chain_ticks(interval_ms: int, until: int):
    """Walk the segments of many users, which stand together by user, in one task."""
    def of_user(own: list[tuple]) -> list[tuple]:
        user = own[0][0]
        pending = min((row[3] for row in own if row[3] is not None), default=None)
        blocked = min((row[4] for row in own if row[4] is not None), default=until)
        found = []
        for start, end in sorted(row[1:3] for row in own if row[1] is not None):
            if pending is None or pending <= start:  # a snapshot due by then found nothing live
                pending = (start + interval_ms) // 1000 * 1000
                if pending <= start:
                    pending += 1000
            stop = min(end, blocked, until)
            if pending < stop:
                last = pending + (stop - 1 - pending) // interval_ms * interval_ms
                found.append((user, pending, last, None))
                pending = last + interval_ms
            if pending >= blocked:
                break
        if not (pending is None or pending < until or pending >= blocked and blocked < until):
            found.append((user, None, None, pending))
        return found

    def walk(batches):
        import pyarrow as pa

        columns = "user_id", "seg_start", "seg_end", "pending", "blocked_at_ms"
        schema = pa.schema([("user_id", pa.int32()), ("first_tick", pa.int64()), ("last_tick", pa.int64()), ("pending", pa.int64())])
        as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
        found = []
        for _, own in groupby(rows, key=lambda row: row[0]):
            found += of_user(list(own))
            if len(found) >= 10_000:
                yield as_batch(found)
                found = []
        yield as_batch(found)
    return walk


def tick_ranges(accepted: DataFrame, blocks: DataFrame, rules: TotalsRules = DEFAULT_RULES,
                pending: DataFrame | None = None, until: int = FOREVER) -> DataFrame:
    """Snapshots that emit before ``until``, as ranges: ``user_id, first_tick, last_tick, pending``.

    ``pending`` has the snapshot that users already wait for (``user_id, pending``).  Rows without
    a range name the one that they wait for at ``until``.
    """
    rows = covered_segments(accepted, rules).withColumn("pending", F.lit(None).cast("long"))
    if pending is not None:
        rows = rows.unionByName(pending.select("user_id", "pending"), allowMissingColumns=True)
    by_user = rows.join(blocks.select("user_id", "blocked_at_ms"), "user_id", "left").repartition("user_id").sortWithinPartitions("user_id")
    return by_user.select("user_id", "seg_start", "seg_end", "pending", "blocked_at_ms").mapInArrow(
        _chain_ticks(rules.interval_ms, until), _RANGES)


def totals_at_ticks(ranges: DataFrame, accepted: DataFrame, rules: TotalsRules = DEFAULT_RULES,
                    exact: ExactSum | None = None) -> DataFrame:
    """Count and sum over values written in ``(tick - ttl, tick)`` for every tick of the ranges:
    ``user_id, tick_ms, values_count, current_sum``."""
    exact = exact or ExactSum.of(accepted, "value")
    ticks = ranges.where("first_tick IS NOT NULL").select("user_id", F.explode(F.sequence(
        "first_tick", "last_tick", F.lit(rules.interval_ms).cast("long"))).alias("clock_ms")).withColumn("__asked", F.lit(True))
    events = accepted.select("user_id", "clock_ms", "value", F.lit(False).alias("__asked"))
    return _live_totals(events, rules, exact, ticks).select(
        "user_id", F.col("clock_ms").alias("tick_ms"), "values_count", "current_sum")


def user_snapshots(accepted: DataFrame, blocks: DataFrame, rules: TotalsRules = DEFAULT_RULES,
                   exact: ExactSum | None = None) -> DataFrame:
    """Periodic snapshots: ``user_id, tick_ms, values_count, current_sum`` over values written in
    ``(tick - ttl, tick)``."""
    return totals_at_ticks(tick_ranges(accepted, blocks, rules), accepted, rules, exact)


# -- merged log and report lines -----------------------------------------------------------------

LOG_SCHEMA = ("kind string, user_id int, clock_ms bigint, partition int, offset bigint, event_type string, "
              "value double, payload_time string, values_count bigint, current_sum double")


def user_log_union(running: DataFrame, ignored: DataFrame, rules_decoded: DataFrame,
                   snapshots: DataFrame) -> DataFrame:
    """The four kinds of output in one typed log: 'event', 'ignored', 'rule', 'snapshot'.

    ``running`` is ``ttl_running_totals(..., keep=("event_type", "payload_time"))``."""
    ev = running
    cols = [c.split()[0] for c in LOG_SCHEMA.split(", ")]
    types = dict(c.split() for c in LOG_SCHEMA.split(", "))

    def shape(df: DataFrame, kind: str, present: dict[str, Column]) -> DataFrame:
        return df.select(*[
            (F.lit(kind) if c == "kind" else present.get(c, F.lit(None))).cast(types[c]).alias(c) for c in cols])

    events = shape(ev, "event", {c: F.col(c) for c in
                                 ["user_id", "clock_ms", "partition", "offset", "event_type", "value",
                                  "payload_time", "values_count", "current_sum"]})
    ign = shape(ignored, "ignored", {c: F.col(c) for c in
                                     ["user_id", "clock_ms", "partition", "offset", "event_type", "value",
                                      "payload_time"]})
    rls = shape(rules_decoded, "rule", {"user_id": F.col("blocked_user"), "clock_ms": F.col("clock_ms"),
                                        "partition": F.col("partition"), "offset": F.col("offset")})
    snaps = shape(snapshots, "snapshot", {"user_id": F.col("user_id"), "clock_ms": F.col("tick_ms"),
                                          "values_count": F.col("values_count"),
                                          "current_sum": F.col("current_sum")})
    return events.unionByName(ign).unionByName(rls).unionByName(snaps)


def two_decimals(x: Column) -> Column:
    """A number rounded to two decimals, always two digits after the point."""
    rounded = F.round(x.try_cast("decimal(38,9)"), 2).cast("decimal(38,2)").cast("string")
    return F.coalesce(rounded, F.format_string("%.2f", x))


def rule_line(user: Column) -> Column:
    return F.concat(F.lit("rule blockedUser="), user.cast("string"), F.lit(" action=blocked_forever"))


def user_report_lines(log: DataFrame) -> DataFrame:
    """Each log row as its report line: ``kind, user_id, clock_ms, line``."""
    u = F.col("user_id").cast("string")
    event = F.concat(F.lit("event userId="), u, F.lit(" eventType="), F.col("event_type"),
                     F.lit(" value="), two_decimals(F.col("value")),
                     F.lit(" valuesCount="), F.col("values_count").cast("string"),
                     F.lit(" currentSum="), two_decimals(F.col("current_sum")),
                     F.lit(" timestamp="), F.col("payload_time"))
    ignored = F.concat(F.lit("ignored_event userId="), u, F.lit(" eventType="), F.col("event_type"),
                       F.lit(" value="), two_decimals(F.col("value")),
                       F.lit(" reason=blocked timestamp="), F.col("payload_time"))
    snapshot = F.concat(F.lit("userId="), u, F.lit(" valuesCount="), F.col("values_count").cast("string"),
                        F.lit(" currentSum="), two_decimals(F.col("current_sum")))
    line = (F.when(F.col("kind") == "event", event).when(F.col("kind") == "ignored", ignored)
            .when(F.col("kind") == "rule", rule_line(F.col("user_id"))).otherwise(snapshot))
    return log.select("kind", "user_id", "clock_ms", line.alias("line"))
