"""Archive jobs, per-partition watermarks and user load against plain Python over the same tables."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import models as M
from builders import envelopes
from riverbed.operators import landed
from riverbed.plans import activity, archives, totals
from riverbed.session import scratch_path
from riverbed.streaming.archive import without_retries


def rows(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()


def message(r):
    return r.topic, r.partition, r.offset


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_compaction(spark, folder):
    stored = rows(spark, folder, "retail_landed")
    got = archives.landed_folder_compaction(spark, folder).collect()
    assert len(got) == len({message(r) for r in stored}) and set(got) <= set(stored)


def test_backfill(spark, folder):
    log = rows(spark, folder, "activity_landing_log")
    stored = defaultdict(set)
    ends = defaultdict(int)
    for r in log:
        stored[r.topic, r.partition].update(range(r.start_offset, r.end_offset))
        ends[r.topic, r.partition] = max(ends[r.topic, r.partition], r.end_offset)
    lost = {message(r) for r in rows(spark, folder, "activity_partitioned_messages")
            if r.offset < ends[r.topic, r.partition] and r.offset not in stored[r.topic, r.partition]}
    got = archives.landed_gap_backfill(spark, folder).collect()
    assert Counter(map(message, got)) == Counter(lost)


def test_second_backfill_adds_nothing(spark):
    base = scratch_path(spark, "backfill-test")
    messages = envelopes(spark, list("abcdef"))
    log = spark.createDataFrame([("t", 0, 0, 2), ("t", 0, 4, 5)],
                                "topic string, partition int, start_offset long, end_offset long")
    for _ in range(2):
        archives.backfill_gaps(messages, log, f"{base}/archive", f"{base}/added")
    assert sorted(r.offset for r in spark.read.parquet(f"{base}/archive").collect()) == [2, 3]
    assert landed.lost_messages(messages, log.where("false")).isEmpty()


def test_archive_without_retries(spark, folder):
    arrived = sorted(rows(spark, folder, "activity_messages"), key=lambda r: (r.timestamp, r.partition, r.offset))
    latest, kept = {}, []
    for r in arrived:
        content, now = (r.key, r.value), M.micros(r.timestamp) // 1000
        if content not in latest or now - latest[content] >= 600_000:
            kept.append(r)
        latest[content] = now
    expected = Counter((e["partition"], e["offset"]) for e in M.decode_activity(kept))
    got = archives.activity_archive_without_retries(spark, folder)
    assert Counter((r.partition, r.offset) for r in got.collect()) == expected


def test_retries_across_batches(spark):
    clocks = [0, 599_999, 1_199_999, 1_200_000, 1_799_999]
    messages = envelopes(spark, ["same"] * 5, clocks=clocks)
    whole = {r.offset for r in without_retries(messages, None)[0].collect()}
    latest, split = None, set()
    for k in range(5):
        kept, latest = without_retries(messages.where(F.col("offset") == k), latest)
        split |= {r.offset for r in kept.collect()}
    assert whole == split == {0, 2}


def test_firings_by_partition(spark, folder):
    table = rows(spark, folder, "activity_partitioned_messages")
    decoded = []
    for source in {(r.topic, r.partition) for r in table}:
        own = [r for r in table if (r.topic, r.partition) == source]
        at = {r.offset: r.timestamp for r in own}
        decoded += [((at[e["offset"]], *source, e["offset"]), source, e["event_ms"]) for e in M.decode_activity(own)]
    reached = dict.fromkeys({source for _, source, _ in decoded})
    common = lambda: None if None in reached.values() else min(reached.values()) - 10_001
    counts, late, fired, log = Counter(), Counter(), set(), []
    for _, source, ms in sorted(decoded):
        before, start = common(), ms - ms % 60_000
        reached[source] = max(ms, reached[source] or ms)
        after, end = common(), start + 59_999
        if before is None or before < end:
            counts[start] += 1
        elif before < end + 120_000:
            late[start] += 1
            log.append((start, late[start], counts[start] + late[start], after))
        for w in [w for w in counts if after is not None and w not in fired and after >= w + 59_999]:
            fired.add(w)
            log.append((w, 0, counts[w], after))
    got = [(M.micros(r.window_start) // 1000, r.firing_no, r["count"], r.watermark_ms)
           for r in activity.window_firings_by_partition(spark, folder).collect()]
    assert sorted(got) == sorted(log)


def test_user_load(spark, folder):
    by_user = defaultdict(list)
    for r in totals.ttl_running_totals(spark, folder).collect():
        by_user[r.user_id].append((r.clock_ms, r.values_count))
    expected = {}
    for user, events in by_user.items():
        events.sort()
        segments = []
        for clock, _ in events:
            if not segments or clock - segments[-1][-1] >= 10_000:
                segments.append([])
            segments[-1].append(clock)
        minutes = Counter(clock // 60_000 for clock, _ in events)
        expected[user] = (len(events), len(events) / len(minutes), max(minutes.values()), max(map(len, segments)),
                          max(s[-1] - s[0] for s in segments), max(n for _, n in events))
    assert {r.user_id: tuple(r)[1:] for r in totals.user_totals_skew_profile(spark, folder).collect()} == expected
