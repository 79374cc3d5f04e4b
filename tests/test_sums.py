"""Exact sums, and user totals over values of any size."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from builders import envelopes, value_event
from riverbed.functions.exactsum import ExactSum
from riverbed.operators import totals as U
from riverbed.operators.decode import rule_strict_decode, value_event_strict_decode
from riverbed.streaming import totals as ST

_RNG = random.Random(1)


@pytest.mark.parametrize("values", [
    [0.1] * 10, [None, None], [1e30, 1e-10, 2.5], [1e30, -1e30, 1e-10], [-1e30, 3.25], [-1e-10, -1e-10, None],
    [5e-324, 1.7976931348623157e308, -1.7976931348623157e308], [1e15, 0.01], [float("inf"), 1.0],
    [_RNG.uniform(-1, 1) * 10 ** _RNG.randint(-20, 25) for _ in range(300)]])
def test_sums_equal_fractions(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    exact = ExactSum.of(rows, "v")
    got = exact.split(rows, "v").agg(*[F.sum(p).alias(p) for p in exact.parts]).select(
        exact.total([F.col(p) for p in exact.parts])).first()[0]
    known = [v for v in values if v is not None]
    if float("inf") in known:
        assert got == float("inf")
    else:
        assert got == (float(sum(Fraction(repr(v)) for v in known)) if known else None)


def test_totals_of_very_large_and_small_values_equal_in_batch_and_stream(spark):
    values, clocks = [1e30, 1e-10, -1e30, 2.5], [0, 1_000, 2_000, 12_500]
    events = value_event_strict_decode(envelopes(spark, [value_event(1, v) for v in values], clocks=clocks))
    rules = rule_strict_decode(envelopes(spark, [{"blockedUser": 2}], clocks=[0]))
    blocks = U.blocklist(rules)
    batch = U.user_log_union(U.ttl_running_totals(events, keep=("event_type", "payload_time")), U.ignored_events(events, blocks),
                             rules, U.user_snapshots(events, blocks))
    assert [r.current_sum for r in batch.where("kind = 'event'").orderBy("clock_ms").collect()] == [1e30, 1e30, 1e-10, 2.5]
    assert "1" + "0" * 30 + ".00" in {r.line.split("currentSum=")[1].split()[0] for r in U.user_report_lines(batch.where("kind = 'event'")).collect()}
    first = ST.totals_step(events, rules, None, 2_000)
    state = spark.createDataFrame(first.state.collect(), first.state.schema)
    none = lambda fields: spark.createDataFrame([], fields)
    last = ST.totals_step(none(ST.EVENT_FIELDS), none(ST.RULE_FIELDS), state, U.FOREVER)
    streamed = first.log.unionByName(last.log)
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()


def test_a_hot_user_is_spread_over_tasks(spark):
    """One user with most of the events: no task of a micro-batch sees more than a part of them."""
    rows = spark.range(40_000).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"), (F.col("id") * 50).alias("clock_ms"),
        F.when(F.col("id") % 4 < 3, 7).otherwise(F.col("id") % 100 + 100).cast("int").alias("user_id"),
        F.lit("view").alias("event_type"), F.lit(1.0).alias("value"), F.lit("p").alias("payload_time"))
    step = ST.totals_step(rows, spark.createDataFrame([], ST.RULE_FIELDS), None, U.FOREVER)
    step.log.count()
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        shares = U.ttl_running_totals(rows).where("user_id = 7").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(shares) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert max(r["count"] for r in shares) < 0.5 * 30_000
    assert step.log.where("user_id = 7 AND kind = 'event'").count() == 30_000
    assert step.log.where("kind = 'event'").agg(F.max("values_count")).first()[0] == 150
    step.close()
