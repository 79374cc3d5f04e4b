"""Running aggregates by buckets against plain window functions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from riverbed.operators.scan import Running, ordered_scan


def test_ordered_scan_matches_plain_windows_with_a_hot_key(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        key = 1 if rng.random() < 0.4 else rng.randint(2, 20)  # key 1 holds about 40% of the rows
        rows.append((key, rng.randint(0, 5000), i, rng.randint(-50, 50)))
    df = spark.createDataFrame(rows, "k int, t int, seq int, v int")
    order = [F.col("t"), F.col("seq")]
    got = ordered_scan(df, ["k"], order, F.floor(F.col("t") / 250),
                       [Running("run_max", "max", F.col("v")), Running("prev_max", "max", F.col("v"), inclusive=False),
                        Running("run_sum", "sum", F.col("v")), Running("n_before", "count", F.col("v"), inclusive=False)])
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select(
        "k", "t", "seq", "v",
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run_max"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_max"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run_sum"),
        F.count("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("n_before"))
    cols = ["k", "t", "seq", "v", "run_max", "prev_max", "run_sum", "n_before"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())


def test_global_scan_needs_no_single_partition_pass_over_rows(spark):
    df = spark.range(0, 5000).select(F.col("id").alias("t"), (F.col("id") % 7).alias("v"))
    got = ordered_scan(df, [], [F.col("t")], F.floor(F.col("t") / 100), [Running("m", "max", F.col("v"))])
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert "Python" not in plan
    assert got.filter(F.col("t") >= 6).agg(F.min("m")).first()[0] == 6


def test_two_level_scan_matches_one_level(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 3), rng.randint(0, 20_000), i, rng.randint(-9, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, t int, seq int, v int")
    aggs = [Running("m", "max", F.col("v"), inclusive=False), Running("s", "sum", F.col("v")),
            Running("n", "count", F.col("v"))]
    one = ordered_scan(df, ["k"], [F.col("t"), F.col("seq")], F.floor(F.col("t") / 10), aggs)
    two = ordered_scan(df, ["k"], [F.col("t"), F.col("seq")], F.floor(F.col("t") / 10), aggs, levels=2, fanout=16)
    cols = ["k", "t", "seq", "v", "m", "s", "n"]
    assert sorted(tuple(r) for r in one.select(*cols).collect()) == sorted(tuple(r) for r in two.select(*cols).collect())
