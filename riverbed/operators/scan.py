"""Running aggregates over an ordered stream without a single-task window.

A running maximum or count over one global order (or over a hot key) cannot be a plain window
function: ``Window.orderBy(...)`` without a partition, or ``partitionBy(user)`` for a user holding
a third of the rows, runs in one task.  ``ordered_scan`` splits the order into buckets that are
monotone in it (for example arrival seconds):

1. a window partitioned by ``keys + bucket`` gives the running value inside each bucket;
2. a grouped aggregate gives each bucket's total (partial aggregation, tiny output);
3. a window over the bucket table, partitioned by ``keys``, gives the total of earlier buckets;
4. an equi-join on ``keys + bucket`` combines the two.

Step 3 sees one row per (key, bucket), which grows with the time span, not with the data.  The
join's small side is a grouped aggregate, so adaptive execution broadcasts it when its measured
size allows and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``name`` = agg(``value``) over rows up to the current one.

    ``agg`` is 'max', 'sum' or 'count' (count of non-null ``value``).  With ``inclusive=False``
    the current row is left out.
    """

    name: str
    agg: str
    value: Column
    inclusive: bool = True


def _local(agg: str, value: Column) -> Column:
    if agg == "max":
        return F.max(value)
    if agg == "sum":
        return F.sum(value)
    if agg == "count":
        return F.count(value)
    raise ValueError(f"unsupported running aggregate {agg!r}")


def _combine(agg: str, before: Column, local: Column) -> Column:
    if agg == "max":
        return F.greatest(before, local)
    return F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0))


def ordered_scan(df: DataFrame, keys: list[str], order: list[Column], bucket: Column,
                 aggs: list[Running], levels: int = 1, fanout: int = 1024, _tag: str = "") -> DataFrame:
    """Add running aggregates over ``order`` within ``keys``; ``bucket`` must not fall as
    ``order`` rises.  Returns ``df`` with one extra column per entry of ``aggs``.

    With ``levels > 1`` the prefix over bucket totals is itself an ordered scan over buckets of
    ``fanout`` buckets, so no step orders more than (buckets / fanout) rows in one partition; use
    it when a key spans very many buckets (years of one-second buckets).
    """
    p = f"__scan{_tag}_"
    b = p + "bucket"
    staged = df.withColumn(b, bucket)
    for i, spec in enumerate(aggs):
        staged = staged.withColumn(f"{p}v{i}", spec.value)
    part = [F.col(k) for k in keys] + [F.col(b)]
    inc = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exc = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    for i, spec in enumerate(aggs):
        w = inc if spec.inclusive else exc
        staged = staged.withColumn(f"{p}l{i}", _local(spec.agg, F.col(f"{p}v{i}")).over(w))
    totals = staged.groupBy(*keys, b).agg(
        *[_local(spec.agg, F.col(f"{p}v{i}")).alias(f"{p}t{i}") for i, spec in enumerate(aggs)])
    if levels > 1:
        outer = [Running(f"{p}p{i}", "max" if spec.agg == "max" else "sum", F.col(f"{p}t{i}"), inclusive=False)
                 for i, spec in enumerate(aggs)]
        before = ordered_scan(totals, keys, [F.col(b)], F.floor(F.col(b) / F.lit(fanout)), outer,
                              levels - 1, fanout, _tag + "o").select(*keys, b, *[f"{p}p{i}" for i in range(len(aggs))])
    else:
        earlier = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(b)).rowsBetween(
            Window.unboundedPreceding, -1)
        before = totals.select(
            *keys, b,
            *[(F.max if spec.agg == "max" else F.sum)(F.col(f"{p}t{i}")).over(earlier).alias(f"{p}p{i}")
              for i, spec in enumerate(aggs)])

    joined = staged.join(before, on=keys + [b], how="left")
    out = joined
    for i, spec in enumerate(aggs):
        out = out.withColumn(spec.name, _combine(spec.agg, F.col(f"{p}p{i}"), F.col(f"{p}l{i}")))
    drop = [b] + [c for c in out.columns if c.startswith(p)]
    return out.drop(*drop)
