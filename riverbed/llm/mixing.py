"""Mixing sources to target weights by Poisson replication.

Each document is repeated a random number of times with its source's target repetition rate as
the mean.  The number comes from inverting the Poisson distribution at a hash of the document, so
it needs no coordination between tasks, and a lost task that runs again makes the same copies.

The distribution's table starts at exp(-rate), which is 0 in floating point from a rate of about
745 on.  A higher rate is split into equal parts that are drawn apart and added up, since a sum of
independent Poisson numbers is one again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sources whose rates are sent to every task; with more, the rates are joined by a shuffle.
MOST_BROADCAST = 100_000
# Mean of one draw at most; higher rates take several draws.
HIGHEST_RATE = 500
SEED = 17


def source_rates(docs: DataFrame, weights: DataFrame | None = None, power: float = 0.5,
                 source_col: str = "source") -> DataFrame:
    """Mean number of copies for each source: ``source, rate``.

    ``weights`` has columns ``source`` and ``weight``; a source that it doesn't name gets weight 0
    and so disappears.  Without it, a source's weight is its number of documents to ``power``,
    which lifts small sources.  The mixture has as many documents as ``docs`` in the mean.
    """
    counts = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighted = counts.withColumn("weight", F.pow("n", F.lit(power)))
    else:
        given = weights.select(F.col("source").alias("named"), F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"))
        weighted = counts.join(given, F.col("source").eqNullSafe(F.col("named")), "left").select(
            "source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    total = weighted.agg(F.sum("weight").alias("all_weight"), F.sum("n").alias("all_n"))
    share = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight")).otherwise(0.0)
    return weighted.join(F.broadcast(total)).select("source", (share * F.col("all_n") / F.col("n")).alias("rate"))


def cumulative_poisson(rate: Column) -> Column:
    """P(X <= k) of a Poisson variable for k = 0, 1, ..., as far as it can matter."""
    last = (rate + 12 * F.sqrt(rate) + 20).cast("int")
    first = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("sums"))
    step = lambda acc, k: F.struct(
        (acc["p"] * rate / k).alias("p"),
        F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + acc["p"] * rate / k)).alias("sums"))
    return F.aggregate(F.sequence(F.lit(1), last), first, step, lambda acc: acc["sums"])


def mix_sources(docs: DataFrame, rates: DataFrame, source_col: str = "source", seed: int = SEED) -> DataFrame:
    """Repeat the documents by their sources' rates and shuffle the copies.

    Returns the columns of ``docs`` and ``copy``, which numbers a document's copies from 0 (an
    existing column of that name is replaced).  Rates up to about 700 are exact.  A null source is
    a source of its own; a source without a rate disappears.  Rows that are equal in all columns
    get the same number of copies.  The order of the rows is a random permutation of all copies.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "copy"]
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / HIGHEST_RATE).cast("int"))
    tables = (rates.select("source", "rate", draws.alias("draws"))
              .select("source", "draws", cumulative_poisson(F.col("rate") / F.col("draws")).alias("sums")))
    if rates.count() <= MOST_BROADCAST:
        tables = F.broadcast(tables)
    packed = docs.select(F.struct(*columns).alias("row"), F.col(source_col).cast("string").alias("its_source"))
    drawn = F.transform(F.sequence(F.lit(1), "draws"), lambda k: F.shiftrightunsigned(
        F.when(k == 1, F.col("hash")).otherwise(F.xxhash64("hash", k)), 11) / F.lit(float(1 << 53)))
    copies = F.aggregate(drawn, F.lit(0), lambda n, x: n + F.size(F.filter("sums", lambda s: s <= x)))
    return (packed.join(tables, F.col("its_source").eqNullSafe(F.col("source")))
            .withColumn("hash", F.xxhash64(F.lit(seed), "row"))
            .select("row", copies.alias("copies")).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
            .withColumn("place", F.xxhash64(F.lit(seed + 1), "row", "copy"))
            .repartition("place").sortWithinPartitions("place").select("row.*", "copy"))
