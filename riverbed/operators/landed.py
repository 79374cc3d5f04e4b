"""Checks of a landed Parquet folder: row count, preview and a per-partition offset audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Offsets that share a bucket when messages are matched with stored offset ranges.
OFFSETS_IN_BUCKET = 1000


def row_count(landed: DataFrame) -> DataFrame:
    """One row: ``row_count``, repeated rows counted each time."""
    return landed.agg(F.count(F.lit(1)).alias("row_count"))


def preview(landed: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` stored rows, in no particular order."""
    return landed.limit(n)


def verify(landed: DataFrame, n: int = 20) -> DataFrame:
    """Print the row count and the first ``n`` rows untruncated; return the count row."""
    counted = row_count(landed)
    print(f"row_count={counted.first()['row_count']}")
    preview(landed, n).show(n, truncate=False)
    return counted


def offset_audit(landed: DataFrame) -> DataFrame:
    """Per (topic, partition): rows, distinct offsets, repeated rows, the offset range and how
    many offsets inside it no row has."""
    per = landed.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    return per.select(
        "topic", "partition", "rows", "distinct_offsets",
        (F.col("rows") - F.col("distinct_offsets")).alias("duplicate_rows"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"))


def duplicate_rows(landed: DataFrame) -> DataFrame:
    """Messages stored more than once in a landed folder: ``topic, partition, offset, copies``
    and whether every copy is identical in all columns (``identical``)."""
    cols = landed.columns
    per_row = landed.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return (per_row.groupBy("topic", "partition", "offset")
            .agg(F.sum("__n").alias("copies"), F.count(F.lit(1)).alias("__variants"))
            .filter(F.col("copies") > 1)
            .select("topic", "partition", "offset", F.col("copies").cast("long").alias("copies"),
                    (F.col("__variants") == 1).alias("identical")))


def offset_bucket(offset: str) -> Column:
    return F.expr(f"({offset}) div {OFFSETS_IN_BUCKET}")


def bucketed_ranges(log: DataFrame) -> DataFrame:
    """One row for each bucket of offsets that a stored range touches, so that messages meet only
    the ranges around them in a join on ``topic, partition, bucket``."""
    return log.where("end_offset > start_offset").withColumn(
        "bucket", F.explode(F.sequence(offset_bucket("start_offset"), offset_bucket("end_offset - 1"))))


def lost_messages(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Messages that an ingest skipped for good: no range of ``log`` (``topic, partition, start_offset,
    end_offset``) holds their offset, though a later one of their partition was stored."""
    ends = log.groupBy("topic", "partition").agg(F.max("end_offset").alias("stored_to"))
    ranges = bucketed_ranges(log.select("topic", "partition", "start_offset", "end_offset")).alias("r")
    past = (messages.join(ends, ["topic", "partition"]).where(F.col("offset") < F.col("stored_to")).drop("stored_to")
            .dropDuplicates(["topic", "partition", "offset"]).withColumn("bucket", offset_bucket("offset")).alias("m"))
    return past.join(ranges, F.expr("m.topic = r.topic AND m.partition = r.partition AND m.bucket = r.bucket "
                                    "AND m.offset >= r.start_offset AND m.offset < r.end_offset"), "left_anti").drop("bucket")
