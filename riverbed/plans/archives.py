"""Jobs that keep Parquet archives of topics whole, compact and free of copies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.landed import lost_messages
from riverbed.plans.ingest import table_as_topic
from riverbed.plans.tables import materialize, table
from riverbed.session import scratch_path
from riverbed.sources import fs, topics
from riverbed.streaming.archive import start_activity_archive
from riverbed.streaming.ingest import run_to_end

MESSAGE_ID = ["topic", "partition", "offset"]


def compact_folder(landed: DataFrame, output: str) -> DataFrame:
    """Rewrite a landed folder to the new folder ``output`` with every message once, in files
    ordered by message.  Raises if a message is missing there."""
    (landed.dropDuplicates(MESSAGE_ID).repartitionByRange(*MESSAGE_ID).sortWithinPartitions(*MESSAGE_ID)
     .write.parquet(output))
    compacted = landed.sparkSession.read.parquet(output)
    old, new = landed.select(MESSAGE_ID).alias("old"), compacted.select(MESSAGE_ID).alias("new")
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in MESSAGE_ID])
    if not old.join(new, same, "left_anti").isEmpty():
        raise RuntimeError(f"{output!r} lacks messages of the landed folder; keep the old one")
    return compacted


def backfill_gaps(messages: DataFrame, log: DataFrame, archive: str, added_log: str) -> None:
    """Append messages that an ingest skipped to ``archive`` and their offsets to ``added_log``.

    A second run adds nothing, also when the first one stopped between the two steps.
    """
    spark = messages.sparkSession
    bounds = ["topic", "partition", "start_offset", "end_offset"]
    log = log.select(bounds)
    for path, stored in ((added_log, bounds), (archive, [*MESSAGE_ID[:2], "offset AS start_offset", "offset + 1 AS end_offset"])):
        if fs.has_data_files(spark, path):
            log = log.unionByName(spark.read.parquet(path).selectExpr(*stored))
    lost = materialize(lost_messages(messages, log))
    lost.write.mode("append").parquet(archive)
    lost.selectExpr("topic", "partition", "offset AS start_offset", "offset + 1 AS end_offset").write.mode("append").parquet(added_log)


def landed_folder_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the landed retail folder into few files with every message stored once."""
    return compact_folder(table(spark, data_dir, "retail_landed"), scratch_path(spark, "compacted"))


def landed_gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activity messages that the ingest skipped for good and add them to an archive."""
    messages = table(spark, data_dir, "activity_partitioned_messages").select(
        *MESSAGE_ID, "timestamp", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    folder = scratch_path(spark, "backfill")
    backfill_gaps(messages, table(spark, data_dir, "activity_landing_log"), f"{folder}/archive", f"{folder}/added")
    return spark.read.parquet(f"{folder}/archive")


def activity_archive_without_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the activity topic as a stream, leaving out messages that producers sent again."""
    folder = scratch_path(spark, "activity-archive")
    run_to_end(start_activity_archive(spark, topics.stream_topic(spark, table_as_topic(data_dir, "activity_messages")),
                                      f"{folder}/events", f"{folder}/checkpoint"))
    return spark.read.parquet(f"{folder}/events").drop("batch")
