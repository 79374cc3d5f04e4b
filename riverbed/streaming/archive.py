"""Streaming archive of the activity topic in which a message published again is stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.operators.decode import activity_strict_decode
from riverbed.operators.scan import Running, ordered_scan
from riverbed.sources.topics import ENVELOPE_COLUMNS, arrival_ms, spread
from riverbed.streaming.ingest import guard_checkpoint
from riverbed.streaming.state import VersionedTable, write_once

RETRY_MS = 600_000


def without_retries(messages: DataFrame, latest: DataFrame | None, retry_ms: int = RETRY_MS) -> tuple[DataFrame, DataFrame]:
    """Split off retries: messages whose key and value bytes arrived less than ``retry_ms`` before.

    ``latest`` holds the last arrival of earlier contents (``content, at_ms``).  Returns the
    messages that are no retries and the next ``latest``, which covers only the last ``retry_ms``.
    """
    # The key's hash is of fixed length, so keys and values cannot run into each other.
    content = F.sha2(F.concat(F.coalesce(F.sha2("key", 256), F.lit("")), F.lit(" "), F.coalesce(F.sha2("value", 256), F.lit(""))), 256)
    rows = messages.select(*ENVELOPE_COLUMNS, content.alias("content"), arrival_ms(F.col("timestamp")).alias("at_ms"))
    if latest is not None:
        rows = rows.unionByName(latest, allowMissingColumns=True)
    # Carried rows have no partition and so come before messages of the same moment.
    scanned = ordered_scan(rows, ["content"], [F.col("at_ms"), F.col("timestamp"), F.col("partition"), F.col("offset")],
                           F.floor(F.col("at_ms") / retry_ms), [Running("earlier_ms", "max", F.col("at_ms"), inclusive=False)])
    first = F.col("earlier_ms").isNull() | (F.col("at_ms") - F.col("earlier_ms") >= retry_ms)
    kept = scanned.where(F.col("offset").isNotNull() & first).select(*ENVELOPE_COLUMNS)
    now = rows.agg(F.max("at_ms").alias("now_ms"))
    still_open = (rows.groupBy("content").agg(F.max("at_ms").alias("at_ms")).crossJoin(F.broadcast(now))
                  .where(F.col("at_ms") > F.col("now_ms") - retry_ms).drop("now_ms"))
    return kept, still_open


def start_activity_archive(spark: SparkSession, messages: DataFrame, output: str, checkpoint: str,
                           retry_ms: int = RETRY_MS) -> StreamingQuery:
    """Append decoded activity events to ``output``, each published message once, until the topic
    is drained.  A stopped job resumes from its checkpoint; messages must come in arrival order."""
    guard_checkpoint(spark, checkpoint, output)
    state = VersionedTable(spark, f"{checkpoint.rstrip('/')}/latest-arrivals")

    def step(batch: DataFrame, batch_id: int) -> None:
        version = state.latest_before(batch_id)
        kept, latest = without_retries(spread(batch), state.read(version) if version is not None else None, retry_ms)
        write_once(spark, activity_strict_decode(kept), f"{output.rstrip('/')}/batch={batch_id}")
        state.write(latest, batch_id)

    return (messages.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
