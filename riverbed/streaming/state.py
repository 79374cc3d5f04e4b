"""Versioned state tables for micro-batch jobs.

A job keeps its state as a small Parquet table per committed micro-batch under its checkpoint
folder: ``<root>/v=<batch_id>``.  A batch reads the newest version below its own id and writes its
own once, so re-running a batch after a failure reads the same input state and finds its
output already committed: the result is exactly once.  Outputs are never deleted; a state
version is removed only by the run that wrote it, once two newer versions exist.  Reading state back from storage also cuts the lineage that
would otherwise grow batch after batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riverbed.sources import fs


class VersionedTable:
    """Parquet versions of one table, keyed by micro-batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[int] = []

    def _versions(self) -> list[int]:
        out = []
        for name in fs.children(self.spark, self.root):
            if name.startswith("v="):
                version = int(name[2:])
                if "_SUCCESS" in fs.children(self.spark, f"{self.root}/{name}"):
                    out.append(version)
        return sorted(out)

    def latest_before(self, batch_id: int) -> int | None:
        """Newest committed version below ``batch_id``.  Batch ids are consecutive, so this is
        normally ``batch_id - 1`` and found with one existence check."""
        for version in range(batch_id - 1, -1, -1):
            if fs.exists(self.spark, f"{self.root}/v={version}/_SUCCESS"):
                return version
            if version == batch_id - 1 and not fs.exists(self.spark, self.root):
                return None
        return None

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/v={version}")

    def last(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the version of ``batch_id`` once and return it read back.

        Versions this object wrote earlier than ``batch_id - 1`` are removed: the newest two
        cover a re-run of the current batch, and older ones are never read again.
        """
        path = f"{self.root}/v={batch_id}"
        written = write_once(self.spark, df, path)
        if written:
            self._written.append(batch_id)
        for old in [v for v in self._written if v < batch_id - 1]:
            fs.delete_tree(self.spark, f"{self.root}/v={old}")
            self._written.remove(old)
        return self.spark.read.parquet(path)


def write_once(spark: SparkSession, df: DataFrame, path: str) -> bool:
    """Write ``df`` as Parquet to ``path`` unless an earlier attempt already committed it.

    Micro-batch steps are deterministic, so a committed folder (with ``_SUCCESS``) already holds
    exactly what a re-run would write.  Each attempt writes to a hidden folder of its own and
    renames it when complete, so a crash at any point leaves nothing that a reader or a re-run
    could count twice.  Files without ``_SUCCESS`` at ``path`` are set aside under a hidden name.
    Returns whether it wrote.
    """
    if fs.exists(spark, f"{path}/_SUCCESS"):
        return False
    hidden = f"{path.rsplit('/', 1)[0]}/_{{}}-{uuid.uuid4().hex}"
    df.write.parquet(hidden.format("attempt"))
    if fs.exists(spark, path):
        fs.rename(spark, path, hidden.format("incomplete"))
    fs.rename(spark, hidden.format("attempt"), path)
    return True
