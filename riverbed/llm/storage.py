"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riverbed.session import ensure_checkpoint_dir
from riverbed.sources.fs import delete_tree


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, on storage that all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/riverbed-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet once and read it back.

    Several later steps can then read it without computing it again, and a lost executor costs
    only the tasks that it was running.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a table that is read in this block only.  Its folder is removed at the end."""
    path = new_folder(df.sparkSession, name)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        delete_tree(df.sparkSession, path)
