"""Small filesystem checks through Hadoop's FileSystem API, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path``; empty when it does not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p)]


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder holds data files or a streaming sink log."""
    return any(not n.startswith((".", "_")) or n == "_spark_metadata" for n in children(spark, path))


def is_checkpoint(spark: SparkSession, checkpoint: str) -> bool:
    """True when a streaming query has used this checkpoint, even if it stopped within its first
    micro-batch: the query's identity is written before any data."""
    return "metadata" in children(spark, checkpoint)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a folder; ``new_path`` must not exist."""
    fs, p = _fs_path(spark, path)
    if not fs.rename(p, _fs_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path!r} to {new_path!r}")


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder the caller created itself."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
