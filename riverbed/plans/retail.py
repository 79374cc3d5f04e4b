"""Retail ingest jobs over the CSV lines, the retail topics and a landed folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators import landed as L
from riverbed.operators import retail as R
from riverbed.operators.decode import rejects
from riverbed.plans.tables import table
from riverbed.session import scratch_path
from riverbed.sources.topics import message_text


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "retail_csv_lines")


def retail_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.csv_scan(_lines(spark, data_dir))


def retail_csv_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.csv_typing(retail_csv_scan(spark, data_dir))


def retail_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.message_keys(retail_csv_typing(spark, data_dir))


def retail_avro_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avro_encode(retail_csv_typing(spark, data_dir))


def retail_json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.json_encode(retail_csv_typing(spark, data_dir))


def retail_avro_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.avro_decode(table(spark, data_dir, "retail_avro_messages"))


def retail_archive_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.archive_flatten(table(spark, data_dir, "retail_avro_messages"))


def retail_json_lenient_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.json_lenient_decode(table(spark, data_dir, "retail_json_messages"))


JSON_TOPICS = ["retail_json_messages", "activity_messages", "value_messages", "rule_messages"]


def message_text_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value text of the four JSON topics with their arrival metadata."""
    frames = [message_text(table(spark, data_dir, t)) for t in JSON_TOPICS]
    return reduce(DataFrame.unionByName, frames)


def strict_decode_rejects(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Messages the strict activity, value and rule decoders drop, written to a quarantine table
    (``out_path``, or a fresh folder under the checkpoint folder) and read back."""
    frames = [rejects(table(spark, data_dir, "activity_messages"), "activity"),
              rejects(table(spark, data_dir, "value_messages"), "value"),
              rejects(table(spark, data_dir, "rule_messages"), "rule")]
    quarantined = reduce(DataFrame.unionByName, frames)
    path = out_path or scratch_path(spark, "rejects")
    quarantined.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def landed_parquet_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.verify(table(spark, data_dir, "retail_landed"))


def landed_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return L.preview(table(spark, data_dir, "retail_landed"), n)


def landed_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.offset_audit(table(spark, data_dir, "retail_landed"))


def landed_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.duplicate_rows(table(spark, data_dir, "retail_landed"))
