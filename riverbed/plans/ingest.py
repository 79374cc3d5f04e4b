"""Producer and ingest jobs: CSV lines -> keyed Avro/JSON topic -> Parquet folder.

``ingest_avro`` and ``ingest_json`` take any stream of envelopes: a Kafka topic
(``riverbed.sources.topics.stream_kafka``), a topic folder (``stream_topic``) or another.

Each query function takes ``(spark, data_dir)`` and returns a DataFrame.  Topics, outputs and
checkpoints of a run live in fresh folders under the session's checkpoint folder.
"""

from __future__ import annotations

import time
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators import retail as R
from riverbed.operators.scan import Running, ordered_scan
from riverbed.plans.tables import table
from riverbed.session import scratch_path
from riverbed.sources import topics
from riverbed.streaming import ingest as S

AVRO_TOPIC = "retail-lines-avro"
JSON_TOPIC = "retail-lines-json"
DESCRIPTION_FN = "description_passthrough"
SPACE_TRIM_FN = "trim_spaces"


def retail_messages(lines: DataFrame, fmt: str, topic: str, partitions: int = 1) -> DataFrame:
    """Envelope rows of keyed retail messages, one per data line.

    The key is the customer id as text, else the invoice number; the value is the Avro datum or
    the JSON object of the typed line.  Each file goes to one partition (by hash of its name) and
    offsets follow file and line order within a partition.
    """
    typed = R.csv_typing(R.csv_scan(lines))
    if fmt == "avro":
        valued = R.with_avro_value(typed, "__value")
    elif fmt == "json":
        valued = typed.withColumn("__value", R.json_value(typed))
    else:
        raise ValueError(f"unknown message format {fmt!r}")
    keyed = valued.select(
        "file_name", "line_no",
        F.pmod(F.xxhash64("file_name"), F.lit(partitions)).cast("int").alias("partition"),
        F.encode(R.message_key(F.col("customer_id"), F.col("invoice_no")), "UTF-8").alias("key"),
        F.col("__value").alias("value"))
    numbered = ordered_scan(
        keyed, keys=["partition"], order=[F.col("file_name"), F.col("line_no")],
        bucket=F.struct(F.col("file_name"), F.floor(F.col("line_no") / 1_000_000)),
        aggs=[Running("__n", "count", F.lit(1))])
    return topics.to_envelopes(numbered, topic, F.col("key"), F.col("value"),
                               partition=F.col("partition"), offset=F.col("__n") - 1)


def publish_retail_lines(lines: DataFrame, topic_path: str, fmt: str, topic: str, partitions: int = 1) -> None:
    """Publish every data line to an offline topic folder; returns when all are committed."""
    topics.publish(retail_messages(lines, fmt, topic, partitions), topic_path)


def _published(spark: SparkSession, data_dir: str, fmt: str, topic: str) -> str:
    path = scratch_path(spark, f"topic-{topic}")
    publish_retail_lines(table(spark, data_dir, "retail_csv_lines"), path, fmt, topic)
    return path


def retail_csv_to_avro_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer job: publish the CSV lines as keyed Avro messages; returns the topic's messages."""
    path = _published(spark, data_dir, "avro", AVRO_TOPIC)
    return topics.read_topic(spark, path).select("key", "value")


def retail_csv_to_json_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer job: publish the CSV lines as keyed JSON messages; returns the topic's messages."""
    path = _published(spark, data_dir, "json", JSON_TOPIC)
    return topics.read_topic(spark, path).select("key", "value")


def ingest_avro(spark: SparkSession, messages: DataFrame, output: str, checkpoint: str,
                timeout_s: float | None = None) -> DataFrame:
    """Drain a stream of Avro messages into ``output`` and return the folder's content."""
    S.run_to_end(S.start_avro_ingest(spark, messages, output, checkpoint), timeout_s)
    return spark.read.parquet(output)


def ingest_json(spark: SparkSession, messages: DataFrame, output: str, checkpoint: str, timeout_s: float | None = None,
                query_name: str = "retail-json-ingest", description_fn: str | None = None) -> DataFrame:
    """Drain a stream of JSON messages through the SQL insert into ``output``; returns its content.

    ``description_fn`` names a registered SQL function to apply to the description.
    """
    sink = f"retail_sink_{uuid.uuid4().hex[:8]}"
    try:
        S.run_to_end(S.start_json_ingest(spark, messages, output, checkpoint, query_name=query_name,
                                         description_fn=description_fn, sink_table=sink), timeout_s)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {sink}")
    return spark.read.parquet(output)


def table_as_topic(data_dir: str, name: str) -> str:
    """Path pattern under which a stored envelope table reads as a topic stream."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def table_as_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored envelope table read as a topic, from its earliest message."""
    return topics.stream_topic(spark, table_as_topic(data_dir, name))


def _run_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def retail_avro_topic_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest of the Avro retail topic until drained; returns the landed rows."""
    output, checkpoint = _run_dirs(spark, "avro-ingest")
    return ingest_avro(spark, table_as_stream(spark, data_dir, "retail_avro_messages"), output, checkpoint)


def retail_json_topic_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming ingest of the JSON retail topic until every message is processed."""
    output, checkpoint = _run_dirs(spark, "json-ingest")
    return ingest_json(spark, table_as_stream(spark, data_dir, "retail_json_messages"), output, checkpoint)


def register_space_trim(spark: SparkSession, name: str = SPACE_TRIM_FN) -> str:
    """Register a SQL function that removes the spaces at both ends of a text, and nothing else."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(description STRING) RETURNS STRING RETURN trim(BOTH ' ' FROM description)")
    return name


def retail_json_ingest_with_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON ingest with a function of the caller's on every description: here one that trims spaces."""
    output, checkpoint = _run_dirs(spark, "json-ingest-function")
    return ingest_json(spark, table_as_stream(spark, data_dir, "retail_json_messages"), output, checkpoint,
                       description_fn=register_space_trim(spark))


def retail_csv_to_parquet_via_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: publish the CSV lines as Avro messages, then ingest the topic into Parquet."""
    topic_path = _published(spark, data_dir, "avro", AVRO_TOPIC)
    output, checkpoint = _run_dirs(spark, "avro-e2e")
    return ingest_avro(spark, topics.stream_topic(spark, topic_path), output, checkpoint)


def retail_csv_to_parquet_via_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: publish the CSV lines as JSON messages, then ingest them through the SQL insert."""
    topic_path = _published(spark, data_dir, "json", JSON_TOPIC)
    output, checkpoint = _run_dirs(spark, "json-e2e")
    return ingest_json(spark, topics.stream_topic(spark, topic_path), output, checkpoint)


def retail_sql_insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the leniently decoded JSON topic into a Parquet table by SQL; returns the table's rows."""
    decoded = R.json_lenient_decode(table(spark, data_dir, "retail_json_messages"), keep=[])
    output = scratch_path(spark, "sql-insert")
    S.insert_retail_lines(spark, decoded, output)
    return spark.read.parquet(output)


def register_description_passthrough(spark: SparkSession, delay_ms: float = 0.0,
                                     name: str = DESCRIPTION_FN) -> str:
    """Register a per-row SQL function on description that returns its input unchanged, with an
    optional artificial delay per row (to study the cost of a Python function in the plan)."""

    @F.pandas_udf("string")
    def passthrough(description: pd.Series) -> pd.Series:
        if delay_ms:
            time.sleep(delay_ms * len(description) / 1000.0)
        return description

    spark.udf.register(name, passthrough)
    return name


def description_udf_passthrough(spark: SparkSession, data_dir: str, enabled: bool = True,
                                delay_ms: float = 0.0) -> DataFrame:
    """The insert-select with the description function on, or left out of the plan when off."""
    decoded = R.json_lenient_decode(table(spark, data_dir, "retail_json_messages"), keep=[])
    fn = register_description_passthrough(spark, delay_ms) if enabled else None
    return S.retail_insert_select(spark, decoded, fn)
