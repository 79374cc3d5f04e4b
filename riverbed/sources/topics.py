"""Message topics as DataFrames of envelopes.

An envelope row is one message: ``key binary, value binary, topic string, partition int,
offset bigint, timestamp timestamp``.  ``(topic, partition, offset)`` identifies a message and
arrival order is ``(timestamp, partition, offset)``.

A topic is either a Kafka topic (when the Kafka connector is on the classpath) or, offline, a
folder of Parquet envelope files.  Publishing appends files to the folder; a streaming read takes
the files in the order they were written, so each publish call acts as one producer flush.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic folder (or table file) of envelopes as a batch DataFrame."""
    return spark.read.parquet(path)


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an offline topic folder as a stream from its earliest message.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(path)


def kafka_options(servers: str, topic: str, group_id: str | None = None, most_offsets: int | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source to read a topic from its earliest offset.

    ``group_id`` is the consumer group that the brokers see, for quotas, access rules and
    monitoring.  Where to go on after a restart is kept in the checkpoint, not in the group, so a
    message is neither lost nor read twice.  ``most_offsets`` bounds a micro-batch.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest"}
    if group_id:
        options["kafka.group.id"] = group_id
    if most_offsets:
        options["maxOffsetsPerTrigger"] = str(most_offsets)
    return options


def stream_kafka(spark: SparkSession, servers: str, topic: str, group_id: str | None = None,
                 most_offsets: int | None = None) -> DataFrame:
    """Read a Kafka topic as a stream of envelopes (see ``kafka_options``)."""
    reader = spark.readStream.format("kafka").options(**kafka_options(servers, topic, group_id, most_offsets))
    return reader.load().select(*ENVELOPE_COLUMNS)


def arrival_ms(ts: Column) -> Column:
    """Message timestamp as whole epoch milliseconds, fraction cut off."""
    return F.call_function("unix_millis", ts.cast("timestamp"))


def message_text(messages: DataFrame) -> DataFrame:
    """Key and value bytes read as UTF-8 text, with the arrival metadata."""
    return messages.select(
        "topic", "partition", "offset",
        arrival_ms(F.col("timestamp")).alias("arrival_ms"),
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"),
    )


def to_envelopes(df: DataFrame, topic: str, key: Column, value: Column,
                 partition: Column | None = None, offset: Column | None = None,
                 timestamp: Column | None = None) -> DataFrame:
    """Shape rows into envelope rows of one topic."""
    return df.select(
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        (partition if partition is not None else F.lit(0)).cast("int").alias("partition"),
        (offset if offset is not None else F.lit(None)).cast("long").alias("offset"),
        (timestamp if timestamp is not None else F.current_timestamp()).cast("timestamp").alias("timestamp"),
    )


def publish(envelopes: DataFrame, path: str) -> None:
    """Append envelope rows to an offline topic folder; returns once every file is committed."""
    envelopes.select(*ENVELOPE_COLUMNS).write.mode("append").parquet(path)


def publish_kafka(envelopes: DataFrame, servers: str, topic: str) -> None:
    """Publish key/value rows to a Kafka topic; returns once the producer has flushed."""
    (envelopes.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def spread(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Hash-partition ``df`` by message identity when it has fewer partitions than the session
    has cores (a topic stored as one large file, or a micro-batch read from one file)."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *(keys or ["partition", "offset"]))
    return df
