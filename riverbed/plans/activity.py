"""Window-count jobs over the activity topic, wired from a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the activity topic is the
``activity_messages`` envelope table in that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions import timefmt as TF
from riverbed.functions.timefmt import epoch_ms_to_timestamp
from riverbed.functions import jsonfields as J
from riverbed.operators import windows as W
from riverbed.operators.decode import activity_strict_decode as _decode
from riverbed.plans.tables import materialize, table

RULES = W.DEFAULT_RULES


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "activity_messages")


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly decoded activity events, with the message timestamp kept for arrival order,
    computed once (the running watermark reads them in two branches)."""
    return materialize(_decode(_messages(spark, data_dir), keep_timestamp=True))


def classes(spark: SparkSession, data_dir: str, rules: W.WindowRules = RULES) -> DataFrame:
    """Decoded events with watermark trace and lateness class, computed once per job."""
    return materialize(W.lateness_classes(W.watermark_trace(decoded(spark, data_dir), rules), rules))


def activity_strict_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decode(_messages(spark, data_dir))


def iso_to_epoch_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """event_time text of every object message with a string event_time, and its epoch ms."""
    msgs = _messages(spark, data_dir).select("partition", "offset", F.col("value").cast("string").alias("__text"))
    staged = J.with_parsed(msgs, F.col("__text"), "__json", whole_message=False)
    kind = F.call_function("schema_of_variant", J.field(F.col("__json"), "event_time"))
    text = F.call_function("try_variant_get", F.col("__json"), F.lit("$.event_time"), F.lit("string"))
    return (staged.filter(F.col("__json").isNotNull() & J.is_object_text(F.col("__text")) & (kind == "STRING"))
            .select("partition", "offset", text.alias("event_time"))
            .withColumn("event_ms", TF.iso_to_epoch_ms(F.col("event_time"))))


def epoch_ms_to_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decode(_messages(spark, data_dir)).select(
        "partition", "offset", "event_ms", TF.epoch_ms_to_iso(F.col("event_ms")).alias("utc_text"))


def watermark_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.watermark_trace(decoded(spark, data_dir), RULES).select(
        "partition", "offset", "arrival_rank", "event_ms", "watermark_before", "watermark_after")


def lateness_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return classes(spark, data_dir).select(
        "partition", "offset", "event_ms",
        epoch_ms_to_timestamp(F.col("window_start_ms")).alias("window_start"),
        epoch_ms_to_timestamp(F.col("window_end_ms")).alias("window_end"),
        "watermark_ms", "class")


def window_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.window_firings(classes(spark, data_dir), RULES)


def window_firings_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firing log of a topic with several partitions, where windows wait for the slowest one."""
    events = materialize(_decode(table(spark, data_dir, "activity_partitioned_messages"), keep_timestamp=True))
    return W.window_firings(materialize(W.lateness_classes(W.common_watermark_trace(events, RULES), RULES)), RULES)


def window_final_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.window_final_counts(classes(spark, data_dir), RULES)


def open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.open_windows(classes(spark, data_dir), RULES)


def dropped_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dropped_late_events(classes(spark, data_dir))


def window_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.window_message_counts(_decode(_messages(spark, data_dir)), RULES.size_ms)


def window_counts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.window_counts_by_user(classes(spark, data_dir), RULES)


def window_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.window_report_lines(window_firings(spark, data_dir))


def late_event_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.late_event_delay_profile(classes(spark, data_dir))
