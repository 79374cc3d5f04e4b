"""User-totals jobs over the value and rule topics, wired from a data folder.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; the topics are the
``value_messages`` and ``rule_messages`` envelope tables in that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.exactsum import ExactSum
from riverbed.operators import totals as U
from riverbed.operators.decode import rule_strict_decode as _rules
from riverbed.operators.decode import value_event_strict_decode as _values
from riverbed.plans.tables import materialize, table

RULES = U.DEFAULT_RULES
# Instant of the as-of snapshot: 2026-03-02T11:00:00Z.
ASOF_MS = 1_772_449_200_000


def value_event_strict_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _values(table(spark, data_dir, "value_messages"))


def rule_strict_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rules(table(spark, data_dir, "rule_messages"))


def blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.blocklist(rule_strict_decode(spark, data_dir))


def rule_acknowledgements(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rule_strict_decode(spark, data_dir)
    return rules.select("partition", "offset", "clock_ms", "blocked_user",
                        U.rule_line(rules["blocked_user"]).alias("line"))


def accepted_value_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.accepted_events(value_event_strict_decode(spark, data_dir), blocklist(spark, data_dir))


def _flagged_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events flagged against the blocklist, computed once for jobs that read accepted
    and ignored events in several branches."""
    return materialize(U.flag_blocked(value_event_strict_decode(spark, data_dir), blocklist(spark, data_dir)))


def _accepted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.accepted_from(_flagged_once(spark, data_dir))


def ignored_value_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.ignored_events(value_event_strict_decode(spark, data_dir), blocklist(spark, data_dir))


def ttl_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.ttl_running_totals(_accepted_once(spark, data_dir), RULES)


def user_totals_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load of each user on the expiring totals, to size buckets and spot hot users."""
    return U.skew_profile(materialize(ttl_running_totals(spark, data_dir)), RULES)


def user_live_totals_asof(spark: SparkSession, data_dir: str, at_ms: int = ASOF_MS) -> DataFrame:
    """Live totals at ``at_ms``; only messages whose clock can be live then are decoded, selected
    on the stored timestamp so the Parquet scan skips the rest."""
    lo_us, hi_us = (at_ms - RULES.ttl_ms + 1) * 1000, (at_ms + 1) * 1000
    messages = spark.read.parquet(f"{data_dir.rstrip('/')}/value_messages.parquet").filter(
        (F.col("timestamp") >= F.call_function("timestamp_micros", F.lit(lo_us)))
        & (F.col("timestamp") < F.call_function("timestamp_micros", F.lit(hi_us))))
    events = _values(messages)
    return U.live_totals_asof(U.accepted_events(events, blocklist(spark, data_dir)), blocklist(spark, data_dir),
                              at_ms, RULES)


def user_event_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = _flagged_once(spark, data_dir)
    return U.user_event_outcomes(U.accepted_from(flagged), U.ignored_from(flagged), blocklist(spark, data_dir))


def first_snapshot_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.first_snapshot_times(accepted_value_events(spark, data_dir), RULES)


def user_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_snapshots(_accepted_once(spark, data_dir), blocklist(spark, data_dir), RULES)


def user_log_union(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = _flagged_once(spark, data_dir)
    accepted = U.accepted_from(flagged)
    blocks = blocklist(spark, data_dir)
    exact = ExactSum.of(accepted, "value")
    running = U.ttl_running_totals(accepted, RULES, ("event_type", "payload_time"), exact)
    return U.user_log_union(running, U.ignored_from(flagged), rule_strict_decode(spark, data_dir),
                            U.user_snapshots(accepted, blocks, RULES, exact))


def user_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_report_lines(user_log_union(spark, data_dir))
