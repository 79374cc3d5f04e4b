"""Reports on landed retail lines, ingest delay and activity sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.landed import bucketed_ranges, offset_bucket
from riverbed.operators.scan import Running, ordered_scan
from riverbed.plans.activity import activity_strict_decode
from riverbed.plans.tables import table
from riverbed.session import scratch_path

SALES_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) ([01]?\d|2[0-3]):[0-5]\d\z"
FUNNEL = ["view_product", "add_to_cart", "checkout_start", "purchase"]
SESSION_GAP_MS = 1_800_000
MINUTE_MS = 60_000


def landed_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, units and net revenue per day and country, written as a Parquet table.

    A message that landed more than once counts once.  Lines whose date is not valid are
    reported under a null day.
    """
    lines = table(spark, data_dir, "retail_landed").dropDuplicates(["topic", "partition", "offset"])
    part = lambda k: F.lpad(F.regexp_extract("invoice_date", SALES_DATE, k), 2, "0")
    year = F.regexp_extract("invoice_date", SALES_DATE, 3)
    day = F.concat_ws("-", year, part(1), part(2)).try_cast("date")
    report = lines.groupBy(F.when(F.col("invoice_date").rlike(SALES_DATE), day).alias("sales_day"), "country").agg(
        F.count("*").alias("lines"), F.countDistinct("invoice_no").alias("invoices"),
        F.countDistinct("customer_id").alias("customers"), F.sum("quantity").cast("long").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))
    path = scratch_path(spark, "sales-report")
    report.write.parquet(path)
    return spark.read.parquet(path)


def products_bought_together(spark: SparkSession, data_dir: str, least_percent: int = 1) -> DataFrame:
    """Pairs of products that are together on at least ``least_percent`` % of all invoices, with
    their lift.  Cancellations are left out.

    Only products that are themselves on so many invoices can be in such a pair, so the number of
    pairs that an invoice gives is bounded however long it is.
    """
    baskets = (table(spark, data_dir, "retail_landed").where(~F.col("invoice_no").startswith("C"))
               .select("invoice_no", F.col("stock_code").alias("code")).distinct())
    total = baskets.agg(F.countDistinct("invoice_no").alias("all_invoices"))
    often = F.expr(f"100 * invoices >= {int(least_percent)} * all_invoices")
    common = (baskets.groupBy("code").agg(F.count("*").alias("invoices")).join(F.broadcast(total)).where(often))
    kept = baskets.join(common, "code")
    a = kept.select("invoice_no", F.col("code").alias("code_a"), F.col("invoices").alias("invoices_a"), "all_invoices")
    b = kept.select("invoice_no", F.col("code").alias("code_b"), F.col("invoices").alias("invoices_b"))
    pairs = a.join(b, "invoice_no").where("code_a < code_b").groupBy(
        "code_a", "code_b", "invoices_a", "invoices_b", "all_invoices").agg(F.count("*").alias("invoices"))
    return pairs.where(often).select(
        "code_a", "code_b", F.col("invoices").alias("invoices_together"), "invoices_a", "invoices_b",
        (F.col("invoices").cast("double") * F.col("all_invoices") / (F.col("invoices_a") * F.col("invoices_b"))).alias("lift"))


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition, how long messages wait until they land, to size triggers.

    Stored offset ranges are cut into buckets, so messages meet only the ranges around them.  The
    percentiles are exact and come from the number of messages with each delay.
    """
    messages = table(spark, data_dir, "activity_partitioned_messages").select("topic", "partition", "offset", "timestamp")
    ranges = bucketed_ranges(table(spark, data_dir, "activity_landing_log")).drop("batch_id")
    landed = (messages.withColumn("bucket", offset_bucket("offset")).join(ranges, ["topic", "partition", "bucket"])
              .where("offset >= start_offset AND offset < end_offset")
              .groupBy("topic", "partition", "offset").agg(F.min("landed_at").alias("landed_at")))
    micros = F.unix_micros("landed_at") - F.unix_micros("timestamp")
    delays = messages.join(landed, ["topic", "partition", "offset"], "left").groupBy(
        "topic", "partition", ((micros - F.pmod(micros, F.lit(1000))) / 1000).cast("long").alias("delay")).agg(
        F.count("*").alias("n"))
    totals = delays.groupBy("topic", "partition").agg(
        F.sum("n").alias("messages"), F.coalesce(F.sum(F.when(F.col("delay").isNotNull(), F.col("n"))), F.lit(0)).alias("landed_messages"),
        F.max("delay").alias("max_delay_ms"))
    ranked = ordered_scan(delays.where("delay IS NOT NULL"), ["topic", "partition"], [F.col("delay")],
                          F.floor(F.col("delay") / MINUTE_MS), [Running("upto", "sum", F.col("n"))])
    at = lambda percent: F.min(F.when(F.col("upto") * 100 >= F.col("landed_messages") * percent, F.col("delay")))
    return totals.join(ranked, ["topic", "partition"], "left").groupBy(
        "topic", "partition", "messages", "landed_messages", "max_delay_ms").agg(
        at(50).alias("median_delay_ms"), at(95).alias("p95_delay_ms")).select(
        "topic", "partition", "messages", "landed_messages", "median_delay_ms", "p95_delay_ms", "max_delay_ms")


def activity_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each user, parted by 30 minutes without an event, and how many steps from
    viewing a product to purchase each one took in order.

    Events are put in order within single minutes only, so a user with very many of them is
    spread over tasks.  A minute is summed up as the step it leads to from every step; a session
    applies its minutes one after the other.
    """
    events = activity_strict_decode(spark, data_dir).select(
        "user_id", "event_type", "event_ms", F.struct("event_ms", "partition", "offset").alias("at"),
        F.floor(F.col("event_ms") / MINUTE_MS).alias("minute"))
    follows = ordered_scan(events, ["user_id"], [F.col("at")], F.col("minute"),
                           [Running("earlier_ms", "max", F.col("event_ms"), inclusive=False)])
    starts = F.col("earlier_ms").isNull() | (F.col("event_ms") - F.col("earlier_ms") >= SESSION_GAP_MS)
    sessions = ordered_scan(follows, ["user_id"], [F.col("at")], F.col("minute"),
                            [Running("session_ms", "max", F.when(starts, F.col("event_ms")))])
    own = Window.partitionBy("user_id", "session_ms", "minute")
    steps = range(len(FUNNEL))
    for further in steps:  # when a minute that begins at step ``first`` takes each later step
        taken = {}
        for first in steps[:len(FUNNEL) - further]:
            last = first + further
            later = F.col("at") > F.col(f"from{first}_{last - 1}") if further else F.lit(True)
            taken[f"from{first}_{last}"] = F.min(F.when((F.col("event_type") == FUNNEL[last]) & later, F.col("at"))).over(own)
        sessions = sessions.withColumns(taken)
    leads = [sum((F.col(f"from{first}_{last}").isNotNull().cast("int") for last in steps[first:]), F.lit(first)) for first in steps]
    minutes = sessions.groupBy("user_id", "session_ms", "minute").agg(
        F.max("event_ms").alias("last_ms"), F.count("*").alias("n"), F.max(F.array(*leads, F.lit(len(FUNNEL)))).alias("leads"))
    return minutes.groupBy("user_id", "session_ms").agg(
        F.timestamp_millis("session_ms").alias("session_start"), F.timestamp_millis(F.max("last_ms")).alias("session_end"),
        F.sum("n").alias("events"), F.aggregate(
            F.array_sort(F.collect_list(F.struct("minute", "leads"))), F.lit(0),
            lambda step, minute: F.get(minute["leads"], step)).alias("funnel_step")).drop("session_ms")
