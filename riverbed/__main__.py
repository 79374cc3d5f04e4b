"""Run a streaming job from the command line, for example with ``spark-submit``.

    python -m riverbed json-ingest --kafka broker:9092 --group retail-ingest --topic retail-lines \\
        --output s3a://lake/retail --checkpoint s3a://lake/checkpoints/retail

Without ``--kafka``, topics are folders of envelope files.  A job reads what its topics hold and
stops; started again with the same checkpoint, it goes on where it stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from riverbed.plans import ingest, jobs
from riverbed.session import REQUIRED_CONF
from riverbed.sources import topics

JOBS = {
    "avro-ingest": (ingest.ingest_avro, "land Avro retail lines in a Parquet folder", 1),
    "json-ingest": (ingest.ingest_json, "land JSON retail lines in a Parquet folder", 1),
    "window-counts": (jobs.run_window_job, "count activity events in windows", 1),
    "user-totals": (jobs.run_user_totals_job, "expiring totals of each user; topics: values, then rules", 2),
}


def arguments(given: list[str] | None = None) -> argparse.Namespace:
    """Parse the command line; the number of topics must fit the job."""
    parser = argparse.ArgumentParser(prog="riverbed", description="Run a streaming job until its topics are read.")
    parser.add_argument("job", choices=JOBS, help="; ".join(f"{name}: {text}" for name, (_, text, _) in JOBS.items()))
    parser.add_argument("--topic", action="append", required=True, help="topic name, or folder without --kafka; repeat for more")
    parser.add_argument("--kafka", metavar="SERVERS", help="Kafka brokers to read the topics from")
    parser.add_argument("--group", help="consumer group that the brokers see")
    parser.add_argument("--output", required=True, help="folder for the result")
    parser.add_argument("--checkpoint", required=True, help="folder that remembers what has been read")
    found = parser.parse_args(given)
    wanted = JOBS[found.job][2]
    if len(found.topic) != wanted:
        parser.error(f"{found.job} reads {wanted} topic(s)")
    return found


def stream(spark: SparkSession, topic: str, servers: str | None, group: str | None) -> DataFrame:
    return topics.stream_kafka(spark, servers, topic, group) if servers else topics.stream_topic(spark, topic)


def main(given: list[str] | None = None) -> None:
    args = arguments(given)
    builder = SparkSession.builder.appName(f"riverbed-{args.job}")
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    read = [stream(spark, topic, args.kafka, args.group) for topic in args.topic]
    JOBS[args.job][0](spark, *read, args.output, args.checkpoint)


if __name__ == "__main__":
    main()
