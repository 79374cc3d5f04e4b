"""Streaming ingest of the retail topics into append-only Parquet folders.

Both ingests read a topic from its earliest message, decode it, and append to an unpartitioned
Parquet folder with a checkpoint, so a stopped query resumes where it stopped with no message
lost or written twice.  The file sink's own log in the folder makes each micro-batch visible
exactly once.

A checkpoint belongs to its output folder: starting with a fresh checkpoint on a folder that
already holds data would restart batch numbering and silently skip batches, so it is refused.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riverbed.operators import retail as R
from riverbed.sources import fs

RETAIL_COLUMNS_DDL = ("invoice_no STRING, stock_code STRING, description STRING, quantity INT, "
                      "invoice_date STRING, unit_price DOUBLE, customer_id INT, country STRING")

# The insert-select of the JSON ingest; {description} is the description column or a
# registered per-row function applied to it.
RETAIL_SELECT_SQL = ("SELECT invoice_no, stock_code, {description} AS description, quantity, invoice_date, "
                     "unit_price, customer_id, country FROM {source}")


def guard_checkpoint(spark: SparkSession, checkpoint: str, output: str) -> None:
    """Refuse a fresh checkpoint on an output folder that already holds data."""
    if not fs.is_checkpoint(spark, checkpoint) and fs.has_data_files(spark, output):
        raise ValueError(
            f"output folder {output!r} already holds data but checkpoint {checkpoint!r} is new; "
            "resume with the checkpoint that wrote it")


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_avro_ingest(spark: SparkSession, messages: DataFrame, output: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None,
                      query_name: str | None = None) -> StreamingQuery:
    """Decode and flatten a streaming Avro retail topic and append it to ``output``.

    ``available_now=True`` drains the backlog and stops; otherwise the query runs on.  A value that
    does not decode stops the query with an error.
    """
    guard_checkpoint(spark, checkpoint, output)
    flat = R.archive_flatten(messages)
    writer = (flat.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", output))
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start()


def declare_sink_table(spark: SparkSession, output: str, name: str | None = None) -> str:
    """Declare the Parquet folder as a SQL table of retail lines; returns the table name."""
    name = name or f"retail_sink_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({RETAIL_COLUMNS_DDL}) USING parquet LOCATION '{output}'")
    return name


def retail_insert_select(spark: SparkSession, decoded: DataFrame, description_fn: str | None = None,
                         view: str | None = None) -> DataFrame:
    """Expose decoded retail lines as a SQL table and select the eight columns from it.

    ``description_fn`` names a registered SQL function applied to description; when None the
    function is not part of the query at all.
    """
    view = view or f"retail_json_lines_{uuid.uuid4().hex[:8]}"
    decoded.createOrReplaceTempView(view)
    description = f"{description_fn}(description)" if description_fn else "description"
    return spark.sql(RETAIL_SELECT_SQL.format(description=description, source=view))


def insert_retail_lines(spark: SparkSession, decoded: DataFrame, output: str, description_fn: str | None = None) -> None:
    """Declare decoded lines and the Parquet folder ``output`` as SQL tables and run the insert-select
    from one into the other.  Only the folder remains; both declarations are dropped."""
    source, sink = f"retail_json_lines_{uuid.uuid4().hex[:8]}", declare_sink_table(spark, output)
    try:
        decoded.createOrReplaceTempView(source)
        description = f"{description_fn}(description)" if description_fn else "description"
        spark.sql(f"INSERT INTO {sink} " + RETAIL_SELECT_SQL.format(description=description, source=source))
    finally:
        spark.catalog.dropTempView(source)
        spark.sql(f"DROP TABLE {sink}")


def start_json_ingest(spark: SparkSession, messages: DataFrame, output: str, checkpoint: str,
                      query_name: str = "retail-json-ingest", available_now: bool = True,
                      processing_time: str | None = None, description_fn: str | None = None,
                      sink_table: str | None = None) -> StreamingQuery:
    """Decode a streaming JSON retail topic leniently, run the SQL insert-select and append the
    rows to the Parquet folder, declared as the SQL table ``sink_table``.  Unreadable messages are
    skipped."""
    guard_checkpoint(spark, checkpoint, output)
    decoded = R.json_lenient_decode(messages, keep=[])
    rows = retail_insert_select(spark, decoded, description_fn)
    sink = declare_sink_table(spark, output, sink_table)
    writer = (rows.writeStream.queryName(query_name).outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, processing_time).toTable(sink)


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until a drain-and-stop query has read everything; re-raise its failure.

    There is no limit by default.  If ``timeout_s`` passes first, the query is stopped and
    ``TimeoutError`` is raised, since its output is incomplete.
    """
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"the stream had not read all of its input after {timeout_s} s")
    error = query.exception()
    if error is not None:
        raise error


def wait_for_backlog(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until a long-running query without a file limit has read what its topics held at the
    start, which is its first micro-batch.

    There is no limit by default.  If ``timeout_s`` passes first, ``TimeoutError`` is raised; a
    query that ends before raises too.  Either way its output is incomplete.
    """
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    while not query.recentProgress:
        if not query.isActive:
            raise query.exception() or RuntimeError("the stream was stopped before it had read its backlog")
        if deadline is not None and time.monotonic() > deadline:
            raise TimeoutError(f"the stream had not read its backlog after {timeout_s} s")
        time.sleep(0.5)
