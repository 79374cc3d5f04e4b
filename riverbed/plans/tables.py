"""Loading the raw tables a job reads from a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riverbed.session import ensure_checkpoint_dir, ensure_conf
from riverbed.sources.topics import spread


# Tables whose rows are spread over more tasks than their files give, by these columns.
SPREAD_KEYS = {
    "activity_messages": ["partition", "offset"],
    "value_messages": ["partition", "offset"],
    "retail_json_messages": ["partition", "offset"],
    "retail_avro_messages": ["partition", "offset"],
    "retail_csv_lines": ["file_name", "line_no"],
}


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; fails when the path does not exist.

    A topic stored in fewer splits than the session has cores (one large row group, say) is
    hash-partitioned by message identity so decoding runs on every core; a table that already
    scans in enough splits is left as it is.
    """
    ensure_conf(spark)
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    keys = SPREAD_KEYS.get(name)
    return spread(df, keys) if keys else df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's reliable checkpoint folder and read it from there.

    Used for intermediates that several branches of one job read (decoded events, classified
    events), so the scan, decode and shuffle run once; it also cuts the lineage a lost executor
    would have to recompute.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
