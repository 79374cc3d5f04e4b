"""Retail lines: CSV scan and typing, keys, JSON and Avro messages, ingest with restarts."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import models as M
from builders import envelopes
from riverbed.operators import landed as L
from riverbed.operators import retail as R
from riverbed.plans import ingest as I
from riverbed.session import scratch_path
from riverbed.sources import topics
from riverbed.sources.line_ranges import numbered_lines
from riverbed.streaming import ingest as S

HEADER = b"InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def _lines(spark, raws, name="f.csv"):
    rows = [(name, i + 1, r) for i, r in enumerate([HEADER] + raws)]
    return spark.createDataFrame(rows, "file_name string, line_no int, raw binary")


def test_csv_scan_and_typing_rules(spark):
    # Made-up invoice lines covering quoting, encodings and missing-value tokens.
    raws = [b'536365,85123A,"WHITE ""HANGING"" HEART, T-LIGHT",6,12/1/2010 8:26,2.55,17850.0,United Kingdom\r',
            b'C536379,D,Discount,-1,12/1/2010 9:41,27.5,NA,United Kingdom',
            b'536380,00123,  caf\xe9  ,2,12/1/2010 9:41,0,,France',
            b'',
            b'536381,22,NULL,3,12/1/2010 9:41,1.5,14646,EIRE',
            b'536382,23,\xc3\xa9t\xc3\xa9,3,12/1/2010 9:41,-1.5,"",Spain']
    typed = {r.line_no: r for r in R.csv_typing(R.csv_scan(_lines(spark, raws))).collect()}
    assert sorted(typed) == [2, 3, 4, 6, 7]
    assert typed[2].description == 'WHITE "HANGING" HEART, T-LIGHT' and typed[2].customer_id == 17850
    assert typed[2].country == "United Kingdom" and typed[2].unit_price == 2.55 and typed[2].quantity == 6
    assert typed[3].customer_id is None and typed[3].quantity == -1
    assert typed[4].stock_code == "00123" and typed[4].description == "  café  " and typed[4].customer_id is None
    assert typed[6].description is None and typed[6].customer_id == 14646
    assert typed[7].description == "Ã©tÃ©" and typed[7].customer_id is None
    keys = {r.line_no: r.key for r in R.message_keys(R.csv_typing(R.csv_scan(_lines(spark, raws)))).collect()}
    assert keys == {2: "17850", 3: "C536379", 4: "536380", 6: "14646", 7: "536382"}


def test_csv_tables_against_model(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "retail_csv_lines.parquet")).to_pylist()
    lines = spark.read.parquet(os.path.join(odd_dir, "retail_csv_lines.parquet"))
    typed = {(r.file_name, r.line_no): r.asDict() for r in R.csv_typing(R.csv_scan(lines)).collect()}
    model = {(r["file_name"], r["line_no"]): r for r in M.csv_typing(M.csv_scan(rows))}
    assert typed == model


def test_json_lenient_against_model(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "retail_json_messages.parquet")).to_pylist()
    msgs = spark.read.parquet(os.path.join(odd_dir, "retail_json_messages.parquet"))
    got = {(r.partition, r.offset): r.asDict() for r in R.json_lenient_decode(msgs).collect()}
    want = {(r["partition"], r["offset"]): r for r in M.lenient_retail(rows)}
    assert got == want


def test_json_lenient_cases(spark):
    # Messages made up for the test, some deliberately truncated or malformed.
    values = ['{"invoice_no": 5, "quantity": "6", "unit_price": "2.55", "customer_id": 17850.0, "x": 1}',
              '{"quantity": "6.5", "customer_id": "", "unit_price": true, "description": null}',
              '{"quantity": 99999999999}', "[1]", "", None, '{"trunc', '{"invoice_no": "a"} trailing']
    got = {r.offset: r for r in R.json_lenient_decode(envelopes(spark, values)).collect()}
    assert sorted(got) == [0, 1, 2]
    assert (got[0].invoice_no, got[0].quantity, got[0].unit_price, got[0].customer_id) == ("5", 6, 2.55, 17850)
    assert (got[1].quantity, got[1].customer_id, got[1].unit_price, got[1].description) == (None, None, None, None)
    assert got[2].quantity is None


def test_json_encode_round_trip(spark, small_dir):
    typed = R.csv_typing(R.csv_scan(spark.read.parquet(os.path.join(small_dir, "retail_csv_lines.parquet"))))
    for r in R.json_encode(typed).join(typed, ["file_name", "line_no"]).collect():
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert set(obj) == set(R.SNAKE_NAMES)
        assert all(obj[n] == r[n] for n in R.SNAKE_NAMES)


def test_avro_topic_round_trip(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "retail_csv_lines.parquet"))
    typed = R.csv_typing(R.csv_scan(lines))
    msgs = I.retail_messages(lines, "avro", "retail-lines-avro", partitions=3)
    assert msgs.select("partition", "offset").distinct().count() == msgs.count() == typed.count()
    decoded = R.archive_flatten(msgs.withColumn("timestamp", F.current_timestamp()))
    a = decoded.select("key", *R.SNAKE_NAMES)
    b = typed.select(R.message_key(F.col("customer_id"), F.col("invoice_no")).alias("key"), *R.SNAKE_NAMES)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_avro_ingest_restart_lands_every_message_once(spark, small_dir):
    msgs = spark.read.parquet(os.path.join(small_dir, "retail_avro_messages.parquet"))
    ordered = msgs.orderBy("timestamp", "partition", "offset").collect()
    base = scratch_path(spark, "test-avro-restart")
    half = len(ordered) // 3
    topics.publish(spark.createDataFrame(ordered[:half], msgs.schema), f"{base}/topic")
    I.ingest_avro(spark, topics.stream_topic(spark, f"{base}/topic"), f"{base}/out", f"{base}/ckpt")
    topics.publish(spark.createDataFrame(ordered[half:], msgs.schema), f"{base}/topic")
    landed = I.ingest_avro(spark, topics.stream_topic(spark, f"{base}/topic"), f"{base}/out", f"{base}/ckpt")
    expected = R.archive_flatten(msgs)
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0
    with pytest.raises(ValueError):
        I.ingest_avro(spark, topics.stream_topic(spark, f"{base}/topic"), f"{base}/out", f"{base}/fresh-ckpt")


def test_json_ingest_with_description_function(spark, small_dir):
    base = scratch_path(spark, "test-json-ingest")
    msgs = spark.read.parquet(os.path.join(small_dir, "retail_json_messages.parquet"))
    topics.publish(msgs, f"{base}/topic")
    fn = I.register_description_passthrough(spark, delay_ms=0.0)
    query = S.start_json_ingest(spark, topics.stream_topic(spark, f"{base}/topic"), f"{base}/out",
                                f"{base}/ckpt", description_fn=fn)
    S.run_to_end(query)
    landed = spark.read.parquet(f"{base}/out")
    plain = R.json_lenient_decode(msgs, keep=[])
    assert landed.exceptAll(plain).count() == 0 and plain.exceptAll(landed).count() == 0
    off = S.retail_insert_select(spark, plain)
    assert "Python" not in off._jdf.queryExecution().executedPlan().toString()


def test_landed_audit(spark):
    rows = [("t", 0, 0), ("t", 0, 1), ("t", 0, 1), ("t", 0, 4), ("t", 1, 7)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = {(r.topic, r.partition): tuple(r)[2:] for r in L.offset_audit(df).collect()}
    assert got == {("t", 0): (4, 3, 1, 0, 4, 2), ("t", 1): (1, 1, 0, 7, 7, 0)}
    assert L.preview(df, 3).count() == 3


def test_csv_files_reader_and_missing_path(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_bytes(HEADER + b"\r\n1,A,x\xe9,2,d,2.5,17850,UK\r\n")
    lines = numbered_lines(spark, str(folder))
    typed = R.csv_typing(R.csv_scan(lines)).collect()
    assert [(r.file_name, r.line_no, r.description, r.country) for r in typed] == [("a.csv", 2, "xé", "UK")]
    with pytest.raises(Exception):
        numbered_lines(spark, str(tmp_path / "missing")).collect()


@pytest.mark.parametrize("range_bytes", [3, 7, 64, 10_000])
def test_numbered_lines_in_ranges(spark, tmp_path, range_bytes):
    files = {"a b%20.csv": b"h\n\n\nlong " + b"x" * 90 + b"\r\nlast", "c.csv": b"\n", "d.csv": b"one\n", "e.csv": b"",
             "f.csv": b"".join(b"%d\n" % i for i in range(60))}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    want = [(name, i + 1, line) for name, data in files.items()
            for i, line in enumerate(data.removesuffix(b"\n").split(b"\n") if data else [])]
    lines = numbered_lines(spark, str(tmp_path), range_bytes)
    assert sorted((r.file_name, r.line_no, bytes(r.raw)) for r in lines.collect()) == want
    if range_bytes == 7:
        assert lines.where("file_name = 'f.csv'").select(F.spark_partition_id()).distinct().count() > 5


def test_landed_duplicate_rows(spark):
    rows = [("t", 0, 1, "a"), ("t", 0, 1, "a"), ("t", 0, 2, "b"), ("t", 0, 3, "c"), ("t", 0, 3, "d")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key string")
    got = {r.offset: (r.copies, r.identical) for r in L.duplicate_rows(df).collect()}
    assert got == {1: (2, True), 3: (2, False)}
