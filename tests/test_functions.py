"""Column functions: ISO time text, UTC formatting, JSON field conversion, Avro datums."""

import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import models as M
from builders import envelopes
from riverbed.functions import avro, timefmt
from riverbed.operators import retail as R
from riverbed.operators.decode import rejects, rule_strict_decode

ISO_CASES = [
    ("2026-03-02T09:15:03Z", 1772442903000),
    ("2026-03-02T09:15:03.1Z", 1772442903100),
    ("2026-03-02T09:15:03.123456Z", 1772442903123),
    ("2026-03-02T12:15:03+03:00", 1772442903000),
    ("2026-03-02T09:15:03+00:00", 1772442903000),
    ("2026-03-02T09:15:03", 1772442903000),
    ("1969-12-31T23:59:59.9995Z", -1),
    ("2026-03-02T09:15:03.1234567Z", None),
    ("2026-13-02T09:15:03Z", None),
    ("2026-02-30T09:15:03Z", None),
    ("2026-03-02T24:00:00Z", None),
    ("2026-03-02", None),
    ("09:15:03", None),
    ("03/02/2026 10:15:00", None),
    ("not-a-time", None),
    ("", None),
]


def test_iso_to_epoch_ms(spark):
    df = spark.createDataFrame([(t,) for t, _ in ISO_CASES], "t string")
    got = {r.t: r.ms for r in df.select("t", timefmt.iso_to_epoch_ms(F.col("t")).alias("ms")).collect()}
    assert got == dict(ISO_CASES)
    for text, ms in ISO_CASES:
        assert M.iso_ms(text) == ms


def test_iso_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2026-03-02T09:15:03",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(timefmt.iso_to_epoch_ms(F.col("t")).alias("ms")).first().ms
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == 1772442903000


def test_epoch_ms_to_iso_round_trip(spark):
    values = [1772442903000, 1772442903120, 0, -1, -86_400_001, 951782400000, 1772442903999]
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    rows = df.select("ms", timefmt.epoch_ms_to_iso(F.col("ms")).alias("s")).collect()
    texts = {r.ms: r.s for r in rows}
    assert texts[1772442903000] == "2026-03-02T09:15:03Z"
    assert texts[1772442903120] == "2026-03-02T09:15:03.120000Z"
    for r in rows:
        assert r.s == M.ms_iso(r.ms)
        assert M.iso_ms(r.s) == r.ms


def test_watermark_label(spark):
    df = spark.createDataFrame([(-1,), (1772442969999,)], "ms long")
    got = [r.s for r in df.select(timefmt.watermark_label(F.col("ms")).alias("s")).collect()]
    assert got == ["MIN_WATERMARK", "2026-03-02T09:16:09.999000Z"]


def test_first_tick(spark):
    df = spark.createDataFrame([(500,), (4200,), (1000,), (999,), (31700,)], "c long")
    got = [r.t for r in df.select(timefmt.first_tick_ms(F.col("c"), 5000).alias("t")).collect()]
    assert got == [5000, 9000, 6000, 5000, 36000]
    for c, t in zip([500, 4200, 1000, 999, 31700], got):
        assert t % 1000 == 0 and c < t <= c + 5000


# Rule messages made up for the test, several deliberately malformed.
RULE_CASES = [
    ('{"blockedUser": 12}', 12),
    ('{"blockedUser": "12"}', 12),
    ('{"blockedUser": 3.9}', 3),
    ('{"blockedUser": -3.9}', -3),
    ('{"blockedUser": true}', 1),
    ('{"blockedUser": 7, "extra": {"a": 1}}', 7),
    ('  {"blockedUser": 8}  \n', 8),
    ('{"blockedUser": 1, "blockedUser": 9}', 9),
    ('{"blockedUser": "3.9"}', None),
    ('{"blockedUser": null}', None),
    ("{}", None),
    ("[1]", None),
    ("{bad", None),
    ('{"blockedUser": 2147483648}', None),
    ('{"blockedUser": 5} {"blockedUser": 6}', None),
    ('{"blockedUser": 5}]', None),
    ('{"blockedUser": NaN}', None),
    ("", None),
    (None, None),
]


def test_rule_strict_decode(spark):
    msgs = envelopes(spark, [v for v, _ in RULE_CASES], topic="user-rules")
    got = {r.offset: r.blocked_user for r in rule_strict_decode(msgs).collect()}
    expected = {i: uid for i, (_, uid) in enumerate(RULE_CASES) if uid is not None}
    assert got == expected
    dropped = {r.offset for r in rejects(msgs, "rule").collect()}
    assert dropped == {i for i, (_, uid) in enumerate(RULE_CASES) if uid is None}
    model = {r["offset"]: r["blocked_user"] for r in M.decode_rules(
        [dict(partition=0, offset=i, timestamp=M.EPOCH_TS, value=None if v is None else v.encode())
         for i, (v, _) in enumerate(RULE_CASES)])}
    assert model == expected


AVRO_ROWS = [("1", "A", "É", 2, "d", 2.5, 17850, "UK"), ("C2", "B", None, -1, "d", 1.0, None, "FR")]
AVRO_HEX = ["023102410204c389040264000000000000044002f4960204554b", "044332024200010264000000000000f03f00044652"]
TYPED = ("invoice_no string, stock_code string, description string, quantity int, invoice_date string, "
         "unit_price double, customer_id int, country string")


def test_avro_known_bytes(spark):
    df = spark.createDataFrame(AVRO_ROWS, TYPED)
    got = [r.h.lower() for r in R.with_avro_value(df).select(F.hex("value").alias("h")).collect()]
    assert got == AVRO_HEX


def test_avro_decode_known_bytes(spark):
    df = spark.createDataFrame([(bytes.fromhex(h),) for h in AVRO_HEX], "value binary")
    rows = R.avro_decode(df, keep=[]).collect()
    assert [tuple(r) for r in rows] == AVRO_ROWS


def test_avro_round_trip_odd_values(spark):
    rows = [("", "", "", 0, "", 0.0, 0, ""), ("x" * 300, "0042", "a\"b,c\n", 2**31 - 1, "t", -0.0, -2**31, "ñ"),
            ("A1", "B", "😀 emoji", -2**31, "d", 1e-310, 2**31 - 1, "Z"), ("Q", "B", None, 64, "d", -123.456, None, "Q")]
    df = spark.createDataFrame(rows, TYPED)
    encoded = R.with_avro_value(df)
    back = R.avro_decode(encoded, keep=[]).collect()
    assert [tuple(r) for r in back] == rows
    datums = pa.array([b"cut off", *[bytes(r.value) for r in encoded.select("value").collect()]])
    assert [tuple(r.values()) for r in avro.decode_datums(datums[1:], R.AVRO_SCHEMA).to_pylist()] == rows


@pytest.mark.parametrize("kind, datum", [
    ("string", b"\x06ab"), ("string", b"\x01"), ("string", b"\x02\xff"), ("string", b"\x02ab"), ("string", b""),
    ("int", b"\x80"), ("int", b"\x80\x80\x80\x80\x20"), ("long", b"\xff" * 11), ("double", b"\0" * 7), ("boolean", b"")])
def test_avro_rejects_damaged_datums(kind, datum):
    """Damaged on purpose: cut off, negative size, not UTF-8, trailing bytes, out of range."""
    good = {"string": b"\x02a", "int": b"\x02", "long": b"\x02", "double": b"\0" * 8, "boolean": b"\1"}[kind]
    assert len(avro.decode_datums(pa.array([good, good]), [("x", kind, False)])) == 2
    with pytest.raises(ValueError):
        avro.decode_datums(pa.array([good, datum]), [("x", kind, False)])
    with pytest.raises(ValueError):
        avro.decode_datums(pa.array([b"\x02" + good, b"\x04" + good]), [("x", kind, True)])
    with pytest.raises(ValueError):
        avro.decode_datums(pa.array([good, None]), [("x", kind, False)])


def test_avro_fields_that_are_all_null_or_absent():
    schema = [("s", "string", True), ("b", "boolean", True), ("n", "long", True)]
    assert avro.decode_datums(pa.array([b"\0\0\0"] * 2), schema).to_pylist() == [{"s": None, "b": None, "n": None}] * 2
    assert avro.decode_datums(pa.array([], pa.binary()), schema).to_pylist() == []


def test_avro_decode_failure_fails_query(spark):
    df = spark.createDataFrame([(bytes.fromhex("02"),)], "value binary")
    with pytest.raises(Exception):
        R.avro_decode(df, keep=[]).collect()


def test_double_bits(spark):
    rng = random.Random(7)
    values = [0.0, -0.0, 1.0, -1.5, 2.675, 0.1, 5e-324, 1e-310, 1.7976931348623157e308, float("inf"),
              float("-inf")] + [rng.uniform(-1e6, 1e6) for _ in range(200)] + \
             [rng.random() * 10 ** rng.randint(-300, 300) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    staged = avro._stage_double_bits(df, "x", "bits")
    for r in staged.collect():
        assert r.bits == struct.unpack("<q", struct.pack("<d", r.x))[0]


def test_iso_time_edges(spark):
    cases = {"2026-03-02T08:00:00+19:00": 1772370000000, "2026-03-02T08:00:00-23:59": 1772524740000,
             "2026-03-02T08:00:00Z\n": None, "2026-03-02T08:00:00+24:00": None}
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", timefmt.iso_to_epoch_ms(F.col("t")).alias("ms"))
    assert {r.t: r.ms for r in rows.collect()} == cases
