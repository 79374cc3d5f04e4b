"""Bare Avro binary datums of flat records, as Spark columns.

Encoding is built from SQL expressions only (zigzag varints and IEEE-754 bits by arithmetic), so
it stays inside whole-stage code generation.  Decoding works on Arrow buffers, a field at a time
for all values of a batch, and is used when the Avro connector's ``from_avro`` is not on the
classpath; it supports the field types a flat
record of this project uses: string, int, long, double, boolean and ``[null, T]`` unions.

A schema is a list of ``(name, type, nullable)``; a nullable field is the union ``[null, type]``
with null first, so null is the single byte 00 and a value is 02 followed by the value.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Field = tuple[str, str, bool]

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "long": T.LongType(),
                "double": T.DoubleType(), "boolean": T.BooleanType()}
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64(),
                "boolean": pa.bool_()}


def _byte_hex(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def varint_unsigned(u: Column, max_bytes: int = 10) -> Column:
    """Little-endian base-128 varint of a non-negative long, as hex text."""
    parts = []
    for i in range(max_bytes):
        rest = F.shiftrightunsigned(u, 7 * i)
        more = F.shiftrightunsigned(u, 7 * (i + 1)) != 0
        byte = F.when(more, (rest.bitwiseAND(127)).bitwiseOR(128)).otherwise(rest.bitwiseAND(127))
        include = F.lit(True) if i == 0 else (rest != 0)
        parts.append(F.when(include, _byte_hex(byte)).otherwise(F.lit("")))
    return F.concat(*parts)


def _stage_double_bits(df: DataFrame, x: str, out: str) -> DataFrame:
    """Add ``out``: the IEEE-754 bit pattern of double column ``x`` as a long, by arithmetic.

    Built in small steps so each projection stays inside generated code."""
    a, e0, e = f"{out}_a", f"{out}_e0", f"{out}_e"
    df = df.withColumn(a, F.abs(F.col(x).cast("double")))
    finite = (F.col(a) > 0.0) & (F.col(a) < float("inf"))
    df = df.withColumn(e0, F.when(finite, F.floor(F.log2(F.col(a)))).cast("int"))
    scaled0 = F.col(a) / F.pow(F.lit(2.0), F.col(e0))
    df = df.withColumn(e, F.when(scaled0 >= 2.0, F.col(e0) + 1).when(scaled0 < 1.0, F.col(e0) - 1)
                       .otherwise(F.col(e0)))
    is_sub = F.col(e) < -1022
    normal_mant = ((F.col(a) / F.pow(F.lit(2.0), F.col(e))) - 1.0) * F.lit(float(2 ** 52))
    sub_mant = F.col(a) / F.lit(2.0 ** -1074)
    exp_field = F.when(is_sub, F.lit(0)).otherwise(F.col(e) + 1023).cast("long")
    mant = F.when(is_sub, sub_mant).otherwise(normal_mant).cast("long")
    xv = F.col(x).cast("double")
    negative = (xv < 0) | (xv.cast("string") == "-0.0")
    sign = F.when(negative, F.lit(-9223372036854775808)).otherwise(F.lit(0)).cast("long")
    finite = F.shiftleft(exp_field, 52).bitwiseOR(mant).bitwiseOR(sign)
    bits = (F.when(F.isnan(xv), F.lit(0x7FF8000000000000))
            .when(xv == float("inf"), F.lit(0x7FF0000000000000))
            .when(xv == float("-inf"), F.lit(-0x10000000000000))
            .when(F.col(a) == 0.0, sign)
            .otherwise(finite)).cast("long")
    return df.withColumn(out, bits).drop(a, e0, e)


def _le_hex(bits: Column) -> Column:
    h = F.lpad(F.hex(bits), 16, "0")
    return F.concat(*[F.substring(h, 15 - 2 * i, 2) for i in range(8)])


def with_record(df: DataFrame, columns: dict[str, Column], schema: list[Field], out: str) -> DataFrame:
    """Add column ``out``: the Avro binary datum (no header or framing) of a flat record whose
    fields, in schema order, are the given columns."""
    staged = df
    temps = []
    pieces = []
    for i, (name, kind, nullable) in enumerate(schema):
        c = f"__avro{i}"
        staged = staged.withColumn(c, columns[name])
        temps.append(c)
        if kind == "string":
            staged = staged.withColumn(c + "_b", F.encode(F.col(c), "UTF-8"))
            staged = staged.withColumn(c + "_z", F.octet_length(F.col(c + "_b")).cast("long") * 2)
            staged = staged.withColumn(c + "_h", varint_unsigned(F.col(c + "_z"), 5))
            body = F.concat(F.unhex(F.col(c + "_h")), F.col(c + "_b"))
            temps += [c + "_b", c + "_z", c + "_h"]
        elif kind in ("int", "long"):
            n = F.col(c).cast("long")
            staged = staged.withColumn(c + "_z", F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63)))
            staged = staged.withColumn(c + "_h", varint_unsigned(F.col(c + "_z"), 5 if kind == "int" else 10))
            body = F.unhex(F.col(c + "_h"))
            temps += [c + "_z", c + "_h"]
        elif kind == "double":
            staged = _stage_double_bits(staged, c, c + "_bits")
            body = F.unhex(_le_hex(F.col(c + "_bits")))
            temps.append(c + "_bits")
        elif kind == "boolean":
            body = F.unhex(F.when(F.col(c), F.lit("01")).otherwise(F.lit("00")))
        else:
            raise ValueError(f"unsupported Avro type {kind!r}")
        if nullable:
            body = F.when(F.col(c).isNull(), F.unhex(F.lit("00"))).otherwise(F.concat(F.unhex(F.lit("02")), body))
        pieces.append(body)
    return staged.withColumn(out, F.concat(*pieces)).drop(*temps)


# -- decoding -------------------------------------------------------------------------------------

def spark_schema(schema: list[Field]) -> T.StructType:
    return T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k, _ in schema])


def _varints(data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Zigzag varints that start at ``at``, one for each value; moves ``at`` behind them."""
    out = np.zeros(len(at), np.uint64)
    open_ = np.arange(len(at))
    for shift in range(0, 70, 7):
        if (at[open_] >= ends[open_]).any():
            raise ValueError("truncated Avro varint")
        byte = data[at[open_]]
        out[open_] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
        at[open_] += 1
        open_ = open_[byte >= 0x80]
        if not len(open_):
            return (out >> np.uint64(1)).astype(np.int64) ^ -(out & np.uint64(1)).astype(np.int64)
    raise ValueError("Avro varint too long")


def _strings(data: pa.Buffer, at: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The texts of ``sizes`` bytes at rising places ``at`` of a buffer.

    The places cut the buffer into texts and the gaps between them, so taking every second part
    copies each text once."""
    cuts = np.column_stack([at, at + sizes]).ravel()
    parts = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), data])
    return parts.take(pa.array(np.arange(0, len(cuts), 2))).cast(pa.large_string()).cast(pa.string())


def decode_datums(values: pa.Array, schema: list[Field]) -> pa.StructArray:
    """Decode bare Avro datums, one field of all values at a time.

    Raises ValueError when a value is null or does not match the schema.
    """
    if values.null_count:
        raise ValueError("null Avro value")
    types = [pa.field(name, _ARROW_TYPES[kind]) for name, kind, _ in schema]
    if not len(values):
        return pa.array([], pa.struct(types))
    values = values.cast(pa.large_binary())
    cuts = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    buffer = values.buffers()[2] or pa.py_buffer(b"")
    data = np.frombuffer(buffer, np.uint8)
    at, ends = cuts[:-1].copy(), cuts[1:]
    columns = []
    for (_, kind, nullable), field in zip(schema, types, strict=True):
        present = np.ones(len(at), bool)
        if nullable:
            branch = _varints(data, at, ends)
            if ((branch != 0) & (branch != 1)).any():
                raise ValueError("bad union branch")
            present = branch == 1
        rows = np.flatnonzero(present)
        own, own_ends = at[rows], ends[rows]
        if kind == "string":
            sizes = _varints(data, own, own_ends)
            if ((sizes < 0) | (sizes > own_ends - own)).any():
                raise ValueError("truncated Avro string")
            found = _strings(buffer, own, sizes) if len(rows) else pa.array([], pa.string())
            own += sizes
        elif kind in ("int", "long"):
            found = pa.array(_varints(data, own, own_ends)).cast(field.type)
        else:
            width = 8 if kind == "double" else 1
            if (own + width > own_ends).any():
                raise ValueError(f"truncated Avro {kind}")
            raw = data[own[:, None] + np.arange(width)]
            found = pa.array(raw.view("<f8").ravel() if kind == "double" else raw.ravel() == 1)
            own += width
        at[rows] = own
        places = pa.array(np.cumsum(present) - 1, mask=~present)
        columns.append(found if present.all() else found.take(places))
    if (at != ends).any():
        raise ValueError("trailing bytes after Avro datum")
    return pa.StructArray.from_arrays(columns, fields=types)


def decoder(schema: list[Field]):
    """An Arrow UDF turning a binary column into a struct of the record's fields.

    A value that does not decode fails the query, as a corrupt message should.
    """
    @F.arrow_udf(spark_schema(schema))
    def decode(values: pa.Array) -> pa.Array:
        return decode_datums(values, schema)

    return decode
