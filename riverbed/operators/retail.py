"""Retail invoice lines: CSV scan and typing, message keys, Avro and JSON messages.

A retail line has eight fields.  Their Avro names and order, which are part of the message
format, are: InvoiceNo string, StockCode string, Description [null, string], Quantity int,
InvoiceDate string, UnitPrice double, CustomerID [null, int], Country string.  JSON messages and
Parquet use the snake_case names.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions import avro
from riverbed.functions import jsonfields as J

# Avro record of a retail line, in field order: (Avro name, type, nullable).
AVRO_SCHEMA: list[avro.Field] = [
    ("InvoiceNo", "string", False),
    ("StockCode", "string", False),
    ("Description", "string", True),
    ("Quantity", "int", False),
    ("InvoiceDate", "string", False),
    ("UnitPrice", "double", False),
    ("CustomerID", "int", True),
    ("Country", "string", False),
]

# snake_case name of each Avro field, in the same order.
SNAKE_NAMES = ["invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price",
               "customer_id", "country"]

AVRO_TO_SNAKE = dict(zip([f[0] for f in AVRO_SCHEMA], SNAKE_NAMES))

# Text tokens a CSV export writes for a missing description or customer.
MISSING_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A", "<NA>"]

CSV_ENCODING = "ISO-8859-1"

_CSV_SCHEMA = ", ".join(f"{n} string" for n in SNAKE_NAMES)
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "mode": "PERMISSIVE"}


def csv_scan(lines: DataFrame) -> DataFrame:
    """Data lines of CSV files as their eight text fields; ``sources.line_ranges`` reads the lines.

    Bytes are read as ISO-8859-1, one trailing carriage return is dropped, the header (line 1)
    and empty lines give no row, quoted fields lose their quotes and doubled quotes; an empty
    field is null.  Output: ``file_name, line_no`` and the eight snake_case fields as text.
    """
    text = F.regexp_replace(F.decode(F.col("raw"), CSV_ENCODING), r"\r\z", "")
    staged = lines.select("file_name", "line_no", text.alias("__text"))
    staged = staged.filter((F.col("line_no") > 1) & (F.length("__text") > 0))
    parsed = staged.select("file_name", "line_no",
                           F.from_csv(F.col("__text"), _CSV_SCHEMA, _CSV_OPTIONS).alias("__f"))
    return parsed.select("file_name", "line_no", *[
        F.when(F.col(f"__f.{n}") == "", F.lit(None)).otherwise(F.col(f"__f.{n}")).alias(n)
        for n in SNAKE_NAMES])


def _missing(c: Column) -> Column:
    return c.isNull() | c.isin(MISSING_TOKENS)


def csv_typing(scanned: DataFrame) -> DataFrame:
    """Typed retail lines; a missing description or customer becomes null, no row is removed."""
    cust = F.col("customer_id")
    return scanned.select(
        "file_name", "line_no", "invoice_no", "stock_code",
        F.when(_missing(F.col("description")), F.lit(None)).otherwise(F.col("description")).alias("description"),
        F.col("quantity").try_cast("int").alias("quantity"),
        "invoice_date",
        F.col("unit_price").try_cast("double").alias("unit_price"),
        F.when(_missing(cust), F.lit(None).cast("int"))
         .otherwise(cust.try_cast("decimal(38,10)").try_cast("int")).alias("customer_id"),
        "country")


def message_key(customer_id: Column, invoice_no: Column) -> Column:
    """Message key: the customer id as text, else the invoice number."""
    return F.coalesce(customer_id.cast("string"), invoice_no)


def message_keys(typed: DataFrame) -> DataFrame:
    key = message_key(F.col("customer_id"), F.col("invoice_no"))
    return typed.select("file_name", "line_no", key.alias("key"), F.encode(key, "UTF-8").alias("key_bytes"))


def with_avro_value(typed: DataFrame, out: str = "value") -> DataFrame:
    """Add ``out``: the bare Avro datum of each typed line (snake_case columns)."""
    cols = {avro_name: F.col(snake) for avro_name, snake in AVRO_TO_SNAKE.items()}
    return avro.with_record(typed, cols, AVRO_SCHEMA, out)


def avro_encode(typed: DataFrame) -> DataFrame:
    return with_avro_value(typed).select("file_name", "line_no", "value")


def json_value(typed: DataFrame) -> Column:
    """UTF-8 bytes of a JSON object with the eight snake_case fields, nulls written out."""
    return F.encode(F.to_json(F.struct(*[F.col(n) for n in SNAKE_NAMES]), {"ignoreNullFields": "false"}),
                    "UTF-8")


def json_encode(typed: DataFrame) -> DataFrame:
    return typed.select("file_name", "line_no", json_value(typed).alias("value"))


def avro_decode(messages: DataFrame, keep: list | None = None) -> DataFrame:
    """Decode each message value into the eight Avro fields (Avro names).

    Uses the Avro connector when it is loaded, else an Arrow-batched decoder; a value that does
    not decode fails the query.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    record = _from_avro(messages.sparkSession, F.col("value"))
    staged = messages.select(*keep, record.alias("__r"))
    names = [c for c in staged.columns if c != "__r"]
    return staged.select(*names, *[F.col(f"__r.{n}").alias(n) for n, _, _ in AVRO_SCHEMA])


def avro_connector_loaded(spark: SparkSession) -> bool:
    """True when the Avro connector's ``from_avro`` can be planned in this session."""
    try:
        from pyspark.sql.avro.functions import from_avro
        spark.range(0).select(from_avro(F.lit(None).cast("binary"), json.dumps(_avro_schema_json()))).schema
        return True
    except Exception:
        return False


def _from_avro(spark: SparkSession, value: Column) -> Column:
    if avro_connector_loaded(spark):
        from pyspark.sql.avro.functions import from_avro
        return from_avro(value, json.dumps(_avro_schema_json()), {"mode": "FAILFAST"})
    return avro.decoder(AVRO_SCHEMA)(value)


def _avro_schema_json() -> dict:
    fields = []
    for name, kind, nullable in AVRO_SCHEMA:
        fields.append({"name": name, "type": ["null", kind] if nullable else kind})
    return {"type": "record", "name": "RetailLine", "fields": fields}


def archive_flatten(messages: DataFrame) -> DataFrame:
    """Archived lines: message metadata, key as text and the eight fields in snake_case."""
    decoded = avro_decode(messages, keep=["timestamp", "topic", "partition", "offset",
                                          F.col("key").cast("string").alias("key")])
    return decoded.select("timestamp", "topic", "partition", "offset", "key",
                          *[F.col(a).alias(s) for a, s in AVRO_TO_SNAKE.items()])


def json_lenient_decode(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Retail lines from JSON messages: any JSON object gives a row; a missing, null or
    unconvertible field is null; everything else is skipped."""
    keep = keep if keep is not None else ["partition", "offset"]
    staged = messages.select(*keep, F.col("value").cast("string").alias("__text"))
    staged = J.with_parsed(staged, F.col("__text"), "__json", whole_message=True)
    ok = J.is_single_object(F.col("__text"), F.col("__json"))
    p = F.col("__json")
    fields = {
        "invoice_no": J.text_lenient(p, "invoice_no", J.WRAPPED_ROOT, F.col("__text")),
        "stock_code": J.text_lenient(p, "stock_code", J.WRAPPED_ROOT, F.col("__text")),
        "description": J.text_lenient(p, "description", J.WRAPPED_ROOT, F.col("__text")),
        "quantity": J.int_lenient(p, "quantity", J.WRAPPED_ROOT),
        "invoice_date": J.text_lenient(p, "invoice_date", J.WRAPPED_ROOT, F.col("__text")),
        "unit_price": J.double_lenient(p, "unit_price", J.WRAPPED_ROOT),
        "customer_id": J.int_lenient(p, "customer_id", J.WRAPPED_ROOT),
        "country": J.text_lenient(p, "country", J.WRAPPED_ROOT, F.col("__text")),
    }
    return staged.filter(ok).select(*keep, *[c.alias(n) for n, c in fields.items()])
