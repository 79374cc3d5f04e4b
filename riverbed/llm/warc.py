"""Web archives: writing WARC files of gzip members and reading them in byte ranges.

The reader splits files anywhere.  A task looks through its range for the three bytes that start
a gzip member, takes a candidate for a record only if it decodes to a WARC header, and owns the
records that start inside its range, to their end.  So one large archive is read by many tasks
without an index.  (A payload that is itself a ``.warc.gz`` file could be mistaken for records.)
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20
READ_BYTES = 1 << 20
# Tasks that read archives; with more ranges than that, a task reads several.
MOST_TASKS = 100_000
# Payloads below this size are always written out.
LEAST_REVISIT = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COLUMNS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, " \
          "payload_bytes long, payload binary"
# An empty member.  It ends in a zero byte, like every member of less than 16 MiB.
EMPTY = bytes.fromhex("1f8b08000000000000ff03000000000000000000")


def with_revisits(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """Add ``first_id``: for a payload of at least 100 bytes that other rows have too, the smallest
    id among them, and null on that row itself and on all others.

    Only ids and digests are compared and shuffled, and a digest that very many rows share is
    grouped before the shuffle.
    """
    digests = pages.where(F.octet_length(payload_col) >= LEAST_REVISIT).select(
        F.col(id_col).alias("again_id"), F.sha2(F.col(payload_col), 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("again_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    again = digests.join(firsts, "digest").where("again_id <> first_id").select("again_id", "first_id").distinct()
    return pages.join(again, F.col(id_col) == F.col("again_id"), "left").drop("again_id")


def _member(record_id: str, uri: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{record_id}>",
            f"WARC-Date: {date}", "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
            f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{refers_to}>"]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_warc(records: DataFrame, folder: str, date: str) -> None:
    """Write one record for each row of ``record_id, target_uri, payload, refers_to`` to a new folder.

    Ids are URIs.  A row with ``refers_to`` becomes a revisit of that record, without payload.  A
    null payload counts as empty, a null target as ``about:blank``.  ``date`` is the capture time
    in ISO 8601.

    Spark's text writer stores the members, so files appear only when the write has succeeded, on
    any storage that Spark can write.  It puts its line separator behind each row: the zero byte
    in which a member ends.
    """
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 64):
                out = []
                for record_id, uri, payload, refers_to in zip(*(c.to_pylist() for c in batch.slice(first, 64).columns), strict=True):
                    member = _member(record_id, uri or "about:blank", payload or b"", refers_to, date)
                    out.append((member if member[-1] == 0 else member + EMPTY)[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["member"])

    (records.select("record_id", "target_uri", F.col("payload").cast("binary"), "refers_to")
     .mapInArrow(members, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("compression", "none").text(folder))


def _parse(record: bytes) -> tuple | None:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"(?m)^([\w-]+): *(.*?)\r?$", head.decode("utf-8", "replace")))
    fields = {k.lower(): v for k, v in fields.items()}
    block = block[:int(fields.get("content-length", 0))]
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length: *(\d+)", http)
        size = int(stated[1]) if stated and fields.get("warc-type") == "revisit" else len(payload)
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    revisit = fields.get("warc-type") == "revisit"
    return bare("warc-record-id"), fields.get("warc-type"), bare("warc-target-uri"), bare("warc-refers-to"), digest, size, \
        None if revisit else payload


def records_in_range(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Decoded records whose gzip members start in ``[start, end)``."""
    data, base, at = b"", start, 0

    def more() -> bool:
        nonlocal data
        file.seek(base + len(data))
        got = file.read(READ_BYTES)
        data += got
        return bool(got)

    while base + at < end:
        found = data.find(MAGIC, at)
        if found < 0:
            keep = max(at, len(data) - len(MAGIC) + 1)
            data, base, at = data[keep:], base + keep, 0
            if base >= end or not more():
                return
            continue
        if base + found >= end:
            return
        unpacker, out, upto = zlib.decompressobj(31), [], found
        try:
            while not unpacker.eof:
                if upto == len(data) and not more():
                    raise zlib.error("the file ends within a member")
                out.append(unpacker.decompress(data[upto:]))
                upto = len(data)
                if len(out[0]) >= 5 and not out[0].startswith(b"WARC/"):
                    raise zlib.error("not a record")
            record = b"".join(out)
        except zlib.error:
            record = b""
        if record.startswith(b"WARC/"):
            at = len(data) - len(unpacker.unused_data)
            yield record
        else:
            at = found + 1
        data, base, at = data[at:], base + at, 0


def read_warc(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives in ``folder``: ``record_id, record_type, target_uri, refers_to,
    payload_digest, payload_bytes, payload``.

    A revisit has a null payload; its digest and size are those of the payload that it refers to.
    Tasks open the files with Arrow, which reads local and shared folders, HDFS, S3 and GCS.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]])
                            for c in COLUMNS.split(", ")])
        pack = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for record in records_in_range(file, start, end):
                        rows.append(_parse(record))
                        held += len(record)
                        if held > READ_BYTES:
                            yield pack(rows)
                            rows, held = [], 0
                if rows:
                    yield pack(rows)

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    starts = files.select("path", "length", F.explode(F.expr(f"sequence(0L, length - 1, {range_bytes}L)")).alias("start"))
    ranges = starts.select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    # Adaptive execution would merge the few ranges into one task if their number weren't given.
    return ranges.repartition(max(1, min(ranges.count(), MOST_TASKS)), "path", "start").mapInArrow(read, COLUMNS)
