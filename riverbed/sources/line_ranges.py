"""Numbered lines of text files, read in byte ranges by many tasks.

Each file is cut into ranges of equal size.  One pass counts the line ends in every range, which
tells how many lines lie before it; a second pass reads the lines.  A range owns the lines that
start inside it and reads the last of them to its end, wherever that lies.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE_BYTES = 64 << 20
READ_BYTES = 1 << 20
# Tasks that read files; with more ranges than that, a task reads several.
MOST_TASKS = 100_000


def _open(path: str) -> pa.NativeFile:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + rest.lstrip("/"))
    store, name = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return store.open_input_file(name)


def line_ends(file: pa.NativeFile, start: int, end: int) -> int:
    """Number of line ends in ``[start, end)``."""
    file.seek(start)
    found = 0
    while start < end:
        data = file.read(min(READ_BYTES, end - start))
        if not data:
            break
        found += data.count(b"\n")
        start += len(data)
    return found


def lines_in_range(file: pa.NativeFile, start: int, end: int, ends_before: int) -> Iterator[tuple[int, bytes]]:
    """``(line number, line)`` of the lines that start in ``[start, end)``, without line ends."""
    reader = io.BufferedReader(file, READ_BYTES)
    number, at = ends_before + 1, start
    if start:
        # The line around the byte before the range belongs to an earlier range.
        reader.seek(start - 1)
        tail = reader.readline()
        number += tail != b"\n"
        at += len(tail) - 1
    while at < end:
        line = reader.readline()
        yield number, line.removesuffix(b"\n")
        number += 1
        at += len(line)


def numbered_lines(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Lines of the files at ``path`` as ``file_name, line_no, raw``; line numbers start at 1.

    A line end is one newline; a carriage return stays part of the line.  A newline at the end of
    a file starts no further line, and an empty file has none.  Fails when the path does not
    exist.  Tasks open the files with Arrow, which reads local and shared folders, HDFS, S3 and GCS.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with _open(name) as file:
                    found.append(line_ends(file, start, end))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())],
                                             names=["path", "start", "end", "line_ends"])

    def pack(name: str, rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        numbers, lines = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([name] * len(rows)), pa.array(numbers, pa.int64()), pa.array(lines, pa.binary())],
            names=["file_name", "line_no", "raw"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start, end, before in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows, held = [], 0
                with _open(name) as file:
                    for row in lines_in_range(file, start, end, before):
                        rows.append(row)
                        held += len(row[1]) + 16
                        if held > READ_BYTES:
                            yield pack(name.rsplit("/", 1)[-1], rows)
                            rows, held = [], 0
                if rows:
                    yield pack(name.rsplit("/", 1)[-1], rows)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "length")
    ranges = files.select("path", F.explode(F.expr(f"sequence(0L, length - 1, {int(range_bytes)}L)")).alias("start"),
                          "length").select("path", "start", F.least(F.col("start") + int(range_bytes), "length").alias("end"))
    # Adaptive execution would merge the few ranges into one task if their number weren't given.
    tasks = max(1, min(ranges.count(), MOST_TASKS))
    counted = ranges.repartition(tasks, "path", "start").mapInArrow(
        count, "path string, start long, end long, line_ends long")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.select("path", "start", "end", F.coalesce(F.sum("line_ends").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(tasks, "path", "start").mapInArrow(read, "file_name string, line_no long, raw binary")
