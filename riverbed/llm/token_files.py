"""Token ids of documents in Parquet files that can be read in part.

A file has one row per document: its id, the number of its tokens and the tokens as a list.  Rows
stand in ascending order of the ids, within a file and from file to file, so a range of documents
needs few files, the page indexes skip most pages of those, and lengths and ids are read without
the tokens.  Tokens are dictionary-encoded, which takes as many bits as the vocabulary needs;
the other columns are delta-encoded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riverbed.llm.shingles import span_hashes, text_bytes

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
# Bytes of text encoded in one call, or a single longer text.
TEXT_BYTES = 2 << 20
# Words that a worker remembers before it starts afresh, and slots to find them at once.
# A word takes about 60 bytes.
REMEMBERED, SLOT_BITS = 1_500_000, 22
# New words encoded as one text.
JOINED = 1000
# Texts that the library encodes at once; it needs some hundred bytes for each of their tokens.
AT_ONCE = 16
# White space whose tokens depend on what stands around it.
SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
WIDE_SPACE = rf"{SPACE}{SPACE}(?:{SPACE}|\z)"


class WordwiseEncoder:
    """Encodes texts with a byte-level tokenizer of the tokenizers library and remembers words.

    Such a tokenizer always starts a new token at a single space or line break, so a text is
    encoded word by word.  Texts with wider white space or one of the added tokens are encoded whole.

    Words are remembered by 64-bit hashes, with the ids of all of them in one array.  Word 0 is
    the end of a text.
    """

    def __init__(self, tokenizer: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.end_id = end_id
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.token_bytes[number] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(1, np.uint64)
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)
        self.ordered, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.bounds, self.ids = np.array([0, 1]), np.array([self.end_id], np.int32)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each text, and the ids of all."""
        found = [np.array(e.ids, np.int32) for k in range(0, len(texts), AT_ONCE)
                 for e in self.tokenizer.encode_batch_fast(texts[k:k + AT_ONCE], add_special_tokens=False)]
        return np.array([len(x) for x in found], np.int64), np.concatenate([np.zeros(0, np.int32), *found])

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words: many at once, with a line break behind each.  Every token stands for
        as many bytes as its name has characters, which tells where the words' tokens end."""
        ids = self._encode([b"\n".join([*words[k:k + JOINED], b""]).decode() for k in range(0, len(words), JOINED)])[1]
        upto = np.cumsum(self.token_bytes[ids])
        breaks = np.searchsorted(upto, np.cumsum([len(w) + 1 for w in words]))
        keep = np.ones(len(ids), bool)
        keep[breaks] = False
        return np.diff(breaks, prepend=-1) - 1, ids[keep]

    def _remember(self, n_tokens: np.ndarray, ids: np.ndarray) -> None:
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(n_tokens)])
        self.ids = np.concatenate([self.ids, ids])

    def _words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of each word.  New words are encoded and remembered."""
        hashes = span_hashes(data, starts, ends)
        slot = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        number = self.slots[slot]
        other = np.flatnonzero(self.hashes[number] != hashes)
        if not len(other):
            return number
        distinct, first, place = np.unique(hashes[other], return_index=True, return_inverse=True)
        spot = np.searchsorted(self.ordered, distinct)
        known = np.append(self.ordered, np.uint64(0))[spot] == distinct
        at = np.append(self.numbers, 0)[spot]
        new = np.flatnonzero(~known)
        where = other[first[new]]
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(starts[where].tolist(), ends[where].tolist(), strict=True)]
        joins = np.fromiter((not (w[-1:].isspace() or w[:2].isspace() or max(w) > 127 and w.decode()[-1].isspace()) for w in words), bool, len(words))
        new = np.concatenate([new[joins], new[~joins]])
        at[new] = len(self.hashes) + np.arange(len(new))
        self._remember(*self._encode_words([w for w, ok in zip(words, joins, strict=True) if ok]))
        self._remember(*self._encode([w.decode() for w, ok in zip(words, joins, strict=True) if not ok]))
        self.hashes = np.concatenate([self.hashes, distinct[new]])
        new = np.flatnonzero(~known)
        self.ordered = np.insert(self.ordered, spot[new], distinct[new])
        self.numbers = np.insert(self.numbers, spot[new], at[new])
        free = new[self.slots[slot[where]] == 0]
        self.slots[slot[other[first[free]]]] = at[free]
        number[other] = at[place]
        return number

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts with ``end_id`` behind each, and the offsets where each text starts."""
        column = column.cast(pa.large_string()).fill_null("")
        if len(self.hashes) > REMEMBERED:
            self._forget()
        whole = pc.match_substring_regex(column, WIDE_SPACE)
        for token in self.added:
            whole = pc.or_(whole, pc.match_substring(column, token))
        whole = whole.to_numpy(zero_copy_only=False)
        data, bounds = text_bytes(column, lower=False)
        cut = np.zeros(len(data) + 1, bool)
        cut[bounds] = True
        breaks = data == 10
        cut[:-1] |= (data == 32) | breaks
        cut[1:] |= breaks
        starts = np.flatnonzero(cut[:-1])
        ends = np.append(starts[1:], len(data))[:len(starts)]
        text = np.searchsorted(bounds, starts, side="right") - 1
        alone = ~whole[text] if len(text) else np.zeros(0, bool)
        starts, ends, text = starts[alone], ends[alone], text[alone]
        number = self._words(data, starts, ends)
        # Each text is its words, or itself where it is encoded whole, and then the end.
        n_whole, whole_ids = self._encode(column.filter(pa.array(whole)).to_pylist())
        text = np.concatenate([text, np.flatnonzero(whole), np.arange(len(column))])
        order = np.argsort(text, kind="stable")
        first = np.concatenate([self.bounds[number], len(self.ids) + np.cumsum(n_whole) - n_whole, np.zeros(len(column), np.int64)])[order]
        n = np.concatenate([self.bounds[number + 1] - self.bounds[number], n_whole, np.ones(len(column), np.int64)])[order]
        upto = np.concatenate([[0], np.cumsum(n)])
        at = np.repeat(first - upto[:-1], n) + np.arange(upto[-1])
        from_whole = at >= len(self.ids)
        ids = self.ids[np.where(from_whole, 0, at)]
        ids[from_whole] = whole_ids[at[from_whole] - len(self.ids)]
        return ids, upto[np.searchsorted(text[order], np.arange(len(column) + 1))]


@lru_cache(maxsize=1)
def worker_encoder(tokenizer: str, end_id: int) -> WordwiseEncoder:
    """The encoder of this Python worker, made for its first task and kept for the next ones."""
    return WordwiseEncoder(tokenizer, end_id)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text, put ``end_id`` behind it and write the files to a new ``folder``.

    ``tokenizer`` is the content of a tokenizer's JSON file.  A null text counts as empty.  Rows
    that repeat an id stand side by side in the order of their texts' hashes; a null id comes
    first.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(shared.value, end_id)
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False) + 64)
            first = 0
            while first < len(batch):
                base = sizes[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(sizes, base + TEXT_BYTES, side="right")))
                part = batch.slice(first, last - first)
                ids, bounds = encoder.encode(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(bounds)),
                                                  pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))],
                                                 names=["doc_id", "n_tokens", "tokens"])
                first = last

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(encode, "doc_id long, n_tokens long, tokens array<int>")
     .write.option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.writer.version", "v2").option("parquet.enable.dictionary", "true")
     .option("parquet.enable.dictionary#doc_id", "false").option("parquet.enable.dictionary#n_tokens", "false")
     .parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the files with their place: ``doc_id, n_tokens, tokens, file, row``."""
    return spark.read.parquet(folder).select(
        "doc_id", "n_tokens", "tokens", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))


def with_starts(rows: DataFrame) -> DataFrame:
    """Add ``start``, the number of tokens in all documents before, to rows with ``file``, ``row``,
    ``doc_id`` and ``n_tokens``.

    Sums run within each file, and then over one row for each file.
    """
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("all"), F.min(F.struct("doc_id", "file")).alias("first"))
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("file", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before"))
    above = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("above", F.coalesce(F.sum("n_tokens").over(above), F.lit(0))).join(before, "file")
            .withColumn("start", F.col("before") + F.col("above")).drop("before", "above"))


def token_checksums(rows: DataFrame) -> DataFrame:
    """``doc_id, file, row, n_tokens, ids_crc32`` of rows with tokens, counted and summed from the
    tokens themselves."""
    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            bounds = lists.offsets.to_numpy()
            ids = memoryview(lists.values.to_numpy().astype("<u4")).cast("B")
            sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())],
                                             names=["doc_id", "file", "row", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "file", "row", "tokens").mapInArrow(
        checksums, "doc_id long, file string, row long, n_tokens long, ids_crc32 long")
