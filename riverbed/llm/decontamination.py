"""Finds passages of benchmark items in documents: a set join with a prefix filter.

An item is sought window by window: ``WINDOW`` consecutive words, or all of a shorter item.  A
window is a set of word shingles with their places in it.

* A document that holds a window holds all of its shingles, so it is enough to look for one: the
  prefix of the window when its shingles are ordered by rarity.  Rarity is counted over all
  documents.
* Where that shingle stands in a document fixes where the window would start.  It must then fit
  between the ends of the text.
* What is left is verified: every shingle of the window must stand in its place.

The texts are read once, for the places of all shingles that any item has.  Everything else
works on these few places.  Items are sought in blocks of bounded size, so a task never
holds more than a block of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riverbed.llm.blocks import text_blocks
from riverbed.llm.shingles import TERM_BYTES, mix, word_hashes
from riverbed.llm.storage import stored

WINDOW = 10
# Words in a shingle; a window of fewer words is a single shingle.
SHINGLE = 3
# Characters of items in a block, or one longer item.  Each takes about 20 bytes in every task.
BLOCK_CHARS = 4_000_000
# Words of documents worked on at a time, or a single longer text.
CHUNK_WORDS = 1 << 20
SPANS = "array<struct<first:int,end:int>>"
# Bits of the filter that drops most shingles before they are looked up, by the number sought.
FILTER_BITS, MOST_FILTER_BITS = 20, 26


def _shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words."""
    runs = np.full(max(0, len(words) - width + 1), width, np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0x100000001B3) + words[k:k + len(runs)]
    return mix(runs)


@dataclass(frozen=True)
class Windows:
    """The distinct windows of a block of items.

    ``shingles`` are the sorted hashes of all shingles, and ``parts`` has a row for each window
    with the numbers of its shingles in order, filled up with -1.  ``pairs`` tells which window
    belongs to which item.
    """

    shingles: np.ndarray
    parts: np.ndarray
    n_words: np.ndarray
    pairs: np.ndarray
    items: list

    @classmethod
    def of(cls, items: list, texts: list[str | None]) -> Windows:
        words, bounds = word_hashes(pa.array(texts, pa.string()), TERM_BYTES)
        rows, sizes, owners = [], [], []
        most = max(1, WINDOW - SHINGLE + 1)
        for k, (low, high) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            size = min(WINDOW, high - low)
            if not size:
                continue
            runs = _shingles(words[low:high], min(SHINGLE, size))
            n = size - min(SHINGLE, size) + 1
            own = np.zeros((len(runs) - n + 1, most + 1), np.uint64)
            own[:, :n] = np.lib.stride_tricks.sliding_window_view(runs, n)
            own[:, most] = size
            rows.append(own)
            owners.append(np.full(len(own), k))
        if not rows:
            return cls(np.zeros(0, np.uint64), np.zeros((0, most), np.int32), np.zeros(0, np.int32), np.zeros((0, 2), np.int64), items)
        distinct, window = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        sizes = distinct[:, most].astype(np.int32)
        filled = np.arange(most) < np.where(sizes < SHINGLE, 1, sizes - SHINGLE + 1)[:, None]
        shingles, number = np.unique(distinct[:, :most][filled], return_inverse=True)
        parts = np.full((len(distinct), most), -1, np.int32)
        parts[filled] = number
        pairs = np.unique(np.stack([window.ravel(), np.concatenate(owners)], 1), axis=0)
        return cls(shingles, parts, sizes, pairs, items)


def _chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First text, word hashes and bounds of slices of the texts."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False) // 4 + 64)
    first = 0
    while first < len(column):
        base = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, base + CHUNK_WORDS, side="right")))
        yield first, *word_hashes(column.slice(first, last - first), TERM_BYTES)
        first = last


def shingle_places(docs: DataFrame, windows: Windows) -> DataFrame:
    """``id, n_words, places, shingles`` of each row of ``id, text``: where any of the sought
    shingles stands, by the number of its first word."""
    shared = docs.sparkSession.sparkContext.broadcast((windows.shingles, sorted({min(SHINGLE, int(n)) for n in windows.n_words})))
    kind = docs.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought, widths = shared.value
        bits = min(MOST_FILTER_BITS, max(FILTER_BITS, len(sought).bit_length() + 6))
        short = lambda hashes: (hashes >> np.uint64(64 - bits)).astype(np.int64)
        likely = np.zeros(1 << bits, bool)
        likely[short(sought)] = True
        for batch in batches:
            for first, words, bounds in _chunks(batch.column(1)):
                places, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                for width in widths:
                    runs = _shingles(words, width)
                    at = np.flatnonzero(likely[short(runs)])
                    number = np.minimum(np.searchsorted(sought, runs[at]), len(sought) - 1)
                    ends = bounds[np.searchsorted(bounds, at, side="right")]
                    real = (sought[number] == runs[at]) & (at + width <= ends)
                    places.append(at[real])
                    numbers.append(number[real])
                place, number = np.concatenate(places), np.concatenate(numbers)
                order = np.argsort(place, kind="stable")
                place, number = place[order], number[order]
                lists = np.searchsorted(place, bounds)
                within = place - np.repeat(bounds[:-1], np.diff(lists))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(bounds) - 1), pa.array(np.diff(bounds), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(within, pa.int32())),
                    pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(number, pa.int32()))],
                    names=["id", "n_words", "places", "shingles"])

    return docs.select("id", "text").mapInArrow(find, f"id {kind}, n_words long, places array<int>, shingles array<int>")


def shingle_counts(places: DataFrame, n: int) -> np.ndarray:
    """How often each of ``n`` shingles occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], names=["shingle", "n"])

    out = np.zeros(n, np.int64)
    found = places.select("shingles").mapInArrow(count, "shingle int, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toPandas()
    out[found["shingle"].to_numpy()] = found["n"].to_numpy()
    return out


class WindowIndex:
    """Windows by their rarest shingle."""

    def __init__(self, windows: Windows, counts: np.ndarray) -> None:
        self.windows = windows
        rarity = np.where(windows.parts >= 0, counts[windows.parts] if len(counts) else 0, np.iinfo(np.int64).max)
        self.offset = rarity.argmin(1) if len(rarity) else np.zeros(0, np.int64)
        prefix = windows.parts[np.arange(len(self.offset)), self.offset]
        self.order = np.argsort(prefix, kind="stable")
        self.starts = np.searchsorted(prefix[self.order], np.arange(len(windows.shingles) + 1))

    def occurrences(self, places: np.ndarray, shingles: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window and first word of everything that the texts hold.  ``places`` counts words over
        all texts.  ``bounds`` says where each text starts, one word behind the end of the last."""
        w = self.windows
        if not len(places):
            return places, places
        at = bounds.searchsorted(places, side="right")
        n = self.starts[shingles + 1] - self.starts[shingles]
        again = np.repeat(np.arange(len(places)), n)
        window = self.order[self.starts[shingles][again] + np.arange(len(again)) - np.repeat(np.cumsum(n) - n, n)]
        start = places[again] - self.offset[window]
        fits = (start >= bounds[at[again] - 1]) & (start + w.n_words[window] < bounds[at[again]])
        window, start = window[fits], start[fits]
        # Each place holds one shingle of each width, so a place and a shingle name a pair once.
        known = np.sort(places * len(w.shingles) + shingles)
        for k in range(w.parts.shape[1]):
            part = w.parts[window, k]
            key = (start + k) * len(w.shingles) + part
            held = (part < 0) | (known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key)
            window, start = window[held], start[held]
        return window, start


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Joined spans of words that any occurrence covers."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, upto = starts[order], np.maximum.accumulate(ends[order])
    first = np.ones(len(starts), bool)
    first[1:] = starts[1:] > upto[:-1]
    return starts[first], upto[np.append(np.flatnonzero(first)[1:] - 1, len(starts) - 1)]


def _matches(places: DataFrame, index: WindowIndex, item_type: pa.DataType, kinds: str) -> DataFrame:
    """``id, n_words, spans, items`` of each row: what the block's items have in common with it."""
    shared = places.sparkSession.sparkContext.broadcast(index)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        pairs, names = found.windows.pairs, pa.array(found.windows.items, item_type)
        first_pair = np.searchsorted(pairs[:, 0], np.arange(len(found.windows.n_words) + 1))
        for batch in batches:
            bounds = np.concatenate([[0], np.cumsum(batch.column(1).to_numpy() + 1)])
            text_of = lambda words: np.searchsorted(bounds, words, side="right") - 1
            lists = lambda owner: pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)), pa.int32())
            places_of = np.repeat(bounds[:-1], np.diff(batch.column(2).offsets.to_numpy()))
            window, start = found.occurrences(batch.column(2).flatten().to_numpy() + places_of,
                                              batch.column(3).flatten().to_numpy().astype(np.int64), bounds)
            first, end = _spans(start, start + found.windows.n_words[window])
            hits = np.unique(np.stack([text_of(start), window], 1), axis=0)
            n = first_pair[hits[:, 1] + 1] - first_pair[hits[:, 1]]
            pair = np.repeat(first_pair[hits[:, 1]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            items = np.unique(np.stack([np.repeat(hits[:, 0], n), pairs[pair, 1]], 1), axis=0)
            text = text_of(first)
            spans = pa.StructArray.from_arrays([pa.array(first - bounds[text], pa.int32()), pa.array(end - bounds[text], pa.int32())],
                                               names=["first", "end"])
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:2], pa.ListArray.from_arrays(lists(text), spans),
                pa.ListArray.from_arrays(lists(items[:, 0]), names.take(pa.array(items[:, 1])))],
                names=["id", "n_words", "spans", "items"])

    return places.select("id", "n_words", "places", "shingles").mapInArrow(match, kinds)


def _joined(spans: Column) -> Column:
    """Sorted spans with overlapping and touching ones joined."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        return F.when((F.size(done) > 0) & (span["first"] <= F.try_element_at(done, F.lit(-1))["end"]), F.concat(
            F.slice(done, F.lit(1), F.size(done) - 1),
            F.array(F.struct(last["first"].alias("first"), F.greatest(last["end"], span["end"]).alias("end"))))
        ).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS), add)


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``<id_col>, n_words, n_hit, spans, items``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.  ``spans``
    has the runs of words that a window of any item covers, from ``first`` up to, not including,
    ``end``, and ``n_hit`` counts their words.  ``items`` has the ids of the items with a window
    in the text, in no particular order.

    A null or empty text has no words and no hits; an item without words is never found.  Rows
    that repeat an item's id are one item.  An item with a null id counts in ``spans`` but is not
    named.  Rows that repeat a document's id are searched each on its own.  Other columns are
    ignored.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    id_type, item_type = texts.schema["id"].dataType, items.select(F.col(f"`{item_id}`")).schema[0].dataType
    kinds = f"id {{}}, n_words long, spans {SPANS}, items array<{item_type.simpleString()}>"
    blocks = text_blocks(items, item_id, item_text, BLOCK_CHARS)
    block, following = next(blocks), next(blocks, None)
    found, numbered = [], following is not None
    if numbered:  # results of several blocks meet by row
        texts = stored(texts.select(F.struct(F.monotonically_increasing_id().alias("row"), "id").alias("id"), "text"), "numbered-texts")
        id_type = texts.schema["id"].dataType
    while block:
        windows = Windows.of(*block)
        places = stored(shingle_places(texts, windows), "shingle-places")
        index = WindowIndex(windows, shingle_counts(places, len(windows.shingles)))
        found.append(_matches(places, index, to_arrow_type(item_type), kinds.format(id_type.simpleString())))
        block, following = following, next(blocks, None)
    matches = found[0]
    if numbered:
        parts = reduce(DataFrame.unionByName, (stored(part, "block-matches") for part in found))
        matches = parts.groupBy("id").agg(F.max("n_words").alias("n_words"), _joined(F.flatten(F.collect_list("spans"))).alias("spans"),
                                          F.flatten(F.collect_list("items")).alias("items")).withColumn("id", F.col("id.id"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])
    return matches.select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), "spans",
                          F.array_compact(F.array_distinct("items")).alias("items"))
