"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

A size-aware join: a pair of small sets is found by enumerating fixed-size subsets, every other
pair by scanning inverted lists.

* Two sets of sizes a and b are similar when they share ``needed(a, b)`` shingles, so they also
  share a subset of exactly that size.  Small sets list all such subsets; sets that meet in one
  are similar, with no further test.
* For larger sets that enumeration explodes.  They are routed by the ``SAMPLE`` smallest of
  their hashes instead: similar sets have about three quarters of these in common.  Each hash
  names a *leader*, the smallest document id that has it, and documents that share a leader meet
  in a cell.  There the inverted lists of the whole sets are scanned for exact overlaps.
* ``subset_limit`` sets the boundary where enumerating starts to cost more rows than routing.

Equal sets are collapsed before the join, a common passage names a leader for only a few hashes
of a document and is then left out (see ``_routes``), and a leader with very many documents is
split into pairs of blocks.  So no task holds more than two blocks of sets, and no pair of
documents ever becomes a row: a cell returns one link per document that has one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.components import connected_components
from riverbed.llm.shingles import mix, shingle_sets
from riverbed.llm.storage import stored

# Similar means 100 * intersection >= 75 * union, that is 7 * intersection >= 3 * (a + b).
OVERLAP, SIZES = 7, 3
# Smallest hashes of a set that route it.  Similar sets share about 48 of 64 in the mean, and
# fewer than SURE of them (24) with a chance below 1e-9.
SAMPLE, SURE = 64, 0.375
# Documents in one block of a cell; a cell holds two blocks at most.
BLOCK = 2000
# Bits of the filter that drops texts without a cell before the shuffle: 2**20 rows of 64 bits.
FILTER_BITS = 1 << 26


def needed(a: int, b: int) -> int:
    """Shared shingles that make sets of sizes ``a`` and ``b`` similar."""
    return -(-SIZES * (a + b) // OVERLAP)


def subset_sizes(size: int) -> list[int]:
    """Sizes of the subsets by which a set can meet a similar one."""
    return sorted({needed(size, other) for other in range(1, 2 * size) if needed(size, other) <= min(size, other)})


def subset_limit() -> int:
    """Largest set size for which enumerating subsets makes no more rows than routing by hashes,
    which writes each hash twice and scans it once."""
    size = 1
    while sum(comb(size + 1, k) for k in subset_sizes(size + 1)) <= 3 * (size + 1):
        size += 1
    return size


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few documents at a time, so a task holds the words of few texts at once."""
    for batch in batches:
        yield from (batch.slice(first, 500) for first in range(0, len(batch), 500))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        sets = shingle_sets(batch.column(1))
        yield pa.RecordBatch.from_arrays([
            batch.column(0),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                     pa.binary()),
            pa.array([s[:SAMPLE].view(np.int64) for s in sets], pa.list_(pa.int64())),
        ], names=["id", "n_shingles", "digest", "sample"])


def _subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys, sizes, widths = [], [], [], []
        for doc, size, sample in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            hashes = np.array(sample, np.int64).view(np.uint64)
            for width in subset_sizes(size):
                for chosen in combinations(range(size), width):
                    key = np.full(1, width, np.uint64)
                    for k in chosen:
                        key = mix(key * np.uint64(0x100000001B3) + hashes[k])
                    ids.append(doc)
                    keys.append(int(key.view(np.int64)[0]))
                    sizes.append(size)
                    widths.append(width)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, keys, sizes, widths)],
                                         names=["id", "key", "size", "width"])


def _small_links(sets: DataFrame) -> DataFrame:
    """Links between small sets: those that share a subset are tied to the smallest of them."""
    found = stored(sets.where(F.col("n_shingles") <= subset_limit()).select("id", "n_shingles", "sample").mapInArrow(
        _subsets, "id long, key long, size long, width long"), "subsets")
    first = found.groupBy("key").agg(F.min(F.struct("size", "id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return (found.join(first, "key")
            .where(F.col("width") * OVERLAP >= SIZES * (F.col("size") + F.col("first.size")))
            .select(F.col("id").alias("a"), F.col("first.id").alias("b")))


def _routes(sets: DataFrame) -> DataFrame:
    """Cells that each larger set goes to: ``id, cells``.

    Similar sets have at least ``sure`` sampled hashes in common, and a common hash gives both
    the same leader.  A set whose hashes are mostly its own therefore has no partner.  The others
    may leave out their weakest leaders while these cover under half of ``sure``: what two
    similar sets leave out together can't cover all that they share.
    """
    low = -(-SIZES * (subset_limit() + 1) // (OVERLAP - SIZES))
    hashes = sets.where(F.col("n_shingles") >= low).select(
        "id", F.size("sample").alias("k"), F.explode("sample").alias("hash"))
    lists = hashes.groupBy("hash").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    weights = hashes.join(lists, "hash").groupBy("id", "leader").agg(F.count("*").alias("weight"), F.min("k").alias("k"))
    of_id = Window.partitionBy("id")
    sure = F.greatest(F.lit(1), F.floor(F.col("k") * SURE))
    kept = (weights
            .withColumn("all", F.sum("weight").over(of_id))
            .withColumn("weaker", F.sum("weight").over(of_id.orderBy("weight", "leader").rowsBetween(
                Window.unboundedPreceding, Window.currentRow)))
            .where((F.col("all") >= sure) & (F.col("weaker") > F.floor((sure - 1) / 2)))
            .select("id", "leader"))
    kept = stored(kept, "leaders")
    blocks = (kept.groupBy("leader").agg(F.count("*").alias("n")).where("n > 1")
              .select("leader", F.ceil(F.col("n") / BLOCK).alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    cell = lambda other: F.struct("leader", F.least(own, other).alias("i"), F.greatest(own, other).alias("j"))
    return (kept.join(blocks, "leader")
            .select("id", F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), cell).alias("cells"))
            .groupBy("id").agg(F.flatten(F.collect_list("cells")).alias("cells")))


def _with_cells(docs: DataFrame, cells: DataFrame) -> DataFrame:
    """Texts of the documents that have cells.

    Most documents have none, and a filter of fixed size keeps their texts out of the shuffle.
    It may let some through, which the join then drops.
    """
    word = F.expr(f"pmod(xxhash64(id), {FILTER_BITS}) div 64")
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {FILTER_BITS}) % 64 as int))")
    present = cells.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    passed = docs.join(F.broadcast(present), word == F.col("word")).where(bit.bitwiseAND(F.col("bits")) != 0)
    return passed.select("id", "text").join(cells, "id")


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1))], pa.binary()), batch.column(2)],
            names=["id", "shingles", "cells"])


def linked_in_cell(ids: np.ndarray, sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect the similar sets of one cell: each document with the first of its group.

    A search from set to set: the inverted lists of the sets that nobody has reached yet are
    scanned for each reached set, so a tight group costs one scan and not one for each pair.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    n_codes = int(codes.max(initial=-1)) + 1
    open_ = np.ones(len(sets), bool)
    listed = 0
    order = np.argsort(ids, kind="stable")
    for first in order:
        if not open_[first]:
            continue
        open_[first] = False
        waiting = [first]
        while waiting and open_.any():
            if not listed or open_.sum() * 2 < listed:
                left = np.flatnonzero(open_)
                listed = len(left)
                held = np.concatenate([codes[bounds[k]:bounds[k + 1]] for k in left])
                owner = np.repeat(left, sizes[left])[np.argsort(held, kind="stable")]
                ends = np.concatenate([[0], np.cumsum(np.bincount(held, minlength=n_codes))])
            one = waiting.pop()
            own = codes[bounds[one]:bounds[one + 1]]
            lengths = ends[own + 1] - ends[own]
            at = np.repeat(ends[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            shared = np.bincount(owner[at], minlength=len(sets))
            found = np.flatnonzero(open_ & (shared > 0) & (OVERLAP * shared >= SIZES * (sizes + sizes[one])))
            open_[found] = False
            for k in found:
                waiting.append(k)
                yield int(ids[k]), int(ids[first])


def _scan_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by cell; a cell that goes on in the next batch is held back."""
    links: list[tuple[int, int]] = []
    cell, ids, sets = None, [], []

    def close() -> None:
        if len(ids) > 1:
            links.extend(linked_in_cell(np.array(ids), sets))

    for batch in batches:
        keys = zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True)
        for key, doc, shingles in zip(keys, batch.column(3).to_pylist(), batch.column(4), strict=True):
            if key != cell:
                close()
                cell, ids, sets = key, [], []
            ids.append(doc)
            sets.append(np.frombuffer(shingles.as_buffer(), np.uint64).copy())
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], names=["a", "b"])
            links.clear()
    close()
    if links:
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links, strict=True)], names=["a", "b"])


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``<id_col>, n_shingles, component_id``.

    ``component_id`` is the smallest id that can be reached over links between similar
    documents, the document itself included.  Documents without words (null, empty or blank
    text) have no shingles and are linked with nothing.  Rows that repeat an id count as one
    document with several texts and get the same component.  A row with a null id is linked with
    nothing and has a null component.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = stored(docs.mapInArrow(
        _describe, "id long, n_shingles long, digest binary, sample array<long>"), "shingle-samples")
    known = described.where("id IS NOT NULL AND n_shingles > 0")
    groups = known.groupBy("digest").agg(F.min(F.struct("id", "n_shingles", "sample")).alias("set"),
                                         F.count("*").alias("copies"))
    sets = stored(groups.select("digest", "copies", "set.*"), "distinct-sets")
    copies = known.select("digest", F.col("id").alias("a")).join(
        sets.where("copies > 1").select("digest", F.col("id").alias("b")), "digest").select("a", "b")
    cells = (_with_cells(docs, stored(_routes(sets), "cells")).select("id", "text", "cells")
             .mapInArrow(_whole_sets, "id long, shingles binary, cells array<struct<leader: long, i: long, j: long>>")
             .select(F.explode("cells").alias("cell"), "id", "shingles")
             .select("cell.*", "id", "shingles"))
    large = (cells.repartition("leader", "i", "j").sortWithinPartitions("leader", "i", "j")
             .mapInArrow(_scan_cells, "a long, b long"))
    found = connected_components(copies.unionByName(_small_links(sets)).unionByName(large))
    return described.select("id", "n_shingles").join(found, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
