"""Ranked lexical search: the best documents of a whole corpus for each item of a query set.

Only terms of the queries matter, so each document is restricted to these: a vector of terms with
their frequencies.  A task arranges its vectors in trees.  With each vector's terms in order of how
many documents have them, documents that start alike share a path from the root.  Each node
knows, for every term, the largest frequency below it, and the smallest length weight.  Together
they bound the score of everything below.  For each item a depth-first search visits the most
promising branches first and leaves out those that can't reach the best documents found so far.

The texts are read once.  Trees hold a bounded number of documents, and a task passes on only its
best for each item, so neither a frequent term nor a large corpus makes a large group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.blocks import text_blocks
from riverbed.llm.shingles import TERM_BYTES, word_hashes
from riverbed.llm.storage import stored

# Characters of items in a block, or one longer item.  Trees keep a number for each of their terms
# at each node, so this also bounds their size.
BLOCK_CHARS = 1_000_000
# Documents in a tree, and in a leaf, where they are scored one by one.
TREE_DOCS, LEAF_DOCS = 8192, 64
# Bytes of text split into terms at a time, or a single longer text.
CHUNK_BYTES = 4 << 20
# Share of a document's length in its weight, in percent.
LENGTH_SHARE = 90
GAIN = 1_000_000_000


def item_terms(texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted hashes of all terms of the items, and the numbers of each item's distinct terms."""
    words, bounds = word_hashes(pa.array(texts, pa.string()), TERM_BYTES)
    terms, number = np.unique(words, return_inverse=True)
    return terms, [np.unique(number[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def restricted_vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``id, n_terms, terms, counts`` of each row of ``id, text``: its number of terms, and which of
    the sought terms it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought = shared.value
        bits = max(20, len(sought).bit_length() + 6)
        short = lambda hashes: (hashes >> np.uint64(64 - bits)).astype(np.int64)
        likely = np.zeros(1 << bits, bool)
        likely[short(sought)] = True
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False) + 64)
            first = 0
            while first < len(batch):
                base = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, base + CHUNK_BYTES, side="right")))
                words, bounds = word_hashes(batch.column(1).slice(first, last - first), TERM_BYTES)
                at = np.flatnonzero(likely[short(words)])
                number = np.searchsorted(sought, words[at])
                real = sought[np.minimum(number, len(sought) - 1)] == words[at] if len(at) else np.zeros(0, bool)
                owner = np.searchsorted(bounds, at[real], side="right") - 1
                pairs, counts = np.unique(owner * len(sought) + number[real], return_counts=True)
                lists = pa.array(np.searchsorted(pairs, np.arange(len(bounds)) * len(sought)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), pa.array(np.diff(bounds), pa.int64()),
                    pa.ListArray.from_arrays(lists, pa.array(pairs % max(1, len(sought)), pa.int32())),
                    pa.ListArray.from_arrays(lists, pa.array(counts, pa.int64()))], names=["id", "n_terms", "terms", "counts"])
                first = last

    return docs.select("id", "text").mapInArrow(restrict, "id long, n_terms long, terms array<int>, counts array<long>")


@dataclass(frozen=True)
class CorpusStatistics:
    """Documents with a term, terms of all documents, and the documents that have each sought term."""

    n_docs: int
    n_terms: int
    holders: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, n_sought: int) -> CorpusStatistics:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(n_sought + 2, np.int64)
            for batch in batches:
                total[:n_sought] += np.bincount(batch.column(1).flatten().to_numpy(), minlength=n_sought)
                n = batch.column(0).to_numpy()
                total[n_sought:] += [(n > 0).sum(), n.sum()]
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], names=["place", "n"])

        found = vectors.select("n_terms", "terms").mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros(n_sought + 2, np.int64)
        total[found["place"].to_numpy()] = found["n"].to_numpy()
        return cls(int(total[-2]), int(total[-1]), total[:-2])

    def weights(self) -> np.ndarray:
        """Weight of each sought term: the rarer, the higher."""
        return np.array([math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * n + 1))) for n in self.holders.tolist()], np.int64)

    def length_weights(self, n_terms: np.ndarray) -> np.ndarray:
        """Weight of each document's length: 100 for an average one."""
        return 100 - LENGTH_SHARE + LENGTH_SHARE * n_terms * self.n_docs // max(1, self.n_terms)


def gain(counts: np.ndarray, length_weights: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score for each unit of its weight: more for a higher count
    and for a shorter document."""
    return GAIN * counts // (1000 * counts + 8 * length_weights)


class DocumentTree:
    """Vectors of some documents, arranged by shared starts.

    ``ranks`` gives each term's place in the order of frequency.  A node is a range of the
    documents in the order of their vectors.
    """

    def __init__(self, ids: np.ndarray, length_weights: np.ndarray, bounds: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 ranks: np.ndarray) -> None:
        owner = np.repeat(np.arange(len(ids)), np.diff(bounds))
        rank = ranks[terms]
        within = np.lexsort((rank, owner))
        rank, terms, counts = rank[within], terms[within], counts[within]
        starts = rank.astype(">u4").tobytes()
        order = sorted(range(len(ids)), key=lambda k: starts[4 * bounds[k]:4 * bounds[k + 1]])
        sizes = np.diff(bounds)[order]
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        moved = np.repeat(bounds[:-1][order] - self.bounds[:-1], sizes) + np.arange(len(terms))
        self.ids, self.length_weights = ids[order], length_weights[order]
        self.terms, self.path = terms[moved], rank[moved]
        counts = counts[moved]
        self.gains = gain(counts, np.repeat(self.length_weights, sizes))
        self.ranges: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self._grow(0, len(ids), 0)
        # Children come after their parents, so going backwards passes maxima upwards.
        most = np.zeros((len(self.ranges), len(ranks)), np.int64)
        least = np.zeros(len(self.ranges), np.int64)
        for node in range(len(self.ranges) - 1, -1, -1):
            first, end = self.ranges[node]
            least[node] = self.length_weights[first:end].min()
            if self.children[node]:
                most[node] = most[self.children[node]].max(0)
            else:
                part = slice(self.bounds[first], self.bounds[end])
                np.maximum.at(most[node], self.terms[part], counts[part])
        self.best_gains = np.where(most > 0, gain(np.maximum(most, 1), least[:, None]), 0).astype(np.int32)

    def _grow(self, first: int, end: int, depth: int) -> int:
        """Add the node of the documents ``first`` to ``end``, which share their first ``depth`` terms."""
        node = len(self.ranges)
        self.ranges.append((first, end))
        self.children.append([])
        while end - first > LEAF_DOCS:
            at = self.bounds[first:end] + depth
            term = np.where(at < self.bounds[first + 1:end + 1], self.path[np.minimum(at, len(self.path) - 1)].astype(np.int64), -1)
            cuts = [first, *(first + 1 + np.flatnonzero(np.diff(term))).tolist(), end]
            if len(cuts) == 2:
                if term[0] < 0:  # equal vectors
                    break
                depth += 1
                continue
            # Small neighbours share a leaf.
            low = first
            for cut, following in zip(cuts[1:], [*cuts[2:], None], strict=True):
                if following is None or following - low > LEAF_DOCS:
                    alone = cut - low > LEAF_DOCS
                    self.children[node].append(self._grow(low, cut, depth + 1 if alone else depth))
                    low = cut
            break
        return node

    def search(self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents of this tree and of ``scores`` and ``ids``, best first.  ``weights``
        has the weight of each of the item's ``terms`` at that term's place, and 0 elsewhere."""
        bounds = self.best_gains[:, terms] @ weights[terms]
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if bounds[node] <= 0 or (len(scores) == k and bounds[node] < scores[-1]):
                continue
            if self.children[node]:
                waiting += sorted(self.children[node], key=bounds.__getitem__)
                continue
            first, end = self.ranges[node]
            part = slice(self.bounds[first], self.bounds[end])
            sums = np.concatenate([[0], np.cumsum(weights[self.terms[part]] * self.gains[part])])
            found = np.diff(sums[self.bounds[first:end + 1] - self.bounds[first]])
            good = np.flatnonzero(found >= max(1, scores[-1] if len(scores) == k else 1))
            if len(good):
                scores, ids = np.concatenate([scores, found[good]]), np.concatenate([ids, self.ids[first:end][good]])
                best = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[best], ids[best]
        return scores, ids


def _best_of_tasks(vectors: DataFrame, statistics: CorpusStatistics, items: list[np.ndarray], k: int) -> DataFrame:
    """``item, id, score`` of each task's best documents for each item, by the item's number."""
    shared = vectors.sparkSession.sparkContext.broadcast((statistics, items))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, sought = shared.value
        weights = corpus.weights()
        ranks = np.argsort(np.argsort(-corpus.holders, kind="stable"), kind="stable")
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(sought)
        own = np.zeros(len(weights), np.int64)
        for batch in batches:
            for first in range(0, len(batch), TREE_DOCS):
                part = batch.slice(first, TREE_DOCS)
                lists = part.column(2)
                bounds = lists.offsets.to_numpy()
                tree = DocumentTree(part.column(0).to_numpy(), corpus.length_weights(part.column(1).to_numpy()), bounds - bounds[0],
                                    lists.flatten().to_numpy(), part.column(3).flatten().to_numpy(), ranks)
                for number, terms in enumerate(sought):
                    own[terms] = weights[terms]
                    best[number] = tree.search(terms, own, *best[number], k)
                    own[terms] = 0
        number = np.repeat(np.arange(len(sought)), [len(ids) for _, ids in best])
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(np.concatenate([b[1] for b in best] or [[]]), pa.int64()),
                                          pa.array(np.concatenate([b[0] for b in best] or [[]]), pa.int64())], names=["item", "id", "score"])

    return vectors.where(F.size("terms") > 0).mapInArrow(search, "item int, id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents for each row of ``items``: ``<item_id>, rank, <id_col>, score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.  A
    document's score sums, over the distinct terms that it shares with the item, the term's
    weight times a gain that grows with its count and falls with the document's length.  Ranks
    start at 1.  Equal scores stand in ascending order of the ids; documents with score 0 are
    left out.

    Null and empty texts have no terms, so such an item gets no rows.  Rows that repeat an id are
    documents, or items, of their own.  A document without an id counts in the statistics but is
    never returned.  Other columns are ignored.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    spark, out = docs.sparkSession, None
    item_type = items.select(F.col(f"`{item_id}`")).schema[0].dataType.simpleString()
    for ids, item_texts in text_blocks(items, item_id, item_text, BLOCK_CHARS):
        terms, sought = item_terms(item_texts)
        vectors = stored(restricted_vectors(texts, terms), "term-vectors")
        statistics = CorpusStatistics.of(vectors, len(terms))
        best = _best_of_tasks(vectors.where("id IS NOT NULL"), statistics, sought, k)
        names = spark.createDataFrame(list(enumerate(ids)), f"number int, name {item_type}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        ranked = (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                  .join(names, F.col("item") == F.col("number"))
                  .select(F.col("name").alias(item_id), "rank", F.col("id").alias(id_col), "score"))
        out = ranked if out is None else out.unionByName(ranked)
    return out
