"""Language-model scores of texts from a weighted automaton with failure arcs.

A text is read as its words (A-Z lower-cased) and a text end.  The automaton carries the last word
from one word to the next.

* A *word state* stands for the word just read, or for the beginning of a text.  It has an arc for each
  word, and for the text end, that follows there in the training texts.  Its failure arc, for all other
  words, leads to the *start*.  It weighs as much as ``FAILURE`` occurrences of the state.
* The start has an arc for each word of the training texts.  Its failure arc, for all other
  words, leads to reading letter by letter, in UTF-8, with a word end at last.
* A *prefix state* stands for all letters of a word read so far.  It has an arc for each letter that
  follows there in any word of the training texts, weighted with that letter's smoothed log-probability.
* For any other letter a *failure arc* leads to the *letter state* of the last three letters, at the
  price of its own weight.  The failure arcs of letter states lead to those of one letter less.

What the arcs of a state leave is the failure arc's, and an arc's weight contains the way over the
failure arc to the same word, so the probabilities after a state add up to one.  Word states and the
start count tokens.  Letters are counted once for each distinct word, since they are for words that
are new.

From the start on, the way of a word is the same in all texts, so each distinct word is read only
once.  The vocabulary is sorted and dealt out by ranges.  Words that start alike stand side by
side, so a task finds its prefix states as runs of words, and reads all of them at once, from left
to right.  A state whose words lie in several ranges gets its counts from all of these.  So no
task holds the whole automaton, which grows with the vocabulary, and no prefix, however common,
makes a large group.  Every task has the letter states.  Their arcs are those that at least a share
of ``LETTER_SHARE`` of all letters take, so their number is bounded however large the vocabulary.

The arcs of word states grow with the texts.  They are dealt into buckets by the word that they read,
those of a frequent word into several.  The texts send each bucket the steps that they take there, a
step being a word and the one before it, and get the sums of their weights back.  Steps travel packed,
those that texts of a task share only once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from riverbed.llm.shingles import span_hashes, text_bytes, word_hashes, word_spans
from riverbed.llm.storage import briefly_stored, stored

# Letters after which a word goes on through letter states in any case.
DEPTH = 24
# Taken from each count: of tokens at the start, and of distinct words at each letter.
DISCOUNT, LETTER_DISCOUNT = 0.5, 0.9
# Occurrences of a word state that its failure arc weighs as much as.
FAILURE = 100.0
# Symbols in the longest arcs between letter states: three letters and the next one.
ORDER, LETTER_SHARE = 4, 2e-6
# Symbols beside the bytes of letters, none of which UTF-8 text contains.
START, END, NOTHING = 0xFD, 0xFE, 0xFF
N_SYMBOLS = 256
# Distinct words that a task gathers before it passes them on, and words in a range.
GATHERED, RANGE_WORDS = 400_000, 300_000
# Bytes of text read at a time, or a single longer text.
CHUNK_BYTES = 2 << 20
# Steps and texts in a portion, and steps in a bucket.
PORTION_STEPS, PORTION_TEXTS, BUCKET_STEPS = 4_000_000, 1 << 16, 500_000
# Bits of a word's hash that tell it from others before the same word.
BEFORE_BITS = 40


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False) + 64)
    first = 0
    while first < len(batch):
        base = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, base + CHUNK_BYTES, side="right")))
        yield batch.slice(first, last - first)
        first = last


def _distinct(codes: np.ndarray, counts: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    found, first, place = np.unique(codes, return_index=True, return_inverse=True)
    return found, np.bincount(place, counts, len(found)).astype(np.int64), words.take(pa.array(first))


def _vocabulary(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Hash, count and letters of each distinct word of some texts."""
    data, bounds = text_bytes(column)
    starts, ends = word_spans(data, bounds)
    codes, first, counts = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
    sizes = ends[first] - starts[first]
    upto = np.concatenate([[0], np.cumsum(sizes)])
    letters = data[np.repeat(starts[first] - upto[:-1], sizes) + np.arange(upto[-1])]
    words = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(upto.astype(np.int64)), pa.py_buffer(letters)])
    return codes.view(np.int64), counts, words


def vocabulary(docs: DataFrame) -> DataFrame:
    """Distinct words of all rows of ``text``: ``code, word, n``.  The row of code 0 counts the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, held = 0, []

        def passed_on() -> pa.RecordBatch:
            codes, counts, words = held.pop()
            return pa.RecordBatch.from_arrays([pa.array(codes), words.cast(pa.binary()), pa.array(counts, pa.int64())], names=["code", "word", "n"])

        for batch in batches:
            for piece in _slices(batch, 0):
                texts += len(piece)
                held.append(_vocabulary(piece.column(0)))
                if sum(len(h[0]) for h in held) > GATHERED:
                    held = [_distinct(*[np.concatenate(x) for x in list(zip(*held))[:2]], pa.concat_arrays([h[2] for h in held]))]
                    if len(held[0][0]) > GATHERED / 2:
                        yield passed_on()
        while held:
            yield passed_on()
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int64()), pa.array([b""], pa.binary()), pa.array([texts], pa.int64())],
                                         names=["code", "word", "n"])

    return docs.select("text").mapInArrow(count, "code long, word binary, n long").groupBy("code", "word").agg(F.sum("n").alias("n"))


def _last(codes: np.ndarray, symbols: int) -> np.ndarray:
    return codes & ((1 << 8 * symbols) - 1)


class LetterStates:
    """States of up to three letters.  ``arcs`` has, for each length, the codes and counts of the runs of
    letters that training words have."""

    def __init__(self, arcs: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.levels = []
        for length, (codes, counts) in enumerate(arcs, 1):
            order = np.argsort(codes)
            codes, counts = codes[order], counts[order].astype(np.float64)
            states, state = np.unique(codes >> 8, return_inverse=True)
            total = np.bincount(state, counts, len(states))
            failure = LETTER_DISCOUNT * np.bincount(state, minlength=len(states)) / np.maximum(total, 1)
            weights = (counts - LETTER_DISCOUNT) / total[state] + failure[state] * self.chances(_last(codes, length - 1))
            self.levels.append((codes, weights, states, failure))

    def chances(self, codes: np.ndarray) -> np.ndarray:
        """Probability of the last symbol of each code after the ones before: that of its arc, or else of
        the failure arc and what follows from there."""
        out, left = np.full(len(codes), 1.0), np.arange(len(codes))
        for length in range(len(self.levels), 0, -1):
            arcs, weights, states, failure = self.levels[length - 1]
            if not len(arcs):
                continue
            wanted = _last(codes[left], length)
            at = np.minimum(np.searchsorted(arcs, wanted), len(arcs) - 1)
            has = arcs[at] == wanted
            out[left[has]] *= weights[at[has]]
            left, state = left[~has], wanted[~has] >> 8
            at = np.minimum(np.searchsorted(states, state), len(states) - 1)
            out[left] *= np.where(states[at] == state, failure[at], 1.0)
        out[left] /= N_SYMBOLS
        return out


def _spelled(words: pa.Array) -> np.ndarray:
    """Symbols of each word by row: starts, its first letters, an end if that fits, then nothing."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    letters = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(1, np.uint8)
    sizes = np.diff(bounds)
    out = np.full((len(words), ORDER - 1 + DEPTH), NOTHING, np.uint8)
    out[:, :ORDER - 1] = START
    for k in range(DEPTH):
        has = sizes > k
        out[has, ORDER - 1 + k] = letters[bounds[:-1][has] + k]
        out[sizes == k, ORDER - 1 + k] = END
    return out


def _letter_arcs(words: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """How many distinct training words have each run of 1 to ``ORDER`` symbols, if enough have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = _spelled(batch.column(0)).astype(np.int64)
            codes = np.zeros((len(read), DEPTH), np.int64)
            for k in range(ORDER):
                codes = (codes << 8) | read[:, k:k + DEPTH]
            found, n = np.unique(codes[read[:, ORDER - 1:] != NOTHING], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["code", "n"])

    runs = stored(words.where("n > 0").select("word").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")), "letter-runs")
    least = LETTER_SHARE * (runs.agg(F.sum("n")).first()[0] or 0)
    arcs = []
    for length in range(1, ORDER + 1):
        found = runs.groupBy(F.col("code").bitwiseAND(F.lit((1 << 8 * length) - 1)).alias("code")).agg(F.sum("n").alias("n")).where(
            F.col("n") >= least).toPandas()
        arcs.append((found["code"].to_numpy(np.int64), found["n"].to_numpy(np.int64)))
    return arcs


@dataclass(frozen=True)
class _Range:
    """Sorted words of a range, with their symbols and common starts.  ``n`` is 1 for training words."""

    codes: np.ndarray
    words: pa.Array
    counts: np.ndarray
    n: np.ndarray
    read: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _Range:
        table = table.select(["code", "word", "n"]).sort_by("word").combine_chunks()
        words = table["word"].combine_chunks().cast(pa.large_binary())
        read = _spelled(words)[:, ORDER - 1:]
        differs = read[1:] != read[:-1]
        counts = table["n"].to_numpy()
        return cls(table["code"].to_numpy(), words, counts, (counts > 0).astype(np.int64), read, np.where(differs.any(1), differs.argmax(1), DEPTH))

    def states(self, depth: int) -> np.ndarray:
        """First word of each run of words that share their first ``depth`` symbols."""
        return np.concatenate([[0], np.flatnonzero(self.common < depth) + 1])

    def shared_states(self) -> Iterator[tuple[int, int, int]]:
        """Depth, first word and end of the states that other ranges may have, too: those on the
        ways of the first and the last word."""
        for depth in range(DEPTH):
            starts = np.append(self.states(depth), len(self.n))
            yield depth, 0, int(starts[1])
            if len(starts) > 2:
                yield depth, int(starts[-2]), len(self.n)


def _shared_arcs(ranges: DataFrame) -> dict[bytes, np.ndarray]:
    """Counts of all letters after the states that lie in several ranges."""
    def count(table: pa.Table) -> pa.Table:
        own = _Range.of(table)
        states, symbols, counts = [], [], []
        for depth, first, end in own.shared_states():
            sums = np.bincount(own.read[first:end, depth], own.n[first:end], N_SYMBOLS).astype(np.int64)
            for symbol in np.flatnonzero(sums).tolist():
                states.append(own.read[first, :depth].tobytes())
                symbols.append(symbol)
                counts.append(int(sums[symbol]))
        return pa.table({"state": pa.array(states, pa.binary()), "symbol": pa.array(symbols, pa.int32()), "n": pa.array(counts, pa.int64())})

    found = ranges.groupBy("part").applyInArrow(count, "state binary, symbol int, n long").groupBy("state", "symbol").agg(F.sum("n").alias("n"))
    arcs: dict[bytes, np.ndarray] = {}
    for row in found.toLocalIterator():
        arcs.setdefault(bytes(row.state), np.zeros(N_SYMBOLS, np.int64))[row.symbol] = row.n
    return arcs


def _read_words(own: _Range, letters: LetterStates, shared: dict[bytes, np.ndarray]) -> np.ndarray:
    """Log10-probability of each word of a range, read letter by letter."""
    score = np.zeros(len(own.n))
    places = {}
    for depth, first, end in own.shared_states():
        places.setdefault(depth, []).append((first, end))
    code = np.full(len(own.n), int.from_bytes([START] * ORDER, "big"), np.int64)
    state = own.states(0)
    for depth in range(DEPTH):
        symbol = own.read[:, depth].astype(np.int64)
        following = own.states(depth + 1)
        arc = np.add.reduceat(own.n, following)
        size = np.diff(np.append(following, len(own.n)))
        count = np.repeat(arc, size)
        of_state = np.diff(np.append(state, len(own.n)))
        total = np.repeat(np.add.reduceat(own.n, state), of_state)
        arcs = np.repeat(np.add.reduceat(arc > 0, np.searchsorted(following, state), dtype=np.int64), of_state)
        for first, end in places.get(depth, []):
            known = shared.get(own.read[first, :depth].tobytes(), np.zeros(N_SYMBOLS, np.int64))
            total[first:end], arcs[first:end], count[first:end] = known.sum(), (known > 0).sum(), known[symbol[first:end]]
        code = _last((code << 8) | symbol, ORDER)
        real = symbol != NOTHING
        asked, place = np.unique(code[real], return_inverse=True)
        lower = np.ones(len(code))
        lower[real] = letters.chances(asked)[place]
        failure = np.where(total > 0, LETTER_DISCOUNT * arcs / np.maximum(total, 1), 1.0)
        chance = np.maximum(count - LETTER_DISCOUNT, 0) / np.maximum(total, 1) + failure * lower
        score += np.where(real, np.log10(chance), 0.0)
        state = following
    for k in np.flatnonzero(~np.isin(own.read[:, -1], (END, NOTHING))).tolist():
        rest = np.frombuffer(own.words[k].as_py()[DEPTH - ORDER + 1:] + bytes([END]), np.uint8).astype(np.int64)
        codes = np.zeros(len(rest) - ORDER + 1, np.int64)
        for place in range(ORDER):
            codes = (codes << 8) | rest[place:place + len(codes)]
        score[k] += np.log10(letters.chances(codes)).sum()
    return score


def _packed(values: np.ndarray) -> bytes:
    """Numbers compressed with the first bytes of all, then the second ones, and so on."""
    by_place = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(by_place, codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    by_place = np.frombuffer(pa.decompress(data[8:], size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(by_place.reshape(width, size).T).reshape(-1).view(kind)


@dataclass(frozen=True)
class _Buckets:
    """Where steps meet: those to ``words``, sorted, in ``parts`` buckets each, to others in one."""

    n: int
    words: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, words: DataFrame) -> _Buckets:
        """Buckets for ``code, steps``."""
        n = max(1, -(-(words.agg(F.sum("steps")).first()[0] or 0) // BUCKET_STEPS))
        frequent = words.where(F.col("steps") > BUCKET_STEPS // 2).select("code", "steps").orderBy("code").toPandas()
        return cls(n, frequent["code"].to_numpy(np.int64), np.minimum(n, -(-2 * frequent["steps"].to_numpy(np.int64) // BUCKET_STEPS)))

    def places(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First bucket of each word, and in how many it is."""
        parts = np.ones(len(codes), np.int64)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
            parts = np.where(self.words[at] == codes, self.parts[at], 1)
        return (codes.view(np.uint64) % np.uint64(self.n)).astype(np.int64), parts


BLOCK = "bucket int, kind int, portion long, texts int, codes binary, sizes binary, before binary, n binary, more binary"
# Kinds of blocks: ids of texts, words with their scores, steps of training texts and of texts to score.
IDS, WORDS, LEARNED, ASKED = range(4)


def _block(bucket: int, kind: int, portion: int = 0, texts: int = 0, **packed: np.ndarray) -> dict:
    return {"bucket": bucket, "kind": kind, "portion": portion, "texts": texts} | {k: _packed(v) for k, v in packed.items()}


def _last_bits(steps: np.ndarray) -> np.ndarray:
    return steps & ((1 << BEFORE_BITS) - 1)


def _runs(*sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    changes = np.zeros(len(sorted_values[0]), bool)
    changes[:1] = True
    for values in sorted_values:
        changes[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changes)


def _word_blocks(codes: np.ndarray, n: np.ndarray, score: np.ndarray, buckets: _Buckets) -> Iterator[dict]:
    first, parts = buckets.places(codes)
    word = np.repeat(np.arange(len(codes)), parts)
    bucket = (first[word] + np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)) % buckets.n
    order = np.argsort(bucket, kind="stable")
    word, bucket = word[order], bucket[order]
    for low, high in pairwise([*_runs(bucket).tolist(), len(bucket)]):
        own = word[low:high]
        yield _block(int(bucket[low]), WORDS, codes=codes[own], n=n[own], more=score[own])


def _step_blocks(steps: list[tuple[np.ndarray, np.ndarray]], buckets: _Buckets, kind: int, portion: int) -> Iterator[dict]:
    """Steps of a portion, each distinct one once.  ``steps`` has the words and texts of some slices, and is emptied."""
    word, text = (np.concatenate([s[k] for s in steps]) for k in range(2))
    steps.clear()
    codes, step = np.unique(word, return_inverse=True)
    first, parts = buckets.places(codes)
    bucket = first.astype(np.int32)[step]
    # A text end stands before each text.
    before = _last_bits(np.concatenate([[0], word[:-1]]))
    del word
    dealt = np.flatnonzero((parts > 1)[step])
    bucket[dealt] = (bucket[dealt] + before[dealt] % parts[step[dealt]]) % buckets.n
    step <<= BEFORE_BITS
    step |= before
    del before, dealt
    order = np.argsort(step)
    order = order[np.argsort(bucket[order], kind="stable")]
    step, bucket = step[order], bucket[order]
    distinct = _runs(bucket, step)
    n = np.diff(np.append(distinct, len(step)))
    of_bucket = _runs(bucket[distinct])
    for low, high in pairwise([*of_bucket.tolist(), len(distinct)]):
        own = step[distinct[low:high]]
        ranks = own >> BEFORE_BITS
        words = _runs(ranks)
        taken = text[order[distinct[low]:distinct[low] + n[low:high].sum()]] if kind == ASKED else np.zeros(0, np.uint16)
        yield _block(int(bucket[distinct[low]]), kind, portion, int(text[-1]) + 1, codes=codes[ranks[words]],
                     sizes=np.diff(np.append(words, len(own))), before=_last_bits(own), n=n[low:high], more=taken)


def _steps(texts: DataFrame, buckets: _Buckets, kind: int) -> DataFrame:
    """Blocks of all steps in ``id, text``, and of the ids if the steps are ``ASKED``."""
    id_type = texts.schema["id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion, held, ids = TaskContext.get().partitionId() << 36, [], []
        layout = None

        def passed_on() -> Iterator[pa.RecordBatch]:
            own = pa.concat_arrays(ids)
            if kind == ASKED:
                yield _as_batch([_block(portion % buckets.n, IDS, portion, len(own))],
                                pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own))
            blocks = []
            for block in _step_blocks(held, buckets, kind, portion):
                blocks.append(block)
                if len(blocks) == 64:
                    yield _as_batch(blocks, pa.nulls(len(blocks), layout))
                    blocks = []
            if blocks:
                yield _as_batch(blocks, pa.nulls(len(blocks), layout))

        for batch in batches:
            layout = pa.list_(batch.schema.field(0).type)
            for piece in _slices(batch, 1):
                texts_held = sum(map(len, ids))
                if held and (texts_held + len(piece) > PORTION_TEXTS or sum(len(h[0]) for h in held) > PORTION_STEPS):
                    yield from passed_on()
                    portion, held, ids, texts_held = portion + 1, [], [], 0
                words, bounds = word_hashes(piece.column(1))
                text = np.repeat(np.arange(len(piece)), np.diff(bounds))
                codes = np.zeros(len(words) + len(piece), np.int64)
                codes[np.arange(len(words)) + text] = words.view(np.int64)
                held.append((codes, (np.repeat(np.arange(len(piece)), np.diff(bounds) + 1) + texts_held).astype(np.uint16)))
                ids.append(piece.column(0))
        if held:
            yield from passed_on()

    return texts.mapInArrow(read, f"{BLOCK}, ids array<{id_type}>")


def _as_batch(blocks: list[dict], ids: pa.Array) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    columns = [c.split() for c in BLOCK.split(", ")]
    values = [pa.array([b.get(c) for b in blocks], kinds[k]) for c, k in columns]
    return pa.RecordBatch.from_arrays([*values, ids], names=[*(c for c, _ in columns), "ids"])


class _Arcs:
    """Arcs of word states that lead to the words of a bucket, and the ways over failure arcs."""

    def __init__(self, blocks: list[dict], texts: int, end: float) -> None:
        # Each bucket may have text ends.
        codes, n, score = (np.concatenate([np.array([first], kind), *(_unpacked(b[c], kind) for b in blocks if b["kind"] == WORDS)])
                           for c, kind, first in (("codes", np.int64, 0), ("n", np.int64, texts), ("more", np.float64, end)))
        order = np.argsort(codes)
        self.codes, self.n, self.score = codes[order], n[order], score[order]
        learned = [(self.steps(b), _unpacked(b["n"], np.int64)) for b in blocks if b["kind"] == LEARNED]
        steps, counts = (np.concatenate([np.zeros(0, np.int64), *(x[k] for x in learned)]) for k in range(2))
        order = np.argsort(steps)
        first = _runs(steps[order])
        self.arcs = steps[order][first]
        self.counts = np.add.reduceat(counts[order], first) if len(first) else counts

    def steps(self, block: dict) -> np.ndarray:
        word = np.searchsorted(self.codes, _unpacked(block["codes"], np.int64))
        return (np.repeat(word, _unpacked(block["sizes"], np.int64)) << BEFORE_BITS) | _unpacked(block["before"], np.int64)

    def sums(self, block: dict) -> np.ndarray:
        """Tokens, known tokens, logarithms of their counts and scores, summed for each text of a block."""
        steps = self.steps(block)
        count = np.zeros(len(steps))
        if len(self.arcs):
            at = np.minimum(np.searchsorted(self.arcs, steps), len(self.arcs) - 1)
            count = np.where(self.arcs[at] == steps, self.counts[at], 0)
        word = steps >> BEFORE_BITS
        # A text leaves the state of each token once, its end standing for its beginning.  So what all
        # arcs of a state are divided by is taken where the token is read.
        score = np.log10(np.maximum(count + FAILURE * 10.0 ** self.score[word], 1e-300)) - np.log10(self.n[word] + FAILURE)
        # Powers of very long words are too small for a number.
        score = np.where(count > 0, score, self.score[word] + np.log10(FAILURE) - np.log10(self.n[word] + FAILURE))
        step = np.repeat(np.arange(len(steps)), _unpacked(block["n"], np.int64))
        text = _unpacked(block["more"], np.uint16)
        each = (np.ones(len(steps)), self.n[word] > 0, np.log10(self.n[word] + 1.0), score)
        return np.stack([np.bincount(text, values[step], block["texts"]) for values in each])


def word_scores(words: DataFrame) -> tuple[DataFrame, Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Ranges of ``code, word, n``, by ``part``, and a function that gives for such a range each code, its count
    and the log10-probability of the word from the start of the automaton that the counts ``n`` give.  Words with a
    count of 0 are read all the same."""
    size = words.agg(F.count("*").alias("all"), F.sum("n").alias("tokens"), F.count_if(F.col("n") > 0).alias("known")).first()
    tokens, failure = max(1, size.tokens or 0), DISCOUNT * size.known if size.known else 1.0
    ranges = max(1, -(-size["all"] // RANGE_WORDS))
    placed = stored(words.repartitionByRange(ranges, "word").withColumn("part", F.spark_partition_id()), "word-ranges")
    shared = words.sparkSession.sparkContext.broadcast((LetterStates(_letter_arcs(words)), _shared_arcs(placed)))

    def read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = _Range.of(table)
        spelled = _read_words(own, *shared.value) + np.log10(failure / tokens)
        arc = np.log10(np.maximum(own.counts - DISCOUNT, 1e-300) / tokens)
        return own.codes, own.counts, np.logaddexp2(arc / np.log10(2), spelled / np.log10(2)) * np.log10(2)

    return placed, read


@dataclass(frozen=True)
class LanguageModel:
    """The training texts (``id, text``), their words with counts (``code, word, n``), and totals.  The texts'
    steps from word to word are counted where they meet those of the texts to score."""

    docs: DataFrame
    words: DataFrame
    texts: int
    train_tokens: int
    vocabulary: int


def fit_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count the words of every text of ``docs``.

    A null text counts as an empty one, which is a text end alone.  Without texts every symbol is
    equally likely.
    """
    read = docs.select(F.lit(0).alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    words = stored(vocabulary(read), "training-words")
    is_word = F.col("code") != 0
    found = words.agg(F.sum(F.when(~is_word, F.col("n"))).alias("texts"), F.sum("n").alias("tokens"), F.count_if(is_word).alias("distinct")).first()
    texts = found.texts or 0
    return LanguageModel(read, words.where(is_word), texts, found.tokens or 0, found.distinct + (texts > 0))


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``<id_col>, n_tokens, n_known, base_score, score``.

    ``score`` is the model's log10-probability of the text, ``base_score`` the sum of
    log10((c + 1) / (N + V + 1)) over the words and the end, where c is the token's count in the
    training texts, N the number of their tokens and V of distinct ones.  ``n_known`` counts the
    tokens with c > 0.  A null text counts as an empty one, which has one token.  Rows that
    repeat an id are scored each on its own.  Other columns are ignored.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    asked = vocabulary(texts).select("code", "word", F.lit(0).cast("long").alias("n"), F.col("n").alias("asked"))
    both = model.words.withColumn("asked", F.lit(0).cast("long")).unionByName(asked).groupBy("code", "word").agg(
        F.sum("n").alias("n"), F.sum("asked").alias("asked"))
    with briefly_stored(both, "all-words") as words:
        ends = F.when(F.col("code") == 0, model.texts).otherwise(0)
        buckets = _Buckets.of(words.select("code", (F.col("n") + F.col("asked") + ends).alias("steps")))
        ranges, read_range = word_scores(words.where("code <> 0").select("code", "word", "n"))
    # One more text than there were, so that ends and words are both possible in any case.
    end = (model.texts + 1) / (model.train_tokens + 2)
    n_texts, ids = model.texts, pa.list_(to_arrow_type(texts.schema["id"].dataType))

    def scored_words(table: pa.Table) -> pa.Table:
        codes, n, score = read_range(table)
        blocks = list(_word_blocks(codes, n, score + np.log10(1 - end), buckets))
        return pa.Table.from_batches([_as_batch(blocks, pa.nulls(len(blocks), ids))])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, held = {}, []

        def weigh_bucket() -> None:
            arcs = _Arcs(held, n_texts, np.log10(end))
            for block in held:
                if block["kind"] == ASKED:
                    sums[block["portion"]] = sums.get(block["portion"], 0) + arcs.sums(block)
            held.clear()

        for batch in batches:
            is_ids = pc.equal(batch.column("kind"), IDS)
            named = batch.filter(is_ids)
            if len(named):
                yield pa.RecordBatch.from_arrays(
                    [named.column("portion"), named.column("ids"), pa.nulls(len(named), pa.binary())], names=["portion", "ids", "sums"])
            for block in batch.filter(pc.invert(is_ids)).drop_columns(["ids"]).to_pylist():
                if held and held[0]["bucket"] != block["bucket"]:
                    weigh_bucket()
                held.append(block)
        if held:
            weigh_bucket()
        for portion, values in sums.items():
            packed = pa.array([_packed(values.reshape(-1))], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([portion]), pa.nulls(1, ids), packed], names=["portion", "ids", "sums"])

    def add_up(table: pa.Table) -> pa.Table:
        tokens, known, logs, score = sum(_unpacked(s.as_py(), np.float64) for s in table["sums"].drop_null()).reshape(4, -1)
        return pa.table({"id": pc.list_flatten(table["ids"]), "n_tokens": tokens.astype(np.int64), "n_known": known.astype(np.int64),
                         "logs": logs, "score": score})

    learned = _steps(model.docs, buckets, LEARNED).withColumn("ids", F.lit(None).cast(f"array<{id_type}>"))
    blocks = _steps(texts, buckets, ASKED).unionByName(learned).unionByName(
        ranges.groupBy("part").applyInArrow(scored_words, f"{BLOCK}, ids array<{id_type}>"))
    # Each task returns sums for all texts, so there are as many as keep the cluster busy, and no more.
    tasks = min(buckets.n, 4 * docs.sparkSession.sparkContext.defaultParallelism)
    sums = blocks.repartition(tasks, "bucket").sortWithinPartitions("bucket").mapInArrow(
        weigh, f"portion long, ids array<{id_type}>, sums binary")
    scored = stored(sums.groupBy("portion").applyInArrow(
        add_up, f"id {id_type}, n_tokens long, n_known long, logs double, score double"), "scored-texts")
    size = float(np.log10(model.train_tokens + model.vocabulary + 1))
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", (F.col("logs") - F.col("n_tokens") * size).alias("base_score"), "score")
