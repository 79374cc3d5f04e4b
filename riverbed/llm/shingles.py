"""Words and word shingles of whole texts as 64-bit hashes, computed over Arrow text buffers.

A word is a maximal run of characters other than space, tab, newline, vertical tab, form feed
and carriage return, with A-Z folded to lower case.  With ``TERM_BYTES`` it is a maximal run of
ASCII letters and digits and of all characters beyond ASCII.  Hashes depend only on the words,
never on the batch a text came in.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Bytes hashed at a time; bounds the memory that the 8-byte working arrays take.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
# Bytes that words consist of.
WORD_BYTES = np.ones(256, bool)
WORD_BYTES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
TERM_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def text_bytes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column, by default with A-Z lower-cased, and the offsets where each text
    starts (one more than there are texts).  A null text counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    return fold[raw] if lower else raw, bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never crosses from one text into the next."""
    letter = word_bytes[data]
    before = np.empty(len(data) + 1, bool)
    before[0], before[1:] = False, letter
    after = np.empty(len(data) + 1, bool)
    after[-1], after[:-1] = False, letter
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    for _ in range(2):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span; spans stand in order and don't overlap."""
    code = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    out = np.empty(len(starts), np.uint64)
    power = inverse = np.zeros(0, np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + CHUNK_BYTES, side="right")))
        low, size = starts[first], int(ends[last - 1] - starts[first])
        if size > len(power):
            power = np.multiply.accumulate(np.full(max(size, CHUNK_BYTES), _BASE, np.uint64))
            inverse = np.multiply.accumulate(np.full(max(size, CHUNK_BYTES), pow(_BASE, -1, 1 << 64), np.uint64))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(code[data[low:low + size]] * power[:size], dtype=np.uint64, out=total[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64)
        first = last
    return mix(out)


def word_hashes(column: pa.Array, word_bytes: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text in order, and the offsets where each text's words start."""
    data, bounds = text_bytes(column)
    starts, ends = word_spans(data, bounds, word_bytes)
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its five-word shingles.

    A text with fewer words has its whole word sequence as one shingle; a text without words,
    or a null, has the empty set.
    """
    words, bounds = word_hashes(column)
    width = SHINGLE_WORDS
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0x100000001B3) + words[k:k + len(runs)]
    runs = mix(runs)
    out = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if high - low >= width:
            out.append(np.unique(runs[low:high - width + 1]))
        elif high > low:
            whole = np.full(1, high - low, np.uint64)
            for word in words[low:high]:
                whole = mix(whole * np.uint64(0x100000001B3) + word)
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
    return out
