"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A shingle of five words is kept if its hash lies below a threshold that is the same for every
document.  So a fingerprint grows with its text, the fingerprint of two texts together is the
union of theirs, and the share of a short text inside a very long one can be estimated as well as
the likeness of two equally long ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverbed.llm.arrays import let, window_hashes, words

# One hash in 2**KEPT_BITS is kept.  Kept hashes have 32 bits.
KEPT_BITS = 2


def _kept(hashes: Column) -> Column:
    return F.filter(hashes, lambda h: h < 1 << 32)


def fingerprint(text: Column) -> Column:
    """Sorted kept hashes of a text (array of long).

    A text without words, or a null, has an empty one.  A text whose hashes all lie above the
    threshold keeps its smallest, so no text with words is without a fingerprint.  That stand-in
    has more than 32 bits, which tells it from kept hashes.
    """
    code = lambda h: F.shiftrightunsigned(h, 32 - KEPT_BITS)
    hashes = window_hashes(F.transform(words(text), lambda w: F.xxhash64(w)))
    return let(F.transform(hashes, code), lambda codes: let(
        _kept(codes),
        lambda kept: F.when((F.size(kept) > 0) | (F.size(codes) == 0), F.sort_array(F.array_distinct(kept)))
        .otherwise(F.array(F.array_min(codes)))))


def merged(a: Column, b: Column) -> Column:
    """Fingerprint of two texts taken together: that of all their shingles."""
    return let(F.sort_array(F.array_union(a, b)), lambda both: let(
        _kept(both), lambda kept: F.when(F.size(kept) > 0, kept).otherwise(F.slice(both, 1, 1))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two texts' shingles, 0 to 1; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    return let(shared, lambda n: F.when(F.size(a) + F.size(b) == 0, F.lit(1.0)).otherwise(
        n / (F.size(a) + F.size(b) - n)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first.

    Null if the first text is so short that it has only a stand-in, unless the second has the same
    one: a longer text doesn't keep that hash, so nothing is known.
    """
    return let(_kept(a), lambda kept: F.when((F.size(a) == 0) | (a == b), F.lit(1.0))
               .when(F.size(kept) > 0, F.size(F.array_intersect(kept, b)) / F.size(kept)))


def as_text(hashes: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal digits, joined by commas.  Kept hashes have
    eight digits, a stand-in nine."""
    digits = lambda h: F.lower(F.hex(h))
    return F.array_join(F.transform(hashes, lambda h: F.when(h < 1 << 32, F.lpad(digits(h), 8, "0")).otherwise(digits(h))), ",")
