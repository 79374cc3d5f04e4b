"""Word arrays and word-window hashes as column expressions, evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WINDOW_WORDS = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    Inside ``F.transform`` and the like, an expression that is written out again would be
    computed again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Words of a text in order: maximal runs of characters other than space, tab, newline,
    vertical tab, form feed and carriage return.  A null or blank text has none."""
    return let(F.trim(F.coalesce(text, F.lit("")), F.lit(SPACES)),
               lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, SPACE_RUN)))


def window_hashes(word_hashes: Column) -> Column:
    """Hash of every five-word window.  Fewer words make one window, no words none."""
    window = lambda h: lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW_WORDS)])
    return let(word_hashes, lambda h: F.when(
        F.size(h) >= WINDOW_WORDS, F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW_WORDS), window(h)))
        .when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>")))
