"""Query texts in blocks, so that a set of queries of any size can be sent to all tasks part by part."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def text_blocks(rows: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[tuple[list, list[str | None]]]:
    """Ids and texts of all rows in blocks of about ``block_chars`` characters, or one longer text.

    Only one block is in memory at a time.  An empty table has one empty block.
    """
    ids, texts, held, any_yet = [], [], 0, False
    for row in rows.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string")).toLocalIterator():
        size = len(row[1] or "") + 32
        if ids and held + size > block_chars:
            yield ids, texts
            ids, texts, held, any_yet = [], [], 0, True
        ids.append(row[0])
        texts.append(row[1])
        held += size
    if ids or not any_yet:
        yield ids, texts
