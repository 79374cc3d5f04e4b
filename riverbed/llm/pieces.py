"""SentencePiece byte-pair encoding by a table of each prefix's last piece.

The encoding of a text's prefix ends in exactly one piece: the one that an automaton finds there
and that is compatible with the last piece of the prefix before it, meaning that merging the two
side by side leaves them as they are.  So one pass from left to right fills a table of last
pieces, and reading it backwards from the end gives the encoding, without a queue of merges.

No piece has a space anywhere but at its start, so the words of a text are encoded one by one.
Each Python worker remembers those that it has seen, from task to task.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Words, and pairs of pieces, that a worker remembers before it starts afresh: about 200 bytes each.
REMEMBERED = 600_000
# Texts encoded before their ids are handed on.
TEXTS = 256


class PieceEncoder:
    """Encoder for a byte-pair model with byte fallback and no normalization of its own."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        if lib.encode("ﬁ ①", out_type=str)[0] != SPACE + "ﬁ" and lib.decode(lib.encode("ﬁ  ①")) != "ﬁ  ①":
            raise ValueError("models that normalize texts are not supported")
        ids = [i for i in range(lib.get_piece_size())
               if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in ids}
        self.scores = {lib.id_to_piece(i): lib.get_score(i) for i in ids}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) or "\n" in piece for piece in self.ids):
            raise ValueError("models with pieces across words or lines are not supported")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by the definition: merge the best adjacent pair, the leftmost
        of equals, until none is a piece."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(self.scores.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            score, k = max(pairs)
            if score == -np.inf:
                break
            parts[-k:2 - k] = [parts[-k] + parts[1 - k]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart when they stand side by side."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > REMEMBERED:
                self.fits.clear()
            known = self.fits[left, right] = self.merged(left + right) == [left, right]
        return known

    def pieces(self, text: str) -> list[str]:
        """Pieces of a text; a character that no piece covers stands for itself."""
        last = list(text)
        fits = self.fits
        found = 0
        # At each end the automaton names the longest piece first; only one fits.
        for end, (piece, size) in self.automaton.iter(text):
            if end < found:
                continue
            before = end - size
            if before >= 0:
                pair = (last[before], piece)
                fit = fits.get(pair)
                if fit is None:
                    fit = self.compatible(*pair)
                if not fit:
                    continue
            last[end] = piece
            found = end + 1
        out, end = [], len(text) - 1
        while end >= 0:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def _word(self, word: str) -> bytes:
        ids = array("i")
        for piece in self.pieces(word):
            known = self.ids.get(piece)
            if known is not None:
                ids.append(known)
            else:
                ids.extend(self.bytes[b] for b in piece.encode())
        return ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without begin or end ids."""
        if not text:
            return np.zeros(0, np.int32)
        if "  " in text or text[0] == " " or SPACE in text or "\0" in text:
            parts = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + text.replace(" ", SPACE))
        else:
            # A line break is in no piece but its own bytes, so it parts a text like a space.
            parts = (SPACE + text.replace(" ", "\0" + SPACE).replace("\n", "\0\n\0")).split("\0")
        words = self.words
        if len(words) > REMEMBERED:
            words.clear()
        found = []
        for part in parts:
            ids = words.get(part)
            if ids is None:
                ids = words[part] = self._word(part)
            found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)


@lru_cache(maxsize=1)
def worker_encoder(model: bytes) -> PieceEncoder:
    """The encoder of this Python worker, made for its first task and kept for the next ones."""
    return PieceEncoder(model)


def encode_texts(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded``, the text that the ids decode to, to every row.

    ``model`` is the content of a SentencePiece model file.  A null text counts as empty and has
    no ids.  Existing columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("ids array<int>, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(shared.value)
        for batch in batches:
            for first in range(0, len(batch), TEXTS):
                ids = [encoder.encode(t) for t in batch.iloc[first:first + TEXTS].fillna("")]
                yield pd.DataFrame({"ids": ids, "decoded": [encoder.library.decode(x.tolist()) if len(x) else "" for x in ids]})

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("ids", "decoded")]
    found = docs.select(F.struct(*others).alias("row"), encode(F.col(text_col).cast("string")).alias("found"))
    return found.select("row.*", "found.*")
