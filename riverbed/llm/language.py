"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a fixed random vector of +1 and -1.  A trigram's vector binds its letters: each
is rotated by its place and they are multiplied.  A text's vector bundles (sums) its trigrams, a
language's prototype bundles all texts of that language, and a text gets the language whose
prototype has the largest cosine with it.  Prototypes add up over partitions, so learning is one
pass and one small grouped sum, and what is sent to the tasks is one vector for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
SEED = 20240229
UNKNOWN = "und"
# Characters worked on at a time; bounds the memory of a task whatever the length of the texts.
CHUNK_CHARS = 1 << 20
# A text's share of a chunk besides its characters, so a chunk also holds a bounded number of texts.
TEXT_COST = 512
# Distinct trigrams whose vectors are in memory at once.
TRIGRAMS = 1 << 13


def letter_vector(letter: int) -> np.ndarray:
    """The random vector of a letter, given by its code point; 0 stands for a word's edge."""
    return np.random.default_rng([SEED, letter]).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points with every run of other characters as one 0, and each one's text.
    Each text starts and ends with such a 0."""
    points = np.frombuffer("".join(f" {t} " for t in texts).encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])
    table = np.zeros(int(points.max(initial=0)) + 1, np.int64)
    table[points] = 1
    for point in np.flatnonzero(table).tolist():
        table[point] = ord(chr(point).lower()[0]) if chr(point).isalpha() else 0
    folded = table[points]
    keep = np.ones(len(folded), bool)
    keep[1:] = (folded[1:] != 0) | (folded[:-1] != 0) | (owner[1:] != owner[:-1])
    return folded[keep], owner[keep]


@dataclass(frozen=True)
class _Trigrams:
    """Distinct trigrams around a letter of each text: ``owner, place, count``.  ``place`` points
    into ``codes``, which number the trigrams over the ``alphabet``."""

    owner: np.ndarray
    place: np.ndarray
    count: np.ndarray
    codes: np.ndarray
    alphabet: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> _Trigrams:
        letters, owner = _letters(texts)
        alphabet, index = np.unique(letters, return_inverse=True)
        k = len(alphabet)
        whole = (letters[1:-1] != 0) & (owner[:-2] == owner[2:])
        code = ((index[:-2] * k + index[1:-1]) * k + index[2:])[whole]
        pairs, count = np.unique(owner[1:-1][whole] * k ** 3 + code, return_counts=True)
        codes, place = np.unique(pairs % k ** 3, return_inverse=True)
        return cls(pairs // k ** 3, place, count, codes, alphabet)

    def bundled(self, weights: np.ndarray, owner: np.ndarray, place: np.ndarray, n: int) -> np.ndarray:
        """``n`` sums of trigram vectors.  A bounded number of trigrams is worked on at a time."""
        k = len(self.alphabet)
        letters = np.array([letter_vector(int(x)) for x in self.alphabet], np.int8).reshape(k, DIMENSIONS)
        first_letters, second_letters = np.roll(letters, 2, 1), np.roll(letters, 1, 1)
        out = np.zeros((n, DIMENSIONS), np.float32)
        for first in range(0, len(self.codes), TRIGRAMS):
            codes = self.codes[first:first + TRIGRAMS]
            here = slice(None) if len(self.codes) <= TRIGRAMS else (place >= first) & (place < first + TRIGRAMS)
            counts = np.zeros((n, len(codes)), np.float32)
            counts[owner[here], place[here] - first] = weights[here]
            out += counts @ (first_letters[codes // k ** 2] * second_letters[codes // k % k] * letters[codes % k]).astype(np.float32)
        return out


def text_vectors(texts: list[str]) -> np.ndarray:
    """One row for each text; texts without a letter have all zeros.

    A trigram counts by the square root of its frequency, so a line that is repeated over and over
    doesn't outweigh the rest of the text.
    """
    found = _Trigrams.of(texts)
    return found.bundled(np.sqrt(found.count), found.owner, found.place, len(texts))


def bundled_texts(texts: list[str]) -> np.ndarray:
    """The sum of the vectors of all trigrams of all texts."""
    found = _Trigrams.of(texts)
    n = len(found.codes)
    return found.bundled(np.bincount(found.place, found.count, n), np.zeros(n, np.int64), np.arange(n), 1)[0]


def _chunks(texts: pd.Series) -> Iterator[slice]:
    """Slices of texts that hold about CHUNK_CHARS characters, or a single longer text."""
    ends = np.cumsum([len(t) + TEXT_COST for t in texts])
    first = 0
    while first < len(ends):
        base = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, base + CHUNK_CHARS, side="right")))
        yield slice(first, last)
        first = last


@dataclass(frozen=True)
class Profiles:
    """Unit prototypes by row, in the alphabetical order of ``languages``."""

    languages: list[str]
    prototypes: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text: the cosine with the best prototype, 0 if negative."""
        vectors = text_vectors(texts)
        length = np.linalg.norm(vectors, axis=1)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cosine = (vectors @ self.prototypes.T) / np.maximum(length, 1e-9)[:, None]
        best = cosine.argmax(1)
        score = np.clip(cosine[np.arange(len(texts)), best], 0, 1).astype(np.float64)
        names = [self.languages[b] if has else UNKNOWN for b, has in zip(best, length > 0, strict=True)]
        return names, np.where(length > 0, score, 0.0)


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Learn a prototype for each language from all rows that have a text and a language.

    The driver receives one vector for each language.  Without such rows no language is known,
    and every text is then ``und``.
    """
    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                for part in _chunks(rows["text"]):
                    total[lang] = total.get(lang, 0) + bundled_texts(rows["text"].iloc[part].tolist()).astype(np.float64)
        if total:
            yield pd.DataFrame({"lang": list(total), "bundle": [list(v) for v in total.values()]})

    known = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = (known.where("text IS NOT NULL AND lang IS NOT NULL").mapInPandas(bundle, "lang string, bundle array<double>")
            .select("lang", F.posexplode("bundle").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("bundle"))
            .select("lang", "bundle.value").orderBy("lang").collect())
    sums = np.array([r["value"] for r in rows], np.float64).reshape(len(rows), DIMENSIONS)
    length = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return Profiles([r["lang"] for r in rows], (sums / length).astype(np.float32))


def identify_language(docs: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``.

    A null text, or one without a letter, is ``und`` with score 0.  Equal cosines go to the
    language that comes first in the alphabet.  Existing columns of these two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((profiles.languages, profiles.prototypes))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = Profiles(*shared.value)
        names, scores = [], [np.zeros(0)]
        texts = texts.fillna("")
        for part in _chunks(texts):
            name, score = known.predict(texts.iloc[part].tolist())
            names += name
            scores.append(score)
        return pd.DataFrame({"lang_pred": names, "score": np.concatenate(scores)})

    # Else a filter on the result would have every text read twice.
    predict = predict.asNondeterministic()
    others = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
                        predict(F.col(text_col).cast("string")).alias("found"))
    return found.select("row.*", "found.*")
