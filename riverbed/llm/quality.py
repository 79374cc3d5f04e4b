"""Document quality by a learned decision list over text statistics.

Rules are learned by sequential covering.  A rule for bad documents grows by the threshold
condition with the largest information gain, is cut back on documents that it has not seen, and
then the documents that it covers are set aside for the next rule.  The result is an ordered
Spark conditional expression that a person can read.

Only counts leave the cluster: the labelled documents are first reduced to how many there are for
each combination of binned statistics, and each step of growing asks for one grouped sum.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.arrays import SPACES, let, window_hashes, words
from riverbed.llm.storage import stored

SYMBOLS = "#*$%&|<>"
# A text fails with fewer words, or with a larger percentage of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 10, 20

FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "upper_case_share": "n_upper / greatest(word_chars, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}
BINS = 24
MOST_RULES, MOST_CONDITIONS = 12, 3
# A rule stays if at least this share of the unseen documents that it covers is bad.
LEAST_PRECISION = 0.95


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(windows: Column) -> Column:
    """Words in windows that occur twice or more, each word once."""
    sorted_ = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = lambda s: F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                               | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))
    places = F.sort_array(F.transform(let(sorted_, again), lambda x: x["i"]))
    count = F.aggregate(places, F.struct(F.lit(-5).alias("last"), F.lit(0).alias("n")), lambda acc, i: F.struct(
        i.alias("last"), (acc["n"] + F.least(F.lit(5), i - acc["last"])).alias("n")), lambda acc: acc["n"])
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(count)


def text_statistics(text: Column) -> Column:
    """Counts over a whole text as a struct of longs; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_upper`` (upper-case
    letters), ``n_distinct_words``, ``n_dup_lines`` (lines with a word that equal an earlier one)
    and ``n_repeat_words`` (words in five-word windows that occur twice or more).
    """
    def counts(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
        dense = _without(t, SPACES)
        return let(F.transform(words(t), lambda w: F.xxhash64(w)), lambda h: F.struct(*[x.cast("long").alias(n) for n, x in {
            "n_words": F.size(h),
            "word_chars": F.length(dense),
            "n_symbols": F.length(t) - F.length(_without(t, SYMBOLS)),
            "n_upper": F.length(t) - F.length(F.regexp_replace(t, r"\p{Lu}+", "")),
            "n_distinct_words": F.size(F.array_distinct(h)),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": F.when(F.size(h) > 5, let(window_hashes(h), _repeated_words)).otherwise(0),
        }.items()]))
    return let(F.coalesce(text, F.lit("")), counts)


def base_failed() -> Column:
    """Over a table of text statistics: too few words, or too many of them repeated."""
    return F.expr(f"n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {MOST_REPEATED} * n_words")


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold``, or ``feature < threshold`` if ``above`` is false."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{FEATURES[self.feature]} {'>=' if self.above else '<'} {self.threshold!r}D"


@dataclass(frozen=True)
class DecisionList:
    """Rules for bad documents, tried in order; each is a conjunction of conditions."""

    rules: list[list[Condition]]

    def verdict(self) -> Column:
        """Over a table of text statistics: false for a document that a rule covers, else true."""
        cases = [f"WHEN {' AND '.join(map(str, rule))} THEN false" for rule in self.rules]
        return F.expr(f"CASE {' '.join(cases)} ELSE true END") if cases else F.lit(True)


def _gain(bad: float, good: float, bad_before: float, good_before: float) -> float:
    if not bad:
        return 0.0
    return bad * (log2(bad / (bad + good)) - log2(bad_before / (bad_before + good_before)))


def learn_decision_list(labelled: DataFrame) -> DecisionList:
    """Learn from text statistics with a column ``quality`` (1 good, 0 bad; nulls are left out).

    Without bad documents, or without good ones, there is nothing to tell apart and no rule.
    """
    rows = stored(labelled.where("quality IS NOT NULL").select(
        (F.col("quality") == 0).alias("bad"), (F.pmod(F.xxhash64(*labelled.columns), F.lit(3)) == 0).alias("unseen"),
        *[F.expr(f"double({x})").alias(n) for n, x in FEATURES.items()]), "labelled-statistics")
    grid = F.array(*[F.lit(k / BINS) for k in range(BINS + 1)])
    found = rows.groupBy("bad").agg(*[F.percentile_approx(n, grid, 10_000).alias(n) for n in FEATURES]).collect()
    if len(found) < 2:
        return DecisionList([])
    cuts = {n: sorted({x for row in found for x in row[n]}) for n in FEATURES}
    place = lambda n: F.size(F.filter(F.array(*map(F.lit, cuts[n])), lambda c: c <= F.col(n)))
    bins = stored(rows.select("bad", "unseen", *[place(n).alias(n) for n in FEATURES])
                  .groupBy("bad", "unseen", *FEATURES).agg(F.count("*").alias("n")), "labelled-bins")

    def holds(feature: str, above: bool, at: int) -> Column:
        return F.col(feature) > at if above else F.col(feature) <= at

    def covered(rule: list[tuple[str, bool, int]]) -> Column:
        out = F.lit(True)
        for condition in rule:
            out = out & holds(*condition)
        return out

    rules: list[list[tuple[str, bool, int]]] = []
    left = bins
    while len(rules) < MOST_RULES:
        rule: list[tuple[str, bool, int]] = []
        while len(rule) < MOST_CONDITIONS:
            pairs = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("bin")) for n in FEATURES]))
            sums = (left.where(~F.col("unseen") & covered(rule)).select("bad", "n", pairs.alias("x"))
                    .groupBy("x.feature", "x.bin").agg(F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("bad"),
                                                       F.sum(F.when(F.col("bad"), 0).otherwise(F.col("n"))).alias("good"))
                    .orderBy("feature", "bin").collect())
            one = [r for r in sums if r["feature"] == sums[0]["feature"]]
            bad, good = sum(r["bad"] for r in one), sum(r["good"] for r in one)
            if not bad or not good:
                break
            best = (0.0, None)
            for feature in FEATURES:
                b = g = 0
                for r in (r for r in sums if r["feature"] == feature):
                    b, g = b + r["bad"], g + r["good"]
                    best = max(best, (_gain(b, g, bad, good), (feature, False, r["bin"])),
                               (_gain(bad - b, good - g, bad, good), (feature, True, r["bin"])), key=lambda x: x[0])
            if best[1] is None:
                break
            rule.append(best[1])
        if not rule:
            break
        tests = [F.struct(*[F.sum(F.when(covered(rule[:k]) & (F.col("bad") == bad), F.col("n")).otherwise(0)).alias(name)
                            for name, bad in (("bad", True), ("good", False))]) for k in range(1, len(rule) + 1)]
        on_unseen = left.where("unseen").agg(F.array(*tests).alias("x")).first()["x"]
        scores = [(r["bad"] - r["good"]) / (r["bad"] + r["good"]) if r["bad"] else -1.0 for r in on_unseen]
        size = scores.index(max(scores)) + 1
        if scores[size - 1] < 2 * LEAST_PRECISION - 1:
            break
        rules.append(rule[:size])
        left = left.where(~covered(rule[:size]))

    def readable(feature: str, above: bool, at: int) -> Condition | None:
        """Bin ``at`` ends below the cut of that index; past the last cut nothing is excluded."""
        return Condition(feature, above, cuts[feature][at]) if at < len(cuts[feature]) else None

    return DecisionList([[c for c in (readable(*x) for x in rule) if c] for rule in rules])
