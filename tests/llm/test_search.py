"""Ranked search, benchmark passages and the dataset manifest against brute force, on small rows
with odd ones."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riverbed.llm import decontamination, manifest, ranking

TERM = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_RNG = random.Random(4)
_WORDS = ["".join(_RNG.choices("aeinrst", k=_RNG.randint(1, 5))) for _ in range(80)]


def prose(n):
    return " ".join(_RNG.choices(_WORDS, weights=range(80, 0, -1), k=n))


ITEMS = [(k, prose(_RNG.randint(11, 30))) for k in range(15)] + [
    (100, None), (101, ""), (102, "?!"), (103, "one"), (104, "Two words"), (105, "é-É 9 x"), (7, "a second text of item seven"), (None, "without an id")]
TEXTS = [None, "", " .,", "one", "ONE two", "two WORDS, one", "é É 9 X", "without an id", "x" * 9000, "a second text of item seven"] + [
    prose(_RNG.randint(1, 120)) for _ in range(150)] + [
    f"{prose(_RNG.randint(0, 9))} {text[9:].title() if k % 2 else text} {prose(_RNG.randint(0, 9))}" for k, text in ITEMS[:15]] * 2


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


@pytest.fixture(scope="module")
def docs(spark):
    """``id``, ``rank`` and ``items`` are names that operators might use themselves."""
    rows = [(i, t, "x", i, [i]) for i, t in enumerate(TEXTS)] + [(3, "one again", "x", 0, []), (None, "one without id", "x", 0, [])]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, rank int, items array<int>")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize("block,tree,leaf", [(10 ** 6, 8192, 64), (900, 40, 3)])
def test_ranked_documents(docs, items, monkeypatch, block, tree, leaf):
    for name, value in (("BLOCK_CHARS", block), ("TREE_DOCS", tree), ("LEAF_DOCS", leaf)):
        monkeypatch.setattr(ranking, name, value)
    rows = [(r.doc_id, Counter(terms(r.text))) for r in docs.collect()]
    sizes = [sum(c.values()) for _, c in rows]
    n, total, holders = sum(s > 0 for s in sizes), sum(sizes), Counter(t for _, c in rows for t in c)
    want = []
    for item, text in ITEMS:
        scores = []
        for (doc, counts), size in zip(rows, sizes, strict=True):
            length = 10 + 90 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * length))
                        for t in set(terms(text)) if counts[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        want += [(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:5], 1)]
    got = [tuple(r) for r in ranking.rank_documents(docs, items, k=5).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("block", [10 ** 6, 300])
def test_passages_of_items(docs, items, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    windows = {}
    for item, text in ITEMS:
        words = terms(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(item)
    want = []
    for row in docs.collect():
        words, hit, found = terms(row.text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(words[k:k + size])]
        want.append((row.doc_id, len(words), hit, found - {None}))
    got = decontamination.find_passages(docs, items).collect()
    for row in got:
        assert len(set(row["items"])) == len(row["items"]) and row.n_hit == sum(s.end - s.first for s in row.spans)
    covered = [(r.doc_id, r.n_words, {k for s in r.spans for k in range(s.first, s.end)}, set(r["items"])) for r in got]
    order = lambda r: (str(r[0]), r[1], sorted(r[2]))
    assert sorted(covered, key=order) == sorted(want, key=order)
    assert sum(bool(hit) for _, _, hit, _ in want) > 30


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def merkle(nodes):
    """Root and, for each node, its siblings as pairs of what stands before and behind."""
    paths, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[k:k + 8] for k in range(0, len(nodes), 8)]
        for r, run in enumerate(runs):
            for slot in range(len(run)):
                for leaf in members[8 * r + slot]:
                    paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1:])))
        members = [sum(members[k:k + 8], []) for k in range(0, len(members), 8)]
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], paths


def test_manifest(spark):
    sizes = {"en": 75, None: 9, "de": 8, "é": 1, "": 2}
    rows = [(k if k % 7 else 7, lang, f"{lang}{k}", "p") for lang, n in sizes.items() for k in range(n)] + [(None, "en", None, "p")]
    table = spark.createDataFrame(rows, "id long, lang string, text string, path string").withColumn(
        "leaf", manifest.row_digest(F.col("id"), F.col("lang"), F.col("text")))
    write = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for key, lang, text, _ in rows:
        leaves.setdefault(lang, []).append((key is not None, key or 0, digest(write(key) + write(lang) + write(text))))
    langs = sorted(leaves, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: merkle([leaf for *_, leaf in sorted(leaves[lang])]) for lang in langs}
    root, tops = merkle([trees[lang][0] for lang in langs])
    want = {(leaf, tuple(path + tops[k])) for k, lang in enumerate(langs)
            for (*_, leaf), path in zip(sorted(leaves[lang]), trees[lang][1], strict=True)}
    made = manifest.merkle_manifest(table, "lang", "id", "leaf")
    assert made.root == root
    assert {r.lang: r.subroot for r in made.groups.collect()} == {lang: trees[lang][0] for lang in langs}
    got = made.rows.withColumn("folded", manifest.folded(F.col("leaf"), F.col("path"))).withColumn(
        "changed", manifest.folded(F.sha2("text", 256), F.col("path"))).collect()
    assert len(got) == len(rows) and {(r.leaf, tuple(map(tuple, r.path))) for r in got} == want
    assert all(r.folded == root and r.changed != root for r in got)


def test_empty_tables(docs, items):
    no_docs, no_items = docs.where("false"), items.where("false")
    assert ranking.rank_documents(no_docs, items).count() == ranking.rank_documents(docs, no_items).count() == 0
    assert decontamination.find_passages(no_docs, items).count() == 0
    assert decontamination.find_passages(docs, no_items).agg(F.sum("n_hit")).first()[0] == 0
    empty = manifest.merkle_manifest(no_docs.withColumn("leaf", F.sha2("text", 256)), "id", "doc_id", "leaf")
    assert empty.root is None and empty.rows.count() == 0
