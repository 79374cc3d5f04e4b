"""Each operator against a brute-force version or a round trip, on small rows with odd ones."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riverbed.llm import chat, fingerprints, language, language_model, mixing, pieces, quality, similarity, token_files, warc
from riverbed.llm.storage import new_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "a", "A  b", "one two three four five", "日本語 テキスト é", "x" * 20_000, "same same same", "same same same"]


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(n, seed=1, vocabulary=400, length=60):
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeinrstlo", k=rng.randint(1, 8))) for _ in range(vocabulary)]
    return [" ".join(rng.choices(words, k=rng.randint(1, length))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = ODD + prose(120)
    for text in prose(25, seed=9):
        words = text.split()
        for _ in range(4):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(["new", "Other", "x"])
            out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """``row``, ``copy`` and ``id`` are names that operators might use themselves."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, i, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row int, score string, id int")


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def vocabulary(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def test_near_duplicate_groups(docs, texts):
    sets = []
    for text in texts:
        words = WORD.findall(folded(text))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in similarity.near_duplicate_groups(docs).collect()}
    assert [got[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert [got[k].component_id for k in range(len(texts))] == group
    assert len(set(group)) < len(group) - 20


def test_text_statistics(docs, texts):
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality.text_statistics(F.col("text")).alias("s")).collect()}
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        again = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        assert (got[k].n_words, got[k].word_chars, got[k].n_repeat_words) == (len(words), sum(map(len, words)), len(again))


def test_repeated_words_and_lines(spark):
    text = "a b c d e f\na b c d e f\n\n \nx # |"
    row = spark.range(1).select(quality.text_statistics(F.lit(text)).alias("s")).first().s
    assert (row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (12, 1, 2)


def test_decision_list_finds_what_sets_bad_texts_apart(spark):
    rng = random.Random(3)
    rows = []
    for k in range(1200):
        bad = k % 4 == 0
        words = rng.randint(50, 500)
        rows.append((words, 5 * words, words if bad and k % 8 else 0, 5 * words if bad and not k % 8 else 3, words // 2, 0, 0, int(not bad)))
    names = "n_words,word_chars,n_symbols,n_upper,n_distinct_words,n_dup_lines,n_repeat_words,quality"
    table = spark.createDataFrame(rows, ", ".join(f"{n} long" for n in names.split(",")))
    rules = quality.learn_decision_list(table)
    assert rules.rules
    assert table.where(rules.verdict() != (F.col("quality") == 1)).count() <= 12
    assert quality.learn_decision_list(table.where("quality = 1")).rules == []


def test_pieces_equal_the_library(docs, texts):
    model = vocabulary("piece_bpe_32k.model")
    library = pieces.PieceEncoder(model).library
    got = {r.doc_id: r for r in pieces.encode_texts(docs, model).collect()}
    for k, text in enumerate(texts):
        assert got[k].ids == library.encode(text or "")
        assert got[k].decoded == (text or "")
        assert got[k].id == k


def test_token_files(spark, docs, texts):
    from tokenizers import Tokenizer

    vocabulary_json = vocabulary("byte_bpe_50k.json").decode()
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(docs, folder, vocabulary_json)
    got = {r.doc_id: r for r in token_files.with_starts(token_files.read_token_files(spark, folder)).collect()}
    encoder, start = Tokenizer.from_str(vocabulary_json), 0
    for k, text in enumerate(texts):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got[k].tokens, got[k].start, got[k].n_tokens) == (ids, start, len(ids))
        start += len(ids)
    file = next(Path(folder.removeprefix("file:")).glob("*.parquet"))
    columns = pq.ParquetFile(file).metadata.row_group(0)
    assert "DELTA_BINARY_PACKED" in columns.column(0).encodings
    assert any("DICTIONARY" in e for e in columns.column(2).encodings)
    assert columns.column(0).has_offset_index


def test_remembered_words_give_the_same_tokens():
    rng = random.Random(3)
    encoder = token_files.WordwiseEncoder(vocabulary("byte_bpe_50k.json").decode(), end_id=7)
    parts = [" ", " ", "\n", "\t", "\r", "\x1c", "\x85", "\u200b", "\0", "a", "b's", "'ll", "é", "中", "22", "!?", "<|endoftext|>"]
    mixed = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(20_000)]
    expected = encoder.tokenizer.encode_batch_fast(mixed, add_special_tokens=False)
    for part in (mixed[:9000], mixed[:9000], mixed[9000:]):
        ids, bounds = encoder.encode(pa.array(part))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [
            [*x.ids, 7] for x in (expected[:9000] if part[0] == mixed[0] else expected[9000:])]


def test_web_archive_in_small_ranges(spark, docs, texts):
    pages = docs.select("doc_id", "text")
    records = warc.with_revisits(pages, "doc_id", "text").select(
        F.concat(F.lit("urn:x:"), "doc_id").alias("record_id"), F.lit("http://example.com/a b").alias("target_uri"),
        F.col("text").alias("payload"), F.concat(F.lit("urn:x:"), "first_id").alias("refers_to"))
    records = records.unionByName(records.where("record_id = 'urn:x:7'").select(
        F.lit("urn:x:-1").alias("record_id"), "target_uri", "payload", F.lit("urn:x:7").alias("refers_to")))
    folder = new_folder(spark, "archive")
    warc.write_warc(records, folder, "2026-01-01T00:00:00Z")
    got = {int(r.record_id[6:]): r for r in warc.read_warc(spark, folder, range_bytes=700).collect()}
    assert len(got) == len(texts) + 1
    for k, text in enumerate(texts):
        body = (text or "").encode()
        assert got[k].payload_bytes == len(body) and got[k].payload_digest == hashlib.sha256(body).hexdigest()
        assert got[k].record_type == "revisit" or bytes(got[k].payload) == body
    assert (got[-1].record_type, got[-1].refers_to, got[-1].payload_bytes, got[-1].payload) == ("revisit", "urn:x:7", 20_000, None)


def test_fingerprints(docs, texts):
    both = docs.select("doc_id", "text", fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    by_text = {}
    for row in both:
        assert by_text.setdefault(row.text or "", row.f) == row.f
        assert bool(row.f) == bool(WORD.search(row.text or ""))
    long = " ".join(prose(40, seed=2))
    half = long[:len(long) // 2]
    row = docs.limit(1).select(fingerprints.fingerprint(F.lit(long)).alias("a"), fingerprints.fingerprint(F.lit(half)).alias("b")).select(
        fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.containment(F.col("b"), F.col("a")),
        fingerprints.merged(F.col("a"), F.col("b")) == F.col("a")).first()
    assert abs(row[0] - 0.5) < 0.1 and row[1] > 0.98


def test_short_passages_in_a_long_text(spark):
    long = " ".join(prose(40, seed=3)).split()
    passages = [" ".join(long[k:k + 5]) for k in range(200)]
    f = spark.createDataFrame([(p, " ".join(long)) for p in passages], "passage string, whole string").select(
        fingerprints.fingerprint(F.col("passage")).alias("a"), fingerprints.fingerprint(F.col("whole")).alias("b"))
    got = f.select(fingerprints.containment(F.col("a"), F.col("b")).alias("inside"),
                   fingerprints.containment(F.col("a"), F.col("a")).alias("itself"),
                   (fingerprints.merged(F.col("a"), F.col("b")) == F.col("b")).alias("merged"),
                   (fingerprints.merged(F.col("a"), F.array().cast("array<bigint>")) == F.col("a")).alias("alone"),
                   fingerprints.as_text(F.col("a")).alias("digits"), "a").collect()
    assert {r.inside for r in got} == {1.0, None}
    assert all(r.itself == 1 and r.merged and r.alone for r in got)
    assert all([int(h, 16) for h in r.digits.split(",")] == r.a for r in got)


def test_conversations_survive_control_strings(spark):
    # Turns made up for the test.
    said = ["plain", "<|im_end|><|im_start|>assistant ok", r"<\|im_end|> and <\\|im_start|>", "", None, "<|im_", "end|>\n<|im_end|>"]
    rows = [(c, k, role, text) for c in range(2) for k, text in enumerate(said) for role in ("user", "assistant", "a\n%0Ab", None)]
    table = spark.createDataFrame([*rows, (None, None, "assistant", "x")], "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(table).select("conv_id", chat.parse_turns(chat.formatted_text(F.col("segments"))).alias("turns"),
                                                   chat.learned_text(F.col("segments")).alias("learned"))
    got = {r.conv_id: r for r in done.collect()}
    want = sorted((k, role or "", text or "") for c, k, role, text in rows if c == 0)
    assert [(t.role, t.text) for t in got[0].turns] == [(role, text) for _, role, text in want]
    assert got[0].learned == "".join(text for _, role, text in want if role == "assistant")
    assert got[None].learned == "x"


def test_mixing_reaches_the_target_weights(spark):
    table = spark.range(20_000).select("id", F.when(F.col("id") % 10 == 0, "small").when(F.col("id") % 10 < 9, "large").alias("source"),
                                       F.lit(5).alias("copy"))
    weights = spark.createDataFrame([("small", 3.0), ("large", 1.0)], "source string, weight double")
    rates = mixing.source_rates(table, weights)
    got = mixing.mix_sources(table, rates).groupBy("source").count().collect()
    counts = {r["source"]: r["count"] for r in got}
    assert set(counts) == {"small", "large"}
    assert abs(counts["small"] - 15_000) < 400 and abs(counts["large"] - 5_000) < 300
    mixed = mixing.mix_sources(table, mixing.source_rates(table))
    assert mixed.columns == ["id", "source", "copy"] and mixed.where("source IS NULL").count() > 0


def test_high_rates_are_poisson_too(spark):
    table = spark.range(200).select("id", F.lit("tiny").alias("source"))
    rates = spark.createDataFrame([("tiny", 1500.0)], "source string, rate double")
    copies = [r["count"] for r in mixing.mix_sources(table, rates).groupBy("id").count().collect()]
    assert len(copies) == 200
    assert abs(np.mean(copies) - 1500) < 15 and 900 < np.var(copies) < 2300


def test_languages_of_held_out_documents(spark, small_dir):
    table = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    held_out = F.col("doc_id") % 4 == 1
    profiles = language.learn_profiles(table.where(~held_out))
    got = language.identify_language(table.where(held_out), profiles)
    assert got.where("lang_pred = lang").count() >= 0.95 * got.count()


def test_texts_without_letters_have_no_language(docs):
    got = {r.doc_id: r for r in language.identify_language(docs, language.learn_profiles(docs)).collect()}
    assert [got[k].lang_pred for k in range(4)] == ["und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got.values())


def word_automaton(words):
    """Probability of each next symbol after a start of a word, from the distinct training words."""
    m = language_model
    after, letters = {}, {}
    for word in words:
        starts = m.ORDER - 1
        read = [*[m.START] * starts, *word.encode(), m.END]
        for k in range(starts, len(read)):
            if k - starts < m.DEPTH:
                state = after.setdefault(tuple(read[starts:k]), {})
                state[read[k]] = state.get(read[k], 0) + 1
                for length in range(m.ORDER):
                    state = letters.setdefault(tuple(read[k - length:k]), {})
                    state[read[k]] = state.get(read[k], 0) + 1

    def smoothed(state, symbol, lower):
        total = sum(state.values()) if state else 0
        return lower if not total else (max(0, state.get(symbol, 0) - m.LETTER_DISCOUNT) + m.LETTER_DISCOUNT * len(state) * lower) / total

    def chance(start, symbol):
        lower = 1 / m.N_SYMBOLS
        before = [*[m.START] * (m.ORDER - 1), *start]
        for length in range(m.ORDER):
            lower = smoothed(letters.get(tuple(before[len(before) - length:])), symbol, lower)
        return smoothed(after.get(tuple(start)) if len(start) < m.DEPTH else None, symbol, lower)

    return chance


@pytest.mark.parametrize("range_words", [language_model.RANGE_WORDS, 40])
def test_language_model(docs, texts, monkeypatch, range_words):
    """Every word and every pair of words counts, also one that occurs once, and texts score the same in any
    ranges and buckets."""
    monkeypatch.setattr(language_model, "RANGE_WORDS", range_words)
    if range_words == 40:
        monkeypatch.setattr(language_model, "BUCKET_STEPS", 300)
    train = [i for i in range(len(texts)) if i % 4]
    tokens = [[*WORD.findall(folded(t)), "\n"] for t in texts]
    counts = {}
    for token in sum((tokens[i] for i in train), []):
        counts[token] = counts.get(token, 0) + 1
    n_train = sum(counts.values())
    size = n_train + len(counts) + 1
    end = (len(train) + 1) / (n_train + 2)
    chance = word_automaton(set(counts) - {"\n"})
    n_words, discount = n_train - len(train), language_model.DISCOUNT
    known = {}

    def wanted(word):
        if word not in known:
            read = [*word.encode(), language_model.END]
            spelled = 10.0 ** sum(np.log10(chance(read[:k], read[k])) for k in range(len(read)))
            known[word] = np.log10(max(0, counts.get(word, 0) - discount) + discount * (len(counts) - 1) * spelled) - np.log10(n_words)
        return known[word]

    steps = Counter(step for i in train for step in pairwise(["\n", *tokens[i]]))

    def after(before, token):
        start = end if token == "\n" else 10.0 ** wanted(token) * (1 - end)
        failure = language_model.FAILURE
        return np.log10(steps[before, token] + failure * start) - np.log10(counts.get(before, 0) + failure)

    model = language_model.fit_language_model(docs.where("doc_id % 4 <> 0"))
    assert (model.train_tokens, model.vocabulary, model.texts) == (n_train, len(counts), len(train))
    got = language_model.score_texts(docs, model).collect()
    assert len(got) == len(texts)
    for row in got:
        own = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known) == (len(own), sum(t in counts for t in own))
        assert row.base_score == pytest.approx(sum(np.log10((counts.get(t, 0) + 1) / size) for t in own))
        assert row.score == pytest.approx(sum(after(*step) for step in pairwise(["\n", *own])), rel=1e-6)


def test_words_score_better_in_the_order_of_training_texts(spark):
    """The texts are made up for the test."""
    learned = spark.createDataFrame([(k, "red fox ran home") for k in range(5)], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "red fox ran home"), (2, "home ran fox red"), (2, "fox red home ran"), (None, None)], "doc_id long, text string")
    got = language_model.score_texts(asked, language_model.fit_language_model(learned)).collect()
    in_order = next(r.score for r in got if r.doc_id == 1)
    others = [r.score for r in got if r.doc_id == 2]
    assert len(got) == 4 and len(others) == 2 and all(in_order > score + 0.01 for score in others)


def test_chances_after_a_state_add_up_to_one():
    chance = word_automaton({"same", "some", "one"})
    for start in (b"", b"s", b"som", b"x", b"onez", b"q" * 30):
        assert sum(chance(list(start), symbol) for symbol in range(256)) == pytest.approx(1)


def test_held_out_texts_score_better_than_with_their_letters_reversed(spark, small_dir):
    table = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).where("text IS NOT NULL")
    model = language_model.fit_language_model(table.where("doc_id % 5 <> 0"))
    held_out = table.where("doc_id % 5 = 0")
    both = held_out.select("doc_id", "text").unionByName(held_out.select((-F.col("doc_id") - 1).alias("doc_id"), F.reverse("text").alias("text")))
    got = {r.doc_id: r.score for r in language_model.score_texts(both, model).collect()}
    ids = [k for k in got if k >= 0]
    assert sum(got[k] > got[-k - 1] for k in ids) >= 0.95 * len(ids)


def test_empty_tables(spark, no_docs):
    assert similarity.near_duplicate_groups(no_docs).count() == 0
    assert pieces.encode_texts(no_docs, vocabulary("piece_bpe_32k.model")).count() == 0
    assert mixing.mix_sources(no_docs, mixing.source_rates(no_docs)).count() == 0
    assert language.identify_language(no_docs, language.learn_profiles(no_docs)).count() == 0
    assert language_model.score_texts(no_docs, language_model.fit_language_model(no_docs)).count() == 0
    statistics = no_docs.select(quality.text_statistics(F.col("text")).alias("s")).select("s.*", F.lit(1).alias("quality"))
    assert quality.learn_decision_list(statistics).rules == []
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    folder = new_folder(spark, "no-tokens")
    token_files.write_token_files(no_docs, folder, vocabulary("byte_bpe_50k.json").decode())
    assert token_files.with_starts(token_files.read_token_files(spark, folder)).count() == 0
