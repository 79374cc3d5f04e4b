"""The training-data operators applied to the whole tables of a data folder.

Each function takes a session and the folder that holds the tables.  ``TOKENIZER_DIR`` names the
folder with the vocabulary files.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.decontamination import find_passages
from riverbed.llm.language import identify_language, learn_profiles
from riverbed.llm.language_model import fit_language_model, score_texts
from riverbed.llm.mixing import mix_sources, source_rates
from riverbed.llm.pieces import encode_texts
from riverbed.llm.quality import base_failed, learn_decision_list, text_statistics
from riverbed.llm.ranking import rank_documents
from riverbed.llm.similarity import near_duplicate_groups
from riverbed.llm.storage import new_folder, stored
from riverbed.llm.token_files import read_token_files, token_checksums, with_starts, write_token_files
from riverbed.llm.warc import read_warc, with_revisits, write_warc


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def _fold(n: int) -> Column:
    """Fold of a document: its id's checksum modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and list what the archives hold."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    uri = lambda c: F.concat(F.lit("urn:page:"), F.col(c))
    folder = new_folder(spark, "web-archive")
    write_warc(with_revisits(pages, "page_id", "payload").select(
        uri("page_id").alias("record_id"), F.col("url").alias("target_uri"), "payload", uri("first_id").alias("refers_to")),
        folder, date="2026-01-01T00:00:00Z")
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return read_warc(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"), "target_uri")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 75% of five-word shingles in common."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a SentencePiece model and decode it again."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, vocabulary_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that sources weigh by the square root of their size, in random order."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, source_rates(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough for training."""
    counted = stored(read_table(spark, data_dir, "documents").select(
        "doc_id", text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*"), "text-statistics")
    labelled = counted.join(read_table(spark, data_dir, "labels").select("doc_id", "quality"), "doc_id")
    rules = learn_decision_list(labelled)
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          base_failed().alias("base_failed"), (~base_failed() & rules.verdict()).alias("kept"))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files and list what the files hold."""
    folder = new_folder(spark, "token-ids")
    write_token_files(read_table(spark, data_dir, "documents"), folder, vocabulary_file("byte_bpe_50k.json").decode())
    checksums = stored(token_checksums(read_token_files(spark, folder)), "token-checksums")
    return with_starts(checksums).select("doc_id", "start", "n_tokens", "ids_crc32")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", (_fold(4) == 2).alias("held_out"))
    profiles = learn_profiles(docs.where("NOT held_out"))
    return identify_language(docs.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_language_model(docs.where(_fold(7) != 2))
    return score_texts(docs, model).select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in ten-word passages of benchmark items."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-matching documents for every benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
