"""From raw documents to token ids: a chain of five stages over a corpus.

Each stage takes ``(spark, docs, data_dir)`` and works on everything that the one before it kept.
``run`` writes each stage's result as Parquet and hands it on.

Null and empty texts leave in the first stage, as they have no language.  A null source is a source
of its own, and a null id stands for a document of its own.  All stages but the last keep every
column of the documents, whatever its name, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.language import UNKNOWN, identify_language, learn_profiles
from riverbed.llm.mixing import mix_sources, source_rates
from riverbed.llm.pieces import encode_texts
from riverbed.llm.quality import base_failed, learn_decision_list, text_statistics
from riverbed.llm.queries import read_table, vocabulary_file
from riverbed.llm.similarity import near_duplicate_groups
from riverbed.llm.storage import stored


def packed(docs: DataFrame) -> Column:
    """All columns of a document in one, so that a stage's own columns can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognizable language, and name it where ``lang`` is null."""
    found = identify_language(docs.select(packed(docs), "text"), learn_profiles(docs)).where(F.col("lang_pred") != UNKNOWN)
    return found.select(*[F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or that the learned rules reject."""
    counted = docs.select(packed(docs), text_statistics(F.col("text")).alias("s"))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    rules = learn_decision_list(counted.select("row.doc_id", "s.*").join(labels, "doc_id"))
    return counted.select("row", "s.*").where(~base_failed() & rules.verdict()).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Of rows that repeat an id, the one whose text has the smallest hash stays."""
    others = near_duplicate_groups(docs).where("component_id <> doc_id").select("doc_id").distinct()
    # Rows without an id are told apart by a number of their own.
    no_id = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    kept = docs.join(others, "doc_id", "left_anti").select(packed(docs), "doc_id", no_id.alias("no_id"))
    of_id = Window.partitionBy("doc_id", "no_id").orderBy(F.xxhash64("row.text"))
    return kept.withColumn("nth", F.row_number().over(of_id)).where("nth = 1").select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that sources weigh by the square root of their size, and shuffle."""
    return mix_sources(docs.select(packed(docs), "source"), source_rates(docs)).select("row.*")


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts with a SentencePiece model."""
    return encode_texts(docs, vocabulary_file("piece_bpe_32k.model")).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("known_language", known_language),
    ("good_quality", good_quality),
    ("without_near_duplicates", without_near_duplicates),
    ("mixed_sources", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
