"""The corpus pipeline on the small tables, with odd rows and columns that clash with its own."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    table = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    text = " ".join(f"the{k} weather{k} is{k * 7} fine" for k in range(40))
    odd = spark.createDataFrame([(None, text, None, None, 1), (None, text + " again", "en", None, 1), (90_001, None, "en", "a", 0),
                                 (90_002, " 12 ", "en", "a", 4), (1, "word " * 30, "en", "a", 5)], table.schema)
    return table.unionByName(odd).select("*", *[F.lit(f"own {c}").alias(c) for c in ("score", "lang_pred", "copy", "nth", "row")])


def test_stages_keep_columns_and_clean_documents(spark, docs, small_dir):
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, before, small_dir), name)
        assert after.columns == docs.columns
        assert after.where("score <> 'own score' OR copy <> 'own copy' OR nth <> 'own nth' OR lang_pred <> 'own lang_pred'").isEmpty()
        if name == "known_language":
            assert after.where("doc_id >= 90001 OR lang IS NULL").isEmpty()
        if name == "without_near_duplicates":
            assert after.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty()
        assert 0.3 * before.count() < after.count() < 1.5 * before.count()
        before = after
    ids = corpus_pipeline.token_ids(spark, before, small_dir)
    assert ids.columns == ["doc_id", "lang", "source", "ids"] and ids.count() == before.count()


def test_an_empty_table_stays_empty(spark, docs, small_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), small_dir).count() == 0


def test_languages_are_learned_though_some_splits_have_no_labels(spark, docs):
    from riverbed.llm import language

    half = docs.repartition(8).withColumn("lang", F.when(F.spark_partition_id() < 4, F.col("lang")))
    assert language.learn_profiles(half).languages
    assert language.learn_profiles(docs.limit(1).repartition(4).where("lang IS NOT NULL")).languages in ([], [docs.first().lang])
