"""The secret below is made up for these tests."""

import importlib.util
import os

import pytest

pytestmark = pytest.mark.skipif(importlib.util.find_spec("corpus_pipeline") is None, reason="needs the repository's top folder on the path")


def test_every_stage_takes_effect(spark, sf001):
    import corpus_pipeline as P

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    known = P.keep_known_languages(spark, docs, sf001)
    assert known.columns == columns and 0.95 * before < known.count() <= before
    distinct = P.drop_near_duplicates(spark, docs, sf001)
    assert distinct.columns == columns and distinct.count() < before
    masked = P.mask_all_secrets(spark, docs, sf001)
    assert masked.columns == columns and masked.count() == before
    changed = masked.alias("m").join(docs.alias("d"), "doc_id").where("m.text <> d.text").selectExpr("m.text", "m.n_chars").collect()
    assert changed and all("[" in r.text and r.n_chars == len(r.text) for r in changed)
    mixed = P.mix_to_weights(spark, docs, sf001)
    assert mixed.columns == columns and mixed.groupBy("doc_id").count().where("count = 2").count() > 0
    encoded = P.run(spark, sf001)
    assert encoded.count() > 0 and encoded.where("not lossless").count() == 0


def test_only_clear_contradictions_of_the_label_are_dropped(spark, data_dir):
    import corpus_pipeline as P

    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where("lang is not null and text rlike '[a-z]'").select("doc_id", "text", "lang")
    # Beginnings of texts as short documents, and wrong labels, are made up for this test.
    short = docs.where("doc_id % 10 = 0").selectExpr("-1 - doc_id", "substring(text, 1, 12)", "lang").where("text rlike '[a-z]'")
    wrong = docs.where("doc_id % 50 = 1 and length(text) > 200").selectExpr("doc_id + 1000000000", "text", "if(lang = 'en', 'de', 'en')")
    kept = P.keep_known_languages(spark, docs.union(short).union(wrong), "").select("doc_id")
    assert short.toDF(*docs.columns).join(kept, "doc_id", "left_anti").count() == 0
    # A few texts of this table are labelled de or fr and written in English.
    assert {r.doc_id for r in docs.join(kept, "doc_id", "left_anti").collect()} == {969, 1110, 2306, 8304}
    assert wrong.toDF(*docs.columns).join(kept, "doc_id").count() < 0.05 * wrong.count()


def test_all_documents_stay_without_labels_to_learn_from(spark):
    import corpus_pipeline as P

    docs = spark.createDataFrame([(1, "the cat", None), (2, "12", None), (3, None, None)], "doc_id long, text string, lang string")
    assert P.keep_known_languages(spark, docs, "").count() == 3
    assert P.keep_known_languages(spark, docs.union(spark.createDataFrame([(4, "7", "en")], docs.schema)), "").count() == 4


def test_odd_rows_pass_through(spark, tmp_path):
    import corpus_pipeline as P

    schema = "doc_id long, text string, lang string, source string, n_chars long, spans string, score double"
    rows = [(1, None, None, None, None, "x", 1.0), (2, "", "en", "a", 0, "x", 1.0), (3, "the cat and the dog", "en", "a", 19, None, None), (None, "the cat and a bird", None, "a", 18, None, None)]
    rows += [(4, "token=abcdefgh12 the cat and the dog", "en", None, 36, "x", 0.5)] * 2
    for k, content in enumerate([rows, []]):
        docs = spark.createDataFrame(content, schema)
        folder = os.path.join(tmp_path, str(k))
        docs.write.parquet(f"{folder}/documents.parquet")
        for _, stage in P.STAGES[:-1]:
            assert stage(spark, docs, folder).dtypes == docs.dtypes
        assert {r.doc_id for r in P.run(spark, folder).collect()} == ({3, 4, None} if content else set())
