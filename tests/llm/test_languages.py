import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fleetrisk.llm import languages as L


def test_held_out_documents_get_their_language(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    joined = L.document_languages(spark, root).join(truth, "doc_id").where("held_out and lang is not null and n > 60")
    right, total = joined.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert total > 1000
    assert right > 0.97


def test_vector_of_a_text_is_the_sum_of_its_bound_letters():
    alphabet = np.array([0, ord("a"), ord("b")])
    gap, a, b = 1 - 2 * L.letter_signs(alphabet).astype(int)
    expected = np.roll(gap, 2) * np.roll(a, 1) * b + np.roll(a, 2) * np.roll(b, 1) * gap
    found = L.text_vectors(pa.array(["Ab", "?!", None, "7 aB. "]))
    assert np.allclose(found[0], expected / np.linalg.norm(expected), atol=1e-5)
    assert not found[1].any() and not found[2].any()
    assert np.allclose(found[3], found[0])


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    rows = [(1, "the cat and the dog", "en", "x"), (2, "der hund und die katze", "de", "x"), (3, None, "en", "x"), (4, "12 $%", "de", "x"), (5, "the", None, None), (5, "the", None, None), (None, "und die", None, None), (6, "the cat " * 60000, None, None)]
    docs = spark.createDataFrame(rows, schema)
    found = L.identify_languages(docs, *L.fit_profiles(docs))
    got = sorted((r.doc_id or 0, r.lang_pred) for r in found.collect())
    assert got == [(0, "de"), (1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "en"), (5, "en"), (6, "en")]
    assert all(0 <= r.score <= 1 for r in found.collect())


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    fitted = L.fit_profiles(empty)
    assert L.identify_languages(empty, *fitted).count() == 0
    assert L.identify_languages(spark.createDataFrame([(1, "word")], "doc_id long, text string"), *fitted).first().lang_pred == "und"
