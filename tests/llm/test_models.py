from pyspark.sql import functions as F

from likelens.llm.language import fit_languages, identify_languages, identify_languages_job
from likelens.llm.quality import fit_quality, score_quality, score_quality_job
from likelens.llm.corpus import LABELS, documents


def test_languages_of_held_out_texts(spark, data_root):
    found = identify_languages_job(spark, f"{data_root}/sf0.01").where("held_out")
    truth = documents(spark, f"{data_root}/sf0.01").select("doc_id", "lang")
    right = found.join(truth, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_texts_without_letters_have_no_language(make_docs):
    docs = make_docs([(i, "the cat and the dog" if i % 2 else "der Hund und die Katze", "ed"[i % 2]) for i in range(40)])
    found = identify_languages(make_docs([(1, None), (2, "12 ?"), (3, ""), (4, "é")]), fit_languages(docs)).collect()
    assert {row.doc_id: row.lang_pred == "und" for row in found} == {1: True, 2: True, 3: True, 4: False}
    assert identify_languages(docs, fit_languages(make_docs([]))).where("lang_pred = 'und'").count() == 40


def test_quality_of_held_out_texts(spark, data_root):
    found = score_quality_job(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rates = dict(found.join(labels, "doc_id").groupBy("quality").agg(F.avg("predicted")).collect())
    assert rates[1] > 0.99 and rates[0] < 0.1


def test_quality_without_labels_rejects_nothing(spark, make_docs):
    docs = make_docs([(1, None), (2, "x\n" * 5000), (2, "")])
    labels = spark.createDataFrame([], "doc_id bigint, quality bigint, toxic bigint")
    assert [row.score for row in score_quality(docs, fit_quality(docs, labels)).collect()] == [1.0] * 3


def test_quality_is_learned_from_long_texts_too(spark, make_docs):
    """Made up: all good texts are far longer than what training reads of each."""
    good = "The river runs past the old mill and on to the sea.\n" * 1000
    docs = make_docs([(i, good if i % 2 else "BUY $$$ NOW!!! " * 5) for i in range(40)])
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(40)], LABELS)
    scores = {row.doc_id: row.score for row in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert all((score > 0.5) == bool(doc_id % 2) for doc_id, score in scores.items())
