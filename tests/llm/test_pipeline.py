"""Every stage of the pipeline, on small tables made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from likelens.llm.corpus import BENCHMARK, DOCUMENTS, LABELS

GOOD = "The old mill stands by the river and turns slowly all day long, says number {}.\nNobody works there now."
JUNK = "BUY $$$ NOW!!! {} >>> 100% FREE ### CLICK CLICK CLICK ###"
PASSAGE = "which of these seven planets was the last one that people found with the help of a telescope"


@pytest.fixture()
def folder(spark, tmp_path):
    """Labels and a benchmark; every hundredth document is junk."""
    spark.createDataFrame([(i, i % 2, 0) for i in range(200)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], BENCHMARK).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def docs(spark, rows):
    return spark.createDataFrame([(doc_id, text, None, source, 0) for doc_id, text, source in rows], DOCUMENTS)


def ids(df):
    return Counter(row.doc_id for row in df.collect())


def test_quality_drops_junk(spark, folder):
    rows = [(i, (GOOD if i % 2 else JUNK).format(i), "web") for i in range(200)]
    kept = corpus_pipeline.keep_good(spark, docs(spark, [*rows, (None, GOOD, "web"), (1, GOOD.format(1), "web")]), folder)
    assert ids(kept) == Counter([*range(1, 200, 2), 1, None])


def test_one_near_copy_stays(spark, folder):
    words = [f"word{i}" for i in range(60)]
    rows = [(7, " ".join(words), "web"), (5, " ".join(words[:-1]), "book"), (9, "something else", "web"), (None, "x", None)]
    assert ids(corpus_pipeline.keep_one_of_near_copies(spark, docs(spark, rows), folder)) == Counter([5, 9, None])


def test_benchmark_passages_go(spark, folder):
    rows = [(1, f"Quiz: {PASSAGE} and more", "web"), (2, "Quiz: which of these", "web"), (3, None, "web")]
    assert ids(corpus_pipeline.keep_unseen(spark, docs(spark, rows), folder)) == Counter([2, 3])


def test_mix_takes_each_row_as_often_as_planned(spark, folder):
    """Both sources can only give all they have twice; repeated and missing ids multiply nothing."""
    rows = [(1, "a b", "one"), (1, "c d", "one"), (1, "e f", "two"), (None, "g h", "two"), (None, "i j", "two"), (4, "", "none")]
    found = corpus_pipeline.mix(spark, docs(spark, rows), folder)
    planned = {(row.doc_id, row.source): row.copies for row in corpus_pipeline.mix_sources(docs(spark, rows)).collect()}
    assert planned[4, "none"] == 0
    want = Counter({(i, text): planned[i, source] for i, text, source in rows})
    assert Counter((row.doc_id, row.text) for row in found.collect()) == +want
    assert corpus_pipeline.mix(spark, docs(spark, []), folder).count() == 0


def test_encode_gives_an_index(spark, folder, tokenizer_dir):
    found = corpus_pipeline.encode(spark, docs(spark, [(2, "two words", "web"), (1, None, "web"), (2, "two", None)]), folder)
    assert sorted((row.doc_id, row.start, row.n_tokens) for row in found.collect()) == [(1, 0, 1), (2, 1, 2), (2, 3, 3)]
