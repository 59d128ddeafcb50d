"""The search index: weights as computed in plain Python, and searches that read few files."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from likelens.plans.search import (POST_SEARCH_INDEX_SQL, post_search_index, post_search_index_job,
                                    save_index, search_posts)
from tests.builders import posts_df, ts
from tests.helpers import assert_same, duck

# Made up for the test: repeated rows, no words, odd spaces, accents, a final sigma.
CONTENT = {"a": "the cat sat on the mat", "b": "The CAT!　ran\x1caway", "c": None, "d": " \n ", "e": "ΟΔΟΣ the été",
           "f": "cat cat cat and the dog"}


@pytest.fixture(scope="module")
def index(spark):
    rows = [(key, "author", text, ts(2024, 1, 1)) for key, text in CONTENT.items()]
    return save_index(post_search_index(posts_df(spark, [*rows, rows[0]])), "test_search_index", buckets=8)


def test_weights(index):
    counts = {key: Counter(text.lower().split()) for key, text in CONTENT.items() if text and text.strip()}
    mean = sum(c.total() for c in counts.values()) / len(counts)
    want = {}
    for key, words in counts.items():
        for word, times in words.items():
            n = sum(word in other for other in counts.values())
            want[word, key] = (times, math.log(1 + (len(counts) - n + 0.5) / (n + 0.5)) * 2.2 * times
                               / (times + 1.2 * (0.25 + 0.75 * words.total() / mean)))
    found = {(row.word, row.post_id): (row.occurrences, row.relevance) for row in index.collect()}
    assert found.keys() == want.keys() and ("οδος", "e") in found
    assert all(found[key][0] == want[key][0] and math.isclose(found[key][1], want[key][1]) for key in want)


def test_equals_reference_sql(spark, sf001):
    assert_same(post_search_index_job(spark, sf001), duck(sf001), POST_SEARCH_INDEX_SQL)


def test_search_reads_the_files_of_its_word_only(spark, index, capsys):
    assert [row.post_id for row in search_posts(index, "Cat").collect()] == ["f", "a"]
    # Plans name the chosen files only if Spark may not join small bucketed scans into fewer tasks.
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    search_posts(index, "Cat").explain("formatted")
    spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    assert "SelectedBucketsCount: 1 out of 8" in capsys.readouterr().out
    assert {row.post_id for row in search_posts(index, "dog mat").collect()} == {"f", "a"}
    assert search_posts(index, "unheard-of").count() == 0


def test_words_are_counted_where_their_post_is(spark):
    posts = spark.createDataFrame([("p1", "a b a")], "id string, content string")
    plan = post_search_index(posts)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(word#\d+, (post_)?id#", plan)
