"""Tokenising and word counts, compared with Python's own ``str.lower().split()``."""

from __future__ import annotations

import collections
import tempfile

from likelens.plans import approx, social, text
from likelens.sources.text import write_text_folder

# Made up: tabs, repeated words, mixed case and punctuation that stays with its word.
SAMPLE = ["rain\train RAIN, rain", "Tea; tea tea!", "  one   rain  "]


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "text string")


def python_counts(lines):
    c = collections.Counter()
    for x in lines:
        if x is not None:
            c.update(x.lower().split())
    return c


def test_sample_counts(spark):
    got = {r.word: r.n for r in text.word_count(lines_df(spark, SAMPLE)).collect()}
    assert got == python_counts(SAMPLE)
    assert got == {"rain": 4, "rain,": 1, "tea;": 1, "tea": 1, "tea!": 1, "one": 1}


def test_white_space_case_and_punctuation(spark):
    odd = [" Sol\tsol, SOL ", "", "   ", None, "a　b c\x1fd e", "ΟΔΟΣ ΣΟΦΟΣ", "#Sol! 🙂x"]
    got = {r.word: r.n for r in text.word_count(lines_df(spark, odd)).collect()}
    assert got == python_counts(odd)
    assert got["sol"] == 2 and got["sol,"] == 1 and got["σοφος"] == 1


def test_table_matches_python(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    want = python_counts([r.text for r in lines.collect()])
    assert {r.word: r.n for r in text.word_count(lines).collect()} == want
    top = text.top_words(lines).collect()
    ranked = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(r.word, r.n, r.rank) for r in top] == [(w, n, i + 1) for i, (w, n) in enumerate(ranked)]


def test_folder_round_trip(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    folder = tempfile.mkdtemp(prefix="likelens-text-") + "/lines"
    write_text_folder(lines, folder)
    from_folder = {r.word: r.n for r in text.word_count_from_folder(spark, folder).collect()}
    assert from_folder == {r.word: r.n for r in text.word_count(lines).collect()}


def test_post_words_and_hashtags_match_python(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    unique = {r.id: (r.content, r.created_at) for r in posts.collect()}
    n, n_posts, tags = collections.Counter(), collections.Counter(), collections.Counter()
    for content, created in unique.values():
        if content is None:
            continue
        words = content.lower().split()
        n.update(words)
        n_posts.update(set(words))
        if created is not None:
            for w in set(words):
                if w.startswith("#") and len(w) >= 2:
                    tags[(created.date(), w)] += 1
    got = {r.word: (r.n, r.n_posts) for r in social.post_word_count(posts).collect()}
    assert got == {w: (n[w], n_posts[w]) for w in n}
    trends = {(r.day, r.hashtag): r.n_posts for r in social.hashtag_trends(posts).collect()}
    assert trends == dict(tags)


def test_heavy_hitters_within_tolerance(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    exact = python_counts([r.text for r in lines.collect()])
    total = sum(exact.values())
    got = {r.word: r.approx_n for r in approx.approx_top_words(lines).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= set(got)
    assert all(exact[w] >= 0.0005 * total and abs(got[w] - exact[w]) <= 0.0001 * total for w in got)
