"""Fingerprints: neighbours and edits as sliced in Python, containment close to the exact one."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from likelens.llm.fingerprints import add_sketches, containment, fingerprint_edits, merged


def made_text(seed: int, words: int) -> str:
    """Random words, made up for the tests."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(words))


TEXTS = {1: "ab", 2: None, 3: "", 5: "naïve 👍🏽 text", 8: made_text(1, 300), 9: made_text(2, 40),
         10: made_text(1, 300), 40: "x", 41: made_text(3, 3000)}


@pytest.mark.parametrize("parts", ["1", "4", "8"])
def test_edits_take_the_next_document(spark, make_docs, parts):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        rows = {row["doc_id"]: row for row in fingerprint_edits(make_docs(list(TEXTS.items()))).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    order = sorted(TEXTS, reverse=True)
    assert len(rows) == len(TEXTS)
    for doc_id, following in zip(order, [*order[1:], order[0]]):
        text, other = TEXTS[doc_id] or "", TEXTS[following] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert rows[doc_id]["n_chars"] == len(text)
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[8]["fingerprint"] == rows[10]["fingerprint"] != rows[9]["fingerprint"]
    assert rows[2]["fingerprint"] == rows[3]["fingerprint"] == ""
    assert rows[41]["near_edited"] > 0.3 > 0.05 > rows[41]["near_next"]


def test_repeated_and_missing_ids_and_an_empty_table(make_docs):
    rows = fingerprint_edits(make_docs([(7, "first"), (7, "second"), (None, "third"), (None, None)])).collect()
    assert sorted(row["n_chars"] for row in rows) == [0, 5, 5, 6]
    assert [row["n_chars"] for row in fingerprint_edits(make_docs([(None, "alone")])).collect()] == [5]
    assert fingerprint_edits(make_docs([])).count() == 0


def test_containment_is_close_to_the_exact_share(spark):
    """A passage of 1,000 words in a text ten times as long, and a text that holds half of it."""
    passage, rest = made_text(4, 1000), made_text(5, 9000)
    half = " ".join(passage.split()[:500]) + " " + made_text(6, 500)
    frame = spark.createDataFrame([(passage, passage + " " + rest, half)], "a string, b string, c string")
    sketches = add_sketches(frame, {"a": "a_sketch", "b": "b_sketch", "c": "c_sketch"})
    row = sketches.select(containment("a_sketch", "b_sketch").alias("whole"),
                          containment("a_sketch", "c_sketch").alias("half")).first()
    assert row["whole"] > 0.97 and abs(row["half"] - 0.5) < 0.15


def test_fingerprints_merge(spark):
    """The fingerprint of two texts joined by the line between them is the union of theirs."""
    parts = [(made_text(7, 50), made_text(8, 2)), ("tiny", "small"), ("", made_text(9, 80))]
    frame = spark.createDataFrame(parts, "a string, b string").withColumn("both", F.concat("a", "b"))
    rows = add_sketches(frame, {"a": "a_sketch", "b": "b_sketch", "both": "both_sketch"}).select(
        merged("a_sketch", "b_sketch").alias("merged"), "both_sketch").collect()
    # Shingles across the seam belong to the joined text only.
    assert set(rows[0]["merged"]) <= set(rows[0]["both_sketch"]) | {min(rows[0]["merged"])}
    assert len(rows[1]["merged"]) == 1
    assert rows[2]["merged"] == rows[2]["both_sketch"]
