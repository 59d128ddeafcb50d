"""Word frequencies over free text.

Tokens follow Python's argument-less ``str.split`` after full Unicode lower-casing (see
:mod:`likelens.functions.text`).  Counting is a plain ``groupBy``: each task pre-counts its own
words, so a very common word reaches the reducer as one partial count per task, and the number of
output rows is bounded by the vocabulary, not by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likelens.functions.text import explode_tokens
from likelens.operators.ranking import top_k
from likelens.sources.tables import read_table
from likelens.sources.text import read_text_folder


def word_count(lines: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of each lower-cased token across all lines: ``[word, n]``."""
    return explode_tokens(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(lines: DataFrame, k: int = 20, text: str = "text") -> DataFrame:
    """The ``k`` most frequent words, ties by word in code point order, numbered by ``rank``."""
    return top_k(word_count(lines, text), [F.desc("n"), F.asc("word")], k, rank="rank")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies of the ``text_lines`` table."""
    return word_count(read_table(spark, data_dir, "text_lines"))


def word_count_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies of every line of the plain text files in ``folder``."""
    return word_count(read_text_folder(spark, folder))


def top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_words(read_table(spark, data_dir, "text_lines"))
