"""Accounts that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likelens.functions.text import strip_text
from likelens.operators.ranking import with_position
from likelens.sources.tables import read_table


def _plain(text: str) -> Column:
    return F.lower(strip_text(text))


def _with_letter_left_out(texts: Column) -> Column:
    """The texts themselves and all that come from leaving one character out, each once."""
    shorter = F.flatten(F.transform(texts, lambda text: F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))))
    return F.array_distinct(F.concat(texts, shorter))


def similar_texts(texts: DataFrame, edits: int) -> DataFrame:
    """All pairs ``a < b`` of different ``text`` values at most ``edits`` edits apart, with ``distance``.

    Two such texts become equal when at most ``edits`` characters are left out of each.  So each text
    is filed under everything it becomes that way, and only texts found together are compared.  These
    are hundreds of entries for a text, so they hold its number only, and are joined by sorting: Spark
    takes them for as small as the texts and would send them all through the driver.
    """
    numbered = with_position(texts.select("text"), [F.asc("text")], "number")
    variants = F.array(F.col("text"))
    for _ in range(edits):
        variants = _with_letter_left_out(variants)
    filed = numbered.select("number", F.explode(F.transform(variants, lambda text: F.xxhash64(text))).alias("variant"))
    met = filed.toDF("a_number", "variant").hint("merge").join(filed.toDF("b_number", "variant"), "variant").where(
        "a_number < b_number").select("a_number", "b_number").distinct()
    return met.join(numbered.toDF("a", "a_number"), "a_number").join(numbered.toDF("b", "b_number"), "b_number").select(
        "a", "b", F.levenshtein("a", "b", edits).alias("distance")).where("distance >= 0")


def duplicate_accounts(users: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of accounts whose addresses are the same or at most ``edits`` edits apart.

    Returns ``id_a, id_b, email_distance, name_distance``.  Addresses and names are compared trimmed
    and in lower case; an account whose rows differ has all their addresses and names, and the closest
    ones count.  Blank addresses match nothing.
    """
    addresses = users.select("id", _plain("email").alias("text")).where("text <> ''").distinct()
    close = similar_texts(addresses.select("text").distinct(), edits)
    same = addresses.toDF("id_a", "text").join(addresses.toDF("id_b", "text"), "text").where("id_a < id_b").select(
        "id_a", "id_b", F.lit(0).alias("distance"))
    near = close.join(addresses.toDF("one", "a"), "a").join(addresses.toDF("other", "b"), "b").where(
        "one <> other").select(F.least("one", "other").alias("id_a"), F.greatest("one", "other").alias("id_b"), "distance")
    pairs = same.unionByName(near).groupBy("id_a", "id_b").agg(F.min("distance").alias("email_distance"))
    names = users.where("name is not null").groupBy("id").agg(F.collect_set(_plain("name")).alias("names"))
    both = pairs.join(names.toDF("id_a", "a_names"), "id_a", "left").join(names.toDF("id_b", "b_names"), "id_b", "left")
    distances = F.flatten(F.transform("a_names", lambda a: F.transform("b_names", lambda b: F.levenshtein(a, b))))
    return both.select("id_a", "id_b", "email_distance", F.array_min(distances).alias("name_distance"))


def duplicate_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_accounts(read_table(spark, data_dir, "users"))
