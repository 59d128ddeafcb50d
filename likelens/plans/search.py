"""A search index over the posts: which posts hold a word, and how relevant they are for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likelens.functions.ids import unpacked_id, with_packed_ids
from likelens.functions.text import explode_tokens, tokens
from likelens.operators.dedupe import distinct_by_id
from likelens.operators.ranking import top_k
from likelens.operators.skew import split_hot_join
from likelens.sources.catalog import table_location
from likelens.sources.tables import read_table

#: How quickly further occurrences stop counting, and how much long posts are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Words are dealt to so many groups of files; the words of one group are dealt to so many tasks.
BUCKETS, TASKS_PER_BUCKET = 64, 4


def post_search_index(posts: DataFrame) -> DataFrame:
    """Every word of every post: ``word, post_id, occurrences, relevance`` (the BM25 weight).

    Posts are taken once per id; those without words are not in the index and don't count.
    """
    # All of a post's words stay where the post is until they meet other posts' words.
    texts = distinct_by_id(with_packed_ids(posts.select("id", "content")).repartition("id"), "content")
    words = explode_tokens(texts, "content", keep=["id"])
    found = words.groupBy("word", F.col("id").alias("post_id")).agg(F.count(F.lit(1)).alias("occurrences"))
    lengths = found.groupBy("post_id").agg(F.sum("occurrences").alias("length"))
    total = lengths.agg(F.count(F.lit(1)).alias("n_posts"), F.avg("length").alias("mean_length"))
    spread = found.groupBy(F.col("word").alias("_word")).agg(F.count(F.lit(1)).alias("n"))
    # One row is sent to every task; common words meet their counts without moving.
    rows = split_hot_join(found.join(lengths, "post_id"), spread, "word", "_word").crossJoin(F.broadcast(total))
    rarity = F.log(1 + (F.col("n_posts") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length"))
    weight = rarity * (SATURATION + 1) * F.col("occurrences") / (F.col("occurrences") + norm)
    return rows.select("word", unpacked_id("post_id").alias("post_id"), "occurrences", weight.alias("relevance"))


def save_index(index: DataFrame, name: str = "post_search_index", buckets: int = BUCKETS) -> DataFrame:
    """Save an index as table ``name``, in files by word, so that a search reads one word's files.

    The postings of a common word are written by several tasks.
    """
    dealt = index.repartition(buckets * TASKS_PER_BUCKET, F.pmod(F.hash("word"), F.lit(buckets)),
                              F.pmod(F.hash("post_id"), F.lit(TASKS_PER_BUCKET)))
    (dealt.write.mode("overwrite").format("parquet").bucketBy(buckets, "word").sortBy("word")
     .option("path", table_location(index.sparkSession, name)).saveAsTable(name))
    return index.sparkSession.table(name)


def search_posts(index: DataFrame, query: str, k: int = 10) -> DataFrame:
    """The ``k`` posts that suit the words of ``query`` best: ``post_id, score, rank``."""
    wanted = index.sparkSession.range(1).select(tokens(F.lit(query))).first()[0]
    scored = index.where(F.col("word").isin(wanted)).groupBy("post_id").agg(
        F.sum("relevance").alias("score"))
    return top_k(scored, [F.desc("score"), F.asc("post_id")], k, rank="rank")


POST_SEARCH_INDEX_SQL = r"""
WITH words AS (
  SELECT id AS post_id, unnest(regexp_split_to_array(lower(content),
    '[\s\x0B\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
  FROM (SELECT DISTINCT id, content FROM posts)),
found AS (SELECT word, post_id, count(*) AS occurrences FROM words WHERE word <> '' GROUP BY ALL),
lengths AS (SELECT post_id, sum(occurrences) AS length FROM found GROUP BY post_id),
spread AS (SELECT word, count(*) AS n FROM found GROUP BY word)
SELECT word, post_id, occurrences,
       ln(1 + ((SELECT count(*) FROM lengths) - n + 0.5) / (n + 0.5)) * 2.2 * occurrences
       / (occurrences + 1.2 * (0.25 + 0.75 * length / (SELECT avg(length) FROM lengths))) AS relevance
FROM found JOIN lengths USING (post_id) JOIN spread USING (word)
"""


def post_search_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stored posts and save the index as table ``post_search_index``."""
    return save_index(post_search_index(read_table(spark, data_dir, "posts")))
