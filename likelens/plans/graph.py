"""Graph analyses over who likes whose posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likelens.functions.ids import unpacked_id, with_packed_ids
from likelens.operators.engagement import likes_per_post_and_user
from likelens.operators.graph import connected_components, weighted_pagerank
from likelens.operators.dedupe import distinct_by_id
from likelens.session import stored
from likelens.sources.tables import read_table


def liker_author_weights(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Likes per (liker, author) pair over existing posts, NULL users left out:
    ``[src, dst, weight]`` with ``src`` the liker and ``dst`` the author.

    Likes are first collapsed to (post, liker) counts, so the most-liked post joins posts as one
    row per distinct liker.
    """
    pairs = likes_per_post_and_user(likes).where(F.col("user_id").isNotNull())
    owners = distinct_by_id(posts, "user_id").select(F.col("id").alias("post_id"),
                                                     F.col("user_id").alias("author_id"))
    joined = pairs.join(owners, "post_id").where(F.col("author_id").isNotNull())
    return joined.groupBy(F.col("user_id").alias("src"), F.col("author_id").alias("dst")).agg(
        F.sum("n").alias("weight"))


def liker_communities(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Users grouped into connected communities of the undirected liker-author graph.

    ``component`` is the smallest user id of the community and ``component_size`` its size.
    """
    links = liker_author_weights(posts, likes).where(F.col("src") != F.col("dst"))
    comps = connected_components(links)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(F.col("node").alias("user_id"), "component",
                                                 "component_size")


def user_influence_rank(posts: DataFrame, likes: DataFrame, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of users, where a like from u on v's post is an edge u -> v.

    Nodes are the likers and authors of likes on existing posts; self-likes add a node but no edge.
    """
    weights = stored(liker_author_weights(with_packed_ids(posts), with_packed_ids(likes)), "liker-author-weights")
    nodes = (weights.select(F.col("src").alias("node"))
             .unionByName(weights.select(F.col("dst").alias("node"))))
    edges = weights.where(F.col("src") != F.col("dst"))
    ranks = weighted_pagerank(edges, nodes, damping)
    return ranks.select(unpacked_id("node").alias("user_id"), "score")


def liker_communities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return liker_communities(read_table(spark, data_dir, "posts"),
                             read_table(spark, data_dir, "post_likes"))


def user_influence_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_influence_rank(read_table(spark, data_dir, "posts"),
                               read_table(spark, data_dir, "post_likes"))
