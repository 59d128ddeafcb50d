"""Iterative graph computations as DataFrame loops.

Each round is a join of the edge list with the current per-node state followed by a grouped
aggregate; the state is stored under the shared checkpoint folder every round so lineage stays
short and a lost executor recomputes one round, not the whole history.  The edge list is stored once,
in buckets by source, so the per-round join shuffles only the (much smaller) node state.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likelens.operators.ranking import with_position
from likelens.session import checkpoint_root, job_folder, stored


@contextmanager
def _by_source(edges: DataFrame) -> Iterator[DataFrame]:
    """The edges in buckets by ``src``, as a table that the catalog knows for as long as it is used."""
    spark = edges.sparkSession
    name, buckets = f"edges_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    (edges.repartition(buckets, "src").write.format("parquet").bucketBy(buckets, "src")
     .option("path", job_folder(spark, "edges")).saveAsTable(name))
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def reachable(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """All nodes reachable from ``seeds[node]`` along directed ``edges[src, dst]``, seeds included.

    Semi-naive: each round expands only the nodes first reached in the previous round.
    """
    frontier = reached = stored(seeds.select("node").where(F.col("node").isNotNull()).distinct(), "reached")
    with _by_source(edges.where("src <> dst").select("src", "dst").distinct()) as links:
        while not frontier.isEmpty():
            frontier = stored(frontier.join(links, frontier["node"] == links["src"])
                              .select(F.col("dst").alias("node")).distinct()
                              .join(reached, "node", "left_anti"), "reached")
            reached = reached.unionByName(frontier)
    return reached


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of the undirected graph ``edges[src, dst]``.

    Returns ``[node, component]`` where ``component`` is the smallest node id of the component
    (binary order).  Every round links each node's larger neighbours, then its smaller ones, to the
    smallest of them all.  Paths fold in half that way, so a long chain takes few rounds, and the
    number of links never grows.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
             .distinct().checkpoint(eager=True))
    before = None
    while True:
        digest = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if digest == before:
            break
        before = digest
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("root"))
        links = (both.join(smallest, "high").where("low > high")
                 .select(F.col("low").alias("high"), F.col("root").alias("low")).distinct())
        smallest = links.groupBy("high").agg(F.min("low").alias("root"))
        links = (links.join(smallest, "high")
                 .select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
                 .where("high != low").distinct().checkpoint(eager=True))
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def weighted_pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85,
                      tolerance: float = 1e-12,
                      check_every: int = 5) -> DataFrame:
    """PageRank over ``edges[src, dst, weight]`` for ``nodes[node]``: ``[node, score]``.

    Solves ``r(v) = (1-d)/N + d * sum_u r(u) w(u,v) / W(u) + d * D / N``, where ``W(u)`` is the
    out-weight of ``u`` and ``D`` the score held by nodes without out-edges.  The dangling mass is
    restored by spreading whatever the propagation step loses evenly, which keeps the scores
    summing to 1.  Iterates until the L1 change falls below ``tolerance``.
    """
    names = stored(with_position(nodes.select("node").distinct(), [F.asc("node")], "number"), "nodes")
    n = names.count()
    if n == 0:
        return names.select("node", F.lit(0.0).alias("score"))
    # Nodes go by number, so that the rounds move numbers only.
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w")).join(
        names.toDF("src", "_from"), "src")
    numbered = edges.join(out_weight, "src").select("_from", "dst", (F.col("weight") / F.col("_w")).alias("p")).join(
        names.toDF("dst", "_to"), "dst").select(F.col("_from").alias("src"), F.col("_to").alias("dst"), "p")
    with _by_source(numbered) as transitions:
        ranks = _ranks(transitions, names.select(F.col("number").alias("node")), n, damping, tolerance, check_every)
    return names.join(ranks.withColumnRenamed("node", "number"), "number").select("node", "score")


def _ranks(transitions: DataFrame, nodes: DataFrame, n: int, damping: float, tolerance: float,
           check_every: int) -> DataFrame:
    ranks = stored(nodes.withColumn("score", F.lit(1.0 / n)), "ranks")
    for round_no in count(1):
        flow = (transitions.join(ranks, transitions["src"] == ranks["node"])
                .groupBy("dst").agg(F.sum(F.col("score") * F.col("p")).alias("_in")))
        partial = (nodes.join(flow, nodes["node"] == flow["dst"], "left")
                   .select("node", (F.lit((1.0 - damping) / n)
                                    + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("score")))
        partial = stored(partial, "ranks")
        lost = 1.0 - partial.agg(F.sum("score")).first()[0]
        updated = partial.withColumn("score", F.col("score") + F.lit(lost / n))
        if round_no % check_every == 0:
            delta = (updated.join(ranks.withColumnRenamed("score", "_old"), "node")
                     .agg(F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0])
            ranks = updated
            if delta < tolerance:
                return ranks
        else:
            ranks = updated
