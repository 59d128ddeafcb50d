"""Graph iterations against brute force on small built graphs."""

from __future__ import annotations

import numpy as np
import pytest

from likelens.operators.graph import _by_source, connected_components, reachable, weighted_pagerank
from likelens.plans import graph
from tests.builders import likes_df, posts_df, ts


def edges_df(spark, pairs, weighted=False):
    if weighted:
        return spark.createDataFrame(pairs, "src string, dst string, weight long")
    return spark.createDataFrame(pairs, "src string, dst string")


def test_components_take_the_smallest_id(spark):
    pairs = [("b", "c"), ("c", "d"), ("x", "y"), ("a", "b"), ("z", "z")]
    got = {r.node: r.component for r in connected_components(edges_df(spark, pairs)).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x"}


def test_reachable_follows_direction(spark):
    seeds = spark.createDataFrame([("a",)], "node string")
    pairs = [("a", "b"), ("b", "c"), ("d", "a")]
    assert {r.node for r in reachable(seeds, edges_df(spark, pairs)).collect()} == {"a", "b", "c"}


def test_pagerank_matches_power_iteration(spark):
    pairs = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1), ("d", "c", 3)]
    nodes = spark.createDataFrame([(n,) for n in "abcde"], "node string")
    got = {r.node: r.score for r in weighted_pagerank(edges_df(spark, pairs, True), nodes).collect()}
    names = list("abcde")
    w = np.zeros((5, 5))
    for s, d, x in pairs:
        w[names.index(s), names.index(d)] = x
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(5, 0.2)
    for _ in range(1000):
        r = 0.15 / 5 + 0.85 * (r @ p) + 0.85 * r[out == 0].sum() / 5
    assert sum(got.values()) == pytest.approx(1.0)
    for i, n in enumerate(names):
        assert got[n] == pytest.approx(r[i], rel=1e-9)


def test_communities_from_likes(spark):
    posts = posts_df(spark, [("p1", "u1", "x", ts(2024, 1, 1)), ("p2", "u3", "y", ts(2024, 1, 1))])
    likes = likes_df(spark, [("l1", "p1", "u2", ts(2024, 1, 2)), ("l2", "p1", "u1", ts(2024, 1, 2)),
                             ("l3", "p2", "u4", ts(2024, 1, 2)), ("l4", "missing", "u5", ts(2024, 1, 2)),
                             ("l5", "p2", None, ts(2024, 1, 2))])
    got = {(r.user_id, r.component, r.component_size) for r in graph.liker_communities(posts, likes).collect()}
    assert got == {("u1", "u1", 2), ("u2", "u1", 2), ("u3", "u3", 2), ("u4", "u3", 2)}


def test_rounds_move_only_the_nodes(spark):
    with _by_source(edges_df(spark, [("a", "b"), ("b", "c")])) as edges:
        nodes = spark.createDataFrame([("a",)], "node string").hint("merge")
        joined = edges.join(nodes, edges["src"] == nodes["node"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert [r.dst for r in joined.collect()] == ["b"]
