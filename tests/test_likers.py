"""Users who come back to an author: few moves of the likes, and exact rules at equal times."""

from __future__ import annotations

import random

from likelens.plans.likers import post_like_retention
from tests.builders import likes_df, posts_df, ts, uid

WEEK = 7 * 24 * 3600


def test_likes_are_brought_together_once_per_liker_and_author(spark):
    posts = posts_df(spark, [("p1", "a", None, None)])
    likes = likes_df(spark, [("l1", "p1", "u1", ts(2024, 1, 1))])
    plan = post_like_retention(posts, likes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(liker") == 1


def test_retention_equals_comparing_all_pairs(spark):
    """Many likes at the same instants, copies, and rows without a user, time or author."""
    draw = random.Random(5)
    posts = [(uid(n, "p"), None if n == 9 else f"author {n % 3}", None, None) for n in range(10)]
    likes = [(f"l{n}", draw.choice([*posts, ("gone",)])[0], draw.choice(["u1", "u2", uid(3), None]),
              draw.choice([None, *(ts(2024, 1, day) for day in range(1, 31))])) for n in range(150)]
    author = {post: user for post, user, *_ in posts if user}
    known = {(post, user, at.timestamp()) for _, post, user, at in likes if post in author and user and at}
    first = {(post, user): min(at for p, u, at in known if (p, u) == (post, user)) for post, user, _ in known}
    back = {(post, user) for (post, user), start in first.items() for p, u, at in known
            if u == user and p != post and author[p] == author[post] and start < at <= start + WEEK}
    want = {post: (author[post], sum(p == post for p, _ in first), sum(p == post for p, _ in back))
            for post, _ in first}
    got = post_like_retention(posts_df(spark, posts + posts[:2]), likes_df(spark, likes + likes[:40])).collect()
    assert {r.post_id: (r.user_id, r.likers, r.returning_likers) for r in got} == want and len(got) == len(want)
    assert all(r.retention == r.returning_likers / r.likers for r in got) and 0 < len(back) < len(first)


def test_no_likes_give_no_retention(spark):
    assert post_like_retention(posts_df(spark, [("p1", "a", None, None)]), likes_df(spark, [])).count() == 0
