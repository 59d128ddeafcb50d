"""When posts were liked in bursts, and how strong these were."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likelens.operators.engagement import daily_like_counts
from likelens.sources.tables import read_table

#: What a like adds to a burst's strength, how many likes' worth a burst must earn before it counts,
#: and by how much each of its days takes away, in mean likes a day.
PER_LIKE, OPENING_LIKES, PER_MEAN = math.log(3), 5, 2
STATE = ("struct<best: double, bursts: array<struct<start: date, end: date, n: bigint>>, running: double, "
         "start: date, n: bigint, last: date, before: array<struct<start: date, end: date, n: bigint>>>")


def _next_day(state: Column, day: Column, cost: Column) -> Column:
    """Take one more day with likes into account.

    ``best`` is the largest sum over ``bursts`` so far; ``running`` the largest one with a burst that
    includes this day, which began at ``start`` and follows the bursts ``before``.
    """
    gain = day["n"] * PER_LIKE
    longer = state["running"] + gain - cost * F.datediff(day["day"], state["last"])
    new = state["best"] + gain - cost - OPENING_LIKES * PER_LIKE
    begins = new > longer
    running = F.greatest(new, longer)
    start = F.when(begins, day["day"]).otherwise(state["start"])
    n = day["n"] + F.when(begins, 0).otherwise(state["n"])
    before = F.when(begins, state["bursts"]).otherwise(state["before"])
    latest = F.struct(start.alias("start"), day["day"].alias("end"), n.alias("n"))
    better = running > state["best"]
    bursts = F.when(better, F.concat(before, F.array(latest))).otherwise(state["bursts"])
    return F.struct(F.greatest(running, state["best"]), bursts, running, start, n, day["day"], before).cast(STATE)


def like_bursts(likes: DataFrame) -> DataFrame:
    """The bursts of every post: ``post_id, burst_start, burst_end, n_likes, strength``.

    A range of days has strength ``(likes - 5) * ln 3 - 2 * mean * days``, where ``mean`` is the post's
    likes a day from its first to its last.  A post's bursts are the ranges apart from each other whose
    strengths have the largest sum, found in one pass over its days.
    """
    daily = F.sort_array(F.collect_list(F.struct(F.col("like_date").alias("day"), F.col("daily_likes").alias("n"))))
    posts = daily_like_counts(likes).groupBy("post_id").agg(
        F.sum("daily_likes").alias("total"), F.min("like_date").alias("first"), F.max("like_date").alias("last"),
        daily.alias("days")).where(F.col("total") > OPENING_LIKES)
    cost = PER_MEAN * F.col("total") / (F.datediff("last", "first") + 1)
    nothing = F.struct(F.lit(0.0), F.array(), F.lit(-math.inf), F.col("first"), F.lit(0), F.col("first"),
                       F.array()).cast(STATE)
    found = posts.withColumn("cost", cost).select("post_id", "cost", F.inline(
        F.aggregate("days", nothing, lambda state, day: _next_day(state, day, F.col("cost")))["bursts"]))
    days = F.datediff("end", "start") + 1
    return found.select("post_id", F.col("start").alias("burst_start"), F.col("end").alias("burst_end"),
                        F.col("n").alias("n_likes"),
                        ((F.col("n") - OPENING_LIKES) * PER_LIKE - F.col("cost") * days).alias("strength"))


def like_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return like_bursts(read_table(spark, data_dir, "post_likes"))
