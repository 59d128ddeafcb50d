"""What each filter of a corpus removes, in every order in which the filters could run.

A document is removed by the first filter that it fails, so the step of its removal is the smallest
place, in the order, of the filters it fails: a matrix product with minimum for sum and addition for
product, between the documents' failures and the filters' places in each order.  Documents that fail
the same filters behave alike, so one pass counts them by their failures and all orders follow from
these counts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likelens.llm.corpus import LABELS, SPACE, documents, materialize, read_corpus

#: Stands for the filter on repeated texts, which is worked out over the whole table.
REPEATED = "E"
AUDIT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
         "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def text_filters() -> dict[str, Column]:
    """When a text fails: too short (A), repetitive (B), in capitals (C), or with symbols (D)."""
    words = F.col("words")
    capitals = F.length(F.regexp_replace("text", "[^A-Z]", ""))
    return {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * capitals.cast("bigint") > 5 * F.length("text"), "D": F.col("text").rlike("[#$%&*|]")}


def removal_steps(masks: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The step at which each mask is removed in each order; the number of filters if never.

    ``masks`` tells for each kind of document which filters it fails, ``places`` for each order the
    place of every filter.
    """
    never = places.shape[1]
    return np.where(masks[:, None, :], places[None, :, :], never).min(axis=2)


def audit_part(counts: pa.Table, filters: str) -> pa.Table:
    """All orders and steps for one part, from its counts by failed filters and labels."""
    orders = np.array(list(permutations(range(len(filters)))))
    places = np.argsort(orders, axis=1)
    masks = (counts["mask"].to_numpy()[:, None] >> np.arange(len(filters)) & 1).astype(bool)
    weights = {"removed": counts["n"].to_numpy()}
    for name in ("good", "toxic"):
        weights[name] = weights["removed"] * counts[name].to_numpy()
    steps = removal_steps(masks, places)

    def by_step(weight: np.ndarray) -> np.ndarray:
        """Documents removed in each order at each step, and in the last column those that stay."""
        sums = np.zeros((len(orders), len(filters) + 1), np.int64)
        np.add.at(sums, (np.arange(len(orders))[None, :], steps), weight[:, None])
        return sums

    removed = by_step(weights["removed"])
    fails = weights["removed"] @ masks
    alone = weights["removed"] @ (masks & (masks.sum(axis=1) == 1)[:, None])
    share = np.zeros(len(filters), np.int64)
    np.add.at(share, orders, removed[:, :-1])
    columns = {
        "kept": weights["removed"].sum() - np.cumsum(removed[:, :-1], axis=1),
        "removed": removed[:, :-1], "redundant": fails[orders] - removed[:, :-1],
        "unique_fails": alone[orders], "good_lost": by_step(weights["good"])[:, :-1],
        "toxic_lost": by_step(weights["toxic"])[:, :-1], "shapley": share[orders]}
    n = orders.size
    return pa.table({
        "part": pa.array([counts["part"][0].as_py()] * n),
        "filter_order": np.repeat(["".join(filters[i] for i in order) for order in orders], len(filters)),
        "step": pa.array(np.tile(np.arange(1, len(filters) + 1), len(orders)), pa.int32()),
        **{name: values.ravel().astype(np.int64) for name, values in columns.items()}})


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, good, toxic, n``: documents by source, failed filters and labels.

    Of rows with the same text all but one fail the filter on repeated texts.  So every row is first
    counted as failing it, then the one with the smallest ``doc_id`` is moved: no text needs to meet
    its copies, however many there are.
    """
    filters = text_filters()
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
    judged = texts.withColumn("words", F.array_remove(F.split("text", SPACE), "")).select(
        "doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = materialize(judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]), "filter-failures")
    kinds, repeated = ["part", "mask", "good", "toxic"], 1 << len(filters)
    every = rows.groupBy(*kinds).agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", *kinds)).alias("first")
    firsts = rows.groupBy("digest").agg(first).select(*[f"first.{kind}" for kind in kinds])
    firsts = firsts.groupBy(*kinds).agg(F.count("*").alias("n"))
    all_repeated = every.withColumn("mask", F.col("mask") + repeated)
    moved = firsts.withColumn("mask", F.col("mask") + repeated).withColumn("n", -F.col("n"))
    return all_repeated.unionByName(moved).unionByName(firsts).groupBy(*kinds).agg(F.sum("n").alias("n"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the five filters on documents, in all 120 orders, for each source.

    Texts fail if they have under 50 words (A), under 65% different words (B), over 5% capitals (C),
    one of ``#$%&*|`` (D), or if a row with a smaller ``doc_id`` has the same text (E).  Null texts
    are empty, a null source is the part ``''``, null ids count as the largest, and of rows that
    repeat the smallest id of a text one counts as the first.

    Each row tells for a part, an order and a step: documents ``kept`` after it, ``removed`` by it,
    ``redundant`` failures of documents already removed, ``unique_fails`` of documents that fail
    nothing else, good and toxic documents lost, and ``shapley``, what the filter removes in all orders.
    """
    filters = "".join(text_filters()) + REPEATED
    return failure_counts(docs, labels).groupBy("part").applyInArrow(
        lambda counts: audit_part(counts, filters), AUDIT)


def audit_filters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the filters on the stored documents."""
    return audit_filters(documents(spark, data_dir), read_corpus(spark, data_dir, "labels", LABELS))
