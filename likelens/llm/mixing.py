"""Mixing sources to target weights by hash thresholds.

Every document gets a fixed random position from a hash of its id.  A source contributes the
documents below a threshold, so growing its budget only ever adds documents.  The threshold is
found from histograms: words are summed by source and hash bucket, the bucket in which the budget
runs out is split into finer buckets, and so on.  Nothing is sorted and no document moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from likelens.llm.corpus import WORD, documents, materialize, small

#: Bits of the hash that each histogram resolves, and how many histograms are taken.
BUCKET_BITS = 12
LEVELS = 4


def same_source(left: DataFrame, right: DataFrame) -> Column:
    return left["source"].eqNullSafe(right["source"])


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most_repeats: float) -> DataFrame:
    """Words wanted from each source: ``source, source_size, target``.

    Weights go to the sources in code point order, null last, and repeat.  Together the targets
    make ``share`` times all words.  A source stops at ``most_repeats`` times its own size and what
    it can't give is shared out again by weight: that is one common level, ``target = min(most,
    weight * level)``, found by filling the sources in the order in which they reach their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", cycle[(F.row_number().over(by_name) - 1) % len(weights)])
        .withColumn("most", F.col("source_size") * float(most_repeats))
        .withColumn("place", F.row_number().over(by_limit))
        .withColumn("level", (F.sum("source_size").over(everything) * float(share)
                              - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                    / F.sum("weight").over(onwards))
        # The first source that stays below its limit sets the level for all after it.
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"),
                                          F.struct("place", "level"))).over(everything)["level"])
        .select("source", "source_size",
                F.least("most", F.coalesce(F.col("weight") * F.col("level"), F.col("most")))
                .alias("target"))
    )


def hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """The hash below which a source's documents add up to its budget: ``source, threshold``.

    ``sizes`` has ``source, size, position`` and ``budgets`` has ``source, budget``.  The last
    histogram's boundary bucket is taken if that comes nearer to the budget.
    """
    cuts = budgets.select("source", F.col("budget").alias("left"), F.lit(0).cast("long").alias("cut"))
    up_to = Window.partitionBy("source").orderBy("bucket")
    for level in range(1, LEVELS + 1):
        shift = BUCKET_BITS * (LEVELS - level)
        known = small(cuts)
        histogram = (
            sizes.join(known, same_source(sizes, known))
            .where(F.shiftright("position", shift + BUCKET_BITS) == F.col("cut"))
            .groupBy(sizes["source"], "left", F.shiftright("position", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"))
            .withColumn("sum", F.sum("words").over(up_to))
        )
        over = F.col("sum") > F.col("left")
        found = histogram.groupBy("source").agg(
            F.min(F.when(over, F.struct("bucket", "words"))).alias("boundary"),
            F.max(F.when(~over, F.col("sum"))).alias("below"))
        left = F.col("left") - F.coalesce("below", F.lit(0))
        # Without a boundary the budget covers all that is left: the cut goes behind it.
        behind = F.shiftleft(F.col("cut") + 1, BUCKET_BITS)
        cut = F.coalesce("boundary.bucket", behind)
        if level == LEVELS:
            cut += F.when(F.col("boundary.words") < 2 * left, 1).otherwise(0)
        cuts = materialize(
            cuts.join(found, same_source(cuts, found), "left")
            .select(cuts["source"], left.alias("left"), cut.alias("cut")), "mix-thresholds")
    return cuts.select("source", F.col("cut").alias("threshold"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                most_repeats: int = 2) -> DataFrame:
    """How often the mix takes every document, and the sizes and targets behind it.

    Returns ``doc_id, source, size, source_size, target, copies, taken`` with one row per input
    row.  ``size`` counts words, 0 for null text; a null source is a source of its own.  A source
    gives all its documents as often as its target allows, and those below its threshold once
    more.  Rows that repeat an id are taken alike, reruns agree, and an empty table gives none.
    """
    bits = BUCKET_BITS * LEVELS
    sizes = materialize(docs.select(
        "doc_id", "source",
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 64 - bits).alias("position")),
        "mix-sizes")
    targets = materialize(source_targets(sizes, weights, share, most_repeats), "mix-targets")
    whole = F.coalesce(F.least(F.floor(F.try_divide("target", "source_size")),
                               F.lit(most_repeats)), F.lit(0))
    plans = targets.withColumn("whole", whole)
    thresholds = hash_thresholds(sizes, plans.select(
        "source", (F.col("target") - F.col("whole") * F.col("source_size")).alias("budget")))
    plans = small(materialize(
        plans.join(thresholds, same_source(plans, thresholds))
        .select(plans["source"], "source_size", "target", "whole", "threshold"), "mix-plans"))
    more = (F.col("position") < F.col("threshold")) & (F.col("whole") < most_repeats)
    return (
        sizes.join(plans, same_source(sizes, plans))
        # A source without any word has no target, so nothing of it is taken.
        .withColumn("copies", F.when(F.col("source_size") > 0, F.col("whole") + more.cast("int")).otherwise(0)
                    .cast("int"))
        .select("doc_id", sizes["source"], "size", "source_size", "target", "copies",
                (F.col("size") * F.col("copies")).alias("taken"))
    )


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the default mix takes from every stored document."""
    return mix_sources(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken")
