"""Finding passages of a benchmark in training documents.

Windows as long as a benchmark item slide over each document.  One can only resemble an item if it
shares a run of words with some item, so windows are laid where such a run lines up with an item's.
Every window gets a SimHash fingerprint, and items are looked up by fingerprint: the 64 bits are cut
into four blocks, and every item is filed under all block values up to three bits away.  Two
fingerprints that differ in 15 bits or fewer have a block that differs in three or fewer, so none is
missed.  An exact comparison of weighted shingles decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likelens.llm.corpus import BENCHMARK, documents, materialize, read_corpus, small, words

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 3
#: All fingerprints within so many bits are found.
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1


def shingle_hashes(tokens: Column, width: int = SHINGLE) -> Column:
    """Hashes of all runs of ``width`` words; a shorter text is one run, an empty one has none."""
    last = F.greatest(F.size(tokens) - width, F.lit(0))
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *[F.get(tokens, i + k) for k in range(width)]))
    return F.when(F.size(tokens) > 0, runs).otherwise(F.array().cast("array<bigint>"))


def simhash(tokens: Column) -> Column:
    """The 64-bit SimHash of a list of words: each bit is what most of the words' hashes have."""
    ones = lambda bit: F.aggregate(tokens, F.lit(0), lambda n, word: n + F.getbit(
        F.xxhash64(word), bit).cast("int"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
                       lambda bits, bit: bits.bitwiseOR(F.call_function(
                           "shiftleft", (2 * ones(bit) > F.size(tokens)).cast("long"), bit)))


def blocks(fingerprint: str) -> Column:
    """The blocks of a fingerprint as ``pos, block`` rows."""
    mask = (1 << BLOCK_BITS) - 1
    return F.posexplode(F.array(*[
        F.shiftrightunsigned(fingerprint, BLOCK_BITS * i).bitwiseAND(F.lit(mask))
        for i in range(BLOCKS)])).alias("pos", "block")


def weighted_similarity(a: Column, b: Column) -> Column:
    """Common part of two lists of shingles, each weighing as often as it occurs."""
    count = lambda rows, x: F.size(F.filter(rows, lambda y: y == x))
    common = F.aggregate(F.array_distinct(a), F.lit(0), lambda total, x: total + F.least(
        count(a, x), count(b, x)))
    return common / (F.size(a) + F.size(b) - common)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame,
                    similarity: float = SIMILARITY) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, first_word, n_words, similarity``.

    One row per document and item, with the place (in words from 0) that resembles the item most.
    Case and white space don't matter.  Items without words are found nowhere, items that repeat an
    id are found as one, null texts hold nothing.  The benchmark is broadcast only if its table of
    shingles is small; else it is joined by shingle.
    """
    items = materialize(
        benchmark.select("item_id", F.monotonically_increasing_id().alias("item"),
                         words(F.col("text")).alias("item_words"))
        .where(F.size("item_words") > 0)
        .withColumns({"item_shingles": shingle_hashes(F.col("item_words")),
                      "item_print": simhash(F.col("item_words"))}), "benchmark-items")
    seeds = small(materialize(
        items.select(F.size("item_words").alias("n_words"),
                     F.posexplode("item_shingles").alias("offset", "shingle")).distinct(),
        "benchmark-shingles"))
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    # The outer form: the filter that Spark infers from the inner one would split every text again
    # for each of its words.
    runs_of = lambda width: texts.withColumn("shingles", shingle_hashes(F.col("words"), width)).select(
        "doc_id", "words", F.posexplode_outer("shingles").alias("at", "shingle"))
    # An item of fewer words is a single shorter run, to be looked for among runs of its length.
    short = items.select(F.size("item_words").alias("n")).where(F.col("n") < SHINGLE).distinct().collect()
    runs = reduce(DataFrame.unionByName, [runs_of(width) for width in (SHINGLE, *(row.n for row in short))])
    first = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    windows = materialize(
        runs.join(seeds, "shingle")
        .select("doc_id", first.alias("first_word"), "n_words",
                F.slice("words", first + 1, F.col("n_words")).alias("window"))
        .groupBy("doc_id", "first_word", "n_words").agg(F.first("window").alias("window"))
        .withColumn("print", simhash(F.col("window"))),
        "benchmark-windows")

    near = F.array(*[F.lit(m) for m in range(1 << BLOCK_BITS) if m.bit_count() <= BLOCK_RADIUS])
    filed = materialize(
        items.select("item", blocks("item_print")).withColumn("flip", F.explode(near))
        .select("item", "pos", F.col("block").bitwiseXOR(F.col("flip")).alias("block")),
        "benchmark-index")
    place = ["doc_id", "first_word", "n_words"]
    looked_up = (windows.select(*place, blocks("print")).join(filed, ["pos", "block"])
                 .select(*place, "item").distinct())
    found = (
        looked_up.join(windows, place).join(small(items, most=10_000), "item")
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .withColumn("similarity", weighted_similarity(
            shingle_hashes(F.col("window")), F.col("item_shingles")))
        .where(F.col("similarity") >= similarity)
    )
    best = F.max(F.struct("similarity", -F.col("first_word"), "n_words"))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.n_words",
        "best.similarity")


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the stored documents."""
    return benchmark_leaks(documents(spark, data_dir),
                           read_corpus(spark, data_dir, "benchmark", BENCHMARK))
