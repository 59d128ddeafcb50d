"""From raw documents to token shards: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before it kept.  Its result is
written and read again, so a stage that fails is repeated alone.  Null texts count as empty ones, and an
empty table passes all stages.  The first three stages judge documents by their ``doc_id``: rows that
repeat one are dropped if one of them is, and rows without an id are kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likelens.llm.corpus import BENCHMARK, LABELS, documents, materialize, read_corpus
from likelens.llm.decontamination import benchmark_leaks
from likelens.llm.mixing import mix_sources
from likelens.llm.near_dedup import near_duplicates
from likelens.llm.quality import THRESHOLD, fit_quality, score_quality
from likelens.llm.token_shards import token_index


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    field = fit_quality(docs, read_corpus(spark, data_dir, "labels", LABELS))
    bad = score_quality(docs, field).where(F.col("score") < THRESHOLD).select("doc_id")
    return docs.join(bad, "doc_id", "left_anti")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")


def keep_unseen(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = benchmark_leaks(docs, read_corpus(spark, data_dir, "benchmark", BENCHMARK))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out and repeat documents so that the sources have their target weights.

    Rows of one source that repeat an id, or have none, are each taken as often as the mix says.
    """
    mixed = mix_sources(docs).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "copies").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return docs.join(mixed, same).select(
        *docs.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).drop("copy")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token shards; the result is their index."""
    return token_index(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_near_copies),
    ("decontamination", keep_unseen),
    ("mixing", mix),
    ("token shards", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
