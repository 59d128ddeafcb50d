"""A users master table kept current from raw user rows (inserts and updates keyed by id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likelens.functions.ids import is_canonical_uuid
from likelens.functions.text import strip_text
from likelens.session import checkpoint_root
from likelens.sources.catalog import append_absent, open_table, save_table
from likelens.sources.tables import USERS, read_table

FIELDS = ["name", "email", "profile_picture", "status"]


def normalise_users(raw: DataFrame) -> DataFrame:
    """Clean raw user rows: canonical ids only, names and e-mails trimmed, statuses trimmed and
    lower-cased; then one row per id, preferring the row with fewest NULLs (ties broken by the
    greatest values, so the choice does not depend on row order)."""
    rows = raw.where(F.coalesce(is_canonical_uuid("id"), F.lit(False))).select(
        "id", strip_text("name").alias("name"), strip_text("email").alias("email"),
        "profile_picture", F.lower(strip_text("status")).alias("status"))
    filled = sum(F.col(c).isNotNull().cast("int") for c in FIELDS)
    best = F.max_by(F.struct(*FIELDS), F.struct(filled.alias("_filled"), *[F.col(c) for c in FIELDS]))
    return rows.groupBy("id").agg(best.alias("_best")).select("id", *[F.col(f"_best.{c}").alias(c) for c in FIELDS])


def merge_user_updates(raw: DataFrame, table: str = "users_master") -> DataFrame:
    """Upsert raw user rows into ``table`` by id: new ids are inserted, known ids take the new
    non-NULL values.  Returns the merged table with ``change`` (``inserted``, ``updated`` or
    ``unchanged``) per id; applying the same rows again changes nothing.

    Rows without a canonical id can't be merged; they are kept, as they came, in
    ``<table>_refused``.  The merged result is checkpointed before the table is replaced, so the
    write never reads the table it overwrites.
    """
    spark = raw.sparkSession
    checkpoint_root(spark)
    refused = raw.where(~F.coalesce(is_canonical_uuid("id"), F.lit(False))).select(
        "id", *FIELDS, F.when(F.col("id").isNull(), "missing id").otherwise("malformed id").alias("reason"))
    append_absent(refused.distinct(), f"{table}_refused", ["id", *FIELDS])
    updates = normalise_users(raw)
    current = open_table(spark, table)
    if current is None:
        current = spark.createDataFrame([], USERS)
    old = current.select("id", F.lit(True).alias("_known"),
                         *[F.col(c).alias(f"_old_{c}") for c in FIELDS])
    new = updates.select("id", F.lit(True).alias("_incoming"), *FIELDS)
    joined = old.join(new, "id", "full_outer")
    values = [F.when(F.col("_incoming").isNotNull(), F.coalesce(F.col(c), F.col(f"_old_{c}")))
              .otherwise(F.col(f"_old_{c}")).alias(c) for c in FIELDS]
    merged = joined.select("id", "_known", *values, *[F.col(f"_old_{c}") for c in FIELDS])
    differs = F.lit(False)
    for c in FIELDS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    change = (F.when(F.col("_known").isNull(), F.lit("inserted"))
              .when(differs, F.lit("updated")).otherwise(F.lit("unchanged")))
    result = merged.select("id", *FIELDS, change.alias("change")).checkpoint(eager=True)
    save_table(result.drop("change"), table)
    return result


def merge_user_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_user_updates(read_table(spark, data_dir, "users"))
