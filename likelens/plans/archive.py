"""Moving archived accounts, with their posts and all likes they gave or received, to archive tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likelens.operators.skew import split_hot_join
from likelens.session import job_folder
from likelens.sources.moves import MovedTables
from likelens.sources.tables import read_table

TABLES = ["users", "posts", "post_likes"]


def _mark(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Set ``moved`` also on rows whose ``key`` is among ``ids`` (one column, each id once)."""
    marked = ids.toDF("_id").withColumn("_hit", F.lit(True))
    joined = split_hot_join(rows, marked, key, "_id", how="left")
    return joined.withColumn("moved", F.col("moved") | F.coalesce("_hit", F.lit(False))).drop("_id", "_hit")


def mark_archived(users: DataFrame, posts: DataFrame, likes: DataFrame) -> dict[str, DataFrame]:
    """All rows of the three tables with ``moved``: whether they belong to an archived account.

    An account is archived if every row with its id has exactly the status ``archived``.  Its posts go
    with it, the likes it gave and the likes of its posts.  Repeated rows stay together.
    """
    archived = F.coalesce(F.col("status") == "archived", F.lit(False))
    accounts = users.groupBy("id").agg(F.bool_and(archived).alias("all_archived")).where("all_archived").select("id")
    still = {name: rows.withColumn("moved", F.lit(False))
             for name, rows in zip(TABLES, (users, posts, likes))}
    moved_posts = posts.join(accounts.toDF("_account"), F.col("user_id") == F.col("_account"), "left_semi")
    return {"users": _mark(still["users"], "id", accounts), "posts": _mark(still["posts"], "user_id", accounts),
            "post_likes": _mark(_mark(still["post_likes"], "user_id", accounts), "post_id",
                                moved_posts.select("id").distinct())}


ARCHIVE_ACCOUNTS_SQL = """
WITH accounts AS (
  SELECT id FROM users GROUP BY id HAVING bool_and(coalesce(status = 'archived', false))),
moved_posts AS (SELECT * FROM posts WHERE user_id IN (SELECT id FROM accounts))
SELECT 'users' AS table_name, id, count(*) AS n_rows FROM users
WHERE id IN (SELECT id FROM accounts) GROUP BY id
UNION ALL SELECT 'posts', id, count(*) FROM moved_posts GROUP BY id
UNION ALL SELECT 'post_likes', id, count(*) FROM post_likes
WHERE user_id IN (SELECT id FROM accounts) OR post_id IN (SELECT id FROM moved_posts) GROUP BY id
"""


def archive_accounts(tables: MovedTables) -> DataFrame:
    """Move all archived accounts out of the live tables: ``table_name, id, n_rows`` of what moved."""
    tables.move(mark_archived(*(tables.live(name) for name in TABLES)))
    counts = [tables.last_moved(name).groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
              .select(F.lit(name).alias("table_name"), "id", "n_rows") for name in TABLES]
    return reduce(DataFrame.unionByName, counts)


def archive_accounts_job(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Archive accounts of the stored tables.

    ``state`` names the folder of the live and archive tables; give the same one to go on from there,
    also after a stop.  Without it a new one is made in the job folder.
    """
    raw = {name: read_table(spark, data_dir, name) for name in TABLES}
    return archive_accounts(MovedTables(spark, state or job_folder(spark, "archive-accounts"), raw))
