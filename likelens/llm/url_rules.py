"""Allow and block rules for URLs, matched by one sorted sweep.

Host names are written backwards (``en.example.net`` becomes ``net.example.en.``), which turns
"this host and all its subdomains" into one interval of sorted keys, and intervals of different
rules either nest or lie apart.  URLs and interval ends are sorted together; the sweep carries the
stack of rules whose intervals are open, the most specific first, and a URL takes the first of them
whose path it starts with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The character after the dot that ends a key: a key's interval ends where the dot would be this.
AFTER_DOT = "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def reversed_host(host: Column) -> Column:
    """The labels of a host from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_segments(rules: DataFrame) -> DataFrame:
    """Stretches of sorted keys with the rules that hold on them: ``key, stack``.

    A stretch reaches to the next key.  ``stack`` lists its rules, longest host first, then
    longest path.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null")
    hosts = rules.groupBy("host").agg(F.collect_set(F.struct(
        F.char_length("host").alias("host_length"), F.char_length("path").alias("path_length"),
        "path", F.concat("host", "path").alias("rule"), "verdict")).alias("own"))
    labels = F.split("host", r"\.")
    above = hosts.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("holder"))
    held = above.join(hosts.select(F.col("host").alias("holder"), "own"), "holder")
    stack = lambda rows: F.reverse(F.array_sort(F.flatten(F.collect_list(rows))))
    key = reversed_host(F.col("host"))
    return held.groupBy("host").agg(
        stack(F.col("own")).alias("inside"),
        stack(F.when(F.col("holder") != F.col("host"), F.col("own"))).alias("behind"),
    ).select(F.inline(F.array(
        F.struct(key.alias("key"), F.col("inside").alias("stack")),
        F.struct(F.regexp_replace(key, r"\.\z", AFTER_DOT).alias("key"),
                 F.col("behind").alias("stack")))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               slices: int | None = None) -> DataFrame:
    """The rule and verdict for every page: ``page_id, host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``; rules with a null are ignored and repeated ones count
    once.  A URL that no rule fits, a null one too, has a null rule and the ``default`` verdict.
    Pages are dealt at random into ``slices`` (by default one per shuffle partition), each swept
    with all rules, so a host with most of the pages is no burden to a single task.  Repeated pages
    give repeated rows; other columns of ``pages`` are not read.
    """
    spark = pages.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"),
                        F.pmod(F.xxhash64("page_id", "url"), F.lit(slices)).alias("slice"))
    segments = rule_segments(rules).select(
        F.explode(F.expr(f"sequence(0L, {slices - 1}L)")).alias("slice"),
        "key", "stack", F.lit(False).alias("is_url"))
    sweep = Window.partitionBy("slice").orderBy("key", "is_url")
    rule = F.filter("open", lambda r: F.startswith(F.col("path"), r["path"]))
    return (
        urls.withColumns({"key": reversed_host(F.col("host")), "is_url": F.lit(True)})
        .unionByName(segments, allowMissingColumns=True)
        .withColumn("open", F.last("stack", ignorenulls=True).over(sweep))
        .where("is_url")
        .withColumn("found", F.get(rule, F.lit(0)))
        .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
    )
