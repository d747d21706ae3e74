"""Blocking and allowing of URLs by host and path rules.

Each URL is expanded into the host suffixes and path prefixes that a rule could name.  The
expressions meet the rules in an equi-join on the first 32 bits of a digest; the full digest
then confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsight.session import saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.translate(F.regexp_extract(after, "^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)
    return host, path


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` (url, any others) with host, path, rule and verdict added.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains where the
    URL's path starts with the rule's.  The longest rule wins, and of equally long ones the
    one with the longer host, then ``block`` over ``allow``.  A URL that no rule fits, null
    included, has a null rule and the verdict ``otherwise``.  Columns of ``pages`` named like
    an added one are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    host, path = host_and_path(F.col("url"))
    rules = rules.select(
        F.concat("host", "path").alias("rule"),
        F.sha2(F.concat_ws("\n", "host", "path"), 256).alias("digest"),
        F.col("verdict").alias("rule_verdict"),
        F.size(F.split("host", "\\.")).alias("labels"),
        F.length("host").alias("host_length"),
        F.length("path").alias("path_length"),
    )
    # Only as many labels and characters as some rule has can match.
    shapes = rules.select("labels", "path_length").distinct().agg(F.collect_set(F.struct("labels", "path_length")).alias("shapes"))
    parts = pages.select("url").distinct().select("url", host.alias("host"), path.alias("path")).filter("host <> ''")
    parts = parts.crossJoin(F.broadcast(shapes)).withColumn("labels", F.size(F.split("host", "\\.")))
    expressions = parts.select("url", "host", "path", "labels", F.explode("shapes").alias("shape"))
    expressions = expressions.filter("shape.labels <= labels and shape.path_length <= length(path)").select(
        "url",
        F.sha2(
            F.concat_ws("\n", F.expr("substring_index(host, '.', -shape.labels)"), F.expr("left(path, shape.path_length)")), 256
        ).alias("url_digest"),
    )
    matches = (
        expressions.withColumn("prefix", F.left("url_digest", F.lit(8)))
        .join(rules.withColumn("prefix", F.left("digest", F.lit(8))), "prefix")
        .filter("url_digest = digest")
    )
    best = F.max(F.struct(F.length("rule"), "host_length", "rule_verdict", "rule")).alias("best")
    judged = saved(matches.groupBy("url").agg(best).select("url", "best.rule", "best.rule_verdict"), "judged-urls")
    return (
        pages.join(judged.hint("merge"), "url", "left")
        .withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(path, F.lit(""))})
        .withColumn("verdict", F.coalesce("rule_verdict", F.lit(otherwise)))
        .drop("rule_verdict")
    )
