"""Allow and block lists for urls, by host suffix and path prefix.

A url is expanded into expressions: every suffix of its host combined with every prefix of its path
that is as long as some rule's path.  Expressions meet rules in an equi-join on the first bytes of
their digests, so neither long strings nor all pairs are compared; the whole digest then confirms a
meeting, and the longest confirmed rule wins.  Equal hosts and paths are judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.lookup import small_result

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8  # of the hexadecimal digest: 4 bytes


def host_of(url: Column) -> Column:
    """What stands between the first "://" and the next "/", "?" or "#", in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to "?" or "#"; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Rules from (host, path, verdict) rows; the verdict is allow or block."""
    return spark.createDataFrame(rules, "rule_host string, rule_path string, rule_verdict string")


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)  # a host holds no "/", so the two stay apart


def judge(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
          otherwise: str = "allow") -> DataFrame:
    """``id_column``, ``host``, ``path``, ``rule`` and ``verdict`` for every row, repeated rows included.

    A rule fits its host and all subdomains if the path starts with the rule's path.  The longest
    rule wins, of equals the one with the longer host; if one rule is listed with both verdicts, it
    blocks.  Without a rule ``rule`` is null and the verdict ``otherwise``.  A null url, or one
    without "://", has an empty host and path and fits no rule.
    """
    pages = pages.select(F.col(id_column), host_of(F.col(url_column)).alias("host"),
                         path_of(F.col(url_column)).alias("path"))
    rules = rules.where(F.col("rule_host").isNotNull() & (F.col("rule_host") != "")).select(
        F.translate("rule_host", UPPER, LOWER).alias("rule_host"), F.coalesce("rule_path", F.lit("")).alias("rule_path"),
        "rule_verdict").groupBy("rule_host", "rule_path").agg(F.max("rule_verdict").alias("rule_verdict"))
    digest = _digest(F.col("rule_host"), F.col("rule_path"))
    rules = small_result(rules.select("*", digest.alias("rule_digest"),
                                      F.substring(digest, 1, PREFIX_DIGITS).alias("prefix")))
    # One row per length of a rule's path: bounded by the longest path, not by the number of rules.
    lengths = sorted(r[0] for r in rules.select(F.length("rule_path")).distinct().collect())

    places = pages.select("host", "path").where(F.col("host") != "").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths] or [F.lit(None)])
    expressions = (places.select("host", "path", F.explode(suffixes).alias("suffix"))
                   .select("host", "path", "suffix", F.explode(prefixes).alias("start"))
                   .where(F.col("start").isNotNull())
                   .withColumn("digest", _digest(F.col("suffix"), F.col("start"))))
    met = expressions.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)).join(rules, "prefix").where(
        F.col("digest") == F.col("rule_digest"))
    order = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"))
    best = met.groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")),
                 order).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        id_column, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
