"""Allow and block rules for web addresses, applied as one equi-join.

A rule names a host, which stands for its subdomains too, and the start of a path. Each
address is expanded into the host endings and path beginnings that some rule could name.
Those expressions meet the rules on a short hash prefix; the full digest then confirms the
match, and of all rules that fit, the longest decides.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_HEX = 8


def _host_and_path(url: Column) -> tuple[Column, Column]:
    parts = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), ascii_uppercase, ascii_lowercase)
    return (F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has host, path and verdict. An address without ``://``, or null, has an empty
    host and path; no rule with a host fits it. Where no rule fits, ``rule`` is null and the
    verdict is ``default``. Rules with a null are ignored; of equal rules that disagree,
    ``block`` counts. All other columns of the pages stay; clashing ones are replaced.

    Each distinct address is judged once, so a page repeated a million times costs one
    lookup. The shapes of the rules (labels of the host, length of the path) bound the number
    of expressions for an address, however long it is.
    """
    host, path = _host_and_path(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    rules = (rules.dropna(subset=["host", "path", "verdict"])
             .groupBy(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"))
             .agg(F.max("verdict").alias("rule_verdict"))
             .withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path")))
             .withColumn("prefix", F.substring("digest", 1, PREFIX_HEX)))
    shapes = [(r[0], r[1]) for r in rules.select(
        _labels(F.col("rule_host")), F.length("rule_path")).distinct().collect()]

    addresses = pages.select("host", "path").where(F.col("host") != "").distinct()
    expressions = F.array(*[
        F.when((_labels(F.col("host")) >= n) & (F.length("path") >= size), _digest(
            F.substring_index("host", ".", -n), F.substring("path", 1, size)))
        for n, size in shapes]) if shapes else F.array().cast("array<string>")
    looked_up = (addresses.select("host", "path", F.explode(expressions).alias("expression"))
                 .where(F.col("expression").isNotNull())
                 .withColumn("prefix", F.substring("expression", 1, PREFIX_HEX)))
    rule = F.concat("rule_host", "rule_path")
    decided = (looked_up.join(rules, "prefix").where(F.col("expression") == F.col("digest"))
               .groupBy("host", "path")
               .agg(F.max(F.struct(F.length(rule).alias("size"), rule.alias("rule"),
                                   F.col("rule_verdict").alias("verdict"))).alias("hit"))
               .select(F.struct("host", "path", "hit").alias("_found")))
    found = F.col("_found.hit")
    return (pages.join(decided, (F.col("host") == F.col("_found.host"))
                       & (F.col("path") == F.col("_found.path")), "left")
            .withColumns({"rule": found.rule, "verdict": F.coalesce(found.verdict, F.lit(default))})
            .drop("_found"))
