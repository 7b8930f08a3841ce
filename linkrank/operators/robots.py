"""Robots path rules: does a host's rule set allow fetching a URL?

A rule ``(host, prefix, allow)`` applies when its host equals the URL's host ignoring case
and the URL's path starts with the prefix ('' and '/' match every path).  The applying rule
with the longest prefix decides; on equal length ``allow`` wins; no applying rule means
allowed.  Repeated rules change nothing.

The rule table is joined on host, an equi-join that Spark can shuffle or broadcast; the
prefix test is a join condition, so only applying rules survive the join.  A host holding a
third of all URLs is one skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalized_rules(rules: DataFrame) -> DataFrame:
    """Distinct ``(rule_host, prefix, allow)`` with lower-cased hosts."""
    return rules.select(F.lower("host").alias("rule_host"), "prefix", "allow").distinct()


def robots_decisions(urls: DataFrame, rules: DataFrame, key: str = "url") -> DataFrame:
    """``urls`` (with ``key``, ``host`` and ``path`` columns) plus ``allowed`` and ``prefix``
    (the deciding rule's prefix, NULL when no rule applies)."""
    r = normalized_rules(rules)
    cond = (F.col("host") == F.col("rule_host")) & F.col("path").startswith(F.col("prefix"))
    matches = urls.select(key, "host", "path").join(r, cond)
    decided = matches.groupBy(key).agg(
        F.max_by(F.struct("allow", "prefix"),
                 F.struct(F.length("prefix"), F.col("allow"))).alias("_d"))
    return (urls.join(decided, key, "left")
            .withColumn("allowed", F.coalesce(F.col("_d.allow"), F.lit(True)))
            .withColumn("prefix", F.col("_d.prefix"))
            .drop("_d"))
