"""Degree and shape statistics of a link list ``(src, dst)``.

Every statistic is a grouped aggregation with a map-side partial step, so a target that
receives a third of all links, or a hub that sends them, costs one partial row per task
before the shuffle.  Distinct counts are planned by Spark as a two-level aggregation on
``(key, other)`` first, which spreads a hot key's distinct values over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.urls import host_of


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(url, out_degree, distinct_targets, self_links)`` for every source."""
    return edges.groupBy(F.col("src").alias("url")).agg(
        F.count(F.lit(1)).alias("out_degree"),
        F.count_distinct("dst").alias("distinct_targets"),
        F.count_if(F.col("src") == F.col("dst")).alias("self_links"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(url, in_links, distinct_sources)`` for every target."""
    return edges.groupBy(F.col("dst").alias("url")).agg(
        F.count(F.lit(1)).alias("in_links"),
        F.count_distinct("src").alias("distinct_sources"))


def node_roles(edges: DataFrame) -> DataFrame:
    """``(url, out_degree, in_links)`` for every node that is a source or a target."""
    both = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("url"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("url"), F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("e"))
    return both.groupBy(F.col("e.url").alias("url")).agg(
        F.sum("e.o").cast("long").alias("out_degree"),
        F.sum("e.i").cast("long").alias("in_links"))


def out_degree_histogram(edges: DataFrame) -> DataFrame:
    """``(out_degree, sources, links)``: how many sources have each out-degree."""
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return degrees.groupBy("out_degree").agg(F.count(F.lit(1)).alias("sources")) \
        .withColumn("links", F.col("out_degree") * F.col("sources"))


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """``(src, dst, occurrences, self_link)`` for every distinct link."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("occurrences")) \
        .withColumn("self_link", F.col("src") == F.col("dst"))


def target_only_nodes(edges: DataFrame) -> DataFrame:
    """Targets never recorded as a source: ``(url, in_links, distinct_sources)``."""
    sources = edges.select(F.col("src").alias("url")).distinct()
    return in_degrees(edges).join(sources, "url", "left_anti")


def sources_without_inlinks(edges: DataFrame) -> DataFrame:
    """Sources that no link points to (a self-link counts): ``(url, out_degree)``."""
    roles = node_roles(edges)
    return roles.where((F.col("out_degree") > 0) & (F.col("in_links") == 0)) \
        .select("url", "out_degree")


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """Unordered pairs of different pages linking both ways, with line counts each way.

    Each link is keyed by its unordered pair, so both directions meet in one group of a
    single aggregation; no self-join and no pair enumeration.
    """
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    return (edges.where(F.col("src") != F.col("dst"))
            .groupBy(a.alias("a"), b.alias("b"))
            .agg(F.count_if(F.col("src") < F.col("dst")).alias("a_to_b"),
                 F.count_if(F.col("src") > F.col("dst")).alias("b_to_a"))
            .where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0)))


def host_link_matrix(edges: DataFrame) -> DataFrame:
    """Host-to-host link counts: ``(src_host, dst_host, links, distinct_pairs)``."""
    hosts = edges.select("src", "dst", host_of("src").alias("src_host"),
                         host_of("dst").alias("dst_host")) \
        .where(F.col("src_host").isNotNull() & F.col("dst_host").isNotNull())
    pairs = hosts.groupBy("src_host", "dst_host", "src", "dst").agg(
        F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("src_host", "dst_host").agg(
        F.sum("n").alias("links"), F.count(F.lit(1)).alias("distinct_pairs"))


def edge_list_profile(lines_tagged: DataFrame) -> DataFrame:
    """One-row shape report of an edge list.

    ``lines_tagged``: ``(src, dst, reason, extra)`` per input line, where ``reason`` is NULL
    for valid lines and ``extra`` marks lines with more than two fields.
    Three aggregations (lines, distinct links, nodes) are stacked and folded into one row.
    """
    valid = F.col("reason").isNull()
    per_line = lines_tagged.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~valid).alias("malformed"),
        F.count_if(valid & F.col("extra")).alias("extra_fields"),
        F.count_if(valid).alias("edges"),
        F.count_if(valid & (F.col("src") == F.col("dst"))).alias("self_links"))
    edges = lines_tagged.where(valid).select("src", "dst")
    distinct_edges = edges.distinct().agg(
        F.count(F.lit(1)).alias("distinct_edges"))
    roles = node_roles(edges).agg(
        F.count_if(F.col("out_degree") > 0).alias("sources"),
        F.count_if(F.col("in_links") > 0).alias("targets"),
        F.count_if((F.col("in_links") > 0) & (F.col("out_degree") == 0)).alias("target_only"),
        F.count(F.lit(1)).alias("nodes"))
    names = ["lines", "malformed", "extra_fields", "edges", "distinct_edges", "self_links",
             "sources", "targets", "target_only", "nodes"]
    stacked = None
    for part in (per_line, distinct_edges, roles):
        cols = [F.col(c) if c in part.columns else F.lit(None).cast("long").alias(c)
                for c in names]
        part = part.select(*cols)
        stacked = part if stacked is None else stacked.unionByName(part)
    folded = stacked.agg(*[F.max(c).alias(c) for c in names])
    return folded.select(
        "lines", "malformed", "extra_fields", "edges", "distinct_edges",
        (F.col("edges") - F.col("distinct_edges")).alias("repeated_edges"),
        "self_links", "sources", "targets", "target_only", "nodes")
