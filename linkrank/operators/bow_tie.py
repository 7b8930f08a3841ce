"""Strongly connected core of a link graph, and what leads into and out of it.

All steps pass values along links until they settle.  One round costs a join of the nodes that changed with the links, which stay
where they are, so the number of rounds is that of links on the longest way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.joins import measured
from linkrank.operators.links import Links, lay_out


def spread(values: DataFrame, *links: Links) -> DataFrame:
    """Each node with the greatest value among its own and those of all nodes that lead to it.

    ``values``: ``(node, value)``, one row for every node that takes part; a null value sends nothing.
    """
    now = values.select("node", "value", F.col("value").isNotNull().alias("new")).checkpoint()
    while not now.where("new").isEmpty():
        senders = now.where("new").select(F.col("node").alias("src"), "value")
        sent = (reduce(DataFrame.unionByName, [x.follow(senders) for x in links])
                .groupBy(F.col("dst").alias("node")).agg(F.max("value").alias("sent")))
        now = now.join(sent, "node", "left").select(
            "node", F.greatest("value", "sent").alias("value"),
            F.coalesce(F.col("sent") > F.col("value"), F.col("sent").isNotNull()).alias("new")).checkpoint()
    return now.select("node", "value")


def _reversed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def _between(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``edges`` with both ends in ``nodes`` ``(node)``."""
    return edges.join(nodes.select(F.col("node").alias("src")), "src", "left_semi").join(
        nodes.select(F.col("node").alias("dst")), "dst", "left_semi").select("src", "dst")


def _trimmed(edges: DataFrame) -> DataFrame:
    """``edges`` without nodes that lack links in or out, again and again while that removes over a tenth of them."""
    total = edges.count()
    while total:
        inner = edges.select(F.col("src").alias("node")).distinct().join(edges.select(F.col("dst").alias("node")).distinct(), "node", "left_semi")
        edges = _between(edges, inner).checkpoint()
        before, total = total, edges.count()
        if total > 0.9 * before:
            break
    return edges


def strong_core(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node)``: the largest set of ``nodes`` that can all reach each other along ``edges`` ``(src, dst)``.

    Of equally large sets, the one with the smallest node.  In each round every node learns the best-linked node that leads to it.
    Those form one class, and the members of the class that lead back to that node are its set.  What is left of a class is
    searched again if it could still hold a larger set.  No nodes: no rows.
    """
    core, size, least = nodes.agg(F.min("node").alias("node")).where("node is not null"), 1, nodes.agg(F.min("node")).first()[0]
    edges = _trimmed(edges)
    while not edges.isEmpty():
        ends = edges.select(F.explode(F.array(F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                                              F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("e"))
        strength = F.struct((F.sum("e.o") * F.sum("e.i").cast("double")).alias("links"), (-F.col("e.node")).alias("node"))
        links = lay_out(edges)
        classes = spread(ends.groupBy("e.node").agg(strength.alias("value")), links)
        links.release()
        of = lambda c: classes.select(F.col("node").alias(c), F.col("value").alias(f"of_{c}"))
        edges = edges.join(of("src"), "src").join(of("dst"), "dst").where("of_src = of_dst").select("src", "dst").checkpoint()
        links = lay_out(_reversed(edges))
        sets = spread(classes.select("node", F.when(F.col("value.node") == -F.col("node"), F.col("value")).alias("value")), links)
        links.release()
        sets = sets.where("value is not null")
        best = (sets.groupBy("value").agg(F.count("*").alias("size"), F.min("node").alias("least"))
                .orderBy(F.desc("size"), "least").limit(1).collect()[0])
        if (best.size, -best.least) > (size, -least):
            size, least = best.size, best.least
            core = sets.where(F.col("value.node") == best.value.node).select("node")
        rest = classes.join(sets.select("node"), "node", "left_anti")
        larger = rest.groupBy("value").agg(F.count("*").alias("n"), F.min("node").alias("low")).where(
            (F.col("n") > size) | (F.col("n") == size) & (F.col("low") < least))
        edges = _trimmed(_between(edges, rest.join(larger, "value", "left_semi")).checkpoint())
    return core


def bow_tie(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, region)`` for all ``nodes`` ``(node)`` of the graph ``edges`` ``(src, dst)``.

    ``core``: the largest set of nodes that reach each other; ``in``: leads to it; ``out``: is led to from it; ``tendril``:
    joined to it only if the direction of links is ignored; ``island``: the rest.
    """
    core = measured(strong_core(nodes, edges), "core").withColumn("core", F.lit(1))
    start = nodes.select("node").join(core, "node", "left")
    ways = lay_out(edges), lay_out(_reversed(edges))
    found = start
    for name, links in (("out", ways[:1]), ("in", ways[1:]), ("any", ways)):
        found = found.join(spread(start.withColumnRenamed("core", "value"), *links).withColumnRenamed("value", name), "node")
    found = measured(found, "regions")
    for way in ways:
        way.release()
    region = F.when(F.col("core") == 1, "core").when(F.col("in") == 1, "in").when(F.col("out") == 1, "out").when(F.col("any") == 1, "tendril")
    return found.select("node", region.otherwise("island").alias("region"))
