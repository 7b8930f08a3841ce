"""Communities of a weighted graph: groups of nodes that are linked more among themselves than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.joins import measured

LEAST_GAIN = 1e-4  # of modularity; rounds and levels that add less end the search
PATIENCE = 3       # rounds without such a gain before a level ends


def _moved(links: DataFrame, groups: DataFrame, total: float, turn: int) -> DataFrame:
    """One round: ``groups`` ``(node, community, weight)`` with ``inner``, the weight that joins a node to its community, and ``better``,
    the community that it fits best.  Only half of the nodes may move in a round, so that neighbours don't just swap places."""
    sizes = groups.groupBy("community").agg(F.sum("weight").alias("size"))
    ties = (links.where("src <> dst").join(groups.select(F.col("node").alias("dst"), "community"), "dst")
            .select(F.col("src").alias("node"), "community", "weight")
            .unionByName(groups.select("node", "community", F.lit(0.0).alias("weight")))
            .groupBy("node", "community").agg(F.sum("weight").alias("shared")))
    own = F.col("community") == F.col("own")
    others = F.col("size") - F.when(own, F.col("weight")).otherwise(0)
    # Equal gains: the node stays, or takes the smaller community.
    fit = F.struct((F.col("weight") * others / total - F.col("shared")).alias("cost"), (~own).alias("moves"), "community")
    best = (ties.join(groups.select("node", F.col("community").alias("own"), "weight"), "node").join(sizes, "community")
            .groupBy("node").agg(F.min(fit).alias("best"), F.first("own").alias("community"), F.first("weight").alias("weight"),
                                 F.sum(F.when(own, F.col("shared")).otherwise(0)).alias("inner")))
    may_move = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    return best.select("node", "community", "weight", "inner", F.when(may_move, F.col("best.community")).otherwise(F.col("community")).alias("better"))


def _grouped(links: DataFrame, total: float) -> tuple[DataFrame, float]:
    """``(node, community)`` after moving single nodes for as long as that raises the modularity, and that modularity."""
    groups = links.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("weight")).withColumn("community", F.col("node"))
    loops = links.where("src = dst").agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
    best, found, idle, turn = -1.0, groups, 0, 0
    while idle < PATIENCE:
        now = measured(_moved(links, groups, total, turn), "communities")
        sums = now.groupBy("community").agg(F.sum("inner").alias("inner"), F.sum("weight").alias("size"))
        modularity = sums.agg((F.sum("inner") + loops) / total - F.sum((F.col("size") / total) ** 2)).first()[0]
        idle = 0 if modularity > best + LEAST_GAIN else idle + 1
        if modularity > best:
            best, found = modularity, now
        groups, turn = now.select("node", F.col("better").alias("community"), "weight"), turn + 1
    return found.select("node", "community"), best


def communities(edges: DataFrame) -> DataFrame:
    """``(node, community)`` for every node of ``edges`` ``(src, dst, weight)``; a community is named by its smallest node.

    The direction of links is ignored, and the weights of repeated ones add up.  Each node joins the neighbouring community that raises
    the modularity most; the communities then become the nodes of a smaller graph, and so on until nothing is gained.
    Every round joins the links with one row per node, so no node's links come together in one place.  Results depend on
    neither the order nor the partitions of the rows, as long as weights are whole numbers.
    """
    weight = F.col("weight").cast("double").alias("weight")
    ends = lambda a, b: edges.select(F.col(a).alias("src"), F.col(b).alias("dst"), weight)
    merge = lambda rows: measured(rows.groupBy("src", "dst").agg(F.sum("weight").alias("weight")), "community-links")
    links = merge(ends("src", "dst").unionByName(ends("dst", "src")))
    total = links.agg(F.sum("weight")).first()[0]
    members = links.select(F.col("src").alias("node"), F.col("src").alias("community")).distinct()
    best = -1.0
    while total:
        groups, modularity = _grouped(links, total)
        if modularity <= best + LEAST_GAIN:
            break
        best = modularity
        members = measured(members.join(groups.select(F.col("node").alias("community"), F.col("community").alias("joined")), "community")
                           .select("node", F.col("joined").alias("community")), "members")
        of = lambda c: groups.select(F.col("node").alias(c), F.col("community").alias(f"of_{c}"))
        links = merge(links.join(of("src"), "src").join(of("dst"), "dst")
                      .select(F.col("of_src").alias("src"), F.col("of_dst").alias("dst"), "weight"))
    names = members.groupBy("community").agg(F.min("node").alias("name"))
    return members.join(names, "community").select("node", F.col("name").alias("community"))
