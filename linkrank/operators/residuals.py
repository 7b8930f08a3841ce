"""PageRank to a stated error, brought up to date instead of computed anew.

The ranks solve ``rank(v) = (1 - d) + d * sum of rank(u) / out_degree(u)`` over the links u -> v.  Besides its rank, each node keeps a
residual: how far its rank is from what the equation asks.  A node whose residual matters adds it to its rank and sends it on
along its links.  After a change of the graph, only nodes near the change have residuals to send.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.joins import measured
from linkrank.operators.links import lay_out
from linkrank.operators.pagerank import DAMPING, teleport
from linkrank.session import checkpoint_root

# Residuals below this share of the rank stay where they are.
TOLERANCE = 1e-7


def settle(state: DataFrame, edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``state`` ``(url, rank, residual)`` of every node of ``edges`` ``(src, dst)``, distinct links, with all residuals small."""
    checkpoint_root(edges.sparkSession)
    # Rounds move numbers instead of urls.  They are stored, so that every later read sees the same ones.
    known = measured(state.select("url", "rank", "residual", F.monotonically_increasing_id().alias("node")), "ranked-nodes")
    side = lambda c: known.select(F.col("url").alias(c), F.col("node").alias(f"{c}_node"))
    edges = measured(edges.join(side("src"), "src").join(side("dst"), "dst")
                     .select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst")), "links")
    links = lay_out(edges)
    degrees = edges.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("links"))
    sends = F.abs("residual") > tolerance * F.abs(F.col("rank") + F.col("residual"))
    now = known.join(degrees, "node", "left").select("node", "rank", "residual", "links", sends.alias("sends")).checkpoint()
    while not now.where("sends").isEmpty():
        shares = now.where("sends and links > 0").select(F.col("node").alias("src"), (damping * F.col("residual") / F.col("links")).alias("share"))
        sent = links.follow(shares).groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("sent"))
        now = (now.join(sent, "node", "left")
               .select("node", F.when(F.col("sends"), F.col("rank") + F.col("residual")).otherwise(F.col("rank")).alias("rank"),
                       (F.when(F.col("sends"), 0.0).otherwise(F.col("residual")) + F.coalesce("sent", F.lit(0.0))).alias("residual"), "links")
               .withColumn("sends", sends).checkpoint())
    links.release()
    return known.select("node", "url").join(now, "node").select("url", "rank", "residual")


def unranked(urls: DataFrame, damping: float = DAMPING) -> DataFrame:
    """The state of nodes that have no rank yet."""
    return urls.select("url", F.lit(0.0).alias("rank"), F.lit(teleport(damping)).alias("residual"))


def changed_state(state: DataFrame, before: DataFrame, after: DataFrame, urls: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``state`` of the graph ``before``, with the residuals it has in the graph ``after``; ``urls`` are the new graph's nodes.

    Only the links of nodes whose links changed play a part: what such a node gave its old targets is taken back, and its new ones get
    their share.
    """
    both = before.withColumn("old", F.lit(1)).unionByName(after.withColumn("new", F.lit(1)), allowMissingColumns=True)
    links = both.groupBy("src", "dst").agg(F.count("old").alias("old"), F.count("new").alias("new"))
    degrees = links.groupBy("src").agg(F.sum("old").alias("n_old"), F.sum("new").alias("n_new"), F.count_if(F.col("old") != F.col("new")).alias("changes"))
    ranked = degrees.where("changes > 0").join(state.where("rank <> 0").select(F.col("url").alias("src"), "rank"), "src")
    part = lambda k: F.when(F.col(k) > 0, F.col(k) / F.col(f"n_{k}")).otherwise(0.0)
    moved = (links.join(ranked, "src").groupBy(F.col("dst").alias("url"))
             .agg(F.sum(damping * F.col("rank") * (part("new") - part("old"))).alias("moved")))
    known = urls.select("url").join(state, "url", "left").join(moved, "url", "left")
    return known.select("url", F.coalesce("rank", F.lit(0.0)).alias("rank"),
                        (F.coalesce("residual", F.lit(teleport(damping))) + F.coalesce("moved", F.lit(0.0))).alias("residual"))
