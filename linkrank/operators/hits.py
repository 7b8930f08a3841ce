"""Hub and authority scores (HITS): good hubs link to good authorities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.links import Links, lay_out
from linkrank.session import checkpoint_root


def _passed(scores: DataFrame, links: Links) -> DataFrame:
    """The sum of ``scores`` ``(url, score)`` that reaches each url along ``links``."""
    return (links.follow(scores.select(F.col("url").alias("src"), "score")).groupBy(F.col("dst").alias("url"))
            .agg(F.sum("score").alias("score")).checkpoint())


def _scaled(scores: DataFrame) -> DataFrame:
    """``scores`` whose squares sum to 1."""
    return scores.withColumn("score", F.col("score") / scores.agg(F.sqrt(F.sum(F.col("score") ** 2))).first()[0])


def hubs_and_authorities(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """``(url, hub, authority)`` for every src and dst of the distinct links ``edges`` ``(src, dst)``."""
    checkpoint_root(edges.sparkSession)
    forth, back = lay_out(edges), lay_out(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    urls = edges.select(F.explode(F.array("src", "dst")).alias("url")).distinct()
    hubs = urls.withColumn("score", F.lit(1.0))
    for _ in range(iterations):
        authorities = _passed(hubs, forth)
        hubs = _scaled(_passed(authorities, back))
    named = lambda scores, name: scores.withColumnRenamed("score", name)
    out = (urls.join(named(hubs, "hub"), "url", "left").join(named(_scaled(authorities), "authority"), "url", "left")
           .fillna(0.0, ["hub", "authority"]).checkpoint())
    forth.release()
    back.release()
    return out
