"""Redirect chains, followed to their ends by pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root


def follow_redirects(steps: DataFrame) -> DataFrame:
    """``(url, final_url, hops)`` for ``steps`` ``(url, next)``, one row per redirected url.

    Every round, each url jumps to where its present target had got to, so a chain of n redirects takes log2(n) rounds.
    A url that still isn't at an end after as many redirects as there are leads into a loop: its ``final_url`` and ``hops`` are null.
    """
    checkpoint_root(steps.sparkSession)
    now = steps.select("url", F.col("next").alias("at"), F.lit(1).cast("long").alias("hops")).checkpoint()
    total, span = now.count(), 1
    ahead = lambda: now.select(F.col("url").alias("at"), F.col("at").alias("further"), F.col("hops").alias("more"))
    while span <= total and not now.join(ahead(), "at", "left_semi").isEmpty():
        now = now.join(ahead(), "at", "left").select(
            "url", F.coalesce("further", "at").alias("at"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops")).checkpoint()
        span *= 2
    looped = now.join(ahead().select("at", F.lit(True).alias("loop")), "at", "left")
    ended = lambda c: F.when(F.col("loop").isNull(), F.col(c))
    return looped.select("url", ended("at").alias("final_url"), ended("hops").cast("int").alias("hops"))
