"""Multi-source breadth-first reach with per-seed depth limits and page budgets.

All seeds advance together, one join per depth level: the frontier ``(crawl_id, seed, url)``
joins the distinct links on ``url = src``, urls already visited from the same seed are dropped, and
each seed keeps the first new urls, in url order, that its page budget still allows.  Every deeper url
would come after them in ``(depth, url)`` order, so a seed with a full budget is done.  Each level is a
checkpoint of its own, written once: a lost executor recomputes one level at most, and no level holds more
than the seeds' budgets.

The links are partitioned once.  A hub's links are split over several salt buckets, and a url on the
frontier carries its number of buckets, so that it meets all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.joins import measured
from linkrank.session import checkpoint_root, shuffle_partitions

KEY = ["crawl_id", "seed"]
# Links per bucket of one page; pages with more are split.
CHUNK = 1_000_000


def reach(seeds: DataFrame, edges: DataFrame, allowed: DataFrame | None = None, chunk: int = CHUNK) -> DataFrame:
    """``(crawl_id, seed, url, depth)`` kept within each seed's ``max_depth`` and ``max_pages``.

    ``seeds``: ``(crawl_id, seed, max_depth, max_pages)``, distinct per ``(crawl_id, seed)``.
    ``edges``: ``(src, dst)`` links.  ``allowed``: optional ``(url)`` set of urls that may be
    visited (seeds included); without it every url may be visited.
    """
    spark = seeds.sparkSession
    checkpoint_root(spark)
    limits = seeds.select(*KEY, "max_depth", "max_pages").checkpoint(eager=True)
    deepest, largest = limits.agg(F.max("max_depth"), F.max("max_pages")).first()
    # At most (links / chunk) rows.
    hubs = measured(edges.groupBy("src").count().where(F.col("count") > chunk)
                    .select(F.col("src").alias("url"), F.ceil(F.col("count") / chunk).cast("int").alias("salts")), "hubs")
    links = edges.select("src", "dst").distinct()
    start = limits.where("max_pages > 0 and max_depth >= 0").select(*KEY, F.col("seed").alias("url"))
    if allowed is not None:
        ok = allowed.select("url").distinct()
        links = links.join(ok.withColumnRenamed("url", "dst"), "dst", "left_semi")
        start = start.join(ok, "url", "left_semi")
    links = (links.join(hubs.withColumnRenamed("url", "src"), "src", "left")
             .select("src", F.pmod(F.xxhash64("dst"), F.coalesce("salts", F.lit(1))).cast("int").alias("salt"),
                     F.col("dst").alias("url"))
             .join(hubs, "url", "left").select("src", "salt", "url", F.coalesce("salts", F.lit(1)).alias("salts"))
             .repartition(shuffle_partitions(spark), "src", "salt").persist(StorageLevel.MEMORY_AND_DISK))
    levels = [start.join(hubs, "url", "left")
              .select(*KEY, "url", F.coalesce("salts", F.lit(1)).alias("salts"), F.lit(0).alias("depth")).checkpoint(eager=True)]
    first = Window.partitionBy(*KEY).orderBy("url")
    try:
        for level in range(1, (deepest or 0) + 1):
            visited = reduce(DataFrame.unionByName, levels)
            left = (visited.groupBy(*KEY).count().join(limits, KEY)
                    .where((F.col("max_depth") >= level) & (F.col("count") < F.col("max_pages")))
                    .select(*KEY, (F.col("max_pages") - F.col("count")).alias("left")))
            asked = (levels[-1].join(left, KEY)
                     .select(*KEY, F.col("url").alias("src"), F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")))
            found = (asked.join(links, ["src", "salt"]).groupBy(*KEY, "url").agg(F.first("salts").alias("salts"))
                     .join(visited.select(*KEY, "url"), [*KEY, "url"], "left_anti"))
            # The bound for all seeds limits each group inside every task, before the shuffle.
            levels.append(found.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= F.lit(largest))
                          .join(left, KEY).where(F.col("_n") <= F.col("left"))
                          .select(*KEY, "url", "salts", F.lit(level).alias("depth")).checkpoint(eager=True))
            if levels[-1].isEmpty():
                break
    finally:
        links.unpersist()
    return reduce(DataFrame.unionByName, levels).drop("salts")
