"""Text snapshots of a ranking: finding the last finished one and writing further ones."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import text as T
from linkrank.session import shuffle_partitions
from linkrank.sources import dialects as W
from linkrank.sources.textfiles import read_lines


class IterationWriter:
    """Writes ranks with their pages' link lists, one text folder an iteration.

    The lists are turned into text and partitioned once, by ``node`` if they have it and else by ``url``; an iteration
    moves only its ranks with that key.  The files are compressed, as each holds all lists again.
    An existing folder is never replaced: writing to it fails.
    """

    def __init__(self, lists: DataFrame, line: Callable[..., Column], delimiters: str = ""):
        """``lists``: ``(url, links)``, or ``(node, url, links)`` with every ranked node.  ``line``: the dialect's line.
        ``delimiters`` are percent-encoded inside ids; without any, ids are written as they are."""
        self._key = "node" if "node" in lists.columns else "url"
        self._encode = lambda c: T.encode_id(c, delimiters, bool(delimiters))
        # What follows the rank in a line: the line of an empty id and rank, without the TAB between them.
        self._rest = lambda links: F.substr(line(F.lit(""), links=links, rank_text=F.lit("")), F.lit(2))
        self._lists = (lists.select(self._key, self._encode("url").alias("_id"), self._rest(F.transform("links", self._encode)).alias("_rest"))
                       .repartition(shuffle_partitions(lists.sparkSession), self._key).sortWithinPartitions(self._key)
                       .persist(StorageLevel.MEMORY_AND_DISK))

    def write(self, ranks: DataFrame, path: str) -> None:
        rows = ranks.select(self._key, "rank").join(self._lists, self._key, "left")
        own = F.col("_id") if self._key == "node" else F.coalesce("_id", self._encode("url"))
        rest = F.coalesce("_rest", self._rest(F.lit(None).cast("array<string>")))
        W.write_text(rows, F.concat(own, F.lit("\t"), F.coalesce(T.rank_text("rank"), F.lit("")), rest), path, compression="gzip")

    def release(self) -> None:
        self._lists.unpersist()


def last_finished(lines: DataFrame, folder: str) -> tuple[int | None, DataFrame]:
    """The greatest iteration with a success marker among ``(file, line_no, line)`` rows, and its lines.

    ``folder`` is the path of an iteration's folder up to its number.  Without a finished iteration: None
    and no lines.
    """
    number = F.regexp_extract("file", f"^{re.escape(folder)}([0-9]+)/[^/]+$", 1).try_cast("int")
    name = F.substring_index("file", "/", -1)
    done = lines.where(name == "_SUCCESS").agg(F.max(number)).first()[0]
    return done, lines.where((number == F.lit(done)) & ~name.startswith("_"))


def last_finished_folder(spark: SparkSession, root: str, prefix: str) -> tuple[int, DataFrame]:
    """The same for text folders ``<root>/<prefix><number>``; fails if none is finished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in fs.listStatus(path(root)):
        number = re.fullmatch(re.escape(prefix) + r"(\d+)", status.getPath().getName())
        if number and fs.exists(path(status.getPath(), "_SUCCESS")):
            found[int(number[1])] = status.getPath().toString()
    if not found:
        raise FileNotFoundError(f"no finished iteration under {root}")
    return max(found), read_lines(spark, found[max(found)])
