"""Plain text files: reading lines with their position.

Line numbers are recovered without a global sort or a per-file window: each row's position
inside its file block comes from ``monotonically_increasing_id`` and the block's offset is
the number of lines in the earlier blocks of the same file, a table of one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file, line_no, line)`` rows of every text file under ``path``; 0-based ``line_no``."""
    # Only '\n' ends a line: ids may hold a carriage return, which must stay part of the id.
    raw = (spark.read.option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("_id"),
                   F.col("value").alias("line")))
    blocks = raw.groupBy("file", "block").agg(F.min("_id").alias("_first"),
                                              F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (raw.join(blocks, ["file", "block"])
            .select("file", (F.col("_offset") + F.col("_id") - F.col("_first")).alias("line_no"),
                    "line"))
