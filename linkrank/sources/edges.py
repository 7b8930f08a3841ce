"""Edge-list text: one ``src<TAB>dst`` link per line.

The schema is fixed at two fields and never inferred.  ``src`` and ``dst`` are kept exactly
(case, spaces and a trailing CR are part of the id); fields after the second are ignored.
A line is valid when it has a TAB and both fields are non-empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import text as T


def _split(line: str = "line"):
    parts = T.fields_limited(line, 3)
    return F.get(parts, 0), F.get(parts, 1)


def malformed_reason(line: str = "line") -> Column:
    """Why a line cannot be read as a link: 'no_tab', 'empty_src', 'empty_dst', or NULL."""
    src, dst = _split(line)
    return (F.when(~T.has_tab(line), F.lit("no_tab"))
            .when(src == "", F.lit("empty_src"))
            .when(dst == "", F.lit("empty_dst")))


def parse_edge_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed ``(file, line_no, src, dst)`` rows, one per valid line, repeats kept.

    With ``strict=True`` the job fails on the first malformed line instead of dropping it.
    """
    src, dst = _split("line")
    reason = malformed_reason("line")
    df = lines.select("file", "line_no", "line", src.alias("src"), dst.alias("dst"),
                      reason.alias("_reason"))
    if strict:
        df = df.withColumn(
            "_check",
            F.when(F.col("_reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("malformed edge line "), F.col("file"),
                                          F.lit(":"), F.col("line_no").cast("string"),
                                          F.lit(" ("), F.col("_reason"), F.lit(")")))))
        df = df.where(F.col("_check").isNull())
    return df.where(F.col("_reason").isNull()).select("file", "line_no", "src", "dst")


def edges_of(lines: DataFrame) -> DataFrame:
    """Just the ``(src, dst)`` link occurrences of valid lines."""
    src, dst = _split("line")
    return (lines.select(src.alias("src"), dst.alias("dst"))
            .where((F.col("dst").isNotNull()) & (F.col("src") != "") & (F.col("dst") != "")))


def edges_with_identity(lines: DataFrame) -> DataFrame:
    """``(src, dst, spread)`` where ``spread`` hashes the line's position.

    Repeated identical lines get different ``spread`` values, which lets the ranking spread
    one hub's links over many tasks even when they all point at the same target.
    """
    src, dst = _split("line")
    return (lines.select(src.alias("src"), dst.alias("dst"),
                         F.xxhash64("file", "line_no").alias("spread"))
            .where((F.col("dst").isNotNull()) & (F.col("src") != "") & (F.col("dst") != "")))


def quarantine_edge_lines(lines: DataFrame) -> DataFrame:
    """Every malformed line with where it came from and why."""
    return (lines.select("file", "line_no", "line", malformed_reason("line").alias("reason"))
            .where(F.col("reason").isNotNull()))
