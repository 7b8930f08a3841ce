"""Approximate summaries with bounded memory per task.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), whose state is a
  fixed-size register array per group whatever the group's size.  Groups whose estimate is
  small are recounted exactly from their own rows, so small counts carry no sketch error.
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``), which returns a
  value that occurs in the data, within a rank error of ``1 / accuracy``.
* Heavy hitters are exact grouped counts followed by a top-k: the partial count runs
  before the shuffle, so every task holds at most one counter per distinct key it sees, and
  the final ``TakeOrderedAndProject`` keeps only ``k`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Estimates at or below this are replaced by an exact count of the group's distinct values.
EXACT_BELOW = 200
RELATIVE_SD = 0.01


def approx_distinct_per_key(df: DataFrame, key: str, value: str, out: str,
                            rsd: float = RELATIVE_SD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """``(key, out)``: estimated number of distinct ``value`` per ``key``."""
    est = df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias("_approx"))
    small = est.where(F.col("_approx") <= exact_below).select(key)
    exact = (df.join(small, key, "left_semi")
             .select(key, value).distinct()
             .groupBy(key).agg(F.count(F.lit(1)).alias("_exact")))
    return (est.join(exact, key, "left")
            .select(key, F.coalesce("_exact", "_approx").cast("long").alias(out)))


def approx_quantiles(df: DataFrame, value: str, quantiles: list[float], out: str,
                     accuracy: int = 10000) -> DataFrame:
    """``(quantile, out)`` rows: an observed ``value`` near each requested quantile."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = df.agg(F.percentile_approx(value, qs, accuracy).alias("_v"))
    return agg.select(F.posexplode("_v").alias("_i", out)).select(
        F.element_at(qs, F.col("_i") + 1).alias("quantile"), F.col(out).cast("long").alias(out))


def top_counts(df: DataFrame, key: str, k: int, out: str) -> DataFrame:
    """The ``k`` most frequent ``key`` values with their counts, ties by key ascending."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
            .orderBy(F.col(out).desc(), F.col(key).asc()).limit(k))
