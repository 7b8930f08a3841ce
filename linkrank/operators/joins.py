"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkrank.session import scratch_path


def measured(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Spark then knows its size in bytes and decides by its own threshold whether a join sends it to
    every task or shuffles both sides.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
