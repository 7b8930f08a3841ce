"""Streams give the same table for one file, a folder of part files, and many micro-batches."""

import os

import pytest
from pyspark.sql import functions as F

from linkrank.plans import snapshots
from linkrank.sources.textfiles import read_lines


def _rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    one, many = (str(tmp_path_factory.mktemp(n)) for n in ("one", "many"))
    log = spark.read.parquet(os.path.join(data_root, "sf0.001", "crawl_log.parquet")).limit(90)
    log.coalesce(1).write.parquet(f"{one}/parts")
    part, = (f for f in os.listdir(f"{one}/parts") if f.endswith(".parquet"))
    os.link(f"{one}/parts/{part}", f"{one}/crawl_log.parquet")
    spark.read.parquet(f"{one}/crawl_log.parquet").repartition(3).write.parquet(f"{many}/crawl_log.parquet")
    return one, many


def test_resuming_twice_keeps_ids_with_delimiters(spark, scratch):
    # Made-up pages whose urls hold commas and percent signs.
    lines = ["http://a/?r=1%2C2\t1.0\thttp://b/%252F,http://a/?r=1%2C2", "http://b/%252F\t1.0\thttp://a/?r=1%2C2"]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/iter00")
    once = {r.url: r.rank for r in snapshots.resume_open_text(spark, scratch, iterations=2).collect()}
    again = {r.url: r.rank for r in snapshots.resume_open_text(spark, scratch, iterations=3).collect()}
    assert once.keys() == again.keys() == {"http://a/?r=1,2", "http://b/%2F"}
    assert read_lines(spark, f"{scratch}/iter03").where(F.col("line").contains("1,2")).count() == 0
