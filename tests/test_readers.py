"""Text dialect readers and writers on made-up lines, odd ones included.

Every line, url and timestamp below is invented for the test.
"""

from pyspark.sql import functions as F

from linkrank.functions import text as T
from linkrank.sources import dialects as W
from linkrank.sources import edges as E
from linkrank.sources import snapshots as S


def _lines(spark, lines):
    return spark.createDataFrame([("f", i, l) for i, l in enumerate(lines)],
                                 "file string, line_no long, line string")


def test_edge_lines(spark):
    lines = _lines(spark, ["A\tB", "A\tB\textra", "A", "A\t", "", " ", "\tB", "a\tb\r",
                           "X\tX"])
    got = [(r.src, r.dst) for r in E.parse_edge_lines(lines).orderBy("line_no").collect()]
    assert got == [("A", "B"), ("A", "B"), ("a", "b\r"), ("X", "X")]
    bad = {r.line_no: r.reason for r in E.quarantine_edge_lines(lines).collect()}
    assert bad == {2: "no_tab", 3: "empty_dst", 4: "no_tab", 5: "no_tab", 6: "empty_src"}


def test_strict_edge_reader_fails(spark):
    import pytest
    lines = _lines(spark, ["A\tB", "broken"])
    with pytest.raises(Exception):
        E.parse_edge_lines(lines, strict=True).collect()


def test_comma_snapshot(spark):
    lines = _lines(spark, ["A\t1.0\tB,C,", "A2\t1.0\t", "A3\t1.0\tB,,C", "X\t1.0E7",
                           "Y\tnot-a-number\tB", "lonely", "Z\t2.5E-01\tQ\tR"])
    got = {r.url: (r.rank, r.links, r.out_degree)
           for r in S.parse_comma_snapshot(lines).collect()}
    assert got == {"A": (1.0, ["B", "C"], 2), "A2": (1.0, [], 0), "A3": (1.0, ["B", "C"], 2),
                   "X": (1.0e7, None, None), "Z": (0.25, ["Q\tR"], 1)}
    reasons = {r.line_no: r.reason for r in S.snapshot_problems(lines).collect()}
    assert reasons == {4: "bad_rank", 5: "no_tab"}


def test_bag_state(spark):
    lines = _lines(spark, ["S\t\t{(A),(T)}", "A\t1.0\t{}", "B\tn/a\t{(A),(A)}", "C\t0.5"])
    got = {r.url: (r.rank, r.links) for r in S.parse_bag_state(lines).collect()}
    assert got == {"S": (None, ["A", "T"]), "A": (1.0, []), "B": (None, ["A", "A"]),
                   "C": (0.5, [])}
    rebuilt = S.parse_bag_state(lines).select(W.bag_line().alias("l")).collect()
    assert {r.l for r in rebuilt} == {"S\t\t{(A),(T)}", "A\t1.0\t{}", "B\t\t{(A),(A)}",
                                      "C\t0.5\t{}"}


def test_percent_encoding_round_trip(spark):
    ids = ["a,b", "50%", "%2C", "t\tab", "plain", "%25,"]
    df = spark.createDataFrame([(i,) for i in ids], "v string")
    enc = df.select("v", T.encode_id("v", ",\t").alias("e"))
    out = enc.select("v", "e", T.decode_id("e", ",\t").alias("d")).collect()
    for r in out:
        assert "," not in r.e and "\t" not in r.e
        assert r.d == r.v


def test_comma_line_omits_missing_links(spark):
    df = spark.createDataFrame([("A", 1.0, ["B", "C"]), ("X", 0.5, None), ("E", 0.15, [])],
                               "url string, rank double, links array<string>")
    got = {r.l for r in df.select(W.comma_line().alias("l")).collect()}
    assert got == {"A\t1.0\tB,C", "X\t0.5", "E\t0.15\t"}
