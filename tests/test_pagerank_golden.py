"""PageRank on a small hand-checked graph, in both variants, and invariance properties."""

import pytest
from pyspark.sql import functions as F

from linkrank.operators import pagerank as PR
from linkrank.plans.ranking import closed_ranking, open_ranking

# A made-up graph with a repeated edge (A->C), a self-link (C), a target-only node (X),
# a node without in-links (S) and a node fed only by it (T).
TINY = [("A", "B"), ("A", "C"), ("A", "C"), ("B", "C"), ("B", "X"), ("C", "A"), ("C", "C"),
        ("S", "A"), ("S", "T"), ("T", "B")]

# Expected ranks computed with exact fractions, damping 0.85, sources starting at 1.0.
OPEN = {
    1: {"A": 1.0, "B": 1.28333333, "C": 1.56666667, "S": 0.15, "T": 0.575, "X": 0.575},
    2: {"A": 0.87958333, "B": 0.92208333, "C": 1.92791667, "S": 0.15, "T": 0.21375,
        "X": 0.69541667},
    10: {"A": 0.90473702, "B": 0.59034759, "C": 1.61042352, "S": 0.15, "T": 0.21375,
         "X": 0.40211632},
}
CLOSED = {
    1: {"A": 1.0, "B": 1.28333333, "C": 1.56666667, "S": None, "T": 0.575},
    2: {"A": 0.81583333, "B": 0.92208333, "C": 1.92791667, "S": None, "T": None},
    10: {"A": 0.70164681, "B": 0.35405424, "C": 1.26299255, "S": None, "T": None},
}


def _edges(spark):
    return spark.createDataFrame(TINY, "src string, dst string")


def _check(result, expected):
    got = {r["url"]: r["rank"] for r in result.collect()}
    assert set(got) == set(expected)
    for url, want in expected.items():
        if want is None:
            assert got[url] is None, url
        else:
            assert got[url] == pytest.approx(want, abs=1e-8), url


@pytest.mark.parametrize("k", [1, 2, 10])
def test_open_variant(spark, k):
    _check(open_ranking(_edges(spark), iterations=k), OPEN[k])


@pytest.mark.parametrize("k", [1, 2, 10])
def test_closed_variant(spark, k):
    _check(closed_ranking(_edges(spark), iterations=k), CLOSED[k])


def test_open_out_degrees(spark):
    got = {r["url"]: r["out_degree"] for r in open_ranking(_edges(spark), iterations=1).collect()}
    assert got == {"A": 3, "B": 2, "C": 2, "S": 2, "T": 1, "X": 0}


def test_hub_split_over_salt_buckets_changes_nothing(spark):
    """With a tiny bucket size every sender with more than one link is split; the result
    must equal the unsplit run."""
    edges = _edges(spark)
    for closed in (False, True):
        nodes = PR.source_nodes_from_edges(edges) if closed else PR.open_nodes_from_edges(edges)
        graph = PR.prepare_graph(edges, nodes, closed=closed, chunk=1)
        assert graph.links.select(F.max("salt")).first()[0] >= 1
        start = PR.initial_ranks(graph.nodes.where(F.col("out_degree") > 0))
        split = {r["url"]: r["rank"] for r in PR.iterate(graph, start, 10).collect()}
        graph.release()
        want = CLOSED[10] if closed else OPEN[10]
        for url, value in want.items():
            if value is None:
                assert split[url] is None
            else:
                assert split[url] == pytest.approx(value, abs=1e-8)


def test_cycle_stays_at_one(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "src string, dst string")
    for r in open_ranking(edges).collect():
        assert r["rank"] == pytest.approx(1.0, abs=1e-12)


def test_total_rank_is_node_count_when_every_node_links(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "c")],
                                  "src string, dst string")
    total = open_ranking(edges).agg(F.sum("rank")).first()[0]
    assert total == pytest.approx(3.0, abs=1e-9)


def test_partitioning_changes_nothing(spark):
    edges = _edges(spark)
    before = {r["url"]: r["rank"] for r in open_ranking(edges).collect()}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = {r["url"]: r["rank"] for r in open_ranking(edges.repartition(5)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before.keys() == after.keys()
    for k in before:
        assert before[k] == pytest.approx(after[k], abs=1e-12)
