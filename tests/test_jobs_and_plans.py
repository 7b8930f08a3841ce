"""File-writing jobs, approximate summaries, reachability and plan shape."""

import collections
import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from linkrank.operators import pagerank as PR
from linkrank.plans import adjacency, edge_stats, ranking, reach, snapshots
from linkrank.session import read_table
from linkrank.sources.textfiles import read_lines


def test_open_job_writes_every_artifact(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "job")
    ranks = ranking.rank_edges_open(spark, folder, out)
    n = ranks.count()
    for k in range(0, 11):
        assert os.path.exists(os.path.join(out, "ranking", f"iter{k:02d}", "_SUCCESS"))
    result = read_lines(spark, os.path.join(out, "result"))
    assert result.count() == n
    values = [float(r.line.split("\t")[0]) for r in
              result.orderBy("file", "line_no").collect()]
    assert values == sorted(values)
    with pytest.raises(Exception):
        ranking.rank_edges_open(spark, folder, out)


def test_resume_from_folder_equals_straight_run(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "job")
    straight = {r.url: r.rank for r in ranking.rank_edges_open(spark, folder, out).collect()}
    partial = os.path.join(scratch, "partial")
    os.makedirs(partial)
    os.symlink(os.path.join(out, "ranking", "iter04"), os.path.join(partial, "iter04"))
    resumed = {r.url: r.rank for r in snapshots.resume_open_text(spark, partial).collect()}
    assert resumed.keys() == straight.keys()
    for url, value in straight.items():
        assert resumed[url] == pytest.approx(value, rel=1e-7)
    assert os.path.exists(os.path.join(partial, "iter10", "_SUCCESS"))


def test_snapshot_partition_is_never_overwritten(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "snaps")
    first = ranking.snapshot_all_iterations(spark, folder, out)
    assert sorted(r.iteration for r in first.select("iteration").distinct().collect()) == \
        list(range(11))
    with pytest.raises(Exception):
        ranking.snapshot_all_iterations(spark, folder, out)


def test_comma_export_decodes_to_the_same_adjacency(spark, data_root, scratch):
    from linkrank.sources import dialects as W
    from linkrank.sources import snapshots as S
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "export")
    expected = {r.url: r.links for r in adjacency.prepare_comma_adjacency(spark, folder).collect()}
    adjacency.export_comma_adjacency(spark, folder, out)
    lines = read_lines(spark, out)
    url, _, links = S.snapshot_fields("line")
    from linkrank.functions import text as T
    back = {r.u: r.l for r in lines.select(T.decode_id(url, ",\t").alias("u"),
                                           W.decode_comma_links(links).alias("l")).collect()}
    assert back == expected


def test_approximate_summaries_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    edges_sql = edge_stats.VALID_EDGES_SQL.replace(
        "edge_lines", f"read_parquet('{folder}/edge_lines.parquet')")
    exact = dict(con.execute(f"""
        SELECT lower(regexp_replace(regexp_extract(dst, '://([^/?#]*)', 1), ':[^:]*$', '')),
               count(DISTINCT src) FROM ({edges_sql}) WHERE position('://' IN dst) > 0
        GROUP BY 1""").fetchall())
    approx = {r.host: r.approx_referrers for r in
              edge_stats.approx_distinct_referrers(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for host, n in exact.items():
        if n <= 100:
            assert approx[host] == n
        assert abs(approx[host] - n) <= 0.15 * n
    counts = collections.Counter(r[0] for r in con.execute(f"SELECT dst FROM ({edges_sql})").fetchall())
    total = sum(counts.values())
    top = edge_stats.approx_top_linked_targets(spark, folder).collect()
    assert len(top) == min(50, len(counts)) and len({r.url for r in top}) == len(top)
    for r in top:
        assert abs(r.approx_in_links - counts[r.url]) <= 0.001 * total
    degrees = sorted(collections.Counter(r[0] for r in con.execute(
        f"SELECT src FROM ({edges_sql})").fetchall()).values())
    for r in edge_stats.approx_out_degree_quantiles(spark, folder).collect():
        ranks = [i for i, d in enumerate(degrees) if d == r.out_degree]
        assert ranks, r
        target = r.quantile * len(degrees)
        assert min(abs(i - target) for i in (ranks[0], ranks[-1] + 1)) <= 0.01 * len(degrees) + 1


def _python_reach(edges, seed, max_depth, max_pages):
    adj = collections.defaultdict(set)
    for s, d in edges:
        adj[s].add(d)
    depth = {seed: 0}
    frontier = [seed]
    for level in range(1, max_depth + 1):
        nxt = set()
        for u in frontier:
            for v in adj[u]:
                if v not in depth:
                    nxt.add(v)
        for v in nxt:
            depth[v] = level
        frontier = list(nxt)
    kept = sorted(depth.items(), key=lambda kv: (kv[1], kv[0]))[:max_pages]
    return dict(kept)


def test_reach_matches_brute_force(spark):
    # made-up graph: a chain, a fan-out hub, a cycle and an unreachable island
    edges = [("s", "a"), ("a", "b"), ("b", "c"), ("c", "d"), ("s", "h")] + \
        [("h", f"x{i:02d}") for i in range(30)] + [("x05", "s"), ("d", "a"), ("q", "r")]
    seeds = [(1, "s", 2, 1000), (2, "s", 10, 7), (3, "a", 10, 5000), (4, "zz", 3, 10)]
    from linkrank.operators.reach import reach as run_reach
    e = spark.createDataFrame(edges, "src string, dst string")
    sd = spark.createDataFrame(seeds, "crawl_id long, seed string, max_depth int, max_pages int")
    got = collections.defaultdict(dict)
    for chunk in (1_000_000, 4):  # with 4, the hub's links are split
        got.clear()
        for r in run_reach(sd, e, chunk=chunk).collect():
            got[r.crawl_id][r.url] = r.depth
        for cid, seed, md, mp in seeds:
            assert got[cid] == _python_reach(edges, seed, md, mp), cid


def test_seed_reachability_on_tables_matches_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    edges = con.execute(edge_stats.VALID_EDGES_SQL.replace(
        "edge_lines", f"read_parquet('{folder}/edge_lines.parquet')")).fetchall()
    seeds = [(r.crawl_id, r.seed, r.max_depth, r.max_pages) for r in
             reach.exact_seeds(spark.read.parquet(f"{folder}/crawl_seeds.parquet")).collect()]
    got = collections.defaultdict(dict)
    for r in reach.seed_reachability_on_edges(spark, folder).collect():
        got[(r.crawl_id, r.seed)][r.url] = r.depth
    for cid, seed, md, mp in seeds:
        assert got[(cid, seed)] == _python_reach(edges, seed, md, mp)


def test_until_converged_reaches_the_fixed_point(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    result = ranking.pagerank_until_converged(spark, folder).collect()
    n = {r.iterations for r in result}
    assert len(n) == 1 and 1 < n.pop() <= 200
    edges = duckdb.connect().execute(edge_stats.VALID_EDGES_SQL.replace(
        "edge_lines", f"read_parquet('{folder}/edge_lines.parquet')")).fetchall()
    deg = collections.Counter(s for s, _ in edges)
    nodes = set(deg) | {d for _, d in edges}
    rank = {u: 1.0 for u in deg}
    for _ in range(400):
        inbound = collections.defaultdict(float)
        for s, d in edges:
            inbound[d] += rank.get(s, 0.0) / deg[s]
        rank = {u: 0.15 + 0.85 * inbound[u] for u in nodes}
    for r in result:
        assert r.rank == pytest.approx(rank[r.url], rel=1e-5)


def _plan(df):
    """The executed plan's text without the subtrees that built cached tables."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    out, skip_deeper = [], None
    for line in lines:
        depth = len(line) - len(line.lstrip(" :+-*()0123456789"))
        if skip_deeper is not None and depth > skip_deeper:
            continue
        skip_deeper = None
        out.append(line)
        if "InMemoryRelation" in line:
            skip_deeper = depth
    return "\n".join(out)


@pytest.mark.parametrize("adaptive", ["false", "true"])
def test_iteration_plan_reads_cached_links_without_a_shuffle(spark, data_root, adaptive):
    folder = os.path.join(data_root, "sf0.001")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        edges = ranking.edge_list(spark, folder)
        graph = PR.prepare_graph(edges, PR.open_nodes_from_edges(edges), closed=False)
        start = PR.initial_ranks(graph.nodes.where(F.col("out_degree") > 0))
        ranks = PR.step(graph, start).checkpoint()
        plan = _plan(PR.step(graph, ranks))
        graph.release()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # Exchanges only for the per-iteration shares and the partial sums: the cached links and
    # nodes are read in place.
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "partial_sum" in plan


def test_ranking_until_converged_moves_only_shares_and_sums(spark, data_root, monkeypatch):
    plans, step = [], PR.step

    def planned(graph, ranks):
        found = step(graph, ranks)
        plans.append(_plan(found))
        return found

    monkeypatch.setattr(PR, "step", planned)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranking.pagerank_until_converged(spark, os.path.join(data_root, "sf0.001"), max_iterations=3)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert [p.count("Exchange hashpartitioning") for p in plans[1:]] == [2, 2], plans[-1]


def test_convergence_waits_for_every_node(spark):
    """The page that changes most at first is at rest long before the pair that link to each other."""
    links = [(f"s{i}", "hub") for i in range(50)] + [("hub", "end"), ("a", "b"), ("b", "a"), ("c", "a")]
    deg = collections.Counter(s for s, _ in links)
    rank, want, largest = {u: 1.0 for u in deg}, 0, 1.0
    while largest >= 1e-6:
        inbound = collections.defaultdict(float)
        for s, d in links:
            inbound[d] += rank.get(s, 0.0) / deg[s]
        new = {u: 0.15 + 0.85 * inbound[u] for u in {x for link in links for x in link}}
        largest = max(abs(new[u] - rank[u]) for u in new if u in rank)
        rank, want = new, want + 1
    edges = spark.createDataFrame(links, "src string, dst string")
    graph = PR.prepare_graph(edges, PR.open_nodes_from_edges(edges), closed=False)
    found, done = PR.iterate_until(graph, PR.initial_ranks(graph.nodes.where("out_degree > 0")))
    graph.release()
    assert done == want
    assert {r.url: r["rank"] for r in found.collect()} == pytest.approx(rank)


def test_damping_sweep_follows_the_links_once(spark, data_root, monkeypatch):
    steps, step = [], PR.step
    monkeypatch.setattr(PR, "step", lambda graph, ranks: steps.append(1) or step(graph, ranks))
    ranking.rank_damping_sweep(spark, os.path.join(data_root, "sf0.001"))
    assert len(steps) == PR.ITERATIONS


def test_compared_variants_share_one_graph(spark, data_root, monkeypatch):
    graphs, prepare = [], PR.prepare_graph
    monkeypatch.setattr(PR, "prepare_graph", lambda *a, **k: graphs.append(1) or prepare(*a, **k))
    ranking.compare_rank_variants(spark, os.path.join(data_root, "sf0.001"))
    assert len(graphs) == 1


def test_iterations_move_numbers_instead_of_urls(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    edges = ranking.edge_list(spark, folder)
    graph = PR.prepare_graph(edges, PR.open_nodes_from_edges(edges), closed=False)
    assert dict(graph.links.dtypes) == {"src": "bigint", "salt": "int", "dst": "bigint"}
    graph.release()


def test_hub_and_authority_scores_move_numbers(spark, data_root, monkeypatch):
    folder = os.path.join(data_root, "sf0.001")
    scored, score = [], ranking.hubs_and_authorities
    monkeypatch.setattr(ranking, "hubs_and_authorities", lambda links: scored.append(dict(links.dtypes)) or score(links, 1))
    ranking.rank_hubs_and_authorities(spark, folder)
    assert scored == [{"src": "bigint", "dst": "bigint"}]


def test_saved_iterations_are_compressed(spark, data_root, scratch):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "edge_lines")
    ranks = ranking.write_open_ranking(lines, f"{scratch}/run", iterations=1)
    assert glob.glob(f"{scratch}/run/ranking/iter01/*.gz") and not glob.glob(f"{scratch}/run/ranking/iter01/*.txt")
    assert read_lines(spark, f"{scratch}/run/ranking/iter01").count() == ranks.count()


def test_ranks_are_explained_without_broadcasts(spark, data_root):
    """Pages without links of their own give nothing, also where Spark shuffles both sides of the join."""
    folder = os.path.join(data_root, "sf0.001")
    want = ranking.explain_page_ranks(spark, folder).count()
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert ranking.explain_page_ranks(spark, folder).count() == want > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
