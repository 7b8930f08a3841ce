"""Ranking jobs over the tab-separated edge list.

Each function takes the session and the folder that holds the input tables and returns the
result DataFrame; jobs that also deliver files take an output folder.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.urls import host_of
from linkrank.operators import pagerank as PR
from linkrank.operators.hits import hubs_and_authorities
from linkrank.operators.links import numbered
from linkrank.session import read_table, scratch_path, shuffle_partitions
from linkrank.sources import dialects as W
from linkrank.sources.edges import edges_with_identity, quarantine_edge_lines
from linkrank.sources.iterations import IterationWriter


def edge_list(spark: SparkSession, folder: str) -> DataFrame:
    """Valid link occurrences ``(src, dst, spread)`` of the ``edge_lines`` table."""
    return edges_with_identity(read_table(spark, folder, "edge_lines"))


def open_ranking(edges: DataFrame, iterations: int = PR.ITERATIONS, damping: float = PR.DAMPING,
                 on_iteration=None) -> DataFrame:
    """Open-variant ranks ``(url, rank, out_degree)`` of every source and target."""
    graph = PR.prepare_graph(edges, PR.open_nodes_from_edges(edges), closed=False,
                             damping=damping)
    try:
        start = PR.initial_ranks(graph.nodes.where(F.col("out_degree") > 0))
        return PR.iterate(graph, start, iterations, on_iteration)
    finally:
        graph.release()


def closed_ranking(edges: DataFrame, iterations: int = PR.ITERATIONS,
                   damping: float = PR.DAMPING, on_iteration=None) -> DataFrame:
    """Closed-variant ranks ``(url, rank, out_degree)`` of every source; ranks may be NULL."""
    graph = PR.prepare_graph(edges, PR.source_nodes_from_edges(edges), closed=True,
                             damping=damping)
    try:
        return PR.iterate(graph, PR.initial_ranks(graph.nodes), iterations, on_iteration)
    finally:
        graph.release()


def write_open_ranking(lines: DataFrame, out_dir: str, iterations: int = PR.ITERATIONS,
                       damping: float = PR.DAMPING) -> DataFrame:
    """The open ranking of edge-list ``lines`` ``(file, line_no, line)`` with its files in ``out_dir``.

    * ``quarantine``: malformed lines with file, line number and reason (Parquet);
    * ``ranking/iter00``: initial adjacency in the comma dialect, ids percent-encoded;
    * ``ranking/iter01`` and on: each iteration in the comma dialect; an existing folder fails the job;
    * ``result``: ``rank<TAB>url`` lines ascending by rank, then url.

    For a folder of text files, pass ``read_lines(spark, path)``.  Returns ``(url, rank, out_degree)``.
    """
    quarantine_edge_lines(lines).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    edges = edges_with_identity(lines)
    lists = adjacency_lists(edges)
    writer = IterationWriter(lists, W.comma_line, W.COMMA_DELIMITERS)
    try:
        writer.write(PR.initial_ranks(lists), f"{out_dir}/ranking/iter00")
        ranks = open_ranking(edges, iterations, damping,
                             lambda k, found: writer.write(found, f"{out_dir}/ranking/iter{k:02d}"))
    finally:
        writer.release()
    W.write_text(ranks.orderBy("rank", "url"),
                 F.concat(F.col("rank").cast("string"), F.lit("\t"), F.col("url")), f"{out_dir}/result")
    return ranks.select("url", "rank", "out_degree")


def write_closed_ranking(lines: DataFrame, out_dir: str, iterations: int = PR.ITERATIONS,
                         damping: float = PR.DAMPING) -> DataFrame:
    """The closed ranking of edge-list ``lines``: the quarantine report and the iterations
    ``pagerank_data_1`` and on in the bag dialect (a NULL rank as an empty field) in ``out_dir``."""
    quarantine_edge_lines(lines).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    # Grouped once; the graph and the saved lists are both made from these groups.
    lists = (adjacency_lists(edges_with_identity(lines)).repartition(shuffle_partitions(lines.sparkSession), "url")
             .persist(StorageLevel.MEMORY_AND_DISK))
    graph = PR.prepare_graph(PR.edges_from_state(lists), PR.closed_nodes_from_state(lists), closed=True, damping=damping)
    names = graph.nodes.select("node", "url")
    writer = IterationWriter(lists.join(names, "url"), W.bag_line, W.BAG_DELIMITERS)

    def save(k: int, found: DataFrame) -> None:
        writer.write(found, f"{out_dir}/pagerank_data_{k}")
        lists.unpersist()  # the graph and the writer hold their own copies by now

    try:
        ranks = PR.iterate(replace(graph, nodes=graph.nodes.drop("url")), PR.initial_ranks(graph.nodes.select("node")), iterations, save)
        return names.join(ranks, "node").select("url", "rank").checkpoint(eager=True)
    finally:
        writer.release()
        graph.release()
        lists.unpersist()


def rank_edges_open(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Flagship ranking: ten open-variant iterations over the edge list, with all their files.

    Returns every node (source or target) with its final rank and out-degree.
    """
    return write_open_ranking(read_table(spark, folder, "edge_lines"), out_dir or scratch_path(spark, "open-ranking"))


def rank_edges_closed(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ten closed-variant iterations: sources only, NULL where no ranked sender links in."""
    return write_closed_ranking(read_table(spark, folder, "edge_lines"), out_dir or scratch_path(spark, "closed-ranking"))


def damping_sweep(edges: DataFrame, dampings: tuple[float, ...], iterations: int = PR.ITERATIONS) -> DataFrame:
    """Open-variant ranks ``(damping, url, rank)`` under each damping factor, from one run of the iterations.

    A rank is what arrives after 0, 1, 2, ... links, weighed by powers of the damping factor d::

        rank[n] = (1 - d) * (1 + d * w[1] + ... + d^(n-1) * w[n-1]) + d^n * w[n]

    ``w[k]`` is the undamped rank after k iterations, which is the same for every d.
    """
    graph = PR.prepare_graph(edges, PR.open_nodes_from_edges(edges), closed=False)
    try:
        start = PR.initial_ranks(graph.nodes.where(F.col("out_degree") > 0))
        undamped: dict[int, DataFrame] = {}
        PR.iterate(replace(graph, nodes=graph.nodes.drop("url"), damping=1.0), start, iterations, undamped.__setitem__)
        found = graph.nodes.select("node", "url", *[F.lit(PR.teleport(d)).alias(f"d{i}") for i, d in enumerate(dampings)])
        for k, ranks in undamped.items():
            weights = [d ** k * (PR.teleport(d) if k < iterations else 1.0) for d in dampings]
            found = (found.join(ranks.select("node", F.col("rank").alias("w")), "node")
                     .select("node", "url", *[(F.col(f"d{i}") + F.lit(x) * F.col("w")).alias(f"d{i}") for i, x in enumerate(weights)]))
        found = found.checkpoint(eager=True)
    finally:
        graph.release()
    each = F.explode(F.array(*[F.struct(F.lit(d).alias("damping"), F.col(f"d{i}").alias("rank")) for i, d in enumerate(dampings)]))
    return found.select("url", each.alias("e")).select("e.damping", "url", "e.rank")


def rank_damping_sweep(spark: SparkSession, folder: str,
                       dampings: tuple[float, ...] = (0.5, 0.7, 0.85, 0.95)) -> DataFrame:
    """How far each page's rank depends on the damping factor."""
    return damping_sweep(edge_list(spark, folder), dampings)


def rank_from_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Closeness to the requested crawl seeds: random jumps lead only to seeds.

    Returns ``(url, rank, is_seed)`` of the pages that some seed leads to.
    """
    edges = edge_list(spark, folder)
    seeds = (read_table(spark, folder, "crawl_seeds")
             .select(F.explode(F.split("seeds", ",")).alias("url"))
             .select(F.regexp_replace("url", r"^\s+|\s+\z", "").alias("url"), F.lit(1.0).alias("jump")).distinct())
    nodes = PR.open_nodes_from_edges(edges).join(seeds, "url", "left").fillna(0.0, ["jump"])
    graph = PR.prepare_graph(edges, nodes, closed=False)
    try:
        start = graph.nodes.where("jump > 0").select("url", F.col("jump").alias("rank"))
        ranks = PR.iterate(graph, start).where("rank > 0")
    finally:
        graph.release()
    return ranks.join(seeds, "url", "left").select("url", "rank", F.col("jump").isNotNull().alias("is_seed"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``(url, links)``: every source with all its targets, repeats kept, in binary order."""
    return edges.groupBy(F.col("src").alias("url")).agg(
        F.sort_array(F.collect_list("dst")).alias("links"))


def compare_rank_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Open and closed ranks of every open-variant node side by side after ten iterations; the graph is laid out once."""
    edges = edge_list(spark, folder)
    graph = PR.prepare_graph(edges, PR.open_nodes_from_edges(edges), closed=False)
    try:
        sources = graph.nodes.where(F.col("out_degree") > 0)
        start = PR.initial_ranks(sources)
        opened = PR.iterate(graph, start)
        closed = PR.iterate(replace(graph, nodes=sources, closed=True), start).select(
            "url", F.col("rank").alias("closed_rank"), F.lit(True).alias("is_source"))
    finally:
        graph.release()
    return (opened.join(closed, "url", "left")
            .select("url", F.col("rank").alias("open_rank"), "closed_rank",
                    F.coalesce("is_source", F.lit(False)).alias("is_source")))


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def closed_null_rank_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How NULL ranks spread in the closed variant: one row per iteration 1 to 10."""
    stats: list[DataFrame] = []

    def record(k: int, ranks: DataFrame) -> None:
        stats.append(ranks.agg(F.lit(k).alias("iteration"), F.count(F.lit(1)).alias("nodes"),
                               F.count_if(F.col("rank").isNull()).alias("null_ranks"),
                               F.sum("rank").alias("total_rank")))

    closed_ranking(edge_list(spark, folder), on_iteration=record)
    return _stack(stats)


def pagerank_convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Per-iteration node count, total rank and largest change of the open ranking."""
    edges = edge_list(spark, folder)
    graph = PR.prepare_graph(edges, PR.open_nodes_from_edges(edges), closed=False)
    try:
        previous = [PR.initial_ranks(graph.nodes.where(F.col("out_degree") > 0))
                    .checkpoint(eager=True)]
        stats: list[DataFrame] = []

        def record(k: int, ranks: DataFrame) -> None:
            # Two one-row aggregates stacked and folded into the iteration's row.
            change = (ranks.alias("n").join(previous[0].alias("p"), "url")
                      .select(F.lit(None).cast("long").alias("nodes"),
                              F.lit(None).cast("double").alias("total_rank"),
                              F.abs(F.col("n.rank") - F.col("p.rank")).alias("max_change")))
            totals = ranks.select(F.lit(1).cast("long").alias("nodes"),
                                  F.col("rank").alias("total_rank"),
                                  F.lit(None).cast("double").alias("max_change"))
            stats.append(totals.unionByName(change).agg(
                F.lit(k).alias("iteration"), F.sum("nodes").alias("nodes"),
                F.sum("total_rank").alias("total_rank"), F.max("max_change").alias("max_change")))
            previous[0] = ranks

        PR.iterate(graph, previous[0], PR.ITERATIONS, on_iteration=record)
        return _stack(stats)
    finally:
        graph.release()


def pagerank_until_converged(spark: SparkSession, folder: str, tolerance: float = 1e-6,
                             max_iterations: int = 200) -> DataFrame:
    """Open-variant ranks iterated until the largest change drops below ``tolerance``."""
    edges = edge_list(spark, folder)
    graph = PR.prepare_graph(edges, PR.open_nodes_from_edges(edges), closed=False)
    try:
        start = PR.initial_ranks(graph.nodes.where(F.col("out_degree") > 0))
        ranks, done = PR.iterate_until(graph, start, tolerance, max_iterations)
        return ranks.select("url", "rank", F.lit(done).cast("int").alias("iterations"))
    finally:
        graph.release()


def top_ranked_pages(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` highest open-variant ranks, ties by url, with their in-link counts.

    The in-link count is computed only for the ``k`` winners: a broadcast of at most ``k``
    urls filters the links before the count.
    """
    edges = edge_list(spark, folder)
    top = (open_ranking(edges).orderBy(F.col("rank").desc(), F.col("url").asc()).limit(k)
           .select("url", "rank"))
    in_links = (edges.join(F.broadcast(top.select(F.col("url").alias("dst"))), "dst", "left_semi")
                .groupBy(F.col("dst").alias("url")).agg(F.count(F.lit(1)).alias("in_links")))
    from pyspark.sql import Window
    order = Window.orderBy(F.col("rank").desc(), F.col("url").asc())
    return (top.join(in_links, "url", "left")
            .select(F.row_number().over(order).cast("int").alias("position"), "url", "rank",
                    F.coalesce("in_links", F.lit(0)).cast("long").alias("in_links")))


def explain_page_ranks(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The ``top`` referrers that give each linked url most of its rank, and that rank after the last iteration.

    What all referrers give, with the constant term, is the rank.  Shares are compared to nine decimals, ties go to the smaller url.
    """
    edges = edge_list(spark, folder)
    senders = open_ranking(edges, PR.ITERATIONS - 1).where("out_degree > 0")
    ranks = senders.select(F.col("url").alias("src"), (PR.DAMPING * F.col("rank") / F.col("out_degree")).alias("share"))
    given = (edges.groupBy("src", "dst").agg(F.count("*").alias("times")).join(ranks, "src")
             .select(F.col("dst").alias("url"), F.col("src").alias("referrer"), (F.col("times") * F.col("share")).alias("contribution")).checkpoint())
    order = Window.partitionBy("url").orderBy(F.desc(F.round("contribution", 9)), "referrer")
    total = given.groupBy("url").agg((PR.teleport(PR.DAMPING) + F.sum("contribution")).alias("rank"))
    return (given.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top).join(total, "url")
            .select("url", "position", "referrer", "contribution", "rank"))


def rank_hubs_and_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Every url's score as a hub, which points to good pages, and as an authority, which good hubs point to."""
    nodes, links = numbered(edge_list(spark, folder), own=True)
    scores = hubs_and_authorities(links).withColumnRenamed("url", "node")
    return nodes.join(scores, "node").select("url", "hub", "authority")


def host_rank_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total and largest open-variant rank per host, with the number of ranked pages."""
    ranks = open_ranking(edge_list(spark, folder))
    return ranks.groupBy(host_of("url").alias("host")).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("total_rank"),
        F.max("rank").alias("max_rank"))


def host_graph(edges: DataFrame) -> DataFrame:
    """Distinct links between different hosts ``(src, dst)`` of a page-level edge list."""
    return (edges.select(host_of("src").alias("src"), host_of("dst").alias("dst"))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                   & (F.col("src") != F.col("dst")))
            .distinct())


def rank_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Open-variant PageRank of the host graph: ``(host, rank, out_hosts)``."""
    ranks = open_ranking(host_graph(edge_list(spark, folder)))
    return ranks.select(F.col("url").alias("host"), "rank",
                        F.col("out_degree").alias("out_hosts"))


def snapshot_all_iterations(spark: SparkSession, folder: str,
                            out_dir: str | None = None) -> DataFrame:
    """Every iteration 0 to 10 of the open ranking as a table partitioned by iteration.

    Each iteration is written to its own partition folder ``iteration=k`` with save mode
    ``errorifexists``: a partition that already exists fails the job instead of being
    overwritten.  The result is read back from the written table.
    """
    root = out_dir or scratch_path(spark, "snapshots")
    edges = edge_list(spark, folder)
    # Grouped once; an iteration moves only its ranks.
    adjacency = (adjacency_lists(edges).repartition(shuffle_partitions(spark), "url")
                 .persist(StorageLevel.MEMORY_AND_DISK))

    def write(k: int, ranks: DataFrame) -> None:
        (ranks.select("url", "rank").join(adjacency, "url", "left")
         .write.mode("errorifexists").option("compression", "zstd").parquet(f"{root}/iteration={k}"))

    graph = PR.prepare_graph(edges, PR.open_nodes_from_edges(edges), closed=False)
    try:
        start = PR.initial_ranks(graph.nodes.where(F.col("out_degree") > 0))
        write(0, start)
        PR.iterate(graph, start, PR.ITERATIONS, on_iteration=write)
    finally:
        graph.release()
        adjacency.unpersist()
    return spark.read.parquet(root).select(F.col("iteration").cast("int").alias("iteration"),
                                           "url", "rank", "links")


def unrolled_pagerank_sql(edges_sql: str, nodes_sql: str, start_sql: str, closed: bool,
                          iterations: int = PR.ITERATIONS, deg_sql: str | None = None,
                          prefix: str = "", with_keyword: bool = True, pre: str = "",
                          damping: float = PR.DAMPING, jump: str = "1") -> str:
    """DuckDB CTEs ``r0`` .. ``r<iterations>`` of ``(url, rank)`` for the tests' reference SQL.

    ``edges_sql``: ``(src, dst)`` link occurrences; ``nodes_sql``: ``(url)`` ranked each round;
    ``start_sql``: ``(url, rank)`` at iteration 0; ``deg_sql``: ``(src, n)`` out-degrees
    (default: occurrences per ``src`` of the edges); ``jump``: a node's weight in random jumps.
    """
    p = prefix
    deg_sql = deg_sql or f"SELECT src, count(*) AS n FROM {p}e GROUP BY src"
    parts = ([pre] if pre else []) + [f"{p}e AS MATERIALIZED ({edges_sql})",
             f"{p}deg AS MATERIALIZED ({deg_sql})",
             f"{p}nodes AS MATERIALIZED ({nodes_sql})",
             f"{p}r0 AS MATERIALIZED ({start_sql})"]
    total = "c.t" if closed else "coalesce(c.t, 0)"
    for k in range(1, iterations + 1):
        parts.append(
            f"{p}r{k} AS MATERIALIZED (SELECT v.url, {PR.teleport(damping)}::DOUBLE * {jump} + {damping}::DOUBLE * {total} AS rank "
            f"FROM {p}nodes v LEFT JOIN (SELECT e.dst, sum(r.rank / d.n) AS t FROM {p}r{k - 1} r "
            f"JOIN {p}e e ON e.src = r.url JOIN {p}deg d ON d.src = e.src GROUP BY e.dst) c "
            f"ON c.dst = v.url)")
    return ("WITH " if with_keyword else "") + ",\n".join(parts) + "\n"


_VALID_EDGES = """
SELECT split_part(line, chr(9), 1) AS src, split_part(line, chr(9), 2) AS dst
FROM edge_lines
WHERE position(chr(9) IN line) > 0
  AND split_part(line, chr(9), 1) <> '' AND split_part(line, chr(9), 2) <> ''
"""

# Reference SQL (DuckDB) for the tests: the same rankings unrolled into one CTE per round.
OPEN_EDGE_RANKS_SQL = unrolled_pagerank_sql(
    _VALID_EDGES, "SELECT src AS url FROM deg UNION SELECT dst FROM e",
    "SELECT src AS url, 1.0::DOUBLE AS rank FROM deg", closed=False)
CLOSED_EDGE_RANKS_SQL = unrolled_pagerank_sql(
    _VALID_EDGES, "SELECT src AS url FROM deg",
    "SELECT src AS url, 1.0::DOUBLE AS rank FROM deg", closed=True)

RANK_EDGES_OPEN_SQL = OPEN_EDGE_RANKS_SQL + """
SELECT r10.url, r10.rank, coalesce(deg.n, 0) AS out_degree
FROM r10 LEFT JOIN deg ON deg.src = r10.url
"""

RANK_EDGES_CLOSED_SQL = CLOSED_EDGE_RANKS_SQL + "SELECT url, rank FROM r10\n"

COMPARE_RANK_VARIANTS_SQL = unrolled_pagerank_sql(
    _VALID_EDGES, "SELECT src AS url FROM o_deg UNION SELECT dst FROM o_e",
    "SELECT src AS url, 1.0::DOUBLE AS rank FROM o_deg", closed=False, prefix="o_") + "," + \
    unrolled_pagerank_sql(
    _VALID_EDGES, "SELECT src AS url FROM c_deg",
    "SELECT src AS url, 1.0::DOUBLE AS rank FROM c_deg", closed=True, prefix="c_",
    with_keyword=False) + """
SELECT o.url, o.rank AS open_rank, c.rank AS closed_rank, c.url IS NOT NULL AS is_source
FROM o_r10 o LEFT JOIN c_r10 c ON c.url = o.url
"""

CLOSED_NULL_RANK_COUNTS_SQL = CLOSED_EDGE_RANKS_SQL + "\nUNION ALL\n".join(
    f"SELECT {k}::INTEGER AS iteration, count(*) AS nodes, "
    f"count(*) FILTER (WHERE rank IS NULL) AS null_ranks, sum(rank) AS total_rank FROM r{k}"
    for k in range(1, PR.ITERATIONS + 1))

PAGERANK_CONVERGENCE_TRACE_SQL = OPEN_EDGE_RANKS_SQL + "\nUNION ALL\n".join(
    f"SELECT {k}::INTEGER AS iteration, (SELECT count(*) FROM r{k}) AS nodes, "
    f"(SELECT sum(rank) FROM r{k}) AS total_rank, "
    f"(SELECT max(abs(a.rank - b.rank)) FROM r{k} a JOIN r{k - 1} b ON a.url = b.url) AS max_change"
    for k in range(1, PR.ITERATIONS + 1))

TOP_RANKED_PAGES_SQL = OPEN_EDGE_RANKS_SQL + """
SELECT (row_number() OVER (ORDER BY t.rank DESC, t.url))::INTEGER AS position, t.url, t.rank,
       (SELECT count(*) FROM e WHERE e.dst = t.url) AS in_links
FROM (SELECT url, rank FROM r10 ORDER BY rank DESC, url LIMIT 100) t
"""

HOST_RANK_TOTALS_SQL = OPEN_EDGE_RANKS_SQL + """
SELECT CASE WHEN position('://' IN url) > 0
            THEN lower(regexp_replace(regexp_extract(url, '://([^/?#]*)', 1), ':[^:]*$', ''))
       END AS host,
       count(*) AS pages, sum(rank) AS total_rank, max(rank) AS max_rank
FROM r10 GROUP BY 1
"""

_HOST_EDGES = f"""
SELECT DISTINCT lower(regexp_replace(regexp_extract(src, '://([^/?#]*)', 1), ':[^:]*$', '')) AS src,
       lower(regexp_replace(regexp_extract(dst, '://([^/?#]*)', 1), ':[^:]*$', '')) AS dst
FROM ({_VALID_EDGES}) v
WHERE position('://' IN src) > 0 AND position('://' IN dst) > 0
  AND lower(regexp_replace(regexp_extract(src, '://([^/?#]*)', 1), ':[^:]*$', ''))
   <> lower(regexp_replace(regexp_extract(dst, '://([^/?#]*)', 1), ':[^:]*$', ''))
"""

RANK_HOSTS_SQL = unrolled_pagerank_sql(
    _HOST_EDGES, "SELECT src AS url FROM deg UNION SELECT dst FROM e",
    "SELECT src AS url, 1.0::DOUBLE AS rank FROM deg", closed=False) + """
SELECT r10.url AS host, r10.rank, coalesce(deg.n, 0) AS out_hosts
FROM r10 LEFT JOIN deg ON deg.src = r10.url
"""

SNAPSHOT_ALL_ITERATIONS_SQL = OPEN_EDGE_RANKS_SQL + """,
adj AS (SELECT src, list_sort(list(dst)) AS links FROM e GROUP BY src)
""" + "UNION ALL\n".join(
    f"SELECT {k}::INTEGER AS iteration, r.url, r.rank, adj.links "
    f"FROM r{k} r LEFT JOIN adj ON adj.src = r.url\n" for k in range(0, PR.ITERATIONS + 1))

RANK_DAMPING_SWEEP_SQL = ",\n".join(
    unrolled_pagerank_sql(_VALID_EDGES, f"SELECT src AS url FROM {p}deg UNION SELECT dst FROM {p}e",
                          f"SELECT src AS url, 1.0::DOUBLE AS rank FROM {p}deg", closed=False, prefix=p,
                          with_keyword=p == "a_", damping=d)
    for p, d in (("a_", 0.5), ("b_", 0.7), ("c_", 0.85), ("d_", 0.95))) + "\nUNION ALL\n".join(
    f"SELECT {d}::DOUBLE AS damping, url, rank FROM {p}r10" for p, d in (("a_", 0.5), ("b_", 0.7), ("c_", 0.85), ("d_", 0.95)))

RANK_FROM_SEEDS_SQL = unrolled_pagerank_sql(
    _VALID_EDGES, "SELECT src AS url FROM deg UNION SELECT dst FROM e",
    "SELECT url, 1.0::DOUBLE AS rank FROM nodes WHERE url IN (SELECT url FROM seed)", closed=False,
    jump="(v.url IN (SELECT url FROM seed))::INTEGER",
    pre="""seed AS MATERIALIZED (SELECT DISTINCT regexp_replace(x, '^\\s+|\\s+$', '', 'g') AS url
           FROM (SELECT unnest(string_split(seeds, ',')) AS x FROM crawl_seeds))""") + """
SELECT url, rank, url IN (SELECT url FROM seed) AS is_seed FROM r10 WHERE rank > 0
"""

EXPLAIN_PAGE_RANKS_SQL = OPEN_EDGE_RANKS_SQL + """,
g AS (SELECT e.dst AS url, e.src AS referrer, 0.85::DOUBLE * count(*) * any_value(r9.rank) / any_value(deg.n) AS contribution
      FROM e JOIN r9 ON r9.url = e.src JOIN deg ON deg.src = e.src GROUP BY e.dst, e.src)
SELECT url, row_number() OVER (PARTITION BY url ORDER BY round(contribution, 9) DESC, referrer)::INT AS position, referrer, contribution, r10.rank
FROM g JOIN r10 USING (url) QUALIFY position <= 5
"""

_HITS_ROUNDS = "".join(f""",
a{k} AS MATERIALIZED (SELECT e.dst AS url, sum(h.s) AS s FROM e JOIN h{k - 1} h ON h.url = e.src GROUP BY e.dst),
g{k} AS MATERIALIZED (SELECT e.src AS url, sum(a.s) AS s FROM e JOIN a{k} a ON a.url = e.dst GROUP BY e.src),
h{k} AS MATERIALIZED (SELECT url, s / (SELECT sqrt(sum(s * s)) FROM g{k}) AS s FROM g{k})""" for k in range(1, 11))
RANK_HUBS_AND_AUTHORITIES_SQL = f"""
WITH e AS MATERIALIZED (SELECT DISTINCT src, dst FROM ({_VALID_EDGES})),
h0 AS (SELECT src AS url, 1.0::DOUBLE AS s FROM e UNION SELECT dst, 1.0::DOUBLE FROM e){_HITS_ROUNDS}
SELECT h0.url, coalesce(h10.s, 0) AS hub, coalesce(a10.s / (SELECT sqrt(sum(s * s)) FROM a10), 0) AS authority
FROM h0 LEFT JOIN h10 ON h10.url = h0.url LEFT JOIN a10 ON a10.url = h0.url
"""
