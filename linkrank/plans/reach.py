"""Crawl requests: seeds, reachability within depth and page budgets, robots decisions, and
the crawl over the stored page corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import encode_id
from linkrank.functions.urls import canonical_url, host_of, is_asset, url_path
from linkrank.operators import pagerank as PR
from linkrank.operators import pages as P
from linkrank.operators.reach import reach
from linkrank.operators.robots import robots_decisions
from linkrank.session import checkpoint_root, read_table, scratch_path
from linkrank.sources.dialects import COMMA_DELIMITERS
from linkrank.sources.edges import edges_of

DEFAULT_MAX_DEPTH = 10
DEFAULT_MAX_PAGES = 5000


def _trimmed_seeds(requests: DataFrame) -> DataFrame:
    items = F.explode(F.split("seeds", ","))
    return (requests.select("crawl_id", items.alias("seed"),
                            F.coalesce("max_depth", F.lit(DEFAULT_MAX_DEPTH)).alias("max_depth"),
                            F.coalesce("max_pages", F.lit(DEFAULT_MAX_PAGES)).alias("max_pages"))
            .withColumn("seed", F.regexp_replace("seed", r"^\s+|\s+\z", ""))
            .where(F.col("seed") != ""))


def exact_seeds(requests: DataFrame) -> DataFrame:
    """``(crawl_id, seed, max_depth, max_pages)``: trimmed, non-empty, distinct seed texts."""
    return _trimmed_seeds(requests).dropDuplicates(["crawl_id", "seed"])


def canonical_seeds(requests: DataFrame) -> DataFrame:
    """Seeds in canonical form, only absolute http and https URLs, distinct per request."""
    return (_trimmed_seeds(requests)
            .withColumn("seed", canonical_url("seed"))
            .where(F.col("seed").rlike(r"^https?://[^/?#]+"))
            .dropDuplicates(["crawl_id", "seed"]))


def normalize_crawl_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """One canonical seed per row with depth and page limits filled in."""
    return canonical_seeds(read_table(spark, folder, "crawl_seeds")).select(
        "crawl_id", "seed", F.col("max_depth").cast("int"), F.col("max_pages").cast("int"))


def seed_reachability_on_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Pages within each request's depth limit and page budget from each of its seeds, over
    the edge list: ``(crawl_id, seed, url, depth)``."""
    seeds = exact_seeds(read_table(spark, folder, "crawl_seeds"))
    edges = edges_of(read_table(spark, folder, "edge_lines"))
    return reach(seeds, edges).select("crawl_id", "seed", "url",
                                      F.col("depth").cast("int").alias("depth"))


def seed_reach_depth_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many kept pages each seed reaches at each depth."""
    visits = seed_reachability_on_edges(spark, folder)
    return visits.groupBy("crawl_id", "seed", "depth").agg(F.count(F.lit(1)).alias("pages"))


def robots_allowed_targets(spark: SparkSession, folder: str) -> DataFrame:
    """For every http(s) link target of the edge list: host, allowed, deciding prefix."""
    targets = (edges_of(read_table(spark, folder, "edge_lines")).select(F.col("dst").alias("url"))
               .where(F.lower("url").rlike(r"^https?://")).distinct())
    urls = targets.select("url", host_of("url").alias("host"), url_path("url").alias("path"))
    decided = robots_decisions(urls, read_table(spark, folder, "robots_rules"))
    return decided.select("url", "host", "allowed", "prefix")


def corpus_graph(pages: DataFrame, rules: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The crawlable view of a stored corpus.

    Returns ``(edges, visitable, html_links)``: links ``(src, dst)`` from the latest HTML fetch
    of each canonical page; ``visitable`` urls ``(url, is_html)``: stored pages the robots rules
    allow; and each HTML page's distinct links ``(url, links)`` for its crawl record.
    """
    checkpoint_root(pages.sparkSession)
    latest = P.latest_fetches(pages).select("url", "page_id")
    current = pages.join(latest.select("page_id"), "page_id", "left_semi")
    html = P.html_pages(current)
    # Link extraction parses every stored body; several passes follow.
    links = P.resolved_links(html).select("src", "dst").distinct().checkpoint(eager=True)
    stored = latest.join(html.select("page_id", F.lit(True).alias("is_html")), "page_id", "left") \
        .select("url", F.coalesce("is_html", F.lit(False)).alias("is_html"))
    urls = stored.select("url", "is_html", host_of("url").alias("host"), url_path("url").alias("path"))
    visitable = robots_decisions(urls, rules).where(F.col("allowed")).select("url", "is_html")
    lists = links.groupBy(F.col("src").alias("url")).agg(F.sort_array(F.collect_list("dst"))
                                                         .alias("links"))
    return links, visitable.checkpoint(eager=True), lists


def reachable_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pages each request's seeds reach within depth and budget.

    Seeds are canonicalised; a url is visited only if it is a stored page that the robots
    rules allow; urls ending in an asset extension are never followed to, though a seed is
    exempt.  Non-HTML pages count against the budget but yield no links.
    Columns: ``crawl_id, seed, url, depth, is_html``.
    """
    corpus = corpus_graph(read_table(spark, folder, "web_pages"),
                          read_table(spark, folder, "robots_rules"))
    return visits_of(read_table(spark, folder, "crawl_seeds"), corpus)


def visits_of(requests: DataFrame, corpus: tuple[DataFrame, DataFrame, DataFrame]) -> DataFrame:
    """Reachability of the canonical seeds of ``requests`` over a prepared corpus graph."""
    edges, visitable, _ = corpus
    seeds = canonical_seeds(requests)
    edges = edges.where(~is_asset("dst"))
    visits = reach(seeds, edges, allowed=visitable.select("url"))
    return visits.join(visitable, "url").select("crawl_id", "seed", "url",
                                                F.col("depth").cast("int"), "is_html")


def crawl_stored_corpus(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Crawl records for every visited HTML page: ``url<TAB>1.0<TAB>link,link,``.

    Ids that hold a delimiter are percent-encoded in the line.
    Columns: ``crawl_id, seed, url, depth, line``.  The lines are appended to the crawl-record
    text folder ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "crawl-records")
    corpus = corpus_graph(read_table(spark, folder, "web_pages"),
                          read_table(spark, folder, "robots_rules"))
    lists = corpus[2]
    visits = visits_of(read_table(spark, folder, "crawl_seeds"), corpus).where(F.col("is_html"))
    links = F.coalesce(F.col("links"), F.array().cast("array<string>"))
    encoded = lambda c: encode_id(c, COMMA_DELIMITERS)
    line = F.concat(encoded(F.col("url")), F.lit("\t1.0\t"),
                    F.array_join(F.transform(links, lambda x: F.concat(encoded(x), F.lit(","))), ""))
    out = visits.join(lists, "url", "left").select("crawl_id", "seed", "url", "depth",
                                                   line.alias("line")).checkpoint(eager=True)
    out.select(F.col("line").alias("value")).write.mode("append").text(out_dir)
    return out


def rank_crawled_pages(spark: SparkSession, folder: str, from_seeds: bool = True) -> DataFrame:
    """The crawl-then-rank workflow: the link graph of the stored HTML pages, limited to the
    pages reachable from the requests' seeds when ``from_seeds``, ranked with ten
    open-variant iterations.  Columns: ``url, rank, out_degree``."""
    checkpoint_root(spark)
    pages = read_table(spark, folder, "web_pages")
    if not from_seeds:
        edges = P.resolved_links(P.html_pages(pages)).select("src", "dst").distinct()
        recorded = P.html_pages(pages).select(canonical_url("url").alias("src")).distinct()
    else:
        corpus = corpus_graph(pages, read_table(spark, folder, "robots_rules"))
        visited = visits_of(read_table(spark, folder, "crawl_seeds"), corpus) \
            .where(F.col("is_html")).select(F.col("url").alias("src")).distinct()
        edges, recorded = corpus[0].join(visited, "src", "left_semi"), visited
    edges = edges.checkpoint(eager=True)
    # A recorded page is a node even without a link in or out.
    nodes = (PR.open_nodes_from_edges(edges)
             .unionByName(recorded.select(F.col("src").alias("url"), F.lit(0).cast("long").alias("out_degree")))
             .groupBy("url").agg(F.max("out_degree").alias("out_degree")))
    graph = PR.prepare_graph(edges, nodes, closed=False)
    try:
        return PR.iterate(graph, PR.initial_ranks(graph.nodes)).select("url", "rank", "out_degree")
    finally:
        graph.release()
