"""Jobs over stored fetched pages (``web_pages``): selection, canonical urls, current
state per url, link extraction and resolution, robots checks and broken links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.html import anchor_texts
from linkrank.functions.urls import canonical_url, host_of, is_http_url, resolve_url, url_path
from linkrank.operators import pages as P
from linkrank.operators.redirects import follow_redirects
from linkrank.operators.robots import robots_decisions
from linkrank.session import read_table, scratch_path
from linkrank.streaming.state import upsert_newer


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "web_pages")


def html_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Successful HTML fetches ``(page_id, url, fetched_at)``, the pages a crawl records."""
    return P.html_pages(_pages(spark, folder)).select("page_id", "url", "fetched_at")


def canonical_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every fetch with its canonical url and whether canonicalisation changed it."""
    pages = _pages(spark, folder)
    c = canonical_url("url")
    return pages.select("page_id", c.alias("curl"), (c != F.col("url")).alias("changed")) \
        .withColumnRenamed("curl", "url")


def latest_fetch_per_url(spark: SparkSession, folder: str,
                         state_dir: str | None = None) -> DataFrame:
    """The newest fetch of every canonical url, with the number of fetches.

    The result is merged into the page-state table kept in ``state_dir`` (Parquet, keyed by url): a
    stored row is replaced only by a newer fetch.
    """
    state_dir = state_dir or scratch_path(spark, "page-state")
    latest = P.latest_fetches(_pages(spark, folder)).checkpoint(eager=True)
    upsert_newer(spark, latest, state_dir, key="url", order=["fetched_at", "page_id"])
    return latest


def fetch_status_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Fetches and distinct canonical pages per host and HTTP status."""
    pages = _pages(spark, folder)
    return (pages.groupBy(host_of("url").alias("host"), "status")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_distinct(canonical_url("url")).alias("pages")))


def extract_page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw link references ``(page_id, href)`` of every stored body."""
    return P.page_references(_pages(spark, folder)).select("page_id", "href")


def resolve_page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute canonical links ``(page_id, src, dst)`` of every stored body."""
    return P.resolved_links(_pages(spark, folder))


def link_graph(pages: DataFrame) -> DataFrame:
    """``(url, rank, links)``: one record per canonical HTML page with rank 1.0 and the sorted
    distinct union of the resolved links of all its fetches."""
    html = P.html_pages(pages)
    pairs = P.resolved_links(html).select(F.col("src").alias("url"), F.col("dst").alias("link")) \
        .distinct()
    urls = html.select(canonical_url("url").alias("url")).distinct()
    lists = pairs.groupBy("url").agg(F.sort_array(F.collect_list("link")).alias("links"))
    return urls.join(lists, "url", "left").select(
        "url", F.lit(1.0).alias("rank"),
        F.coalesce("links", F.array().cast("array<string>")).alias("links"))


def link_graph_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Initial ranking records of the stored HTML pages."""
    return link_graph(_pages(spark, folder))


def robots_blocked_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fetches whose canonical url the host's rules disallow."""
    pages = _pages(spark, folder).select("page_id", canonical_url("url").alias("url"))
    urls = pages.select("page_id", "url", host_of("url").alias("host"), url_path("url").alias("path"))
    decided = robots_decisions(urls, read_table(spark, folder, "robots_rules"), key="page_id")
    return decided.where(~F.col("allowed")).select("page_id", "url", "prefix")


def broken_link_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links of stored HTML pages to pages never fetched, or whose latest fetch failed.

    Columns: ``page_id, src, dst, reason ('never_fetched' | 'failed'), status`` (the status
    of the target's latest fetch; NULL when never fetched).  A fetch failed when its status
    is 400 or above.
    """
    pages = _pages(spark, folder)
    links = P.resolved_links(P.html_pages(pages))
    latest = P.latest_fetches(pages).select(F.col("url").alias("dst"), "status")
    joined = links.join(latest, "dst", "left")
    return (joined.where(F.col("status").isNull() | (F.col("status") >= 400))
            .select("page_id", "src", "dst",
                    F.when(F.col("status").isNull(), F.lit("never_fetched"))
                    .otherwise(F.lit("failed")).alias("reason"), "status"))


def resolve_redirects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Where the redirects (table ``redirects``) of every stored canonical url lead, by its newest fetch.

    ``outcome``: ``stored``; ``not_stored`` if no fetch of ``final_url`` is stored; ``no_location`` if it is redirected, but not to an
    http or https url; ``loop`` if the redirects never end.  ``status`` is that of ``final_url``'s newest fetch.  The distinct links of the stored pages are
    written to ``out_dir`` as Parquet ``(src, dst)``, each target replaced by its final url; targets in loops stay.
    """
    out_dir = out_dir or scratch_path(spark, "redirected-links")
    pages = _pages(spark, folder)
    located = read_table(spark, folder, "redirects").select("page_id", "location")
    newest = pages.groupBy(canonical_url("url").alias("url")).agg(
        F.max_by(F.struct("page_id", "status", F.col("url").alias("base")), F.struct("fetched_at", "page_id")).alias("p"))
    target = canonical_url(resolve_url("base", F.trim("location")))
    stored = (newest.select("url", "p.*").join(located, "page_id", "left")
              .select("url", "status", F.col("status").isin(301, 302, 303, 307, 308).alias("moved"), target.alias("target"))
              .select("url", "status", "moved", F.when(F.col("moved") & is_http_url("target"), F.col("target")).alias("next")).checkpoint())
    ends = follow_redirects(stored.where("next is not null").select("url", "next")).withColumn("redirected", F.lit(True)).checkpoint()
    last = stored.select(F.col("url").alias("final_url"), F.col("status").alias("final_status"), F.col("moved").alias("final_moved"))
    found = (stored.select("url").join(ends, "url", "left")
             .withColumn("final_url", F.when(F.col("redirected"), F.col("final_url")).otherwise(F.col("url"))).join(last, "final_url", "left"))
    outcome = (F.when(F.col("final_url").isNull(), "loop").when(F.col("final_status").isNull(), "not_stored")
               .when(F.col("final_moved"), "no_location").otherwise("stored"))
    links = P.resolved_links(pages).select("src", "dst").distinct().join(ends.select(F.col("url").alias("dst"), "final_url"), "dst", "left")
    links.select("src", F.coalesce("final_url", "dst").alias("dst")).distinct().write.parquet(out_dir)
    return found.select("url", outcome.alias("outcome"), "final_url",
                        F.when(F.col("final_url").isNotNull(), F.coalesce("hops", F.lit(0))).alias("hops"), F.col("final_status").alias("status"))


def index_anchor_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What pages call each other: for every url and text of a link to it, the number of distinct pages with such a link."""
    anchors = (_pages(spark, folder).where("html is not null")
               .select("url", canonical_url("url").alias("page"), F.explode(anchor_texts("html")).alias("a")).where("a.text <> ''")
               .select("page", "a.text", resolve_url(F.col("url"), F.col("a.href")).alias("target")))
    return (anchors.select("page", "text", canonical_url("target").alias("url")).where(is_http_url("url"))
            .groupBy("url", "text").agg(F.count_distinct("page").alias("pages")))


# Reference SQL (DuckDB) used by the tests.  ``_CANONICAL_PAGES`` adds ``curl``, the canonical
# form of ``url``, to every row of ``web_pages``.
_URL_PARTS = "'^([A-Za-z][A-Za-z0-9+.\\-]*)://([^/?#]*)([^#]*)'"
_CANONICAL_PAGES = f"""
SELECT *, CASE WHEN regexp_matches(url, {_URL_PARTS})
  THEN s || '://' ||
       CASE WHEN s = 'http' AND ends_with(a, ':80') THEN a[:-4]
            WHEN s = 'https' AND ends_with(a, ':443') THEN a[:-5] ELSE a END ||
       CASE WHEN r = '' OR starts_with(r, '?') THEN '/' || r ELSE r END
  ELSE regexp_replace(url, '#.*$', '') END AS curl
FROM (SELECT *, lower(regexp_extract(url, {_URL_PARTS}, 1)) AS s,
             lower(regexp_extract(url, {_URL_PARTS}, 2)) AS a,
             regexp_extract(url, {_URL_PARTS}, 3) AS r
      FROM web_pages)
"""

_HOST = "lower(regexp_replace(regexp_extract(url, '://([^/?#]*)', 1), ':[^:]*$', ''))"

HTML_PAGES_SQL = """
SELECT page_id, url, fetched_at FROM web_pages
WHERE status = 200 AND html IS NOT NULL
  AND (content_type IS NULL OR starts_with(lower(trim(content_type)), 'text/html')
       OR starts_with(lower(trim(content_type)), 'application/xhtml+xml'))
"""

CANONICAL_PAGE_URLS_SQL = f"""
SELECT page_id, curl AS url, curl <> url AS changed FROM ({_CANONICAL_PAGES})
"""

LATEST_FETCH_PER_URL_SQL = f"""
SELECT curl AS url, arg_max(page_id, (fetched_at, page_id)) AS page_id,
       max(fetched_at) AS fetched_at, arg_max(status, (fetched_at, page_id)) AS status,
       count(*) AS fetches
FROM ({_CANONICAL_PAGES}) GROUP BY curl
"""

FETCH_STATUS_BY_HOST_SQL = f"""
SELECT CASE WHEN position('://' IN url) > 0 THEN {_HOST} END AS host, status,
       count(*) AS fetches, count(DISTINCT curl) AS pages
FROM ({_CANONICAL_PAGES}) GROUP BY 1, 2
"""

ROBOTS_BLOCKED_PAGES_SQL = f"""
WITH p AS (SELECT page_id, curl AS url, lower(regexp_extract(curl, '://([^/?#]*)', 1)) AS host,
                  regexp_extract(curl, '^[^:/?#]+://[^/?#]*(.*)$', 1) AS path
           FROM ({_CANONICAL_PAGES})),
r AS (SELECT DISTINCT lower(host) AS host, prefix, allow FROM robots_rules),
m AS (SELECT p.page_id, arg_max(r.allow, (length(r.prefix), r.allow)) AS allow,
             arg_max(r.prefix, (length(r.prefix), r.allow)) AS prefix
      FROM p JOIN r ON r.host = p.host AND starts_with(p.path, r.prefix) GROUP BY p.page_id)
SELECT p.page_id, p.url, m.prefix FROM p JOIN m ON m.page_id = p.page_id WHERE NOT m.allow
"""
