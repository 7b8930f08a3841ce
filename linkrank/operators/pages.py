"""Stored fetched pages: HTML selection, canonical urls, current state, and their links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.html import link_references
from linkrank.functions.urls import canonical_url, is_http_url, resolve_url


def is_html_page(status="status", html="html", content_type="content_type"):
    """A successful HTML response: status 200, a body, and an HTML content type or none."""
    ct = F.lower(F.regexp_replace(F.col(content_type), r"^\s+|\s+\z", ""))
    html_type = ct.startswith("text/html") | ct.startswith("application/xhtml+xml")
    return ((F.col(status) == 200) & F.col(html).isNotNull()
            & (F.col(content_type).isNull() | F.coalesce(html_type, F.lit(False))))


def html_pages(pages: DataFrame) -> DataFrame:
    """Rows of successful HTML responses."""
    return pages.where(is_html_page())


def latest_fetches(pages: DataFrame) -> DataFrame:
    """One row per canonical url: the newest fetch (ties: greatest page_id) and the count.

    ``max_by`` aggregates partially before the shuffle, so a page fetched very often still
    costs one partial row per task.
    """
    return (pages.withColumn("_curl", canonical_url("url"))
            .groupBy(F.col("_curl").alias("url"))
            .agg(F.max_by(F.struct("page_id", "fetched_at", "status"),
                          F.struct("fetched_at", "page_id")).alias("_l"),
                 F.count(F.lit(1)).alias("fetches"))
            .select("url", F.col("_l.page_id").alias("page_id"),
                    F.col("_l.fetched_at").alias("fetched_at"),
                    F.col("_l.status").alias("status"), "fetches"))


def page_references(pages: DataFrame) -> DataFrame:
    """``(page_id, url, href)``: distinct raw link references of every page with a body."""
    return (pages.where(F.col("html").isNotNull())
            .select("page_id", "url", F.explode(link_references("html")).alias("href"))
            .distinct())


def resolved_links(pages: DataFrame) -> DataFrame:
    """``(page_id, src, dst)``: each page's references made absolute and canonical.

    Only http and https results are kept; the page url gets the same canonical form.
    """
    refs = page_references(pages)
    # Staged projections: the resolved text is computed once, then canonicalised; inlining
    # it into the canonical form would evaluate the resolution once per use.
    resolved = refs.select("page_id", canonical_url("url").alias("src"),
                           resolve_url(F.col("url"), F.col("href")).alias("_abs"))
    # The http test runs inside the generator so the optimizer cannot push it below the
    # projection, which would evaluate the whole resolution a second time.
    kept = F.filter(F.array(canonical_url("_abs")), is_http_url)
    return resolved.select("page_id", "src", F.explode(kept).alias("dst")).distinct()
