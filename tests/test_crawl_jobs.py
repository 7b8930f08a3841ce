"""Crawl jobs on a small made-up site, with the expected rows written by hand."""

import datetime as dt

import pytest

from linkrank.plans import pages, reach
from linkrank.sources.textfiles import read_lines

A, B, C, D, E, LOST = (f"http://a.test/{p}" for p in ("", "b", "c", "private/d", "alone", "lost"))
DAY = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Made-up pages: A links to B, D and a picture; B to A, C and a page never stored; C failed; E stands alone."""
    folder = str(tmp_path_factory.mktemp("site"))
    link = lambda *urls: "".join(f'<a href="{u}">x</a>' for u in urls)
    rows = [(1, "HTTP://A.test:80/#top", DAY, 200, "text/html", link("/b", "/private/d", "/x.png")),
            (2, B, DAY, 200, None, link("/", "c", "lost", "c")),
            (3, C, DAY, 200, "text/html", link("/")),
            (4, C, DAY + dt.timedelta(1), 404, "text/html", "gone"),
            (5, D, DAY, 200, "text/html", link("/")),
            (6, E, DAY, 200, "text/html", "no links"),
            (7, None, None, None, None, None)]
    save = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    save(rows, "page_id long, url string, fetched_at timestamp, status int, content_type string, html string", "web_pages")
    save([(1, f" {A} , http://A.test,{A}#x,", None, None), (2, f"{A},{E}", 1, 2), (3, "mailto:x@a.test", 1, 1), (4, None, 1, 1)],
         "crawl_id long, seeds string, max_depth int, max_pages int", "crawl_seeds")
    save([("A.test", "/private", False), ("a.test", "/private/open", True), ("a.test", "/private", False)],
         "host string, prefix string, allow boolean", "robots_rules")
    save([("f", i, line) for i, line in enumerate(
        [f"{A}\t{B}", f"{B}\t{D}", f"{B}\thttp://a.test/private/open/1", f"{A}\t{B}", "mailto:x\tmailto:y", "bad"])],
        "file string, line_no long, line string", "edge_lines")
    save([(DAY, DAY, "w", f"{u}\t1.0\t") for u in (A, B, B, "http://other.test:80/")],
         "recorded_at timestamp, fetched_at timestamp, worker string, line string", "crawl_log")
    return folder


def _set(df, *columns):
    found = [tuple(r) for r in df.select(*columns).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_seeds_are_canonical_and_distinct(spark, site):
    assert _set(reach.normalize_crawl_seeds(spark, site), "crawl_id", "seed", "max_depth", "max_pages") == {
        (1, A, 10, 5000), (2, A, 1, 2), (2, E, 1, 2)}


def test_longest_robots_rule_decides(spark, site):
    assert _set(reach.robots_allowed_targets(spark, site), "url", "allowed", "prefix") == {
        (B, True, None), (D, False, "/private"), ("http://a.test/private/open/1", True, "/private/open")}


def test_depth_histogram(spark, site):
    got = _set(reach.seed_reach_depth_histogram(spark, site).where("crawl_id = 2"), "seed", "depth", "pages")
    assert got == {(A, 0, 1), (A, 1, 1), (E, 0, 1)}


def test_reach_over_stored_pages(spark, site):
    assert _set(reach.reachable_pages(spark, site), "crawl_id", "seed", "url", "depth", "is_html") == {
        (1, A, A, 0, True), (1, A, B, 1, True), (1, A, C, 2, False),
        (2, A, A, 0, True), (2, A, B, 1, True), (2, E, E, 0, True)}


def test_crawl_records(spark, site, scratch):
    lines = {A: f"{A}\t1.0\t{B},{D},http://a.test/x.png,", B: f"{B}\t1.0\t{A},{C},{LOST},", E: f"{E}\t1.0\t"}
    got = reach.crawl_stored_corpus(spark, site, f"{scratch}/records")
    assert _set(got, "crawl_id", "url", "line") == {(c, u, lines[u]) for c, u in ((1, A), (1, B), (2, A), (2, B), (2, E))}
    assert {r.line for r in read_lines(spark, f"{scratch}/records").collect()} == set(lines.values())


def test_crawled_pages_are_ranked_even_without_links(spark, site):
    got = {r.url: (r.rank, r.out_degree) for r in reach.rank_crawled_pages(spark, site).collect()}
    assert got.keys() == {A, B, C, D, E, LOST, "http://a.test/x.png"}
    assert got[E] == (0.15, 0) and got[A][1] == got[B][1] == 3
    assert got[C][0] == got[LOST][0] and got[D][0] == got[B][0]


def test_link_graph_has_a_record_for_every_page(spark, site):
    got = {r.url: (r.rank, r.links) for r in pages.link_graph_from_pages(spark, site).collect()}
    assert got == {A: (1.0, [B, D, "http://a.test/x.png"]), B: (1.0, [A, C, LOST]), C: (1.0, [A]), D: (1.0, [A]), E: (1.0, [])}


def test_broken_links(spark, site):
    assert _set(pages.broken_link_report(spark, site), "page_id", "dst", "reason", "status") == {
        (1, "http://a.test/x.png", "never_fetched", None), (2, C, "failed", 404), (2, LOST, "never_fetched", None)}
