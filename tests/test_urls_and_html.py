"""URL canonical form, RFC 3986 resolution and link extraction, checked against Python's
standard library on made-up inputs."""

import os
import re
from html.parser import HTMLParser
from urllib.parse import urljoin

from pyspark.sql import functions as F

from linkrank.functions.html import anchor_texts, link_references
from linkrank.functions.urls import canonical_url, host_of, is_asset, resolve_url


def _canon(u):
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^#]*)", u, re.S)
    if not m:
        return re.sub(r"#.*", "", u, flags=re.S)
    s, a, r = m.group(1).lower(), m.group(2).lower(), m.group(3)
    if s == "http" and a.endswith(":80"):
        a = a[:-3]
    if s == "https" and a.endswith(":443"):
        a = a[:-4]
    if r == "" or r.startswith("?"):
        r = "/" + r
    return f"{s}://{a}{r}"


BASES = ["http://h.example.com/a/i.html", "HTTP://H.Example.COM:80/a/b/c?x=1#frag",
         "https://s.example.org:443", "http://h.example.com/dir/", "https://x.test/%7Ea/é/p"]
HREFS = ["b.html", "../c", "/d#top", "//o.example.org/e", "?q=1", "#top", "/èê", "",
         "mailto:a@example.com", "./", "../../../../x", "a/./b/../c", "HTTPS://Up.Example.COM",
         "g;x?y#s", "..", ".", "/./a/../b/", "javascript:void(0)", "x/..", "//h2.test:8080"]


def test_canonical_matches_python(spark):
    urls = BASES + ["http://A.B/", "http://a.b", "ftp://X.Y:21/p#f", "not a url#x",
                    "https://a.b:443?q", "http://a.b:8080/P?Q=R#F"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = {r.u: r.c for r in df.select("u", canonical_url("u").alias("c")).collect()}
    for u in urls:
        assert got[u] == _canon(u), u
    twice = df.select(canonical_url(canonical_url("u")).alias("c2"), canonical_url("u").alias("c"))
    assert all(r.c2 == r.c for r in twice.collect())


def test_resolution_matches_urljoin(spark):
    pairs = [(b, h) for b in BASES for h in HREFS]
    df = spark.createDataFrame(pairs, "b string, h string")
    got = df.select("b", "h", resolve_url(F.col("b"), F.col("h")).alias("r")).collect()
    for r in got:
        assert _canon(r.r) == _canon(urljoin(r.b, r.h)), (r.b, r.h, r.r)


def test_host_and_asset(spark):
    df = spark.createDataFrame([("HTTP://WWW.A.com:8080/x.PNG",), ("no-scheme/a.css",),
                                ("http://a/b.css?v=1",), ("http://a/b.png\r",),
                                ("http://a/b.jpeg",)], "u string")
    got = [(r.h, r.a) for r in df.select(host_of("u").alias("h"), is_asset("u").alias("a")).collect()]
    assert got == [("www.a.com", True), (None, True), ("a", False), ("a", False), ("a", False)]


class _Links(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.out = []

    def handle_starttag(self, tag, attrs):
        want = {"a": "href", "area": "href", "link": "href", "img": "src", "frame": "src",
                "iframe": "src", "embed": "src"}.get(tag)
        for k, v in attrs:
            if k == want:
                self.out.append((v or "").replace("&amp;", "&").strip())


# Made-up page bodies exercising quoting, case, comments, scripts and odd attributes.
BODIES = [
    '<A HREF="/x?a=1&amp;b=2">x</A><img src=pic.png alt=y><a href=\'single\'>s</a>',
    '<!-- <a href="/hidden">h</a> --><a href=" /spaced ">s</a><base href="http://b/">',
    '<script>var s = "<a href=\'/in-script\'>";</script><iframe SRC="//f.example/x"></iframe>',
    '<style>a{}</style><area href="#top"><link rel=x href=""><embed src=/e.swf>',
    '<a data-href="/no" href="/yes">y</a><abbr href="/not-a-link">t</abbr><!-- unclosed <a href=/z>',
    '<script>var a="<!--";</script><a href="/x">x</a>',
    '<a title="a > b" href="/x">x</a><a title="see href=/no" href="/yes">y</a><a-b href="/custom">c</a-b>',
    '<a ' + 'data-x="1" ' * 2000 + 'href="/far">' + "word " * 40_000 + "</a>",
]


def test_extraction_matches_html_parser(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "id int, html string")
    got = {r.id: sorted(set(r.refs)) for r in df.select("id", link_references("html")
                                                         .alias("refs")).collect()}
    for i, body in enumerate(BODIES):
        p = _Links()
        p.feed(body)
        p.close()
        assert got[i] == sorted(set(p.out)), body


class Anchors(HTMLParser):
    """``(href, text)`` of each link with a text, by Python's parser."""

    def __init__(self, html):
        super().__init__(convert_charrefs=False)
        self.found, self.open = [], None
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = next((v or "" for k, v in attrs if k == "href"), None)
            self.open = None if href is None else [href.strip(), ""]
            self.found += [self.open] if self.open else []

    def handle_endtag(self, tag):
        self.open = None if tag == "a" else self.open

    def handle_data(self, data):
        if self.open and self.cdata_elem is None:
            self.open[1] += data

    def handle_entityref(self, name):
        self.handle_data("&" if name == "amp" else f"&{name};")

    def handle_charref(self, name):
        self.handle_data(f"&#{name};")


def test_anchor_texts_match_a_parser(spark, data_root):
    made_up = ["<a href=x>one <b>bold</b>\n two</a> after <a href='y'>un<!-- no -->closed &amp; more<A HREF=z title='<a href=q>'>z</a>",
               "<script>var a = '<a href=s>t</a>';</script><a name=n>none</a><abbr>no</abbr><a href=p> </a>", "", "no links"]
    bodies = made_up + [r.html for r in spark.read.parquet(os.path.join(data_root, "sf0.01", "web_pages.parquet")).where("html is not null").collect()]
    table = spark.createDataFrame(list(enumerate(bodies)), "id int, html string")
    got = {r.id: [tuple(a) for a in r.found] for r in table.select("id", anchor_texts("html").alias("found")).collect()}
    for k, html in enumerate(bodies):
        assert got[k] == [(href, " ".join(text.split())) for href, text in Anchors(html).found], html[:500]
