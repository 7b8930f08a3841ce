"""Jobs on the shape of the link graph, against plain Python on small made-up graphs and the smallest tables."""

import os
import random
from urllib.parse import urldefrag, urljoin, urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F
from linkrank.plans import pages
from linkrank.session import read_table

from .conftest import rows


def graph(spark, folder, links):
    """A folder whose ``edge_lines`` hold ``links``."""
    lines = [("part-0", k, f"{a}\t{b}") for k, (a, b) in enumerate(links)]
    spark.createDataFrame(lines, "file string, line_no long, line string").repartition(3).write.parquet(f"{folder}/edge_lines.parquet")
    return str(folder)


def reached(links, start):
    """All nodes that a way leads to from ``start``."""
    to, seen, left = {}, set(start), list(start)
    for a, b in links:
        to.setdefault(a, []).append(b)
    while left:
        for b in to.get(left.pop(), []):
            if b not in seen:
                seen.add(b)
                left.append(b)
    return seen


def regions(links):
    back = [(b, a) for a, b in links]
    nodes = sorted({x for pair in links for x in pair})
    sets = {frozenset(reached(links, [n]) & reached(back, [n])) for n in nodes}
    core = min(sets, key=lambda s: (-len(s), min(s)))
    into, out, near = reached(back, core), reached(links, core), reached(links + back, core)
    return [(n, "core" if n in core else "in" if n in into else "out" if n in out else "tendril" if n in near else "island") for n in nodes]


def random_links(seed, nodes, count):
    r = random.Random(seed)
    return [(f"n{r.randrange(nodes)}", f"n{r.randrange(nodes)}") for _ in range(count)]


GRAPHS = {
    # Sparse enough for many small sets, and for nodes in every region.
    "sparse": random_links(1, 60, 75) + [("x", "y"), ("y", "z"), ("s", "s")],
    "equal cycles": [("b", "c"), ("c", "b"), ("a", "d"), ("d", "a"), ("c", "a"), ("q", "c"), ("q", "r")],
    "no cycle": [("b", "c"), ("a", "c"), ("c", "d"), ("e", "f")],
}


@pytest.fixture(scope="module")
def hub(tmp_path_factory):
    """A hub that is joined to all nodes of a random graph, a dense corner, a node with only a self-link; repeats."""
    links = random_links(7, 70, 260) + [("hub", f"n{k}") for k in range(70)] + [(f"n{k}", f"n{j}") for k in range(9) for j in range(k)]
    return tmp_path_factory.mktemp("hub") / "tables", [*links, ("own", "own"), *links[:20]]


def around(links):
    near = {x: set() for pair in links for x in pair}
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def canonical(url):
    p = urlsplit(urldefrag(url)[0])
    host, port = p.netloc.lower(), {"http": ":80", "https": ":443"}.get(p.scheme)
    host = host[:-len(port)] if port and host.endswith(port) else host
    return f"{p.scheme}://{host}{p.path or '/'}{'?' + p.query if p.query else ''}"


def walked(stored, located):
    """The end of every stored url's redirects, one step at a time."""
    newest = {}
    for page_id, url, at, status in stored:
        newest[canonical(url)] = max(newest.get(canonical(url), (at, -1)), (at, page_id, url, status))
    out = []
    for start in newest:
        at, seen = start, []
        while True:
            if at in seen:
                out.append((start, "loop", None, None, None))
                break
            seen.append(at)
            row = newest.get(at)
            moved = bool(row) and row[3] in (301, 302, 303, 307, 308)
            target = urljoin(row[2], located[row[1]].strip()) if moved and row[1] in located else ""
            if not target.lower().startswith(("http://", "https://")):
                out.append((start, "not_stored" if not row else "no_location" if moved else "stored", at, len(seen) - 1, row and row[3]))
                break
            at = canonical(target)
    return sorted(out)


def test_redirects_match_a_walk(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.1")
    stored = [tuple(r) for r in read_table(spark, folder, "web_pages").select("page_id", "url", "fetched_at", "status").collect()]
    located = dict(map(tuple, read_table(spark, folder, "redirects").collect()))
    got = rows(pages.resolve_redirects(spark, folder, str(tmp_path / "links")))
    assert got == walked(stored, located)
    ends = {r[0]: r[2] for r in got if r[2]}
    links = spark.read.parquet(str(tmp_path / "links"))
    assert links.count() == links.distinct().count() and not any(ends.get(r.dst, r.dst) != r.dst for r in links.collect())


def test_long_chains_and_loops_of_redirects(spark, tmp_path):
    url = lambda k: f"http://a.test/{k}"
    to = {k: k + 1 for k in range(40)} | {50: 51, 51: 52, 52: 50, 60: 50, 70: 70}  # a chain, a loop, a way into it, a self-redirect
    pages_table = [(k, url(k), 301 if k in to else 200, None, None) for k in [*to, 40]]
    (spark.createDataFrame(pages_table, "page_id long, url string, status int, content_type string, html string")
     .withColumn("fetched_at", F.timestamp_seconds(F.col("page_id"))).write.parquet(f"{tmp_path}/web_pages.parquet"))
    spark.createDataFrame([(k, url(v)) for k, v in to.items()], "page_id long, location string").write.parquet(f"{tmp_path}/redirects.parquet")
    got = {r.url: tuple(r)[1:] for r in pages.resolve_redirects(spark, str(tmp_path)).collect()}
    assert all(got[url(k)] == ("stored", url(40), 40 - k, 200) for k in range(41))
    assert all(got[url(k)] == ("loop", None, None, None) for k in (50, 51, 52, 60, 70))


def exact_ranks(records):
    """The solution of the rank equation for ``records`` ``(url, links)``."""
    links = {}
    for url, targets in records:
        links.setdefault(url, set()).update(targets)
    nodes = sorted(set(links).union(*links.values()))
    at = {n: k for k, n in enumerate(nodes)}
    a = np.eye(len(nodes))
    for u, targets in links.items():
        for v in targets:
            a[at[v], at[u]] -= 0.85 / len(targets)
    return dict(zip(nodes, np.linalg.solve(a, np.full(len(nodes), 0.15))))


def modularity(links, group):
    """Of a grouping of hosts; ``links`` are pairs of hosts."""
    total, ends = len(links), {}
    for a, b in links:
        for x in (a, b):
            ends[group[x]] = ends.get(group[x], 0) + 1
    return sum(group[a] == group[b] for a, b in links) / total - sum((n / (2 * total)) ** 2 for n in ends.values())
