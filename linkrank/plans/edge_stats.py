"""Reading, validating and profiling the tab-separated edge list.

All jobs read the ``edge_lines`` table ``(file, line_no, line)`` from the given folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import text as T
from linkrank.functions.urls import host_of, is_asset
from linkrank.operators import degrees as D
from linkrank.operators import sketches as K
from linkrank.session import read_table, scratch_path
from linkrank.sources import edges as E


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "edge_lines")


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return E.edges_of(_lines(spark, folder))


def parse_edge_lines(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Typed ``(file, line_no, src, dst)`` for every valid line, repeats and self-links kept.

    ``strict=True`` fails the job on a malformed line instead of dropping it.
    """
    return E.parse_edge_lines(_lines(spark, folder), strict=strict)


def quarantine_malformed_edge_lines(spark: SparkSession, folder: str,
                                    out_dir: str | None = None) -> DataFrame:
    """Every line that cannot be read as a link: ``(file, line_no, line, reason)``.

    The quarantined lines are written to ``out_dir`` as Parquet, a separate folder from the valid
    links that continue to the ranking.
    """
    out_dir = out_dir or scratch_path(spark, "quarantine")
    E.quarantine_edge_lines(_lines(spark, folder)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def edge_list_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row quality and shape report of the edge list."""
    lines = _lines(spark, folder)
    parts = T.fields_limited("line", 3)
    tagged = lines.select(F.get(parts, 0).alias("src"), F.get(parts, 1).alias("dst"),
                          E.malformed_reason("line").alias("reason"),
                          F.get(parts, 2).isNotNull().alias("extra"))
    return D.edge_list_profile(tagged)


def out_degree_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Out-degree (repeats and self-links counted), distinct targets and self-links per source."""
    return D.out_degrees(_edges(spark, folder))


def in_degree_per_target(spark: SparkSession, folder: str) -> DataFrame:
    """In-links (occurrences) and distinct referring sources per target."""
    return D.in_degrees(_edges(spark, folder))


def out_degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many sources have each out-degree, and the links they hold."""
    return D.out_degree_histogram(_edges(spark, folder))


def edge_multiplicity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct links with their number of occurrences."""
    return D.edge_multiplicity(_edges(spark, folder))


def target_only_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Targets never seen as a source, with their in-link counts."""
    return D.target_only_nodes(_edges(spark, folder))


def sources_without_inlinks(spark: SparkSession, folder: str) -> DataFrame:
    """Sources that no link points to, with their out-degree."""
    return D.sources_without_inlinks(_edges(spark, folder))


def reciprocal_links(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different pages that link to each other."""
    return D.reciprocal_links(_edges(spark, folder))


def host_link_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Host-to-host link and distinct-pair counts."""
    return D.host_link_matrix(_edges(spark, folder))


def flag_asset_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct target with whether the crawler would skip it as an asset."""
    targets = _edges(spark, folder).select(F.col("dst").alias("url")).distinct()
    return targets.select("url", is_asset("url").alias("is_asset"))


def approx_top_linked_targets(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` most-linked targets with their in-link counts."""
    edges = _edges(spark, folder).select(F.col("dst").alias("url"))
    return K.top_counts(edges, "url", k, "approx_in_links")


def approx_distinct_referrers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct referring pages per target host."""
    edges = _edges(spark, folder).select("src", host_of("dst").alias("host")) \
        .where(F.col("host").isNotNull())
    return K.approx_distinct_per_key(edges, "host", "src", "approx_referrers")


def approx_out_degree_quantiles(spark: SparkSession, folder: str,
                                quantiles=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Out-degree at the median and upper quantiles of the sources."""
    degrees = _edges(spark, folder).groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return K.approx_quantiles(degrees, "out_degree", list(quantiles), "out_degree")


# Reference SQL (DuckDB dialect) over the ``edge_lines`` table, used by the tests to check
# the jobs above.  ``VALID_EDGES_SQL`` is the shared reading rule: a TAB and non-empty
# first and second fields, ids kept exactly.
VALID_EDGES_SQL = """
SELECT split_part(line, chr(9), 1) AS src, split_part(line, chr(9), 2) AS dst
FROM edge_lines
WHERE position(chr(9) IN line) > 0
  AND split_part(line, chr(9), 1) <> '' AND split_part(line, chr(9), 2) <> ''
"""

HOST_SQL = ("lower(regexp_replace(regexp_extract({u}, '://([^/?#]*)', 1), ':[^:]*$', ''))")

PARSE_EDGE_LINES_SQL = """
SELECT file, line_no, split_part(line, chr(9), 1) AS src, split_part(line, chr(9), 2) AS dst
FROM edge_lines
WHERE position(chr(9) IN line) > 0
  AND split_part(line, chr(9), 1) <> '' AND split_part(line, chr(9), 2) <> ''
"""

QUARANTINE_MALFORMED_EDGE_LINES_SQL = """
SELECT file, line_no, line,
       CASE WHEN position(chr(9) IN line) = 0 THEN 'no_tab'
            WHEN split_part(line, chr(9), 1) = '' THEN 'empty_src'
            ELSE 'empty_dst' END AS reason
FROM edge_lines
WHERE position(chr(9) IN line) = 0
   OR split_part(line, chr(9), 1) = '' OR split_part(line, chr(9), 2) = ''
"""

EDGE_LIST_PROFILE_SQL = f"""
WITH t AS (
  SELECT line, (position(chr(9) IN line) > 0 AND split_part(line, chr(9), 1) <> ''
                AND split_part(line, chr(9), 2) <> '') AS ok,
         split_part(line, chr(9), 1) AS src, split_part(line, chr(9), 2) AS dst,
         length(line) - length(replace(line, chr(9), '')) >= 2 AS extra
  FROM edge_lines),
e AS ({VALID_EDGES_SQL})
SELECT (SELECT count(*) FROM t) AS lines,
       (SELECT count(*) FROM t WHERE NOT ok) AS malformed,
       (SELECT count(*) FROM t WHERE ok AND extra) AS extra_fields,
       (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e)) AS distinct_edges,
       (SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e))
         AS repeated_edges,
       (SELECT count(*) FROM e WHERE src = dst) AS self_links,
       (SELECT count(DISTINCT src) FROM e) AS sources,
       (SELECT count(DISTINCT dst) FROM e) AS targets,
       (SELECT count(*) FROM (SELECT DISTINCT dst FROM e WHERE dst NOT IN (SELECT src FROM e)))
         AS target_only,
       (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e)) AS nodes
"""

OUT_DEGREE_PER_SOURCE_SQL = f"""
WITH e AS ({VALID_EDGES_SQL})
SELECT src AS url, count(*) AS out_degree, count(DISTINCT dst) AS distinct_targets,
       count(*) FILTER (WHERE src = dst) AS self_links
FROM e GROUP BY src
"""

IN_DEGREE_PER_TARGET_SQL = f"""
WITH e AS ({VALID_EDGES_SQL})
SELECT dst AS url, count(*) AS in_links, count(DISTINCT src) AS distinct_sources
FROM e GROUP BY dst
"""

OUT_DEGREE_HISTOGRAM_SQL = f"""
WITH e AS ({VALID_EDGES_SQL}),
d AS (SELECT src, count(*) AS out_degree FROM e GROUP BY src)
SELECT out_degree, count(*) AS sources, out_degree * count(*) AS links
FROM d GROUP BY out_degree
"""

EDGE_MULTIPLICITY_SQL = f"""
WITH e AS ({VALID_EDGES_SQL})
SELECT src, dst, count(*) AS occurrences, src = dst AS self_link FROM e GROUP BY src, dst
"""

TARGET_ONLY_NODES_SQL = f"""
WITH e AS ({VALID_EDGES_SQL})
SELECT dst AS url, count(*) AS in_links, count(DISTINCT src) AS distinct_sources
FROM e WHERE dst NOT IN (SELECT src FROM e) GROUP BY dst
"""

SOURCES_WITHOUT_INLINKS_SQL = f"""
WITH e AS ({VALID_EDGES_SQL})
SELECT src AS url, count(*) AS out_degree
FROM e WHERE src NOT IN (SELECT dst FROM e) GROUP BY src
"""

RECIPROCAL_LINKS_SQL = f"""
WITH e AS ({VALID_EDGES_SQL}),
c AS (SELECT src, dst, count(*) AS n FROM e WHERE src <> dst GROUP BY src, dst)
SELECT x.src AS a, x.dst AS b, x.n AS a_to_b, y.n AS b_to_a
FROM c x JOIN c y ON x.src = y.dst AND x.dst = y.src
WHERE x.src < x.dst
"""

HOST_LINK_MATRIX_SQL = f"""
WITH e AS ({VALID_EDGES_SQL}),
h AS (SELECT src, dst, {HOST_SQL.format(u='src')} AS src_host, {HOST_SQL.format(u='dst')} AS dst_host
      FROM e WHERE position('://' IN src) > 0 AND position('://' IN dst) > 0)
SELECT src_host, dst_host, count(*) AS links, count(DISTINCT (src, dst)) AS distinct_pairs
FROM h GROUP BY src_host, dst_host
"""

FLAG_ASSET_URLS_SQL = f"""
WITH e AS ({VALID_EDGES_SQL})
SELECT DISTINCT dst AS url,
       regexp_matches(lower(dst), '\\.(css|js|gif|jpg|png|mp3|zip|gz)$') AS is_asset
FROM e
"""
