"""Preparation jobs: group the edge list into one adjacency record per source.

The records start every source at rank 1.0 and list all its targets, repeats and
self-links kept, in binary string order.  Targets that never appear as a source get no
record.  The text forms are the inputs of the iteration jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import read_table, scratch_path
from linkrank.sources import dialects as W
from linkrank.sources.edges import edges_of, quarantine_edge_lines


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "edge_lines")


def adjacency(edges: DataFrame) -> DataFrame:
    """``(url, rank, links, out_degree)`` with rank 1.0 and links sorted in binary order."""
    return (edges.groupBy(F.col("src").alias("url"))
            .agg(F.sort_array(F.collect_list("dst")).alias("links"))
            .select("url", F.lit(1.0).alias("rank"), "links",
                    F.size("links").cast("long").alias("out_degree")))


def prepare_comma_adjacency(spark: SparkSession, folder: str,
                            out_dir: str | None = None) -> DataFrame:
    """Adjacency records for the open ranking job.

    Malformed lines go to ``out_dir/quarantine`` and the records to
    ``out_dir/iter00`` as ``url<TAB>1.0<TAB>l1,l2`` lines, commas, TABs and ``%`` inside ids
    percent-encoded.
    """
    out_dir = out_dir or scratch_path(spark, "comma-adjacency")
    lines = _lines(spark, folder)
    adj = adjacency(edges_of(lines)).checkpoint(eager=True)
    quarantine_edge_lines(lines).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    W.write_text(adj, W.comma_line(rank_text=F.lit("1.0"), encode=True), f"{out_dir}/iter00")
    return adj


def prepare_bag_adjacency(spark: SparkSession, folder: str,
                          out_dir: str | None = None) -> DataFrame:
    """Adjacency records for the closed ranking script, with their bag-dialect line.

    A comma, parenthesis, brace or TAB inside an id is written as its percent code; nothing
    else changes.  Malformed lines go to ``out_dir/quarantine`` and the lines
    to ``out_dir/in``, the closed job's input folder.
    """
    out_dir = out_dir or scratch_path(spark, "bag-adjacency")
    lines = _lines(spark, folder)
    adj = adjacency(edges_of(lines))
    out = adj.select("url", "rank", "links",
                     W.bag_line(rank_text=F.lit("1.0"), encode=True, escape_percent=False)
                     .alias("line")).checkpoint(eager=True)
    quarantine_edge_lines(lines).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    W.write_text(out, "line", f"{out_dir}/in")
    return out


def export_comma_adjacency(spark: SparkSession, folder: str,
                           out_dir: str | None = None) -> DataFrame:
    """``(url, line)``: each source's comma-dialect line with ``%``, ``,`` and TAB encoded.

    The lines are also written to ``out_dir`` as text files; decoding them gives back the
    same adjacency.
    """
    out_dir = out_dir or scratch_path(spark, "comma-lines")
    adj = adjacency(edges_of(_lines(spark, folder)))
    out = adj.select("url", W.comma_line(rank_text=F.lit("1.0"), encode=True).alias("line")).checkpoint(eager=True)
    W.write_text(out, "line", out_dir)
    return out


# Reference SQL (DuckDB) used by the tests.
_VALID = """
SELECT split_part(line, chr(9), 1) AS src, split_part(line, chr(9), 2) AS dst
FROM edge_lines
WHERE position(chr(9) IN line) > 0
  AND split_part(line, chr(9), 1) <> '' AND split_part(line, chr(9), 2) <> ''
"""

PREPARE_COMMA_ADJACENCY_SQL = f"""
SELECT src AS url, 1.0::DOUBLE AS rank, list_sort(list(dst)) AS links, count(*) AS out_degree
FROM ({_VALID}) GROUP BY src
"""


def _bag_encode(x: str) -> str:
    out = x
    for ch, code in ((",", "%2C"), ("(", "%28"), (")", "%29"), ("{", "%7B"), ("}", "%7D"),
                     ("\t", "%09")):
        ch_sql = "chr(9)" if ch == "\t" else f"'{ch}'"
        out = f"replace({out}, {ch_sql}, '{code}')"
    return out


PREPARE_BAG_ADJACENCY_SQL = f"""
SELECT src AS url, 1.0::DOUBLE AS rank, list_sort(list(dst)) AS links,
       {_bag_encode('src')} || chr(9) || '1.0' || chr(9) || '{{' ||
       array_to_string(list_transform(list_sort(list(dst)),
                                      lambda x: '(' || {_bag_encode('x')} || ')'), ',') || '}}'
       AS line
FROM ({_VALID}) GROUP BY src
"""


def _comma_encode(x: str) -> str:
    return f"replace(replace(replace({x}, '%', '%25'), ',', '%2C'), chr(9), '%09')"


EXPORT_COMMA_ADJACENCY_SQL = f"""
SELECT src AS url,
       {_comma_encode('src')} || chr(9) || '1.0' || chr(9) ||
       array_to_string(list_transform(list_sort(list(dst)), lambda x: {_comma_encode('x')}), ',')
       AS line
FROM ({_VALID}) GROUP BY src
"""
