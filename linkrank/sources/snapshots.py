"""Rank-state text dialects.

Comma dialect (written by the preparation and iteration jobs)::

    url<TAB>rank<TAB>link,link        an ordinary page
    url<TAB>rank<TAB>                 a page without links
    url<TAB>rank                      a node known only as a link target (links NULL)

Bag dialect (read and written by the closed ranking script)::

    url<TAB>rank<TAB>{(link),(link)}  rank may be empty or unreadable, which loads as NULL

State rows are ``(url STRING, rank DOUBLE, links ARRAY<STRING>)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions import text as T


def snapshot_fields(line: str = "line"):
    """url, rank text and optional links text (which keeps any further TABs)."""
    parts = T.fields_limited(line, 3)
    return F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)


def snapshot_reason(line: str = "line") -> Column:
    """'no_tab' or 'bad_rank' for a line that cannot be read, else NULL."""
    _, rank_text, _ = snapshot_fields(line)
    return (F.when(~T.has_tab(line), F.lit("no_tab"))
            .when(~T.is_number(rank_text), F.lit("bad_rank")))


def parse_comma_snapshot(lines: DataFrame) -> DataFrame:
    """Typed rows ``(file, line_no, url, rank, links, out_degree)`` for every readable line.

    ``links`` is NULL without a third field; otherwise the comma-separated items with empty
    items removed, order and repeats kept.
    """
    url, rank_text, links_text = snapshot_fields("line")
    links = T.split_items(links_text)
    return (lines.select("file", "line_no", url.alias("url"),
                         T.parse_number(rank_text).alias("rank"), links.alias("links"),
                         snapshot_reason("line").alias("_reason"))
            .where(F.col("_reason").isNull())
            .select("file", "line_no", "url", "rank", "links",
                    F.size("links").alias("out_degree")))


def read_snapshot_ranks(lines: DataFrame) -> DataFrame:
    """Only ``(url, rank)`` of readable lines; a url on several lines gives several rows."""
    url, rank_text, _ = snapshot_fields("line")
    return (lines.where(T.has_tab("line") & T.is_number(rank_text))
            .select(url.alias("url"), T.parse_number(rank_text).alias("rank")))


def snapshot_problems(lines: DataFrame) -> DataFrame:
    """Lines to report before resuming: unreadable ones and urls on more than one valid line."""
    url = T.first_field("line")
    tagged = lines.select("file", "line_no", url.alias("url"),
                          snapshot_reason("line").alias("reason"))
    valid = tagged.where(F.col("reason").isNull())
    repeated = (valid.groupBy("url").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("url"))
    dup_rows = (valid.join(repeated, "url", "left_semi")
                .select("file", "line_no", "url", F.lit("repeated_url").alias("reason")))
    bad = tagged.where(F.col("reason").isNotNull())
    return bad.unionByName(dup_rows)


def last_line_per_url(rows: DataFrame, value_cols: list[str]) -> DataFrame:
    """Keep one row per url: the one with the greatest ``(file, line_no)``.

    Uses ``max_by``, which aggregates partially before the shuffle, so one url repeated on a
    third of all lines still costs one row per map task.
    """
    picked = F.max_by(F.struct(*value_cols), F.struct("file", "line_no")).alias("_v")
    return rows.groupBy("url").agg(picked).select("url", *[F.col(f"_v.{c}").alias(c)
                                                            for c in value_cols])


def bag_fields(line: str = "line"):
    return T.field(line, 0), T.field(line, 1), T.field(line, 2)


def bag_links(bag) -> Column:
    """Texts inside each '(...)' of a bag, in order, repeats kept; '{}' or NULL gives []."""
    items = F.regexp_extract_all(F.coalesce(bag, F.lit("")), F.lit(r"\(([^()]*)\)"), 1)
    return items


def parse_bag_state(lines: DataFrame) -> DataFrame:
    """Typed load of bag-dialect lines; no line is rejected and bad ranks load as NULL."""
    url, rank_text, bag = bag_fields("line")
    return lines.select("file", "line_no", url.alias("url"),
                        T.parse_number(rank_text).alias("rank"),
                        bag_links(bag).alias("links")) \
        .withColumn("out_degree", F.size("links"))
