"""Jobs over saved rank state: comma-dialect snapshots (``rank_snapshot``) and bag-dialect
state (``bag_state_lines``), each a table of ``(file, line_no, line)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import text as T
from linkrank.operators import pagerank as PR
from linkrank.operators.ordering import with_position
from linkrank.plans.ranking import unrolled_pagerank_sql
from linkrank.session import checkpoint_root, read_table, scratch_path
from linkrank.sources import dialects as W
from linkrank.sources import snapshots as S
from linkrank.sources.iterations import IterationWriter, last_finished, last_finished_folder


def _snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rank_snapshot")


def _bags(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bag_state_lines")


def parse_comma_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Typed snapshot rows; target-only nodes have NULL links, pages without links []."""
    return S.parse_comma_snapshot(_snapshot(spark, folder))


def read_snapshot_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Only url and rank of every readable snapshot line."""
    return S.read_snapshot_ranks(_snapshot(spark, folder))


def quarantine_bad_snapshot_lines(spark: SparkSession, folder: str, out_dir: str | None = None,
                                  strict: bool = False) -> DataFrame:
    """Lines that cannot be read ('no_tab', 'bad_rank') and urls on several valid lines.

    The report is written to ``out_dir``; with ``strict`` the job refuses to go on when unreadable
    lines exist.
    """
    out_dir = out_dir or scratch_path(spark, "bad-lines")
    S.snapshot_problems(_snapshot(spark, folder)).write.mode("errorifexists").parquet(out_dir)
    report = spark.read.parquet(out_dir)
    if strict and report.where(F.col("reason") != "repeated_url").limit(1).count() > 0:
        raise ValueError("snapshot has unreadable lines; refusing to resume")
    return report


def order_snapshot_by_rank(spark: SparkSession, folder: str,
                           out_dir: str | None = None) -> DataFrame:
    """Every readable snapshot line as ``(position, rank, url)`` in ascending rank order.

    Ties go to url (binary order), then file and line number.  The job writes the malformed-line
    report to ``out_dir/malformed`` and ``rank<TAB>url`` lines in position order to ``out_dir/result``.
    """
    out_dir = out_dir or scratch_path(spark, "ordered")
    lines = _snapshot(spark, folder)
    url, rank_text, _ = S.snapshot_fields("line")
    valid = (lines.where(S.snapshot_reason("line").isNull())
             .select("file", "line_no", url.alias("url"), T.parse_number(rank_text).alias("rank")))
    ranked = with_position(valid, [F.col("rank"), F.col("url"), F.col("file"), F.col("line_no")])
    result = ranked.select("position", "rank", "url").checkpoint(eager=True)
    (lines.select("file", "line_no", "line", S.snapshot_reason("line").alias("reason"))
     .where(F.col("reason").isNotNull())
     .write.mode("errorifexists").parquet(f"{out_dir}/malformed"))
    W.write_text(result.orderBy("position"),
                 F.concat(F.col("rank").cast("string"), F.lit("\t"), F.col("url")), f"{out_dir}/result")
    return result


def comma_state(lines: DataFrame) -> DataFrame:
    """``(url, rank, links)``: readable comma-dialect lines, the last line of each url."""
    return S.last_line_per_url(S.parse_comma_snapshot(lines), ["rank", "links"])


def bag_state(lines: DataFrame) -> DataFrame:
    """``(url, rank, links)``: bag-dialect lines, the last line of each url."""
    return S.last_line_per_url(S.parse_bag_state(lines), ["rank", "links"])


def open_graph_of_state(state: DataFrame, damping: float = PR.DAMPING) -> PR.RankGraph:
    return PR.prepare_graph(PR.edges_from_state(state), PR.open_nodes_from_state(state),
                            closed=False, damping=damping)


def closed_graph_of_state(state: DataFrame, damping: float = PR.DAMPING) -> PR.RankGraph:
    return PR.prepare_graph(PR.edges_from_state(state), PR.closed_nodes_from_state(state),
                            closed=True, damping=damping)


def _run(graph: PR.RankGraph, state: DataFrame, iterations: int, on_iteration=None, done: int = 0) -> DataFrame:
    try:
        return PR.iterate(graph, state.select("url", "rank"), iterations, on_iteration, start=done)
    finally:
        graph.release()


def pagerank_step_open(spark: SparkSession, folder: str) -> DataFrame:
    """One open-variant iteration over the snapshot: new rank, previous rank and links."""
    state = comma_state(_snapshot(spark, folder)).checkpoint(eager=True)
    new = _run(open_graph_of_state(state), state, 1)
    return (new.select("url", "rank")
            .join(state.select("url", F.col("rank").alias("previous_rank"), "links"), "url", "left")
            .select("url", "rank", "previous_rank", "links"))


def resume_rank_from_snapshot(spark: SparkSession, folder: str, iterations: int = PR.ITERATIONS,
                              out_dir: str | None = None) -> DataFrame:
    """Finish a stopped open ranking from its saved state, whose file paths name its iteration.

    Each further iteration is written as ``out_dir/iterNN`` in the comma dialect.
    """
    lines = _snapshot(spark, folder)
    done = lines.agg(F.max(F.regexp_extract("file", r"iter([0-9]+)/", 1).try_cast("int"))).first()[0] or 0
    return finish_open(comma_state(lines), done, out_dir or scratch_path(spark, "resumed"), iterations, delimiters="")


def finish_open(state: DataFrame, done: int, out_dir: str, iterations: int = PR.ITERATIONS,
                damping: float = PR.DAMPING, delimiters: str = W.COMMA_DELIMITERS) -> DataFrame:
    """Open-variant iterations ``done + 1`` to ``iterations`` from ``state`` ``(url, rank, links)``.

    Each is written as ``out_dir/iterNN``; ``delimiters`` are encoded inside ids.  Returns ``(url, rank, links)``.
    """
    checkpoint_root(state.sparkSession)
    state = state.checkpoint(eager=True)
    links = state.select("url", "links")
    writer = IterationWriter(links, W.comma_line, delimiters)
    try:
        final = _run(open_graph_of_state(state, damping), state, iterations - done,
                     lambda k, ranks: writer.write(ranks, f"{out_dir}/iter{k:02d}"), done)
    finally:
        writer.release()
    return final.select("url", "rank").join(links, "url", "left")


def finish_closed(state: DataFrame, done: int, out_dir: str, iterations: int = PR.ITERATIONS,
                  damping: float = PR.DAMPING, delimiters: str = W.BAG_DELIMITERS) -> DataFrame:
    """The same for the closed variant, written as ``out_dir/pagerank_data_N`` in the bag dialect."""
    checkpoint_root(state.sparkSession)
    state = state.checkpoint(eager=True)
    links = state.select("url", "links")
    writer = IterationWriter(links, W.bag_line, delimiters)
    try:
        final = _run(closed_graph_of_state(state, damping), state, iterations - done,
                     lambda k, ranks: writer.write(ranks, f"{out_dir}/pagerank_data_{k}"), done)
    finally:
        writer.release()
    return final.select("url", "rank").join(links, "url", "left")


def decoded_comma_state(lines: DataFrame) -> DataFrame:
    """``(url, rank, links)`` of comma-dialect lines with percent-encoded ids."""
    url, rank_text, links_text = S.snapshot_fields("line")
    return S.last_line_per_url(
        lines.where(S.snapshot_reason("line").isNull())
        .select("file", "line_no", T.decode_id(url, W.COMMA_DELIMITERS).alias("url"),
                T.parse_number(rank_text).alias("rank"), W.decode_comma_links(links_text).alias("links")),
        ["rank", "links"])


def decoded_bag_state(lines: DataFrame) -> DataFrame:
    """``(url, rank, links)`` of bag-dialect lines with percent-encoded ids."""
    decode = lambda c: T.decode_id(c, W.BAG_DELIMITERS)
    rows = S.parse_bag_state(lines.where(T.has_tab("line")))
    return S.last_line_per_url(rows.withColumns({"url": decode("url"), "links": F.transform("links", decode)}),
                               ["rank", "links"])


def resume_ranking_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Resume a stopped open ranking from the text files it left, after the last iteration that has a
    success marker.

    ``(url, rank, links, resumed_from)``.  The further iterations go to ``out_dir``; what the stopped run
    left stays as it is.
    """
    done, lines = last_finished(read_table(spark, folder, "ranking_files"), "ranking/iter")
    if done is None:
        return spark.createDataFrame([], "url string, rank double, links array<string>, resumed_from int")
    return finish_open(decoded_comma_state(lines), done, out_dir or scratch_path(spark, "resumed")) \
        .withColumn("resumed_from", F.lit(done))


def resume_bag_ranking_folder(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The same for a stopped closed ranking and its bag-dialect files."""
    done, lines = last_finished(read_table(spark, folder, "ranking_files"), "data/out/pagerank_data_")
    if done is None:
        return spark.createDataFrame([], "url string, rank double, links array<string>, resumed_from int")
    return finish_closed(decoded_bag_state(lines), done, out_dir or scratch_path(spark, "resumed")) \
        .withColumn("resumed_from", F.lit(done))


def resume_open_text(spark: SparkSession, ranking_dir: str, iterations: int = PR.ITERATIONS,
                     damping: float = PR.DAMPING, out_dir: str | None = None) -> DataFrame:
    """Resume an open ranking from text folders ``ranking_dir/iterNN``.

    Further iterations are written beside them or to ``out_dir``, which is needed if the stopped run left
    an unfinished folder: nothing that exists is replaced.
    """
    done, lines = last_finished_folder(spark, ranking_dir, "iter")
    return finish_open(decoded_comma_state(lines), done, out_dir or ranking_dir, iterations, damping)


def resume_closed_text(spark: SparkSession, ranking_dir: str, iterations: int = PR.ITERATIONS,
                       damping: float = PR.DAMPING, out_dir: str | None = None) -> DataFrame:
    """The same for a closed ranking and its folders ``ranking_dir/pagerank_data_N``."""
    done, lines = last_finished_folder(spark, ranking_dir, "pagerank_data_")
    return finish_closed(decoded_bag_state(lines), done, out_dir or ranking_dir, iterations, damping)


def parse_bag_state(spark: SparkSession, folder: str) -> DataFrame:
    """Typed bag-dialect rows; unreadable ranks are NULL and no line is rejected."""
    return S.parse_bag_state(_bags(spark, folder))


def export_bag_adjacency(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Bag-dialect lines rebuilt from the typed state: ``(file, line_no, line)``.

    The rank field keeps its text when it reads as a number and is empty otherwise.  The lines are
    also written to ``out_dir`` as text files.
    """
    lines = _bags(spark, folder)
    url, rank_text, bag = S.bag_fields("line")
    rank = T.parse_number(rank_text)
    line = W.bag_line(url, rank, S.bag_links(bag), rank_text=F.when(rank.isNotNull(), rank_text))
    out = lines.select("file", "line_no", line.alias("line"))
    W.write_text(out, "line", out_dir or scratch_path(spark, "bag-lines"))
    return out


def pagerank_step_closed(spark: SparkSession, folder: str) -> DataFrame:
    """One closed-variant iteration over bag-dialect state."""
    state = bag_state(_bags(spark, folder)).checkpoint(eager=True)
    new = _run(closed_graph_of_state(state), state, 1)
    return (new.select("url", "rank")
            .join(state.select("url", F.col("rank").alias("previous_rank"), "links"), "url", "left")
            .select("url", "rank", "previous_rank", "links"))


def rank_bag_state_closed(spark: SparkSession, folder: str,
                          out_dir: str | None = None) -> DataFrame:
    """Ten closed-variant iterations over bag-dialect state.

    Every iteration is written as ``out_dir/pagerank_data_k`` in the bag dialect; a failed one stops the job.
    """
    return finish_closed(bag_state(_bags(spark, folder)), 0, out_dir or scratch_path(spark, "bag-ranking"), delimiters="")


# Reference SQL (DuckDB) used by the tests.  Field rules: field 1 before the first TAB,
# field 2 up to the next TAB, field 3 everything after the second TAB (NULL without one).
_F3 = ("CASE WHEN len(string_split(line, chr(9))) >= 3 "
       "THEN array_to_string(string_split(line, chr(9))[3:], chr(9)) END")
_IS_NUM = ("regexp_full_match(split_part(line, chr(9), 2), "
           "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')")
_OK = f"(position(chr(9) IN line) > 0 AND {_IS_NUM})"
_PARSED = f"""
SELECT file, line_no, split_part(line, chr(9), 1) AS url,
       CAST(split_part(line, chr(9), 2) AS DOUBLE) AS rank,
       list_filter(string_split({_F3}, ','), lambda x: x <> '') AS links
FROM rank_snapshot WHERE {_OK}
"""

PARSE_COMMA_SNAPSHOT_SQL = f"""
SELECT file, line_no, url, rank, links, len(links)::INTEGER AS out_degree FROM ({_PARSED})
"""

READ_SNAPSHOT_RANKS_SQL = f"""
SELECT split_part(line, chr(9), 1) AS url, CAST(split_part(line, chr(9), 2) AS DOUBLE) AS rank
FROM rank_snapshot WHERE {_OK}
"""

QUARANTINE_BAD_SNAPSHOT_LINES_SQL = f"""
WITH t AS (SELECT file, line_no, split_part(line, chr(9), 1) AS url,
                  CASE WHEN position(chr(9) IN line) = 0 THEN 'no_tab'
                       WHEN NOT {_IS_NUM} THEN 'bad_rank' END AS reason
           FROM rank_snapshot),
dup AS (SELECT url FROM t WHERE reason IS NULL GROUP BY url HAVING count(*) > 1)
SELECT file, line_no, url, reason FROM t WHERE reason IS NOT NULL
UNION ALL
SELECT file, line_no, url, 'repeated_url' FROM t WHERE reason IS NULL AND url IN (SELECT url FROM dup)
"""

ORDER_SNAPSHOT_BY_RANK_SQL = f"""
SELECT row_number() OVER (ORDER BY rank, url, file, line_no) AS position, rank, url
FROM ({_PARSED})
"""

_COMMA_STATE = f"""st AS MATERIALIZED (
  SELECT url, rank, links FROM ({_PARSED})
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY file DESC, line_no DESC) = 1)"""

_OPEN_STATE_RANKS = unrolled_pagerank_sql(
    "SELECT url AS src, unnest(links) AS dst FROM st WHERE links IS NOT NULL",
    "SELECT url FROM st WHERE links IS NOT NULL UNION SELECT dst FROM e",
    "SELECT url, rank FROM st", closed=False, iterations=6,
    deg_sql="SELECT url AS src, len(links) AS n FROM st WHERE links IS NOT NULL",
    pre=_COMMA_STATE)

PAGERANK_STEP_OPEN_SQL = _OPEN_STATE_RANKS + """
SELECT r1.url, r1.rank, st.rank AS previous_rank, st.links
FROM r1 LEFT JOIN st ON st.url = r1.url
"""

RESUME_RANK_FROM_SNAPSHOT_SQL = _OPEN_STATE_RANKS + """
SELECT r6.url, r6.rank, st.links FROM r6 LEFT JOIN st ON st.url = r6.url
"""

_BAG_RANK = ("CASE WHEN regexp_full_match(split_part(line, chr(9), 2), "
             "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
             "THEN CAST(split_part(line, chr(9), 2) AS DOUBLE) END")
_BAG_LINKS = ("coalesce(regexp_extract_all(split_part(line, chr(9), 3), '\\(([^()]*)\\)', 1), "
              "[]::VARCHAR[])")

PARSE_BAG_STATE_SQL = f"""
SELECT file, line_no, split_part(line, chr(9), 1) AS url, {_BAG_RANK} AS rank,
       {_BAG_LINKS} AS links, len({_BAG_LINKS})::INTEGER AS out_degree
FROM bag_state_lines
"""

EXPORT_BAG_ADJACENCY_SQL = f"""
SELECT file, line_no,
       split_part(line, chr(9), 1) || chr(9) ||
       CASE WHEN {_BAG_RANK} IS NOT NULL THEN split_part(line, chr(9), 2) ELSE '' END || chr(9) ||
       '{{' || array_to_string(list_transform({_BAG_LINKS}, lambda x: '(' || x || ')'), ',') || '}}'
       AS line
FROM bag_state_lines
"""

_BAG_STATE = f"""st AS MATERIALIZED (
  SELECT split_part(line, chr(9), 1) AS url, {_BAG_RANK} AS rank, {_BAG_LINKS} AS links
  FROM bag_state_lines
  QUALIFY row_number() OVER (PARTITION BY split_part(line, chr(9), 1)
                             ORDER BY file DESC, line_no DESC) = 1)"""

_CLOSED_STATE_RANKS = unrolled_pagerank_sql(
    "SELECT url AS src, unnest(links) AS dst FROM st",
    "SELECT url FROM st",
    "SELECT url, rank FROM st", closed=True,
    deg_sql="SELECT url AS src, len(links) AS n FROM st",
    pre=_BAG_STATE)

PAGERANK_STEP_CLOSED_SQL = _CLOSED_STATE_RANKS + """
SELECT r1.url, r1.rank, st.rank AS previous_rank, st.links
FROM r1 LEFT JOIN st ON st.url = r1.url
"""

RANK_BAG_STATE_CLOSED_SQL = _CLOSED_STATE_RANKS + """
SELECT r10.url, r10.rank, st.links FROM r10 LEFT JOIN st ON st.url = r10.url
"""


def _finished_sql(folder: str, state: str) -> str:
    """CTEs ``done`` (the last finished iteration) and ``st`` (its state) of ``ranking_files``."""
    return f"""f AS (SELECT *, try_cast(regexp_extract(file, '^{folder}([0-9]+)/[^/]+$', 1) AS INTEGER) AS n,
                  regexp_extract(file, '[^/]*$') AS name FROM ranking_files),
done AS (SELECT max(n) AS n FROM f WHERE name = '_SUCCESS'),
last AS (SELECT file, line_no, line FROM f WHERE n = (SELECT n FROM done) AND name NOT LIKE '\\_%' ESCAPE '\\'),
st AS MATERIALIZED (SELECT url, rank, links FROM ({state})
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY file DESC, line_no DESC) = 1)"""


def _decode_sql(x: str, delimiters: str) -> str:
    for c in delimiters + "%":
        x = f"replace({x}, '%{ord(c):02X}', chr({ord(c)}))"
    return x


def _resumed_sql(ranks: str) -> str:
    """The ranks after iteration 10, however many iterations were left."""
    left = " UNION ALL ".join(f"SELECT * FROM r{k} WHERE (SELECT n FROM done) = {10 - k}" for k in range(11))
    return ranks + f"""SELECT r.url, r.rank, st.links, (SELECT n FROM done) AS resumed_from
FROM ({left}) r LEFT JOIN st ON st.url = r.url"""


RESUME_RANKING_FOLDER_SQL = _resumed_sql(unrolled_pagerank_sql(
    "SELECT url AS src, unnest(links) AS dst FROM st WHERE links IS NOT NULL",
    "SELECT url FROM st WHERE links IS NOT NULL UNION SELECT dst FROM e",
    "SELECT url, rank FROM st", closed=False,
    deg_sql="SELECT url AS src, len(links) AS n FROM st WHERE links IS NOT NULL",
    pre=_finished_sql("ranking/iter", f"""
      SELECT file, line_no, {_decode_sql("url", W.COMMA_DELIMITERS)} AS url, rank,
             list_transform(links, lambda x: {_decode_sql("x", W.COMMA_DELIMITERS)}) AS links
      FROM ({_PARSED.replace("rank_snapshot", "last")})""")))

RESUME_BAG_RANKING_FOLDER_SQL = _resumed_sql(unrolled_pagerank_sql(
    "SELECT url AS src, unnest(links) AS dst FROM st", "SELECT url FROM st", "SELECT url, rank FROM st", closed=True,
    deg_sql="SELECT url AS src, len(links) AS n FROM st",
    pre=_finished_sql("data/out/pagerank_data_", f"""
      SELECT file, line_no, {_decode_sql("split_part(line, chr(9), 1)", W.BAG_DELIMITERS)} AS url, {_BAG_RANK} AS rank,
             list_transform({_BAG_LINKS}, lambda x: {_decode_sql("x", W.BAG_DELIMITERS)}) AS links
      FROM last WHERE position(chr(9) IN line) > 0""")))
