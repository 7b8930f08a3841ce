"""Credentials in texts, found with SQL functions alone, and links between their parts.

A credential often comes in parts: an access identifier, a secret, an endpoint.  Some parts are
plain to see.  Others (a bare random string, an address) are harmless on their own and are only
reported when parts that complete them stand nearby.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import scratch_path

# Kinds in the order in which spans with one start are listed.  Pattern, a cheap text that
# a match must hold (or none), and the condition that a match ``h`` must meet.
_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE = {
    "assign": (_ASSIGN, None, lambda h: F.length(F.regexp_extract(h, _ASSIGN, 2)) >= 6),
    "access": (r"AKIA[A-Z0-9]+", "AKIA", lambda h: F.length(h) >= 20),
    "hex": (r"[0-9a-f]{24,}", None, lambda h: F.lit(True)),
}
WEAK = {
    # A bare random string: 32 characters or more, with capitals, small letters and digits.
    "opaque": (r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{32,}+", None,
               lambda h: h.rlike("[A-Z]") & h.rlike("[a-z]") & h.rlike("[0-9]")),
    # No scheme is longer; without a limit, each letter of a long run would be tried as a start of all the rest.
    "endpoint": (r"[a-z][a-z0-9+.-]{0,31}+://[^\s\"'<>]+", "://", lambda h: F.lit(True)),
}
KINDS = [*BASE, *WEAK]


def _found(text: Column, kind: str) -> Column:
    """Matches of one kind: ``(kind, start, end, good)`` without the starts, which need a running sum.

    ``split`` gives what lies between the matches, so each match's place follows from lengths.
    """
    pattern, needs, good = (BASE | WEAK)[kind]
    some = text.contains(needs) if needs else text.rlike(pattern)
    # Both lists are made once and go side by side; there is one gap more than there are matches.
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda h, gap: F.struct(h.alias("h"), F.length(gap).cast("long").alias("gap")))
    hits = F.transform(F.filter(pairs, lambda p: p["h"].isNotNull()), lambda p, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), i.alias("nth"), p["gap"].alias("gap"), F.length(p["h"]).cast("long").alias("size"),
        good(p["h"]).alias("good")))
    return F.when(some, hits)


def find_parts(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """One row per match: ``row``, ``doc_id``, ``kind``, ``start``, ``end``; one without kind if there is none.

    ``row`` tells documents apart, even those that share a ``doc_id``; rows are numbered if it is not given.  The
    result is stored, so that all that follows sees the same numbers and the texts are scanned once.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "parts")
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<kind:int,nth:int,gap:bigint,size:bigint,good:boolean>>")
    every = F.concat(*[F.coalesce(_found(text, k), none) for k in KINDS])
    parts = docs.select((F.monotonically_increasing_id() if row is None else row).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        every.alias("parts")).select("row", "doc_id", F.explode_outer("parts").alias("part")).select(
                            "row", "doc_id", "part.*")
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("nth"))
    (parts.withColumn("end", end)
     .select("row", "doc_id", F.when(F.col("good"), F.col("kind")).alias("kind"),
             (F.col("end") - F.col("size")).alias("start"), "end").write.parquet(path))
    return spark.read.parquet(path)


def link_parts(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that nearby parts complete.

    A bare random string needs an access identifier; an endpoint needs an identifier and a secret.
    Near means at most ``reach`` characters between them.  The interval join matches cells of ``reach``
    characters with their neighbours; a cell holds few parts, so the pairs grow with the text.
    """
    cell = lambda c: F.floor(F.col(c) / reach)
    kind = lambda *names: F.col("kind").isin([KINDS.index(n) for n in names])

    def near(weak: DataFrame, strong: DataFrame) -> DataFrame:
        cells = weak.select("*", F.explode(F.sequence(cell("start") - 1, cell("end") + 1)).alias("cell"))
        others = strong.select(F.col("row"), F.col("start").alias("from"), F.col("end").alias("to"), F.explode(
            F.sequence(cell("start"), cell("end"))).alias("cell"))
        met = (cells["row"] == others["row"]) & (cells["cell"] == others["cell"])
        met &= (others["from"] <= cells["end"] + reach) & (cells["start"] <= others["to"] + reach)
        return cells.join(others, met, "left_semi").drop("cell").distinct()

    identifiers = parts.where(kind("access"))
    opaque = near(parts.where(kind("opaque")), identifiers)
    secrets = parts.where(kind("assign", "hex")).unionByName(opaque)
    return opaque.unionByName(near(near(parts.where(kind("endpoint")), identifiers), secrets))


def _spans(parts: DataFrame, reach: int) -> DataFrame:
    """``row``, ``doc_id`` and ``found`` of each row that ``parts`` come from; see :func:`scan`."""
    base = parts.where(F.col("kind").isNull() | (F.col("kind") < len(BASE)))
    weak = parts.where(F.col("kind") >= len(BASE)).select("row", "doc_id").distinct()
    every = (base.unionByName(link_parts(parts, reach))
             .unionByName(weak.selectExpr("row", "doc_id", "cast(null as int) kind", "0L start", "0L end")))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", "kind", "end"))
    return every.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(span)).alias("found"))


def scan(docs: DataFrame, reach: int = 400) -> DataFrame:
    """Credentials of each document of ``docs`` ``(doc_id, text)``: ``doc_id`` and ``found``, an array of
    ``(start, kind, end)`` in code points, end exclusive, in order of start, then of kind.

    ``kind`` is a place in :data:`KINDS`.  One row per input row.  Null or empty text: an empty array.
    Null and repeated ``doc_id`` are kept as they are.  Other columns are ignored.
    """
    return _spans(find_parts(docs), reach).drop("row")


def redact(docs: DataFrame, reach: int = 400, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every credential that :func:`scan` finds in ``text`` replaced by ``mark``.

    All columns stay.  Spans that overlap are replaced together.  Each row is cleaned by what its own text holds, also
    if its ``doc_id`` is null or repeated: the rows are numbered and stored first, so that the numbers hold for both reads.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    docs, path = spark.read.parquet(path), scratch_path(spark, "found")
    in_order = Window.partitionBy("row").orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = (_spans(find_parts(docs, F.col("_row")), reach).select("row", F.explode("found").alias("span")).select("row", "span.start", "span.end")
             .withColumn("apart", F.coalesce(F.col("start") >= before, F.lit(True)).cast("int"))
             .withColumn("nth", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("row", "nth").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    spans.groupBy(F.col("row").alias("_of")).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_found")).write.parquet(path)
    found = spark.read.parquet(path).hint("merge")  # it grows with the documents

    # What lies before, between and after the spans, joined by marks.  The text is taken apart once, so that no piece is counted out anew.
    edge = lambda start, end: F.array(F.struct(F.lit(start).cast("long").alias("start"), F.lit(end).cast("long").alias("end")))
    whole = F.array(F.struct(F.split("text", "").alias("chars"), F.concat(edge(0, 0), "_found").alias("left"),
                             F.concat("_found", edge(2**31 - 1, 0)).alias("right")))
    clean = F.transform(whole, lambda w: F.array_join(F.zip_with(w["left"], w["right"], lambda a, b: F.array_join(
        F.slice(w["chars"], (a["end"] + 1).cast("int"), (b["start"] - a["end"]).cast("int")), "")), mark))[0]
    return (docs.join(found, F.col("_row") == F.col("_of"), "left")
            .withColumn("text", F.when(F.col("_found").isNull(), F.col("text")).otherwise(clean)).drop("_row", "_of", "_found"))


def described(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
