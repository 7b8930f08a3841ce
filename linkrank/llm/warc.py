"""Writing and reading web archives (WARC) with Spark's own text files.

An archive is read in splits, so a task cannot tell a record's start from the same letters
inside a page.  Reading therefore takes two steps.  Tasks first cut the files at every
``WARC/1.`` and emit each piece as a *candidate* record with the offset at which its successor
must start, taken from its ``Content-Length``.  The chain of successors from the start of the
file then decides: what it does not reach is text inside another record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root, scratch_path

MAGIC = "WARC/1."
_END = "\r\n\r\n"
STRETCH = 1 << 22  # bytes of an archive that are matched with its records at once


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: each five hex digits are four base32 digits."""
    part = lambda i: F.lpad(F.conv(F.substring(F.sha1(data), 5 * i + 1, 5), 16, 32), 4, "0")
    return F.translate(F.concat(*[part(i) for i in range(8)]),
                       "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` ``(page_id, url, html)`` into archives at ``path``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the smallest
    ``page_id`` becomes a ``response`` record with the payload; the others become ``revisit`` records
    that name it and carry no payload.  Null html is an empty payload, a null url an empty header.
    A row without ``page_id`` is always a response.  Rows that repeat a ``page_id`` are written each.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    body = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", body.alias("html"),
                         base32_sha1(body.cast("binary")).alias("digest"),
                         F.octet_length(body).cast("long").alias("bytes"))
    large = pages.where(F.col("bytes") >= min_revisit_bytes).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    # Stored first, so that the join below knows the size of this side: pages are only
    # shuffled with their text if the revisits are too many to send to every task.
    revisits = scratch_path(spark, "revisits")
    (large.join(first, "digest").where("page_id <> refers_to").distinct().write.parquet(revisits))
    rows = pages.join(spark.read.parquet(revisits), ["page_id", "digest"], "left")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END)
    new = F.col("refers_to").isNull()
    block = F.when(new, F.concat(http, "html")).otherwise("")
    record = F.concat(
        F.lit(MAGIC + "0\r\n"),
        line("WARC-Type", F.when(new, "response").otherwise("revisit")),
        line("WARC-Record-ID", urn("page_id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Payload-Length", F.col("bytes").cast("string")),
        F.when(new, "").otherwise(line("WARC-Refers-To", urn("refers_to"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block, F.lit("\r\n"))
    # The writer ends each row with the separator, which completes the record's two line ends.
    rows.select(record.alias("value")).write.option("lineSep", "\r\n").text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between the magics of all archives: ``value``, and its file, split and order there."""
    return (spark.read.option("lineSep", MAGIC).text(path)
            .select("value", F.octet_length("value").cast("long").alias("bytes"),
                    F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("split"),
                    F.monotonically_increasing_id().alias("nth")))


def _located(pieces: DataFrame) -> DataFrame:
    """Adds each piece's byte ``offset`` in its file and that of the piece ``after`` it.

    Sums within a split, then over the few splits of a file.
    """
    taken = F.col("bytes") + len(MAGIC)
    before = Window.partitionBy("file", "split").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    splits = pieces.groupBy("file", "split").agg(F.sum(taken).alias("size")).withColumn(
        "base", F.sum("size").over(Window.partitionBy("file").orderBy("split")) - F.col("size"))
    offset = F.col("base") + F.coalesce(F.sum(taken).over(before), F.lit(0))
    return (pieces.join(splits.drop("size"), ["file", "split"]).withColumn("offset", offset)
            .withColumn("after", F.col("offset") + taken).drop("split", "nth", "base", "bytes"))


def _parsed(pieces: DataFrame) -> DataFrame:
    """Header fields of each piece, read as a record; ``span`` is null where it can't be one."""
    head = F.substring_index("value", _END, 1)
    field = lambda name: F.regexp_extract(head, rf"(?i)\r\n{name}: *([^\r\n]*)", 1)
    length = F.expr("try_cast(length_text as long)")
    return (pieces.withColumn("head_bytes", F.octet_length(head).cast("long") + 4)
            .withColumn("length_text", field("Content-Length"))
            .withColumn("span", F.when(F.col("value").rlike(r"^\d\r\n") & (F.col("head_bytes") <= F.col("bytes"))
                                       & (length >= 0), F.col("head_bytes") + length + 4))
            .withColumn("record_type", field("WARC-Type"))
            .withColumn("page_id", _id(field("WARC-Record-ID")))
            .withColumn("refers_to", _id(field("WARC-Refers-To")))
            .withColumn("url", field("WARC-Target-URI"))
            .withColumn("told_bytes", field("WARC-Payload-Length").try_cast("long"))
            .withColumn("told_digest", F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", ""))
            .drop("length_text"))


def _id(urn: Column) -> Column:
    return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _payload(record: Column, head_bytes: Column, span: Column) -> Column:
    """The payload of a whole record: its block without the HTTP header."""
    block = F.substring(record.cast("binary"), head_bytes.cast("int") + 1, (span - head_bytes - 4).cast("int"))
    text = block.cast("string")
    http = F.octet_length(F.substring_index(text, _END, 1)) + 4
    return F.when(text.startswith("HTTP/"), F.substring(block, http + 1, F.octet_length(block))).otherwise(block)


def _reached(candidates: DataFrame) -> DataFrame:
    """The candidates on their file's chain of successors.

    A stretch of candidates that each end where the next begins is one step: only its last
    one, where the chain leaves the order of pieces, takes part in the pointer jumping.  Every
    round doubles the length of the jumps, so the rounds grow with the logarithm of the number
    of such breaks in a file.  Archives without a magic in their payloads have none.
    """
    by_file = Window.partitionBy("file").orderBy(F.desc("offset"))
    broken = F.col("span").isNull() | (F.col("offset") + F.col("span") + len(MAGIC) != F.col("after"))
    runs = candidates.withColumn("run", F.coalesce(F.min(F.when(broken, F.col("offset"))).over(
        by_file.rowsBetween(Window.unboundedPreceding, 0)), F.lit(-1))).checkpoint()
    start = runs.where(F.col("offset") == len(MAGIC)).select("file", "run", F.col("offset").alias("entry"))
    landing = (runs.where("run = offset and span is not null")
               .select("file", F.col("run").alias("left"), (F.col("offset") + F.col("span") + len(MAGIC)).alias("entry"))
               .join(runs.select("file", F.col("offset").alias("entry"), "run"), ["file", "entry"]).checkpoint())
    reached = start.select("file", "run").checkpoint()
    jumps, count = landing.select("file", "left", "run"), 0
    if landing.isEmpty():
        landing = None
    while landing is not None and (now := reached.count()) != count:
        count = now
        onward = reached.withColumnRenamed("run", "left").join(jumps, ["file", "left"]).select("file", "run")
        reached = reached.unionByName(onward).distinct().checkpoint()
        further = jumps.select("file", F.col("left").alias("first"), F.col("run").alias("left"))
        jumps = further.join(jumps, ["file", "left"]).select("file", F.col("first").alias("left"), "run").checkpoint()
    entries = start
    if landing is not None:
        left = reached.withColumnRenamed("run", "left")
        entries = start.unionByName(landing.join(left, ["file", "left"]).select("file", "run", "entry"))
    return runs.join(entries, ["file", "run"]).where("offset >= entry and span is not null").drop("run", "entry")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives at ``path``.

    ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``.
    Both payload columns are computed from the payload where the record has one; a revisit
    repeats what its header says of the payload it refers to.  Payloads may hold anything, whole
    records included.  A record cut off by the end of its file is left out, as is all that
    follows a damaged one; a file that does not start with a record gives no rows.
    """
    checkpoint_root(spark)
    scanned = _parsed(_pieces(spark, path))
    payload = _payload(F.col("value"), F.col("head_bytes"), F.col("span"))
    whole = F.col("span") == F.col("bytes")
    scanned = (scanned.withColumn("own_digest", F.when(whole, base32_sha1(payload)))
               .withColumn("own_bytes", F.when(whole, F.octet_length(payload).cast("long")))
               .drop("value"))
    records = _reached(_located(scanned)).checkpoint()
    complete = records.where("own_digest is not null")
    cut = records.where("own_digest is null").drop("own_digest", "own_bytes")
    found = [complete]
    if not cut.isEmpty():
        found.append(_joined(spark, path, cut))
    revisit = F.col("record_type") == "revisit"
    return reduce(DataFrame.unionByName, found).select(
        "page_id", "url", "record_type", "refers_to",
        F.when(revisit, F.col("told_bytes")).otherwise(F.col("own_bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("told_digest")).otherwise(F.col("own_digest")).alias("payload_digest"))


def _joined(spark: SparkSession, path: str, cut: DataFrame) -> DataFrame:
    """Records whose payload holds the magic, put together again from their pieces."""
    files = cut.select("file").distinct()
    pieces = _located(_pieces(spark, path).join(files, "file", "left_semi"))
    last = pieces.groupBy("file").agg(F.max("after").alias("end"))
    # The pieces of a record lie between its offset and its end.  Both sides are matched by stretches of
    # the file, so that no task gets the text of a whole archive.
    stretch = lambda offset: F.floor(offset / STRETCH)
    end = F.col("offset") + F.col("span")
    marks = cut.select("file", F.col("offset").alias("record"), end.alias("until"),
                       F.explode(F.sequence(stretch(F.col("offset")), stretch(end))).alias("stretch"))
    owned = (pieces.withColumn("stretch", stretch(F.col("offset"))).join(marks, ["file", "stretch"])
             .where("record <= offset and offset < until"))
    texts = owned.groupBy("file", F.col("record").alias("offset")).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("offset", "value"))), lambda x: x["value"]), MAGIC).alias("value"))
    payload = _payload(F.col("value"), F.col("head_bytes"), F.col("span"))
    return (cut.join(texts, ["file", "offset"]).join(last, "file")
            .where(F.col("offset") + F.col("span") + len(MAGIC) <= F.col("end"))
            .withColumn("own_digest", base32_sha1(payload))
            .withColumn("own_bytes", F.octet_length(payload).cast("long")).drop("value", "end"))
