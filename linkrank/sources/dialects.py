"""Writers for the rank-state text dialects: building lines and writing them as text files.

Comma dialect: ``url<TAB>rank<TAB>l1,l2`` (``url<TAB>rank`` when the links are NULL).
Bag dialect:   ``url<TAB>rank<TAB>{(l1),(l2)}`` with an empty rank field for a NULL rank.

Ids that hold a delimiter of the dialect can be percent-encoded (``%`` itself first), so
that decoding the files gives back exactly the same adjacency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions import text as T

# Characters that would break a comma-dialect line, and a bag-dialect line.
COMMA_DELIMITERS = ",\t"
BAG_DELIMITERS = ",(){}\t"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comma_line(url="url", rank="rank", links="links", encode: bool = False,
               rank_text: Column | None = None) -> Column:
    """A comma-dialect line; NULL links omit the third field."""
    u = _col(url)
    ls = _col(links)
    if encode:
        u = T.encode_id(u, COMMA_DELIMITERS)
        ls = F.transform(ls, lambda x: T.encode_id(x, COMMA_DELIMITERS))
    r = rank_text if rank_text is not None else T.rank_text(rank)
    head = F.concat(u, F.lit("\t"), F.coalesce(r, F.lit("")))
    return F.when(ls.isNull(), head).otherwise(F.concat(head, F.lit("\t"), F.array_join(ls, ",")))


def bag_line(url="url", rank="rank", links="links", encode: bool = False,
             rank_text: Column | None = None, escape_percent: bool = True) -> Column:
    """A bag-dialect line; a NULL rank is an empty field and NULL links an empty bag."""
    u = _col(url)
    ls = F.coalesce(_col(links), F.array().cast("array<string>"))
    if encode:
        u = T.encode_id(u, BAG_DELIMITERS, escape_percent)
        ls = F.transform(ls, lambda x: T.encode_id(x, BAG_DELIMITERS, escape_percent))
    r = rank_text if rank_text is not None else T.rank_text(rank)
    bag = F.concat(F.lit("{"), F.array_join(F.transform(ls, lambda x: F.concat(
        F.lit("("), x, F.lit(")"))), ","), F.lit("}"))
    return F.concat(u, F.lit("\t"), F.coalesce(r, F.lit("")), F.lit("\t"), bag)


def write_text(df: DataFrame, line: Column | str, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write one line per row as text, without header or quoting; ``compression`` is a codec that Spark's text reader knows."""
    df.select(_col(line).alias("value")).write.mode(mode).option("compression", compression).text(path)


def decode_comma_links(links_text) -> Column:
    """Links of a comma-dialect field with percent-encoded ids decoded again."""
    return F.transform(T.split_items(links_text), lambda x: T.decode_id(x, COMMA_DELIMITERS))
