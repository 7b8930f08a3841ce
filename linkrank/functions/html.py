"""Link references in stored HTML bodies, found with JVM regular expressions.

The rules follow what an HTML parser reports for links:

* ``href`` of ``a``, ``area`` and ``link`` tags and ``src`` of ``img``, ``frame``, ``iframe``
  and ``embed`` tags; tag and attribute names ignore case;
* values in double quotes, single quotes or unquoted (ending at white space or '>');
* comments and the bodies of ``script`` and ``style`` elements are skipped; an unclosed one
  runs to the end of the document;
* ``&amp;`` becomes ``&`` and surrounding white space is removed; an empty value is kept;
* ``<base>`` is not a link and changes nothing.

The whole body is scanned, however long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One pass from left to right: a comment, a script or style element, or a whole tag, in which
# '>' may stand inside quotes.  Possessive repeats keep long tags from using up the stack.
_INSIDE = r"""(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+"""
_MARKUP = (r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>])" + _INSIDE + r">.*?(?:</\1\s*>|\z)"
           r"|<[a-z]" + _INSIDE + r">")
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+|)"""


def _reference(tag: Column, tags: str, attribute: str) -> Column:
    """The first ``attribute`` of a tag if its name is one of ``tags``, with its quotes; else NULL."""
    others = rf"(?:[\s/]++(?!{attribute}[\s=/>])[^\s=/>]++(?:\s*+=\s*+{_VALUE})?+)*+"
    pattern = rf"(?is)^<(?:{tags})(?=[\s/]){others}[\s/]++{attribute}\s*+=\s*+({_VALUE})"
    return F.when(tag.rlike(pattern), F.regexp_extract(tag, pattern, 1))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _clean(value: Column) -> Column:
    quoted = value.rlike(r"""(?s)^(".*"|'.*')\z""")
    unquoted = F.when(quoted, value.substr(F.lit(2), F.length(value) - 2)).otherwise(value)
    decoded = F.replace(unquoted, F.lit("&amp;"), F.lit("&"))
    return F.regexp_replace(decoded, r"^\s+|\s+\z", "")


def link_references(html) -> Column:
    """All link references of a body, in document order, as an array of strings."""
    tags = F.filter(F.regexp_extract_all(_col(html), F.lit(_MARKUP), 0),
                    lambda t: t.rlike(r"(?i)^<(a|area|link|img|frame|iframe|embed)[\s/]"))
    found = F.transform(tags, lambda t: F.coalesce(
        _reference(t, "a|area|link", "href"), _reference(t, "img|frame|iframe|embed", "src")))
    return F.transform(F.filter(found, lambda v: v.isNotNull()), _clean)


_SKIPPED = r"<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>])" + _INSIDE + r">.*?(?:</\1\s*>|\z)"
_ANCHOR_TAG = r"(</?a(?=[\s/>])" + _INSIDE + ">)"
_ANCHOR = "\x01"  # stands before each anchor tag while a body is taken apart


def anchor_texts(html) -> Column:
    """``(href, text)`` of every ``a`` tag with an ``href``: what follows it up to the next ``a`` tag, opening or closing.

    Other tags vanish, ``&amp;`` becomes ``&``, and white space is one space between words.  Texts may be empty.
    """
    bare = F.regexp_replace(F.translate(_col(html), _ANCHOR, ""), rf"(?is){_SKIPPED}|{_ANCHOR_TAG.replace('(', '(?<kept>', 1)}|</?[a-z]{_INSIDE}>", "${kept}")
    pieces = F.filter(F.split(F.regexp_replace(bare, f"(?is){_ANCHOR_TAG}", f"{_ANCHOR}$1"), _ANCHOR), lambda p: p.rlike(r"(?i)^<a[\s/>]"))
    text = lambda p: F.trim(F.regexp_replace(F.replace(F.regexp_replace(p, f"(?is)^{_ANCHOR_TAG}", ""), F.lit("&amp;"), F.lit("&")), r"[ \t\r\n\f]+", " "))
    found = F.transform(pieces, lambda p: F.struct(_clean(_reference(p, "a", "href")).alias("href"), text(p).alias("text")))
    return F.filter(found, lambda a: a["href"].isNotNull())
