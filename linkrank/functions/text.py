"""Column expressions for the tab-separated text dialects.

All helpers return JVM-side Column expressions so that parsing stays inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# A rank written as text: a plain decimal or a decimal with an exponent, as Java's
# Float.toString and Double.toString write them ("0.15", "2.3732090E-01", "1.0E7").
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_tab(line) -> Column:
    return F.instr(_col(line), TAB) > 0


def field(line, index: int) -> Column:
    """The 0-based ``index``-th TAB-separated field, NULL when the line has fewer fields."""
    return F.get(F.split(_col(line), TAB), index)


def first_field(line) -> Column:
    """Text before the first TAB, or the whole line when it has none."""
    return F.substring_index(_col(line), TAB, 1)


def fields_limited(line, limit: int) -> Column:
    """Split on TAB into at most ``limit`` pieces; the last piece keeps any further TABs."""
    return F.split(_col(line), TAB, limit)


def parse_number(text) -> Column:
    """The double in ``text`` when it is a decimal or E-notation number, else NULL."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_number(text) -> Column:
    return F.coalesce(_col(text).rlike(NUMBER_PATTERN), F.lit(False))


def split_items(text, sep: str = ",") -> Column:
    """Split a list field on ``sep`` and drop empty items; NULL text gives NULL."""
    return F.filter(F.split(_col(text), sep), lambda x: x != F.lit(""))


def encode_id(c, chars: str, escape_percent: bool = True) -> Column:
    """Percent-encode each character of ``chars`` inside an id.

    With ``escape_percent`` a literal ``%`` is encoded first, so that decoding restores the
    original text exactly even when the id already holds percent-escapes.
    """
    out = F.replace(_col(c), F.lit("%"), F.lit("%25")) if escape_percent else _col(c)
    for ch in chars:
        out = F.replace(out, F.lit(ch), F.lit("%{:02X}".format(ord(ch))))
    return out


def decode_id(c, chars: str) -> Column:
    """Reverse :func:`encode_id` for the same ``chars``."""
    out = _col(c)
    for ch in chars:
        out = F.replace(out, F.lit("%{:02X}".format(ord(ch))), F.lit(ch))
    return F.replace(out, F.lit("%25"), F.lit("%"))


def rank_text(rank) -> Column:
    """Rank as text; NULL stays NULL."""
    return _col(rank).cast("string")
