"""URL expressions: host extraction, canonical form, RFC 3986 resolution, asset and robots tests.

Everything is built from Spark SQL string, regex and higher-order functions so that it runs
inside the JVM over whole columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The crawler never fetches a URL whose whole lower-cased text ends in one of these suffixes.
ASSET_SUFFIXES = [".css", ".js", ".gif", ".jpg", ".png", ".mp3", ".zip", ".gz"]
ASSET_PATTERN = "(" + "|".join(ASSET_SUFFIXES).replace(".", r"\.") + r")\z"

_ABSOLUTE = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^#]*)(#.*)?\z"
_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def host_of(url) -> Column:
    """Host of a URL: text after the first '://' up to '/', '?', '#' or the end, lower-cased,
    without ':port'.  NULL when the text has no '://'."""
    u = _col(url)
    authority = F.regexp_extract(u, r"://([^/?#]*)", 1)
    return F.when(F.instr(u, "://") > 0,
                  F.lower(F.regexp_replace(authority, r":[^:]*\z", "")))


def is_asset(url) -> Column:
    """True when the whole lower-cased text ends in an asset file extension."""
    return F.coalesce(F.lower(_col(url)).rlike(ASSET_PATTERN), F.lit(False))


def canonical_url(url) -> Column:
    """Canonical form used to compare pages, links and seeds.

    Lower-cases scheme and host, drops a default port (:80 for http, :443 for https) and the
    fragment, and writes an empty path as '/'.  Path, query, percent-escapes and non-ASCII text
    are kept.  Text that is not an absolute ``scheme://`` URL loses only its fragment.
    """
    u = _col(url)
    scheme = F.lower(F.regexp_extract(u, _ABSOLUTE, 1))
    authority = F.lower(F.regexp_extract(u, _ABSOLUTE, 2))
    rest = F.regexp_extract(u, _ABSOLUTE, 3)
    authority = (
        F.when((scheme == "http") & authority.endswith(":80"),
               F.regexp_replace(authority, r":80\z", ""))
        .when((scheme == "https") & authority.endswith(":443"),
              F.regexp_replace(authority, r":443\z", ""))
        .otherwise(authority)
    )
    rest = F.when((rest == "") | rest.startswith("?"), F.concat(F.lit("/"), rest)).otherwise(rest)
    absolute = F.concat(scheme, F.lit("://"), authority, rest)
    return F.when(u.rlike(_ABSOLUTE), absolute).otherwise(F.regexp_replace(u, r"(?s)#.*\z", ""))


def is_http_url(url) -> Column:
    """True for an absolute http or https URL with a non-empty host."""
    return F.coalesce(F.lower(_col(url)).rlike(r"^https?://[^/?#]+"), F.lit(False))


def url_path(url) -> Column:
    """Path and query of an absolute URL (after the host), fragment removed, '/' when empty."""
    rest = F.regexp_replace(F.regexp_extract(_col(url), r"(?s)^[^:/?#]+://[^/?#]*(.*)\z", 1),
                            r"(?s)#.*\z", "")
    return F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))


def remove_dot_segments(path) -> Column:
    """RFC 3986 section 5.2.4 on an absolute path, as a fold over its '/'-separated segments."""
    p = _col(path)
    segments = F.slice(F.split(p, "/"), 2, 1 << 30)
    stack = F.aggregate(
        segments,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segments, -1)
    trailing = F.coalesce(last.isin(".", ".."), F.lit(False))
    joined = F.concat(F.lit("/"), F.array_join(stack, "/"))
    with_slash = F.when(trailing & (F.size(stack) > 0), F.concat(joined, F.lit("/"))).otherwise(joined)
    return F.when(p.startswith("/"), with_slash).otherwise(p)


def _dedot(path: Column) -> Column:
    """Remove dot segments only where there are any, so most rows skip the fold."""
    return F.when(path.rlike(r"(^|/)\.\.?(/|\z)"), remove_dot_segments(path)).otherwise(path)


def resolve_url(base, href) -> Column:
    """Resolve reference ``href`` against absolute ``base`` per RFC 3986 (section 5.2).

    The result keeps the reference's query and fragment; dot segments are removed from the
    path.  Returns NULL when ``base`` is not an absolute ``scheme://`` URL and ``href`` is
    not absolute either.  Each case only chooses the target's authority, path and query;
    the path is cleaned of dot segments once, at the end.
    """
    b = _col(base)
    r = _col(href)
    b_scheme = F.regexp_extract(b, _ABSOLUTE, 1)
    b_auth = F.regexp_extract(b, _ABSOLUTE, 2)
    b_rest = F.regexp_extract(b, _ABSOLUTE, 3)            # path and query, no fragment
    b_path = F.regexp_extract(b_rest, r"^([^?]*)", 1)
    b_query = F.regexp_extract(b_rest, r"(?s)(\?.*)\z", 1)

    r_nofrag = F.regexp_replace(r, r"(?s)#.*\z", "")
    r_frag = F.regexp_extract(r, r"(?s)(#.*)\z", 1)
    r_scheme = F.regexp_extract(r_nofrag, _SCHEME, 1)
    # the reference without its scheme, then split into authority, path and query
    r_tail = F.regexp_replace(r_nofrag, _SCHEME, "")
    r_has_auth = r_tail.startswith("//")
    r_auth = F.regexp_extract(r_tail, r"^//([^/?#]*)", 1)
    r_pq = F.when(r_has_auth, F.regexp_replace(r_tail, r"^//[^/?#]*", "")).otherwise(r_tail)
    r_path = F.regexp_extract(r_pq, r"^([^?]*)", 1)
    r_query = F.regexp_extract(r_pq, r"(?s)(\?.*)\z", 1)

    has_scheme = r_scheme != ""
    base_dir = F.when((b_auth != "") & (b_path == ""), F.lit("/"))\
        .otherwise(F.regexp_extract(b_path, r"^(.*/)", 1))
    scheme = F.when(has_scheme, r_scheme).otherwise(b_scheme)
    auth = F.when(has_scheme | r_has_auth, r_auth).otherwise(b_auth)
    path = (F.when(has_scheme | r_has_auth | r_path.startswith("/"), r_path)
            .when(r_path == "", b_path)
            .otherwise(F.concat(base_dir, r_path)))
    query = F.when(has_scheme | r_has_auth | (r_path != "") | (r_query != ""), r_query)\
        .otherwise(b_query)
    hierarchical = F.concat(scheme, F.lit("://"), auth, _dedot(path), query, r_frag)
    opaque = F.concat(r_scheme, F.lit(":"), r_tail, r_frag)  # e.g. mailto:, javascript:
    return (F.when(has_scheme & ~r_has_auth, opaque)
            .when(~has_scheme & ~b.rlike(_ABSOLUTE), F.lit(None).cast("string"))
            .otherwise(hierarchical))
