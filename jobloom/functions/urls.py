"""URL resolution and encoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*:"

# Scheme, authority, path, query and fragment with their delimiters (RFC 3986, appendix B).
_COMPONENTS = rf"(?s)\A({_SCHEME})?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"


def _parse_components(url: Column) -> list[Column]:
    return [F.regexp_extract(url, _COMPONENTS, group) for group in range(1, 6)]


def url_path(url: Column) -> Column:
    """Extract the path from a URL, even if the rest of the URL is malformed."""
    return F.regexp_extract(url, _COMPONENTS, 3)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in a path without traversing above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == "/.", acc)
            .otherwise(F.concat(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "(?=/)")
    return F.when(
        path.contains("/."), F.aggregate(segments, F.lit(""), apply_segment)
    ).otherwise(path)


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` (RFC 3986, section 5.2). An absolute href is returned unchanged."""
    scheme, base_authority, base_path, base_query, _ = _parse_components(base)
    _, authority, path, query, fragment = _parse_components(href)
    base_dir = F.when((base_path == "") & (base_authority != ""), "/").otherwise(
        F.regexp_extract(base_path, r"(?s)\A.*/", 0)
    )
    origin = F.concat(
        scheme, F.when(href.startswith("//"), authority).otherwise(base_authority)
    )
    full_path = F.when(href.startswith("/"), path).otherwise(F.concat(base_dir, path))
    return (
        F.when(href.rlike(rf"\A{_SCHEME}"), href)
        .when(href.startswith("?"), F.concat(origin, base_path, href))
        .when(
            href.startswith("#") | (href == ""),
            F.concat(origin, base_path, base_query, href),
        )
        .otherwise(F.concat(origin, _remove_dot_segments(full_path), query, fragment))
    )


def without_fragment(url: Column) -> Column:
    """Strip the ``#`` fragment from a URL."""
    return F.substring_index(url, "#", 1)


def form_encode(text: Column) -> Column:
    """Form-encode a query value: keep letters, digits and ``_.-~``; encode spaces as ``+``, other bytes as ``%XX``."""
    return F.replace(
        F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")),
        F.lit("%7E"),
        F.lit("~"),
    )
