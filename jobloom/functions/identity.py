"""Key expressions that identify a posting within its portal and across portals.

The expressions require the raw posting columns and ``portal``.
"""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.functions.placeholders import SERIES, clean
from jobloom.functions.text import normalize, trim
from jobloom.portals import PORTALS

DEFAULT_KEY = "job_url"

# Input columns for each key type.
PORTAL_KEY_COLUMNS = (
    "portal",
    *sorted({DEFAULT_KEY, *(portal.key for portal in PORTALS)}),
)
GLOBAL_KEY_COLUMNS = (
    "portal",
    "source",
    "job_url",
    "job_id",
    "title",
    "company",
    "location",
)


def _clean_fallback(name: str) -> Column:
    """Return the same result as ``clean`` with less generated code. Slower, so meant for rarely evaluated fallbacks.

    If ``clean`` is used throughout, the global key alone makes a scan's generated method too large for the JVM to
    compile.
    """
    return trim(SERIES.raw_value(name))


@lru_cache
def source_name(read: Callable[[str], Column] = clean) -> Column:
    """Return the lowercased ``source``, falling back to ``portal`` if it is missing."""
    return F.coalesce(F.lower(read("source")), F.col("portal"))


def portal_key(read: Callable[[str], Column] = clean) -> Column:
    """Return the posting's key within its portal, or null if missing. Pass ``read=F.col`` for the raw value."""
    key = read(DEFAULT_KEY)
    for portal in PORTALS:
        if portal.key != DEFAULT_KEY:
            key = F.when(F.col("portal") == portal.name, read(portal.key)).otherwise(
                key
            )
    return key


@lru_cache
def global_key() -> Column:
    """Build the cross-portal key: the URL, falling back to source and id, then source, title, company and location."""
    source = source_name(_clean_fallback)
    id_key = F.concat(source, F.lit(":"), _clean_fallback("job_id"))
    parts = [source, *map(_clean_fallback, ("title", "company", "location"))]
    text_key = F.btrim(
        F.concat_ws(":", *(F.coalesce(F.lower(part), F.lit("")) for part in parts)),
        F.lit(":"),
    )
    return F.coalesce(clean("job_url"), id_key, text_key)


def global_key_kind() -> Column:
    """Return the type of the global key: ``url``, ``id`` or ``text``."""
    return (
        F.when(clean("job_url").isNotNull(), "url")
        .when(clean("job_id").isNotNull(), "id")
        .otherwise("text")
    )


def vacancy_match_columns() -> list[Column]:
    """Return the normalized title, company and location used to match listings of the same vacancy."""
    return [
        normalize(clean(name)).alias(name) for name in ("title", "company", "location")
    ]
