"""Extract keywords from titles and match text against keyword tables."""

from collections.abc import Sequence

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from jobloom.functions.substrings import (
    SearchPattern,
    is_word_character,
    find_pattern_indexes,
)
from jobloom.functions.text import any_of
from jobloom.functions.values import nested_literal

# Words that do not indicate the job type: function words, posting boilerplate and seniority levels.
STOP_WORDS = """
    and or the an to for in of on with at by from is are as be you we our their they
    job jobs role vacancy hiring required requirement
    manager officer associate executive assistant senior junior
""".split()

_KEYWORD_CHARACTER = "[a-z0-9+#.]"
_TITLE_KEYWORD = (
    f"(?<!{_KEYWORD_CHARACTER})"
    f"(?!(?:[0-9]++|{any_of(STOP_WORDS)})(?!{_KEYWORD_CHARACTER}))"
    f"{_KEYWORD_CHARACTER}{{2,}}"
)

_TERMS_TYPE = (
    "array<struct<term_id bigint, term_list string, domain_l1 string, weight bigint>>"
)
_PLACES_TYPE = "array<struct<place string, country string>>"


def title_keywords(title: Column | str) -> Column:
    """Extract title keywords in order, excluding numbers and stop words. ``c++`` and ``node.js`` are single tokens."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(title, F.lit(""))), F.lit(_TITLE_KEYWORD), 0
    )


def _build_search_pattern(term: Row) -> SearchPattern:
    """Build a search pattern that enforces the term's word boundary flags.

    A boundary has a word character on exactly one side, so the adjacent character must be of the opposite class to
    the term's first or last character.
    """
    return SearchPattern(
        term.term,
        word_before=not is_word_character(term.term[:1]) if term.edge_before else None,
        word_after=not is_word_character(term.term[-1:]) if term.edge_after else None,
    )


def _terms_at(indexes: Column, terms: Sequence[Row]) -> Column:
    lookup = nested_literal([term.asDict() for term in terms], _TERMS_TYPE)
    return F.transform(indexes, lambda index: lookup[index])


def matching_terms(text: Column, terms: Sequence[Row]) -> Column:
    """Return the keyword rows whose term occurs in the text, respecting each row's word boundary flags."""
    return _terms_at(
        find_pattern_indexes(text, [_build_search_pattern(term) for term in terms]),
        terms,
    )


def standalone_terms(text: Column, terms: Sequence[Row]) -> Column:
    """Return the keyword rows whose term occurs in the text with no word character on either side."""
    return _terms_at(
        find_pattern_indexes(
            text, [SearchPattern(term.term, False, False) for term in terms]
        ),
        terms,
    )


def total_weight(matches: Column) -> Column:
    """Sum the weights in a ``matching_terms`` result."""
    return F.aggregate(
        matches.weight, F.lit(0).cast("bigint"), lambda total, weight: total + weight
    )


def find_place(location: Column, places: Sequence[Row]) -> Column:
    """Return the ``place`` and ``country`` of the first entry in ``places`` found in a lowercase location.

    Locations are only a few words long, so checking each place in the JVM is cheaper than calling a Python UDF.
    """
    lookup = nested_literal([place.asDict() for place in places], _PLACES_TYPE)
    return F.when(
        location.isNotNull(),
        F.get(F.filter(lookup, lambda entry: location.contains(entry.place)), 0),
    )
