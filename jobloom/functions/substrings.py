"""Multi-pattern substring search.

Spark has no built-in multi-pattern search, and a regex with a few hundred keywords takes about ten times as long
as an Aho-Corasick automaton. Only the search runs in Python, on Arrow batches; the matches are interpreted by
column expressions.
"""

import sys
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SearchPattern(NamedTuple):
    """A literal search string. On each side, a word character is required (True), forbidden (False) or ignored (None)."""

    text: str
    word_before: bool | None = None
    word_after: bool | None = None


def is_word_character(character: str) -> bool:
    """Check for a Unicode letter, digit or underscore. An empty string (an out-of-range slice) returns False."""
    return character.isalnum() or character == "_"


def _build_matcher(patterns: Sequence[SearchPattern]) -> Callable[[str], list[int]]:
    entries_by_text = defaultdict(list)
    for index, pattern in enumerate(patterns):
        entries_by_text[pattern.text].append(
            (index, len(pattern.text), pattern.word_before, pattern.word_after)
        )
    empty_pattern_entries = entries_by_text.pop("", None)
    automaton = ahocorasick.Automaton()
    for word, entries in entries_by_text.items():
        automaton.add_word(word, entries)
    automaton.make_automaton()

    def search(text: str) -> list[int]:
        occurrences = automaton.iter(text) if entries_by_text else ()
        if empty_pattern_entries:
            occurrences = [
                *occurrences,
                *((end_pos, empty_pattern_entries) for end_pos in range(-1, len(text))),
            ]
        matched_indexes = {
            index
            for end_pos, entries in occurrences
            for index, length, word_before, word_after in entries
            if word_before is None
            or word_before
            == is_word_character(text[end_pos - length : end_pos - length + 1])
            if word_after is None
            or word_after == is_word_character(text[end_pos + 1 : end_pos + 2])
        }
        return sorted(matched_indexes)

    return search


def find_pattern_indexes(text: Column, patterns: Sequence[SearchPattern]) -> Column:
    """Return the indexes of the patterns found in the text in ascending order, or null if the text is null."""

    @F.arrow_udf("array<int>")
    def match_patterns(texts: pa.Array) -> pa.Array:
        search = _build_matcher(patterns)
        matches = [
            None if value is None else search(value)
            for value in texts.to_numpy(zero_copy_only=False)
        ]
        return pa.array(matches, pa.list_(pa.int32()))

    return match_patterns(F.make_valid_utf8(text))
