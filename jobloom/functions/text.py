"""Unicode-aware helpers for whitespace, word boundaries and pattern matching."""

import re
from collections.abc import Iterable, Mapping
from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = " \t\n\v\f\r\x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# A letter, digit or underscore. Including a letter above U+FFFF makes Java lookbehinds operate on whole code points.
WORD = "[\\p{L}\\p{N}_\U00010400]"
WORD_START = f"(?<!{WORD})"
WORD_END = f"(?!{WORD})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@lru_cache(maxsize=1024)
def _quoted_col(name: str) -> Column:
    return F.col(_quote_identifier(name))


def column(value: Column | str) -> Column:
    """Resolve a name to a top-level column, even if it contains dots. A Column is returned unchanged."""
    return _quoted_col(value) if isinstance(value, str) else value


def sql_literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_text(name: str) -> str:
    """Build a SQL expression that casts the column to a string."""
    return f"CAST({_quote_identifier(name)} AS STRING)"


def sql_trimmed(name: str) -> str:
    """Build a SQL expression that trims the column.

    Nearly all values start and end with a visible ASCII character and can skip the trim. This fast-path check takes
    a quarter of the time of trimming with a character set.
    """
    text = sql_text(name)
    last_byte = f"substr(CAST({text} AS BINARY), -1)"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return f"if({is_trimmed}, {text}, btrim({text}, {sql_literal(WHITE_SPACE)}))"


def trim(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return (
        F.expr(sql_trimmed(text))
        if isinstance(text, str)
        else F.btrim(text, F.lit(WHITE_SPACE))
    )


def collapse_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse each internal run of whitespace to a single space.

    When given a column name, a fast path skips the replacement for printable ASCII without double spaces. Most values
    qualify, and the check is cheaper than searching for whitespace.
    """
    whitespace_pattern = r"(?U)\s(?:\s+|(?<! ))"
    value = column(text)
    collapsed = F.regexp_replace(value, whitespace_pattern, " ")
    if isinstance(text, str):
        collapsed = F.when(
            value.rlike(r"\A[ -~]*\z") & ~value.contains("  "), value
        ).otherwise(collapsed)
    return F.trim(collapsed)


def normalize(text: Column | str) -> Column:
    """Lowercase the text and collapse its whitespace for comparison."""
    return F.lower(collapse_whitespace(text))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return null_if_empty(trim(text))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal substrings."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def first_matching_label(
    text: Column, phrases_by_label: Mapping[str, Iterable[str]]
) -> Column:
    """Return the first label, in mapping order, with a phrase that is a substring of the text."""
    return F.coalesce(
        *(
            F.when(contains_any(text, phrases), label)
            for label, phrases in phrases_by_label.items()
        )
    )


def extract_group(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or null if there is no match or the group is empty."""
    return null_if_empty(F.regexp_extract(text, pattern, group))


def any_of(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the literal strings."""
    return "(?:" + "|".join(map(re.escape, literals)) + ")"


def split_list(text: Column, separator: str) -> Column:
    """Split the text on a regex into trimmed, non-empty items. Null text yields an empty array."""
    return F.array_remove(
        F.transform(F.split(F.coalesce(text, F.lit("")), separator), trim), ""
    )


def join_list(items: Column) -> Column:
    """Join non-null items into a comma-separated string, returning null if the result is empty."""
    return null_if_empty(F.array_join(items, ", "))


def single_line(text: Column | str) -> Column:
    """Percent-encode line breaks so that each value occupies exactly one line of a text file."""
    return F.replace(
        F.replace(column(text), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
