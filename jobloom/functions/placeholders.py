"""Policies that define which placeholder strings count as missing values.

Collectors, spreadsheets and exports each encode missing values differently, and jobs differ in which placeholders
they recognise and whether they trim first. Use ``clean`` in new code.
"""

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.functions.text import any_of, sql_literal, sql_text, sql_trimmed
from jobloom.schema import DETAIL_COLUMNS

UNKNOWN = "Unknown"

# Case-sensitive placeholders for missing values.
BASIC_PLACEHOLDERS = (
    "",
    "Non",
    "non",
    "N/A",
    "na",
    "NA",
    "-",
    "—",
    "None",
    "NONE",
    "nan",
    "<NA>",
)
PLACEHOLDERS = (*BASIC_PLACEHOLDERS, "<na>", "NaN", "NULL", "null")


def _placeholders_except(*excluded: str) -> tuple[str, ...]:
    return tuple(value for value in PLACEHOLDERS if value not in excluded)


@dataclass(frozen=True)
class MissingValuePolicy:
    """A rule for detecting missing values. Null is missing under every policy.

    Policies are applied to every column of wide tables, so each expression is cached and passed to Spark as a single
    SQL string rather than built from individual Column API calls.
    """

    values: tuple[str, ...]
    trim_first: bool = True
    fold_case: bool = False
    blank_is_missing: bool = False
    only_columns: tuple[str, ...] | None = None

    @lru_cache(maxsize=1024)
    def value(self, name: str) -> Column:
        """Return the column as a trimmed string, or null if the value is missing."""
        return F.expr(self._value(name))

    @lru_cache(maxsize=1024)
    def raw_value(self, name: str) -> Column:
        """Return the column as an untrimmed string, or null if the value is missing."""
        return F.expr(f"if({self._is_placeholder(name)}, NULL, {sql_text(name)})")

    @lru_cache(maxsize=1024)
    def label(self, name: str) -> Column:
        """Return the column as a trimmed string, or ``Unknown`` if the value is missing."""
        return F.expr(f"coalesce({self._value(name)}, {sql_literal(UNKNOWN)})")

    @lru_cache(maxsize=1024)
    def is_missing(self, name: str) -> Column:
        """Check whether the column value is null or a placeholder."""
        return F.expr(f"coalesce({self._is_placeholder(name)}, true)")

    def covers(self, name: str) -> bool:
        """Check whether this policy's placeholders apply to the column."""
        return self.only_columns is None or name in self.only_columns

    def _is_listed(self, sql_expr: str) -> str:
        if self.fold_case:
            return f"lower({sql_expr}) IN ({', '.join(sql_literal(value.lower()) for value in self.values)})"
        return f"{sql_expr} IN ({', '.join(map(sql_literal, self.values))})"

    def _is_placeholder(self, name: str) -> str:
        """Build a SQL predicate that matches placeholders.

        When the trimmed value is not needed, a regex generates less code than trimming and so runs faster.
        """
        if not (self.trim_first or self.blank_is_missing):
            return self._is_listed(sql_text(name))
        padding = r"\s*+" if self.trim_first else ""
        blank_alternative = r"|\s*+" if self.blank_is_missing else ""
        flags = "Ui" if self.fold_case else "U"
        pattern = rf"(?{flags})\A(?:{padding}{any_of(self.values)}{padding}{blank_alternative})\z"
        return f"{sql_text(name)} RLIKE {sql_literal(pattern)}"

    def _value(self, name: str) -> str:
        trimmed = sql_trimmed(name)
        is_missing = self._is_listed(trimmed if self.trim_first else sql_text(name))
        if self.blank_is_missing:
            is_missing = f"{trimmed} = '' OR {is_missing}"
        # Unlike an IF branch, an elt argument lets Spark reuse the trim subexpression from the condition.
        return f"elt(if({is_missing}, NULL, 1), {trimmed})"


UPSERT = MissingValuePolicy(BASIC_PLACEHOLDERS, trim_first=False)
MASTER = MissingValuePolicy(PLACEHOLDERS, trim_first=False, blank_is_missing=True)
SERIES = MissingValuePolicy(PLACEHOLDERS)
HIGHLIGHTS = MissingValuePolicy(_placeholders_except("<NA>", "NULL", "null"))
OVERVIEW = MissingValuePolicy(("", "None", "nan", "<NA>"))
BACKFILL = MissingValuePolicy(_placeholders_except("NULL", "null"), fold_case=True)
ENSURE = MissingValuePolicy(_placeholders_except("-", "—"), fold_case=True)
SPARSITY = MissingValuePolicy(
    ("", "Non", "non"),
    trim_first=False,
    only_columns=(
        *(name for name in DETAIL_COLUMNS if name not in ("title", "country")),
        "category_primary",
    ),
)

POLICIES = {
    "upsert": UPSERT,
    "master": MASTER,
    "series": SERIES,
    "highlights": HIGHLIGHTS,
    "overview": OVERVIEW,
    "backfill": BACKFILL,
    "ensure": ENSURE,
    "sparsity": SPARSITY,
}

# Missing values that an upsert may fill. Placeholders padded with whitespace still count as missing.
GAP = MissingValuePolicy(BASIC_PLACEHOLDERS)


def clean(name: str) -> Column:
    """Trim the column and replace any placeholder with null."""
    return SERIES.value(name)


def clean_columns(*names: str) -> list[Column]:
    """Apply ``clean`` to each column, preserving its name."""
    return [clean(name).alias(name) for name in names]
