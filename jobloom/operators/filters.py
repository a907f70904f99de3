"""Dashboard filters."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.text import column


@dataclass(frozen=True)
class Filters:
    """Filter conditions combined with AND. Null values never match.

    ``selections`` maps a column to its selected values, or to a single string, which is trimmed. Empty selections
    and unknown columns are ignored. ``keyword`` (a literal) and ``pattern`` (a regular expression) must both occur
    in the title and are matched case-insensitively.
    """

    selections: Mapping[str, Sequence[str] | str] = field(default_factory=dict)
    keyword: str = ""
    pattern: str = ""

    def condition(self, df: DataFrame) -> Column:
        """Build the filter predicate for ``df``. A null result means the row does not match."""
        conditions = []
        for name, selection in self.selections.items():
            values = list(
                filter(None, [selection.strip()])
                if isinstance(selection, str)
                else selection
            )
            if values and name in df.columns:
                conditions.append(column(name).isin(values))
        if keyword := self.keyword.strip().lower():
            conditions.append(F.lower("title").contains(keyword))
        if self.pattern:
            conditions.append(F.col("title").rlike(f"(?iu){self.pattern}"))
        return reduce(and_, conditions, F.lit(True))

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows that match all conditions."""
        return df.filter(self.condition(df))


def count_matches(df: DataFrame, filters: Mapping[str, Filters]) -> DataFrame:
    """Count the rows matching each named filter, along with the total row count, in a single scan."""
    counts = F.array(
        *(F.count_if(filter_set.condition(df)) for filter_set in filters.values())
    )
    counts_by_name = F.map_from_arrays(F.lit(list(filters)), "counts")
    totals = df.agg(counts.alias("counts"), F.count("*").alias("total_rows"))
    return totals.select(
        F.explode(counts_by_name).alias("filter_name", "matching_rows"), "total_rows"
    )
