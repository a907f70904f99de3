"""Parse work mode, experience requirements and salary from free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.functions.text import extract_group, contains_any, first_matching_label

# Phrases that indicate each label, highest-priority label first. All are matched as lowercase substrings.
WORK_MODES = {
    "Hybrid": ("hybrid",),
    "Remote": ("remote", "work from home", "wfh"),
    "On-site": ("on-site", "onsite", "on site"),
}
CURRENCIES = {"NPR": ("npr", "rs", "रु")}
PAY_PERIODS = {"month": ("month",), "year": ("year", "annum"), "day": ("day",)}
UNDISCLOSED_PAY_PHRASES = ("not disclosed", "based on experience", "negotiable")
NO_EXPERIENCE_PHRASES = ("not required", "no experience")

_YEARS = r"(?<![0-9])([0-9]++(?:\.[0-9]++)?)"

# (pattern, capture group of the maximum) pairs, most specific first. Group 1 always captures the minimum.
_EXPERIENCE_PATTERNS = (
    (rf"(?U){_YEARS}\s*-\s*{_YEARS}\s*year", 2),
    (rf"(?U){_YEARS}\s*\+\s*year", None),
    (rf"(?U)more than\s*{_YEARS}\s*year", None),
    (rf"(?U){_YEARS}\s*year", 1),
)

# A digit sequence that fits in a bigint; longer sequences are ids or phone numbers rather than salaries.
_AMOUNT = r"(?<![0-9])[0-9]{1,18}+(?![0-9])"


def infer_work_mode(*texts: Column | str) -> Column:
    """Infer ``Hybrid``, ``Remote`` or ``On-site`` from the concatenated texts, or return null if none matches."""
    return first_matching_label(
        F.lower(F.array_join(F.array(*texts), " ", "")), WORK_MODES
    )


def parse_experience(demand: Column | str) -> Column:
    """Parse an experience requirement into a struct of ``min_years`` and ``max_years``.

    ``max_years`` is null for open-ended ranges. The struct is null if no requirement is recognised.
    """

    def build_range(min_years: Column, max_years: Column) -> Column:
        return F.struct(
            min_years.cast("double").alias("min_years"),
            max_years.cast("double").alias("max_years"),
        )

    text = F.lower(demand)
    parsed = F.when(
        contains_any(text, NO_EXPERIENCE_PHRASES), build_range(F.lit(0), F.lit(0))
    )
    for pattern, max_group in _EXPERIENCE_PATTERNS:
        max_years = (
            extract_group(text, pattern, max_group) if max_group else F.lit(None)
        )
        parsed = parsed.when(
            text.rlike(pattern), build_range(extract_group(text, pattern), max_years)
        )
    return parsed


def parse_salary(pay: Column | str) -> Column:
    """Parse a salary into a struct of ``salary_min``, ``salary_max``, ``currency`` and ``period``.

    Returns null if the salary is undisclosed. Every integer in the text counts as an amount. Commas are treated as
    digit group separators, but a decimal point splits a number into two amounts.
    """
    text = F.lower(pay)
    normalized_pay = F.translate(pay, "०१२३४५६७८९,", "0123456789")
    amounts = F.regexp_extract_all(normalized_pay, F.lit(_AMOUNT), 0).cast(
        "array<bigint>"
    )
    return F.when(
        ~contains_any(text, UNDISCLOSED_PAY_PHRASES),
        F.struct(
            F.array_min(amounts).alias("salary_min"),
            F.array_max(amounts).alias("salary_max"),
            first_matching_label(text, CURRENCIES).alias("currency"),
            first_matching_label(text, PAY_PERIODS).alias("period"),
        ),
    )
