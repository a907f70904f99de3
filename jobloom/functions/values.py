"""Lenient timestamp and number parsing: invalid values become null instead of failing the job.

These functions are independent of the session time zone and ANSI mode.
"""

import json
import sys
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.functions.text import column, trim

SECONDS_PER_DAY = 86_400

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_OFFSET = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"(?U)\A\s*+{pattern}\s*+\z")


@lru_cache
def parse_time(name: str) -> Column:
    """Parse a column of ISO dates or datetimes as timestamps, assuming UTC unless an offset is given."""
    text = column(name).cast("string")
    suffix = (
        F.when(_matches_pattern(text, _DATE + _CLOCK), "Z")
        .when(_matches_pattern(text, _DATE + _CLOCK + _OFFSET), "")
        .when(_matches_pattern(text, _DATE), "T00:00:00Z")
    )
    return F.concat(trim(name), suffix).try_cast("timestamp")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def days_before(timestamp: Column, days: Column | int) -> Column:
    """Subtract a number of 24-hour days from a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) - F.lit(SECONDS_PER_DAY * 1_000_000) * days
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) <= sys.float_info.max, number)


@lru_cache
def parse_number(name: str) -> Column:
    """Parse a string or numeric column as a double. Anything but a finite decimal, including NaN, becomes null."""
    return finite_or_null(
        F.when(
            _matches_pattern(column(name).cast("string"), _DECIMAL), trim(name)
        ).cast("double")
    )


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two decimals, or 0 if ``total`` is 0."""
    part = part.cast("decimal(25,0)")
    total = total.cast("decimal(25,0)")
    basis_points = F.call_function("div", part * 20_000 + total, total * 2)
    return F.when(total > 0, basis_points / 100).otherwise(0.0)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Encode nested Python data as a single literal, keeping the query plan small regardless of entry count."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
