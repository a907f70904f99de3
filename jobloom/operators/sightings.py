"""Timestamp parsing, key generation and deduplication for raw posting sightings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampType

from jobloom.functions.identity import global_key, source_name
from jobloom.functions.placeholders import clean_columns
from jobloom.functions.values import finite_or_null, parse_number, parse_time, utc_day
from jobloom.operators.columns import (
    drop_duplicate_columns,
    ensure_columns,
    evaluate_once,
    union_all,
)
from jobloom.operators.ranking import top_per_group
from jobloom.portals import PORTAL_NAMES, Portal
from jobloom.schema import POSTING_COLUMNS

# Maps column names from legacy schemas to their current names.
LEGACY_NAMES = {"it_non_it": "category_primary"}


def parse_scraped_at(df: DataFrame) -> Column:
    """Return ``scraped_at`` as a timestamp, parsing it if it is stored as a string."""
    is_parsed = df.schema["scraped_at"].dataType == TimestampType()
    return F.col("scraped_at") if is_parsed else parse_time("scraped_at")


def parse_tax_confidence(df: DataFrame) -> Column:
    """Return ``tax_confidence`` as a finite number or null, parsing it if it is stored as a string."""
    is_parsed = df.schema["tax_confidence"].dataType == DoubleType()
    return (
        finite_or_null(F.col("tax_confidence"))
        if is_parsed
        else parse_number("tax_confidence")
    )


def latest_time(df: DataFrame) -> Column:
    """Return the maximum ``scraped_at`` as a scalar subquery that reads only that column."""
    return df.agg(F.max(parse_scraped_at(df))).scalar()


def with_global_key(df: DataFrame) -> DataFrame:
    """Add ``global_key`` and parse ``scraped_at``, leaving other columns unchanged."""
    return df.withColumns(
        {"global_key": global_key(), "scraped_at": parse_scraped_at(df)}
    )


def with_scrape_day(df: DataFrame) -> DataFrame:
    """Parse ``scraped_at``, drop rows without a valid timestamp and add the UTC date as ``day``."""
    parsed_df = evaluate_once(df, "scraped_at", parse_scraped_at(df))
    return parsed_df.filter(F.col("scraped_at").isNotNull()).withColumn(
        "day", utc_day("scraped_at")
    )


def dated_sightings(feed: DataFrame, *columns: str) -> DataFrame:
    """Return timestamped feed rows with their IDs, global key, source name and cleaned ``columns``."""
    identity = [global_key().alias("global_key"), source_name().alias("source")]
    return with_scrape_day(feed).select(
        "feed_id", "cycle_id", "scraped_at", "day", *identity, *clean_columns(*columns)
    )


def keep_latest_per_key(
    df: DataFrame, tie_breakers: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``global_key``, keeping the row with the latest ``scraped_at`` (nulls last).

    Each task deduplicates locally first, so even a heavily skewed key shuffles only one row per task.
    """
    order_by = [F.desc_nulls_last("scraped_at"), *tie_breakers]
    return top_per_group(df, ["global_key"], order_by, 1, "_rank").drop("_rank")


def newest_sightings(sightings: DataFrame) -> DataFrame:
    """Return the latest sighting per ``global_key``, breaking ties by highest ``feed_id`` (last to arrive)."""
    return keep_latest_per_key(sightings, [F.desc("feed_id")])


def current_postings(feed: DataFrame) -> DataFrame:
    """Return the latest raw feed row for each posting."""
    return newest_sightings(with_global_key(feed))


def portal_precedence() -> Column:
    """Return the position of the row's portal in ``PORTAL_NAMES``; lower values take precedence."""
    return F.array_position(F.lit(list(PORTAL_NAMES)), F.col("portal"))


def with_legacy_aliases(df: DataFrame) -> DataFrame:
    """Copy each legacy column to its current name, unless that column already exists."""
    columns = df.columns
    aliases = {
        new: F.col(old)
        for old, new in LEGACY_NAMES.items()
        if old in columns and new not in columns
    }
    return df.withColumns(aliases) if aliases else df


def union_portal_tables(tables: Mapping[Portal, DataFrame]) -> DataFrame:
    """Union the stored portal tables, adding ``global_key`` and each row's source ``portal``."""

    def standardize_table(portal: Portal, df: DataFrame) -> DataFrame:
        df = ensure_columns(
            with_legacy_aliases(drop_duplicate_columns(df)), POSTING_COLUMNS
        )
        parsed_cols = {
            "scraped_at": parse_scraped_at(df),
            "tax_confidence": parse_tax_confidence(df),
        }
        return df.withColumns(parsed_cols | {"portal": F.lit(portal.name)})

    return with_global_key(
        union_all(standardize_table(portal, df) for portal, df in tables.items())
    )


def deduplicate_stored(unioned_df: DataFrame) -> DataFrame:
    """Keep the latest stored row per posting, breaking ties by portal precedence, then lowest ``row_no``."""
    return keep_latest_per_key(unioned_df, [portal_precedence(), "row_no"])


def sort_newest_first(df: DataFrame, unique_col: str) -> DataFrame:
    """Sort newest first for publishing. ``unique_col`` lets Spark spread identical timestamps across tasks."""
    return df.orderBy(F.desc_nulls_last("scraped_at"), unique_col)
