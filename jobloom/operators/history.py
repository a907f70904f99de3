"""Posting lifetimes and field-level change detection, derived from successive sightings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.identity import global_key
from jobloom.functions.text import column
from jobloom.functions.values import days_before
from jobloom.operators.cleaning import squash_texts
from jobloom.operators.columns import stack_columns
from jobloom.operators.salting import mark_hot_groups
from jobloom.sources.scratch import checkpoint

# A posting counts as still listed if it was seen within this many days of the latest sighting in the dataset.
STILL_LISTED_DAYS = 7

# Number of low-order feed_id bits that vary within a small or large block of a hot key's sightings. Regardless of
# the ID distribution, no task has to sort more than 2**24 sightings or runs for a single posting.
SMALL_BLOCK_BITS = 16
LARGE_BLOCK_BITS = 40

_FIELD_KEYS = ["global_key", "column_name"]


def compute_posting_lifetimes(
    sightings: DataFrame, latest_timestamp: Column
) -> DataFrame:
    """Compute each posting's first and last seen times, sighting counts and longest gap between sightings.

    Only distinct days are collected into an array, so its size is bounded by the date range.
    """
    lifetimes = (
        sightings.select("global_key", "feed_id", "cycle_id", "scraped_at", "day")
        .distinct()
        .groupBy("global_key")
        .agg(
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
            F.count("*").alias("sightings"),
            F.count_distinct("cycle_id").alias("cycles"),
            F.sort_array(F.collect_set("day")).alias("days"),
        )
    )
    gaps = F.transform(
        "days", lambda day, index: F.datediff(day, F.get("days", index - 1))
    )
    return lifetimes.withColumns(
        {
            "days_seen": F.size("days").cast("bigint"),
            "longest_gap_days": F.coalesce(F.array_max(gaps), F.lit(0)),
            "still_listed": F.col("last_seen")
            >= days_before(latest_timestamp, STILL_LISTED_DAYS),
        }
    ).drop("days")


def _change_points(sightings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the field values that differ, ignoring case, from the previous non-null value in their block.

    For hot keys, each block's first non-null value is also returned. Every row includes the first and last
    non-null values of its block.
    """
    block_window = Window.partitionBy("global_key", "block").orderBy("feed_id")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def with_window_values(value: Column) -> Column:
        return F.struct(
            value.alias("value"),
            F.last(value, ignorenulls=True).over(preceding_window).alias("previous"),
            F.first(value, ignorenulls=True)
            .over(full_window)
            .alias("first_seen_value"),
            F.last(value, ignorenulls=True).over(full_window).alias("last_seen_value"),
        )

    windowed = sightings.withColumns(
        {name: with_window_values(column(name)) for name in columns}
    )
    unpivoted = windowed.select(
        "*",
        stack_columns({name: column(name) for name in columns}, "column_name", "cell"),
    )
    value = F.col("cell.value")
    previous = F.col("cell.previous")
    is_hot_block_start = F.col("is_hot") & value.isNotNull() & previous.isNull()
    return unpivoted.filter(
        (F.lower(value) != F.lower(previous)) | is_hot_block_start
    ).select(
        *_FIELD_KEYS,
        "block",
        "feed_id",
        F.lower(value).alias("version"),
        "cell.first_seen_value",
        "cell.last_seen_value",
        previous.isNotNull().cast("int").alias("changes"),
    )


def _aggregate_runs(runs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Aggregate each group into one run with its starting ``feed_id``, first and last values, and change count."""
    return runs.groupBy(*group_cols).agg(
        F.min("feed_id").alias("feed_id"),
        F.min_by("first_seen_value", "feed_id").alias("first_seen_value"),
        F.max_by("last_seen_value", "feed_id").alias("last_seen_value"),
        F.sum("changes").alias("changes"),
    )


def _merge_block_runs(runs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Merge each group's per-block runs, counting a change wherever the value differs across a block boundary."""
    previous = F.lag("last_seen_value").over(
        Window.partitionBy(*group_cols).orderBy("feed_id")
    )
    boundary_change = F.when(
        F.lower(previous) != F.lower("first_seen_value"), 1
    ).otherwise(0)
    return _aggregate_runs(
        runs.withColumn("changes", F.col("changes") + boundary_change), group_cols
    )


def detect_field_changes(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find which of ``columns`` changed for each posting, ignoring missing values, case and whitespace differences.

    Counting changes requires ordering a posting's sightings. A regular key uses a single window partition, and only
    its changes are passed downstream. A hot key is split into ``feed_id`` blocks, which are merged in two stages:
    first into larger blocks, then into one result.
    """
    keyed = feed.select(global_key().alias("global_key"), "feed_id", *columns)
    sightings = mark_hot_groups(
        squash_texts(keyed.distinct(), columns), "global_key", counted=keyed
    )
    small_block = F.when(F.col("is_hot"), F.shiftright("feed_id", SMALL_BLOCK_BITS))
    change_points = _change_points(sightings.withColumn("block", small_block), columns)
    by_version = checkpoint(
        _aggregate_runs(change_points, [*_FIELD_KEYS, "block", "version"])
    )

    all_versions = by_version.withColumn(
        "version", F.explode(F.array("version", F.lower("first_seen_value")))
    )
    version_counts = all_versions.groupBy(_FIELD_KEYS).agg(
        F.count_distinct("version").alias("versions")
    )

    runs = _aggregate_runs(by_version, [*_FIELD_KEYS, "block"])
    runs = _merge_block_runs(
        runs.withColumn("block", F.shiftright("feed_id", LARGE_BLOCK_BITS)),
        [*_FIELD_KEYS, "block"],
    )
    changed = (
        _merge_block_runs(runs, _FIELD_KEYS)
        .filter(F.col("changes") > 0)
        .join(version_counts, _FIELD_KEYS)
    )
    return changed.select(
        *_FIELD_KEYS, "versions", "changes", "first_seen_value", "last_seen_value"
    )
