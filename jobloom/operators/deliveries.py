"""Data quality checks for the collector feed: invalid rows, key reconciliation and low daily volume."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.identity import portal_key
from jobloom.functions.placeholders import clean
from jobloom.functions.values import parse_time, utc_day
from jobloom.operators.columns import union_all
from jobloom.operators.ranking import number_rows
from jobloom.portals import PORTAL_NAMES, Portal

# Up to this many portals, the latest cycle IDs are inlined as a scan filter; above it, a semi join is used.
MAX_INLINED_PORTALS = 100


def find_feed_issues(feed: DataFrame) -> DataFrame:
    """Return one row per feed row and issue. ``no_key`` rejects the row; timestamp and duplicate issues only warn."""
    missing_key = portal_key().isNull()
    invalid_timestamp = parse_time("scraped_at").isNull()
    flagged = feed.withColumns({"rejected": missing_key, "undated": invalid_timestamp})
    details = flagged.select(
        "feed_id",
        "portal",
        "rejected",
        "undated",
        F.when(F.col("rejected"), portal_key(F.col)).alias("raw_key"),
        F.when(F.col("undated"), F.col("scraped_at")).alias("raw_time"),
    )
    delivery_counts = details.groupBy(*details.columns).agg(
        F.count("*").alias("deliveries")
    )

    def build_issue(condition: Column, name: Column, raw_value: Column) -> Column:
        return F.when(
            condition, F.struct(name.alias("fault"), raw_value.alias("raw_value"))
        )

    timestamp_issue = F.when(clean("raw_time").isNull(), "no_time").otherwise(
        "bad_time"
    )
    issues = F.array(
        build_issue(F.col("rejected"), F.lit("no_key"), F.col("raw_key")),
        build_issue(F.col("undated"), timestamp_issue, F.col("raw_time")),
        build_issue(
            F.col("deliveries") > 1, F.lit("repeat"), F.lit(None).cast("string")
        ),
    )
    issues_df = delivery_counts.select("*", F.inline(F.array_compact(issues)))
    return issues_df.select(
        "feed_id", "fault", "portal", "raw_value", "deliveries", "rejected"
    )


def compare_keys(stored: Mapping[Portal, DataFrame], feed: DataFrame) -> DataFrame:
    """Count stored and feed rows per portal key, and classify the key as ``new``, ``common`` or ``stored_only``."""
    portal_feed = feed.filter(F.col("portal").isin(*PORTAL_NAMES))
    key_dfs = [
        portal_feed.select(
            "portal", portal_key().alias("portal_key"), F.lit(False).alias("is_stored")
        )
    ]
    for portal, table in stored.items():
        key_dfs.append(
            table.select(F.lit(portal.name), clean(portal.key), F.lit(True)).toDF(
                *key_dfs[0].columns
            )
        )
    counts = (
        union_all(key_dfs)
        .filter(F.col("portal_key").isNotNull())
        .groupBy("portal", "portal_key")
        .agg(
            F.count_if("is_stored").alias("stored_rows"),
            F.count_if(~F.col("is_stored")).alias("feed_rows"),
        )
    )
    status = (
        F.when(F.col("stored_rows") == 0, "new")
        .when(F.col("feed_rows") == 0, "stored_only")
        .otherwise("common")
    )
    return counts.select(
        "portal", "portal_key", status.alias("status"), "stored_rows", "feed_rows"
    )


def latest_cycle_rows(feed: DataFrame) -> DataFrame:
    """Return the rows from each portal's latest cycle."""
    latest = feed.groupBy("portal").agg(F.max("cycle_id").alias("cycle_id"))
    cycles = dict(latest.orderBy("portal").limit(MAX_INLINED_PORTALS + 1).collect())
    if not 0 < len(cycles) <= MAX_INLINED_PORTALS:
        return feed.join(latest, ["portal", "cycle_id"], "left_semi")
    latest_cycle_id = F.create_map(*map(F.lit, chain.from_iterable(cycles.items())))[
        F.col("portal")
    ]
    return feed.filter(
        F.col("cycle_id").isin(*cycles.values())
        & (F.col("cycle_id") == latest_cycle_id)
    )


def latest_keys(feed: DataFrame) -> DataFrame:
    """Return the keys from each portal's latest cycle, numbered in arrival order as ``line_no``."""
    keys = latest_cycle_rows(feed).select(
        "portal", "cycle_id", "feed_id", portal_key().alias("portal_key")
    )
    numbered = number_rows(
        keys.filter(F.col("portal_key").isNotNull()).distinct(),
        ["portal"],
        ["feed_id"],
        "line_no",
    )
    return numbered.select("portal", "line_no", "cycle_id", "portal_key")


def daily_volume(
    feed: DataFrame, baseline_days: int = 7, alert_below: float = 0.5
) -> DataFrame:
    """Compare each portal's row count per landing day, including days with no rows, to its trailing average.

    Each window partition holds one row per calendar day, regardless of the portal's volume.
    """
    counts = feed.groupBy("portal", utc_day("landed_at").alias("day")).agg(
        F.count_distinct("feed_id").alias("rows")
    )
    last_day = feed.agg(utc_day(F.max("landed_at"))).scalar()
    next_day = F.lead("day").over(Window.partitionBy("portal").orderBy("day"))
    daily = (
        counts.withColumn("silent_until", F.date_sub(next_day, 1))
        .withColumn("silent_until", F.coalesce("silent_until", last_day))
        .withColumn("landed_day", F.explode(F.sequence("day", "silent_until")))
        .withColumn(
            "row_count",
            F.when(F.col("landed_day") == F.col("day"), F.col("rows")).otherwise(0),
        )
    )
    window = (
        Window.partitionBy("portal")
        .orderBy("landed_day")
        .rowsBetween(-baseline_days, -1)
    )
    baseline = F.when(
        F.count("*").over(window) == baseline_days,
        F.sum("row_count").over(window) / baseline_days,
    )
    alert = F.coalesce(
        F.col("row_count") < F.col("baseline") * alert_below, F.lit(False)
    )
    return daily.select(
        "portal", "landed_day", "row_count", baseline.alias("baseline")
    ).withColumn("alert", alert)
