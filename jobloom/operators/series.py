"""Time series counts. Inputs must have ``scraped_at`` and ``day`` columns.

Distinct counts are exact. Spark includes the counted key in the first aggregation stage, so neither a
high-volume day nor a hot posting is concentrated in one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.keywords import title_keywords
from jobloom.functions.text import column
from jobloom.functions.values import days_before
from jobloom.operators.columns import stack_columns
from jobloom.operators.ranking import top_per_group

TRAILING_DAYS = (7, 30, 90)
TOP_KEYWORDS = 15


def count_daily(df: DataFrame, key: Column) -> DataFrame:
    """Count rows and distinct keys per day. ``jobs`` is the key count, or the row count if all input keys are null."""
    has_any_key = df.filter(key.isNotNull()).exists()
    daily_df = df.groupBy("day").agg(
        F.count("*").alias("row_count"), F.count_distinct(key).alias("distinct_keys")
    )
    return daily_df.withColumn(
        "jobs",
        F.when(has_any_key, F.col("distinct_keys")).otherwise(F.col("row_count")),
    )


def count_daily_by(sightings: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count distinct postings and rows per day for each non-null value of each dimension."""
    unpivot_expr = stack_columns(
        {name: column(name) for name in dimensions}, "dimension", "value"
    )
    return (
        sightings.select("day", "global_key", unpivot_expr)
        .dropna(subset="value")
        .groupBy("dimension", "value", "day")
        .agg(
            F.count_distinct("global_key").alias("jobs"),
            F.count("*").alias("row_count"),
        )
    )


def pivot_daily_counts(
    sightings: DataFrame, dimension: str, series: Mapping[str, str]
) -> DataFrame:
    """Pivot daily distinct posting counts into ``overall`` and one column per ``series`` entry (null if zero)."""
    postings = sightings.groupBy("day", "global_key").agg(
        *(
            F.bool_or(column(dimension) == value).alias(name)
            for name, value in series.items()
        )
    )
    return postings.groupBy("day").agg(
        F.count("*").alias("overall"),
        *(F.nullifzero(F.count_if(column(name))).alias(name) for name in series)
    )


def count_trailing(
    sightings: DataFrame, as_of: Column, lookback_days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Count rows, postings and active days for each trailing window before ``as_of``, and for ``all`` time.

    A posting or day is in a window if and only if its latest row is, so one grouping set each covers all windows.
    """
    names = [*map(str, lookback_days), "all"]
    in_range = [
        *(F.col("scraped_at") >= days_before(as_of, days) for days in lookback_days),
        F.lit(True),
    ]
    cutoffs = [
        *(days_before(F.max("newest"), days) for days in lookback_days),
        F.lit(None).cast("timestamp"),
    ]
    grouped_df = (
        sightings.withColumns(dict(zip(names, in_range)))
        .groupingSets([["global_key"], ["day"]], "global_key", "day")
        .agg(
            F.max("scraped_at").alias("newest"),
            *(F.count_if(name).alias(name) for name in names)
        )
    )
    is_day_group = F.col("day").isNotNull()
    range_stats = [
        F.struct(
            F.lit(name).alias("range_name"),
            cutoff.alias("cutoff"),
            F.zeroifnull(F.sum(F.when(is_day_group, F.col(name)))).alias("row_count"),
            F.count_if(~is_day_group & (F.col(name) > 0)).alias("postings"),
            F.count_if(is_day_group & (F.col(name) > 0)).alias("active_days"),
        )
        for name, cutoff in zip(names, cutoffs)
    ]
    return grouped_df.agg(F.array(*range_stats).alias("ranges")).select(
        F.inline("ranges")
    )


def top_keywords(df: DataFrame, limit: int = TOP_KEYWORDS) -> DataFrame:
    """Return the most frequent title keywords with their occurrence count and rank."""
    keywords = df.select(F.explode(title_keywords("title")).alias("keyword"))
    order_by = [F.desc("occurrences"), "keyword"]
    top_df = (
        keywords.groupBy("keyword")
        .agg(F.count("*").alias("occurrences"))
        .orderBy(*order_by)
        .limit(limit)
    )
    return top_df.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def keyword_gains(sightings: DataFrame, limit: int = TOP_KEYWORDS) -> DataFrame:
    """Return each week's top title keywords by week-over-week gain in postings. Weeks start on Monday."""
    titles = sightings.select(
        F.trunc("day", "week").alias("week_start"), "global_key", "title"
    ).distinct()
    weekly_counts = (
        titles.withColumn("keyword", F.explode(title_keywords("title")))
        .groupBy("week_start", "keyword")
        .agg(F.count_distinct("global_key").alias("postings"))
    )
    prev_week_window = (
        Window.partitionBy("keyword")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    gains = (
        weekly_counts.withColumn(
            "previous_postings", F.zeroifnull(F.max("postings").over(prev_week_window))
        )
        .withColumn("gain", F.col("postings") - F.col("previous_postings"))
        .filter(F.col("gain") > 0)
    )
    return top_per_group(gains, ["week_start"], [F.desc("gain"), "keyword"], limit)
