"""Aggregate tables for the three dashboards. Each accepts master rows, either typed or as raw CSV strings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.keywords import title_keywords
from jobloom.functions.placeholders import HIGHLIGHTS, OVERVIEW, clean
from jobloom.functions.text import column
from jobloom.functions.values import nested_literal, days_before, utc_day
from jobloom.operators.columns import stack_columns
from jobloom.operators.facets import PRESELECTED_COUNT
from jobloom.operators.filters import Filters
from jobloom.operators.ranking import top_per_group
from jobloom.operators.series import TOP_KEYWORDS
from jobloom.operators.sightings import with_scrape_day, latest_time, parse_scraped_at
from jobloom.sources.scratch import checkpoint

OVERALL = "overall"
COUNTING_MODES = ("unique", "rows")

# Columns with a top-N list on the highlights dashboard, mapped to N.
TOP_LISTS = {
    "location": 10,
    "company": 10,
    "category_primary": 10,
    "source": 20,
    "country": 20,
}


def top_labels(counts: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return each panel's top N labels, ranked by ``jobs``. ``limits`` maps the panels to include to their N."""
    panels = counts.filter(F.col("panel").isin(*limits))
    ranked = top_per_group(
        panels, ["panel"], [F.desc("jobs"), "label"], max(limits.values())
    )
    panel_limit = nested_literal(dict(limits), "map<string, int>")[F.col("panel")]
    return ranked.filter(F.col("rank") <= panel_limit).select(
        "panel", "label", "rank", "jobs"
    )


def _count_highlights(
    master: DataFrame, range_days: int | None, count_unique: bool
) -> DataFrame:
    """Count rows per panel and label, and distinct keys per day, in a single aggregation for all panels."""

    def panel_entry(panel: str, label: Column, key: Column | None = None) -> Column:
        return F.struct(
            F.lit(panel).alias("panel"),
            label.alias("label"),
            F.lit(key).cast("string").alias("key"),
        )

    scraped_at = F.col("scraped_at")
    in_range = (
        scraped_at.isNotNull()
        if range_days is None
        else scraped_at >= days_before(latest_time(master), range_days)
    )
    loaded = F.array(panel_entry("status", F.lit("loaded")))
    in_range_entries = F.array(
        panel_entry("status", F.lit("in_range")),
        panel_entry(
            "daily",
            utc_day(scraped_at).cast("string"),
            HIGHLIGHTS.value("global_key") if count_unique else None,
        ),
        *(panel_entry(name, HIGHLIGHTS.label(name)) for name in TOP_LISTS),
    )
    keywords = F.transform(
        title_keywords(HIGHLIGHTS.value("title")),
        lambda keyword: panel_entry("keyword", keyword),
    )
    return (
        master.withColumn("scraped_at", parse_scraped_at(master))
        .withColumn("in_range", in_range)
        .select(
            F.inline(
                F.when(
                    F.col("in_range"), F.concat(loaded, in_range_entries, keywords)
                ).otherwise(loaded)
            )
        )
        .groupBy("panel", "label")
        .agg(F.count("*").alias("jobs"), F.count_distinct("key").alias("keys"))
    )


def _trend_panel(counts: DataFrame) -> DataFrame:
    """Return daily distinct key counts, or row counts if no day has a key. The window holds one row per day."""
    panel_window = Window.partitionBy("panel")
    return counts.filter(F.col("panel") == "daily").select(
        "panel",
        "label",
        F.row_number().over(panel_window.orderBy("label")).alias("rank"),
        F.when(F.max("keys").over(panel_window) > 0, F.col("keys"))
        .otherwise(F.col("jobs"))
        .alias("jobs"),
    )


def _status_panel(counts: DataFrame) -> DataFrame:
    """Return the loaded and in-range row counts. Both rows are present even when the count is zero."""
    totals = [
        F.struct(
            F.lit(label).alias("label"),
            F.lit(rank).alias("rank"),
            F.zeroifnull(F.max(F.when(F.col("label") == label, F.col("jobs")))).alias(
                "jobs"
            ),
        )
        for rank, label in enumerate(("loaded", "in_range"), start=1)
    ]
    status = counts.filter(F.col("panel") == "status").agg(
        F.array(*totals).alias("totals")
    )
    return status.select(F.lit("status").alias("panel"), F.inline("totals"))


def highlights(
    master: DataFrame, range_days: int | None = 30, counting: str = "unique"
) -> DataFrame:
    """Build the daily trend, top-N, title keyword and status panels for the last ``range_days`` of data.

    ``range_days=None`` covers all days. The trend counts ``rows`` or ``unique`` keys, depending on ``counting``,
    and falls back to rows if no row in range has a key.
    """
    if counting not in COUNTING_MODES:
        raise ValueError(
            f"Unknown counting mode {counting!r}: expected one of {', '.join(COUNTING_MODES)}"
        )
    counts = checkpoint(_count_highlights(master, range_days, counting == "unique"))
    top_lists = top_labels(counts, TOP_LISTS | {"keyword": TOP_KEYWORDS})
    return (
        _trend_panel(counts).unionByName(top_lists).unionByName(_status_panel(counts))
    )


def _text_columns(df: DataFrame, names: Sequence[str | None]) -> list[str]:
    return [
        name for name, data_type in df.dtypes if data_type == "string" and name in names
    ]


def _select_series(
    points: DataFrame, chosen: Sequence[str], preselect: int
) -> DataFrame:
    """Filter to the ``chosen`` series, or the top ``preselect`` by default, and rank the series by total jobs."""
    points = points.filter(
        F.col("series").isin(*chosen) if chosen else F.col("series").isNotNull()
    )
    order = [F.desc("total"), "series"]
    top_series = (
        points.groupBy("series")
        .agg(F.sum("jobs").alias("total"))
        .orderBy(*order)
        .limit(len(chosen) or preselect)
    )
    ranks = top_series.select(
        "series", F.row_number().over(Window.orderBy(*order)).alias("series_rank")
    )
    return points.join(F.broadcast(ranks), "series")


def timeseries(
    master: DataFrame,
    filters: Filters = Filters(),
    compare_by: str | None = None,
    chosen: Sequence[str] = (),
    preselect: int = PRESELECTED_COUNT,
) -> DataFrame:
    """Count filtered postings per day, with one series per ``chosen`` value (default: the top ``preselect``).

    If there are no values to compare by, the result is a single ``overall`` series. Counts distinct keys, falling
    back to rows if no filtered row has a key.
    """
    text_cols = _text_columns(
        master, ["global_key", "title", compare_by, *filters.selections]
    )
    df = with_scrape_day(master).withColumns({name: clean(name) for name in text_cols})
    series = column(compare_by) if compare_by in df.columns else F.lit(None)
    point = F.struct(series.cast("string").alias("series"), "day", "global_key")
    daily = checkpoint(
        df.select(F.when(filters.condition(df), point).alias("point"))
        .groupBy("point.series", "point.day")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("point.global_key").alias("keys"),
        )
    )
    matches_filters = F.col("day").isNotNull()
    total_rows, filtered_rows, max_keys, series_point_count = daily.agg(
        F.sum("rows"),
        F.sum(F.when(matches_filters, F.col("rows"))),
        F.max("keys"),
        F.count("series"),
    ).first()

    points = daily.filter(matches_filters).withColumn(
        "jobs", F.col("keys" if max_keys else "rows")
    )
    if series_point_count:
        selected_points = _select_series(points, chosen, preselect)
    else:
        selected_points = points.withColumns(
            {"series": F.lit(OVERALL), "series_rank": F.lit(1)}
        )
    return selected_points.select(
        "series",
        "day",
        "series_rank",
        "jobs",
        F.lit(filtered_rows).cast("bigint").alias("filtered_rows"),
        F.lit(total_rows).cast("bigint").alias("total_rows"),
    )


def overview(
    master: DataFrame,
    filters: Filters = Filters(),
    compare_by: str | None = None,
    chosen: Sequence[str] = (),
) -> DataFrame:
    """Count filtered rows per day, in total (``overall`` view) and per ``chosen`` value (``compare`` view).

    Missing values are labelled ``Unknown`` and can be selected by that label.
    """
    text_cols = _text_columns(master, [compare_by, *filters.selections])
    df = filters.apply(
        with_scrape_day(master).withColumns(
            {name: OVERVIEW.label(name) for name in text_cols}
        )
    )
    compare_col = (
        column(compare_by).cast("string")
        if compare_by in df.columns
        else F.lit(None).cast("string")
    )
    views = {
        OVERALL: F.lit(OVERALL),
        "compare": F.when(compare_col.isin(list(chosen)), compare_col),
    }
    points = df.select(stack_columns(views, "view", "series"), "day").dropna(
        subset="series"
    )
    return points.groupBy("view", "series", "day").agg(F.count("*").alias("jobs"))


def jobs_by_source(master: DataFrame) -> DataFrame:
    """Count distinct keys per day and source, or rows if none has a key. ``total_rows`` counts all dated rows."""
    grouped = with_scrape_day(master).groupBy("day", clean("source").alias("source"))
    counts = checkpoint(
        grouped.agg(
            F.count("*").alias("rows"),
            F.count_distinct(clean("global_key")).alias("keys"),
        )
    )
    total_rows, max_keys = counts.agg(F.sum("rows"), F.max("keys")).first()
    metrics = [
        F.col("keys" if max_keys else "rows").alias("jobs"),
        F.lit(total_rows).cast("long").alias("total_rows"),
    ]
    return counts.dropna(subset="source").select("day", "source", *metrics)
