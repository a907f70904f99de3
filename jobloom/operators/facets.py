"""Facet options for dashboard filters and comparisons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.placeholders import OVERVIEW, UNKNOWN, clean
from jobloom.functions.text import column
from jobloom.operators.columns import stack_columns
from jobloom.operators.filters import Filters
from jobloom.operators.ranking import number_rows, top_per_group
from jobloom.sources.scratch import checkpoint

# Number of comparison values a chart shows before the user makes a selection.
PRESELECTED_COUNT = 8

# Up to this many options are cheap to sort in a single task, even if they all belong to one list.
FEW_OPTIONS = 100_000


def _with_option_numbers(
    options: DataFrame, group_col: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add ``option_no``, the row number within each group. Groups are split across tasks only for large inputs."""
    options = checkpoint(options)
    if options.count() > FEW_OPTIONS:
        return number_rows(options, [group_col], order, "option_no")
    return options.withColumn(
        "option_no",
        F.row_number().over(Window.partitionBy(group_col).orderBy(*order)).cast("long"),
    )


def _unpivot_facets(df: DataFrame, facets: Sequence[str]) -> DataFrame:
    return df.select(
        stack_columns({name: column(name) for name in facets}, "facet", "value")
    )


def list_options(df: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Return each facet's cleaned values with their row counts, numbered in case-insensitive order."""
    values = _unpivot_facets(df, facets).withColumn("value", clean("value")).dropna()
    counts = values.groupBy("facet", "value").agg(F.count("*").alias("row_count"))
    numbered = _with_option_numbers(counts, "facet", [F.lower("value"), "value"])
    return numbered.select("facet", "value", "option_no", "row_count")


def list_options_with_unknown(df: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Return each facet's values numbered in code point order, with missing values last as ``Unknown``."""
    values = (
        _unpivot_facets(df, facets)
        .withColumn("value", OVERVIEW.label("value"))
        .distinct()
    )
    return _with_option_numbers(values, "facet", [F.col("value") == UNKNOWN, "value"])


def list_cascading_options(
    df: DataFrame, selections: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the options for cascading filters.

    ``selections`` maps a hierarchy's columns, top tier first, to their selected values. Each tier's options come
    from the rows that match the selections of all tiers above it.
    """
    tier_structs, matches_parents = [], F.lit(True)
    for tier, (name, selected_values) in enumerate(selections.items(), start=1):
        is_selected = column(name).isin(list(selected_values))
        value = F.when(matches_parents, column(name))
        tier_structs.append(
            F.struct(
                F.lit(tier).alias("tier"),
                value.alias("value"),
                is_selected.alias("selected"),
            )
        )
        matches_parents &= is_selected
    options = (
        df.select(F.inline(F.array(*tier_structs))).dropna(subset="value").distinct()
    )
    numbered = _with_option_numbers(options, "tier", [F.lower("value"), "value"])
    return numbered.select("tier", "value", "option_no", "selected")


def _scenario_totals(
    sightings: DataFrame, dimensions: Sequence[str], scenarios: Mapping[str, Filters]
) -> DataFrame:
    """Count ``filtered`` and ``unfiltered`` posting-days per scenario, dimension and value, including nulls."""
    flags = {name: f"_passes_{index}" for index, name in enumerate(scenarios)}
    unpivoted = sightings.select(
        "day",
        "global_key",
        *(
            filters.condition(sightings).alias(flags[name])
            for name, filters in scenarios.items()
        ),
        stack_columns(
            {name: column(name) for name in dimensions}, "dimension", "value"
        ),
    )
    posting_days = unpivoted.groupBy("dimension", "value", "day", "global_key").agg(
        *(F.bool_or(flag).alias(flag) for flag in flags.values())
    )
    totals = posting_days.groupBy("dimension", "value").agg(
        F.count("*").alias("unfiltered"),
        *(F.count_if(flag).alias(flag) for flag in flags.values()),
    )
    by_scenario = stack_columns(
        {name: F.col(flag) for name, flag in flags.items()}, "scenario", "filtered"
    )
    return totals.select("dimension", "value", "unfiltered", by_scenario)


def comparison_values(
    sightings: DataFrame,
    dimensions: Sequence[str],
    scenarios: Mapping[str, Filters],
    preselect: int = PRESELECTED_COUNT,
) -> DataFrame:
    """Return the comparison options for each filter scenario, marking the top ``preselect`` as ``selected``.

    A dimension with no values after filtering falls back to its unfiltered values. If the filters match no rows,
    unfiltered counts are used. The size of both broadcasts is bounded by the arguments, not by data volume.
    """
    totals = checkpoint(_scenario_totals(sightings, dimensions, scenarios))
    chart_keys = ["scenario", "dimension"]
    has_value = F.col("value").isNotNull()
    filtered = F.col("filtered")
    chart_flags = totals.groupBy(chart_keys).agg(
        F.bool_or(filtered > 0).alias("has_rows"),
        (~F.bool_or(has_value & (filtered > 0))).alias("fell_back"),
    )
    options = (
        totals.join(F.broadcast(chart_flags), chart_keys)
        .filter(has_value & (F.col("fell_back") | (filtered > 0)))
        .withColumn(
            "total_jobs",
            F.when(F.col("has_rows"), filtered).otherwise(F.col("unfiltered")),
        )
    )
    top_values = top_per_group(
        options.filter(F.col("total_jobs") > 0),
        chart_keys,
        [F.desc("total_jobs"), "value"],
        preselect,
    )
    return options.join(
        F.broadcast(top_values.select(*chart_keys, "value", "rank")),
        [*chart_keys, "value"],
        "left",
    ).select(
        *chart_keys,
        "value",
        "total_jobs",
        F.col("rank").isNotNull().alias("selected"),
        "fell_back",
    )
