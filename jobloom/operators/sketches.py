"""Approximate aggregations using mergeable sketches: tasks shuffle fixed-size summaries instead of raw values."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.placeholders import SERIES
from jobloom.operators.columns import stack_columns
from jobloom.operators.market import filter_postings_with_salary
from jobloom.operators.series import TRAILING_DAYS

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14

# A frequent-items sketch tracking n values has a maximum error of 3.5 / n of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _estimate_distinct(col_name: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col_name, REGISTER_BITS))


def estimate_daily(sightings: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct posting and company counts per day and source."""
    return sightings.groupBy("day", "source").agg(
        F.count("*").alias("row_count"),
        _estimate_distinct("global_key").alias("approx_postings"),
        _estimate_distinct("company").alias("approx_companies"),
    )


def summarize_days(sightings: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of posting keys for each day."""
    sketch = F.hll_sketch_agg("global_key", REGISTER_BITS)
    return sightings.groupBy("day").agg(
        F.count("*").alias("row_count"), sketch.alias("postings_sketch")
    )


def estimate_rolling(
    summaries: DataFrame, lookback_days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Count rows and estimate distinct postings over rolling windows ending on each day in ``summaries``."""
    contributions = (
        summaries.withColumn("range_days", F.explode(F.lit(list(lookback_days))))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("range_days") - 1)))
        .withColumn("day", F.date_add("day", F.col("age")))
    )
    return (
        contributions.groupBy("day", "range_days")
        .agg(
            F.min("age").alias("age"),
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("postings_sketch")).alias(
                "approx_postings"
            ),
        )
        .filter(F.col("age") == 0)
        .drop("age")
    )


def frequent_values(
    df: DataFrame, dimensions: Mapping[str, Column], min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: all values with at least ``min_share`` of a dimension's non-null rows, none below half that.

    The error is less than a tenth of ``min_share``, so a threshold of ``0.75 * min_share`` meets both guarantees.
    """
    max_tracked = math.ceil(10 * _FREQUENT_ITEMS_ERROR / min_share)
    top_k = F.call_function(
        "approx_top_k",
        F.col("value"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(max_tracked),
    )
    return (
        df.select(stack_columns(dimensions, "dimension", "value"))
        .dropna()
        .groupBy("dimension")
        .agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(
            "dimension", F.inline("top").alias("value", "approx_rows"), "total_rows"
        )
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows"))
    )


def monthly_pay_quantiles(
    postings: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate percentiles of the minimum monthly salary in current postings, per country."""
    quantiles = F.percentile_approx(
        "salary_min",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    pay_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        filter_postings_with_salary(postings)
        .filter(F.col("period") == "month")
        .groupBy(SERIES.label("country").alias("country"))
        .agg(F.count("*").alias("postings"), quantiles.alias("quantiles"))
        .select(
            "country",
            "postings",
            F.explode(pay_by_percentile).alias("percentile", "approx_pay"),
        )
        .select("country", "percentile", "postings", "approx_pay")
    )
